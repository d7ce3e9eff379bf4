"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and aggregations from runtime sizes (broadcasting a side
only when it is measured small, splitting skewed partitions, coalescing small ones). The
session time zone is UTC so ``timestamp_ntz`` and date arithmetic never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files go when the DataFrame they belong to does.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "vintage", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    Jobs that run NumPy code on executors call this first. The package is zipped once
    (named by a hash of its sources, so an unchanged package is reused) into the shared
    folder when it is a local or mounted path, else next to the driver, and handed to
    ``SparkContext.addPyFile``, which distributes it like ``--py-files``.
    """
    import hashlib
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    sources = sorted(
        os.path.join(root, f)
        for root, _, files in os.walk(pkg)
        for f in files
        if f.endswith((".py", ".sql"))
    )
    digest = hashlib.sha1()
    for path in sources:
        digest.update(path[len(pkg):].encode())
        with open(path, "rb") as fh:
            digest.update(fh.read())
    shared = spark.conf.get("spark.checkpoint.dir", None) or ""
    if shared.startswith("file:"):
        shared = shared[len("file:"):]
    folder = os.path.join(shared, "vintage", "pyfiles") if shared and "://" not in shared else tempfile.mkdtemp(prefix="vintage-pyfiles-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"vintage-{digest.hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        partial = f"{target}.{os.getpid()}.part"
        with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
            for path in sources:
                zf.write(path, os.path.join("vintage", os.path.relpath(path, pkg)))
        os.replace(partial, target)
    sc.addPyFile(target)
    _SHIPPED.add(key)
