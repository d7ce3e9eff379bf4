"""Where jobs write their tables, and how.

Tables are written under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session; tests set one only when it is unset). Writing a result and reading
it back also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of the job table ``name`` under the shared folder.

    Tables derived from different input folders live apart: ``source`` (the input folder)
    adds a short stable tag, so a table built from one dataset is never merged into or
    replaced by another's.
    """
    parts = [shared_dir(spark), "vintage", "tables", name]
    if source is not None:
        parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return posixpath.join(*parts)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as a parquet table; ``overwrite`` replaces the whole table on rerun.

    With ``dynamic`` the overwrite replaces only the partitions present in ``df`` and keeps
    the rest, for jobs that refresh some keys of a table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    return spark.read.parquet(path)
