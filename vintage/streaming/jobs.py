"""Streaming and batch-incremental maintenance of current tables and the cohort report.

Deliveries are read with the file source of Structured Streaming and appended to a
:mod:`vintage.streaming.delivery_log`. A batch that is repeated after a failure is recognised by its
number, so nothing is lost or counted twice. There is no watermark: a late row finds its place when
the log is read.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vintage.functions.dates import month_start
from vintage.operators import cohorts
from vintage.sources.csv_files import CSV_FILES_SCHEMA, csv_records, latest_files, rejected_records, series_from_records
from vintage.sources.ledger import LEDGER_SCHEMA, REPORT_COLUMNS, latest_version
from vintage.sources.panel import COUNTS_SCHEMA, current_panel
from vintage.streaming.delivery_log import append, compact, next_number, read_batch, read_current, read_log, write_snapshot

PAYMENT_SCHEMA = T.StructType([f for f in LEDGER_SCHEMA if f.name in REPORT_COLUMNS])
CHANGE_SCHEMA = (
    T.StructType()
    .add("account_id", "long")
    .add("payment_month", "date")
    .add("usd", "decimal(38,6)")
    .add("amounts", "long")
    .add("payments", "long")
)
FILE_SCHEMA = T.StructType().add("file_name", "string").add("file_id", "long").add("received_at", "timestamp_ntz")
SERIES_SCHEMA = T.StructType().add("file_name", "string").add("month", "date").add("passengers", "long").add("file_id", "long")
REJECT_SCHEMA = T.StructType().add("file_name", "string").add("line_no", "integer").add("line", "string").add("file_id", "long")
#: The changes are added up in a snapshot after so many batches.
SNAPSHOT_EVERY = 10
#: Folders that the series of a panel table are dealt over.
PANEL_BUCKETS = 64
MONTH_SCHEMA = T.StructType().add("folder", "date").add("n", "long")
PERIOD_SCHEMA = T.StructType().add("period", "timestamp_ntz").add("n", "long")


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder or pattern that files land in, or one file.

    Raises FileNotFoundError when nothing is there.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = list(fs.globStatus(path) or [])
    if not found:
        raise FileNotFoundError(source)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if found[0].isDirectory():
        return reader.parquet(source)
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_stream(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch, with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_log(
    spark: SparkSession, source: str, schema: T.StructType, log: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Append the deliveries landing in ``source`` to the log at ``log``."""
    return run_stream(file_stream(spark, source, schema, max_files), lambda batch, n: append(spark, batch, log, n), checkpoint)


def stream_monthly_log(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Append the ledger deliveries landing in ``source`` to a log with a folder for each month of load time.

    ``payments`` under ``root`` holds the log, ``months`` how many rows each batch brought for each month.
    Deliveries come roughly in order of load time, so each task writes to few folders.
    """

    def handle(batch: DataFrame, number: int) -> None:
        rows = batch.withColumn("folder", month_start("loaded_at"))
        append(spark, rows, posixpath.join(root, "payments"), number, partition_by=["folder"])
        append(spark, rows.groupBy("folder").agg(F.count("*").alias("n")), posixpath.join(root, "months"), number)

    return run_stream(file_stream(spark, source, LEDGER_SCHEMA, max_files), handle, checkpoint)


def compact_monthly_log(spark: SparkSession, root: str) -> DataFrame:
    """Bring the snapshot of :func:`stream_monthly_log`'s log up to date; ``folder, rows_before, rows_after``.

    The snapshot keeps the latest version of every payment. It is made from the last snapshot and the batches
    since, and left alone if there are none. ``rows_before`` counts the log's rows of a month, repeats included, and
    ``rows_after`` the snapshot's.
    """
    log = posixpath.join(root, "payments")
    compact(spark, log, LEDGER_SCHEMA, ["payment_id"], "loaded_at")
    before = read_log(spark, posixpath.join(root, "months"), MONTH_SCHEMA).groupBy("folder").agg(F.sum("n").alias("rows_before"))
    kept = read_log(spark, log, LEDGER_SCHEMA).groupBy(month_start("loaded_at").alias("kept")).agg(F.count("*").alias("n"))
    after = F.coalesce("n", F.lit(0)).alias("rows_after")
    return before.join(kept, F.col("folder").eqNullSafe(F.col("kept")), "left").select("folder", "rows_before", after)


def near_ids(rows: DataFrame, column: str, slots: int = 64) -> Column:
    """A condition that holds for all ids in ``rows`` and few others: at most ``slots`` ranges.

    Ids that are given out in order arrive close together, so the condition lets a reader skip most files of a
    log by their smallest and greatest id.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // slots + 1
    taken = sorted(r[0] for r in rows.select(F.floor((F.col(column) - low) / width)).distinct().collect() if r[0] is not None)
    starts = [s for s in taken if s - 1 not in taken]
    ends = [s for s in taken if s + 1 not in taken]
    ranges = [F.col(column).between(low + s * width, low + (e + 1) * width - 1) for s, e in zip(starts, ends, strict=True)]
    return reduce(or_, ranges)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("account_id", "payment_month").agg(
        F.sum("usd").cast("decimal(38,6)").alias("usd"), F.sum("amounts").alias("amounts"), F.sum("payments").alias("payments")
    )


def cohort_report_updater(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler that keeps the cohort report under ``root`` up to date.

    ``payments`` logs the deliveries. ``changes`` logs what each batch adds to or takes from the
    account-months, found by comparing the batch's payments before and after it; a payment moved to
    another account or month changes both. After each batch the changes are added up and the report is
    published as the latest batch of ``reports``.
    """
    payments, changes, reports = (posixpath.join(root, name) for name in ("payments", "changes", "reports"))

    def handle(batch: DataFrame, number: int) -> None:
        # Sorted, so that each file holds a narrow range of ids.
        arrived = batch.select(*REPORT_COLUMNS).repartitionByRange("payment_id").sortWithinPartitions("payment_id")
        append(spark, arrived, payments, number)
        rows = read_batch(spark, payments, number)
        known = (
            read_log(spark, payments, PAYMENT_SCHEMA, before=number)
            .where(near_ids(rows, "payment_id"))
            .join(rows.select("payment_id").distinct(), "payment_id", "left_semi")
        )
        before = latest_version(known, ["payment_id"], "loaded_at", REPORT_COLUMNS)
        after = latest_version(before.unionByName(rows), ["payment_id"], "loaded_at", REPORT_COLUMNS)
        signed = after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))
        usd = F.when(F.col("sign") > 0, F.col("payment_usd")).otherwise(-F.col("payment_usd"))
        change = (
            signed.where(F.col("account_id").isNotNull())
            .groupBy("account_id", month_start("payment_date").alias("payment_month"))
            .agg(
                F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(38,6)").alias("usd"),
                F.coalesce(F.sum(F.when(F.col("payment_usd").isNotNull(), F.col("sign"))), F.lit(0)).alias("amounts"),
                F.sum("sign").alias("payments"),
            )
            .where("usd != 0 or amounts != 0 or payments != 0")
        )
        append(spark, change, changes, number)
        append(spark, _report(read_log(spark, changes, CHANGE_SCHEMA, before=number + 1)), reports, number)
        if number % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            write_snapshot(_summed(read_log(spark, changes, CHANGE_SCHEMA, before=number + 1)), changes, number)

    return handle


def _report(changes: DataFrame) -> DataFrame:
    sums = _summed(changes).where("payments > 0")
    months = sums.select("account_id", "payment_month", F.when(F.col("amounts") > 0, F.col("usd")).alias("monthly_usd"), "payments")
    return cohorts.report_from_activity(cohorts.cohort_activity(cohorts.account_month_facts(months)))


def read_cohort_report(spark: SparkSession, root: str) -> DataFrame:
    """The report that :func:`cohort_report_updater` published last, sorted."""
    return cohorts.sort_report(read_batch(spark, posixpath.join(root, "reports")))


def stream_cohort_report(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Stream ledger files landing in ``source`` into the state of the cohort report."""
    return run_stream(file_stream(spark, source, LEDGER_SCHEMA, max_files), cohort_report_updater(spark, root), checkpoint)


def ingest_csv_files(spark: SparkSession, files: DataFrame, root: str, number: int | None = None) -> None:
    """Parse delivered CSV files and log their series, rejected records and arrival.

    Files whose id is logged already are passed over, so that ingesting them again stores nothing. Each new
    body is read once. Which of several files with one name counts is decided on reading.
    """
    number = next_number(spark, posixpath.join(root, "files")) if number is None else number
    known = read_log(spark, posixpath.join(root, "files"), FILE_SCHEMA).select("file_id").distinct()
    latest = latest_files(files.join(known, "file_id", "left_anti").select(*files.columns)).checkpoint()
    if latest.isEmpty():
        return
    records = csv_records(latest)
    ids = latest.select("file_name", "file_id")
    append(spark, series_from_records(records).join(ids, "file_name"), posixpath.join(root, "series"), number)
    append(spark, rejected_records(records).join(ids, "file_name"), posixpath.join(root, "rejects"), number)
    append(spark, latest.select(*FILE_SCHEMA.names), posixpath.join(root, "files"), number)


def _of_latest_files(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    files = read_log(spark, posixpath.join(root, "files"), FILE_SCHEMA)
    latest = files.groupBy("file_name").agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id"))
    rows = read_log(spark, posixpath.join(root, table), schema).distinct()
    return rows.join(latest, ["file_name", "file_id"], "left_semi").drop("file_id")


def read_csv_series(spark: SparkSession, root: str) -> DataFrame:
    """The series of the latest file of each name."""
    return _of_latest_files(spark, root, "series", SERIES_SCHEMA)


def read_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The malformed records of the latest file of each name."""
    return _of_latest_files(spark, root, "rejects", REJECT_SCHEMA)


def stream_csv_files(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Ingest delivered CSV files continuously as they land."""
    stream = file_stream(spark, source, CSV_FILES_SCHEMA, max_files)
    return run_stream(stream, lambda batch, n: ingest_csv_files(spark, batch, root, n), checkpoint)


def merge_in_batches(spark: SparkSession, raw: DataFrame, root: str, period: str = "year") -> list[str]:
    """Add raw ledger deliveries to the payments log, one ``period`` of load time per batch.

    How many rows a period had is noted after its batch is written. Of a period that has grown since,
    only the deliveries that the log lacks are added. Returns the periods added.
    """
    log, notes = posixpath.join(root, "payments"), posixpath.join(root, "periods")
    start = F.date_trunc(period, "loaded_at").cast("timestamp_ntz").alias("period")
    noted = {r["period"]: r["n"] for r in read_log(spark, notes, PERIOD_SCHEMA).groupBy("period").agg(F.max("n").alias("n")).collect()}
    added = []
    # As many rows as the calendar has periods.
    for row in raw.groupBy(start).agg(F.count("*").alias("n")).orderBy("period").collect():
        if noted.get(row["period"]) == row["n"]:
            continue
        first = F.lit(row["period"])
        end = first + F.expr(f"interval 1 {period}")
        inside = (F.col("loaded_at") >= first) & (F.col("loaded_at") < end)
        new = raw.where(inside)
        if row["period"] in noted:
            stored = read_log(spark, log, LEDGER_SCHEMA).where(inside).select("payment_id", "loaded_at")
            new = new.join(stored, ["payment_id", "loaded_at"], "left_anti").select(*raw.columns)
        append(spark, new, log, next_number(spark, log))
        append(spark, spark.createDataFrame([tuple(row)], PERIOD_SCHEMA).coalesce(1), notes, next_number(spark, notes))
        added.append(row["period"].date().isoformat())
    return added


def read_payments(spark: SparkSession, log: str) -> DataFrame:
    """The current row of every payment in the log."""
    return read_current(spark, log, LEDGER_SCHEMA, ["payment_id"], "loaded_at")


def read_panel(spark: SparkSession, log: str) -> DataFrame:
    """The current count of every series and month in the log."""
    return read_current(spark, log, COUNTS_SCHEMA, ["series_id", "month"], "loaded_at")


def merge_panel(spark: SparkSession, raw: DataFrame, log: str) -> int:
    """Merge monthly count deliveries into the panel table at ``log``; returns how many counts are new.

    Only counts that are newer than the table's are stored, so an old delivery that comes late changes nothing.
    Each batch is partitioned by a hash of the series, so that a reader of one series opens one ``bucket`` of it.
    """
    key = ["series_id", "month"]
    stored = read_panel(spark, log).select(*key, F.col("loaded_at").alias("stored_at"))
    newer = F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at"))
    new = current_panel(raw).join(stored, key, "left").where(newer).select(*COUNTS_SCHEMA.names).checkpoint()
    n = new.count()
    if n:
        dealt = new.withColumn("bucket", panel_bucket(F.col("series_id"))).repartition("bucket").sortWithinPartitions(*key)
        append(spark, dealt, log, next_number(spark, log), partition_by=["bucket"])
    return n


def panel_bucket(series: Column) -> Column:
    """The partition of the panel table that holds ``series``."""
    return F.pmod(F.xxhash64(series), F.lit(PANEL_BUCKETS)).cast("int")
