"""Incremental jobs: merges and streams over the tables of a folder.

Each job keeps its tables and checkpoint under the shared folder, keyed to the input
folder, runs until all available input is consumed, and returns the maintained table. Run again,
it takes in only what has arrived since.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from vintage.plans.ledger_jobs import raw_ledger
from vintage.sources.ledger import LEDGER_SCHEMA
from vintage.sources.panel import COUNTS_SCHEMA
from vintage.sources.tables import table_path
from vintage.streaming import jobs


def ledger_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ledger deliveries year by year of load time into the payments table."""
    root = table_path(spark, "ledger_current_merge", data_dir)
    jobs.merge_in_batches(spark, raw_ledger(spark, data_dir), root)
    return jobs.read_payments(spark, posixpath.join(root, "payments"))


def ledger_stream_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger deliveries of ``data_dir`` into the current payments table."""
    root = table_path(spark, "ledger_stream_current", data_dir)
    log, checkpoint = posixpath.join(root, "payments"), posixpath.join(root, "checkpoint")
    jobs.stream_log(spark, f"{data_dir}/payment_ledger.parquet", LEDGER_SCHEMA, log, checkpoint).awaitTermination()
    return jobs.read_payments(spark, log)


def ledger_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log new ledger deliveries by month of load time, compact the log, and count each month's rows before and after."""
    root = table_path(spark, "ledger_log_compaction", data_dir)
    checkpoint = posixpath.join(root, "checkpoint")
    jobs.stream_monthly_log(spark, f"{data_dir}/payment_ledger.parquet", root, checkpoint).awaitTermination()
    return jobs.compact_monthly_log(spark, root)


def cohort_ltv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ledger deliveries and report cohorts over all of them."""
    root = table_path(spark, "cohort_ltv_stream", data_dir)
    state, checkpoint = posixpath.join(root, "state"), posixpath.join(root, "checkpoint")
    jobs.stream_cohort_report(spark, f"{data_dir}/payment_ledger.parquet", state, checkpoint).awaitTermination()
    return jobs.read_cohort_report(spark, state)


def series_panel_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly count deliveries into the current series panel."""
    root = table_path(spark, "series_panel_stream", data_dir)
    log, checkpoint = posixpath.join(root, "panel"), posixpath.join(root, "checkpoint")
    jobs.stream_log(spark, f"{data_dir}/monthly_counts.parquet", COUNTS_SCHEMA, log, checkpoint).awaitTermination()
    return jobs.read_panel(spark, log)


def series_csv_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered CSV files into the typed series table."""
    root = table_path(spark, "series_csv_stream", data_dir)
    source, checkpoint = f"{data_dir}/series_csv_files.parquet", posixpath.join(root, "checkpoint")
    jobs.stream_csv_files(spark, source, root, checkpoint).awaitTermination()
    return jobs.read_csv_series(spark, root)
