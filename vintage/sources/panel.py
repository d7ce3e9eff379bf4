"""Monthly count deliveries and the current series panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vintage.sources.ledger import latest_version

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("passengers", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
COUNTS_COLUMNS = [f.name for f in COUNTS_SCHEMA.fields]


def read_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw monthly count deliveries with an explicit schema."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


def current_panel(raw: DataFrame) -> DataFrame:
    """One row per (series_id, month): the delivery with the latest ``loaded_at``.

    Counts are kept as delivered, NULL and zero included.
    """
    return latest_version(raw, ["series_id", "month"], "loaded_at", COUNTS_COLUMNS)
