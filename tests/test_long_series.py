"""One long sequence, numbered and added up by many tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vintage.operators import long_series
from vintage.operators import series as ser
from vintage.operators.long_series import running_totals


def test_running_totals_equal_one_window_over_all_rows(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 50 != 0, F.pmod(F.xxhash64("id"), F.lit(40)).cast("int")).alias("day"),
        "id",
        F.when(F.col("id") % 7 != 0, F.col("id") - 2000).alias("v"),
    )
    order = [F.col("day").asc_nulls_last(), F.col("id").asc()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.select("*", F.count("*").over(w).alias("position"), F.coalesce(F.sum("v").over(w), F.lit(0)).alias("total"))
    got = running_totals(rows, order, "v", parts=7)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(map(tuple, expected.collect()), key=lambda r: r[1])
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert running_totals(rows.limit(0), order, "v").count() == 0


def test_longer_sequences_get_more_stretches(spark, monkeypatch):
    monkeypatch.setattr(long_series, "STRETCH", 100)
    rows = spark.range(5000)
    got = running_totals(rows, [F.col("id")], "id").withColumn("task", F.spark_partition_id())
    assert got.where("position != id + 1 or total != id * (id + 1) / 2").count() == 0
    assert got.groupBy("task").count().agg(F.max("count")).first()[0] < 1000


def test_total_is_zero_while_all_values_are_missing(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "t int, v int")
    assert [(r.position, r.total) for r in running_totals(rows, [F.col("t")], "v").orderBy("t").collect()] == [(1, 0), (2, 0), (3, 5), (4, 5)]


def test_a_panel_without_keys_is_one_series(spark):
    rows = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, None)], "t int, v double")
    assert sorted(map(tuple, ser.as_series(rows, [], "t", "v").collect())) == [(1, 2.0, 1), (2, None, 2), (3, 1.0, 3)]
