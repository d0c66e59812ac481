"""Runs of single storage days equal runs over all days at once."""

import os

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import detection, history
from sitepulse.sources.tables import read_table
from tests.conftest import sf_dir
from tests.helpers import assert_same


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


@pytest.fixture(scope="module")
def few_days(spark, tmp_path_factory):
    """A folder of documents from five days, with made-up copies of some on later days."""
    docs = read_table(spark, sf_dir("odd"), "sensor_docs").where("key between '2026-03-03' and '2026-03-07'")
    docs = docs.sample(0.3, seed=1).dropDuplicates(["id"])
    moved = docs.where("key = '2026-03-03'").limit(40).withColumn("key", F.lit("2026-03-05"))
    changed = docs.where("key = '2026-03-06'").limit(20).withColumn("key", F.lit("2026-03-07")).withColumn(
        "value", F.col("value").withField("deviceType", F.lit("counter")))
    root = str(tmp_path_factory.mktemp("days"))
    docs.unionByName(moved).unionByName(changed).write.parquet(os.path.join(root, "sensor_docs.parquet"))
    return root


DAYS = [f"2026-03-0{d}" for d in range(3, 8)]


def test_merged_daily_statistics_equal_those_of_all_readings(spark):
    readings = history.readings_by_day(read_table(spark, sf_dir("odd"), "sensor_docs"))
    assert_same(history.merged_stats(history.daily_stats(readings)).toPandas(), detection.series_stats(readings).toPandas())


def test_equal_values_have_no_deviation(spark):
    # 0.1 summed up is not a multiple of 0.1, so the means of both days differ by rounding
    rows = [("t", "temp", day, 0.1) for day, n in (("a", 3), ("b", 10)) for _ in range(n)]
    daily = history.daily_stats(spark.createDataFrame(rows, "device_type string, sensor string, day string, value double"))
    assert history.merged_stats(daily).first()["stddev"] == 0.0
