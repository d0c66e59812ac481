"""Sensor jobs against DuckDB SQL over the same tables (shared and dirty samples)."""

import pytest
from pyspark.sql import functions as F
from sitepulse.plans import sensor_jobs as J
from sitepulse.sources.tables import load_sensor_docs
from tests.conftest import sf_dir
ORDERED = {"fault_timeline", "first_events_preview", "top_noisy_devices"}


def test_load_keeps_every_row(spark):
    data = sf_dir("odd")
    docs = J.load_sensor_docs(spark, data)
    raw = spark.read.parquet(f"{data}/sensor_docs.parquet")
    assert docs.count() == raw.count()
    assert docs.exceptAll(raw).count() == 0 and raw.exceptAll(docs).count() == 0


def test_load_json_export_fails_on_misfit(spark, scratch):
    path = f"{scratch}/docs.json"
    with open(path, "w") as f:
        f.write('{"id":"a","key":"2026-03-02","value":{"deviceId":"d","data":{"d":{"temp":"hot"}}}}\n')
    with pytest.raises(Exception):
        load_sensor_docs(spark, path, format="json").collect()


def test_numeric_measures(spark):
    got = [tuple(r) for r in J.numeric_measure_columns(spark, sf_dir("sf0.001")).collect()]
    assert got == [("temp", "double"), ("hum", "double"), ("lum", "double"), ("nrj", "double"),
                   ("co2", "bigint")]


def test_device_readings_exact_ids(spark):
    data = sf_dir("odd")
    ids = ["bldg01-lobby-temp-main"]
    got = J.device_readings(spark, data, ids)
    assert got.where(F.col("device_id") != "bldg01-lobby-temp-main").count() == 0
    assert got.count() > 0
    assert J.device_readings(spark, data, []).count() == 0
    both = J.device_readings(spark, data)
    assert both.select("device_id").distinct().count() == 2


def test_counts_sum_to_rows(spark):
    data = sf_dir("odd")
    total = spark.read.parquet(f"{data}/sensor_docs.parquet").count()
    assert J.events_per_device_type(spark, data).agg(F.sum("n_events")).first()[0] == total
    assert J.events_per_device(spark, data).agg(F.sum("n_events")).first()[0] == total


def test_approx_jobs_within_bounds(spark):
    data = sf_dir("odd")
    exact = {r["device_type"]: r["n"] for r in J.flatten_sensor_events(spark, data)
             .groupBy("device_type").agg(F.countDistinct("device_id").alias("n")).collect()}
    for r in J.approx_distinct_devices_per_type(spark, data).collect():
        assert abs(r["n_devices"] - exact[r["device_type"]]) <= 0.05 * exact[r["device_type"]]
    readings = J.sensor_readings(spark, data).toPandas()
    for r in J.approx_series_quantiles(spark, data).collect():
        vals = readings[(readings.device_type.fillna("<null>") == (r["device_type"] or "<null>"))
                        & (readings.sensor == r["sensor"])].value.sort_values().tolist()
        assert r["n"] == len(vals) and r["p01"] <= r["p50"] <= r["p99"]
        for q, v in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - q * len(vals)) <= 0.01 * len(vals) + 1 for p in positions)


def test_all_numeric_readings_include_co2(spark):
    from sitepulse.operators.events import all_numeric_readings
    docs = J.load_sensor_docs(spark, sf_dir("odd"))
    sensors = {r["sensor"] for r in all_numeric_readings(docs).select("sensor").distinct().collect()}
    assert sensors == {"temp", "hum", "lum", "nrj", "co2"}
    co2 = all_numeric_readings(docs).where(F.col("sensor") == "co2").count()
    raw = docs.where(F.col("value.data.d.co2").isNotNull()).count()
    assert co2 == raw


def test_type_readings_null_only_when_listed(spark):
    data = sf_dir("odd")
    without = J.device_type_readings(spark, data, ["counter"])
    with_null = J.device_type_readings(spark, data, ["counter", None])
    assert without.where(F.col("device_type").isNull()).count() == 0
    assert with_null.where(F.col("device_type").isNull()).count() > 0
    assert with_null.where(F.col("device_type") == "counter").count() == without.count()
