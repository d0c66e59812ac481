"""Incidents, stuck sensors, isolation and coverage against DuckDB SQL, and small cases made up for the tests."""

import datetime as dt

import pytest

from sitepulse.operators import incidents
from sitepulse.plans import fault_jobs as J
from sitepulse.plans import fault_sql as S
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

CASES = [
    (J.detect_faults_every_measure, S.EVERY_MEASURE_FAULTS_SQL),
    (J.build_accurate_dataset, S.ACCURATE_READINGS_SQL),
    (J.chosen_device_rollup, S.CHOSEN_DEVICE_ROLLUP_SQL),
    (J.fault_incidents, S.FAULT_INCIDENTS_SQL),
    (J.stuck_sensors, S.STUCK_SENSORS_SQL),
    (J.isolate_faulty_devices, S.FAULTY_DEVICES_SQL),
    (J.fleet_reporting_coverage, S.REPORTING_COVERAGE_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample, job, sql):
    data = sf_dir(sample)
    want = duck(data).execute(sql).fetchdf()
    assert len(want) or sample != "odd"  # the clean sample has no stuck sensor
    assert_same(job(spark, data).toPandas(), want)


def test_stuck_over_midnight(spark):
    start = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)
    values = [5.0, 1.0, 1.0, 1.0, 2.0, 2.0, 3.0]  # hourly: the 1.0 stretch runs over midnight
    rows = [("a", "temp", start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows + rows[:3], "device_id string, sensor string, ts timestamp, value double")
    (found,) = incidents.stuck_sensors(readings).collect()
    assert (found["value"], found["n_times"]) == (1.0, 3)


def test_incident_ends_after_gap(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "temp", start + dt.timedelta(minutes=m), "spike", 2.5) for m in (0, 29, 58, 88)]
    flagged = spark.createDataFrame(rows, "device_id string, sensor string, ts timestamp, direction string, zscore double")
    found = incidents.fault_incidents(flagged).orderBy("start_ts").collect()
    assert [r["n_spikes"] for r in found] == [3, 1]


def test_coverage_without_events(spark):
    none = spark.createDataFrame([], "device_id string, ts timestamp")
    things = spark.createDataFrame([("urn:ngsi-ld:Device:a",)], "oid string")
    inventory = spark.createDataFrame([], "oid string, device_type string")
    assert incidents.reporting_coverage(none, things, inventory).count() == 0


def test_devices_without_an_id_or_with_an_empty_one_are_no_peers(spark):
    """Made-up readings: a null and an empty id stand for different devices without a space."""
    from sitepulse.operators.incidents import isolate_faults
    marked = spark.createDataFrame([(None, "temp", "2026-03-01 10:00:00", "spike"), ("", "temp", "2026-03-01 10:00:00", "spike")],
                                   "device_id string, sensor string, t string, direction string")
    found = isolate_faults(marked.selectExpr("*", "cast(t AS timestamp) AS ts"), spark.createDataFrame([], "oid string, contained_in string"))
    assert [(r["n_peers"], r["verdict"]) for r in found.collect()] == [(0, "unknown")] * 2
