"""Physical plans: native expressions only, pruned scans, no series in one task."""

import re

import pytest

from sitepulse.plans import bridge_jobs, entity_jobs, fault_jobs, sensor_jobs
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [sensor_jobs.reading_zscores, sensor_jobs.marked_readings, sensor_jobs.window_rollup,
        sensor_jobs.multi_width_rollups, sensor_jobs.daily_event_counts, sensor_jobs.quarantine_sensor_docs,
        entity_jobs.thing_descriptions, entity_jobs.resolve_property_lookups, bridge_jobs.device_payloads,
        bridge_jobs.payload_json, bridge_jobs.payloads_to_events]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    text = plan(job(spark, sf_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_scores_join_statistics_without_window(spark):
    text = plan(sensor_jobs.reading_zscores(spark, sf_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "Window" not in text
    # readings are not shuffled: the only input to the join is the scan pipeline
    assert "Exchange hashpartitioning" not in text


def formatted(df) -> str:
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_detection_scan_reads_only_needed_fields(spark):
    text = formatted(sensor_jobs.reading_zscores(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (\S+)", text)
    docs = [s for s in schemas if "deviceId" in s]
    assert docs, text
    for s in docs:
        assert "eventType" not in s and "co2" not in s and "fw" not in s and "key" not in s


def test_thing_descriptions_shuffle_once(spark):
    text = plan(entity_jobs.thing_descriptions(spark, sf_dir("sf0.001")))
    assert text.count("Exchange") == 1


def test_rollups_shuffle_readings_once(spark):
    text = plan(sensor_jobs.multi_width_rollups(spark, sf_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 2
    assert text.count("Scan parquet") == 1


@pytest.mark.parametrize("job", [fault_jobs.stuck_sensors, sensor_jobs.multi_width_rollups], ids=lambda j: j.__name__)
def test_readings_are_spread_over_all_partitions(spark, job):
    # partitions of a given number are not merged into a few large tasks
    assert plan(job(spark, sf_dir("sf0.001"))).count("REPARTITION_BY_NUM") == 1


def test_release_scratch_removes_only_own_folders(spark, scratch):
    import os

    from sitepulse import session
    from sitepulse.operators.joins import materialize
    keep = scratch
    session.release_scratch(spark)
    before = list(session._SCRATCH)
    small = materialize(spark.range(5), "probe")
    assert small.count() == 5
    made = [p for p in session._SCRATCH if p not in before]
    assert len(made) == 1 and os.path.isdir(made[0].replace("file:", ""))
    assert session.release_scratch(spark) == 1
    assert not os.path.exists(made[0].replace("file:", "")) and os.path.isdir(keep)
