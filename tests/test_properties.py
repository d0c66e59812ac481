"""Property tests: invariants that must hold for any input, checked on generated series."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitepulse.operators import bridge, detection, profiling
from sitepulse.plans import bridge_jobs, entity_jobs
from tests.conftest import sf_dir

SCHEMA = "event_id string, device_id string, device_type string, ts timestamp, sensor string, value double"
BASE = dt.datetime(2026, 3, 2)

values = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
                  min_size=1, max_size=40)
slow = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, vals, scale=1.0, shift=0.0):
    rows = [(f"e{i}", f"d{i % 3}", "t", BASE + dt.timedelta(seconds=7 * i), "temp", v * scale + shift)
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMA)


@slow
@given(vals=values, scale=st.floats(min_value=0.01, max_value=100), shift=st.floats(-1e3, 1e3))
def test_flags_survive_rescaling_and_repartitioning(spark, vals, scale, shift):
    def flags(df):
        z = {r["event_id"]: r["zscore"] for r in detection.zscores(df).collect()}
        return {k: (v is not None and abs(abs(v) - 2) > 1e-6, v is not None and abs(v) >= 2)
                for k, v in z.items()}
    a, b = flags(frame(spark, vals)), flags(frame(spark, vals, scale, shift).repartition(5))
    for k in a:
        if a[k][0] and b[k][0]:
            assert a[k][1] == b[k][1]


@slow
@given(vals=values)
def test_rollup_bounds_and_counts(spark, vals):
    df = frame(spark, vals).repartition(3)
    for r in profiling.window_rollup(df).collect():
        assert r["min_value"] - 1e-9 * abs(r["min_value"]) <= r["avg_value"] <= \
            r["max_value"] + 1e-9 * abs(r["max_value"])
    coverage = profiling.series_coverage(df).agg(F.sum("n")).first()[0]
    assert coverage == len(vals)


def test_every_descriptor_resolves_to_itself(spark):
    data = sf_dir("sf0.01")
    pids = entity_jobs.attribute_descriptors(spark, data).select("oid", "pid")
    from sitepulse.operators import lookups
    cur = entity_jobs.current(spark, data)
    resolved = lookups.resolve(cur, pids)
    assert resolved.count() == pids.distinct().count()
    assert resolved.where(F.col("matched_key") != F.col("pid")).count() == 0


def test_payload_message_event_round_trip(spark):
    data = sf_dir("odd")
    payloads = bridge.device_payloads(bridge_jobs.polled_values(spark, data))
    msgs = bridge.payload_messages(payloads, "q7x2mf", "device").where(F.col("ts").isNotNull())
    evs = {r["device_id"]: r for r in bridge.message_events(msgs).collect()}
    for r in payloads.where(F.col("ts").isNotNull()).collect():
        ev = evs[r["oid"]]
        for prop, col in bridge.MEASURE_MAP.items():
            first = next((json.loads(e["value_json"]) for e in r["data"] if e["property"] == prop), None)
            expected = float(first) if isinstance(first, (int, float)) and not isinstance(first, bool) else None
            assert ev[col] == expected
