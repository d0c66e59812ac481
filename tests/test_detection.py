import math

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import detection
from sitepulse.operators.events import to_readings

SCHEMA = "event_id string, device_id string, device_type string, ts timestamp, sensor string, value double"


def readings(spark, series):
    rows = []
    for name, values in series.items():
        for i, v in enumerate(values):
            rows.append((f"{name}-{i}", f"dev-{name}", name, None, "temp", v))
    return spark.createDataFrame(rows, SCHEMA)


def by_type(df, column):
    out = {}
    for r in df.collect():
        out.setdefault(r["device_type"], []).append(r[column])
    return out


def test_edge_series(spark):
    series = {
        "spike": [10.0] * 9 + [40.0],
        "dip": [10.0] * 9 + [0.0],
        "tie_up": [10.0, 10.0, 10.0, 10.0, 15.0],
        "tie_down": [10.0, 10.0, 10.0, 10.0, 5.0],
        "few": [1.0, 1.0, 1.0, 1000.0],
        "flat": [0.1, 0.1, 0.1],
    }
    df = readings(spark, series)
    stats = {r["device_type"]: r for r in detection.series_stats(df).collect()}
    assert stats["spike"]["mean"] == pytest.approx(13) and stats["spike"]["stddev"] == pytest.approx(9)
    marked = detection.mark_spikes(detection.zscores(df))
    flagged = by_type(marked.where("is_anomaly"), "direction")
    assert flagged["spike"] == ["spike"]
    assert flagged["dip"] == ["dip"]
    assert "few" not in flagged and "flat" not in flagged
    assert by_type(marked.where(F.col("device_type") == "flat"), "zscore")["flat"] == [None] * 3
    # exact thresholds are inclusive; the last bit of z may depend on row order
    z_up = max(by_type(marked, "zscore")["tie_up"])
    assert abs(z_up - 2) < 1e-9
    limits = {r["device_type"]: r for r in detection.control_limits(detection.series_stats(df)).collect()}
    assert limits["spike"]["upper_limit"] == pytest.approx(31)
    assert limits["spike"]["lower_limit"] == pytest.approx(-5)
    ranges = {r["device_type"]: r for r in detection.value_range(detection.series_stats(df)).collect()}
    assert (ranges["spike"]["range_low"], ranges["spike"]["range_high"]) == pytest.approx((7, 43))


def test_flags_use_exact_thresholds(spark):
    scored = spark.createDataFrame(
        [(2.0, 5.0), (-2.0, 6.0), (1.9999, 7.0), (None, 8.0), (3.0, 0.0)], "zscore double, value double")
    got = [(r["is_anomaly"], r["direction"], r["spike"]) for r in detection.mark_spikes(scored).collect()]
    assert got == [(True, "spike", 5.0), (True, "dip", 6.0), (False, None, 0.0), (False, None, 0.0),
                   (True, "spike", 0.0)]


def test_fault_report_zero_valued_dip(spark):
    df = readings(spark, {"dip": [10.0] * 9 + [0.0]})
    stats = detection.series_stats(df)
    report = detection.fault_report(detection.mark_spikes(detection.zscores(df)), stats).first()
    assert (report["n_spikes"], report["n_dips"], report["has_nonzero_spike"]) == (0, 1, False)


def test_readings_drop_non_finite(spark):
    events = spark.createDataFrame(
        [("e1", "d", "t", None, 7.0, None, float("nan"), float("inf"))],
        "event_id string, device_id string, device_type string, ts timestamp, "
        "temp double, hum double, lum double, nrj double")
    got = [(r["sensor"], r["value"]) for r in to_readings(events).collect()]
    assert got == [("temp", 7.0)]


def test_null_type_is_own_series(spark):
    df = readings(spark, {"a": [1.0, 2.0, 3.0]}).union(
        spark.createDataFrame([("n1", "x", None, None, "temp", 100.0),
                               ("n2", "x", None, None, "temp", 300.0)], SCHEMA))
    z = {r["event_id"]: r["zscore"] for r in detection.zscores(df).collect()}
    assert z["n1"] == pytest.approx(-1) and z["n2"] == pytest.approx(1)


def test_zscore_laws(spark):
    import os
    from sitepulse.plans import sensor_jobs
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    z = sensor_jobs.reading_zscores(spark, data)
    agg = z.where(F.col("zscore").isNotNull()).groupBy("device_type", "sensor").agg(
        F.avg("zscore").alias("m"), F.var_pop("zscore").alias("v"), F.count("*").alias("n"),
        F.max(F.abs("zscore")).alias("zmax"))
    for r in agg.collect():
        assert abs(r["m"]) < 1e-9 and abs(r["v"] - 1) < 1e-9
        assert r["zmax"] <= math.sqrt(r["n"] - 1) + 1e-9


def test_quartile_model_flags_far_outliers(spark):
    from sitepulse.operators import robust
    values = [float(v) for v in range(1, 101)] + [1000.0, -500.0]
    df = readings(spark, {"s": values})
    model = robust.train_quartile_model(df).first()
    srt = sorted(values)
    assert model["q1"] in srt and model["q1"] <= model["median"] <= model["q3"]
    flagged = robust.apply_quartile_model(df, robust.train_quartile_model(df)).collect()
    brute = [v for v in values if v > model["upper_fence"] or v < model["lower_fence"]]
    assert sorted(r["value"] for r in flagged) == sorted(brute) == [-500.0, 1000.0]
    assert {r["value"]: r["direction"] for r in flagged} == {1000.0: "spike", -500.0: "dip"}


def test_quartile_model_held_out_accuracy(spark):
    """Train on clean history, score held-out readings with injected faults (synthetic data)."""
    import random

    from sitepulse.operators import robust
    rng = random.Random(7)
    history, held_out, injected = [], [], set()
    for series, (mu, sigma) in {"temp": (21.0, 0.8), "hum": (45.0, 6.0), "lum": (300.0, 40.0)}.items():
        for i in range(3000):
            history.append((f"h-{series}-{i}", "d", "sensor", None, series, rng.gauss(mu, sigma)))
        for i in range(2000):
            v = rng.gauss(mu, sigma)
            if i % 50 == 0:
                v = mu + rng.choice((-1, 1)) * sigma * rng.uniform(8, 15)
                injected.add(f"t-{series}-{i}")
            held_out.append((f"t-{series}-{i}", "d", "sensor", None, series, v))
    model = robust.train_quartile_model(spark.createDataFrame(history, SCHEMA))
    flagged = {r["event_id"] for r in
               robust.apply_quartile_model(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    recall = len(flagged & injected) / len(injected)
    false_alarm = len(flagged - injected) / (len(held_out) - len(injected))
    assert recall == 1.0
    assert false_alarm < 0.001


def test_shuffle_join_fallback_matches_broadcast(spark, monkeypatch):
    """Above the broadcast bound the scores come from a shuffle join; results must not change.

    One device type holds a third of the readings, as a hot key would.
    """
    from sitepulse.operators import joins
    rows = []
    for i in range(3000):
        kind = "hot" if i % 3 == 0 else f"type{i % 40}"
        rows.append((f"e{i}", f"d{i % 17}", kind, None, "temp", float((i * 37) % 101)))
    df = spark.createDataFrame(rows, SCHEMA)
    broadcast = {r["event_id"]: r["zscore"] for r in detection.zscores(df).collect()}
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        shuffled_df = detection.zscores(df)
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
        shuffled = {r["event_id"]: r["zscore"] for r in shuffled_df.collect()}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled.keys() == broadcast.keys()
    for k, z in broadcast.items():
        assert (z is None and shuffled[k] is None) or abs(z - shuffled[k]) < 1e-12
