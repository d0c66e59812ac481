"""Dashboard, data sets and audit against DuckDB SQL, and small cases made up for the tests."""

import datetime as dt

import pytest

from sitepulse.operators import buildings
from sitepulse.plans import building_jobs as J
from sitepulse.plans import building_sql as S
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

CASES = [
    (J.building_fault_dashboard, S.FAULT_DASHBOARD_SQL),
    (J.combined_building_dataset, S.COMBINED_DATASET_SQL),
    (J.gap_free_building_dataset, S.GAP_FREE_DATASET_SQL),
    (J.published_value_audit, S.PUBLISHED_VALUE_AUDIT_SQL),
]
DAY = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample, job, sql):
    want = duck(sf_dir(sample)).execute(sql).fetchdf()
    assert len(want)
    assert_same(job(spark, sf_dir(sample)).toPandas(), want)


def test_levels_of_the_dashboard(spark):
    names = ["bldg01-fl01-temp-1", " BLDG01-fl01-temp-1 ", "bldg01-fl02-temp-2", "bldg1-fl01-x", "bldg07", None]
    rows = [(name, DAY, i == 1) for i, name in enumerate(names)]
    got = buildings.fault_dashboard(spark.createDataFrame(rows, "device_id string, ts timestamp, is_anomaly boolean")).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("floor", "bldg01", "fl01", 1, 1, 2, 1), ("floor", "bldg01", "fl02", 1, 0, 1, 0), ("floor", None, None, 2, 0, 3, 0),
        ("building", "bldg01", None, 2, 1, 3, 1), ("building", None, None, 2, 0, 3, 0), ("site", None, None, 4, 1, 6, 1)}


def test_hours_without_readings_lie_on_a_line(spark):
    rows = [("a", "temp", DAY + dt.timedelta(minutes=m), v) for m, v in [(5, 1.0), (50, 3.0), (190, 8.0)]]
    got = buildings.gap_free_hours(spark.createDataFrame(rows, "device_id string, sensor string, ts timestamp, value double"))
    assert [(r["value"], r["n_readings"]) for r in got.orderBy("hour").collect()] == [(2.0, 2), (4.0, 0), (6.0, 0), (8.0, 1)]


def test_audit_compares_values_not_their_spelling(spark):
    pairs = [("21", "21.0"), ("1e3", "1000"), ('{"a":1,"b":[2.0]}', '{"b": [2], "a": 1.0}'), ('"21"', "21"), ('"1.0"', '"1"'), ("null", "null")]
    updates = [(i, "dev:x", f"p{i}", DAY, old) for i, (old, _) in enumerate(pairs)]
    updates += [(90, "dev:x", "late", DAY + dt.timedelta(hours=9), "1"), (91, "dev:x", "p0", DAY + dt.timedelta(hours=5), "22")]
    data = ",".join(f'{{"property":"p{i}","value":{new}}}' for i, (_, new) in enumerate(pairs))
    value = f'{{"data":[{data},{{"property":"late","value":1}},{{"property":7,"value":1}}]}}'
    # the value of an earlier hour still counts three hours on; a copy of a message counts once
    messages = [("d:org:device:dev:x", "t", value, DAY + dt.timedelta(hours=h)) for h in (0, 3, 3, 6)]
    got = buildings.audit_published(spark.createDataFrame(messages, "key string, topic string, value string, ts timestamp"),
                                    spark.createDataFrame(updates, "seq long, oid string, pid string, ts timestamp, value_json string"))
    assert {r["pid"]: tuple(r)[2:] for r in got.collect()} == {
        "p0": (3, 2, 1, 0), "p1": (3, 3, 0, 0), "p2": (3, 3, 0, 0), "p3": (3, 0, 3, 0), "p4": (3, 0, 3, 0), "p5": (3, 3, 0, 0),
        "late": (3, 0, 0, 3)}
