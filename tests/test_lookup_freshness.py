"""Requests answered from the export that was current when they were made."""

import pytest

from sitepulse.operators import lookups
from sitepulse.plans import entity_jobs
from sitepulse.plans.entity_sql import ENTITY_CTE
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

EXPORT_TIMES_SQL = "WITH " + ENTITY_CTE + """
SELECT r.request_id, l.fetched_at, l.oid IS NULL AS unknown
FROM lookup_requests r ASOF LEFT JOIN lines l ON r.oid = l.oid AND timezone('UTC', r.requested_at) >= l.fetched_at"""


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_export_of_each_request(spark, sample):
    got = entity_jobs.lookup_answer_freshness(spark, sf_dir(sample))
    assert got.where("export_age_seconds < 0").count() == 0
    got = got.selectExpr("request_id", "fetched_at", "status = 'entity_not_found' AS unknown").toPandas()
    assert_same(got, duck(sf_dir(sample)).execute(EXPORT_TIMES_SQL).fetchdf())


def test_answers_follow_exports(spark):
    # exports and requests made up for the test
    doc = '{"id":"a","temp":{"type":"Property","value":%d,"observedAt":"2026-03-01T00:00:00.0Z"}}'
    lines = spark.createDataFrame([(doc % 1, "2026-03-01 10:00:00"), (doc % 2, "2026-03-03 10:00:00"), ("{", "2026-03-02 10:00:00")],
                                  "doc string, t string").selectExpr("doc", "cast(t AS timestamp) AS fetched_at")
    asked = ["2026-03-01 09:00:00", "2026-03-01 10:00:00", "2026-03-03 09:59:59.5", "2026-03-04 00:00:00"]
    requests = spark.createDataFrame([(i, "a", "temp", t) for i, t in enumerate(asked)], "request_id long, oid string, pid string, t string")
    requests = requests.selectExpr("request_id", "oid", "pid", "cast(t AS timestamp) AS requested_at")
    got = lookups.answers_at_request_time(lines, requests).orderBy("request_id").collect()
    assert [r["value_json"] for r in got] == [None, "1", "1", "2"]
    assert [r["export_age_seconds"] for r in got] == [None, 0.0, 172799.5, 50400.0]
    assert got[0]["status"] == "entity_not_found" and got[1]["value_age_seconds"] == 36000.0


def test_requests_for_one_entity_are_never_gathered(spark, monkeypatch):
    """Made-up requests, nearly all for one property: only lists of export times are put in order."""
    from sitepulse.operators import joins
    doc = '{"id":"%s","temp":{"type":"Property","value":%d}}'
    lines = spark.range(48).selectExpr("if(id % 2 = 0, 'hot', 'cold') AS oid", "id").selectExpr(
        "format_string('" + doc + "', oid, id) AS doc", "timestamp'2026-03-01' + make_interval(0, 0, 0, 0, cast(id AS int)) AS fetched_at")
    requests = spark.range(20_000).selectExpr(
        "id AS request_id", "if(id % 50 = 0, 'cold', 'hot') AS oid", "'temp' AS pid",
        "timestamp'2026-03-01' + make_interval(0, 0, 0, 0, 0, cast(id % 4000 AS int)) AS requested_at")
    got = lookups.answers_at_request_time(lines, requests)
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()  # lists and answers were written before
    small = {tuple(r) for r in got.collect()}
    assert len(small) == 20_000
    for r in got.sample(0.01, seed=1).collect():
        hour = r["request_id"] % 4000 // 60
        held = [h for h in range(48) if h <= hour and h % 2 == (r["oid"] == "cold")]
        assert r["value_json"] == (str(held[-1]) if held else None)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)  # too many to send to every task
    assert {tuple(r) for r in lookups.answers_at_request_time(lines, requests).collect()} == small
