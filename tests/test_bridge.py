"""Bridge jobs: catalogue, latest values, payloads, message keys, validation and events."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sitepulse.operators import bridge
from sitepulse.plans import bridge_jobs
from tests.conftest import sf_dir


def test_catalogue_keeps_empty_things(spark):
    things = spark.createDataFrame(
        [("a", "n", "core:Device", "x", [("p1", "p1"), ("p2", "p2"), ("p1", "p1")]),
         ("b", None, "core:Device", "x", []), ("c", None, "core:Device", "x", None)],
        "oid string, name string, type string, adapter_id string, "
        "properties array<struct<pid:string,monitors:string>>")
    got = sorted((r["oid"], r["pos"], r["pid"]) for r in bridge.catalogue(things).collect())
    assert got == [("a", 0, "p1"), ("a", 1, "p2"), ("a", 2, "p1"), ("b", None, None), ("c", None, None)]


def test_latest_values_ignore_arrival_order(spark):
    t = dt.datetime(2026, 3, 2, 10)
    ups = spark.createDataFrame(
        [(1, "o", "p", t, "1"), (3, "o", "p", t - dt.timedelta(hours=5), "3"), (2, "o", "p", t, "2"),
         (2, "o", "p", t, "2")], "seq long, oid string, pid string, ts timestamp, value_json string")
    r = bridge.latest_values(ups).first()
    assert (r["seq"], r["value_json"], r["timestamp"]) == (2, "2", "2026-03-02T10:00:00.000Z")


def test_payload_json_round_trip(spark):
    data = sf_dir("odd")
    payloads = {r["oid"]: r["data"] for r in bridge_jobs.device_payloads(spark, data).collect()}
    texts = {r["oid"]: r["value"] for r in bridge_jobs.payload_json(spark, data).collect()}
    assert payloads.keys() == texts.keys()
    for oid, entries in payloads.items():
        body = json.loads(texts[oid])
        assert [e["property"] for e in body["data"]] == [e["property"] for e in entries]
        assert [e["value"] for e in body["data"]] == [json.loads(e["value_json"]) for e in entries]


def test_poll_uses_gps_fallback(spark):
    data = sf_dir("sf0.001")
    polled = bridge_jobs.poll_catalogue_values(spark, data)
    gps = polled.where(F.col("pid").isin("longitude", "latitude") & F.col("value_json").isNotNull())
    assert gps.count() > 0
    cat = bridge_jobs.load_thing_catalogue(spark, data)
    assert polled.count() == cat.count()


def test_message_keys_invert(spark):
    keys = bridge_jobs.device_message_keys(spark, sf_dir("sf0.001"), org="q7x2mf").collect()
    for r in keys:
        parts = r["key"].split(":", 3)
        assert parts == ["d", "q7x2mf", "device", r["oid"]]


def test_message_validation_reasons(spark):
    # made-up messages covering each failure
    t = dt.datetime(2026, 3, 2)
    msgs = spark.createDataFrame([
        ("d:o:t:urn:x:1", "iot-2/evt/sensorData/fmt/json", "  ", t),
        ("d:o:t:urn:x:1", "iot-2/evt/sensorData/fmt/json", '{"data":[{"value":1,', t),
        ("d:o:t:urn:x:1", "iot-2/evt/sensorData/fmt/json", '{"data":{}}', t),
        ("d:o:t:urn:x:1", "iot-2/evt/sensorData/fmt/json", "[1]", t),
        ("x:o:t:id", "iot-2/evt/sensorData/fmt/json", '{"data":[]}', t),
        ("d::t:id", "iot-2/evt/sensorData/fmt/json", '{"data":[]}', t),
        ("d:o:t:urn:x:1", "iot-2/evt/status/fmt/json", '{"data":[]}', t),
        ("d:o:t:urn:x:1", "iot-2/evt/sensorData/fmt/json",
         '{"data":[{"value":"21","property":"temperature_2"},{"value":21.5,"property":"temperature_2"},'
         '{"value":40,"property":"relativeHumidity"}]}', t),
    ], "key string, topic string, value string, ts timestamp")
    reasons = [r["reason"] for r in bridge.invalid_messages(msgs).collect()]
    assert reasons == ["empty", "malformed", "no_data", "no_data", "bad_key", "bad_key"]
    evs = bridge.message_events(msgs).collect()
    assert len(evs) == 2
    assert evs[0]["event_type"] == "status" and evs[0]["device_id"] == "urn:x:1"
    assert (evs[1]["temp"], evs[1]["hum"], evs[1]["lum"]) == (None, 40.0, None)
    assert evs[0]["event_id"] == evs[1]["event_id"]


def test_events_and_quarantine_partition_messages(spark):
    data = sf_dir("odd")
    total = spark.read.parquet(f"{data}/device_messages.parquet").count()
    good = bridge_jobs.payloads_to_events(spark, data).count()
    bad = bridge_jobs.message_payload_validation(spark, data).count()
    assert good + bad == total and bad > 0


def test_write_messages_replaces_batch(spark, scratch):
    data = sf_dir("odd")
    src = spark.read.parquet(f"{data}/device_messages.parquet")
    bridge_jobs.write_device_messages(spark, data, output=scratch)
    again = bridge_jobs.write_device_messages(spark, data, output=scratch)
    cols = ["key", "topic", "value", "ts"]
    assert again.count() == src.count()
    assert again.select(cols).exceptAll(src.select(cols)).count() == 0


def _python_payloads(things, updates, docs):
    """Plain-Python statement of one polling round and the payload per device."""
    latest = {}
    for seq, oid, pid, ts, value in updates:
        key = (oid, pid)
        if key not in latest or (ts, seq) > latest[key][0]:
            latest[key] = ((ts, seq), value)
    entities = {}
    for doc, fetched in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            if obj["id"] not in entities or fetched > entities[obj["id"]][1]:
                entities[obj["id"]] = (obj, fetched)
    gps = {}
    for oid, (obj, _) in entities.items():
        loc = obj.get("location")
        coords = loc.get("value", {}).get("coordinates") if isinstance(loc, dict) and isinstance(
            loc.get("value"), dict) else None
        if isinstance(coords, list) and len(coords) >= 2 and all(
                isinstance(c, (int, float)) and not isinstance(c, bool) for c in coords[:2]):
            gps[(oid, "longitude")], gps[(oid, "latitude")] = coords[0], coords[1]
    out = {}
    for oid, props in things:
        entries = []
        for p in props or []:
            pid = p["pid"]
            if (oid, pid) in latest:
                value = json.loads(latest[(oid, pid)][1])
            else:
                value = gps.get((oid, pid))
            entries.append((pid, value))
        out[oid] = entries
    return out


def test_payloads_match_python(spark):
    data = sf_dir("odd")
    things = [(r["oid"], r["properties"]) for r in
              spark.read.parquet(f"{data}/registered_things.parquet").collect()]
    updates = [tuple(r) for r in spark.read.parquet(f"{data}/property_updates.parquet")
               .select("seq", "oid", "pid", "ts", "value_json").collect()]
    docs = [(r["doc"], r["fetched_at"]) for r in spark.read.parquet(f"{data}/entity_docs.parquet").collect()]
    want = _python_payloads(things, updates, docs)
    got = {r["oid"]: [(e["property"], json.loads(e["value_json"])) for e in r["data"]]
           for r in bridge_jobs.device_payloads(spark, data).collect()}
    assert got == want


def test_json_message_sink_keeps_text(spark, scratch):
    from sitepulse.sinks.messages import write_messages
    src = spark.read.parquet(f"{sf_dir('odd')}/device_messages.parquet")
    write_messages(src, scratch, 0, format="json")
    back = write_messages(src, scratch, 0, format="json")
    cols = ["key", "topic", "value", "ts"]
    assert back.count() == src.count()
    assert back.select(cols).exceptAll(src.select(cols)).count() == 0


def test_odd_entries_do_not_invalidate_a_message(spark):
    # made-up payloads whose entries have non-text properties or non-object shapes
    t = dt.datetime(2026, 3, 2)
    msgs = spark.createDataFrame([("d:o:t:x", "iot-2/evt/sensorData/fmt/json", v, t) for v in [
        '{"data":[{"property":{"a":1},"value":1},{"property":"temperature_2","value":21}]}',
        '{"data":[7,{"property":["x"],"value":1},{"property":"relativeHumidity","value":40}]}',
        '{"data":[{"property":"temperature_2","value":{"deep":[1,2]}}]}',
    ]], "key string, topic string, value string, ts timestamp")
    assert bridge.invalid_messages(msgs).count() == 0
    got = [(r["temp"], r["hum"]) for r in bridge.message_events(msgs).collect()]
    assert sorted(got, key=str) == sorted([(21.0, None), (None, 40.0), (None, None)], key=str)
