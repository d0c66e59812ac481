"""Entity parsing, descriptions and lookups on small hand-made exports (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import entities as ent
from sitepulse.operators import lookups
from sitepulse.plans import entity_jobs
from tests.conftest import sf_dir

T0 = dt.datetime(2026, 3, 1)
T1 = dt.datetime(2026, 3, 2)

DOC_A_OLD = {"id": "urn:a", "type": "Device", "name": "Old", "temperature_2": {"type": "Property", "value": 1}}
DOC_A = {
    "@context": "ctx", "id": "urn:a", "type": "Device", "createdAt": "2024-01-01T00:00:00.000Z",
    "name": {"type": "Property", "value": "Probe é"},
    "containedIn": {"type": "Relationship", "object": "urn:space:1"},
    "location": {"type": "GeoProperty", "value": {"type": "Point", "coordinates": [1.25, 43.5]}},
    "temperature_2": {"type": "Property", "value": 21.5, "observedAt": None, "modifiedAt": "m2"},
    "temperature_1": {"type": "Property", "value": 4512.0, "createdAt": "c1"},
    "relativeHumidity": {"type": "Property", "value": True},
    "CO2Level": {"type": "Property", "value": [40]},
}
DOC_B = {"id": "urn:b", "type": "Device", "name": "Plain", "location": {"type": "GeoProperty",
         "value": {"type": "Point", "coordinates": []}}, "mode": {"type": "Property", "value": "eco"}}


def lines(spark, extra=()):
    rows = [(json.dumps(DOC_A_OLD), T0), (json.dumps(DOC_A, ensure_ascii=True), T1),
            (json.dumps(DOC_B, ensure_ascii=False), T0), ('{"id": "urn:c", "type": "Dev', T1),
            ('{"id": 5}', T1), ("[1, 2]", T1), *extra]
    return spark.createDataFrame(rows, "doc string, fetched_at timestamp")


def test_entity_columns_and_quarantine(spark):
    df = lines(spark)
    cols = {r["oid"]: r for r in ent.entity_columns(ent.valid_lines(df)).collect() if r["fetched_at"] == T1}
    a = cols["urn:a"]
    assert (a["name"], a["contained_in"], a["longitude"], a["latitude"], a["n_keys"]) == \
        ("Probe é", "urn:space:1", 1.25, 43.5, len(DOC_A))
    assert ent.invalid_lines(df).count() == 3


def test_current_entity_is_latest(spark):
    cur = {r["oid"]: r["fetched_at"] for r in ent.current_entities(lines(spark)).collect()}
    assert cur == {"urn:a": T1, "urn:b": T0}


def test_attributes_keep_document_order(spark):
    attrs = ent.entity_attributes(ent.current_entities(lines(spark))).where(F.col("oid") == "urn:a")
    got = [(r["pos"], r["key"], r["kind"]) for r in attrs.orderBy("pos").collect()]
    keys = list(DOC_A)
    expected = [(i, k) for i, k in enumerate(keys) if k not in ("id", "type", "createdAt")]
    assert [(p, k) for p, k, _ in got] == expected
    values = {r["key"]: r for r in attrs.collect()}
    assert json.loads(values["temperature_2"]["value_json"]) == 21.5
    assert values["temperature_2"]["observed_at"] is None
    assert values["@context"]["value_json"] is None and values["@context"]["kind"] is None
    assert values["containedIn"]["kind"] == "Relationship"


def test_descriptors_and_thing(spark):
    cur = ent.current_entities(lines(spark))
    attrs = ent.entity_attributes(cur)
    types = {r["pid"]: r["value_type"] for r in ent.attribute_descriptors(attrs)
             .where(F.col("oid") == "urn:a").collect()}
    assert types == {"name": "string", "temperature_2": "double", "temperature_1": "integer",
                     "relativeHumidity": "boolean", "CO2Level": "string"}
    gps = ent.gps_descriptors(cur).collect()
    assert [(r["oid"], r["pos"], r["pid"], r["static_value"]) for r in gps] == \
        [("urn:a", 0, "longitude", 1.25), ("urn:a", 1, "latitude", 43.5)]
    things = {r["oid"]: r for r in ent.thing_descriptions(cur).collect()}
    a = things["urn:a"]
    assert [p["pid"] for p in a["properties"]] == \
        ["name", "temperature_2", "temperature_1", "relativeHumidity", "CO2Level", "longitude", "latitude"]
    assert a["properties"][0]["href"] == "/objects/{oid}/properties/{pid}"
    assert [loc["location_id"] for loc in a["located_in"]] == \
        ["urn:space:1", None, "http://dbpedia.org/resource/France"]
    b = things["urn:b"]
    assert [p["pid"] for p in b["properties"]] == ["mode"] and b["located_in"][0]["location_id"] is None
    assert (a["type"], a["version"], a["actions"], a["events"]) == ("core:Device", "0.1", [], [])


def test_lookup_rules(spark):
    cur = ent.current_entities(lines(spark))
    requests = spark.createDataFrame(
        [(1, "urn:a", "temperature"), (2, "urn:a", "relative humidity"), (3, "urn:a", "co level"),
         (4, "urn:a", "pressure"), (5, "urn:missing", "temperature"), (6, "urn:a", "temperature_1"),
         (7, "urn:a", " temperature"), (8, "URN:A", "mode"), (9, "urn:a", "id"), (10, "urn:a", "name"),
         (11, "urn:a", "temperature")],
        "request_id long, oid string, pid string").withColumn("requested_at", F.current_timestamp())
    answers = {r["request_id"]: r for r in lookups.answer_requests(cur, requests).collect()}
    assert answers[1]["matched_key"] == "temperature_2" and answers[1]["timestamp"] == "m2"
    assert answers[2]["matched_key"] == "relativeHumidity"
    assert answers[3]["matched_key"] == "CO2Level"
    assert answers[4]["status"] == "property_not_found"
    assert answers[5]["status"] == "entity_not_found"
    assert answers[6]["matched_key"] == "temperature_1" and answers[6]["timestamp"] == "c1"
    assert answers[7]["status"] == "property_not_found"
    assert answers[8]["status"] == "entity_not_found"
    assert answers[9]["status"] == "property_not_found"
    assert answers[10]["status"] == "ok" and answers[10]["value_json"] == '"Probe é"'
    assert answers[11]["matched_key"] == "temperature_2"


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_lookup_partition_law(spark, sample):
    data = sf_dir(sample)
    resolved = entity_jobs.resolve_property_lookups(spark, data).select("oid", "pid")
    missing = entity_jobs.unresolved_lookups(spark, data).select("oid", "pid")
    pairs = spark.read.parquet(f"{data}/lookup_requests.parquet").select("oid", "pid").distinct()
    assert resolved.join(missing, ["oid", "pid"]).count() == 0
    assert resolved.union(missing).exceptAll(pairs).count() == 0
    assert pairs.exceptAll(resolved.union(missing)).count() == 0
    rate = entity_jobs.lookup_hit_rate_by_property(spark, data).collect()
    assert all(r["n_ok"] + r["n_property_not_found"] + r["n_entity_not_found"] == r["n_requests"]
               for r in rate)


def _brute_force_resolve(docs, requests):
    """Plain-Python statement of the lookup rule over collected rows."""
    import re

    def norm(k):
        k = re.sub(r"[_0-9]", "", k)
        k = re.sub(r"([a-z])([A-Z])", r"\1 \2", k)
        k = re.sub(r"([A-Z])([A-Z][a-z])", r"\1 \2", k)
        return " ".join(re.sub(r"[^A-Za-z]+", " ", k).split()).lower()

    latest = {}
    for doc, fetched in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            if obj["id"] not in latest or fetched > latest[obj["id"]][1]:
                latest[obj["id"]] = (obj, fetched)
    out = {}
    for oid, pid in requests:
        if oid not in latest:
            continue
        obj = latest[oid][0]
        keys = [k for k in obj if k not in ("id", "type", "createdAt")]
        hit = pid if pid in keys else next((k for k in keys if norm(k) == pid.lower()), None)
        if hit is not None:
            attr = obj[hit]
            members = attr if isinstance(attr, dict) else {}
            value = json.dumps(members["value"]) if "value" in members else None
            stamp = next((members[t] for t in ("observedAt", "modifiedAt", "createdAt")
                          if members.get(t) is not None), "")
            out[(oid, pid)] = (hit, value, stamp)
    return out


def test_resolve_matches_brute_force(spark):
    data = sf_dir("sf0.01")
    docs = [(r["doc"], r["fetched_at"]) for r in spark.read.parquet(f"{data}/entity_docs.parquet").collect()]
    reqs = {(r["oid"], r["pid"]) for r in spark.read.parquet(f"{data}/lookup_requests.parquet").collect()}
    want = _brute_force_resolve(docs, reqs)
    got = {(r["oid"], r["pid"]): (r["matched_key"], r["value_json"], r["timestamp"])
           for r in entity_jobs.resolve_property_lookups(spark, data).collect()}
    assert got.keys() == want.keys()
    for k, (key, value, stamp) in want.items():
        assert got[k][0] == key and got[k][2] == stamp
        assert (None if got[k][1] is None else json.loads(got[k][1])) == \
            (None if value is None else json.loads(value))


def test_snapshot_upsert_order_free(spark, scratch):
    from sitepulse.sinks.snapshots import upsert_entities
    df = lines(spark)
    newer = df.where(F.col("fetched_at") == T1)
    older = df.where(F.col("fetched_at") == T0)
    upsert_entities(spark, newer, f"{scratch}/a")
    upsert_entities(spark, older, f"{scratch}/a")
    final = upsert_entities(spark, newer, f"{scratch}/a")
    once = upsert_entities(spark, df, f"{scratch}/b")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, once.collect()))
    assert {r["oid"]: r["fetched_at"] for r in final.collect()} == {"urn:a": T1, "urn:b": T0}


def test_adapter_documents_round_trip(spark, scratch):
    from sitepulse.sinks.adapter import read_documents, write_adapter_documents
    things = entity_jobs.thing_descriptions(spark, sf_dir("sf0.01"))
    n = things.count()
    for buckets in (1, 8):
        counts = write_adapter_documents(things, f"{scratch}/b{buckets}", "SmartBuilding-adapter", buckets)
        assert counts.agg(F.sum("n_things")).first()[0] == n
        docs = [json.loads(r["value"]) for r in read_documents(spark, f"{scratch}/b{buckets}").collect()]
        oids = [t["oid"] for d in docs for t in d["thing-descriptions"]]
        assert sorted(oids) == sorted(r["oid"] for r in things.collect())
        assert all(d["adapter-id"] == "SmartBuilding-adapter" for d in docs)
    assert counts.count() <= 8


def test_export_files_lines_and_array(spark, scratch):
    from sitepulse.sources.entities import read_entity_export
    docs = [json.dumps(DOC_A), json.dumps(DOC_B, ensure_ascii=False)]
    with open(f"{scratch}/export.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(docs) + "\n")
    import os
    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/export.json", "w", encoding="utf-8") as f:
        f.write("[\n" + ",\n".join(docs) + "\n]")
    for lines in (read_entity_export(spark, f"{scratch}/export.jsonl"),
                  read_entity_export(spark, f"{scratch}/dump", layout="array")):
        things = {r["oid"]: r for r in ent.thing_descriptions(ent.current_entities(lines)).collect()}
        assert set(things) == {"urn:a", "urn:b"}
        assert [p["pid"] for p in things["urn:a"]["properties"]][:2] == ["name", "temperature_2"]
        assert lines.where(F.col("fetched_at").isNull()).count() == 0


def test_one_adapter_document_holds_any_number_of_things(spark, scratch):
    from sitepulse.sinks.adapter import read_documents, write_adapter_documents
    one = entity_jobs.thing_descriptions(spark, sf_dir("sf0.001")).limit(1)
    things = one.drop("oid").crossJoin(spark.range(25_000).select(F.format_string("urn:%06d", "id").alias("oid")))
    counts = write_adapter_documents(things.select(*one.columns), f"{scratch}/large", "adapter", buckets=1)
    assert [tuple(r) for r in counts.collect()] == [(0, 25_000)]
    (document,) = read_documents(spark, f"{scratch}/large").collect()
    oids = [t["oid"] for t in json.loads(document["value"])["thing-descriptions"]]
    assert oids == [f"urn:{i:06d}" for i in range(25_000)]


@pytest.mark.parametrize("doc, valid", [
    ('{"id":"a"}', True), (' {"id":"a"} ', True), ('{"id":"a","x":{"y":1,"y":2}}', True),
    ('{"id":"a"} trailing', False), ('{"id":"a"}{"id":"b"}', False), ('{"id":"a"}] x', False), ('{"id":"a"},{}', False)])
def test_entity_lines_are_exactly_one_object(spark, doc, valid):
    lines = spark.createDataFrame([(doc, None)], "doc string, fetched_at timestamp")
    assert ent.valid_lines(lines).count() == valid


def _python_attributes(docs):
    """Plain-Python statement of the attribute explode over the latest valid line per id."""
    latest = {}
    for doc, fetched in docs:
        try:
            keys = json.loads(doc, object_pairs_hook=lambda pairs: [k for k, _ in pairs])
            obj = json.loads(doc)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ident = obj.get("id")
        if isinstance(ident, str) and (ident not in latest or fetched > latest[ident][2]):
            latest[ident] = (keys, obj, fetched)
    out = {}
    for oid, (keys, obj, _) in latest.items():
        for pos, key in enumerate(keys):
            if key in ("id", "type", "createdAt"):
                continue
            attr = obj[key]
            members = attr if isinstance(attr, dict) else None
            kind = members.get("type") if members and isinstance(members.get("type"), str) else None
            value = json.dumps(members["value"]) if members and "value" in members else None
            times = [members.get(k) if members else None for k in ("observedAt", "modifiedAt", "createdAt")]
            out[(oid, pos)] = (key, kind, value, *times)
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_attributes_match_python(spark, sample):
    data = sf_dir(sample)
    docs = [(r["doc"], r["fetched_at"]) for r in spark.read.parquet(f"{data}/entity_docs.parquet").collect()]
    want = _python_attributes(docs)
    got = {(r["oid"], r["pos"]): (r["key"], r["kind"], r["value_json"], r["observed_at"],
                                  r["modified_at"], r["created_at"])
           for r in entity_jobs.entity_attributes(spark, data).collect()}
    assert got.keys() == want.keys()

    def norm(v):
        return None if v is None else json.loads(v, object_pairs_hook=dict)

    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2] and g[3:] == w[3:], (k, g, w)
        assert norm(g[2]) == norm(w[2]), (k, g[2], w[2])



def _python_things(docs):
    """Plain-Python statement of a thing description per current entity."""
    latest = {}
    for doc, fetched in docs:
        try:
            keys = json.loads(doc, object_pairs_hook=lambda pairs: [k for k, _ in pairs])
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            if obj["id"] not in latest or fetched > latest[obj["id"]][2]:
                latest[obj["id"]] = (keys, obj, fetched)

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    def vtype(v):
        if number(v):
            return "integer" if float(v) == int(v) else "double"
        return "boolean" if isinstance(v, bool) else "string"

    out = {}
    for oid, (keys, obj, _) in latest.items():
        props = []
        for k in keys:
            a = obj[k]
            if k not in ("id", "type", "createdAt") and isinstance(a, dict) and a.get("type") == "Property":
                props.append((k, k, vtype(a.get("value")), None))
        loc = obj.get("location")
        val = loc.get("value") if isinstance(loc, dict) else None
        coords = val.get("coordinates") if isinstance(val, dict) else None
        if isinstance(coords, list) and len(coords) >= 2 and number(coords[0]) and number(coords[1]):
            props += [("longitude", "adapters:GPSLongitude", "double", float(coords[0])),
                      ("latitude", "adapters:GPSLatitude", "double", float(coords[1]))]
        name = obj.get("name")
        if not isinstance(name, str):
            name = name.get("value") if isinstance(name, dict) and isinstance(name.get("value"), str) else None
        space = obj.get("containedIn")
        space = space.get("object") if isinstance(space, dict) and isinstance(space.get("object"), str) else None
        out[oid] = (name, space, props)
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_thing_descriptions_match_python(spark, sample):
    data = sf_dir(sample)
    docs = [(r["doc"], r["fetched_at"]) for r in spark.read.parquet(f"{data}/entity_docs.parquet").collect()]
    want = _python_things(docs)
    got = {r["oid"]: (r["name"], r["located_in"][0]["location_id"],
                      [(p["pid"], p["monitors"], p["value_type"], p["static_value"]) for p in r["properties"]])
           for r in entity_jobs.thing_descriptions(spark, data).collect()}
    assert got == want


def test_adapter_document_shape(spark, scratch):
    from sitepulse.sinks.adapter import read_documents, write_adapter_documents
    cur = ent.current_entities(lines(spark))
    write_adapter_documents(ent.thing_descriptions(cur), scratch, "SmartBuilding-adapter", 1)
    doc = json.loads(read_documents(spark, scratch).first()["value"])
    things = {t["oid"]: t for t in doc["thing-descriptions"]}
    a = things["urn:a"]
    assert a["located-in"][1] == {"location_type": "s4city:City", "label": "Toulouse"}
    first = a["properties"][0]
    assert first["read_link"]["href"] == "/objects/{oid}/properties/{pid}"
    assert "static-value" not in first["read_link"]
    assert first["read_link"]["output"]["field"][0] == {"name": "property", "schema": {"type": "string"}}
    assert first["read_link"]["output"]["field"][2]["schema"]["type"] == "string"
    lon, lat = a["properties"][-2:]
    assert lon["read_link"]["static-value"] == {"longitude_value": 1.25}
    assert lat["read_link"]["output"]["field"] == [
        {"name": "latitude_value", "predicate": "core:value", "schema": {"type": "double"}}]
    assert lat["monitors"] == "adapters:GPSLatitude"


def _python_history(docs):
    """Plain-Python statement of attribute changes between consecutive exports."""
    versions = {}
    for doc, fetched in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            versions.setdefault(obj["id"], {})[fetched] = obj

    def held(a):
        if isinstance(a, dict):
            return a["value"] if "value" in a else a.get("object", ("absent",))
        return a

    out = set()
    for oid, by_time in versions.items():
        times = sorted(by_time)
        for prev_t, t in zip(times, times[1:]):
            old = {k: v for k, v in by_time[prev_t].items() if k not in ("id", "type", "createdAt")}
            new = {k: v for k, v in by_time[t].items() if k not in ("id", "type", "createdAt")}
            for k in new.keys() - old.keys():
                out.add((oid, k, t, "added"))
            for k in old.keys() - new.keys():
                out.add((oid, k, t, "removed"))
            for k in new.keys() & old.keys():
                if held(new[k]) != held(old[k]):
                    out.add((oid, k, t, "changed"))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_attribute_history_matches_python(spark, sample):
    data = sf_dir(sample)
    raw = spark.read.parquet(f"{data}/entity_docs.parquet")
    docs = [(r["doc"], r["fetched_at"]) for r in raw.collect()]
    # the rule is stated per export; lines repeated within one export must be identical copies
    per_export = {}
    for doc, t in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            per_export.setdefault((obj["id"], t), set()).add(json.dumps(obj, sort_keys=True))
    assert all(len(v) == 1 for v in per_export.values())
    want = _python_history(docs)
    got = {(r["oid"], r["key"], r["fetched_at"], r["change"])
           for r in entity_jobs.entity_attribute_history(spark, data).collect()}
    assert got == want
