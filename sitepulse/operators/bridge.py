"""The publishing bridge as table operations.

The bridge lists registered devices and their readable properties, takes the
current value of each property, and publishes one JSON payload per device to
the IoT platform.  Here each step is a DataFrame: the catalogue, the latest
values (a keyed ``max_by``), a left join for one polling round, a per-device
ordered list, and the message columns a Kafka-style sink takes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sitepulse.functions.json_values import is_json_number, parse_json_text
from sitepulse.functions.messages import message_key, message_key_parts, payload_json, topic_event
from sitepulse.functions.times import utc_text
from sitepulse.operators.entities import coordinates

DEFAULT_TOPIC = "iot-2/evt/sensorData/fmt/json"
DEFAULT_DEVICE_TYPE = "device"
# Platform property names the analysis reads, and the measure column of each.
MEASURE_MAP = {"temperature_2": "temp", "relativeHumidity": "hum", "illuminance": "lum",
               "energyConsumed": "nrj"}


def catalogue(things: DataFrame) -> DataFrame:
    """One row per listed property of each registered thing, in list order.

    A thing without properties keeps one row with null ``pos`` and ``pid``,
    so it is still published (with an empty payload).
    """
    return (things.select("oid", F.posexplode_outer("properties").alias("pos", "p"))
            .select("oid", F.col("pos").cast("int").alias("pos"), F.col("p.pid").alias("pid")))


def first_reply_values(replies: DataFrame) -> DataFrame:
    """The answer of each logged reply: the first element of its message list."""
    first = F.get(F.col("message"), 0)
    return replies.select("oid", "pid", "received_at", first["timestamp"].alias("timestamp"),
                          first["value_json"].alias("value_json"))


def latest_values(updates: DataFrame) -> DataFrame:
    """Latest update per exact (oid, pid): greatest ts, then greatest seq.

    A partial ``max_by`` aggregate, so arrival order and redeliveries do not
    matter and a hot property is reduced on the map side.
    """
    best = updates.groupBy("oid", "pid").agg(
        F.max_by(F.struct("ts", "seq", "value_json"), F.struct("ts", "seq")).alias("u"))
    return best.select("oid", "pid", "u.ts", "u.seq", "u.value_json",
                       utc_text(F.col("u.ts")).alias("timestamp"))


def gps_values(entities: DataFrame) -> DataFrame:
    """Static longitude and latitude values of entities with a location point."""
    lon, lat = coordinates(F.col("doc_map"))
    coords = F.try_variant_get(F.col("doc_map")["location"], "$.value.coordinates", "variant")
    pairs = F.array(*[F.struct(F.lit(pid).alias("pid"),
                               F.to_json(F.try_variant_get(coords, f"$[{i}]", "variant")).alias("v"))
                      for i, pid in enumerate(("longitude", "latitude"))])
    return (entities.where(lon.isNotNull() & lat.isNotNull())
            .select("oid", F.explode(pairs).alias("g"))
            .select("oid", F.col("g.pid").alias("pid"), F.col("g.v").alias("value_json")))


def poll(cat: DataFrame, latest: DataFrame, gps: DataFrame) -> DataFrame:
    """One polling round: the current value of every catalogued property.

    Latest updates win; longitude and latitude fall back to the entity's
    coordinates.  Columns: oid, pos, pid, value_json, ts (of the update).
    """
    upd = latest.select("oid", "pid", F.col("value_json").alias("u_value"), F.col("ts").alias("u_ts"))
    g = gps.select("oid", "pid", F.col("value_json").alias("g_value"))
    joined = cat.join(upd, ["oid", "pid"], "left").join(g, ["oid", "pid"], "left")
    return joined.select("oid", "pos", "pid", F.coalesce("u_value", "g_value").alias("value_json"),
                         F.col("u_ts").alias("ts"))


def device_payloads(polled: DataFrame) -> DataFrame:
    """One payload per device: its values in catalogue order (``'null'`` when unknown).

    Grouping is per device, and a device's list is bounded by its catalogue.
    """
    entry = F.when(F.col("pos").isNotNull(), F.struct(
        "pos", F.coalesce("value_json", F.lit("null")).alias("value_json"),
        F.col("pid").alias("property")))
    grouped = polled.groupBy("oid").agg(F.sort_array(F.collect_list(entry)).alias("e"),
                                        F.max("ts").alias("ts"))
    data = F.transform("e", lambda x: F.struct(x["value_json"].alias("value_json"),
                                               x["property"].alias("property")))
    return grouped.select("oid", data.alias("data"), "ts")


def device_message_keys(things: DataFrame, org: str, device_type: str = DEFAULT_DEVICE_TYPE) -> DataFrame:
    """Each registered thing's platform client id."""
    return things.select("oid", message_key(F.lit(org), F.lit(device_type), F.col("oid")).alias("key"))


def payload_messages(payloads: DataFrame, org: str, device_type: str = DEFAULT_DEVICE_TYPE,
                     topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Platform messages (key, topic, value, ts) from device payloads."""
    return payloads.select(message_key(F.lit(org), F.lit(device_type), F.col("oid")).alias("key"),
                           F.lit(topic).alias("topic"), payload_json("data").alias("value"), "ts")


# ---------------------------------------------------------------- published messages

ENTRY_TYPE = "array<struct<value:variant,property:string>>"


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with the payload parsed once (``__v``) and its data list (``__data``).

    The list is cast straight to typed entries (value kept as a variant), so
    later steps read ``property`` and ``value`` without re-parsing.
    """
    v = messages.withColumn("__v", parse_json_text("value"))
    return v.withColumn("__data", F.try_variant_get(F.col("__v"), "$.data", ENTRY_TYPE))


def _reason(parsed: DataFrame):
    parts = message_key_parts(F.col("key"))
    good_key = ((F.size(parts) == 4) & (F.get(parts, 0) == "d") & (F.length(F.get(parts, 1)) > 0)
                & (F.length(F.get(parts, 2)) > 0) & (F.length(F.get(parts, 3)) > 0))
    return (F.when(F.col("value").isNull() | F.col("value").rlike(r"^\s*$"), F.lit("empty"))
            .when(F.col("__v").isNull(), F.lit("malformed"))
            .when(F.col("__data").isNull(), F.lit("no_data"))
            .when(~F.coalesce(good_key, F.lit(False)), F.lit("bad_key")))


def with_message_reason(messages: DataFrame) -> DataFrame:
    """Messages with ``reason``: the first check a message fails, null when it can be read.

    Checked in order: ``empty`` (empty or blank text), ``malformed`` (not
    JSON), ``no_data`` (not an object whose ``data`` member is a list) and
    ``bad_key`` (the key does not split into 'd', org, type and device id).
    """
    parsed = _parsed(messages)
    return parsed.withColumn("reason", _reason(parsed))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read, with the first failed check, for quarantine.

    Like :func:`message_events`, rows are emitted through ``inline`` so each
    payload is parsed once rather than again by a pushed-down filter.
    """
    checked = with_message_reason(messages).select("key", "topic", "ts", "reason")
    row = F.struct("key", "topic", "ts", "reason")
    none = F.array().cast(ArrayType(checked.select(row).schema[0].dataType))
    return checked.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row)).otherwise(none)))


def message_events(messages: DataFrame, measure_map: Mapping[str, str] = MEASURE_MAP) -> DataFrame:
    """Flat device events rebuilt from valid platform messages.

    Device type and id come from the key, the event type from the topic;
    each measure is the first payload entry with the mapped property name,
    when its value is a JSON number.  ``event_id`` is a digest of key and ts.

    Each payload is parsed once.  Valid messages are emitted by ``inline`` of
    a zero-or-one element array rather than by a filter, because Spark would
    push a filter on the validity check below the projection and parse every
    payload again to evaluate it.
    """
    parsed = with_message_reason(messages)

    def first_value(prop):
        return F.get(F.filter("__data", lambda e: e["property"] == prop), 0)["value"]

    # pick each measure's entry once, then type-check it in the next projection
    hits = parsed.select("key", "topic", "ts", "reason",
                         *[first_value(p).alias(f"__{c}") for p, c in measure_map.items()])
    parts = message_key_parts(F.col("key"))
    measures = [F.when(is_json_number(f"__{c}"), F.try_variant_get(f"__{c}", "$", "double")).alias(c)
                for c in measure_map.values()]
    event_id = F.sha2(F.concat(F.col("key"), F.lit("|"), F.unix_micros("ts").cast("string")), 256)
    event = F.struct(event_id.alias("event_id"), F.get(parts, 3).alias("device_id"),
                     F.get(parts, 2).alias("device_type"), topic_event("topic").alias("event_type"),
                     utc_text("ts").alias("timestamp"), F.col("ts"), *measures)
    none = F.array().cast(ArrayType(hits.select(event).schema[0].dataType))
    return hits.select(F.inline(F.when(F.col("reason").isNull(), F.array(event)).otherwise(none)))
