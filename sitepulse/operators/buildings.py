"""Figures and data sets for whole buildings, put together from readings, polled values and messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.json_values import is_json_number, json_member, json_number, json_string, parse_json_text
from sitepulse.functions.messages import message_key_parts
from sitepulse.functions.times import utc_date, window_start
from sitepulse.operators import detection
from sitepulse.operators.bridge import MEASURE_MAP, with_message_reason
from sitepulse.operators.joins import join_small, materialize

DEVICE_PREFIX = "urn:ngsi-ld:Device:"
HOUR = 3600
COMBINED_SERIES = ("source", "device_type", "sensor")


# ---------------------------------------------------------------- dashboard

def fault_dashboard(marked: DataFrame) -> DataFrame:
    """Devices and readings per day, and how many were flagged, for each floor, each building and the site.

    Building and floor are the first two parts of the device name, such as
    ``bldg01-fl02-temp-0000001``; other names count under null.  Readings are
    first reduced to one row per device and day.  A device has one place, so
    counting these rows counts distinct devices at every level.
    """
    parts = F.split("name", "-")
    placed = (F.size(parts) > 1) & F.get(parts, 0).rlike(r"^bldg[0-9]{2}\z")
    per_device = (marked.where(F.col("ts").isNotNull()).groupBy(utc_date("ts").alias("day"), F.lower(F.trim("device_id")).alias("name"))
                  .agg(F.count("*").alias("n"), F.count_if("is_anomaly").alias("flagged"))
                  .withColumn("building", F.when(placed, F.get(parts, 0)))
                  .withColumn("floor", F.when(placed, F.get(parts, 1))))
    level = F.when(F.grouping("building") == 1, "site").when(F.grouping("floor") == 1, "building").otherwise("floor")
    return (per_device.groupingSets([["day", "building", "floor"], ["day", "building"], ["day"]], "day", "building", "floor")
            .agg(level.alias("level"), F.count("name").alias("n_devices"),
                 F.count_if(F.col("name").isNotNull() & (F.col("flagged") > 0)).alias("n_faulty_devices"),
                 F.sum("n").alias("n_readings"), F.sum("flagged").alias("n_flagged"))
            .select("day", "level", "building", "floor", "n_devices", "n_faulty_devices", "n_readings", "n_flagged"))


# ---------------------------------------------------------------- data sets for fault models

def polled_readings(updates: DataFrame, measure_map: Mapping[str, str] = MEASURE_MAP) -> DataFrame:
    """Polled values of the mapped properties that are JSON numbers, as readings."""
    sensor = F.create_map(*[F.lit(x) for pair in measure_map.items() for x in pair])[F.col("pid")]
    numbers = updates.where(F.col("pid").isin(*measure_map)).select(
        "oid", sensor.alias("sensor"), "ts", json_number(parse_json_text("value_json")).alias("value"))
    return numbers.where("value IS NOT NULL")


def combined_dataset(stored: DataFrame, polled: DataFrame, published: DataFrame, inventory: DataFrame) -> DataFrame:
    """Readings of three sources, each once, with the device's type from the inventory and a z-score.

    ``stored`` and ``published`` are readings by device id and entity id,
    ``polled`` readings by entity id.  A series is one source, type and measure;
    devices of unknown type form one.  Series that hold a single value have no score.
    """
    def source(name: str, readings: DataFrame, oid: Column) -> DataFrame:
        return readings.select(F.lit(name).alias("source"), oid.alias("oid"), "sensor", "ts", "value")

    rows = (source("stored", stored, F.concat(F.lit(DEVICE_PREFIX), "device_id"))
            .unionByName(source("polled", polled, F.col("oid")))
            .unionByName(source("published", published, F.col("device_id"))).distinct())
    types = inventory.groupBy("oid").agg(F.max("device_type").alias("device_type"))
    rows = materialize(join_small(rows, types, ["oid"], how="left", name="device-types"), "combined-readings")
    # partial means of equal values can differ in the last digit, so their deviation isn't always 0
    stats = detection.series_stats(rows, COMBINED_SERIES).withColumn("stddev", F.expr("if(min_value < max_value, stddev, 0)"))
    return detection.zscores(rows, COMBINED_SERIES, stats).select("source", "oid", "device_type", "sensor", "ts", "value", "zscore")


def gap_free_hours(readings: DataFrame) -> DataFrame:
    """The mean of every hour of each device and measure; hours without readings lie on a straight line between others.

    Only one row per series and hour is ordered, however many readings it has.
    """
    hours = readings.groupBy("device_id", "sensor", window_start("ts", HOUR).alias("hour")).agg(
        F.avg("value").alias("value"), F.count("*").alias("n_readings"))
    series = Window.partitionBy("device_id", "sensor").orderBy("hour")
    steps = F.coalesce((F.unix_seconds(F.lead("hour").over(series)) - F.unix_seconds("hour")) / HOUR, F.lit(1)).cast("int")
    filled = (hours.select("*", steps.alias("steps"), F.lead("value").over(series).alias("next"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("step")))
    between = F.col("value") + (F.col("next") - F.col("value")) * F.col("step") / F.col("steps")
    return filled.select("device_id", "sensor", F.timestamp_seconds(F.unix_seconds("hour") + F.col("step") * HOUR).alias("hour"),
                         F.when(F.col("step") == 0, F.col("value")).otherwise(between).alias("value"),
                         F.when(F.col("step") == 0, F.col("n_readings")).otherwise(0).alias("n_readings"))


# ---------------------------------------------------------------- audit of published values

def comparable_json(v) -> Column:
    """A variant as text that is the same for equal JSON values: 21 and 21.0, or members in another order.

    Within lists and objects, numbers written with an exponent equal others only up to ten million.
    """
    whole = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?![\dE])'  # texts stay as they are
    number = F.coalesce(F.try_variant_get(v, "$", "decimal(38,18)").cast("string"), F.try_variant_get(v, "$", "double").cast("string"))
    return F.when(is_json_number(v), number).otherwise(F.regexp_replace(F.to_json(v), whole, "$1$2"))


def published_values(messages: DataFrame) -> DataFrame:
    """Each property value in valid messages, copies of a message counted once; a missing value is JSON null."""
    checked = with_message_reason(messages.select("key", "topic", "value", "ts").distinct())
    items = F.when(F.col("reason").isNull(), F.try_variant_get(F.col("__v"), "$.data", "array<variant>"))
    entries = checked.select(F.get(message_key_parts(F.col("key")), 3).alias("oid"), "ts", F.explode(items).alias("item"))
    return (entries.select("oid", json_string(json_member("item", "$.property")).alias("pid"), "ts",
                           F.coalesce(comparable_json(json_member("item", "$.value")), F.lit("null")).alias("published"))
            .where("pid IS NOT NULL"))


def audit_published(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """How often each property was published with the value current at that time, and how often with another.

    The current value is the latest update until then.  Values are put in order
    within one hour of one property; each hour starts with the value that the
    hours before it left, so a busy device's history is never sorted as a whole.
    """
    current = F.coalesce(comparable_json(parse_json_text("value_json")), F.concat(F.lit("not JSON: "), "value_json"))
    known = (updates.where("ts IS NOT NULL").groupBy("oid", "pid", "ts").agg(F.max(F.struct("seq", "value_json")).alias("u"))
             .select("oid", "pid", "ts", F.col("u.value_json").alias("value_json"))
             .select("oid", "pid", "ts", current.alias("current")))
    rows = materialize(published_values(messages).unionByName(known, allowMissingColumns=True)
                       .withColumn("hour", window_start("ts", HOUR)), "published-and-known")
    last = F.max_by("current", F.when(F.col("current").isNotNull(), F.col("ts")))
    before = Window.partitionBy("oid", "pid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("oid", "pid", "hour").agg(last.alias("last"))
              .select("oid", "pid", "hour", F.last("last", ignorenulls=True).over(before).alias("current")))
    until = (Window.partitionBy("oid", "pid", "hour").orderBy(F.col("ts").asc_nulls_first(), F.col("published").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    both = rows.unionByName(starts, allowMissingColumns=True).withColumn("current", F.last("current", ignorenulls=True).over(until))
    same = F.col("published") == F.col("current")
    return both.where("published IS NOT NULL").groupBy("oid", "pid").agg(
        F.count("*").alias("n_published"), F.count_if(same).alias("n_current"), F.count_if(~same).alias("n_outdated"),
        F.count_if(F.col("current").isNull()).alias("n_unknown"))
