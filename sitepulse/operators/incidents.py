"""Faults over time and across devices: incidents, stuck sensors, isolation, reporting gaps.

One device may send a large share of all readings.  Readings are therefore
first reduced per device and stretch of time by grouped aggregates, and only
these few rows per device are put in order by a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.times import duration_seconds, utc_date, window_start
from sitepulse.operators.joins import join_small, materialize, spread

ENTITY_PREFIX = "urn:ngsi-ld:Device:"
HOUR = 3600


def fault_incidents(flagged: DataFrame, gap="30 minutes") -> DataFrame:
    """Flagged readings of a device and measure, joined while less than ``gap`` lies between them.

    Readings in one window as wide as the gap always belong together, so they
    are reduced to one row before incidents are formed.  Readings without a
    time belong to no incident.
    """
    seconds = duration_seconds(gap)
    parts = (flagged.where(F.col("ts").isNotNull())
             .groupBy("device_id", "sensor", window_start("ts", seconds).alias("part"))
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                  F.count_if(F.col("direction") == "spike").alias("n_spikes"),
                  F.count_if(F.col("direction") == "dip").alias("n_dips"),
                  F.max(F.abs("zscore")).alias("max_abs_zscore")))
    series = Window.partitionBy("device_id", "sensor").orderBy("part")
    pause = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(series))
    starts = parts.withColumn("starts", F.coalesce(pause >= seconds * 1_000_000, F.lit(True)).cast("int"))
    return (starts.withColumn("incident", F.sum("starts").over(series))
            .groupBy("device_id", "sensor", "incident")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("n_spikes").alias("n_spikes"), F.sum("n_dips").alias("n_dips"),
                 F.max("max_abs_zscore").alias("max_abs_zscore"))
            .drop("incident"))


def stuck_sensors(readings: DataFrame) -> DataFrame:
    """The longest stretch of successive times with one value, per device and measure.

    A time with differing values ends a stretch.  Stretches are formed within
    each day; of a day only the first, the last and the longest one can matter,
    and these are joined across days.
    """
    length = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    times = (readings.where(F.col("ts").isNotNull()).groupBy("device_id", "sensor", "ts")
             .agg(F.min("value").alias("low"), F.max("value").alias("high"))
             .select("device_id", "sensor", "ts", utc_date("ts").alias("day"),
                     F.when(F.col("low") == F.col("high"), F.col("low")).alias("held")))
    times = spread(times, "device_id", "sensor", "day")
    day = Window.partitionBy("device_id", "sensor", "day")
    changed = F.coalesce(F.col("held") != F.lag("held").over(day.orderBy("ts")), F.lit(True))
    stretches = (times.withColumn("changed", changed.cast("int"))
                 .withColumn("run", F.sum("changed").over(day.orderBy("ts")))
                 .groupBy("device_id", "sensor", "day", "run")
                 .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min("held").alias("value"),
                      F.count("*").alias("n_times")))
    kept = (stretches.withColumn("first", F.col("run") == F.min("run").over(day))
            .withColumn("last", F.col("run") == F.max("run").over(day))
            .withColumn("place", F.row_number().over(day.orderBy(length.desc(), "start_ts")))
            .where(F.col("first") | F.col("last") | (F.col("place") == 1)))
    series = Window.partitionBy("device_id", "sensor").orderBy("start_ts")
    goes_on = F.col("first") & F.lag("last").over(series) & (F.col("value") == F.lag("value").over(series))
    joined = (kept.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("stretch", F.sum("starts").over(series))
              .groupBy("device_id", "sensor", "stretch")
              .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                   F.min("value").alias("value"), F.sum("n_times").alias("n_times"))
              .where(F.col("n_times") > 1))
    best = joined.groupBy("device_id", "sensor").agg(
        F.min_by(F.struct("start_ts", "end_ts", "value", "n_times"), F.struct(-length, "start_ts")).alias("s"))
    return best.select("device_id", "sensor", "s.*")


def isolate_faults(marked: DataFrame, locations: DataFrame) -> DataFrame:
    """Whether a device's flagged hour is its own fault or shared by others in its space.

    ``marked`` holds all readings with their direction, ``locations`` the space
    (``contained_in``) of each current entity (``oid``).  The verdict is
    ``unknown`` without another device that reads the measure in that space and
    hour, ``shared`` when one of them is flagged in the same direction, else
    ``device``.
    """
    hours = (marked.where(F.col("ts").isNotNull())
             .groupBy("device_id", "sensor", window_start("ts", HOUR).alias("hour"))
             .agg(F.count_if(F.col("direction") == "spike").alias("spike"),
                  F.count_if(F.col("direction") == "dip").alias("dip"))
             .withColumn("entity_id", F.concat(F.lit(ENTITY_PREFIX), F.col("device_id"))))
    spaces = locations.select(F.col("oid").alias("entity_id"), F.col("contained_in").alias("space_id"))
    placed = join_small(hours, spaces, ["entity_id"], how="left", name="device-spaces")
    # devices without a space have no peers and are dealt out by their own id
    alone = F.when(F.col("space_id").isNull(), F.coalesce("device_id", F.lit("")))
    room = Window.partitionBy("space_id", alone, F.col("device_id").isNull(), "sensor", "hour")
    peers = placed.select(
        "*", (F.count("*").over(room) - 1).alias("n_peers"),
        *[(F.count_if(F.col(d) > 0).over(room) - 1).alias(f"{d}_peers") for d in ("spike", "dip")])
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(d).alias("n_flagged"),
                                        F.col(f"{d}_peers").alias("n_peers_flagged")) for d in ("spike", "dip")]))
    verdict = (F.when(F.col("n_peers") == 0, "unknown").when(F.col("f.n_peers_flagged") > 0, "shared")
               .otherwise("device"))
    return (peers.select("*", each.alias("f")).where(F.col("f.n_flagged") > 0)
            .select("device_id", "sensor", "f.direction", "hour", "space_id", "f.n_flagged", "n_peers",
                    "f.n_peers_flagged", verdict.alias("verdict")))


def reporting_coverage(events: DataFrame, things: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per device type and hour: registered devices that sent an event, and all registered ones.

    Hours run from the first to the last one with an event of a registered
    device, silent ones included.  Devices missing from the inventory count
    under a null type.
    """
    devices = things.select("oid").join(inventory.select("oid", "device_type"), "oid", "left")
    active = (events.where(F.col("ts").isNotNull())
              .select(F.concat(F.lit(ENTITY_PREFIX), F.col("device_id")).alias("oid"),
                      F.unix_seconds(window_start("ts", HOUR)).alias("hour")).distinct())
    reporting = materialize(active.join(devices, "oid").groupBy("device_type", "hour")
                            .agg(F.count("*").alias("n_reporting")), "reporting-devices")
    first, last = reporting.agg(F.min("hour"), F.max("hour")).first()
    hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"), F.lit(HOUR).cast("long"))
    grid = (devices.groupBy("device_type").agg(F.count("*").alias("n_registered"))
            .select("device_type", "n_registered", F.explode(hours).alias("hour")))
    found = reporting.select(F.col("device_type").alias("type"), F.col("hour").alias("at"), "n_reporting")
    return (grid.join(found, grid["device_type"].eqNullSafe(found["type"]) & (grid["hour"] == found["at"]), "left")
            .select("device_type", F.timestamp_seconds("hour").alias("hour"),
                    F.coalesce("n_reporting", F.lit(0)).cast("long").alias("n_reporting"), "n_registered"))
