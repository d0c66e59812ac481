"""Profiles of the event store: counts, coverage, window rollups and arrival delays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.times import duration_seconds, parse_event_time, utc_date, window_start
from sitepulse.operators.joins import spread

# Rollup widths the analysis offers, as (text, seconds).
ROLLUP_WIDTHS = ("30 seconds", "1 minute", "5 minutes", "1 hour")


def count_by_type(events: DataFrame) -> DataFrame:
    """Events per device type, events without measures included; null type is a group."""
    return events.groupBy("device_type").agg(F.count("*").alias("n_events"))


def count_by_device(events: DataFrame) -> DataFrame:
    """Events per device id as stored; null id is a group."""
    return events.groupBy("device_id").agg(F.count("*").alias("n_events"))


def device_types(events: DataFrame) -> DataFrame:
    """The distinct device types, null included."""
    return events.select("device_type").distinct()


def series_coverage(readings: DataFrame, by: str = "device_type") -> DataFrame:
    """Usable readings per series; series without readings are absent."""
    return readings.groupBy(by, "sensor").agg(F.count("*").alias("n"))


def window_rollup(readings: DataFrame, width="30 seconds") -> DataFrame:
    """Max, min and mean per device, measure and tumbling window (``ts`` = window start).

    ``width`` is seconds or text such as '1 minute'.  Readings without a time
    join no window.
    """
    return (readings.where(F.col("ts").isNotNull())
            .groupBy("device_id", "sensor", window_start("ts", duration_seconds(width)).alias("ts"))
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                 F.avg("value").alias("avg_value")))


def multi_width_rollups(readings: DataFrame, widths: Sequence[str] = ROLLUP_WIDTHS) -> DataFrame:
    """The window rollup at several widths in two aggregation passes.

    Readings are first reduced to partial aggregates (max, min, sum, count)
    on the finest grid that divides every width; each width is then rolled
    up from those partials, so the readings are shuffled once, not once per
    width.
    """
    pairs = [(text, duration_seconds(text)) for text in widths]
    base = reduce(gcd, [sec for _, sec in pairs])
    placed = readings.where(F.col("ts").isNotNull()).select("device_id", "sensor", "value", window_start("ts", base).alias("start"))
    partial = (spread(placed, "device_id", "sensor", "start").groupBy("device_id", "sensor", "start")
               .agg(F.max("value").alias("mx"), F.min("value").alias("mn"),
                    F.sum("value").alias("total"), F.count("value").alias("cnt")))
    grid = F.array(*[F.struct(F.lit(text).alias("width"), F.lit(sec).alias("seconds"))
                     for text, sec in pairs])
    exploded = partial.select("*", F.explode(grid).alias("w"))
    return (exploded.groupBy(F.col("w.width").alias("width"), "device_id", "sensor",
                             window_start("start", F.col("w.seconds")).alias("ts"))
            .agg(F.max("mx").alias("max_value"), F.min("mn").alias("min_value"),
                 (F.sum("total") / F.sum("cnt")).alias("avg_value")))


def preview(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` events by time (nulls last), then event id."""
    return events.orderBy(F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()).limit(n)


def _key_date(docs_key):
    return F.to_date(F.try_to_timestamp(docs_key, F.lit("yyyy-MM-dd")))


def daily_event_counts(docs: DataFrame) -> DataFrame:
    """Per storage day: rows, distinct documents, rows stored after the day they happened."""
    ts = parse_event_time(F.col("value.timestamp"))
    late = ts.isNotNull() & (utc_date(ts) < _key_date(F.col("key")))
    per_id = docs.groupBy(F.col("key").alias("day"), "id").agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late"))
    return per_id.groupBy("day").agg(F.sum("rows").alias("n_rows"),
                                     F.count("id").alias("n_docs"),
                                     F.sum("late").alias("n_late"))


def late_event_report(docs: DataFrame) -> DataFrame:
    """Devices with events stored on a later day than they happened: count and worst delay."""
    ts = parse_event_time(F.col("value.timestamp"))
    delay = F.datediff(_key_date(F.col("key")), utc_date(ts))
    rows = (docs.where(F.col("value").isNotNull())
            .select(F.col("value.deviceId").alias("device_id"), delay.alias("delay_days"))
            .where(F.col("delay_days") > 0))
    return rows.groupBy("device_id").agg(F.count("*").alias("n_late"),
                                         F.max("delay_days").cast("int").alias("max_delay_days"))


def duplicate_docs(docs: DataFrame) -> DataFrame:
    """Events held by more than one stored row: exact repeats and retransmissions.

    Rows hold the same event when their value structs are equal field by
    field (nulls equal, NaN equal).  Two grouping passes: first per (event,
    id), then per event, so repeated copies collapse on the map side.
    """
    per_id = (docs.where(F.col("value").isNotNull())
              .groupBy("value", "id").agg(F.count("*").alias("rows")))
    per_event = per_id.groupBy("value").agg(F.sum("rows").alias("n_rows"),
                                             F.count("*").alias("n_ids"))
    return (per_event.where(F.col("n_rows") > 1)
            .select(F.col("value.deviceId").alias("device_id"),
                    F.col("value.timestamp").alias("timestamp"), "n_rows", "n_ids"))


def approx_distinct_devices(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null device ids per device type (HyperLogLog++)."""
    return events.groupBy("device_type").agg(
        F.approx_count_distinct("device_id", rsd).alias("n_devices"))


def approx_quantiles(readings: DataFrame, by: Sequence[str] = ("device_type", "sensor"),
                     quantiles: Sequence[float] = (0.01, 0.5, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate percentiles per series, from mergeable sketches."""
    q = F.percentile_approx("value", list(quantiles), accuracy)
    out = readings.groupBy(*by).agg(F.count("*").alias("n"), q.alias("q"))
    names = [f"p{int(round(x * 100)):02d}" for x in quantiles]
    return out.select(*by, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def silence_report(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Devices that went silent: hours without any event between their first and last event.

    Events are first reduced to (device, hour) counts, a partial aggregate, so
    a device that sends a third of all events still costs one row per active
    hour.  The ordered scan for the longest gap then runs over those hour rows
    per device, whose number is bounded by the time span, not by the events.
    Only events with a parsed time count.  Columns: device_id, first_seen,
    last_seen, active_hours, silent_hours, longest_gap_hours.
    """
    from pyspark.sql import Window

    width = width_seconds * 1_000_000
    hours = (events.where(F.col("ts").isNotNull())
             .groupBy("device_id", window_start("ts", width_seconds).alias("hour"))
             .agg(F.count("*").alias("n")))
    by_device = Window.partitionBy("device_id").orderBy("hour")
    gaps = hours.withColumn(
        "gap", (F.unix_micros("hour") - F.unix_micros(F.lag("hour").over(by_device))) / width - 1)
    per_device = gaps.groupBy("device_id").agg(
        F.min("hour").alias("first_seen"), F.max("hour").alias("last_seen"),
        F.count("*").alias("active_hours"),
        F.coalesce(F.max("gap"), F.lit(0.0)).cast("bigint").alias("longest_gap_hours"))
    span = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / width + 1
    return (per_device.withColumn("silent_hours", (span - F.col("active_hours")).cast("bigint"))
            .where(F.col("silent_hours") > 0)
            .select("device_id", "first_seen", "last_seen", "active_hours", "silent_hours",
                    "longest_gap_hours"))


def firmware_inventory(events: DataFrame) -> DataFrame:
    """Per device reporting firmware: the latest version (by event time), its time,
    how many distinct versions it reported and how many reports it sent.

    Only events with a parsed time and a firmware value count.  ``max_by`` is a
    partial aggregate, so a device that reports constantly stays one row per
    task before the shuffle.
    """
    fw = events.where(F.col("fw").isNotNull() & F.col("ts").isNotNull())
    return fw.groupBy("device_id").agg(
        F.max_by(F.struct("ts", "fw"), F.struct("ts", "fw")).alias("last"),
        F.countDistinct("fw").alias("n_versions"),
        F.count("*").alias("n_reports"),
    ).select("device_id", F.col("last.fw").alias("firmware"), F.col("last.ts").alias("reported_at"),
             "n_versions", "n_reports")
