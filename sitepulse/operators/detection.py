"""Z-score fault detection over series of readings.

A series is every reading of one key, by default one device type and one
measure (statistics pool the devices of a type).  Statistics are computed by
a grouped aggregate, which Spark splits into partial and final steps, so a hot
series is combined on the map side instead of landing in one task.  Scores
come from joining each reading to its series' statistics; readings are never
shuffled to form a window over a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.joins import join_small

SERIES = ("device_type", "sensor")
UPPER = 2.0
LOWER = -2.0


def series_stats(readings: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum per series."""
    return readings.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def control_limits(stats: DataFrame, upper: float = UPPER, lower: float = LOWER,
                   by: Sequence[str] = SERIES) -> DataFrame:
    """Sensor-unit thresholds where a reading's z-score reaches ``upper`` and ``lower``."""
    return stats.select(*by,
                        (F.col("stddev") * upper + F.col("mean")).alias("upper_limit"),
                        (F.col("stddev") * lower + F.col("mean")).alias("lower_limit"))


def value_range(stats: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """Display range of each series: its extremes widened by a tenth of the spread."""
    pad = (F.col("max_value") - F.col("min_value")) / 10
    return stats.select(*by, (F.col("min_value") - pad).alias("range_low"),
                        (F.col("max_value") + pad).alias("range_high"))


def zscore(value, mean, stddev):
    """``(value - mean) / stddev``, null when the deviation is 0 or unknown."""
    return F.when(stddev > 0, (value - mean) / stddev)


def zscores(readings: DataFrame, by: Sequence[str] = SERIES, stats: DataFrame | None = None,
            keep_stats: bool = False, stats_materialized: bool = False,
            stats_rows: int | None = None) -> DataFrame:
    """Every reading with its z-score against its own series.

    ``stats`` may come from other data (for example history scored against
    live readings); by default it is computed from ``readings``.  A reading
    whose series has no statistics gets a null z-score.  Pass
    ``stats_materialized=True`` when ``stats`` was already written with
    :func:`sitepulse.operators.joins.materialize`, with its row count as
    ``stats_rows`` when known.
    """
    if stats is None:
        stats, stats_materialized = series_stats(readings, by), False
    joined = join_small(readings, stats.select(*by, "mean", "stddev"), list(by), how="left",
                        name="series-stats", materialized=stats_materialized, rows=stats_rows)
    scored = joined.withColumn("zscore", zscore(F.col("value"), F.col("mean"), F.col("stddev")))
    return scored if keep_stats else scored.drop("mean", "stddev")


def mark_spikes(scored: DataFrame, upper: float = UPPER, lower: float = LOWER) -> DataFrame:
    """Mark each scored reading as spike, dip or normal.

    Both thresholds are inclusive; a null z is never an anomaly.  ``spike``
    holds the value when flagged and 0 otherwise, so a flagged reading of 0
    has spike 0; select on ``is_anomaly``, not on ``spike``.
    """
    z = F.col("zscore")
    direction = F.when(z >= upper, F.lit("spike")).when(z <= lower, F.lit("dip"))
    return (scored.withColumn("is_anomaly", direction.isNotNull())
            .withColumn("direction", direction)
            .withColumn("spike", F.when(F.col("is_anomaly"), F.col("value")).otherwise(F.lit(0.0))))


def anomalies(readings: DataFrame, upper: float = UPPER, lower: float = LOWER,
              by: Sequence[str] = SERIES, stats: DataFrame | None = None,
              stats_materialized: bool = False) -> DataFrame:
    """Only the flagged readings, with z-score and direction."""
    marked = mark_spikes(zscores(readings, by, stats, stats_materialized=stats_materialized),
                         upper, lower)
    return marked.where("is_anomaly").select(*readings.columns, "zscore", "direction")


def fault_report(marked: DataFrame, stats: DataFrame, upper: float = UPPER, lower: float = LOWER,
                 by: Sequence[str] = SERIES, stats_materialized: bool = False,
                 stats_rows: int | None = None) -> DataFrame:
    """Series holding at least one anomaly, with limits and spike and dip counts."""
    counts = marked.groupBy(*by).agg(
        F.count_if(F.col("direction") == "spike").alias("n_spikes"),
        F.count_if(F.col("direction") == "dip").alias("n_dips"),
        F.coalesce(F.max(F.col("is_anomaly") & (F.col("value") != 0)), F.lit(False))
        .alias("has_nonzero_spike"),
    ).where((F.col("n_spikes") + F.col("n_dips")) > 0)
    limits = control_limits(stats, upper, lower, by)
    report = join_small(counts, limits, list(by), how="inner", name="series-limits",
                        materialized=stats_materialized, rows=stats_rows)
    return report.select(*by, "upper_limit", "lower_limit", "n_spikes", "n_dips",
                         "has_nonzero_spike")


def faulty_series(stats: DataFrame, upper: float = UPPER, lower: float = LOWER,
                  by: Sequence[str] = SERIES) -> DataFrame:
    """Series with at least one flagged reading, with mean, deviation and limits, from statistics alone.

    A series holds a spike exactly when its maximum scores at or above
    ``upper`` and a dip when its minimum scores at or below ``lower``; the
    scores use the same expression as the per-reading z-score, so no pass
    over the readings is needed to find the faulty series.
    """
    z_max = zscore(F.col("max_value"), F.col("mean"), F.col("stddev"))
    z_min = zscore(F.col("min_value"), F.col("mean"), F.col("stddev"))
    return (stats.where((z_max >= upper) | (z_min <= lower))
            .select(*by, "mean", "stddev", (F.col("stddev") * upper + F.col("mean")).alias("upper_limit"),
                    (F.col("stddev") * lower + F.col("mean")).alias("lower_limit")))


def fault_timeline(readings: DataFrame, stats: DataFrame, upper: float = UPPER, lower: float = LOWER,
                   by: Sequence[str] = SERIES, stats_materialized: bool = False,
                   stats_rows: int | None = None) -> DataFrame:
    """Every reading of each faulty series, scored and with its limits, in chart order.

    Order: device type (nulls first), sensor, ts (nulls last), event id.  The
    global sort is a range-partitioned sort, so no single task holds a series.
    """
    faulty = join_small(readings, faulty_series(stats, upper, lower, by), list(by), how="inner", name="faulty-series",
                        materialized=stats_materialized, rows=stats_rows)
    scored = faulty.withColumn("zscore", zscore(F.col("value"), F.col("mean"), F.col("stddev")))
    rows = mark_spikes(scored, upper, lower)
    return (rows.select("device_type", "sensor", "ts", "event_id", "device_id", "value",
                        "zscore", "is_anomaly", "direction", "spike", "upper_limit",
                        "lower_limit")
            .orderBy(F.col("device_type").asc_nulls_first(), F.col("sensor").asc_nulls_first(),
                     F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()))


def anomalies_per_device(marked: DataFrame) -> DataFrame:
    """Per device, type and measure: readings sent, spikes and dips flagged."""
    return marked.groupBy("device_id", "device_type", "sensor").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("direction") == "spike").alias("n_spikes"),
        F.count_if(F.col("direction") == "dip").alias("n_dips"),
    )


def top_noisy_devices(flagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most flagged readings, ranked 1..k.

    Ties go to the smaller device id (byte order), null last.  The limit is
    a distributed top-k (per-partition top k, then a merge of k rows each).
    """
    order = [F.col("n_anomalies").desc(), F.col("device_id").asc_nulls_last()]
    top = (flagged.groupBy("device_id").agg(F.count("*").alias("n_anomalies"))
           .orderBy(*order).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "device_id", "n_anomalies")


def weekly_drift(readings: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """Per series and UTC week (Monday start): count, mean, deviation and the shift
    of the mean against the previous week, in units of that week's deviation.

    Weekly statistics are partial aggregates; the comparison with the previous
    week is a window over at most one row per week of each series, so its size
    is bounded by the time span, not by the readings.
    """
    from sitepulse.functions.times import utc_date

    day = utc_date("ts")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = (readings.where(F.col("ts").isNotNull())
              .groupBy(*by, week.alias("week"))
              .agg(F.count("*").alias("n"), F.avg("value").alias("mean"),
                   F.stddev_pop("value").alias("stddev")))
    prev = Window.partitionBy(*by).orderBy("week")
    return (weekly.withColumn("prev_mean", F.lag("mean").over(prev))
            .withColumn("prev_stddev", F.lag("stddev").over(prev))
            .withColumn("mean_shift", F.when(F.col("prev_stddev") > 0,
                                             (F.col("mean") - F.col("prev_mean")) / F.col("prev_stddev")))
            .select(*by, "week", "n", "mean", "stddev", "prev_mean", "mean_shift"))


def anomalies_per_space(flagged: DataFrame, locations: DataFrame,
                        entity_prefix: str = "urn:ngsi-ld:Device:") -> DataFrame:
    """Flagged readings per building space and measure, via each device's entity.

    ``locations`` holds (oid, contained_in) of current entities; a device's
    entity id is ``entity_prefix`` + device id.  Devices without an entity or
    without a space count under a null space.
    """
    spaces = locations.select(F.col("oid").alias("entity_id"), "contained_in")
    keyed = flagged.withColumn("entity_id", F.concat(F.lit(entity_prefix), F.col("device_id")))
    joined = join_small(keyed, spaces, ["entity_id"], how="left", name="device-spaces")
    return joined.groupBy("contained_in", "sensor").agg(
        F.countDistinct("device_id").alias("n_devices"),
        F.count_if(F.col("direction") == "spike").alias("n_spikes"),
        F.count_if(F.col("direction") == "dip").alias("n_dips"))
