"""Series statistics kept per storage day, from which those of any stretch of days follow.

Count, mean and summed squared deviation of single days can be merged, so a new
day reads only its own readings, and a reading can be scored against what was
stored up to its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.detection import SERIES, mark_spikes, zscore
from sitepulse.operators.events import event_columns, to_readings
from sitepulse.operators.joins import join_small
from sitepulse.schemas import MEASURES

DAILY_STATS = ("device_type string, sensor string, day string, n bigint, mean double, squares double, "
               "min_value double, max_value double")


def readings_by_day(docs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Readings of stored documents with the ``day`` they were stored."""
    flat = docs.select(F.col("id").alias("event_id"), F.col("key").alias("day"), *event_columns())
    return to_readings(flat, measures, keep=("day",))


def daily_stats(readings: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """Count, mean, summed squared deviation and extremes of each series and day."""
    return readings.groupBy(*by, "day").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def stats_at(daily: DataFrame, asked: DataFrame, by: Sequence[str] = SERIES, same_day: bool = True) -> DataFrame:
    """Statistics of a series over all stored days up to each day asked for.

    ``asked`` holds distinct series and days; ``same_day`` tells whether the day itself
    counts.  Returns the columns of ``series_stats`` with ``day``; ``n`` is 0
    where nothing was stored yet.  Daily rows are few, one for each series and
    day, so a series is put in order in one task however many readings it has.
    """
    rows = daily.withColumn("place", F.lit(1)).unionByName(
        asked.select(*by, "day", F.lit(2 if same_day else 0).alias("place"), F.lit(0).alias("n")), allowMissingColumns=True)
    so_far = (Window.partitionBy(*by).orderBy("day", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # deviations are taken from the first day's mean, so that little is lost to rounding
    rows = rows.withColumn("base", F.first("mean", ignorenulls=True).over(so_far)).withColumn("off", F.col("mean") - F.col("base"))
    n, off = F.sum("n").over(so_far), F.sum(F.col("n") * F.col("off")).over(so_far)
    squares = F.sum(F.col("squares") + F.col("n") * F.col("off") * F.col("off")).over(so_far)
    rows = rows.select(*by, "day", "place", "base", n.alias("n"), off.alias("off"), squares.alias("squares"),
                       F.min("min_value").over(so_far).alias("min_value"), F.max("max_value").over(so_far).alias("max_value"))
    deviation = F.sqrt(F.greatest(F.col("squares") - F.col("off") * F.col("off") / F.col("n"), F.lit(0.0)) / F.col("n"))
    stored = F.col("n") > 0
    return rows.where("place != 1").select(
        *by, "day", "n", F.when(stored, F.col("base") + F.col("off") / F.col("n")).alias("mean"),
        F.when(stored, F.when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(deviation)).alias("stddev"),
        "min_value", "max_value")


def merged_stats(daily: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """Statistics over all stored days, as ``series_stats`` gives them over the readings."""
    last = daily.groupBy(*by).agg(F.max("day").alias("day"))
    return stats_at(daily, last, by).drop("day")


def flag_by_day(readings: DataFrame, daily: DataFrame, by: Sequence[str] = SERIES, same_day: bool = True) -> DataFrame:
    """Readings at least two deviations from the mean of what was stored up to their day."""
    stats = stats_at(daily, readings.select(*by, "day").distinct(), by, same_day)
    joined = join_small(readings, stats.select(*by, "day", "mean", "stddev"), [*by, "day"], how="left", name="stats-by-day")
    scored = joined.withColumn("zscore", zscore(F.col("value"), F.col("mean"), F.col("stddev")))
    return mark_spikes(scored).where("is_anomaly").select(*readings.columns, "zscore", "direction")
