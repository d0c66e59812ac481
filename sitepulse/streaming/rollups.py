"""A windowed rollup on a live stream that late readings still reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.times import duration_seconds, window_start
from sitepulse.sinks.messages import batch_path
from sitepulse.sinks.parts import read_parts, write_parts

WINDOWS = ("device_id string, sensor string, ts timestamp, max_value double, min_value double, total double, "
           "n bigint, latest timestamp")
OPEN = "open"


def _merged(windows: DataFrame) -> DataFrame:
    return windows.groupBy("device_id", "sensor", "ts").agg(
        F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"), F.sum("total").alias("total"),
        F.sum("n").alias("n"), F.max("latest").alias("latest"))


def rollup_with_late_merge(readings: DataFrame, root: str, checkpoint: str, width: str = "30 seconds",
                           lateness: str = "1 minute", part_hours: int = 6, trigger: dict | None = None) -> StreamingQuery:
    """Per-device windows on a stream; readings that miss their window are merged into it.

    A window closes once the latest event time of earlier batches has passed
    its end by ``lateness``.  Open windows are one part of the table
    ``root/windows``, closed ones lie in a part for every ``part_hours``.  What
    comes for a closed window is kept in ``root/late`` under its batch id and merged
    into the part of that window, so a batch writes only the hours it changes.  A
    repeated batch starts from the table as it was before it, so nothing counts twice.
    """
    seconds = duration_seconds(width)
    closing = (seconds + duration_seconds(lateness)) * 1_000_000
    table = f"{root}/windows"

    def closed_by(micros: int | None):
        return F.coalesce(F.unix_micros("ts") + closing <= F.lit(micros).cast("long"), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.where(F.col("ts").isNotNull())
               .groupBy("device_id", "sensor", window_start("ts", seconds).alias("start"))
               .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"), F.sum("value").alias("total"),
                    F.count("value").alias("n"), F.max("ts").alias("latest"))
               .withColumnRenamed("start", "ts").persist())
        waiting = read_parts(spark, table, WINDOWS, [OPEN], before=batch_id)
        # a part has a closed window if its first one is closed; the window with the latest reading is always open
        hour = F.date_format(window_start("ts", 3600 * part_hours), "yyyy-MM-dd-HH")
        seen = waiting.select("ts", "latest", F.col("latest").alias("known")).unionByName(new.select("ts", "latest"), allowMissingColumns=True)
        spans = seen.groupBy(hour.alias("hour")).agg(
            F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("latest")).alias("latest"),
            F.unix_micros(F.max("known")).alias("known")).collect()
        before = max((s["known"] for s in spans if s["known"] is not None), default=None)
        now = max((s["latest"] for s in spans), default=None)
        hours = [s["hour"] for s in spans if s["first"] + closing <= now]
        new.where(closed_by(before)).write.mode("overwrite").parquet(batch_path(f"{root}/late", batch_id))

        # without open windows the table is still empty, and there is nothing to merge with
        stored = read_parts(spark, table, WINDOWS, [OPEN, *hours], before=batch_id)
        windows = new if before is None else _merged(stored.unionByName(new))
        write_parts(windows.withColumn("part", F.when(closed_by(now), hour).otherwise(OPEN)), table, [OPEN], version=batch_id)
        new.unpersist()

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All windows so far, those still open included."""
    return read_parts(spark, f"{root}/windows", WINDOWS).select(
        "device_id", "sensor", "ts", "max_value", "min_value", (F.col("total") / F.col("n")).alias("avg_value"))
