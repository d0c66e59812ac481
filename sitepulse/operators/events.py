"""Flat events and long readings from stored device event documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.times import is_finite, parse_event_time
from sitepulse.schemas import MEASURES

EVENT_COLUMNS = ("event_id", "device_id", "device_type", "event_type", "timestamp", "ts")
READING_COLUMNS = ("event_id", "device_id", "device_type", "ts", "sensor", "value")


def event_columns() -> list:
    """Column expressions lifting the envelope, the parsed time and every measure."""
    return [
        F.col("value.deviceId").alias("device_id"),
        F.col("value.deviceType").alias("device_type"),
        F.col("value.eventType").alias("event_type"),
        F.col("value.timestamp").alias("timestamp"),
        parse_event_time(F.col("value.timestamp")).alias("ts"),
        "value.data.d.*",
    ]


def flatten_events(docs: DataFrame) -> DataFrame:
    """One flat row per stored document: envelope fields, parsed ``ts`` and every measure.

    Values are kept as stored (case, spaces, NaN); a deleted document (null
    ``value``) gives nulls in every lifted column.
    """
    return docs.select(F.col("id").alias("event_id"), *event_columns())


def event_times(docs: DataFrame) -> DataFrame:
    """Event id, stored time text and its strict UTC parse."""
    return docs.select(F.col("id").alias("event_id"),
                       F.col("value.timestamp").alias("timestamp"),
                       parse_event_time(F.col("value.timestamp")).alias("ts"))


def numeric_measures(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, type) of the numeric fields of a payload struct, in field order."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields
            if isinstance(f.dataType, T.NumericType)]


def numeric_measure_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The numeric measure fields of ``value.data.d`` as a table (column, dtype)."""
    payload = docs.schema["value"].dataType["data"].dataType["d"].dataType
    return spark.createDataFrame(numeric_measures(payload), "column string, dtype string")


def to_readings(events: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot flat events into one row per event and usable measure, with the columns to ``keep``.

    Null, NaN and infinite values are dropped; repeated events give repeated
    readings; a reading with a null ``ts`` is kept.
    """
    ids = ["event_id", "device_id", "device_type", "ts", *keep]
    long = events.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        ids, list(measures), "sensor", "value")
    return long.where(is_finite("value")).select(*READING_COLUMNS, *keep)


def all_numeric_readings(docs: DataFrame) -> DataFrame:
    """Readings over every numeric field of the payload, found from the schema.

    For payloads whose measures are not known in advance: integer and
    decimal fields (such as ``co2``) are read as doubles, text fields are left
    out.
    """
    payload = docs.schema["value"].dataType["data"].dataType["d"].dataType
    return to_readings(flatten_events(docs), [name for name, _ in numeric_measures(payload)])


def sensor_readings(docs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Readings straight from stored documents (flatten, then unpivot)."""
    return to_readings(flatten_events(docs), measures)


def device_series(readings: DataFrame, device_ids: Iterable[str],
                  sensors: Sequence[str] | None = None) -> DataFrame:
    """Readings of the listed devices (exact ids), optionally of some measures only.

    The ids are bound as values, never written into query text.
    """
    ids = [d for d in device_ids]
    out = readings.where(F.col("device_id").isin(ids)) if ids else readings.limit(0)
    return out.where(F.col("sensor").isin(list(sensors))) if sensors else out


def type_series(readings: DataFrame, device_types: Iterable[str | None],
                sensors: Sequence[str] | None = None) -> DataFrame:
    """Readings of the listed device types (exact); null type only when None is listed."""
    types = list(device_types)
    named = [t for t in types if t is not None]
    cond = F.col("device_type").isin(named) if named else F.lit(False)
    if any(t is None for t in types):
        cond = cond | F.col("device_type").isNull()
    out = readings.where(cond)
    return out.where(F.col("sensor").isin(list(sensors))) if sensors else out


def device_view(events: DataFrame, name: str = "deviceData", cache: bool = False) -> DataFrame:
    """Register flat events as a temporary view for SQL, optionally cached.

    Later queries bind their parameters as values, for example
    ``spark.sql("SELECT * FROM deviceData WHERE device_id = :id", args={"id": d})``.
    """
    view = events.cache() if cache else events
    view.createOrReplaceTempView(name)
    return view
