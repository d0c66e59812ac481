"""Jobs over the stored device events (the ``sensor_docs`` table).

Each job reads the table under its declared schema, so the Parquet scan
reads only the nested fields the job uses, and returns a lazy DataFrame.
Jobs that must leave a table behind write it under the shared work folder
(``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import detection, events, profiling, quality, robust
from sitepulse.operators.joins import materialize_counted
from sitepulse.session import work_path
from sitepulse.sinks.tables import read_back, write_table
from sitepulse.sources.tables import load_sensor_docs as _load, read_table, table_path

DEFAULT_DEVICE_TYPES = ("humidity_sensor", "luminosity_sensor", "temperature_sensor", "counter")
VIEW_NAME = "deviceData"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_docs")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.sensor_readings(_docs(spark, data_dir))


def _stats(readings: DataFrame, by=detection.SERIES) -> tuple[DataFrame, int]:
    """Series statistics written once, so every later use reads the small table; and its rows."""
    return materialize_counted(detection.series_stats(readings, by), "series-stats")


def _marked(readings: DataFrame, stats: DataFrame, rows: int) -> DataFrame:
    return detection.mark_spikes(detection.zscores(readings, stats=stats, stats_materialized=True,
                                                   stats_rows=rows))


# ---------------------------------------------------------------- sources and shapes

def load_sensor_docs(spark: SparkSession, data_dir: str, format: str = "parquet") -> DataFrame:
    """Every stored event document, as stored, under the declared schema."""
    return _load(spark, table_path(data_dir, "sensor_docs"), format=format)


def flatten_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events: envelope fields, strict UTC ``ts`` and every measure."""
    return events.flatten_events(_docs(spark, data_dir))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event id, stored time text and its strict UTC parse."""
    return events.event_times(_docs(spark, data_dir))


def numeric_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric measure fields of the event payload, from the table's schema."""
    docs = spark.read.parquet(table_path(data_dir, "sensor_docs"))
    return events.numeric_measure_table(spark, docs)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and usable measure."""
    return _readings(spark, data_dir)


def busiest_devices(spark: SparkSession, data_dir: str, k: int = 2) -> list[str]:
    """Ids of the ``k`` devices that stored the most events (a top-k of ``k`` rows)."""
    top = (profiling.count_by_device(events.flatten_events(_docs(spark, data_dir)))
           .where(F.col("device_id").isNotNull())
           .orderBy(F.col("n_events").desc(), F.col("device_id")).limit(k))
    return [r["device_id"] for r in top.collect()]


def device_readings(spark: SparkSession, data_dir: str, device_ids: Sequence[str] | None = None,
                    sensors: Sequence[str] | None = None) -> DataFrame:
    """Readings of a watch list of devices; by default the two busiest devices."""
    ids = list(device_ids) if device_ids is not None else busiest_devices(spark, data_dir)
    return events.device_series(_readings(spark, data_dir), ids, sensors)


def device_type_readings(spark: SparkSession, data_dir: str,
                         device_types: Sequence[str | None] = DEFAULT_DEVICE_TYPES,
                         sensors: Sequence[str] | None = None) -> DataFrame:
    """Readings of the chosen device types."""
    return events.type_series(_readings(spark, data_dir), device_types, sensors)


def device_data_view(spark: SparkSession, data_dir: str, cache: bool = False) -> DataFrame:
    """Register the flat event table as ``deviceData`` for SQL and return ``SELECT *`` of it."""
    events.device_view(events.flatten_events(_docs(spark, data_dir)), VIEW_NAME, cache)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": VIEW_NAME})


# ---------------------------------------------------------------- profiles

def events_per_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per device type (as stored; a null type or deleted document is one group)."""
    return profiling.count_by_type(events.flatten_events(_docs(spark, data_dir)))


def events_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per device id (as stored; case and spaces matter, null is one group)."""
    return profiling.count_by_device(events.flatten_events(_docs(spark, data_dir)))


def distinct_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device types present in the store; they drive per-type detection."""
    return profiling.device_types(events.flatten_events(_docs(spark, data_dir)))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings per device type and measure: which series hold data."""
    return profiling.series_coverage(_readings(spark, data_dir))


def window_rollup(spark: SparkSession, data_dir: str, width="30 seconds") -> DataFrame:
    """Max, min and mean per device and measure in tumbling windows (default 30 seconds)."""
    return profiling.window_rollup(_readings(spark, data_dir), width)


def multi_width_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-device rollup at 30 seconds, 1 minute, 5 minutes and 1 hour in one pass."""
    return profiling.multi_width_rollups(_readings(spark, data_dir))


def first_events_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` flat events by event time (nulls last), then id: a quick look."""
    return profiling.preview(events.flatten_events(_docs(spark, data_dir)), n)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage day: stored rows, distinct documents and rows stored after their event day."""
    return profiling.daily_event_counts(_docs(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose events reach the store on a later day, with how many and the worst delay."""
    return profiling.late_event_report(_docs(spark, data_dir))


def duplicate_sensor_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events held by more than one stored row, split into repeats and retransmissions."""
    return profiling.duplicate_docs(_docs(spark, data_dir))


def device_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with hours of silence between their first and last event."""
    return profiling.silence_report(events.flatten_events(_docs(spark, data_dir)))


def gateway_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmware each reporting device (gateways) runs now, and how often it changed."""
    return profiling.firmware_inventory(events.flatten_events(_docs(spark, data_dir)))


def approx_distinct_devices_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per device type (HyperLogLog++, about 1% error)."""
    return profiling.approx_distinct_devices(events.flatten_events(_docs(spark, data_dir)))


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 1st, 50th and 99th percentiles of every series."""
    return profiling.approx_quantiles(_readings(spark, data_dir))


# ---------------------------------------------------------------- validation

def quarantine_sensor_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that fail validation, with the first failed check."""
    return quality.quarantine(_docs(spark, data_dir))


# ---------------------------------------------------------------- detection

def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of each (device type, measure) series."""
    return detection.series_stats(_readings(spark, data_dir))


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-unit values where a reading's z-score reaches +2 and -2, per series."""
    return detection.control_limits(detection.series_stats(_readings(spark, data_dir)))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display range of each series: its extremes widened by a tenth of the spread."""
    return detection.value_range(detection.series_stats(_readings(spark, data_dir)))


def reading_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its z-score against its device type and measure."""
    return detection.zscores(_readings(spark, data_dir))


def marked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored reading marked spike, dip or normal, with the spike value column."""
    return detection.mark_spikes(detection.zscores(_readings(spark, data_dir)))


def detect_sensor_faults(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The flagship job: flag readings at least two deviations from their series mean.

    Scores each reading against the mean and population deviation of its
    device type and measure, keeps the flagged ones and writes them as a
    table, returned as read back.
    """
    output = output or work_path(spark, "flagged_readings", data_dir)
    flagged = detection.anomalies(_readings(spark, data_dir))
    write_table(flagged, output)
    return read_back(spark, output, flagged.schema)


def sensor_fault_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Faulty series with limits and spike and dip counts, written as a table."""
    output = output or work_path(spark, "sensor_fault_report", data_dir)
    readings = _readings(spark, data_dir)
    stats, rows = _stats(readings)
    report = detection.fault_report(_marked(readings, stats, rows), stats, stats_materialized=True,
                                    stats_rows=rows)
    write_table(report, output)
    return read_back(spark, output, report.schema)


def fault_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of each faulty series, with flags and limits, in chart order."""
    readings = _readings(spark, data_dir)
    stats, rows = _stats(readings)
    return detection.fault_timeline(readings, stats, stats_materialized=True, stats_rows=rows)


def device_level_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged against their own device's history of the measure."""
    return detection.anomalies(_readings(spark, data_dir), by=("device_id", "sensor"))


def anomalies_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent and spikes and dips flagged, per device, type and measure."""
    return detection.anomalies_per_device(marked_readings(spark, data_dir))


def top_noisy_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most flagged readings, ranked, for maintenance."""
    flagged = detection.anomalies(_readings(spark, data_dir))
    return detection.top_noisy_devices(flagged, k)


def learned_fault_model(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Flag readings outside quartile fences learned per series from stored history.

    With ``cutoff`` (a storage day), the model is trained on documents stored
    before it and applied to those stored from it on; without, it is trained
    on and applied to every reading.
    """
    docs = _docs(spark, data_dir)
    history = docs if cutoff is None else docs.where(F.col("key") < cutoff)
    target = docs if cutoff is None else docs.where(F.col("key") >= cutoff)
    model = robust.train_quartile_model(events.sensor_readings(history))
    return robust.apply_quartile_model(events.sensor_readings(target), model)


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-on-week movement of each series' mean, to see when a sensor's normal range shifts."""
    return detection.weekly_drift(_readings(spark, data_dir))


def anomalies_per_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged readings per building space (from the device's current entity) and measure."""
    from sitepulse.operators import entities as ent
    flagged = detection.anomalies(_readings(spark, data_dir))
    locations = ent.entity_columns(ent.current_entities(read_table(spark, data_dir, "entity_docs")))
    return detection.anomalies_per_space(flagged, locations.select("oid", "contained_in"))
