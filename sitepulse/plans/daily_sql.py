"""DuckDB SQL stating what the jobs that score readings by storage day return."""

from sitepulse.plans.sensor_sql import KEYED_READINGS_CTE

_FLAGGED = """
SELECT {columns}, zscore, CASE WHEN zscore >= 2 THEN 'spike' ELSE 'dip' END AS direction
FROM (SELECT r.*, CASE WHEN max(value) OVER seen > min(value) OVER seen
                       THEN (value - avg(value) OVER seen) / stddev_pop(value) OVER seen END AS zscore
      FROM readings r WINDOW seen AS (PARTITION BY device_type, sensor ORDER BY key RANGE UNBOUNDED PRECEDING{exclude}))
WHERE abs(zscore) >= 2"""

# Each document once, on its first day; that day's readings count in its statistics.
NIGHTLY_FAULTS_SQL = ("WITH documents_once AS (SELECT id, min(key) AS key, value FROM sensor_docs GROUP BY id, value),"
                      + KEYED_READINGS_CTE.replace("FROM sensor_docs", "FROM documents_once")
                      + _FLAGGED.format(columns="key AS day, event_id, device_id, device_type, ts, sensor, value", exclude=""))

# Repeats count; only earlier days count in the statistics.
FAULTS_AGAINST_EARLIER_DAYS_SQL = "WITH " + KEYED_READINGS_CTE + _FLAGGED.format(
    columns="event_id, device_id, device_type, ts, sensor, value", exclude=" EXCLUDE GROUP")
