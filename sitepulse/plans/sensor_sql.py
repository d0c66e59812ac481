"""DuckDB SQL stating what the sensor-event jobs return.

Each constant runs over views named after the input tables and computes from
the stored columns directly, sharing no parsing code with the Spark jobs, so
tests can compare the two.  Times are naive UTC timestamps.
"""

# Strict event-time parse and the flat event table.
FLAT_EVENTS_CTE = r"""
flat AS (
  SELECT id AS event_id, value.deviceId AS device_id, value.deviceType AS device_type,
         value.eventType AS event_type, value."timestamp" AS "timestamp",
         CASE WHEN regexp_matches(value."timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$')
              THEN try_strptime(value."timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') END AS ts,
         value."data".d."temp" AS "temp", value."data".d.hum AS hum, value."data".d.lum AS lum,
         value."data".d.nrj AS nrj, value."data".d.co2 AS co2, value."data".d.fw AS fw,
         key
  FROM sensor_docs
)"""

READINGS_CTE = FLAT_EVENTS_CTE + r""",
readings AS (
  SELECT event_id, device_id, device_type, ts, 'temp' AS sensor, "temp" AS value FROM flat WHERE isfinite("temp")
  UNION ALL SELECT event_id, device_id, device_type, ts, 'hum', hum FROM flat WHERE isfinite(hum)
  UNION ALL SELECT event_id, device_id, device_type, ts, 'lum', lum FROM flat WHERE isfinite(lum)
  UNION ALL SELECT event_id, device_id, device_type, ts, 'nrj', nrj FROM flat WHERE isfinite(nrj)
)"""

SCORES_CTE = r""",
stats AS (
  SELECT device_type, sensor, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
         min(value) AS min_value, max(value) AS max_value
  FROM readings GROUP BY device_type, sensor
),
scored AS (
  SELECT r.*, CASE WHEN s.stddev > 0 THEN (r.value - s.mean) / s.stddev END AS zscore
  FROM readings r JOIN stats s
    ON r.device_type IS NOT DISTINCT FROM s.device_type AND r.sensor = s.sensor
),
marked AS (
  SELECT *, CASE WHEN zscore >= 2 THEN 'spike' WHEN zscore <= -2 THEN 'dip' END AS direction,
         coalesce(zscore >= 2 OR zscore <= -2, false) AS is_anomaly
  FROM scored
)"""
STATS_CTE = READINGS_CTE + SCORES_CTE

FLAT_EVENTS_SQL = "WITH " + FLAT_EVENTS_CTE + """
SELECT event_id, device_id, device_type, event_type, "timestamp", ts, "temp", hum, lum, nrj, co2, fw
FROM flat"""

EVENT_TIMES_SQL = "WITH " + FLAT_EVENTS_CTE + """
SELECT event_id, "timestamp", ts FROM flat"""

READINGS_SQL = "WITH " + READINGS_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value FROM readings"""

TYPE_READINGS_SQL = "WITH " + READINGS_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value FROM readings
WHERE device_type IN ('humidity_sensor', 'luminosity_sensor', 'temperature_sensor', 'counter')"""

SERIES_STATS_SQL = "WITH " + STATS_CTE + """
SELECT device_type, sensor, n, mean, stddev, min_value, max_value FROM stats"""

CONTROL_LIMITS_SQL = "WITH " + STATS_CTE + """
SELECT device_type, sensor, stddev * 2 + mean AS upper_limit, stddev * -2 + mean AS lower_limit
FROM stats"""

VALUE_RANGES_SQL = "WITH " + STATS_CTE + """
SELECT device_type, sensor, min_value - (max_value - min_value) / 10 AS range_low,
       max_value + (max_value - min_value) / 10 AS range_high
FROM stats"""

READING_ZSCORES_SQL = "WITH " + STATS_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value, zscore FROM scored"""

MARKED_READINGS_SQL = "WITH " + STATS_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value, zscore, is_anomaly, direction,
       CASE WHEN is_anomaly THEN value ELSE 0.0 END AS spike
FROM marked"""

FLAGGED_READINGS_SQL = "WITH " + STATS_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value, zscore, direction
FROM marked WHERE is_anomaly"""

FAULT_REPORT_SQL = "WITH " + STATS_CTE + """
SELECT m.device_type, m.sensor, any_value(s.mean + 2 * s.stddev) AS upper_limit,
       any_value(s.mean - 2 * s.stddev) AS lower_limit,
       count(*) FILTER (WHERE direction = 'spike') AS n_spikes,
       count(*) FILTER (WHERE direction = 'dip') AS n_dips,
       coalesce(bool_or(is_anomaly AND value <> 0), false) AS has_nonzero_spike
FROM marked m JOIN stats s ON m.device_type IS NOT DISTINCT FROM s.device_type AND m.sensor = s.sensor
GROUP BY m.device_type, m.sensor
HAVING count(*) FILTER (WHERE is_anomaly) > 0"""

FAULT_TIMELINE_SQL = "WITH " + STATS_CTE + """,
faulty AS (SELECT device_type, sensor FROM marked GROUP BY ALL HAVING bool_or(is_anomaly))
SELECT m.device_type, m.sensor, m.ts, m.event_id, m.device_id, m.value, m.zscore, m.is_anomaly,
       m.direction, CASE WHEN m.is_anomaly THEN m.value ELSE 0.0 END AS spike,
       s.mean + 2 * s.stddev AS upper_limit, s.mean - 2 * s.stddev AS lower_limit
FROM marked m
JOIN faulty f ON m.device_type IS NOT DISTINCT FROM f.device_type AND m.sensor = f.sensor
JOIN stats s ON m.device_type IS NOT DISTINCT FROM s.device_type AND m.sensor = s.sensor
ORDER BY m.device_type NULLS FIRST, m.sensor, m.ts NULLS LAST, m.event_id"""

DEVICE_LEVEL_ANOMALIES_SQL = "WITH " + READINGS_CTE + """,
dstats AS (
  SELECT device_id, sensor, avg(value) AS mean, stddev_pop(value) AS stddev
  FROM readings GROUP BY device_id, sensor
),
dscored AS (
  SELECT r.*, CASE WHEN s.stddev > 0 THEN (r.value - s.mean) / s.stddev END AS zscore
  FROM readings r JOIN dstats s
    ON r.device_id IS NOT DISTINCT FROM s.device_id AND r.sensor = s.sensor
)
SELECT event_id, device_id, device_type, ts, sensor, value, zscore,
       CASE WHEN zscore >= 2 THEN 'spike' ELSE 'dip' END AS direction
FROM dscored WHERE zscore >= 2 OR zscore <= -2"""

ANOMALIES_PER_DEVICE_SQL = "WITH " + STATS_CTE + """
SELECT device_id, device_type, sensor, count(*) AS n_readings,
       count(*) FILTER (WHERE direction = 'spike') AS n_spikes,
       count(*) FILTER (WHERE direction = 'dip') AS n_dips
FROM marked GROUP BY device_id, device_type, sensor"""

TOP_NOISY_DEVICES_SQL = "WITH " + STATS_CTE + """,
per_device AS (SELECT device_id, count(*) AS n_anomalies FROM marked WHERE is_anomaly GROUP BY device_id)
SELECT CAST(row_number() OVER (ORDER BY n_anomalies DESC, device_id ASC NULLS LAST) AS INTEGER) AS rank,
       device_id, n_anomalies
FROM per_device ORDER BY rank LIMIT 10"""

EVENTS_PER_DEVICE_TYPE_SQL = """
SELECT value.deviceType AS device_type, count(*) AS n_events FROM sensor_docs GROUP BY 1"""

EVENTS_PER_DEVICE_SQL = """
SELECT value.deviceId AS device_id, count(*) AS n_events FROM sensor_docs GROUP BY 1"""

DISTINCT_DEVICE_TYPES_SQL = """
SELECT DISTINCT value.deviceType AS device_type FROM sensor_docs"""

SERIES_COVERAGE_SQL = "WITH " + READINGS_CTE + """
SELECT device_type, sensor, count(*) AS n FROM readings GROUP BY device_type, sensor"""

WINDOW_ROLLUP_SQL = "WITH " + READINGS_CTE + """
SELECT device_id, sensor, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS ts,
       max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value
FROM readings WHERE ts IS NOT NULL GROUP BY ALL"""

MULTI_WIDTH_ROLLUPS_SQL = "WITH " + READINGS_CTE + """,
widths(width, step) AS (VALUES ('30 seconds', INTERVAL 30 SECOND), ('1 minute', INTERVAL 1 MINUTE),
                               ('5 minutes', INTERVAL 5 MINUTE), ('1 hour', INTERVAL 1 HOUR))
SELECT w.width, r.device_id, r.sensor, time_bucket(w.step, r.ts, TIMESTAMP '1970-01-01') AS ts,
       max(r.value) AS max_value, min(r.value) AS min_value, avg(r.value) AS avg_value
FROM readings r CROSS JOIN widths w WHERE r.ts IS NOT NULL GROUP BY ALL"""

FIRST_EVENTS_SQL = "WITH " + FLAT_EVENTS_CTE + """
SELECT event_id, device_id, device_type, event_type, "timestamp", ts, "temp", hum, lum, nrj, co2, fw
FROM flat ORDER BY ts ASC NULLS LAST, event_id ASC LIMIT 10"""

DAILY_EVENT_COUNTS_SQL = "WITH " + FLAT_EVENTS_CTE + """
SELECT key AS day, count(*) AS n_rows, count(DISTINCT event_id) AS n_docs,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) < CAST(key AS DATE)) AS n_late
FROM flat GROUP BY key"""

LATE_EVENT_REPORT_SQL = "WITH " + FLAT_EVENTS_CTE + """,
delays AS (
  SELECT device_id, date_diff('day', CAST(ts AS DATE), CAST(key AS DATE)) AS delay_days
  FROM flat WHERE ts IS NOT NULL
)
SELECT device_id, count(*) AS n_late, CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM delays WHERE delay_days > 0 GROUP BY device_id"""

DUPLICATE_DOCS_SQL = """
SELECT any_value(value.deviceId) AS device_id, any_value(value."timestamp") AS "timestamp",
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM sensor_docs WHERE value IS NOT NULL
GROUP BY value HAVING count(*) > 1"""

QUARANTINE_SQL = "WITH " + FLAT_EVENTS_CTE + """
SELECT event_id AS id, key, reason FROM (
  SELECT f.event_id, f.key,
         CASE WHEN s.value IS NULL THEN 'deleted'
              WHEN f.device_id IS NULL OR regexp_matches(f.device_id, '^\\s*$') THEN 'missing_device'
              WHEN f.ts IS NULL THEN 'bad_timestamp'
              WHEN coalesce(isinf("temp") OR isnan("temp"), false) OR coalesce(isinf(hum) OR isnan(hum), false)
                OR coalesce(isinf(lum) OR isnan(lum), false) OR coalesce(isinf(nrj) OR isnan(nrj), false)
                THEN 'non_finite' END AS reason
  FROM flat f POSITIONAL JOIN sensor_docs s
) WHERE reason IS NOT NULL"""

CLEAN_EVENTS_SQL = "WITH " + FLAT_EVENTS_CTE + """,
checked AS (
  SELECT f.*, s.value IS NULL AS deleted FROM flat f POSITIONAL JOIN sensor_docs s
),
good AS (
  SELECT * FROM checked
  WHERE NOT deleted AND device_id IS NOT NULL AND NOT regexp_matches(device_id, '^\\s*$')
    AND ts IS NOT NULL
    AND NOT coalesce(isinf("temp") OR isnan("temp"), false) AND NOT coalesce(isinf(hum) OR isnan(hum), false)
    AND NOT coalesce(isinf(lum) OR isnan(lum), false) AND NOT coalesce(isinf(nrj) OR isnan(nrj), false)
)
SELECT event_id, key AS day, device_id, device_type, event_type, "timestamp", ts,
       "temp", hum, lum, nrj, co2, fw
FROM good QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY key DESC) = 1"""

SILENCE_REPORT_SQL = "WITH " + FLAT_EVENTS_CTE + """,
hours AS (
  SELECT DISTINCT device_id, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '1970-01-01') AS hour
  FROM flat WHERE ts IS NOT NULL
),
gaps AS (
  SELECT device_id, hour,
         date_diff('hour', lag(hour) OVER (PARTITION BY device_id ORDER BY hour), hour) - 1 AS gap
  FROM hours
),
per_device AS (
  SELECT device_id, min(hour) AS first_seen, max(hour) AS last_seen, count(*) AS active_hours,
         CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours
  FROM gaps GROUP BY device_id
)
SELECT device_id, first_seen, last_seen, active_hours,
       CAST(date_diff('hour', first_seen, last_seen) + 1 - active_hours AS BIGINT) AS silent_hours,
       longest_gap_hours
FROM per_device WHERE date_diff('hour', first_seen, last_seen) + 1 - active_hours > 0"""

SERIES_DRIFT_SQL = "WITH " + READINGS_CTE + """,
weekly AS (
  SELECT device_type, sensor, date_trunc('week', ts)::DATE AS week, count(*) AS n, avg(value) AS mean,
         stddev_pop(value) AS stddev
  FROM readings WHERE ts IS NOT NULL GROUP BY ALL
),
lagged AS (
  SELECT *, lag(mean) OVER w AS prev_mean, lag(stddev) OVER w AS prev_stddev
  FROM weekly WINDOW w AS (PARTITION BY device_type, sensor ORDER BY week)
)
SELECT device_type, sensor, week, n, mean, stddev, prev_mean,
       CASE WHEN prev_stddev > 0 THEN (mean - prev_mean) / prev_stddev END AS mean_shift
FROM lagged"""

ANOMALIES_PER_SPACE_SQL = "WITH " + STATS_CTE + r""",
parsable AS (SELECT doc, fetched_at FROM entity_docs WHERE json_valid(doc)),
lines AS (
  SELECT json_extract_string(doc, '$.id') AS oid, doc, fetched_at FROM parsable
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
),
cur AS (SELECT oid, arg_max(doc, fetched_at) AS doc FROM lines GROUP BY oid),
spaces AS (
  SELECT oid, CASE WHEN json_type(doc, '$.containedIn.object') = 'VARCHAR'
                   THEN json_extract_string(doc, '$.containedIn.object') END AS contained_in
  FROM cur
)
SELECT s.contained_in, m.sensor, count(DISTINCT m.device_id) AS n_devices,
       count(*) FILTER (WHERE m.direction = 'spike') AS n_spikes,
       count(*) FILTER (WHERE m.direction = 'dip') AS n_dips
FROM marked m LEFT JOIN spaces s ON s.oid = 'urn:ngsi-ld:Device:' || m.device_id
WHERE m.is_anomaly
GROUP BY s.contained_in, m.sensor"""

FIRMWARE_INVENTORY_SQL = "WITH " + FLAT_EVENTS_CTE + """,
fw AS (SELECT device_id, ts, fw FROM flat WHERE fw IS NOT NULL AND ts IS NOT NULL)
SELECT device_id, arg_max(fw, (ts, fw)) AS firmware, max(ts) AS reported_at,
       count(DISTINCT fw) AS n_versions, count(*) AS n_reports
FROM fw GROUP BY device_id"""

BUSIEST_DEVICE_READINGS_SQL = "WITH " + READINGS_CTE + """,
busiest AS (
  SELECT value.deviceId AS device_id FROM sensor_docs WHERE value.deviceId IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, device_id LIMIT 2
)
SELECT event_id, device_id, device_type, ts, sensor, value FROM readings
WHERE device_id IN (SELECT device_id FROM busiest)"""

# Readings that keep the storage day, for history/live splits.
KEYED_READINGS_CTE = FLAT_EVENTS_CTE + r""",
readings AS (
  SELECT event_id, device_id, device_type, ts, key, 'temp' AS sensor, "temp" AS value FROM flat WHERE isfinite("temp")
  UNION ALL SELECT event_id, device_id, device_type, ts, key, 'hum', hum FROM flat WHERE isfinite(hum)
  UNION ALL SELECT event_id, device_id, device_type, ts, key, 'lum', lum FROM flat WHERE isfinite(lum)
  UNION ALL SELECT event_id, device_id, device_type, ts, key, 'nrj', nrj FROM flat WHERE isfinite(nrj)
)"""

HISTORY_SCORED_STREAM_SQL = "WITH " + KEYED_READINGS_CTE + """,
history AS (
  SELECT device_type, sensor, avg(value) AS mean, stddev_pop(value) AS stddev
  FROM readings WHERE key < '2026-03-16' GROUP BY device_type, sensor
),
live AS (
  SELECT r.*, CASE WHEN h.stddev > 0 THEN (r.value - h.mean) / h.stddev END AS zscore
  FROM readings r LEFT JOIN history h
    ON r.device_type IS NOT DISTINCT FROM h.device_type AND r.sensor = h.sensor
  WHERE r.key >= '2026-03-16'
)
SELECT event_id, device_id, device_type, ts, sensor, value, zscore,
       CASE WHEN zscore >= 2 THEN 'spike' ELSE 'dip' END AS direction
FROM live WHERE zscore >= 2 OR zscore <= -2"""
