"""DuckDB SQL stating what the jobs on whole buildings return."""

from sitepulse.plans.bridge_sql import MESSAGE_EVENTS_CTE
from sitepulse.plans.fault_sql import ACCURATE_READINGS_SQL
from sitepulse.plans.sensor_sql import FLAT_EVENTS_CTE, STATS_CTE

FAULT_DASHBOARD_SQL = "WITH " + STATS_CTE + r""",
named AS (SELECT CAST(ts AS DATE) AS day, lower(trim(device_id)) AS name, is_anomaly FROM marked WHERE ts IS NOT NULL),
placed AS (
  SELECT *, nullif(regexp_extract(name, '^(bldg\d\d)-', 1), '') AS building,
         CASE WHEN regexp_matches(name, '^bldg\d\d-') THEN split_part(name, '-', 2) END AS floor
  FROM named
)
SELECT day, CASE grouping(building, floor) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'site' END AS level, building, floor,
       count(DISTINCT name) AS n_devices, count(DISTINCT name) FILTER (is_anomaly) AS n_faulty_devices,
       count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_flagged
FROM placed GROUP BY GROUPING SETS ((day, building, floor), (day, building), (day))"""

COMBINED_DATASET_SQL = "WITH " + FLAT_EVENTS_CTE + "," + MESSAGE_EVENTS_CTE + r""",
valid_events AS (
  SELECT 'stored' AS source, 'urn:ngsi-ld:Device:' || device_id AS oid, ts, "temp", hum, lum, nrj FROM flat
  WHERE NOT regexp_matches(device_id, '^\s*$') AND ts IS NOT NULL AND coalesce(isfinite("temp"), true)
    AND coalesce(isfinite(hum), true) AND coalesce(isfinite(lum), true) AND coalesce(isfinite(nrj), true)
  UNION ALL SELECT 'published', device_id, ts, "temp", hum, lum, nrj FROM msg_events
),
measures(pid, sensor) AS (
  VALUES ('temperature_2', 'temp'), ('relativeHumidity', 'hum'), ('illuminance', 'lum'), ('energyConsumed', 'nrj')
),
observed AS (
  UNPIVOT valid_events ON "temp", hum, lum, nrj INTO NAME sensor VALUE value
  UNION ALL BY NAME
  SELECT 'polled' AS source, oid, timezone('UTC', ts) AS ts, sensor, CAST(value_json AS DOUBLE) AS value
  FROM property_updates JOIN measures USING (pid)
  WHERE CASE WHEN json_valid(value_json) THEN json_type(value_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE') END
),
typed AS (
  SELECT o.*, i.device_type FROM (SELECT DISTINCT source, oid, sensor, ts, value FROM observed) o LEFT JOIN device_inventory i USING (oid)
)
SELECT source, oid, device_type, sensor, ts, value,
       CASE WHEN min(value) OVER series < max(value) OVER series
            THEN (value - avg(value) OVER series) / stddev_pop(value) OVER series END AS zscore
FROM typed WINDOW series AS (PARTITION BY source, device_type, sensor)"""

GAP_FREE_DATASET_SQL = "WITH accepted AS (" + ACCURATE_READINGS_SQL + """),
hours AS (
  SELECT device_id, sensor, date_trunc('hour', ts) AS hour, avg(value) AS value, count(*) AS n FROM accepted GROUP BY ALL
),
grid AS (
  SELECT device_id, sensor, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hours GROUP BY device_id, sensor
),
around AS (
  SELECT g.*, h.value, coalesce(h.n, 0) AS n_readings,
         last_value(CASE WHEN n > 0 THEN {'at': g.hour, 'value': h.value} END IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING) AS a,
         first_value(CASE WHEN n > 0 THEN {'at': g.hour, 'value': h.value} END IGNORE NULLS)
           OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM grid g LEFT JOIN hours h ON h.device_id = g.device_id AND h.sensor = g.sensor AND h.hour = g.hour
  WINDOW series AS (PARTITION BY g.device_id, g.sensor ORDER BY g.hour)
)
SELECT device_id, sensor, hour,
       coalesce(value, a.value + (b.value - a.value) * epoch(hour - a.at) / epoch(b.at - a.at)) AS value, n_readings
FROM around"""

PUBLISHED_VALUE_AUDIT_SQL = r"""
WITH messages AS (
  SELECT DISTINCT key, topic, value, ts FROM device_messages
  WHERE json_valid(value) AND regexp_matches(key, '^d:[^:]+:[^:]+:.+$')
),
entries AS (
  SELECT regexp_extract(key, '^d:[^:]+:[^:]+:(.+)$', 1) AS oid, ts, unnest(json_extract(value, '$.data[*]')) AS entry
  FROM messages WHERE json_type(value, '$.data') = 'ARRAY'
),
published AS (
  SELECT oid, json_extract_string(entry, '$.property') AS pid, ts, coalesce(json_extract(entry, '$.value'), 'null') AS value
  FROM entries WHERE json_type(entry, '$.property') = 'VARCHAR'
),
updates AS (
  SELECT oid, pid, ts, value_json FROM property_updates
  QUALIFY row_number() OVER (PARTITION BY oid, pid, ts ORDER BY seq DESC) = 1
),
compared AS (
  SELECT p.oid, p.pid, u.ts IS NOT NULL AS known,
         CASE WHEN json_type(p.value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(u.value_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(p.value AS DOUBLE) = CAST(u.value_json AS DOUBLE)
              ELSE CAST(json(p.value) AS VARCHAR) = CAST(json(u.value_json) AS VARCHAR) END AS same
  FROM published p ASOF LEFT JOIN updates u ON u.oid = p.oid AND u.pid = p.pid AND u.ts <= p.ts
)
SELECT oid, pid, count(*) AS n_published, count(*) FILTER (known AND same) AS n_current,
       count(*) FILTER (known AND NOT same) AS n_outdated, count(*) FILTER (NOT known) AS n_unknown
FROM compared GROUP BY oid, pid"""
