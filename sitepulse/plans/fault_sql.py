"""DuckDB SQL stating what the jobs on incidents, isolation and coverage return."""

from sitepulse.plans.entity_sql import ENTITY_CTE
from sitepulse.plans.sensor_sql import FLAT_EVENTS_CTE, READINGS_CTE, SCORES_CTE, STATS_CTE

EVERY_READING_CTE = READINGS_CTE.removesuffix(")") + """
  UNION ALL SELECT event_id, device_id, device_type, ts, 'co2', co2 FROM flat WHERE co2 IS NOT NULL
)"""

EVERY_MEASURE_FAULTS_SQL = "WITH " + EVERY_READING_CTE + SCORES_CTE + """
SELECT event_id, device_id, device_type, ts, sensor, value, zscore, direction
FROM marked WHERE is_anomaly"""

ACCURATE_READINGS_SQL = "WITH " + EVERY_READING_CTE.replace("readings AS (", r"""valid AS (
  SELECT * FROM flat
  WHERE NOT regexp_matches(device_id, '^\s*$') AND ts IS NOT NULL AND coalesce(isfinite("temp"), true)
    AND coalesce(isfinite(hum), true) AND coalesce(isfinite(lum), true) AND coalesce(isfinite(nrj), true)
),
copies AS (""").replace("FROM flat WHERE", "FROM valid WHERE") + """,
readings AS (SELECT DISTINCT device_id, device_type, ts, sensor, value FROM copies)""" + SCORES_CTE + """
SELECT CAST(ts AS DATE) AS day, device_id, device_type, ts, sensor, value FROM marked WHERE NOT is_anomaly"""

CHOSEN_DEVICE_ROLLUP_SQL = "WITH " + READINGS_CTE + """,
chosen AS (
  SELECT 'bldg01-lobby-temp-main' AS device_id
  UNION ALL (SELECT device_id FROM flat WHERE device_id <> 'bldg01-lobby-temp-main'
             GROUP BY device_id ORDER BY count(*) DESC, device_id LIMIT 1)
)
SELECT device_id, sensor, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS ts,
       max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value
FROM readings WHERE ts IS NOT NULL AND device_id IN (SELECT device_id FROM chosen) GROUP BY ALL"""

FAULT_INCIDENTS_SQL = "WITH " + STATS_CTE + """,
flagged AS (
  SELECT *, coalesce(ts - lag(ts) OVER series >= INTERVAL 30 MINUTE, true) AS starts
  FROM marked WHERE is_anomaly AND ts IS NOT NULL
  WINDOW series AS (PARTITION BY device_id, sensor ORDER BY ts)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY device_id, sensor ORDER BY ts) AS incident FROM flagged
)
SELECT device_id, sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (direction = 'spike') AS n_spikes,
       count(*) FILTER (direction = 'dip') AS n_dips, max(abs(zscore)) AS max_abs_zscore
FROM numbered GROUP BY device_id, sensor, incident"""

STUCK_SENSORS_SQL = "WITH " + EVERY_READING_CTE + """,
times AS (
  SELECT device_id, sensor, ts, CASE WHEN min(value) = max(value) THEN min(value) END AS held
  FROM readings WHERE ts IS NOT NULL GROUP BY device_id, sensor, ts
),
changes AS (
  SELECT *, CASE WHEN held = lag(held) OVER (PARTITION BY device_id, sensor ORDER BY ts) THEN 0 ELSE 1 END AS changed
  FROM times
),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY device_id, sensor ORDER BY ts) AS run FROM changes),
stretches AS (
  SELECT device_id, sensor, min(ts) AS start_ts, max(ts) AS end_ts, min(held) AS value, count(*) AS n_times
  FROM runs GROUP BY device_id, sensor, run HAVING count(*) > 1
)
SELECT * FROM stretches
QUALIFY row_number() OVER (PARTITION BY device_id, sensor ORDER BY end_ts - start_ts DESC, start_ts) = 1"""

FAULTY_DEVICES_SQL = "WITH " + STATS_CTE + "," + ENTITY_CTE + """,
spaces AS (
  SELECT oid, CASE WHEN json_type(doc, '$.containedIn.object') = 'VARCHAR'
                   THEN json_extract_string(doc, '$.containedIn.object') END AS space_id FROM cur
),
placed AS (
  SELECT m.device_id, m.sensor, m.direction, date_trunc('hour', m.ts) AS hour, s.space_id
  FROM marked m LEFT JOIN spaces s ON s.oid = 'urn:ngsi-ld:Device:' || m.device_id WHERE m.ts IS NOT NULL
),
flagged AS (
  SELECT device_id, sensor, direction, hour, space_id, count(*) AS n_flagged
  FROM placed WHERE direction IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT f.*, (SELECT count(DISTINCT p.device_id) FROM placed p WHERE p.space_id = f.space_id AND p.sensor = f.sensor
                 AND p.hour = f.hour AND p.device_id <> f.device_id) AS n_peers,
         (SELECT count(DISTINCT p.device_id) FROM placed p WHERE p.space_id = f.space_id AND p.sensor = f.sensor
            AND p.hour = f.hour AND p.device_id <> f.device_id AND p.direction = f.direction) AS n_peers_flagged
  FROM flagged f
)
SELECT *, CASE WHEN n_peers = 0 THEN 'unknown' WHEN n_peers_flagged > 0 THEN 'shared' ELSE 'device' END AS verdict
FROM counted"""

REPORTING_COVERAGE_SQL = "WITH " + FLAT_EVENTS_CTE + """,
devices AS (SELECT t.oid, i.device_type FROM registered_things t LEFT JOIN device_inventory i USING (oid)),
active AS (
  SELECT DISTINCT d.oid, d.device_type, date_trunc('hour', f.ts) AS hour
  FROM flat f JOIN devices d ON d.oid = 'urn:ngsi-ld:Device:' || f.device_id WHERE f.ts IS NOT NULL
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM active),
types AS (SELECT device_type, count(*) AS n_registered FROM devices GROUP BY device_type)
SELECT t.device_type, h.hour, count(a.oid) AS n_reporting, any_value(t.n_registered) AS n_registered
FROM types t CROSS JOIN hours h
LEFT JOIN active a ON a.device_type IS NOT DISTINCT FROM t.device_type AND a.hour = h.hour
GROUP BY t.device_type, h.hour"""
