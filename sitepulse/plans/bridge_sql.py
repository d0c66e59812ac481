"""DuckDB SQL stating what the bridge jobs return, over the raw tables."""

THING_CATALOGUE_SQL = """
SELECT oid, CAST(pos - 1 AS INTEGER) AS pos, properties[pos].pid AS pid
FROM (SELECT oid, properties, generate_subscripts(properties, 1) AS pos FROM registered_things)
UNION ALL
SELECT oid, NULL, NULL FROM registered_things WHERE properties IS NULL OR len(properties) = 0"""

PROPERTY_REPLIES_SQL = """
SELECT oid, pid, timezone('UTC', received_at) AS received_at, message[1]."timestamp" AS "timestamp",
       message[1].value_json AS value_json
FROM property_replies"""

LATEST_VALUES_SQL = """
SELECT oid, pid, timezone('UTC', ts) AS ts, seq, value_json,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp"
FROM property_updates
QUALIFY row_number() OVER (PARTITION BY oid, pid ORDER BY ts DESC, seq DESC) = 1"""

MESSAGE_KEYS_SQL = """
SELECT oid, 'd:q7x2mf:device:' || oid AS key FROM registered_things"""

MESSAGE_VALIDATION_SQL = r"""
SELECT key, topic, timezone('UTC', ts) AS ts, reason FROM (
  SELECT key, topic, ts,
         CASE WHEN value IS NULL OR regexp_matches(value, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(value) THEN 'malformed'
              WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.data'), '') <> 'ARRAY'
                THEN 'no_data'
              WHEN NOT regexp_matches(key, '^d:[^:]+:[^:]+:.+$') THEN 'bad_key' END AS reason
  FROM device_messages
) WHERE reason IS NOT NULL"""

# Flat events from valid platform messages; the measure is the first entry with the mapped
# property name when its value is a JSON number.
MESSAGE_EVENTS_CTE = r"""
parsable AS (
  SELECT key, topic, value, ts FROM device_messages
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\s*$') AND json_valid(value)
),
valid AS (
  SELECT key, topic, ts, json_extract(value, '$.data[*]') AS entries FROM parsable
  WHERE json_type(value, '$.data') = 'ARRAY' AND regexp_matches(key, '^d:[^:]+:[^:]+:.+$')
),
picked AS (
  SELECT key, topic, ts,
         list_filter(entries, lambda e: json_extract_string(e, '$.property') = 'temperature_2')[1] AS t,
         list_filter(entries, lambda e: json_extract_string(e, '$.property') = 'relativeHumidity')[1] AS h,
         list_filter(entries, lambda e: json_extract_string(e, '$.property') = 'illuminance')[1] AS l,
         list_filter(entries, lambda e: json_extract_string(e, '$.property') = 'energyConsumed')[1] AS n
  FROM valid
),
msg_events AS (
  SELECT sha256(key || '|' || CAST(epoch_us(ts) AS VARCHAR)) AS event_id,
         regexp_extract(key, '^d:[^:]+:[^:]+:(.+)$', 1) AS device_id,
         regexp_extract(key, '^d:[^:]+:([^:]+):', 1) AS device_type,
         split_part(topic, '/', 3) AS event_type,
         strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp", timezone('UTC', ts) AS ts,
         CASE WHEN json_type(t, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.value') AS DOUBLE) END AS "temp",
         CASE WHEN json_type(h, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.value') AS DOUBLE) END AS hum,
         CASE WHEN json_type(l, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(l, '$.value') AS DOUBLE) END AS lum,
         CASE WHEN json_type(n, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(n, '$.value') AS DOUBLE) END AS nrj
  FROM picked
)"""

MESSAGE_EVENTS_SQL = "WITH " + MESSAGE_EVENTS_CTE + """
SELECT * FROM msg_events"""

PUBLISHED_FAULTS_SQL = "WITH " + MESSAGE_EVENTS_CTE + r""",
readings AS (
  SELECT event_id, device_id, device_type, ts, 'temp' AS sensor, "temp" AS value FROM msg_events WHERE isfinite("temp")
  UNION ALL SELECT event_id, device_id, device_type, ts, 'hum', hum FROM msg_events WHERE isfinite(hum)
  UNION ALL SELECT event_id, device_id, device_type, ts, 'lum', lum FROM msg_events WHERE isfinite(lum)
  UNION ALL SELECT event_id, device_id, device_type, ts, 'nrj', nrj FROM msg_events WHERE isfinite(nrj)
),
stats AS (SELECT device_type, sensor, avg(value) AS mean, stddev_pop(value) AS sd FROM readings GROUP BY ALL),
scored AS (
  SELECT r.*, CASE WHEN s.sd > 0 THEN (r.value - s.mean) / s.sd END AS zscore
  FROM readings r JOIN stats s ON r.device_type IS NOT DISTINCT FROM s.device_type AND r.sensor = s.sensor
)
SELECT event_id, device_id, device_type, ts, sensor, value, zscore,
       CASE WHEN zscore >= 2 THEN 'spike' ELSE 'dip' END AS direction
FROM scored WHERE zscore >= 2 OR zscore <= -2"""

DELIVERED_MESSAGES_SQL = """
SELECT key, topic, value, timezone('UTC', ts) AS ts FROM device_messages"""
