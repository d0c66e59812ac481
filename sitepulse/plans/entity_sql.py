"""DuckDB SQL stating what the entity and lookup jobs return.

Computed with DuckDB's own JSON functions over the raw export lines; shares
no parsing code with the Spark jobs.  Only jobs whose outputs are plain
values have a statement here (JSON value text is compared as parsed JSON
elsewhere).
"""

ENTITY_CTE = r"""
parsable AS (SELECT doc, fetched_at FROM entity_docs WHERE json_valid(doc)),
lines AS (
  SELECT json_extract_string(doc, '$.id') AS oid, doc, timezone('UTC', fetched_at) AS fetched_at
  FROM parsable WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR'
),
cur AS (SELECT oid, arg_max(doc, fetched_at) AS doc, max(fetched_at) AS fetched_at FROM lines GROUP BY oid),
keyed AS (
  SELECT oid, doc, unnest(json_keys(doc)) AS key, generate_subscripts(json_keys(doc), 1) - 1 AS pos
  FROM cur
),
attrs AS (
  SELECT oid, CAST(pos AS INTEGER) AS pos, key,
         json_extract(doc, '$."' || replace(key, '"', '\"') || '"') AS attr
  FROM keyed WHERE key NOT IN ('id', 'type', 'createdAt')
)"""

NAME_EXPR = r"""CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name')
            WHEN json_type(doc, '$.name.value') = 'VARCHAR' THEN json_extract_string(doc, '$.name.value') END"""

TYPE_EXPR = r"""CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END"""

COORD_EXPR = r"""CASE WHEN json_type(doc, '$.location.value.coordinates[{i}]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(doc, '$.location.value.coordinates[{i}]') AS DOUBLE) END"""

VALUE_TYPE_EXPR = r"""CASE json_type(attr, '$.value')
         WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
         WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(attr, '$.value') AS DOUBLE)
                                    = floor(CAST(json_extract(attr, '$.value') AS DOUBLE))
                                 THEN 'integer' ELSE 'double' END
         WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END"""

NORMALIZED_EXPR = r"""lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           {k}, '[_0-9]', '', 'g'), '([a-z])([A-Z])', '\1 \2', 'g'), '([A-Z])([A-Z][a-z])', '\1 \2', 'g'),
           '[^A-Za-z]+', ' ', 'g')))"""

PROPERTY_FILTER = "json_type(attr, '$.type') = 'VARCHAR' AND json_extract_string(attr, '$.type') = 'Property'"

LOAD_ENTITIES_SQL = "WITH " + ENTITY_CTE + f"""
SELECT oid, {TYPE_EXPR} AS entity_type, {NAME_EXPR} AS name,
       CASE WHEN json_type(doc, '$.containedIn.object') = 'VARCHAR'
            THEN json_extract_string(doc, '$.containedIn.object') END AS contained_in,
       {COORD_EXPR.format(i=0)} AS longitude, {COORD_EXPR.format(i=1)} AS latitude,
       CAST(len(json_keys(doc)) AS INTEGER) AS n_keys, fetched_at
FROM lines"""

ENTITY_REGISTRY_SQL = "WITH " + ENTITY_CTE + """
SELECT DISTINCT oid FROM lines"""

ENTITY_LOCATIONS_SQL = "WITH " + ENTITY_CTE + """
SELECT oid, 0 AS pos, 's4bldg:BuildingSpace' AS location_type, 'Office' AS label,
       CASE WHEN json_type(doc, '$.containedIn.object') = 'VARCHAR'
            THEN json_extract_string(doc, '$.containedIn.object') END AS location_id FROM cur
UNION ALL SELECT oid, 1, 's4city:City', 'Toulouse', NULL FROM cur
UNION ALL SELECT oid, 2, 's4city:Country', 'France', 'http://dbpedia.org/resource/France' FROM cur"""

GPS_DESCRIPTORS_SQL = "WITH " + ENTITY_CTE + f""",
pts AS (SELECT oid, {COORD_EXPR.format(i=0)} AS lon, {COORD_EXPR.format(i=1)} AS lat FROM cur)
SELECT oid, 0 AS pos, 'longitude' AS pid, 'adapters:GPSLongitude' AS monitors,
       'longitude_value' AS field_name, lon AS static_value
FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL
UNION ALL
SELECT oid, 1, 'latitude', 'adapters:GPSLatitude', 'latitude_value', lat
FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL"""

ATTRIBUTE_TIMES_SQL = "WITH " + ENTITY_CTE + """
SELECT oid, pos, key, coalesce(json_extract_string(attr, '$.observedAt'),
                               json_extract_string(attr, '$.modifiedAt'),
                               json_extract_string(attr, '$.createdAt'), '') AS timestamp
FROM attrs"""

ATTRIBUTE_VALUE_TYPES_SQL = "WITH " + ENTITY_CTE + f"""
SELECT oid, pos, key, {VALUE_TYPE_EXPR} AS value_type FROM attrs WHERE {PROPERTY_FILTER}"""

ATTRIBUTE_DESCRIPTORS_SQL = "WITH " + ENTITY_CTE + f"""
SELECT oid, pos, key AS pid, key AS monitors, '/objects/{{oid}}/properties/{{pid}}' AS href,
       'object' AS output_type, {VALUE_TYPE_EXPR} AS value_type
FROM attrs WHERE {PROPERTY_FILTER}"""

NORMALIZED_KEYS_SQL = "WITH " + ENTITY_CTE + f""",
all_keys AS (SELECT DISTINCT unnest(json_keys(doc)) AS key FROM lines)
SELECT key, {NORMALIZED_EXPR.format(k='key')} AS normalized
FROM all_keys WHERE key NOT IN ('id', 'type', 'createdAt')"""

LOOKUP_STATUS_CTE = ENTITY_CTE + f""",
pairs AS (SELECT DISTINCT oid, pid FROM lookup_requests),
status AS (
  SELECT p.oid, p.pid,
         CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.oid = p.oid) THEN 'entity_not_found'
              WHEN EXISTS (SELECT 1 FROM attrs a WHERE a.oid = p.oid
                           AND (a.key = p.pid OR {NORMALIZED_EXPR.format(k='a.key')} = lower(p.pid)))
              THEN 'ok' ELSE 'property_not_found' END AS status
  FROM pairs p
)"""

UNRESOLVED_LOOKUPS_SQL = "WITH " + LOOKUP_STATUS_CTE + """
SELECT oid, pid, status FROM status WHERE status <> 'ok'"""

LOOKUP_HIT_RATE_SQL = "WITH " + LOOKUP_STATUS_CTE + """
SELECT r.pid, count(*) AS n_requests, count(*) FILTER (WHERE s.status = 'ok') AS n_ok,
       count(*) FILTER (WHERE s.status = 'property_not_found') AS n_property_not_found,
       count(*) FILTER (WHERE s.status = 'entity_not_found') AS n_entity_not_found
FROM lookup_requests r JOIN status s ON r.oid = s.oid AND r.pid = s.pid
GROUP BY r.pid"""

LOOKUP_ENTITIES_SQL = "WITH " + ENTITY_CTE + f"""
SELECT oid, {TYPE_EXPR} AS entity_type, {NAME_EXPR} AS name, fetched_at
FROM cur WHERE oid IN (SELECT oid FROM lookup_requests)"""

REGISTRY_DRIFT_SQL = "WITH " + ENTITY_CTE + """,
listed AS (SELECT oid, unnest(properties).pid AS pid FROM registered_things),
unknown AS (
  SELECT l.oid, count(*) FILTER (WHERE (l.pid IS NULL OR l.pid NOT IN ('longitude', 'latitude'))
                                 AND NOT EXISTS (SELECT 1 FROM attrs a WHERE a.oid = l.oid AND a.key = l.pid))
         AS n
  FROM listed l GROUP BY l.oid
)
SELECT coalesce(r.oid, c.oid) AS oid,
       CASE WHEN r.oid IS NOT NULL AND c.oid IS NOT NULL THEN 'both'
            WHEN c.oid IS NOT NULL THEN 'unregistered' ELSE 'orphan' END AS status,
       CASE WHEN r.oid IS NOT NULL AND c.oid IS NOT NULL THEN coalesce(u.n, 0) END AS n_unknown_pids
FROM registered_things r FULL OUTER JOIN cur c ON r.oid = c.oid
LEFT JOIN unknown u ON u.oid = coalesce(r.oid, c.oid)"""

ENTITY_SNAPSHOT_SQL = "WITH " + ENTITY_CTE + f"""
SELECT oid, {TYPE_EXPR} AS entity_type, fetched_at, doc FROM cur"""
