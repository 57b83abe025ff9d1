"""Expected-result SQL (DuckDB dialect) for the catalog checks; see registry_sql."""

from snapgate.operators.registry_sql import ACTIVE_CTE

PRESENCE_CTE = ACTIVE_CTE + """,
lt AS (SELECT DISTINCT table_schema, table_name FROM table_listing),
presence AS (
  SELECT act.*,
    EXISTS (SELECT 1 FROM lt WHERE lt.table_schema = act.account AND lt.table_name = act.table_name) AS source_exists,
    EXISTS (SELECT 1 FROM lt WHERE lt.table_schema = act.compare_schema AND lt.table_name = act.table_name) AS target_exists
  FROM act
),
pairs AS (SELECT * FROM presence WHERE source_exists AND target_exists)
"""

COLUMN_CATALOG_SQL = """
SELECT l.table_schema, l.table_name, c.column_name, c.data_type,
       CASE WHEN c.column_name IS NULL THEN 'NO_COLUMNS' END AS error
FROM (SELECT DISTINCT table_schema, table_name FROM table_listing) l
LEFT JOIN column_listing c ON c.table_schema = l.table_schema AND c.table_name = l.table_name
"""

TABLE_PRESENCE_SQL = PRESENCE_CTE + """
SELECT account, table_name, source_exists, target_exists FROM presence
"""

SCHEMA_DIFF_CTE = PRESENCE_CTE + """,
cols AS (
  SELECT table_schema, table_name, column_name,
         CASE WHEN column_name = 'shape' THEN 'geometry' ELSE data_type END AS data_type
  FROM column_listing WHERE column_name NOT IN ('objectid', 'gdb_geomattr_data')
),
s AS (SELECT p.account, p.table_name, c.column_name, c.data_type AS source_type
      FROM pairs p JOIN cols c ON c.table_schema = p.account AND c.table_name = p.table_name),
g AS (SELECT p.account, p.table_name, c.column_name, c.data_type AS target_type
      FROM pairs p JOIN cols c ON c.table_schema = p.compare_schema AND c.table_name = p.table_name),
diff AS (
  SELECT coalesce(s.account, g.account) AS account, coalesce(s.table_name, g.table_name) AS table_name,
         coalesce(s.column_name, g.column_name) AS column_name,
         CASE WHEN g.target_type IS NULL THEN 'ONLY_SOURCE' WHEN s.source_type IS NULL THEN 'ONLY_TARGET'
              WHEN s.source_type <> g.target_type THEN 'TYPE_CHANGED' END AS kind,
         s.source_type, g.target_type
  FROM s FULL JOIN g ON s.account = g.account AND s.table_name = g.table_name AND s.column_name = g.column_name
)
"""

SCHEMA_DIFF_SQL = SCHEMA_DIFF_CTE + """
SELECT account, table_name, column_name, kind, source_type, target_type FROM diff WHERE kind IS NOT NULL
"""

SCHEMA_DRIFT_SUMMARY_SQL = SCHEMA_DIFF_CTE + """
SELECT account, kind, count(DISTINCT table_name) AS datasets, count(*) AS columns
FROM diff WHERE kind IS NOT NULL GROUP BY account, kind
"""

AUDIT_CTE = ACTIVE_CTE + """,
audit0 AS (
  SELECT act.account, act.table_name,
    EXISTS (SELECT 1 FROM sde_registry r WHERE r.schema = act.account AND lower(r.table_name) = lower(act.table_name)) AS has_row,
    EXISTS (SELECT 1 FROM gdb_items i WHERE lower(i.name) = 'gisdb.' || act.account || '.' || lower(act.table_name)) AS has_item
  FROM act
),
audit AS (
  SELECT account, table_name,
    CASE WHEN has_row AND has_item THEN 'registered' WHEN NOT has_row AND NOT has_item THEN 'unregistered'
         ELSE 'inconsistent' END AS state,
    CASE WHEN has_row AND NOT has_item THEN 'ITEM' WHEN has_item AND NOT has_row THEN 'REGISTRY_ROW' END AS missing
  FROM audit0
)
"""

REGISTRATION_AUDIT_SQL = AUDIT_CTE + """
SELECT account, table_name, state, missing FROM audit
"""

REGISTERED_IDENTITY_SQL = AUDIT_CTE + """,
r AS (SELECT schema AS account, lower(table_name) AS t, arg_min(rowid_column, registration_id) AS rowid_column
      FROM sde_registry GROUP BY ALL),
i AS (SELECT lower(name) AS item_name, arg_min(definition, objectid) AS definition FROM gdb_items GROUP BY ALL),
j AS (
  SELECT a.account, a.table_name, r.rowid_column,
    CASE WHEN regexp_matches(i.definition, '(?s)<Name>(.*?)</Name>')
         THEN regexp_extract(i.definition, '(?s)<Name>(.*?)</Name>', 1) END AS registered_name
  FROM audit a
  LEFT JOIN r ON r.account = a.account AND r.t = lower(a.table_name)
  LEFT JOIN i ON i.item_name = 'gisdb.' || a.account || '.' || lower(a.table_name)
  WHERE a.state = 'registered'
)
SELECT account, table_name, registered_name, rowid_column,
  CASE WHEN registered_name IS NULL THEN 'BAD_DEFINITION'
       WHEN lower(rowid_column) IS DISTINCT FROM 'objectid' THEN 'BAD_ROWID' ELSE 'OK' END AS result
FROM j
"""

TYPE_POLICY_SQL = AUDIT_CTE + """,
v AS (
  SELECT list_transform(string_split(split_part(trim(max(description)), ' ', 1), '.'), lambda x: TRY_CAST(x AS INTEGER)) AS parts
  FROM sde_version
),
vp AS (
  SELECT list_concat(parts, list_transform(range(greatest(0, 5 - len(parts))), lambda x: 0)) AS p,
         [10, 9, 0, 2, 8] || list_transform(range(greatest(0, len(parts) - 5)), lambda x: 0) AS pinned
  FROM v
),
subject AS (
  SELECT act.account, act.table_name FROM act JOIN audit USING (account, table_name)
  WHERE audit.state = 'registered' OR coalesce(act.force_viewer_registered, false)
)
SELECT s.account, s.table_name, c.column_name, c.data_type,
  CASE WHEN c.data_type = 'boolean' OR c.udt_name = 'bool' THEN 'BOOL'
       WHEN (c.data_type = 'bigint' OR c.udt_name = 'int8') AND (SELECT p <= pinned FROM vp) THEN 'INT8' END AS reason
FROM subject s JOIN column_listing c ON c.table_schema = s.account AND c.table_name = s.table_name
WHERE c.column_name NOT IN ('objectid', 'gdb_geomattr_data', 'shape')
  AND (c.data_type = 'boolean' OR c.udt_name = 'bool'
       OR ((c.data_type = 'bigint' OR c.udt_name = 'int8') AND (SELECT p <= pinned FROM vp)))
"""

OWNER_DRIFT_SQL = ACTIVE_CTE + """
SELECT DISTINCT l.table_schema, l.table_name, l.tableowner AS current_owner, l.table_schema AS new_owner
FROM (SELECT DISTINCT viewer_schema, table_name FROM act) p
JOIN table_listing l ON l.table_schema = p.viewer_schema AND l.table_name = p.table_name
WHERE l.tableowner IS DISTINCT FROM l.table_schema
"""

UNREGISTERED_SPATIAL_TABLES_SQL = AUDIT_CTE + """
SELECT a.account, a.table_name, a.state, c.udt_name AS shape_type
FROM audit a JOIN column_listing c ON c.table_schema = a.account AND c.table_name = a.table_name
WHERE c.column_name = 'shape' AND a.state <> 'registered'
"""
