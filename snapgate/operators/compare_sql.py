"""Expected-result SQL (DuckDB dialect) for table statistics and content comparison.

The content queries state the comparison with SQL set operations per dataset
(``EXCEPT`` for the one-way distinct difference, ``EXCEPT ALL`` both ways for
the multiset difference), independently of the grouping the operators use.
"""

from snapgate.operators.catalog_sql import PRESENCE_CTE

COMPARED = "shape, feature_id, label, category, status_code, amount, is_active, unit_count, observed_at, props"

_MASKED = ",\n    ".join(
    f"CASE WHEN coalesce(m.has_{c}, false) THEN r.{c} END AS {c}" for c in COMPARED.split(", ")
)
_MASK_AGG = ", ".join(f"bool_or(column_name = '{c}') AS has_{c}" for c in COMPARED.split(", "))

TAGGED_CTE = PRESENCE_CTE + f""",
masks AS (SELECT table_schema, table_name, {_MASK_AGG} FROM column_listing GROUP BY ALL),
sides AS (
  SELECT account AS table_schema, table_name, account, table_name AS dt, 'S' AS side FROM pairs
  UNION ALL
  SELECT compare_schema, table_name, account, table_name, 'T' FROM pairs
),
tagged AS (
  SELECT s.account, s.dt AS table_name, s.side,
    {_MASKED}
  FROM table_rows r
  JOIN sides s ON r.table_schema = s.table_schema AND r.table_name = s.table_name
  LEFT JOIN masks m ON m.table_schema = s.account AND m.table_name = s.dt
)
"""

STATS_CTE = """
WITH stats AS (
  SELECT table_schema, table_name, count(*) AS row_count, max(row_version) AS high_water
  FROM table_rows GROUP BY ALL
)
"""

ROW_COUNTS_SQL = STATS_CTE + """
SELECT l.table_schema, l.table_name, coalesce(s.row_count, 0) AS row_count
FROM (SELECT DISTINCT table_schema, table_name FROM table_listing) l
LEFT JOIN stats s USING (table_schema, table_name)
"""

HIGH_WATER_MARK_SQL = STATS_CTE + """
SELECT l.table_schema, l.table_name, s.high_water
FROM (SELECT DISTINCT table_schema, table_name FROM table_listing) l
LEFT JOIN stats s USING (table_schema, table_name)
"""

LARGEST_TABLES_SQL = STATS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, table_schema, table_name) AS INTEGER) AS rank,
       table_schema, table_name, row_count
FROM stats ORDER BY rank LIMIT 10
"""

CONTENT_DIFF_SQL = TAGGED_CTE + f""",
d AS (
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'S'
  EXCEPT
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'T'
)
SELECT p.account, p.table_name, (SELECT count(*) FROM d WHERE d.account = p.account AND d.table_name = p.table_name) AS diff_rows
FROM pairs p
"""

CONTENT_DIFF_STRICT_SQL = TAGGED_CTE + f""",
so AS (
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'S'
  EXCEPT ALL
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'T'
),
tos AS (
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'T'
  EXCEPT ALL
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'S'
),
c AS (
  SELECT p.account, p.table_name,
    (SELECT count(*) FROM so WHERE so.account = p.account AND so.table_name = p.table_name) AS source_only,
    (SELECT count(*) FROM tos WHERE tos.account = p.account AND tos.table_name = p.table_name) AS target_only
  FROM pairs p
)
SELECT account, table_name, source_only, target_only, source_only + target_only > 0 AS changed FROM c
"""

CONTENT_DIFF_ROWS_SQL = TAGGED_CTE + f""",
mult AS (
  SELECT account, table_name, {COMPARED},
         sum(CASE WHEN side = 'S' THEN 1 ELSE 0 END) AS k, sum(CASE WHEN side = 'T' THEN 1 ELSE 0 END) AS m
  FROM tagged GROUP BY ALL
)
SELECT account, table_name, CASE WHEN k > m THEN 'SOURCE_ONLY' ELSE 'TARGET_ONLY' END AS side,
       CAST(abs(k - m) AS BIGINT) AS copies, {COMPARED}
FROM mult WHERE k <> m
"""

DUPLICATE_ROWS_SQL = f"""
WITH g AS (SELECT table_schema, table_name, {COMPARED}, count(*) AS c FROM table_rows GROUP BY ALL)
SELECT table_schema, table_name, count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY ALL HAVING sum(c) > count(*)
"""

COUNTED_CTE = PRESENCE_CTE + """,
stats AS (SELECT table_schema, table_name, count(*) AS row_count, max(row_version) AS high_water FROM table_rows GROUP BY ALL),
counted AS (
  SELECT p.*, coalesce(s.row_count, 0) AS source_rows, coalesce(g.row_count, 0) AS target_rows, s.high_water
  FROM pairs p
  LEFT JOIN stats s ON s.table_schema = p.account AND s.table_name = p.table_name
  LEFT JOIN stats g ON g.table_schema = p.compare_schema AND g.table_name = p.table_name
)
"""

ROWCOUNT_DRIFT_SQL = COUNTED_CTE + """,
c AS (
  SELECT *, CASE WHEN rowcount_difference_threshold IS NULL OR rowcount_difference_threshold = 0
                 THEN CASE WHEN source_rows < 50 AND target_rows < 50 THEN 200.0 ELSE 15.0 END
                 ELSE rowcount_difference_threshold END::DOUBLE AS pct
  FROM counted WHERE target_rows > 0 AND source_rows <> target_rows
),
b AS (
  SELECT *, CAST(trunc(target_rows::DOUBLE * (1.0::DOUBLE - pct * 0.01::DOUBLE)) AS BIGINT) AS lower,
            CAST(trunc(target_rows::DOUBLE * (1.0::DOUBLE + pct * 0.01::DOUBLE)) AS BIGINT) AS upper
  FROM c
)
SELECT account, table_name, source_rows, target_rows, pct, lower, upper,
  CASE WHEN source_rows < lower THEN 'TOO_FEW' WHEN source_rows > upper THEN 'TOO_MANY' ELSE 'PASS' END AS result
FROM b
"""

CHANGE_VERDICT_SQL = TAGGED_CTE.replace("WITH ", "WITH ", 1) + f""",
stats AS (SELECT table_schema, table_name, count(*) AS row_count FROM table_rows GROUP BY ALL),
counted AS (
  SELECT p.*, coalesce(s.row_count, 0) AS source_rows, coalesce(g.row_count, 0) AS target_rows
  FROM pairs p
  LEFT JOIN stats s ON s.table_schema = p.account AND s.table_name = p.table_name
  LEFT JOIN stats g ON g.table_schema = p.compare_schema AND g.table_name = p.table_name
),
d AS (
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'S'
  EXCEPT
  SELECT account, table_name, {COMPARED} FROM tagged WHERE side = 'T'
),
v AS (
  SELECT account, table_name,
    CASE WHEN compare_schema = account THEN 'UNCHANGED'
         WHEN target_rows = 0 THEN 'FIRST_LOAD'
         WHEN source_rows <> target_rows THEN 'COUNT_CHANGED'
         WHEN (SELECT count(*) FROM d WHERE d.account = counted.account AND d.table_name = counted.table_name) > 0
           THEN 'CONTENT_CHANGED'
         ELSE 'UNCHANGED' END AS reason
  FROM counted WHERE source_rows > 0
)
SELECT account, table_name, reason <> 'UNCHANGED' AS changed, reason FROM v
"""

_PICK_CTE = COUNTED_CTE + """,
pick AS (SELECT account, compare_schema, table_name FROM counted ORDER BY source_rows DESC, account, table_name LIMIT 1)
"""

READ_SNAPSHOT_SQL = _PICK_CTE + """
SELECT r.objectid, r.gdb_geomattr_data, r.shape, r.feature_id, r.label, r.category, r.status_code, r.amount,
       r.is_active, r.unit_count, r.observed_at, r.props, r.row_version
FROM table_rows r JOIN pick p ON r.table_schema = p.account AND r.table_name = p.table_name
"""

COMPARABLE_PROJECTION_SQL = _PICK_CTE + f""",
masks AS (SELECT table_schema, table_name, {_MASK_AGG} FROM column_listing GROUP BY ALL),
sides AS (
  SELECT account AS table_schema, table_name, account, 'source' AS side FROM pick
  UNION ALL
  SELECT compare_schema, table_name, account, 'target' FROM pick
)
SELECT s.side,
    {_MASKED}
FROM table_rows r
JOIN sides s ON r.table_schema = s.table_schema AND r.table_name = s.table_name
LEFT JOIN masks m ON m.table_schema = s.account AND m.table_name = r.table_name
"""
