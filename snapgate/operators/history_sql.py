"""Expected-result SQL (DuckDB dialect) for run-history queries, stated with plain
per-dataset window functions."""

from snapgate.operators.registry_sql import REGISTRY_CTE

RUNS_CTE = """
WITH runs AS (
  SELECT DISTINCT ON (lower(table_owner), lower(table_name), dag_run_id, try_number)
    lower(table_owner) AS table_owner, lower(table_name) AS table_name, dag_run_id, try_number,
    tables_different, xmin_num, row_count, recorded, ingested_at
  FROM run_log {where}
  ORDER BY lower(table_owner), lower(table_name), dag_run_id, try_number
)
"""

ROWCOUNT_HISTORY_SQL = RUNS_CTE.format(where="WHERE row_count IS NOT NULL") + """
SELECT table_owner, table_name, dag_run_id, try_number, recorded, row_count,
  lag(row_count) OVER w AS prev_row_count, row_count - lag(row_count) OVER w AS delta
FROM runs WINDOW w AS (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number)
"""

DRIFT_BAND_BACKTEST_SQL = REGISTRY_CTE + """,
runs AS (
  SELECT DISTINCT ON (lower(table_owner), lower(table_name), dag_run_id, try_number)
    lower(table_owner) AS table_owner, lower(table_name) AS table_name, dag_run_id, try_number, row_count, recorded
  FROM run_log WHERE row_count IS NOT NULL
  ORDER BY lower(table_owner), lower(table_name), dag_run_id, try_number
),
h AS (
  SELECT *, lag(row_count) OVER (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number) AS prev
  FROM runs
),
c AS (
  SELECT h.*, CASE WHEN r.rowcount_difference_threshold IS NULL OR r.rowcount_difference_threshold = 0
       THEN CASE WHEN h.row_count < 50 AND h.prev < 50 THEN 200.0 ELSE 15.0 END
       ELSE r.rowcount_difference_threshold END::DOUBLE AS pct
  FROM h LEFT JOIN reg r ON r.account = h.table_owner AND r.table_name = h.table_name
  WHERE h.prev > 0 AND h.prev <> h.row_count
),
b AS (
  SELECT *, CAST(trunc(prev::DOUBLE * (1.0 - pct * 0.01)) AS BIGINT) AS lower,
            CAST(trunc(prev::DOUBLE * (1.0 + pct * 0.01)) AS BIGINT) AS upper FROM c
)
SELECT table_owner, table_name, dag_run_id, try_number, prev AS prev_rows, row_count AS rows, lower, upper,
  CASE WHEN row_count < lower THEN 'TOO_FEW' ELSE 'TOO_MANY' END AS result
FROM b WHERE row_count < lower OR row_count > upper
"""

XMIN_REGRESSIONS_SQL = RUNS_CTE.format(where="WHERE xmin_num IS NOT NULL") + """,
h AS (SELECT *, lag(xmin_num) OVER (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number) AS prev_xmin_num FROM runs)
SELECT table_owner, table_name, dag_run_id, try_number, xmin_num, prev_xmin_num FROM h WHERE xmin_num < prev_xmin_num
"""

LATE_RUNS_SQL = RUNS_CTE.format(where="") + """,
h AS (
  SELECT *, min(ingested_at) OVER (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number
                                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest_newer
  FROM runs
)
SELECT table_owner, table_name, dag_run_id, try_number, recorded, ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(recorded)) / 1000000) AS BIGINT) AS lag_seconds
FROM h WHERE earliest_newer < ingested_at
"""

DUPLICATE_RUNS_SQL = """
SELECT lower(table_owner) AS table_owner, lower(table_name) AS table_name, dag_run_id, count(*) AS rows,
  count(DISTINCT try_number) AS tries,
  count(DISTINCT (dag_run_id, try_number, table_owner, table_name, tables_different, xmin_num, row_count, recorded, ingested_at)) AS distinct_rows
FROM run_log GROUP BY ALL HAVING count(*) > 1
"""

CHANGE_FREQUENCY_SQL = """
WITH r AS (
  SELECT lower(table_owner) AS table_owner, lower(table_name) AS table_name, dag_run_id, try_number,
         bool_or(tables_different) AS changed, min(recorded) AS recorded
  FROM run_log WHERE tables_different IS NOT NULL GROUP BY ALL
)
SELECT table_owner, table_name, count(*) AS runs, sum(changed::INT)::BIGINT AS changed_runs,
  sum(changed::INT) / count(*) AS change_share, min(recorded) AS first_run, max(recorded) AS last_run
FROM r GROUP BY ALL
"""

TOP_CHANGING_DATASETS_SQL = """
WITH r AS (
  SELECT lower(table_owner) AS table_owner, lower(table_name) AS table_name, dag_run_id, try_number,
         bool_or(tables_different) AS changed
  FROM run_log WHERE tables_different IS NOT NULL GROUP BY ALL
),
f AS (SELECT table_owner, table_name, count(*) AS runs, sum(changed::INT)::BIGINT AS changed_runs FROM r GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY changed_runs DESC, table_owner, table_name) AS INTEGER) AS rank,
       table_owner, table_name, changed_runs, runs
FROM f ORDER BY rank LIMIT 20
"""

RUN_SESSIONS_SQL = RUNS_CTE.format(where="") + """,
h AS (SELECT *, lag(recorded) OVER (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number) AS prev FROM runs),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR recorded - prev > INTERVAL 6 HOUR THEN 1 ELSE 0 END)
               OVER (PARTITION BY table_owner, table_name ORDER BY recorded, dag_run_id, try_number) AS sid FROM h)
SELECT table_owner, table_name, min(recorded) AS session_start, max(recorded) AS session_end, count(*) AS runs
FROM s GROUP BY table_owner, table_name, sid
"""
