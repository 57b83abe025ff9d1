r"""Expected-result SQL (DuckDB dialect) for the registry queries.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the matching operator returns.  The tests run both
and compare.  ``ACTIVE_CTE`` derives the registry and ends with ``act``, the
active datasets; other SQL modules build on it.
"""

REGISTRY_CTE = r"""
WITH cfg AS (
  SELECT *,
    lower(regexp_replace(account_name, '^\s+|\s+$', '', 'g')) AS a,
    lower(regexp_replace(regexp_extract(config_path, '([^/\\]*)$', 1), '^(.+)\.[^.]*$', '\1')) AS t
  FROM dataset_configs
),
keyed AS (
  SELECT *, min(config_path) OVER (PARTITION BY a, t) AS first_path,
         count(*) OVER (PARTITION BY a, t) AS copies
  FROM cfg
),
reg0 AS (
  SELECT config_path, a AS account, t AS table_name,
    coalesce(status = 'enabled', false) AND NOT coalesce(is_view, false)
      AND (view_name IS NULL OR view_name = '') AS active,
    list_filter(list_transform(list_concat(list_concat(
        CASE WHEN share_privileges IS NULL THEN []::VARCHAR[] ELSE string_split(share_privileges, ',') END,
        CASE WHEN coalesce(upload_to_ago, false) THEN ['ago'] ELSE []::VARCHAR[] END),
        CASE WHEN coalesce(upload_to_carto, false) THEN ['carto'] ELSE []::VARCHAR[] END),
      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: length(x) > 0) AS shares,
    CASE WHEN length(override_viewer_account) > 0
         THEN 'viewer_' || replace(override_viewer_account, 'viewer_', '')
         ELSE 'viewer_' || a END AS viewer_schema,
    dept_managed_etl, upload_to_ago, ago_alternate_upload_name, rowcount_difference_threshold,
    force_viewer_registered, index_fields
  FROM keyed
  WHERE a IS NOT NULL AND a <> '' AND config_path = first_path
),
reg AS (
  SELECT *, CASE WHEN coalesce(dept_managed_etl, false) OR len(shares) = 0
                 THEN account ELSE viewer_schema END AS compare_schema
  FROM reg0
),
act AS (SELECT * FROM reg WHERE active)
"""

ACTIVE_CTE = REGISTRY_CTE

LOAD_REGISTRY_SQL = REGISTRY_CTE + """
SELECT config_path, account, table_name, active, shares, viewer_schema, compare_schema FROM reg
"""

ACTIVE_DATASETS_SQL = REGISTRY_CTE + """
SELECT account, table_name, config_path FROM act
"""

RESOLVE_TARGETS_SQL = REGISTRY_CTE + """
SELECT account, table_name, shares, viewer_schema, compare_schema, compare_schema = account AS self_compare FROM act
"""

REGISTRY_DUPLICATES_SQL = REGISTRY_CTE + """
SELECT config_path, a AS account, t AS table_name, config_path = first_path AS kept
FROM keyed WHERE a IS NOT NULL AND a <> '' AND copies > 1
"""
