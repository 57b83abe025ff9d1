"""Derived registry fields: account, table, activity, shares and schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgate.functions.text import file_stem, is_blank, strip_ws

VIEWER_PREFIX = "viewer_"


def account_key(account_name: Column) -> Column:
    """The account as the registry keys it: trimmed and lower-cased."""
    return F.lower(strip_ws(account_name))


def table_key(config_path: Column) -> Column:
    """The table as the registry keys it: the config file's stem, lower-cased.
    It overrides the ``table_name`` written inside the config."""
    return F.lower(file_stem(config_path))


def is_active(status: Column, is_view: Column, view_name: Column) -> Column:
    """Enabled (exactly, case and spaces count), not a view, no view name."""
    return (
        F.coalesce(status == F.lit("enabled"), F.lit(False))
        & ~F.coalesce(is_view, F.lit(False))
        & is_blank(view_name)
    )


def shares(share_privileges: Column, upload_to_ago: Column, upload_to_carto: Column) -> Column:
    """Comma list of shares, then 'ago' and 'carto' from the upload flags;
    tokens stripped, empty tokens dropped, repeats and order kept."""
    listed = F.when(share_privileges.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(share_privileges, ",")
    )
    flags = F.concat(
        F.when(F.coalesce(upload_to_ago, F.lit(False)), F.array(F.lit("ago"))).otherwise(F.array().cast("array<string>")),
        F.when(F.coalesce(upload_to_carto, F.lit(False)), F.array(F.lit("carto"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    stripped = F.transform(F.concat(listed, flags), strip_ws)
    return F.filter(stripped, lambda tok: F.length(tok) > 0)


def bare(schema: Column) -> Column:
    """Remove every occurrence of 'viewer_'."""
    return F.replace(schema, F.lit(VIEWER_PREFIX), F.lit(""))


def viewer_schema(account: Column, override_viewer_account: Column) -> Column:
    """'viewer_' + the override without any 'viewer_', else 'viewer_' + account."""
    return F.when(
        F.coalesce(F.length(override_viewer_account) > 0, F.lit(False)),
        F.concat(F.lit(VIEWER_PREFIX), bare(override_viewer_account)),
    ).otherwise(F.concat(F.lit(VIEWER_PREFIX), account))


def compare_schema(account: Column, dept_managed_etl: Column, share_list: Column, viewer: Column) -> Column:
    """The account itself when the department manages its own ETL or nothing is
    shared (the table is then compared with itself), else the viewer schema."""
    return F.when(F.coalesce(dept_managed_etl, F.lit(False)) | (F.size(share_list) == 0), account).otherwise(viewer)
