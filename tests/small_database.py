"""A small invented database: one dataset for each outcome that the checks can have.

``write_tables(folder, **tables)`` writes rows given as dictionaries; fields left
out are null and tables left out are empty.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from snapgate.sources.tables import SCHEMAS

COLUMNS = {"objectid": ("integer", "int4"), "label": ("text", "text"), "amount": ("double precision", "float8")}


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)


def write_tables(folder, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [{field.name: row.get(field.name) for field in schema.fields} for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema=to_arrow_schema(schema)), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def config(table: str, account: str = "parks", **fields) -> dict:
    plain = {"config_path": f"configs/{account}/{table}.yml", "account_name": account, "status": "enabled", "share_privileges": "public"}
    return plain | fields


def columns_of(schema: str, table: str, **types) -> list[dict]:
    """Column listing rows; ``types`` adds columns or changes their type."""
    listed = COLUMNS | {name: (kind, kind) for name, kind in types.items()}
    return [
        {"table_schema": schema, "table_name": table, "column_name": name, "ordinal_position": i, "data_type": kind, "udt_name": short}
        for i, (name, (kind, short)) in enumerate(listed.items(), 1)
    ]


def rows_of(schema: str, table: str, n: int, first_version: int = 1, **last) -> list[dict]:
    """``n`` different rows; ``last`` sets values of the last one."""
    rows = [
        {"table_schema": schema, "table_name": table, "objectid": i, "label": f"row {i}", "amount": i / 2, "row_version": first_version + i}
        for i in range(n)
    ]
    if n:
        rows[-1] |= last
    return rows


def registered(table: str, name: str | None = "gisdb.parks.x", rowid: str = "OBJECTID", item: bool = True, number: int = 1) -> dict[str, list[dict]]:
    definition = f"<DETableInfo><Name>{name}</Name></DETableInfo>" if name else "<DETableInfo/>"
    items = [{"objectid": number, "name": f"gisdb.parks.{table}", "definition": definition}] if item else []
    registration = {"registration_id": number, "schema": "parks", "table_name": table.upper(), "rowid_column": rowid}
    return {"sde_registry": [registration], "gdb_items": items}


def database() -> dict[str, list[dict]]:
    """The tables, by name.  Each dataset of ``parks`` is named for its outcome."""
    t: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
    # Rows in the source and in the published table; None: the table does not exist.
    sizes = {
        "same": (3, 3), "changed": (3, 3), "first_load": (2, 0), "unshared": (2, 1), "bad_definition": (1, 1),
        "bad_rowid": (None, 1), "no_source": (None, 2), "no_target": (2, None), "no_columns": (1, 1), "mismatch": (1, 1),
        "boolean": (1, 1), "empty": (0, 2), "too_few": (5, 10), "too_many": (12, 10), "half_registered": (2, 2), "retired": (1, 4),
    }
    for table, (source, published) in sizes.items():
        if table != "retired":
            t["dataset_configs"].append(config(table))
        for schema, n in (("parks", source), ("viewer_parks", published)):
            if n is not None:
                t["table_listing"].append({"table_schema": schema, "table_name": table, "tableowner": schema, "table_type": "BASE TABLE"})
                t["column_listing"] += columns_of(schema, table)
            t["table_rows"] += rows_of(schema, table, n or 0, first_version=10 if schema == "parks" else 1)

    def columns_without(table: str, schema: str) -> list[dict]:
        return [c for c in t["column_listing"] if (c["table_schema"], c["table_name"]) != (schema, table)]

    by_name = {c["config_path"].split("/")[-1][:-4]: c for c in t["dataset_configs"]}
    by_name["unshared"]["share_privileges"] = None
    by_name["too_few"]["rowcount_difference_threshold"] = by_name["too_many"]["rowcount_difference_threshold"] = 10.0
    by_name["boolean"]["force_viewer_registered"] = True
    t["column_listing"] = columns_without("no_columns", "parks")
    for schema in ("parks", "viewer_parks"):
        t["column_listing"] = columns_without("boolean", schema) + columns_of(schema, "boolean", is_active="boolean")
    t["column_listing"] = columns_without("mismatch", "viewer_parks") + columns_of("viewer_parks", "mismatch", amount="text")
    next(r for r in t["table_rows"] if (r["table_schema"], r["table_name"]) == ("parks", "changed"))["label"] = "another"
    # Rows may lie around for a table that no longer exists.
    t["table_rows"] += rows_of("parks", "no_source", 4)
    for number, (table, how) in enumerate(
        {"bad_definition": {"name": None}, "bad_rowid": {"rowid": "FID"}, "same": {}, "half_registered": {"item": False}}.items()
    ):
        for name, rows in registered(table, number=number, **how).items():
            t[name] += rows
    t["sde_version"].append({"description": "10.9.1 Geodatabase", "major": 10, "minor": 9, "bugfix": 1})
    return t
