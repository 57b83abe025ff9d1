"""Access reconciliation: who should read each published table, who does, and
the plan of grants, revokes and owner changes that closes the gap.

The output is a plan table; running GRANT and REVOKE is left to the database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgate.functions.registry import VIEWER_PREFIX, bare
from snapgate.functions.text import drop_first_token

# Roles that hold every privilege on a published table, besides its viewer schema role.
FULL_ACCESS_ROLES = ("viewer", "db2_superuser")
# Role that reads every table unless the table's bare schema is listed as sensitive.
ADMIN_ROLE = "db2_admin"
# Share tokens with a role of their own; any other share d maps to d and d_read.
SHARE_ROLES = {"ago": "ago", "enterprise": "departments"}
# The database superuser, never planned for.
SUPERUSER = "postgres"
# The privileges a full grant gives.
ALL_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")


def _share_roles(token: Column) -> Column:
    expr = None
    for share, role in SHARE_ROLES.items():
        cond = token == F.lit(share)
        expr = F.when(cond, F.array(F.lit(role))) if expr is None else expr.when(cond, F.array(F.lit(role)))
    return expr.otherwise(F.array(token, F.concat(token, F.lit("_read"))))


def wanted_grantees(active: DataFrame, sensitive: tuple[str, ...] = ()) -> DataFrame:
    """(table_schema, table_name, grantee, privilege) for each active dataset's
    published table: roles from its shares plus the standing roles."""
    v = F.col("viewer_schema")
    b = bare(v)
    standing = F.array(
        drop_first_token(v),
        F.col("account"),
        F.concat(F.col("account"), F.lit("_read")),
        *[F.lit(r) for r in FULL_ACCESS_ROLES],
        v,
        b,
        F.concat(b, F.lit("_read")),
    )
    admin = F.when(b.isin(*sensitive) if sensitive else F.lit(False), F.array().cast("array<string>")).otherwise(
        F.array(F.lit(ADMIN_ROLE))
    )
    roles = F.concat(F.flatten(F.transform("shares", _share_roles)), standing, admin)
    exploded = active.select(
        v.alias("table_schema"), "table_name", F.explode(roles).alias("grantee")
    ).filter(F.length("grantee") > 0)
    full = F.col("grantee").isin(*FULL_ACCESS_ROLES) | (F.col("grantee") == F.col("table_schema"))
    return exploded.dropDuplicates(["table_schema", "table_name", "grantee"]).select(
        "table_schema",
        "table_name",
        "grantee",
        F.when(full, F.lit("ALL")).otherwise(F.lit("SELECT")).alias("privilege"),
    )


def current_grantees(role_grants: DataFrame) -> DataFrame:
    """Distinct grantees per table, whatever the privilege, without the superuser."""
    return (
        role_grants.filter(F.col("grantee") != SUPERUSER)
        .select("table_schema", "table_name", "grantee")
        .dropDuplicates()
    )


def published_tables(active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """Published tables (viewer_schema, table_name) of active datasets that exist."""
    pub = active.select(F.col("viewer_schema").alias("table_schema"), "table_name").dropDuplicates()
    listed = table_listing.select("table_schema", "table_name").dropDuplicates()
    return pub.join(listed, ["table_schema", "table_name"], "left_semi")


def grant_diff(wanted: DataFrame, current: DataFrame, tables: DataFrame) -> DataFrame:
    """REVOKE_ALL for current-not-wanted, GRANT_ALL / GRANT_SELECT for
    wanted-not-current, over ``tables``.  Grantees compare by name only."""
    keys = ["table_schema", "table_name"]
    w = wanted.join(tables, keys, "left_semi").withColumn("w", F.lit(True))
    c = current.join(tables, keys, "left_semi").withColumn("c", F.lit(True))
    both = w.join(c, keys + ["grantee"], "full")
    action = (
        F.when(F.col("w").isNull(), F.lit("REVOKE_ALL"))
        .when(F.col("c").isNull() & (F.col("privilege") == "ALL"), F.lit("GRANT_ALL"))
        .when(F.col("c").isNull(), F.lit("GRANT_SELECT"))
    )
    return both.withColumn("action", action).filter(F.col("action").isNotNull()).select(*keys, "grantee", "action")


def reconcile_plan(grant_rows: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """The grant diff plus SET_OWNER rows (grantee = the new owner)."""
    owners = owner_rows.select("table_schema", "table_name", F.col("new_owner").alias("grantee"), F.lit("SET_OWNER").alias("action"))
    return grant_rows.unionByName(owners)


def apply_grant_plan(grants: DataFrame, plan: DataFrame) -> DataFrame:
    """(table_schema, table_name, grantee, privilege_type) after applying a plan:
    revokes remove a grantee's rows, GRANT_SELECT adds SELECT, GRANT_ALL adds
    every privilege."""
    keys = ["table_schema", "table_name", "grantee"]
    revoked = plan.filter(F.col("action") == "REVOKE_ALL").select(*keys)
    kept = grants.select(*keys, "privilege_type").join(revoked, keys, "left_anti")
    added = plan.filter(F.col("action").isin("GRANT_SELECT", "GRANT_ALL")).select(
        *keys,
        F.explode(
            F.when(F.col("action") == "GRANT_ALL", F.array(*[F.lit(p) for p in ALL_PRIVILEGES])).otherwise(
                F.array(F.lit("SELECT"))
            )
        ).alias("privilege_type"),
    )
    return kept.unionByName(added).dropDuplicates()


def privilege_level_drift(wanted: DataFrame, role_grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Wanted grantees holding the wrong level: ALL roles missing a privilege,
    SELECT roles holding more than SELECT.  ``current`` lists distinct privileges."""
    keys = ["table_schema", "table_name", "grantee"]
    held = (
        role_grants.join(tables, ["table_schema", "table_name"], "left_semi")
        .select(*keys, "privilege_type")
        .dropDuplicates()
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("privilege_type")).alias("current"))
    )
    w = wanted.join(tables, ["table_schema", "table_name"], "left_semi")
    joined = w.join(held, keys)
    full = F.array(*[F.lit(p) for p in ALL_PRIVILEGES])
    short = (F.col("privilege") == "ALL") & (F.size(F.array_except(full, F.col("current"))) > 0)
    over = (F.col("privilege") == "SELECT") & (F.size(F.array_except(F.col("current"), F.array(F.lit("SELECT")))) > 0)
    return joined.filter(short | over).select(*keys, F.col("privilege").alias("wanted"), "current")


def grantee_access_summary(wanted: DataFrame, role_grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Per grantee: tables readable now (SELECT held) and tables it should read."""
    keys = ["table_schema", "table_name"]
    cur = (
        role_grants.join(tables, keys, "left_semi")
        .filter((F.col("privilege_type") == "SELECT") & (F.col("grantee") != SUPERUSER))
        .select("grantee", *keys)
        .dropDuplicates()
        .groupBy("grantee")
        .agg(F.count(F.lit(1)).alias("current_tables"))
    )
    want = (
        wanted.join(tables, keys, "left_semi")
        .filter(F.col("grantee") != SUPERUSER)
        .select("grantee", *keys)
        .dropDuplicates()
        .groupBy("grantee")
        .agg(F.count(F.lit(1)).alias("wanted_tables"))
    )
    return cur.join(want, ["grantee"], "full").fillna({"current_tables": 0, "wanted_tables": 0})


def unmanaged_access(role_grants: DataFrame, active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """Roles with privileges on published tables that no active dataset manages,
    which no grant plan revokes."""
    keys = ["table_schema", "table_name"]
    managed = active.select(F.col("viewer_schema").alias("table_schema"), "table_name")
    listed = table_listing.select(*keys, F.lit(True).alias("listed")).distinct()
    return (
        role_grants.filter(F.col("table_schema").startswith(VIEWER_PREFIX) & (F.col("grantee") != SUPERUSER))
        .join(managed, keys, "left_anti")
        .groupBy(*keys, "grantee")
        .agg(F.array_sort(F.collect_set("privilege_type")).alias("privileges"))
        .join(listed, keys, "left")
        .select(*keys, "grantee", "privileges", F.coalesce("listed", F.lit(False)).alias("table_exists"))
    )
