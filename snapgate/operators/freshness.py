"""Freshness: finding each dataset's record in the metadata catalog and its
map-portal item, queuing the data-last-updated stamps, and stamping portal
metadata documents.

Lookups are equi-joins: the catalog match explodes each dataset's ranked path
aliases and joins on the lower-cased path, and the portal title search explodes
each title into its words.  Remote updates are not sent from here; the outbox
table holds them, every row marked as a dry run.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgate.functions import xml as X
from snapgate.functions.text import after_first
from snapgate.functions.timefmt import wall_time
from snapgate.operators.catalog import DEFAULT_DATABASE

FEATURE_SERVICE = "Feature Service"

# The XML helpers run in Python workers; ship them with the task so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(X)


def catalog_aliases(active: DataFrame, db: str = DEFAULT_DATABASE) -> DataFrame:
    """(account, table_name, alias_rank, alias): the paths people write for a dataset."""
    u, t = F.col("account"), F.col("table_name")
    d = F.lower("viewer_schema")
    has_prefix = u.startswith("viewer_")
    w = F.when(has_prefix, u.substr(F.lit(len("viewer_") + 1), F.lit(1 << 30))).otherwise(F.concat(F.lit("viewer_"), u))
    d_rest = after_first(d, "viewer_")
    dot = F.lit(".")
    ranked = [
        (1, F.concat(F.lit(db + "."), u, dot, t)),
        (2, F.concat(u, dot, t)),
        (3, F.concat(w, dot, t)),
        (4, F.concat(F.lit(db + "."), w, dot, t)),
        (5, F.when(d_rest != u, F.concat(F.lit(db + "."), d, dot, t))),
        (6, F.when(d_rest != u, F.concat(d, dot, t))),
    ]
    aliases = F.array(*[F.struct(F.lit(r).alias("alias_rank"), a.alias("alias")) for r, a in ranked])
    return (
        active.select("account", "table_name", F.explode(aliases).alias("a"))
        .select("account", "table_name", "a.alias_rank", "a.alias")
        .filter(F.col("alias").isNotNull())
    )


def catalog_match(active: DataFrame, metadata_catalog: DataFrame, db: str = DEFAULT_DATABASE) -> DataFrame:
    """The catalog record of each active dataset: best alias rank, then smallest id."""
    records = metadata_catalog.select(F.col("id"), F.lower("source_path").alias("alias")).filter(
        F.col("alias").isNotNull()
    )
    hits = catalog_aliases(active, db).join(records, ["alias"])
    best = hits.groupBy("account", "table_name").agg(F.min(F.struct("alias_rank", "id")).alias("b"))
    return (
        active.select("account", "table_name")
        .join(best, ["account", "table_name"], "left")
        .select("account", "table_name", F.col("b.id").alias("catalog_id"), F.col("b.alias_rank").cast("int").alias("alias_rank"))
    )


def portal_item_match(active: DataFrame, portal_items: DataFrame) -> DataFrame:
    """Portal item of each dataset uploaded to the portal: service-name hit
    (smallest id), else a unique title hit, else the highest-ranked exact title."""
    subjects = active.filter(F.coalesce("upload_to_ago", F.lit(False))).select(
        "account",
        "table_name",
        F.when(F.length("ago_alternate_upload_name") > 0, F.col("ago_alternate_upload_name"))
        .otherwise(F.col("table_name"))
        .alias("search_name"),
    ).withColumn("n", F.lower("search_name"))
    services = (
        portal_items.filter(F.col("service_name").isNotNull())
        .groupBy(F.lower("service_name").alias("n"))
        .agg(F.min("id").alias("service_id"))
    )
    titles = portal_items.filter(F.col("type") == FEATURE_SERVICE).select(
        "id", "search_rank", F.lower("title").alias("title_lc")
    )
    title_keys = titles.select(
        "id",
        "search_rank",
        "title_lc",
        F.explode(F.array_distinct(F.concat(F.array("title_lc"), F.split("title_lc", " ")))).alias("n"),
    )
    title_hits = (
        subjects.select("account", "table_name", "n")
        .join(title_keys, ["n"])
        .groupBy("account", "table_name")
        .agg(
            F.count_distinct("id").alias("hits"),
            F.min("id").alias("any_id"),
            F.max(F.when(F.col("title_lc") == F.col("n"), F.struct("search_rank", F.col("id")))).alias("exact"),
        )
    )
    j = subjects.join(services, ["n"], "left").join(title_hits, ["account", "table_name"], "left")
    item = (
        F.when(F.col("service_id").isNotNull(), F.col("service_id"))
        .when(F.col("hits") == 1, F.col("any_id"))
        .when(F.col("hits") > 1, F.col("exact.id"))
    )
    result = (
        F.when(F.col("service_id").isNotNull(), F.lit("SERVICE"))
        .when(F.coalesce("hits", F.lit(0)) == 0, F.lit("NOT_FOUND"))
        .when(F.col("hits") == 1, F.lit("TITLE"))
        .when(F.col("exact").isNotNull(), F.lit("TITLE"))
        .otherwise(F.lit("AMBIGUOUS"))
    )
    return j.select("account", "table_name", "search_name", item.alias("item_id"), result.alias("result"))


def changed_runs(run_log: DataFrame, active: DataFrame) -> DataFrame:
    """Runs that found changed data, with both facts, of active datasets; keyed by
    the lower-cased owner and table, each with its greatest ``recorded``."""
    runs = (
        run_log.filter(
            F.coalesce("tables_different", F.lit(False)) & F.col("xmin_num").isNotNull() & F.col("row_count").isNotNull()
        )
        .select(
            F.lower("table_owner").alias("account"),
            F.lower("table_name").alias("table_name"),
            "dag_run_id",
            "try_number",
            "recorded",
        )
        .groupBy("account", "table_name", "dag_run_id", "try_number")
        .agg(F.max("recorded").alias("recorded"))
    )
    return runs.join(active.select("account", "table_name", "upload_to_ago"), ["account", "table_name"])


def freshness_updates(
    spark: SparkSession,
    runs: DataFrame,
    catalog_matches: DataFrame,
    portal_matches: DataFrame,
    catalog: bool = True,
) -> DataFrame:
    """The outbox: per changed run a 'catalog' row (when ``catalog``) and a
    'portal' row (when the dataset uploads to the portal)."""
    local = wall_time(spark, F.col("recorded"))
    cat = (
        runs.join(catalog_matches.select("account", "table_name", "catalog_id"), ["account", "table_name"], "left")
        .select(
            "account",
            "table_name",
            "dag_run_id",
            "try_number",
            F.lit("catalog").alias("destination"),
            F.col("catalog_id").alias("record_id"),
            F.when(F.col("catalog_id").isNotNull(), F.lit("MATCHED")).otherwise(F.lit("NOT_FOUND")).alias("result"),
            F.col("recorded").alias("changed_at"),
            F.concat(local, F.lit("Z")).alias("local_time"),
        )
    )
    portal = (
        runs.filter(F.coalesce("upload_to_ago", F.lit(False)))
        .join(portal_matches.select("account", "table_name", "item_id", F.col("result").alias("m")), ["account", "table_name"], "left")
        .select(
            "account",
            "table_name",
            "dag_run_id",
            "try_number",
            F.lit("portal").alias("destination"),
            F.col("item_id").alias("record_id"),
            F.when(F.col("item_id").isNotNull(), F.lit("MATCHED")).otherwise(F.coalesce("m", F.lit("NOT_FOUND"))).alias("result"),
            F.col("recorded").alias("changed_at"),
            local.alias("local_time"),
        )
    )
    out = cat.unionByName(portal) if catalog else portal
    return out.select(
        F.col("account").alias("table_owner"),
        "table_name",
        "dag_run_id",
        "try_number",
        "destination",
        "record_id",
        "result",
        "changed_at",
        "local_time",
        F.lit(True).alias("dry_run"),
    )


_STAMPED = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("metadata_xml", T.StringType()), T.StructField("revise_date", T.StringType())]
)


def stamp_revise_date(portal_items: DataFrame, date_text: str) -> DataFrame:
    """Each item's metadata document with its revise date set to ``date_text``;
    revise_date is read back from the new document.  Runs as Arrow batches."""

    stamp_series, revise_date_series = X.stamp_series, X.revise_date_series

    def stamp_batches(batches):
        for pdf in batches:
            stamped = stamp_series(pdf["metadata_xml"], date_text)
            yield pdf.assign(metadata_xml=stamped, revise_date=revise_date_series(stamped))[["id", "metadata_xml", "revise_date"]]

    docs = portal_items.filter(F.col("metadata_xml").isNotNull()).select("id", "metadata_xml")
    return docs.mapInPandas(stamp_batches, _STAMPED)


def stamp_documents(docs: DataFrame) -> DataFrame:
    """Stamp (id, metadata_xml, date_text) rows, each with its own date."""
    stamp_one, revise_date_series = X.stamp, X.revise_date_series

    def stamp_batches(batches):
        for pdf in batches:
            stamped = [
                stamp_one(d, t) if isinstance(d, str) else None for d, t in zip(pdf["metadata_xml"], pdf["date_text"])
            ]
            pdf = pdf.assign(metadata_xml=stamped)
            yield pdf.assign(revise_date=revise_date_series(pdf["metadata_xml"]))[["id", "metadata_xml", "revise_date"]]

    return docs.select("id", "metadata_xml", "date_text").mapInPandas(stamp_batches, _STAMPED)


def revise_dates(portal_items: DataFrame) -> DataFrame:
    """(id, revise_date) read from each item's metadata document."""

    revise_date_series = X.revise_date_series

    def read_batches(batches):
        for pdf in batches:
            yield pdf.assign(revise_date=revise_date_series(pdf["metadata_xml"]))[["id", "revise_date"]]

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("revise_date", T.StringType())])
    return portal_items.select("id", "metadata_xml").mapInPandas(read_batches, schema)


def portal_revise_date_audit(spark: SparkSession, matches: DataFrame, portal_items: DataFrame, tracker: DataFrame) -> DataFrame:
    """Whether each matched item's revise date equals the tracker's change date
    as New York wall time."""
    matched = matches.filter(F.col("item_id").isNotNull()).select("account", "table_name", "item_id")
    items = portal_items.join(matched.select(F.col("item_id").alias("id")).distinct(), ["id"], "left_semi")
    dates = revise_dates(items).withColumnRenamed("id", "item_id")
    tr = tracker.select(
        F.col("table_owner").alias("account"), "table_name", "data_last_updated"
    ).dropDuplicates(["account", "table_name"])
    j = matched.join(dates, ["item_id"], "left").join(tr, ["account", "table_name"], "left")
    expected = wall_time(spark, F.col("data_last_updated"))
    return j.select(
        "account",
        "table_name",
        "item_id",
        "revise_date",
        expected.alias("expected"),
        F.coalesce(F.col("revise_date") == expected, F.lit(False)).alias("in_sync"),
    )


def stale_datasets(active: DataFrame, tracker: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Active datasets with no tracker row, no change date, or no change for ``days``."""
    tr = tracker.select(
        F.col("table_owner").alias("account"), "table_name", "data_last_updated", F.lit(True).alias("_t")
    ).dropDuplicates(["account", "table_name"])
    j = active.select("account", "table_name").join(tr, ["account", "table_name"], "left")
    as_of_col = F.lit(as_of).cast("timestamp")
    stale = F.col("data_last_updated") < as_of_col - F.make_interval(days=F.lit(days))
    reason = (
        F.when(F.col("_t").isNull(), F.lit("NO_TRACKER"))
        .when(F.col("data_last_updated").isNull(), F.lit("NEVER_CHANGED"))
        .when(stale, F.lit("STALE"))
    )
    seconds = F.unix_micros(as_of_col) - F.unix_micros(F.col("data_last_updated"))
    days_since = F.floor(seconds / F.lit(86_400_000_000)).cast("long")
    return (
        j.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "account",
            "table_name",
            "data_last_updated",
            F.when(F.col("reason") == "STALE", days_since).alias("days_since"),
            "reason",
        )
    )


def resync_freshness(
    spark: SparkSession, active: DataFrame, tracker: DataFrame, catalog_matches: DataFrame, portal_matches: DataFrame, portal_items: DataFrame
) -> DataFrame:
    """One current stamp per catalog record and portal item, from the tracker.

    A record that several datasets share takes their latest change.  Portal rows
    carry the item's stamped document (null if it has none or a malformed one)."""
    keys = ["account", "table_name"]
    changes = tracker.select(F.col("table_owner").alias("account"), "table_name", "data_last_updated").dropDuplicates(keys)
    dated = active.select(*keys).join(changes.filter(F.col("data_last_updated").isNotNull()), keys)
    records = catalog_matches.select(*keys, F.lit("catalog").alias("destination"), F.col("catalog_id").alias("record_id")).unionByName(
        portal_matches.select(*keys, F.lit("portal").alias("destination"), F.col("item_id").alias("record_id"))
    )
    local = wall_time(spark, F.col("changed_at"))
    stamps = (
        dated.join(records.filter(F.col("record_id").isNotNull()), keys)
        .groupBy("destination", "record_id")
        .agg(F.count(F.lit(1)).alias("datasets"), F.max("data_last_updated").alias("changed_at"))
        .withColumn("local_time", F.when(F.col("destination") == "catalog", F.concat(local, F.lit("Z"))).otherwise(local))
    )
    dates = stamps.filter("destination = 'portal'").select(F.col("record_id").alias("id"), F.col("local_time").alias("date_text"))
    stamped = stamp_documents(portal_items.select("id", "metadata_xml").join(dates, "id"))
    documents = stamped.select(F.lit("portal").alias("destination"), F.col("id").alias("record_id"), "metadata_xml")
    return stamps.join(documents, ["destination", "record_id"], "left")
