"""Run-history analytics over the run log.

Runs are keyed by dataset: lower-cased owner and table.  "Exact repeats once"
means identical deliveries of a run collapse before any counting.  Orderings
are (recorded, dag_run_id, try_number).  Per-dataset sequences use
``sequence.ordered_scan``, which splits a hot dataset's history across tasks;
per-dataset totals are plain aggregations, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgate.functions.drift import band, drift_result, effective_pct
from snapgate.operators.sequence import ordered_scan
from snapgate.sizing import broadcast_within

KEYS = ["table_owner", "table_name"]
RUN_KEY = KEYS + ["dag_run_id", "try_number"]
RUN_ORDER = ["recorded", "dag_run_id", "try_number"]


def keyed_runs(run_log: DataFrame, not_null: tuple[str, ...] = ()) -> DataFrame:
    """Run facts with lower-cased keys, one row per run (exact repeats collapse)."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return (
        run_log.filter(cond)
        .select(
            F.lower("table_owner").alias("table_owner"),
            F.lower("table_name").alias("table_name"),
            "dag_run_id",
            "try_number",
            "tables_different",
            "xmin_num",
            "row_count",
            "recorded",
            "ingested_at",
        )
        .dropDuplicates(RUN_KEY)
    )


def rowcount_history(run_log: DataFrame) -> DataFrame:
    runs = keyed_runs(run_log, ("row_count",))
    scanned = ordered_scan(runs, KEYS, RUN_ORDER, [("prev_row_count", "row_count", "lag")])
    return scanned.select(
        *RUN_KEY,
        "recorded",
        "row_count",
        "prev_row_count",
        (F.col("row_count") - F.col("prev_row_count")).alias("delta"),
    )


def drift_band_backtest(history: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Runs the drift band would have stopped, replayed against the previous run."""
    cfg = registry_rows.select(
        F.col("account").alias("table_owner"), "table_name", "rowcount_difference_threshold"
    ).dropDuplicates(KEYS)
    cand = history.filter(
        (F.col("prev_row_count") > 0) & (F.col("prev_row_count") != F.col("row_count"))
    ).join(cfg, KEYS, "left")
    cand = cand.withColumn(
        "pct", effective_pct(F.col("rowcount_difference_threshold"), F.col("row_count"), F.col("prev_row_count"))
    )
    lower, upper = band(F.col("pct"), F.col("prev_row_count"))
    cand = cand.withColumns({"lower": lower, "upper": upper})
    cand = cand.withColumn("result", drift_result(F.col("row_count"), F.col("lower"), F.col("upper")))
    return cand.filter(F.col("result") != "PASS").select(
        *RUN_KEY,
        F.col("prev_row_count").alias("prev_rows"),
        F.col("row_count").alias("rows"),
        "lower",
        "upper",
        "result",
    )


def xmin_regressions(run_log: DataFrame) -> DataFrame:
    runs = keyed_runs(run_log, ("xmin_num",))
    scanned = ordered_scan(runs, KEYS, RUN_ORDER, [("prev_xmin_num", "xmin_num", "lag")])
    return scanned.filter(F.col("xmin_num") < F.col("prev_xmin_num")).select(*RUN_KEY, "xmin_num", "prev_xmin_num")


def late_runs(run_log: DataFrame) -> DataFrame:
    """Runs that arrived after a newer run of the same dataset had arrived."""
    runs = keyed_runs(run_log)
    newest_first = [F.col(c).desc() for c in RUN_ORDER]
    scanned = ordered_scan(runs, KEYS, newest_first, [("earliest_newer_arrival", "ingested_at", "min_before")])
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("recorded")) / F.lit(1_000_000)).cast("long")
    return scanned.filter(F.col("earliest_newer_arrival") < F.col("ingested_at")).select(
        *RUN_KEY, "recorded", "ingested_at", lag.alias("lag_seconds")
    )


def duplicate_runs(run_log: DataFrame) -> DataFrame:
    """Runs delivered more than once: rows, distinct tries and distinct rows."""
    per_row = run_log.groupBy(*run_log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(
            F.lower("table_owner").alias("table_owner"), F.lower("table_name").alias("table_name"), "dag_run_id"
        )
        .agg(
            F.sum("copies").alias("rows"),
            F.count_distinct("try_number").alias("tries"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .filter(F.col("rows") > 1)
        .select("table_owner", "table_name", "dag_run_id", F.col("rows").cast("long"), "tries", "distinct_rows")
    )


def change_frequency(run_log: DataFrame) -> DataFrame:
    """Per dataset: runs with a change verdict, changed runs, their share, span."""
    per_run = (
        run_log.filter(F.col("tables_different").isNotNull())
        .groupBy(
            F.lower("table_owner").alias("table_owner"),
            F.lower("table_name").alias("table_name"),
            "dag_run_id",
            "try_number",
        )
        .agg(F.max("tables_different").alias("changed"), F.min("recorded").alias("recorded"))
    )
    return (
        per_run.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(F.col("changed").cast("long")).alias("changed_runs"),
            F.min("recorded").alias("first_run"),
            F.max("recorded").alias("last_run"),
        )
        .select(
            *KEYS,
            "runs",
            "changed_runs",
            (F.col("changed_runs") / F.col("runs")).alias("change_share"),
            "first_run",
            "last_run",
        )
    )


def top_changing_datasets(frequency: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc("changed_runs"), F.asc("table_owner"), F.asc("table_name")]
    top = frequency.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *KEYS,
        "changed_runs",
        "runs",
    )


DEFAULT_SESSION_GAP_HOURS = 6


def run_sessions(run_log: DataFrame, gap_hours: float = DEFAULT_SESSION_GAP_HOURS) -> DataFrame:
    """Bursts of runs per dataset separated by more than ``gap_hours`` of quiet.

    A run delivered with several times counts once, at the latest of them."""
    runs = run_log.withColumns({c: F.lower(c) for c in KEYS}).groupBy(*RUN_KEY).agg(F.max("recorded").alias("recorded"))
    with_prev = ordered_scan(runs, KEYS, RUN_ORDER, [("prev_recorded", "recorded", "lag")])
    gap_micros = int(gap_hours * 3600 * 1_000_000)
    starts = with_prev.withColumn(
        "start_here",
        F.when(
            F.col("prev_recorded").isNull()
            | ((F.unix_micros("recorded") - F.unix_micros("prev_recorded")) > F.lit(gap_micros)),
            F.col("recorded"),
        ),
    )
    sessions = ordered_scan(starts, KEYS, RUN_ORDER, [("session_start", "start_here", "max_so_far")])
    return sessions.groupBy(*KEYS, "session_start").agg(
        F.max("recorded").alias("session_end"), F.count(F.lit(1)).alias("runs")
    )


def failing_datasets(run_log: DataFrame, active: DataFrame, registry_rows: int) -> DataFrame:
    """Active datasets whose latest runs reached no verdict, and since when.

    Retries and repeats of a run are one run, which has a verdict if any of them
    has.  ``registry_rows`` bounds the per-dataset lookups."""
    keys = ["account", "table_name"]
    runs = (
        run_log.select(F.lower("table_owner").alias("account"), F.lower("table_name").alias("table_name"), "dag_run_id", "tables_different", "recorded")
        .join(broadcast_within(active.select(*keys), registry_rows), keys, "left_semi")
        .groupBy(*keys, "dag_run_id")
        .agg(F.max("recorded").alias("time"), F.count("tables_different").alias("verdicts"))
        .select(*keys, F.struct("time", "dag_run_id").alias("run"), (F.col("verdicts") > 0).alias("has_verdict"))
    )
    last = runs.groupBy(*keys).agg(F.max(F.when(F.col("has_verdict"), F.col("run"))).alias("last"))
    since = runs.join(broadcast_within(last, registry_rows), keys).filter(F.col("last").isNull() | (F.col("run") > F.col("last")))
    return since.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failed_runs"), F.min("run.time").alias("failing_since"), F.max("last.time").alias("last_verdict")
    )
