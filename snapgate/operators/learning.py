"""Learned run-history signals.

* ``learned_rowcount_band``: each dataset's normal run-to-run relative row-count
  change, learned as fences around its 5th-95th percentile range (from
  ``percentile_approx``), flags runs far outside it instead of a fixed
  percentage band.
* ``change_likelihood``: the chance that a dataset's next run finds changed
  data, as a recency-weighted change rate shrunk toward the global rate, so
  runs can be scheduled where change is likely.  ``holdout_brier`` scores it
  on runs after a cutoff against the global-rate baseline.

All statistics are per-dataset aggregations (combined map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["table_owner", "table_name"]

# Fences: the 5th-95th percentile range widened by this multiple of itself,
# and never narrower than MIN_BAND on either side of zero change.
FENCE = 1.5
MIN_BAND = 0.01
# Changes that the band over all datasets counts for when a dataset's own band is learned.
PRIOR_CHANGES = 5.0
# Recency half-life in days and the prior's weight in runs.
HALF_LIFE_DAYS = 14.0
PRIOR_RUNS = 2.0


def learned_rowcount_band(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Runs whose relative row-count change leaves the learned band of their dataset.

    ``history`` is ``history.rowcount_history`` output.  A dataset's percentiles
    are averaged with those over all datasets, by its number of changes against
    ``PRIOR_CHANGES``, so one with a short history has a band too."""
    changes = history.filter(F.col("prev_row_count") > 0).withColumn(
        "rel_change", (F.col("row_count") - F.col("prev_row_count")) / F.col("prev_row_count")
    )
    quantiles = changes.groupBy(*KEYS).agg(
        F.percentile_approx("rel_change", [0.05, 0.95], accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    overall = changes.agg(F.percentile_approx("rel_change", [0.05, 0.95], accuracy)).first()[0] or [0.0, 0.0]
    low, high = ((F.col("n") * F.col("q")[i] + PRIOR_CHANGES * overall[i]) / (F.col("n") + PRIOR_CHANGES) for i in (0, 1))
    spread = high - low
    model = quantiles.select(
        *KEYS,
        F.least(low - F.lit(FENCE) * spread, F.lit(-MIN_BAND)).alias("band_low"),
        F.greatest(high + F.lit(FENCE) * spread, F.lit(MIN_BAND)).alias("band_high"),
    )
    flagged = changes.join(model, KEYS)
    return flagged.filter((F.col("rel_change") < F.col("band_low")) | (F.col("rel_change") > F.col("band_high"))).select(
        *KEYS,
        "dag_run_id",
        "try_number",
        "prev_row_count",
        "row_count",
        "rel_change",
        "band_low",
        "band_high",
    )


def _verdicts(run_log: DataFrame) -> DataFrame:
    return (
        run_log.filter(F.col("tables_different").isNotNull())
        .groupBy(
            F.lower("table_owner").alias("table_owner"), F.lower("table_name").alias("table_name"), "dag_run_id", "try_number"
        )
        .agg(F.max("tables_different").alias("changed"), F.min("recorded").alias("recorded"))
    )


def change_likelihood(run_log: DataFrame, as_of=None) -> DataFrame:
    """Per dataset: runs, changed runs, the predicted chance of change at the
    next run, and the prediction itself (chance at least one half)."""
    runs = _verdicts(run_log)
    if as_of is None:
        as_of = runs.agg(F.max("recorded")).first()[0]
    return _score(runs, as_of)


def _score(runs: DataFrame, as_of) -> DataFrame:
    age_days = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("recorded")) / F.lit(86_400_000_000.0)
    weight = F.pow(F.lit(0.5), F.greatest(age_days, F.lit(0.0)) / F.lit(HALF_LIFE_DAYS))
    global_rate = runs.agg(F.avg(F.col("changed").cast("double"))).first()[0] or 0.0
    per = runs.withColumn("w", weight).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("changed").cast("long")).alias("changed_runs"),
        F.sum(F.col("w") * F.col("changed").cast("double")).alias("wc"),
        F.sum("w").alias("wn"),
    )
    p = (F.col("wc") + F.lit(PRIOR_RUNS * global_rate)) / (F.col("wn") + F.lit(PRIOR_RUNS))
    return per.select(
        *KEYS, "runs", "changed_runs", p.alias("p_change"), (p >= 0.5).alias("predicted_changed")
    )


def holdout_brier(run_log: DataFrame, cutoff) -> tuple[float, float]:
    """(model Brier score, global-rate Brier score) on runs recorded after
    ``cutoff``, with the model learned from runs up to it."""
    runs = _verdicts(run_log)
    cut = F.lit(cutoff).cast("timestamp")
    train = runs.filter(F.col("recorded") <= cut)
    test = runs.filter(F.col("recorded") > cut)
    model = _score(train, cutoff)
    base = train.agg(F.avg(F.col("changed").cast("double"))).first()[0] or 0.0
    scored = test.join(model.select(*KEYS, "p_change"), KEYS, "left").withColumn(
        "p", F.coalesce("p_change", F.lit(base))
    )
    y = F.col("changed").cast("double")
    row = scored.agg(
        F.avg(F.pow(F.col("p") - y, 2)).alias("model"), F.avg(F.pow(F.lit(base) - y, 2)).alias("baseline")
    ).first()
    return float(row["model"]), float(row["baseline"])
