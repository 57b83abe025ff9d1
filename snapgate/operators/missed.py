"""Scheduled runs that never happened.

Every scheduled time opens a slot that lasts until the next one.  Slots are
numbered, and a run's slot number follows from the number of scheduled days
before it and the minutes of its own day.  So only runs are compared, never a row
per slot: what lies between two slots with runs is a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgate.functions.schedule import parse_schedule, runs_on
from snapgate.operators.sequence import ordered_scan
from snapgate.sizing import bounded_broadcast, broadcast_within

DATASET = ["account", "table_name"]
MINUTE = 60_000_000  # microseconds
DAY = 1440 * MINUTE


def scheduled_days(schedules: DataFrame, start: int, end: int) -> DataFrame:
    """For ``schedules`` (schedule, times) every day from ``start`` to ``end``
    (microseconds since 1970): whether it has scheduled times, and how many days before it have."""
    days = F.sequence(F.lit(start // DAY).cast("int"), F.lit(end // DAY).cast("int"))
    before = Window.partitionBy("schedule").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        schedules.select("schedule", "times", F.explode(days).alias("day"))
        .select("schedule", "day", runs_on(F.col("times"), F.col("day")).alias("scheduled"))
        .withColumn("days_before", F.coalesce(F.count_if("scheduled").over(before), F.lit(0)))
    )


def _times_until(at: Column) -> Column:
    """Scheduled times from the first day on up to ``at``, which lies on the joined day."""
    minutes = F.col("times.minutes")
    today = F.size(F.filter(minutes, lambda m: m.cast("long") * MINUTE <= F.pmod(at, F.lit(DAY))))
    return F.col("days_before") * F.size(minutes) + F.when(F.col("scheduled"), today).otherwise(0)


def missed_runs(active: DataFrame, run_log: DataFrame, registry_rows: int, from_ts=None, to_ts=None) -> DataFrame:
    """``account, table_name, gap_start, gap_end, missed``: unbroken series of slots without a run.

    Slots start at or after ``from_ts`` and end by ``to_ts``, by default the first
    and last ``recorded`` of the run log.  Any run counts, failed and manual ones too.
    Datasets without a valid schedule have no slots."""
    spark = run_log.sparkSession
    first, last = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    start, end = run_log.agg(
        F.unix_micros(F.coalesce(first, F.min("recorded"))), F.unix_micros(F.coalesce(last, F.max("recorded")))
    ).first()
    if start is None or end is None or start > end:
        return spark.createDataFrame([], "account string, table_name string, gap_start timestamp, gap_end timestamp, missed long")

    datasets = active.select(*DATASET, F.col("schedule_interval").alias("schedule"))
    # Pinned, so that every condition on the times does not parse the text again.
    schedules = datasets.select("schedule").distinct().withColumn("times", parse_schedule(F.col("schedule"))).checkpoint().filter("times IS NOT NULL")
    # A few rows per schedule and day; every use below reads them again.
    days = scheduled_days(schedules, start, end).join(schedules, "schedule").checkpoint()
    bounds = days.groupBy("schedule").agg(
        # Times before the start on the first day are no slots of the period.
        F.min_by(_times_until(F.lit(start - 1)) if start % DAY else F.lit(0), "day").cast("long").alias("skipped"),
        F.max_by(_times_until(F.lit(end)), "day").cast("long").alias("until"),
        F.first(F.size("times.minutes")).alias("per_day"),
    )
    datasets = datasets.join(bounds, "schedule")

    days = bounded_broadcast(days)
    runs = (
        run_log.select(F.lower("table_owner").alias("account"), F.lower("table_name").alias("table_name"), F.unix_micros("recorded").alias("at"))
        .filter(F.col("at").between(start, end))
        .join(broadcast_within(datasets, registry_rows), DATASET)
        .withColumn("day", F.floor(F.col("at") / DAY).cast("int"))
        .join(days, ["schedule", "day"])
        .select(*DATASET, "schedule", "per_day", _times_until(F.col("at")).cast("long").alias("slot"), "skipped", "until")
        .filter("slot > skipped AND slot < until")
        .select(*DATASET, "schedule", "per_day", "slot")
        .distinct()
    )
    # The last time of the period opens no slot that ends in it.
    ends = datasets.select(*DATASET, "schedule", "per_day", F.explode(F.array("skipped", "until")).alias("slot")).distinct()
    scanned = ordered_scan(runs.unionByName(ends), DATASET, ["slot"], [("previous", "slot", "lag")])
    gaps = scanned.filter("slot - previous > 1").withColumn("missed", F.col("slot") - F.col("previous") - 1)
    for column, number in (("gap_start", F.col("previous") + 1), ("gap_end", F.col("slot"))):
        gaps = _with_time(gaps, days, number, column)
    return gaps.select(*DATASET, "gap_start", "gap_end", "missed")


def _with_time(gaps: DataFrame, days: DataFrame, number: Column, name: str) -> DataFrame:
    """Adds the scheduled time with the given number, from 1 on the first day."""
    numbered = gaps.withColumns({"days_before": F.floor((number - 1) / F.col("per_day")), "place": ((number - 1) % F.col("per_day")).cast("int")})
    at = F.col("day") * F.lit(DAY) + F.get("times.minutes", F.col("place")).cast("long") * MINUTE
    return (
        numbered.join(days.filter("scheduled"), ["schedule", "days_before"])
        .withColumn(name, F.timestamp_micros(at))
        .select(*gaps.columns, name)
    )
