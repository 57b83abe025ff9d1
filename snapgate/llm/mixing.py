"""Mixing sources to target weights by proportionate fair scheduling.

The output is a sequence of slots, one document each.  With weight w, the i-th
document of a source is released at slot i / w and due by slot (i + 1) / w; the
slots go to the released document that is due first.  So each source stays within
one document of its target share, however long the sequence.

The sequence is cut into cycles that are scheduled on their own.  How many
documents a source has had at the end of a cycle is its exact share of all slots
so far, rounded so that the sources add up; rounding errors do not add up.  When
a source runs out, a cycle ends and the others share its slots in proportion to
their weights.  Every document is placed exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.llm.ordering import with_rank
from snapgate.session import scratch_folder
from snapgate.sizing import broadcast_within

CYCLE = 1000
TEMPERATURE = 0.7
BATCH = 1_000_000  # quotas held by the driver at once
TASK = 2_000_000  # comparisons of documents in one task

# Gives each slot of a cycle to the released document that is due first.  jobs:
# each source's next document (rank), how many it has in the cycle (quota), how
# many it is ahead of its share (early) and its share of a slot (rate).
EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, size - 1),
  named_struct('jobs', jobs, 'ranks', cast(array() AS array<bigint>)),
  (state, slot) -> transform(
    array(array_min(transform(state.jobs, (j, s) -> named_struct(
      'wait', if(j.quota = 0, 2, if(j.early < j.rate * (slot + 1) - 1e-9, 0, 1)),
      'due', (j.early + 1) / j.rate,
      'source', s))).source),
    pick -> named_struct(
      'jobs', transform(state.jobs, (j, s) -> if(s = pick,
        named_struct('rank', j.rank + 1, 'quota', j.quota - 1, 'early', j.early + 1, 'rate', j.rate), j)),
      'ranks', array_append(state.ranks, state.jobs[pick].rank)))[0],
  state -> state.ranks)
"""
JOBS = "start long, size int, jobs array<struct<rank: long, quota: int, early: double, rate: double>>"


def cycles(sizes: list[int], weights: list[float], cycle: int) -> Iterator[tuple]:
    """Rows of ``JOBS``: the cycles, with the sources that have documents in them.

    Sources are numbered in the order given, their documents one after another.
    """
    n, w = np.array(sizes, dtype=np.int64), np.array(weights, dtype=np.float64)
    total, rank = int(n.sum()), np.cumsum(n) - n
    # Time runs so that a source gets w documents in a unit of it, until it runs out.
    order = np.argsort(n / w, kind="stable")
    ends = (n / w)[order]
    slots = np.cumsum(n[order]) + ends * (w.sum() - np.cumsum(w[order]))
    last = np.empty(len(n))
    last[order] = slots
    cuts = np.unique(np.concatenate((np.arange(0, total, cycle), np.minimum(np.ceil(slots - 1e-6), total), [total])).astype(np.int64))
    times = np.interp(cuts, np.append(0, slots), np.append(0, ends))
    had, share = np.zeros_like(n), np.zeros(len(n))
    for start, end, time in zip(cuts[:-1].tolist(), cuts[1:].tolist(), times[1:]):
        due = np.where(last <= end + 1e-6, n, np.minimum(w * time, n))
        get = np.maximum(np.floor(due + 1e-9).astype(np.int64), had)
        spare = end - int(get.sum())
        while spare:
            step = 1 if spare > 0 else -1
            able = np.flatnonzero(get < n if spare > 0 else get > had)
            chosen = able[np.argsort(step * (get - due)[able], kind="stable")[: abs(spare)]]
            get[chosen] += step
            spare -= step * len(chosen)
        size, busy = end - start, np.flatnonzero(get > had)
        rate = np.maximum((due - share) / size, 1e-12)
        columns = (rank + had, get - had, had - share, rate)
        yield start, size, list(zip(*[c[busy].tolist() for c in columns]))
        had, share = get, due


def mix(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    weights: dict | None = None,
    cycle: int = CYCLE,
    slot: str = "slot",
) -> DataFrame:
    """Adds ``slot`` (long, gapless from 0), the document's place in the mixture.

    ``weights`` gives each source's target share up to a common factor; without
    it, shares follow the number of documents to the power ``TEMPERATURE``, so
    that small sources come up more often than their size says.  Null is a
    source like any other.  Within a source documents come in the order of a
    hash of ``key``; repeated keys and repeated rows each get a slot.  A source
    with documents but no positive weight is an error.  An empty table stays
    empty.  ``cycle`` slots are scheduled at once; it changes costs, not shares.
    """
    sizes = docs.groupBy(source).agg(F.count(F.lit(1)).alias("n")).orderBy(source).collect()
    if not sizes:
        return docs.withColumn(slot, F.lit(0).cast("long"))
    shares = [weights.get(r[0], 0) if weights is not None else r["n"] ** TEMPERATURE for r in sizes]
    if min(shares) <= 0:
        raise ValueError("every source needs a positive weight")
    n = [r["n"] for r in sizes]

    spark, folder, busy = docs.sparkSession, scratch_folder(docs.sparkSession, "mixture"), min(len(n), cycle)
    rows = cycles(n, shares, cycle)
    while batch := list(islice(rows, -(-BATCH // busy))):
        spark.createDataFrame(batch, JOBS).write.mode("append").parquet(folder)
    schedule = (
        spark.read.parquet(folder)
        .repartition(-(-sum(n) * busy // TASK), "start")
        .select("start", F.posexplode(F.expr(EARLIEST_DEADLINE_FIRST)).alias("place", "_rank"))
        .select("_rank", (F.col("start") + F.col("place")).alias("_slot"))
    )
    # Sources are numbered in sort order, so a source's documents are one run of ranks.
    ranked = with_rank(docs, [source, F.xxhash64(key), key], "_rank")
    placed = ranked.join(broadcast_within(schedule, sum(n)), "_rank")
    return placed.withColumn(slot, F.col("_slot")).select(*docs.columns, slot)
