"""Quality rules for documents, judged together with the hosts they come from.

Every document is measured against a few rules.  The failures are added up by
host, and each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to them, so that a host with three documents is not condemned
for two bad ones.  A host whose own and shrunk rates are above the limit loses
all its documents.  Elsewhere only documents that fail a base rule go; the other
rules are signs of a bad host, not grounds against a single document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgate.llm.ordering import settle
from snapgate.sizing import bounded_broadcast

MEASURES = "_quality"
MAX_HOST_RATE = 0.5
MIN_PRIOR, MAX_PRIOR = 1.0, 1e6  # documents that the prior may weigh as much as

# Words in windows of three words that occur twice or more.  Most texts have no
# repeated window, which hashing alone shows; for the others the windows are
# sorted, the repeated ones put back in order and their overlaps taken off.
REPEAT_WORDS = """
transform(
  array(if(size(words) < 3, array(), transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(words[i], words[i + 1], words[i + 2])))),
  windows -> if(size(array_distinct(windows)) = size(windows), 0L,
    transform(
      array(array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))),
      s -> transform(
        array(sort_array(transform(
          filter(s, (w, k) -> w.h <=> get(s, k - 1).h OR w.h <=> get(s, k + 1).h),
          w -> w.i))),
        at -> aggregate(
          transform(at, (i, k) -> least(3, coalesce(get(at, k + 1), i + 3) - i)),
          0L, (n, covered) -> n + covered))[0])[0]))[0]
"""

MEASURE = f"""
transform(
  array(named_struct(
    'words', array_remove(split(coalesce({{text}}, ''), '[ \\\\x09-\\\\x0D]+'), ''),
    'lines', filter(split(coalesce({{text}}, ''), '\\n'), line -> line rlike '[^ \\\\x09-\\\\x0D]'))),
  t -> transform(array(t.words), words -> named_struct(
    'n_words', cast(size(words) AS bigint),
    'word_chars', cast(char_length(translate(coalesce({{text}}, ''), ' \\t\\n\\u000B\\u000C\\r', '')) AS bigint),
    'n_symbols', cast(char_length(coalesce({{text}}, '')) - char_length(translate(coalesce({{text}}, ''), '#*$%&|<>', '')) AS bigint),
    'n_lines', cast(size(t.lines) AS bigint),
    'n_dup_lines', cast(size(t.lines) - size(array_distinct(t.lines)) AS bigint),
    'n_repeat_words', {REPEAT_WORDS}))[0])[0]
"""

# A document that fails a base rule is out whatever its host.
BASE_RULES = {
    "too short": lambda q: q["n_words"] < 50,
    "repetitive": lambda q: 100 * q["n_repeat_words"] > 50 * q["n_words"],
}
RULES = BASE_RULES | {
    "many symbols": lambda q: 10 * q["n_symbols"] > q["n_words"],
    "repeated lines": lambda q: 10 * q["n_dup_lines"] > 3 * q["n_lines"],
    "odd word length": lambda q: (q["word_chars"] > 20 * q["n_words"]) | (q["word_chars"] < 2 * q["n_words"]),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct ``_quality``: n_words, word_chars (characters in words),
    n_symbols (of ``#*$%&|<>``), n_lines (with a word), n_dup_lines (equal to an
    earlier line) and n_repeat_words (in windows of three words found twice or more).

    Words are what stands between ASCII white space.  A null text has none.
    """
    return docs.withColumn(MEASURES, F.expr(MEASURE.format(text=f"`{text}`")))


def _fails(rules: dict) -> Column:
    return reduce(Column.__or__, [rule(F.col(MEASURES)) for rule in rules.values()])


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """``host, n, failed, rate`` for each host of the measured documents.

    The beta prior has the mean and spread of the hosts' true failure rates
    (method of moments): what their observed rates vary by chance, the more the
    fewer documents they have, is taken off.  ``rate`` is the host's posterior mean.
    """
    counts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_fails(RULES)).alias("failed")
    )
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    sums = counts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(n).alias("n"),
        F.sum(n * n).alias("n_squared"),
        F.sum(failed).alias("failed"),
        F.sum(failed * failed / n).alias("failed_squared"),
    ).first()
    total = sums["n"] or 1.0
    mean = (sums["failed"] or 0.0) / total
    chance = (sums["hosts"] - 1) * mean * (1 - mean)
    varied = (sums["failed_squared"] or 0.0) - total * mean**2 - chance
    freedom = total - (sums["n_squared"] or 0.0) / total - (sums["hosts"] - 1)
    spread = varied / freedom if freedom > 0 else 0.0
    weight = mean * (1 - mean) / spread - 1 if spread > 0 else MAX_PRIOR
    weight = min(max(weight, MIN_PRIOR), MAX_PRIOR)
    return counts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge(measured: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Adds to ``_quality`` of the output of :func:`measure`: base_failed,
    host_rate and kept.

    A document is kept if it fails no base rule and its host's failure rate by all
    rules, as observed or shrunk, is at most ``max_host_rate``.  Documents without a host form a host of their
    own.  The measured rows are written once and read for both the hosts' rates
    and the verdicts, so drop columns that are not needed before.
    """
    rows = settle(measured, "quality")
    bad = (F.col("rate") > max_host_rate) & (F.col("failed") > max_host_rate * F.col("n"))
    rates = host_rates(rows, host).select(F.col("host").alias("_host"), F.col("rate").alias("_rate"), bad.alias("_bad"))
    joined = rows.join(bounded_broadcast(rates), F.col(host).eqNullSafe(F.col("_host")), "left")
    verdict = (
        F.col(MEASURES)
        .withField("base_failed", _fails(BASE_RULES))
        .withField("host_rate", F.col("_rate"))
        .withField("kept", ~_fails(BASE_RULES) & ~F.col("_bad"))
    )
    return joined.withColumn(MEASURES, verdict).select(*measured.columns)
