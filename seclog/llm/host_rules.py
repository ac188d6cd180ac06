"""Quality rules for documents and for the hosts they come from.

Only built-in DataFrame functions are used. Each text is counted once; failures
are then added up by host. A host with few documents says little about itself, so
its failure rate is shrunk towards the rate of all hosts with a beta prior that is
fitted to them, and a host is rejected only if most of its documents would fail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus

MIN_WORDS = 10
#: Words inside repeated five-word windows, in percent of all words, from which a text fails.
MAX_REPEATED = 20
#: Symbols in percent of words from which a text counts against its host.
MAX_SYMBOLS = 50
#: Shrunk failure rate from which a host is rejected.
MAX_HOST_RATE = 0.5
#: Largest weight of the prior, in documents.
MAX_WEIGHT = 1000.0
WINDOW = 5

SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice, from the hashes in order."""
    def repeated(ranked: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ranked, k)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(F.transform(ranked, lambda x, k: F.struct(x["at"].alias("at"), (
                same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0))))).alias("again"))),
                lambda x: x["again"]), lambda x: x["at"]))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        _let(_let(ranked, repeated), length))


def _repeated_words(words: Column) -> Column:
    hashes = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(_let(hashes(words), _covered))


def text_counts(docs: DataFrame, *more: str | Column) -> DataFrame:
    """Counts of every whole text, and whether it fails the rules for a single document."""
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = corpus.texts(docs, *more).select(
        "*", _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return counted.select(
        "doc_id", *more, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def prior_weight(mean: float, both: float) -> float:
    """How many documents the beta prior counts for.

    ``mean`` is the hosts' average failure rate, ``both`` the average chance that two different
    documents of a host both fail. Were all hosts alike, ``both`` would be the square of ``mean``,
    however small they are; only what exceeds that is a difference between hosts.
    """
    if both <= mean * mean or mean >= 1:
        return MAX_WEIGHT
    alike = (both - mean * mean) / (mean - mean * mean)
    return min(max(1 / alike - 1, 1.0), MAX_WEIGHT)


def host_rates(counts: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host; rows without host are left out."""
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
    hosts = (counts.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed")))
    n, x = F.col("n_docs"), F.col("n_failed")
    # A host with one document doesn't show how hosts differ.
    prior = hosts.agg(F.avg(F.when(n > 1, x / n)).alias("mean"), F.avg(x / n).alias("any_mean"),
                      F.avg(F.when(n > 1, x / n * (x - 1) / (n - 1))).alias("both")).first()
    mean = (prior.any_mean or 0.0) if prior.mean is None else prior.mean
    weight = prior_weight(mean, prior.both or 0.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdicts for every document with a ``doc_id``.

    ``kept`` is false if the document fails itself (``base_failed``) or comes from
    a rejected host. A NULL or empty text has no words and fails; a document without
    host is judged by itself. Repeated rows are judged as often as they occur.
    """
    counts = corpus.stored(text_counts(docs.withColumn("host", F.col(host)), "host"), "text-counts")
    rejected = host_rates(counts).where(F.col("rate") >= MAX_HOST_RATE).select("host", F.lit(True).alias("rejected"))
    return counts.join(rejected, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"))


def corpus_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return apply_rules(corpus.read(spark, root, "documents"))
