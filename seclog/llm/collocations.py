"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Phrases are counted from windows of four words. Each word of a piece of text starts one
window, padded where the piece ends, and only these longest windows are counted; a
ROLLUP over their words adds up the counts of every shorter phrase, as each is the
beginning of some window.

A first pass counts single words. Rare ones cannot be part of a frequent phrase, so they
end a window like the end of a piece does. The most common of the others get small
numbers, which keeps windows short in the shuffle. Windows are brought together by their
first two words, where phrases that stay rare are cut off before the ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.llm.hashing import mix, span_hashes

#: Least count of a phrase, and longest phrase in words.
LEAST, WORDS = 30, 4
#: A phrase is dropped if a longer one around it has this percentage of its occurrences.
COVERED = 80
#: Phrases returned for each language.
TOP = 2000
UNKNOWN = "und"
#: Most common words that get a number; the other frequent ones are counted in a pass of their own.
NUMBERED = 1 << 20
#: Windows that begin with two of this many most common words are spread by their last two words.
HOT = 1024
#: Bytes of text handled at a time. Its words take about 50 times as much memory.
STRETCH = 1 << 20

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts, so many at a time that the texts have about ``STRETCH`` bytes."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), corpus.byte_rows(batch.column(1))):
            langs.append(lang)
            texts.append(text)
            size += len(text)
            if size >= STRETCH:
                yield langs, texts
                langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class Words:
    """The words of some texts: where they stand, their pieces and their keys.

    A key is a negative 64-bit number that stands for a word of one language.
    """

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = b"\n".join(texts)
        kind = _KIND[np.frombuffer(self.data, np.uint8)]
        inside = np.zeros(len(kind) + 2, bool)
        inside[1:-1] = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kind == _BREAK)[self.starts]
        self.langs, of_text = np.unique(langs, return_inverse=True)
        firsts = np.searchsorted(self.starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
        self.lang = np.repeat(of_text, np.diff(firsts))
        salt = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs]
        hashes = span_hashes(self.data, self.starts, self.ends) + np.array(salt, np.uint64)[self.lang]
        self.keys = (mix(hashes) | np.uint64(1 << 63)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, key, word, n`` of each distinct word; key 0 has the number of all words of a language."""
    for langs, texts in _stretches(batches):
        words = Words(langs, texts)
        keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
        spelled = [words.data[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        every = len(words.langs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.langs[np.concatenate([words.lang[first], np.arange(every)])], pa.string()),
             pa.array(np.concatenate([keys, np.zeros(every, np.int64)])), pa.array(spelled + [b""] * every, pa.binary()),
             pa.array(np.concatenate([n, np.bincount(words.lang, minlength=every)]))],
            names=["lang", "key", "word", "n"])


def _windows(codes: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
    """For each word, its code and those of the words after it, 0 from the end of the phrase on."""
    columns, goes_on = [codes], codes != 0
    for k in range(1, WORDS):
        goes_on[-k:] = False
        goes_on[:-k] &= (pieces[k:] == pieces[:-k]) & (codes[k:] != 0)
        after = np.zeros_like(codes)
        after[:-k] = codes[k:]
        columns.append(np.where(goes_on, after, 0))
    return columns


def _tally(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """Rows with their counts. Equal rows are brought together by a hash; should two different
    ones share it, a row may come out in parts."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = mix(mixed * _STEP + column.view(np.uint64))
    order = np.argsort(mixed)
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(c[at]) for c in columns] + [pa.array(np.diff(np.append(at, len(order))))], names=[*names, "n"])


def _number(keys: np.ndarray, numbered: np.ndarray, others: bool) -> np.ndarray:
    """The number of each word by its place in ``numbered``, from 1; other words keep their key or become 0."""
    order = np.argsort(numbered)
    at = np.minimum(np.searchsorted(numbered, keys, sorter=order), len(numbered) - 1)
    return np.where(numbered[order[at]] == keys, order[at] + 1, keys if others else 0)


def _count_numbered(numbered: Broadcast):
    """Windows of numbered words, two to a column: ``pair, rest, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _stretches(batches):
            words = Words(langs, texts)
            a, b, c, d = _windows(_number(words.keys, numbered.value, False), words.pieces)
            yield _tally([(x[b > 0] << 32) | y[b > 0] for x, y in ((a, b), (c, d))], ["pair", "rest"])
    return run


def _count_others(numbered: Broadcast):
    """Windows that hold a word without a number: ``w1, w2, w3, w4, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _stretches(batches):
            words = Words(langs, texts)
            columns = _windows(_number(words.keys, numbered.value, True), words.pieces)
            chosen = (columns[1] != 0) & (np.min(columns, axis=0) < 0)
            yield _tally([c[chosen] for c in columns], ["w1", "w2", "w3", "w4"])
    return run


def _name(numbered: Broadcast):
    """Phrases as lists of word keys, from their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).flatten().to_numpy()
            keys = np.where(codes > 0, numbered.value[np.maximum(codes, 1) - 1], codes)
            sizes = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(0)).to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(keys)), batch.column(1)], names=["words", "a"])
    return run


def _numbered_phrases(texts: DataFrame, numbered: Broadcast, least: int) -> DataFrame:
    """``codes`` and count ``a`` of every frequent phrase of numbered words."""
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    third, fourth = F.shiftright("rest", 32), F.col("rest").bitwiseAND(0xFFFFFFFF)
    hot = (first <= HOT) & (second <= HOT)
    windows = (texts.mapInArrow(_count_numbered(numbered), "pair long, rest long, n long")
               .withColumn("spread", F.when(hot, F.col("rest") + 1).otherwise(0)).repartition("pair", "spread")
               .withColumn("w3", third).withColumn("w4", fourth))
    # All windows of a pair that is not spread are in one place, so their sums are final.
    total = lambda *columns: F.sum("n").over(Window.partitionBy("pair", "spread", *columns))
    spread = F.col("spread") > 0
    windows = windows.withColumn("triple_n", total("w3")).withColumn("pair_n", total())
    goes_on = spread | (F.col("triple_n") >= least)
    windows = windows.where(spread | (F.col("pair_n") >= least)).select(
        "pair", *(F.when(goes_on, F.col(c)).otherwise(0).alias(c) for c in ("w3", "w4")), "n")
    phrases = windows.rollup("pair", "w3", "w4").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    # NULL stands for a word that was summed over, 0 for the end of a phrase.
    whole = phrases.where("pair is not null and coalesce(w3, 1) > 0 and coalesce(w4, 1) > 0")
    return whole.select(F.array_compact(F.array(first, second, "w3", "w4")).alias("codes"), "a")


def _other_phrases(texts: DataFrame, numbered: Broadcast, least: int) -> DataFrame:
    """``codes`` and count ``a`` of every frequent phrase that holds a word without a number."""
    columns = ["w1", "w2", "w3", "w4"]
    windows = texts.mapInArrow(_count_others(numbered), "w1 long, w2 long, w3 long, w4 long, n long")
    phrases = windows.rollup(*columns).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    codes = F.array_compact(F.array(*columns))
    return phrases.select(codes.alias("codes"), "a").where(
        (F.size("codes") > 1) & ~F.array_contains("codes", F.lit(0).cast("long")) & (F.array_min("codes") < 0))


def frequent_phrases(texts: DataFrame, frequent: DataFrame, least: int) -> DataFrame:
    """``words`` (keys) and count ``a`` of all phrases that occur ``least`` times."""
    spark = texts.sparkSession
    keys = frequent.where("key <> 0").orderBy(F.desc("n"), "key").select("key").limit(NUMBERED).toArrow()
    keys = keys.column(0).to_numpy()
    numbered = spark.sparkContext.broadcast(np.append(keys, 0) if not len(keys) else keys)
    phrases = _numbered_phrases(texts, numbered, least)
    if len(keys) == NUMBERED:
        phrases = phrases.unionByName(_other_phrases(texts, numbered, least))
    return corpus.stored(phrases.mapInArrow(_name(numbered), "words array<long>, a long"), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces
    and tabs; A-Z count as lower case. A phrase of ``a`` occurrences, cut into parts with
    ``l`` and ``r`` occurrences, scores ``2000000 * a / (l + r)``, rounded down; its weakest
    cut counts. Phrases that mostly occur inside one longer phrase are dropped.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text`` (NULL: empty); other columns are ignored, and
    repeated rows count each time. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. An empty table gives no rows. Words are told
    apart by 63-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = corpus.stored(
        texts.mapInArrow(_count_words, "lang string, key long, word binary, n long")
        .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-words")
    phrases = frequent_phrases(texts, frequent, least)

    counts = phrases.unionByName(frequent.where("key <> 0").select(F.array("key").alias("words"), F.col("n").alias("a")))
    part = lambda name, count: counts.select(F.col("words").alias(name), F.col("a").alias(count))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).selectExpr(
        "words", "a", "k", "slice(words, 1, k) AS left_part", "slice(words, k + 1, size(words)) AS right_part")
    score = F.expr("cast(a AS decimal(27, 0)) * 2000000 div cast(l + r AS decimal(20, 0))")
    scored = (cuts.join(part("left_part", "l"), "left_part").join(part("right_part", "r"), "right_part")
              .groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.expr("explode(flatten(transform(sequence(2, size(words) - 1), m -> "
                   "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m)))))")
    around = phrases.where("size(words) > 2").select(inner.alias("words"), F.col("a").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))

    spelled = (kept.select("words", "a", "cut", F.posexplode("words").alias("at", "key"))
               .join(frequent.select("lang", "key", F.col("word").cast("string").alias("word")), "key")
               .groupBy("words", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    every = frequent.where("key = 0").select("lang", "n")
    return best.join(every, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of each language of the ``documents`` table."""
    return collocations(corpus.read(spark, root, "documents"))
