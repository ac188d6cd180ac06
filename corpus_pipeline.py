"""Prepares a text corpus for training: filter, remove copies, pack into sequences.

Every stage takes and returns rows with the columns of ``documents``, except for the
last, which returns the packed token pieces. Stages are written out and read again
in between, so each can be resumed and inspected by itself.

A row without ``doc_id`` is left out. A NULL or empty text is scored like any other; as it has
no words, it is nobody's copy, and if it is kept it packs as its end token alone. Texts of any
length are used whole. A row that occurs several times is kept once. An empty table gives
an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus, near_duplicates, packing, quality, repeats, toxicity


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen documents; the join is the same at every size."""
    return docs.join(chosen.select("doc_id").hint("merge"), "doc_id", "left_semi").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = corpus.read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _only(docs, quality.quality_scores(docs, labels).where(F.col("score") >= quality.ACCEPT))


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    labels = corpus.read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _only(docs, toxicity.toxicity_scores(docs, labels).where(F.col("score") < toxicity.REJECT))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each document."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("doc_id = component_id")).dropDuplicates(["doc_id"])


def _whole_characters(kept: Column) -> Column:
    """Text from bytes that were cut within characters: what is left of these goes.

    Such remains turn into U+FFFD and are removed; those that the text had before are set aside meanwhile.
    """
    text = F.replace(F.replace(kept.cast("string"), F.lit("\x01"), F.lit("\x01a")), F.lit("\ufffd"), F.lit("\x01b"))
    whole = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x01b"), F.lit("\ufffd")), F.lit("\x01a"), F.lit("\x01"))


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of a text that stand earlier in the corpus; characters stay whole."""
    kept = repeats.remove_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id"]).select(
        "doc_id", _whole_characters(F.col("kept")).alias("kept"))
    joined = docs.where("doc_id is not null").join(kept, "doc_id", "left")
    text = F.coalesce("kept", "text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining tokens into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
