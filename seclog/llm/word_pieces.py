"""SentencePiece encoding and decoding of whole documents.

The pieces that occur in a word are the edges of its lattice. The best path to each position
is kept while the lattice is walked from left to right (Viterbi). No piece reaches across a
space, so a text's ids are those of its words in a row. Every task encodes the documents that it
reads: neither texts nor words are shuffled, and nothing is stored.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus, tokens

MODEL = "piece_bpe_32k.model"
#: Longest word that is its own name; longer words are named by their hash.
STRETCH = 64
#: Largest vocabulary that is sent to every task.
MAX_PIECES = 1_000_000
#: Words whose ids a Python worker remembers (about 120 MB). Beyond that it forgets the half
#: that it met last; frequent words are met early and stay.
REMEMBERED = 800_000
#: Log probability of a byte of a character that no piece holds.
BYTE_SCORE = -20.0


def read_pieces(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The vocabulary of a SentencePiece model file: ``piece``, ``id``, ``score``, ``byte``.

    In ``piece`` a space stands for the model's word mark. ``byte`` is set for the
    256 pieces that stand for single bytes. A BPE model stores merge ranks instead
    of log probabilities; by Zipf's law a piece of rank r gets -log(r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    if len(model) > MAX_PIECES:
        raise ValueError(f"{len(model)} pieces; at most {MAX_PIECES} can be sent to every task")
    rows = []
    for i in range(len(model)):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            rows.append((None, i, None, int(piece[3:5], 16)))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((piece.replace("▁", " "), i, -math.log(1 - score), None))
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int")


def word_key(word: Column) -> Column:
    """A short name of a word: the word itself, or the SHA-256 hash of a long one."""
    return F.when(F.length(word) <= STRETCH, word).otherwise(F.sha2(word, 256))


class WordPieces(dict):
    """The ids of words that have a space before them, as little-endian signed 32-bit integers.

    A new word is cut when it is looked up.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], first_byte: int):
        super().__init__()
        self._first_byte = first_byte
        # For each character that can follow: the piece's score and ids, and what can follow then.
        # A beginning that is no piece itself leads on to longer pieces, but never counts.
        self._pieces: dict[str, tuple] = {}
        for piece, i, score in sorted(pieces):
            after = self._pieces
            for char in piece[:-1]:
                after = after.setdefault(char, (-math.inf, b"", {}) if after is not self._pieces else self._as_bytes(char))[2]
            after[piece[-1]] = score, np.array([i], "<i4").tobytes(), {}

    def _as_bytes(self, char: str) -> tuple:
        """A character that is no piece stands for its bytes."""
        ids = np.frombuffer(char.encode(), np.uint8) + np.array(self._first_byte, "<i4")
        return len(ids) * BYTE_SCORE, ids.tobytes(), {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.cut(" " + word)
        return ids

    def cut(self, word: str) -> bytes:
        """The best path through a word; of equally probable ones that with the longer last piece."""
        best, came, pieces = [0.0] + [-math.inf] * len(word), [(0, b"")] * (len(word) + 1), self._pieces
        for start, char in enumerate(word):
            if char not in pieces:
                pieces[char] = self._as_bytes(char)
            before, after, end = best[start], pieces, start
            while char in after:
                score, ids, after = after[char]
                end += 1
                if before + score > best[end]:
                    best[end] = before + score
                    came[end] = start, ids
                if not after or end == len(word):
                    break
                char = word[end]
        path, end = [], len(word)
        while end:
            end, ids = came[end]
            path.append(ids)
        path.reverse()
        return b"".join(path)

    def encode(self, text: str) -> bytes:
        """The ids of a text; a space belongs to the word after it."""
        if len(self) > REMEMBERED:
            for word in list(islice(self, REMEMBERED // 2, None)):
                del self[word]
        first, *words = text.split(" ")
        return self.cut(first) + b"".join(map(self.__getitem__, words))


def vocabulary(pieces: DataFrame) -> str:
    """The piece table as it is sent with the tasks."""
    table = pieces.collect()
    return json.dumps([[(r.piece, r.id, r.score) for r in table if r.piece is not None],
                       next(r.id for r in table if r.byte == 0)])


@lru_cache(2)
def word_ids(table: str) -> WordPieces:
    """This Python worker's words for a vocabulary, kept from task to task."""
    return WordPieces(*json.loads(table))


def with_ids(rows: DataFrame, text: str, pieces: DataFrame) -> DataFrame:
    """``rows`` with the piece ids of the column ``text`` in its place, as ``ids``; nothing is shuffled."""
    table, kept = vocabulary(pieces), rows.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(table)
        for batch in batches:
            for start, texts in tokens.slices(batch.column(batch.num_columns - 1)):
                ids = [words.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, len(texts)) for c in batch.columns[:-1]), lists], names=[*batch.schema.names[:-1], "ids"])

    return rows.select(*kept.columns, text).mapInArrow(run, kept.withColumn("ids", F.array().cast("array<int>")).schema)


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``key`` and ``ids``, the most probable cut of each word, whatever its length.

    ``key`` is the word's :func:`word_key`. The other columns of ``words`` are kept; rows equal in
    all of them count once. Of equally probable cuts the one with the longer last piece counts.
    Characters outside the vocabulary become their bytes. NULL and empty words are left out.
    """
    return with_ids(words.where("word != ''").select(
        word_key(F.col("word")).alias("key"), *words.columns).distinct(), "word", pieces)


def encode_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of whole texts.

    The first word of a text gets a space too, as the model was trained. A NULL or empty text has
    no ids. Repeated rows come out as often as they came in, and rows that share only their
    ``doc_id`` each keep their own text.
    """
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    return with_ids(corpus.texts(docs).select("doc_id", spaced.alias("text")), "text", pieces)


def decode_documents(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the ids of a row stand for; nothing is shuffled."""
    table = {r.id: r.piece.encode().hex() if r.byte is None else f"{r.byte:02x}" for r in pieces.collect()}
    codes = F.split(F.lit(",".join(table.get(i, "") for i in range(max(table) + 1))), ",")
    text = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.get(codes, i)), "")), "UTF-8")
    # The first word was given a space.
    return encoded.select("doc_id", "ids", F.substring(text, 2, 2**31 - 1).alias("decoded"))


def corpus_word_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document of the corpus, and its text decoded from them."""
    pieces = read_pieces(spark)
    return decode_documents(encode_documents(corpus.read(spark, root, "documents"), pieces), pieces)
