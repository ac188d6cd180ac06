"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie whose nodes have failure links: when no piece continues
with the next byte, the link names the node for what remains after the pieces that
are certain by then, and the node knows how many those are. A word's length in
pieces is counted without backing up and without building the pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seclog.llm import corpus, tokens

#: Distinct words whose counts a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000

_automata: dict[int, LongestMatch] = {}


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a word into."""

    def __init__(self, pieces: list[bytes]):
        """``pieces`` holds every single byte, so that each word can be cut."""
        self._next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    whole[len(self._next)] = False
                    self._next.append({})
                node = self._next[node][byte]
            whole[node] = node != 0
        self._fail, self._popped = [-1] * len(self._next), [0] * len(self._next)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self._next[node].items():
                    below.append(child)
                    if whole[child]:
                        self._fail[child], self._popped[child] = 0, 1
                        continue
                    rest, popped = self._fail[node], self._popped[node]
                    while rest >= 0 and byte not in self._next[rest]:
                        rest, popped = self._fail[rest], popped + self._popped[rest]
                    if rest >= 0:
                        self._fail[child], self._popped[child] = self._next[rest][byte], popped
            level = below
        self.counts: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        node, total = 0, 0
        follow, fail, popped = self._next, self._fail, self._popped
        for byte in word:
            while byte not in follow[node]:
                total += popped[node]
                node = fail[node]
            node = follow[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total


def automaton(vocabulary_json: str) -> LongestMatch:
    """This Python worker's automaton for a byte-level vocabulary file."""
    key = hash(vocabulary_json)
    if key not in _automata:
        letters = byte_letters()
        pieces = json.loads(vocabulary_json)["model"]["vocab"]
        _automata[key] = LongestMatch([bytes(letters[c] for c in p) for p in pieces if all(c in letters for c in p)])
    return _automata[key]


def _count(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(vocabulary)
        known = matcher.counts
        for batch in batches:
            rows = []
            for text in corpus.byte_rows(batch.column(1)):
                words = text.split()
                for word in set(words).difference(known):
                    known[word] = matcher.count(b" " + word)
                rows.append((len(words), sum(map(known.__getitem__, words))))
                if len(known) > REMEMBERED:
                    known.clear()
            counts = np.array(rows, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                             names=["doc_id", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Words are separated by ASCII white space and matched with one space before
    them. A NULL or empty text has neither words nor tokens. Repeated rows are
    counted as often as they occur.
    """
    return corpus.texts(docs).mapInArrow(_count(tokens.vocabulary(vocabulary)),
                                         "doc_id long, n_words long, n_tokens long")


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in greedy word pieces, to size training runs."""
    return count_tokens(corpus.read(spark, root, "documents"))
