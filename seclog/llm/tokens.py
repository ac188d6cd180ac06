"""Token ids of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np

#: Vocabulary file of the ``tokenizers`` library, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: Words whose ids a Python worker remembers (about 200 MB). Beyond that it forgets the half
#: that it met last; frequent words are met early and stay.
REMEMBERED = 800_000
#: Words that are encoded as one text.
RUN = 2000

_BESIDE_SPACE = re.compile(r"\s\s|\0")
_encoders: dict[int, TextEncoder] = {}


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, read once where the job is defined and sent with its tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    This vocabulary never merges across the start of a word, so a text's ids are
    those of its words in a row and each distinct word is encoded once. A word
    starts at a single space or line break; texts where white space follows white
    space are encoded as they are. Strings that spell a special token are text.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.encode_special_tokens = True
        self._words: dict[str, bytes] = {}
        self.size = self._tokenizer.get_vocab_size()
        # Ids that begin with a space or line break, which the vocabulary writes as these letters.
        self._starts = np.zeros(self.size, bool)
        self._starts[[i for piece, i in self._tokenizer.get_vocab().items() if piece[0] in "ĠĊ"]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, encoded many at a time and told apart by how words start."""
        # Before another word, white space at the end would be split differently.
        last = [w for w in words if not w or w[-1].isspace()]
        self._words.update(zip(last, self._encode([w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else " " + w for w in last])))
        rest = list(words.difference(last))
        runs = [rest[i:i + RUN] for i in range(0, len(rest), RUN)]
        for run, ids in zip(runs, self._encode(["".join(
                ["\n" + w[1:] if w[0] == "\0" else w if w[0] == "\n" else " " + w for w in run]) for run in runs])):
            ends = np.append(np.flatnonzero(self._starts[np.frombuffer(ids, "<u4")]) * 4, len(ids)).tolist()
            self._words.update((w, ids[a + 4 * (w[0] == "\0"):b]) for w, a, b in zip(run, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        words, ends, whole = [], [], []
        for text in texts:
            if _BESIDE_SPACE.search(text) or text[:1].isspace() or not text:
                whole.append(text)
                ends.append(None)
            else:
                row = text.replace("\n", " \n").split(" ")
                row[0] = "\0" + row[0]  # the only word with nothing before it
                words += row
                ends.append(len(words))
        if len(self._words) > REMEMBERED:
            self._words = dict(islice(self._words.items(), REMEMBERED // 2))
        ids = list(map(self._words.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        self._learn({words[i] for i in new})
        for i in new:
            ids[i] = self._words[words[i]]
        rest, out, start = iter(self._encode(whole)), [], 0
        for end in ends:
            if end is None:
                out.append(next(rest))
            else:
                out.append(b"".join(ids[start:end]))
                start = end
        return out


def encoder(vocabulary_json: str) -> TextEncoder:
    """This Python worker's encoder for a vocabulary, kept from task to task."""
    key = hash(vocabulary_json)
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary_json)
    return _encoders[key]


def slices(column, rows: int = 1000):
    """A text column as lists of strings, a bounded number at a time."""
    for start in range(0, len(column), rows):
        yield start, column.slice(start, rows).to_pylist()
