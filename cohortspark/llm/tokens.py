"""Token ids of whole texts.

White space ends a token in the vocabularies used here and no token holds
any, so the ids of a text are those of its words one after the other.  Each
distinct word is encoded once per worker; texts are put together from the
words' ids with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from cohortspark.llm.text import SPACED, chunks, split_words
from cohortspark.llm.word_cache import WordCache

END_ID = 2
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start:start + length] one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.separator = special[0] if special else None
        self.cache = WordCache(1_000_000)
        self._clear()

    def _clear(self) -> None:
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.n_ids = self.n_words = 0

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has.  Runs of words are encoded
        at once with a special token between them, which is several times
        faster than a call for each."""
        if not self.separator or any(self.separator in w for w in words):
            each = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)
        runs = [self.separator.join(words[i:i + 256]) + self.separator for i in range(0, len(words), 256)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        ends = ids == self.tokenizer.token_to_id(self.separator)
        cuts = np.flatnonzero(ends)
        return ids[~ends], np.diff(cuts, prepend=-1) - 1

    def _store(self, words: list[bytes], anew: bool) -> None:
        if anew:
            self._clear()
        ids, lengths = self._encoded([w.decode("utf-8", "replace") for w in words])
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n_words + len(words) > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        new = slice(self.n_words, self.n_words + len(words))
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.lengths[new] = lengths
        self.starts[new] = self.n_ids + np.cumsum(lengths) - lengths
        self.n_ids += len(ids)
        self.n_words += len(words)

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the row of the first, the ids of all, each text
        closed by ``end_id``, and where each text's ids end."""
        for chunk in chunks(texts):
            words = split_words(chunk, SPACED)
            rows = self.cache.rows_of(chunk, words, self._store)
            lengths = self.lengths[rows]
            upto = np.concatenate(([0], np.cumsum(lengths)))[words.firsts]
            ids = np.insert(gathered(self.ids, self.starts[rows], lengths), upto[1:], end_id)
            yield chunk.first, ids, upto[1:] + np.arange(1, len(upto))


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def id_bytes(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids as binary values of little-endian unsigned 32-bit numbers."""
    offsets = np.concatenate(([0], ends)).astype(np.int64) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
