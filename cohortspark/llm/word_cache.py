"""Results worked out once per distinct word, kept by a Spark worker from
one batch of texts to the next."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cohortspark.llm.text import Chunk, Words


class WordCache:
    """Maps word hashes to row numbers of whatever the caller stores.

    The numbers count up from 0.  Beyond ``most`` words the cache starts anew,
    which bounds its memory and costs only work.
    """

    def __init__(self, most: int = 1_500_000):
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows_of(self, chunk: Chunk, words: Words, work_out: Callable[[list[bytes], bool], None]) -> np.ndarray:
        """The row number of each word.  ``work_out`` gets the words not seen
        before, for which it stores rows in their order, and whether the cache
        has started anew."""
        distinct, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        anew = len(self.hashes) + len(distinct) > self.most
        if anew:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == distinct
        new = np.flatnonzero(~known)
        if len(new) or anew:
            raw, first = chunk.data.tobytes(), where[new]
            work_out([raw[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())], anew)
            self.rows = np.insert(self.rows, at[new], np.arange(len(self.rows), len(self.rows) + len(new)))
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            at = np.searchsorted(self.hashes, distinct)
        return self.rows[at][which]
