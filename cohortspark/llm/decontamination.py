"""Removal of benchmark passages from training texts.

The items' words form one generalised suffix automaton.  A text's words are
streamed through it, which tracks the longest run that ends at each word and
occurs in an item.  Words inside runs of at least the window's length are hit;
an item shorter than a window counts where it occurs whole.

Only stretches whose neighbouring words also neighbour each other in some item
reach the automaton; numpy finds them, and clean texts have next to none.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.llm.rows import list_array
from cohortspark.llm.storage import stored
from cohortspark.llm.text import ALPHANUMERIC, Chunk, Words, chunks, split_words

WINDOW = 10
# Characters of items that one automaton holds; more items take more passes.
ITEM_CHARS = 1 << 21
MARKS = "n_words long, hits array<int>, items array<string>"


class Item(NamedTuple):
    name: str
    words: np.ndarray


class ItemAutomaton:
    """The suffix automaton of all items, and which items a match stands for."""

    def __init__(self, items: list[Item], window: int):
        items = [item for item in items if len(item.words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x.words for x in items)]))
        coded = [np.searchsorted(self.vocabulary, x.words) for x in items]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(c[:-1] * len(self.vocabulary) + c[1:] for c in coded)]))
        self.shortest = min([window, *map(len, coded)])
        self.follow: list[dict[int, int]] = [{}]
        self.suffix, self.length = [-1], [0]
        for codes in coded:
            state = 0
            for code in codes.tolist():
                state = self._extended(state, code)
        self.holders: dict[int, set[str]] = {}  # by state, for full windows
        self.short: dict[int, tuple[int, set[str]]] = {}  # by state, for whole short items
        for item, codes in zip(items, coded):
            state, run = 0, 0
            for code in codes.tolist():
                state, run = self.step(state, run, code)
                if run == window:
                    self.holders.setdefault(state, set()).add(item.name)
            if len(codes) < window:
                self.short.setdefault(state, (run, set()))[1].add(item.name)

    def _state(self, length: int, suffix: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.suffix.append(suffix)
        self.follow.append(follow)
        return len(self.length) - 1

    def _split(self, state: int, code: int) -> int:
        """The state reached by ``code`` whose longest run is one word longer
        than that of ``state``, made if need be."""
        target = self.follow[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(self.length[state] + 1, self.suffix[target], dict(self.follow[target]))
        self.suffix[target] = twin
        while state >= 0 and self.follow[state].get(code) == target:
            self.follow[state][code] = twin
            state = self.suffix[state]
        return twin

    def _extended(self, state: int, code: int) -> int:
        if code in self.follow[state]:
            return self._split(state, code)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and code not in self.follow[state]:
            self.follow[state][code] = new
            state = self.suffix[state]
        if state >= 0:
            self.suffix[new] = self._split(state, code)
        return new

    def step(self, state: int, run: int, code: int) -> tuple[int, int]:
        """State and length of the longest run after one more word, cut to the
        window's length."""
        while state and code not in self.follow[state]:
            state = self.suffix[state]
            run = self.length[state]
        state = self.follow[state].get(code, 0)
        run = run + 1 if state else 0
        if run > self.window:
            run = self.window
        while state and self.length[self.suffix[state]] >= run:
            state = self.suffix[state]
        return state, run

    def mark(self, codes: list[int], hit: np.ndarray, found: set[str]) -> None:
        """Marks the words of one stretch that lie in a match, and collects the
        items."""
        state, run = 0, 0
        for i, code in enumerate(codes):
            state, run = self.step(state, run, code)
            if run == self.window and state in self.holders:
                hit[i + 1 - run:i + 1] = True
                found |= self.holders[state]
            at = state
            while self.short and at:
                length, names = self.short.get(at, (0, ()))
                if length and length <= run:
                    hit[i + 1 - length:i + 1] = True
                    found |= names
                at = self.suffix[at]

    def stretches(self, hashes: np.ndarray, firsts: np.ndarray):
        """Start and codes of each stretch long enough to hold a match."""
        if not len(self.vocabulary) or not len(hashes):
            return
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == hashes
        pairs = codes[:-1] * len(self.vocabulary) + codes[1:]
        joined = known[:-1] & known[1:]
        joined[firsts[(firsts > 0) & (firsts < len(hashes))] - 1] = False
        at = np.flatnonzero(joined)
        if len(self.pairs):
            place = np.minimum(np.searchsorted(self.pairs, pairs[at]), len(self.pairs) - 1)
            joined[at] = self.pairs[place] == pairs[at]
        else:
            joined[:] = False
        change = np.diff(np.concatenate(([False], joined, [False])).astype(np.int8))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + 1
        if self.shortest == 1:
            alone = known.copy()
            alone[:-1] &= ~joined
            alone[1:] &= ~joined
            starts, ends = (np.concatenate([x, np.flatnonzero(alone) + k]) for k, x in enumerate((starts, ends)))
        for k in np.flatnonzero(ends - starts >= self.shortest).tolist():
            yield int(starts[k]), codes[starts[k]:ends[k]].tolist()


def _without(chunk: Chunk, i: int, words: Words, hits: np.ndarray) -> str:
    """The chunk's ``i``-th text without the words at ``hits``."""
    hits = hits + words.firsts[i]
    begins = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
    kept, at = [], int(chunk.offsets[i])
    for first, last in zip(hits[begins], hits[np.append(begins[1:], len(hits)) - 1]):
        kept.append(chunk.data[at:words.starts[first]].tobytes())
        at = int(words.ends[last])
    return b"".join([*kept, chunk.data[at:chunk.offsets[i + 1]].tobytes()]).decode("utf-8", "replace")


def _mark(batches, items: list[Item], window: int, cut: bool):
    """Adds each row's hits and items to those of earlier passes, and cuts the
    hits out of the texts if asked to."""
    automaton = ItemAutomaton(items, window)
    for batch in batches:
        sizes, hits, names = [], [], []
        before, named = batch.column("hits"), batch.column("items")
        texts = batch.column("text").to_pylist() if cut else batch.column("text")
        for chunk in chunks(batch.column("text")):
            words = split_words(chunk, ALPHANUMERIC)
            hit, found = np.zeros(len(words.hashes), bool), {}
            for start, codes in automaton.stretches(words.hashes, words.firsts):
                text = int(np.searchsorted(words.firsts, start, "right")) - 1
                automaton.mark(codes, hit[start:start + len(codes)], found.setdefault(text, set()))
            for i, (lo, hi) in enumerate(zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist())):
                row = chunk.first + i
                own = hit[lo:hi]
                if before[row].is_valid and len(before[row]):
                    own[np.array(before[row].as_py())] = True
                sizes.append(hi - lo)
                hits.append(np.flatnonzero(own))
                if cut and len(hits[-1]):
                    texts[row] = _without(chunk, i, words, hits[-1])
                names.append(sorted((found.get(i, set()) | set(named[row].as_py() or ())) - {None}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()) if cut else texts, pa.array(sizes, pa.int64()), list_array(hits, pa.int32()),
             pa.array(names, pa.list_(pa.string()))], names=["row", "text", "n_words", "hits", "items"])


def _hashed(items: list) -> list[Item]:
    """Names and words of collected rows (item_id, text)."""
    out = []
    for chunk in chunks(pa.array([r.text for r in items], pa.string())):
        words = split_words(chunk, ALPHANUMERIC)
        out += [Item(items[chunk.first + i].item_id, words.hashes[words.firsts[i]:words.firsts[i + 1]])
                for i in range(len(chunk.offsets) - 1)]
    return out


def marked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ("*",), cut: bool = False) -> DataFrame:
    """For each row of ``docs``: its columns ``keep`` as the struct ``row``,
    text, n_words, hits (places of the words that occur in an item in a run
    of ``window`` words, or in a whole shorter item) and items (sorted ids).

    Words are runs of digits, letters and characters beyond ASCII; A to Z
    count as a to z.  Null and empty texts have no words.  Items without words
    are never found; those without id are, but not named.  With ``cut``, text comes without the words hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // ITEM_CHARS) or 1
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"text string, {MARKS}")])
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        rows = rows.mapInArrow(partial(_mark, items=_hashed(part), window=window, cut=cut and k == passes - 1), schema)
        if passes > 1:
            rows = stored(rows, "marked")
    return rows


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: matching spans are cut out of the
    texts, and documents of which a larger share than ``most`` matches are
    dropped whole.  Clean texts stay as they are, null ones too."""
    rows = marked(docs, benchmark, window, cut=True).where(F.size("hits") <= most * F.col("n_words"))
    return rows.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and the
    items that these come from."""
    found = marked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), keep=("doc_id",))
    return found.select("row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
