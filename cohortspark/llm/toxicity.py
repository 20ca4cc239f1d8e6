"""Toxicity scores that see through disguised words.

Disguised words (``1d10t``, ``stuupid``, ``i.d.i.o.t``) are restored first: the
readings of every character form a lattice, and Viterbi decoding picks the
path that a character trigram model of the whole corpus finds likeliest.
Letters spaced out are put together first and broken into the likeliest words,
and two pieces that only together are a common word (``idi ot``) are read as one.

The restored words are compared with marker words: those whose rate in texts
labelled toxic is many times that in the others.  The score weighs the markers
a text holds against those expected by chance in a text of its length.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.rows import annotated, sample_of, struct_array
from cohortspark.llm.storage import stored
from cohortspark.llm.text import SPACED, Chunk, Words, chunks, delimiter_table, mixed, shingles, split_words
from cohortspark.llm.tokens import gathered
from cohortspark.llm.word_cache import WordCache

FIT_ROWS = 50_000
# Letters that a character may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
# Cost, in nats, of reading a mark as nothing and of shortening a double letter.
SKIP, SHORTEN = 2.0, 4.0
# Words of letters, digits and the marks above.
DISGUISED = delimiter_table(bytes(c for c in range(128) if not chr(c).isalnum() and chr(c) not in READINGS))
SUSPECT = re.compile(rb"(?i)(?=.*[a-z])(?:.*[0-9@$!+]|.*([a-z])\1\1)", re.S)
DOUBLED = re.compile(rb"([a-z])\1")
# Single digits and marks without a letter among them are read as a word from this number on.
SPACED_MARKS = 4
# Letters of the longest word looked for among spaced ones; cost, in nats, of a word that is not common.
LONGEST_WORD, UNCOMMON = 30, 4.0
# Log-likelihood ratio that a marker needs.
SURE = 12.0

# Symbols of the trigram model: 0 for a gap, 1 to 26 for a to z, 27 for others.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[48:58] = _SYMBOL[128:] = 27
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)


def _grams(batches):
    """Counts of the symbol trigrams of all texts of a task."""
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            s = np.concatenate(([0, 0], _SYMBOL[chunk.data], [0]))
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after the two before it, over all texts;
    at most 28**3 counts come back."""
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_grams, "gram long, n long")
    table = np.full(SYMBOLS**3, 0.1)
    for r in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        table[r.gram] += r.n
    table = table.reshape(-1, SYMBOLS)
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel()


def _run(letter: str, n: int, shorten: float) -> list[tuple[str, float]]:
    """Readings of a letter written n times: as one letter or two."""
    return [(letter, shorten if n == 2 else 0.0)] + ([(letter * 2, 0.0)] if n > 1 else [])


def restored(word: str, model: np.ndarray, shorten: float = SHORTEN) -> str:
    """The likeliest reading of a disguised word; ``shorten`` is the cost of
    reading a doubled letter as one."""
    paths = {(0, 0): (0.0, ())}
    for mark, run in groupby(word.lower()):
        n = len(list(run))
        if "a" <= mark <= "z":
            readings = _run(mark, n, shorten)
        elif mark in READINGS:
            readings = [r for letter in READINGS[mark] for r in _run(letter, n, shorten)] + ([("", SKIP)] if not mark.isdigit() else [])
        else:
            readings = [(mark * n, 0.0)]
        after = {}
        for (a, b), (score, path) in paths.items():
            for letters, cost in readings:
                x, y, s = a, b, score - cost
                for letter in letters[:2]:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    s += model[(x * SYMBOLS + y) * SYMBOLS + c]
                    x, y = y, c
                if (x, y) not in after or after[x, y][0] < s:
                    after[x, y] = (s, (path, letters))
        paths = after
    _, path = max(((s + model[(a * SYMBOLS + b) * SYMBOLS], p) for (a, b), (s, p) in paths.items()), key=lambda x: x[0])
    out = []
    while path:
        path, letters = path
        out.append(letters)
    return "".join(reversed(out))


def _odd_doubles(model: np.ndarray) -> np.ndarray:
    """By the letter before, the letter and the one after: whether a doubled
    letter is likelier meant as one.  Nothing further away bears on that."""
    m = model.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    twice = np.arange(SYMBOLS)
    return m - SHORTEN > m[:, twice, twice][:, :, None] + m[twice, twice][None]


class Common(NamedTuple):
    """Common words as they stand: sorted hashes, and log-probabilities."""

    words: np.ndarray
    logs: np.ndarray

    def log(self, words: np.ndarray) -> np.ndarray:
        """The log-probability of each word; minus infinity for others."""
        if not len(self.words):
            return np.full(len(words), -np.inf)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.logs[at], -np.inf)


NONE_COMMON = Common(np.zeros(0, np.uint64), np.zeros(0))


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the words of each text."""
    out = []
    for chunk in chunks(pa.array(texts, pa.string())):
        found = split_words(chunk, DISGUISED)
        out += np.split(found.hashes, found.firsts[1:-1])
    return out


def broken(letters: str, model: np.ndarray, common: Common) -> list[str]:
    """The likeliest words that letters without blanks spell: common ones by
    their probability, others by that of their letters."""
    codes = [ord(c) - 96 if "a" <= c <= "z" else 27 for c in letters]
    # Log-probability of the letters from the third on, inside a word.
    inner = [0.0, 0.0, 0.0]
    for a, b, c in zip(codes, codes[1:], codes[2:]):
        inner.append(inner[-1] + float(model[(a * SYMBOLS + b) * SYMBOLS + c]))
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(letters)
    for block in range(0, len(letters), 1000):
        spans = [(s, e) for e in range(block + 1, min(len(letters), block + 1000) + 1) for s in range(max(0, e - LONGEST_WORD), e)]
        for (s, e), log in zip(spans, common.log(np.concatenate(_word_hashes([letters[s:e] for s, e in spans]))).tolist()):
            start = [0, 0, *codes[s:min(e, s + 2)]]
            other = sum(float(model[(a * SYMBOLS + b) * SYMBOLS + c]) for a, b, c in zip(start, start[1:], start[2:]))
            end = [0, *codes[max(s, e - 2):e]][-2:]
            other += float(model[(end[0] * SYMBOLS + end[1]) * SYMBOLS]) - UNCOMMON + (inner[e] - inner[s + 2] if e > s + 2 else 0.0)
            if best[s][0] + max(log, other) > best[e][0]:
                best[e] = (best[s][0] + max(log, other), s)
    out, e = [], len(letters)
    while e:
        out.append(letters[best[e][1]:e])
        e = best[e][1]
    return out[::-1]


class Reader:
    """Splits texts into words and restores the disguised ones.

    Without a model all words stand for themselves.  So do common words where a
    doubled letter is all that looks odd.
    """

    def __init__(self, model: np.ndarray | None, common: Common):
        self.model, self.common = model, common
        self.odd = None if model is None else _odd_doubles(model)
        self.cache = WordCache()
        self.meant = np.zeros(0, np.uint64)

    def _stretched(self, word: bytes) -> bool:
        """Whether a doubled letter of the word is likelier meant as one."""
        word = word.lower()
        for found in DOUBLED.finditer(word):
            s, e = found.span()
            if self.odd[_SYMBOL[word[s - 1]] if s else 0, _SYMBOL[word[s]], _SYMBOL[word[e]] if e < len(word) else 0]:
                return True
        return False

    def _uncommon(self, words: list[str]) -> np.ndarray:
        return np.isinf(self.common.log(np.concatenate([np.zeros(0, np.uint64), *_word_hashes(words)])))

    def _store(self, words: list[bytes], anew: bool) -> None:
        """Stores what each word means, 0 for itself."""
        meant = np.zeros(len(words), np.uint64)
        if self.model is not None:
            suspects = [i for i, w in enumerate(words) if SUSPECT.match(w)]
            doubled = [i for i in set(range(len(words))).difference(suspects) if self._stretched(words[i])]
            suspects += [i for i, uncommon in zip(doubled, self._uncommon([words[i].decode("utf-8", "replace") for i in doubled])) if uncommon]
            for i, h in zip(suspects, _word_hashes([restored(words[i].decode("utf-8", "replace"), self.model) for i in suspects])):
                meant[i] = h[0] if len(h) else 0
        self.meant = meant if anew else np.concatenate([self.meant, meant])

    def _join(self, chunk: Chunk, words: Words, meant: np.ndarray) -> None:
        """Gives single letters in a row the words that they spell."""
        single = words.ends - words.starts == 1
        joined = single[:-1] & single[1:]
        joined[words.firsts[(words.firsts > 0) & (words.firsts < len(single))] - 1] = False
        change = np.diff(np.concatenate(([False], joined, [False])).astype(np.int8))
        runs: dict[str, list[tuple[int, int]]] = {}
        for s, e in zip(np.flatnonzero(change == 1).tolist(), (np.flatnonzero(change == -1) + 1).tolist()):
            letters = chunk.data[words.starts[s:e]]
            if e - s >= SPACED_MARKS or ((letters | 32) >= 97).any():
                runs.setdefault(letters.tobytes().decode("ascii"), []).append((s, e))
        for places, found in zip(runs.values(), _word_hashes([self._spelt(run) for run in runs])):
            for s, e in places if len(found) else ():
                meant[s:e] = np.resize(found, e - s)

    def _spelt(self, run: str) -> str:
        """The words that spaced letters spell, with blanks between them."""
        found = broken(restored(run, self.model, shorten=np.inf), self.model, self.common)
        return " ".join(restored(w, self.model) if odd else w for w, odd in zip(found, self._uncommon(found)))

    def _glue(self, chunk: Chunk, words: Words, meant: np.ndarray) -> None:
        """Reads neighbours as one word where that is a common one and they are
        not both common by themselves."""
        common = ~np.isinf(self.common.log(meant))
        near = (words.starts[1:] - words.ends[:-1] == 1) & (words.ends[1:] - words.starts[:-1] <= LONGEST_WORD + 1) & ~(common[:-1] & common[1:])
        near[words.firsts[(words.firsts > 0) & (words.firsts < len(meant))] - 1] = False
        disguised = meant != words.hashes
        for odd in (False, True):
            at = np.flatnonzero(near & ((disguised[:-1] | disguised[1:]) == odd))
            starts, ends = (np.stack([x[at], x[at + 1]], axis=1).ravel() for x in (words.starts, words.ends))
            # Each pair becomes a text of one word.
            pairs = Chunk(0, gathered(chunk.data, starts, ends - starts), np.append(0, np.cumsum(ends - starts)[1::2]))
            joined = split_words(pairs, DISGUISED)
            found = self._meant(pairs, joined) if odd else joined.hashes
            good = ~np.isinf(self.common.log(found))
            meant[at[good]] = meant[at[good] + 1] = found[good]

    def _meant(self, chunk: Chunk, words: Words) -> np.ndarray:
        rows = self.cache.rows_of(chunk, words, self._store)
        return np.where(self.meant[rows] == 0, words.hashes, self.meant[rows])

    def words(self, chunk: Chunk) -> tuple[np.ndarray, Words]:
        """The hash of each word as it is meant, and the words as they stand."""
        words = split_words(chunk, DISGUISED)
        if self.model is None:
            return words.hashes, words
        meant = self._meant(chunk, words)
        self._join(chunk, words, meant)
        if len(meant) > 1:
            self._glue(chunk, words, meant)
        return meant, words


def _distinct(reader: Reader, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct meant words: text and hash; and its word count."""
    meant, words = reader.words(chunk)
    count = np.diff(words.firsts)
    text = np.repeat(np.arange(len(count)), count)
    _, first = np.unique(mixed(meant + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return text[first], meant[first], count


def _least_shingles(texts: pa.Array) -> pa.Array:
    """The least hash of each text's runs of five words, which near copies
    mostly share and other texts don't; null for texts without words."""
    out = []
    for chunk in chunks(texts):
        words = split_words(chunk, SPACED)
        for lo, hi in zip(words.firsts[:-1], words.firsts[1:]):
            out.append(int(shingles(words.hashes[lo:hi], 5).min().view(np.int64)) if hi > lo else None)
    return pa.array(out, pa.int64())


def _word_counts(batches, model: np.ndarray | None, common: Common):
    """How many toxic and other texts hold each word; under 0, the number of
    words in either."""
    reader = Reader(model, common)
    for batch in batches:
        hashes, toxic, clean = [], [], []
        labels, votes, total = batch.column("toxic").to_numpy() == 1, batch.column("vote").to_numpy(), np.zeros(2)
        for chunk in chunks(batch.column("text")):
            text, meant, count = _distinct(reader, chunk)
            own, vote = (x[chunk.first:chunk.first + len(count)] for x in (labels, votes))
            hashes.append(meant)
            toxic.append((own * vote)[text])
            clean.append((~own * vote)[text])
            total += [(count * vote)[own].sum(), (count * vote)[~own].sum()]
        words, which = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        toxic, clean = (np.bincount(which, np.concatenate([*x, np.zeros(0)]), len(words)) for x in (toxic, clean))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words.view(np.int64), 0)), pa.array(np.append(toxic, total[0])), pa.array(np.append(clean, total[1]))],
            names=["word", "toxic", "clean"])


class Markers(NamedTuple):
    """The character model; the common words; marker words,
    sorted by hash, with their weights; the share of markers among the words of
    toxic texts; the prior."""

    model: np.ndarray
    common: Common
    words: np.ndarray
    weights: np.ndarray
    expected: float
    prior: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS, times: float = 8.0) -> Markers:
    """Learns from texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or
    1; of more than ``most`` labels, a repeatable sample of that size.

    Markers occur in at least 1 in 200 toxic texts, which bounds their number
    by 200 times the mean number of distinct words, and ``times`` as often
    there as in other texts, with a likelihood ratio beyond what chance gives
    among millions of words.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    known = sample_of(known, most, "doc_id")
    model = character_model(docs)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # The words of a text that was copied often are no markers: its copies share
    # one vote.
    kin = annotated(texts.join(F.broadcast(known), "doc_id"), _least_shingles, "long", keep=("doc_id", "toxic"))
    kin = stored(kin.select("row.*", "found"), "toxicity-labels")
    votes = kin.where("found is not null").groupBy("found").agg((1 / F.count("*")).alias("vote"))
    known = kin.join(votes, "found", "left").groupBy("doc_id", "toxic").agg(F.coalesce(F.min("vote"), F.lit(1.0)).alias("vote"))
    known = stored(known, "toxicity-votes")
    n = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.sum("vote").alias("n")).collect()}
    labelled = texts.join(F.broadcast(known), "doc_id").select("text", "toxic", "vote")

    def counted(model: np.ndarray | None, common: Common) -> DataFrame:
        return (labelled.mapInArrow(partial(_word_counts, model=model, common=common), "word long, toxic double, clean double")
                .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    often = {c: F.col(c) >= max(3, n.get(k, 0) / 200) for k, c in enumerate(("clean", "toxic"))}
    # Common words are spelt as they are meant, whatever their doubled letters.
    plain = counted(None, NONE_COMMON).where((often["clean"] | often["toxic"]) & (F.col("word") != 0)).toArrow()
    held = plain["toxic"].to_numpy() + plain["clean"].to_numpy()
    order = np.argsort(plain["word"].to_numpy().view(np.uint64))
    common = Common(plain["word"].to_numpy().view(np.uint64)[order], np.log(held / max(1, held.sum()))[order])
    counts = counted(model, common).where(often["toxic"]).toArrow()
    word, toxic, clean = (counts[c].to_numpy() for c in ("word", "toxic", "clean"))
    total = {c: counts[c].to_numpy()[word == 0].sum() + 1 for c in ("toxic", "clean")}
    rates = toxic / total["toxic"], (clean + 0.5) / total["clean"]
    share = total["toxic"] / (total["toxic"] + total["clean"])
    ratio = toxic * np.log(rates[0] * total["toxic"] / (toxic + clean) / share) + clean * np.log(np.maximum(clean, 1e-9) / (toxic + clean) / (1 - share))
    chosen = (rates[0] >= times * rates[1]) & (ratio >= SURE) & (word != 0)
    words = word[chosen].view(np.uint64)
    order = np.argsort(words)
    weights = np.log(rates[0] / rates[1])[chosen]
    expected = (rates[0] - rates[1])[chosen].sum()
    return Markers(model, common, words[order], weights[order], float(expected), float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1))))


def _scores(texts: pa.Array, markers: Markers, readers: list[Reader]) -> pa.Array:
    if not readers:
        readers.append(Reader(markers.model, markers.common))
    out, held = [np.zeros(0)], [np.zeros(0, np.int64)]
    for chunk in chunks(texts):
        text, meant, count = _distinct(readers[0], chunk)
        weights = np.zeros(len(meant))
        if len(markers.words):
            at = np.minimum(np.searchsorted(markers.words, meant), len(markers.words) - 1)
            weights = np.where(markers.words[at] == meant, markers.weights[at], 0)
        found = np.bincount(text, weights, len(count))
        # A toxic text of this length holds so many markers; long ones hold
        # fewer, so at most half of the evidence is taken off.
        logs = markers.prior + found - np.minimum(markers.expected * count, found / 2)
        out.append(1 / (1 + np.exp(-np.clip(logs, -500, 500))))
        held.append(np.bincount(text, weights > 0, len(count)).astype(np.int64))
    return struct_array(score=np.concatenate(out), markers=np.concatenate(held))


def toxicity_scores(docs: DataFrame, markers: Markers, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row as the struct ``row``, its score from 0
    to 1 (toxic) and the number of different markers in it.  Null and empty
    texts hold none."""
    found = annotated(docs, partial(_scores, markers=markers, readers=[]), "struct<score:double,markers:long>", keep)
    return found.select("row", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a third of the doc_ids, by checksum,
    is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out)), keep=("doc_id",))
    return scored.select("row.doc_id", "score", "markers").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "markers")
