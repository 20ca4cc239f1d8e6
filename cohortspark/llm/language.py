"""Language identification by unigram piece models, summed over all
segmentations.

The pieces are those of a fixed public vocabulary, in lower case, and all
single bytes.  A language gives each piece a probability.  The probability of
a word is the sum over all ways to cut it into pieces, which a forward pass
works out; expectation-maximisation over the words of labelled texts fits the
pieces' probabilities in the same way.
"""

from __future__ import annotations

import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.rows import annotated, struct_array
from cohortspark.llm.storage import stored
from cohortspark.llm.text import chunks, delimiter_table, split_words
from cohortspark.llm.word_cache import WordCache
from cohortspark.operators.joins import small_side

# Texts of each language that the fit learns from.
FIT_ROWS = 2_500
VOCABULARY = "piece_bpe_32k.model"
# Bytes in which the fit counts long words; scores take words whole.
PART = 96
# Bytes after which a word's sums are scaled anew, so that they don't vanish.
SCALED = 32
# Scales probabilities by this much a byte.
LIFT = 24.0
# Words of letters; A to Z in lower case.
LETTERS = delimiter_table(bytes(c for c in range(128) if not chr(c).isalpha()))
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(pieces: list[bytes]) -> np.ndarray:
    out = []
    for piece in pieces:
        code = 0
        for byte in piece:
            code = (code * int(_RADIX) + byte + 1) % (1 << 64)
        out.append(code)
    return np.array(out, np.uint64)


def vocabulary_codes(path: str | None = None) -> tuple[np.ndarray, int]:
    """Sorted codes of the pieces, and the bytes of the longest one.  A blank
    marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    return np.unique(_codes([*(p for p in pieces if len(p) > 1), *(bytes([b]) for b in range(256))])), max(map(len, pieces))


class PieceModel(NamedTuple):
    """Languages, sorted codes of the pieces, the bytes of the longest, and each
    piece's probability by language, with a last row of zeros for what is no
    piece."""

    languages: list[str]
    codes: np.ndarray
    longest: int
    chances: np.ndarray
    priors: np.ndarray


def _lattices(words: list[bytes], codes: np.ndarray, longest: int):
    """For the words of each length: their places in the list, their bytes, and
    the piece (or len(codes)) that starts at each byte with each number of bytes.
    Words come with the blank that marks their start."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes).tolist():
        chosen = np.flatnonzero(sizes == size)
        letters = np.frombuffer(b"".join([words[i] for i in chosen]), np.uint8).reshape(len(chosen), size).T
        letters = np.where((letters >= 65) & (letters < 91), letters + 32, letters).astype(np.uint64) + np.uint64(1)
        pieces, code = [], np.zeros_like(letters)
        for n in range(1, min(longest, size) + 1):
            code = code[:size + 1 - n] * _RADIX + letters[n - 1:]
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            pieces.append(np.where(codes[at] == code, at, len(codes)))
        yield chosen, size, pieces


def _forward(size: int, pieces: list[np.ndarray], chances: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations up to each byte: (words,
    languages) for each."""
    sums = [np.ones((pieces[0].shape[1], chances.shape[1]))]
    for end in range(1, size + 1):
        sums.append(sum(sums[end - n] * chances[pieces[n - 1][end - n]] * LIFT ** n for n in range(1, min(end, len(pieces)) + 1)))
    return sums


def _forward_log(size: int, pieces: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations, for words of
    any length: only the sums that longer pieces still need are kept."""
    sums, logs = [np.ones((pieces[0].shape[1], chances.shape[1]))], 0.0
    for end in range(1, size + 1):
        sums.append(sum(sums[-n] * chances[pieces[n - 1][end - n]] * LIFT ** n for n in range(1, len(sums) + 1)))
        sums = sums[-len(pieces):]
        if end % SCALED == 0:
            scale = sums[-1]
            sums, logs = [s / scale for s in sums], logs + np.log(scale)
    return logs + np.log(sums[-1])


def word_scores(words: list[bytes], model: PieceModel) -> np.ndarray:
    """Log-probability of each word by language, up to a constant for each."""
    out = np.zeros((len(words), model.chances.shape[1]))
    for chosen, size, pieces in _lattices([b" " + w for w in words], model.codes, model.longest):
        out[chosen] = _forward_log(size, pieces, model.chances)
    return out


def _count_words(batches):
    """Counts of the words of each language in a task's texts, with the blank
    that marks their start; long ones count in parts."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        counts: dict[tuple[str, bytes], int] = {}
        for chunk in chunks(batch.column("text")):
            words, raw = split_words(chunk, LETTERS), chunk.data.tobytes().lower()
            for i in range(len(chunk.offsets) - 1):
                own = slice(words.firsts[i], words.firsts[i + 1])
                for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist()):
                    for part in range(s, e, PART):
                        key = langs[chunk.first + i], b" " * (part == s) + raw[part:min(e, part + PART)]
                        counts[key] = counts.get(key, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.binary()), pa.array(list(counts.values()), pa.int64())],
            names=["lang", "word", "n"])


def _expected_uses(words: list[bytes], n: np.ndarray, codes: np.ndarray, longest: int, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in all segmentations of words that occur
    ``n`` times each."""
    used, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
    for chosen, size, pieces in _lattices(words, codes, longest):
        before = _forward(size, pieces, chances)
        after = [None] * size + [(n[chosen] / before[-1][:, 0])[:, None]]
        for start in reversed(range(size)):
            after[start] = 0
            for m in range(1, min(size - start, len(pieces)) + 1):
                piece = pieces[m - 1][start]
                reach = chances[piece] * LIFT**m * after[start + m]
                after[start] = after[start] + reach
                some = np.flatnonzero(piece < len(codes))
                used.append(piece[some])
                weights.append((before[start] * reach)[some, 0])
    return np.bincount(np.concatenate(used), np.concatenate(weights), len(codes))


def _expected(batches, model: PieceModel):
    """Expected uses of each piece by language over a task's words."""
    number = {lang: k for k, lang in enumerate(model.languages)}
    total = np.zeros((len(model.codes), len(number)))

    def add(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held)
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        lang = np.array([number[x] for x in table["lang"].to_pylist()], np.int64)
        for k in np.unique(lang):
            own = np.flatnonzero(lang == k)
            total[:, k] += _expected_uses([words[i] for i in own], n[own], model.codes, model.longest, model.chances[:, k:k + 1])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 100_000:
            add(held)
            held = []
    if held:
        add(held)
    piece, lang = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], names=["piece", "lang", "n"])


def fit_languages(docs: DataFrame, vocabulary: str | None = None, most: int = FIT_ROWS, rounds: int = 3) -> PieceModel:
    """Learns the languages of ``docs`` (text, lang) from rows with both; of a
    language with more than ``most`` rows, a repeatable sample of that size.
    Without such rows there is no language to predict."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg((F.lit(most * (1 << 30)) / F.count("*")).alias("share"))
    known = known.join(small_side(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share"))
    words = stored(known.select("text", F.col("lang").cast("string").alias("lang"))
                   .mapInArrow(_count_words, "lang string, word binary, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    sizes = sorted((r.lang, r.n) for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect())
    words = words.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    codes, longest = vocabulary_codes(vocabulary)
    chances = np.full((len(codes) + 1, len(sizes)), 1 / len(codes))
    chances[-1] = 0
    model = PieceModel([lang for lang, _ in sizes], codes, longest, chances, np.log([n / sum(n for _, n in sizes) for _, n in sizes]))
    for _ in range(rounds if sizes else 0):
        counts = np.full_like(chances, 0.01)
        found = (words.mapInArrow(partial(_expected, model=model), "piece long, lang long, n double")
                 .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow())
        counts[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        counts[-1] = 0
        model = model._replace(chances=counts / counts.sum(axis=0))
    return model


class _Scorer:
    def __init__(self, model: PieceModel):
        self.model, self.cache, self.logs = model, WordCache(), np.zeros((0, len(model.languages)), np.float32)

    def _store(self, words: list[bytes], anew: bool) -> None:
        logs = word_scores(words, self.model).astype(np.float32)
        self.logs = logs if anew else np.concatenate([self.logs, logs])

    def scores(self, chunk) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability of each language, and its number of words."""
        words = split_words(chunk, LETTERS)
        rows = self.cache.rows_of(chunk, words, self._store)
        sums = np.concatenate([np.zeros((1, self.logs.shape[1])), np.cumsum(self.logs[rows], axis=0, dtype=np.float64)])[words.firsts]
        total = np.diff(sums, axis=0) + self.model.priors
        chances = np.exp(total - total.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True), np.diff(words.firsts)


def _languages(texts: pa.Array, model: PieceModel, scorers: list[_Scorer]) -> pa.Array:
    if not model.languages:
        return struct_array(lang_pred=pa.array(["und"] * len(texts), pa.string()), score=pa.array([0.0] * len(texts), pa.float64()))
    if not scorers:
        scorers.append(_Scorer(model))
    names, scores = [], []
    for chunk in chunks(texts):
        chances, words = scorers[0].scores(chunk)
        best = chances.argmax(axis=1)
        plain = np.diff(np.concatenate(([0], np.cumsum((chunk.data | 32) - 97 < 26)))[chunk.offsets]) > 0
        for i, k in enumerate(best.tolist()):
            known = words[i] and (plain[i] or any(map(str.isalpha, chunk.text(i).decode("utf-8", "replace"))))
            names.append(model.languages[k] if known else "und")
            scores.append(float(chances[i, k]) if known else 0.0)
    return struct_array(lang_pred=pa.array(names, pa.string()), score=pa.array(scores, pa.float64()))


def predicted_languages(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row as the struct ``row``, lang_pred and its
    probability ``score``; ``und`` and 0 for null texts and those without a
    letter."""
    found = annotated(docs, partial(_languages, model=model, scorers=[]), "struct<lang_pred:string,score:double>", keep)
    return found.select("row", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; a quarter of the doc_ids, by checksum, is
    held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predicted_languages(docs, fit_languages(docs.where(~held_out)), keep=("doc_id",))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
