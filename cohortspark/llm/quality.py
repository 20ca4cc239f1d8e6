"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a dozen statistics, transformed to be roughly
normal.  Good and bad texts get a normal distribution each, whose covariance
is shrunk towards the pooled one; a text's score compares the two densities,
worked out from Mahalanobis distances with cached Cholesky factors.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.rows import annotated, list_array, sample_of
from cohortspark.llm.text import SPACED, chunks, mixed, split_words

# Labelled texts used for the fit, at most.
FIT_ROWS = 50_000
# Share of the pooled covariance in that of a class, and of the identity.
POOLED, RIDGE = 0.1, 1e-3


def _byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


LOWER, UPPER = _byte_class(bytes(range(97, 123))), _byte_class(bytes(range(65, 91)))
DIGIT, SYMBOL = _byte_class(b"0123456789"), _byte_class(b"!#$%&*+/<=>@\\^_`{|}~")
STOP = _byte_class(b".,;:?")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text."""
    out = [np.zeros((0, 11))]
    for chunk in chunks(texts):
        words = split_words(chunk, SPACED)
        count = np.diff(words.firsts)
        some = np.maximum(count, 1)

        def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values)))[at])

        size = np.maximum(np.diff(chunk.offsets), 1)
        share = [per_text(c[chunk.data], chunk.offsets) / size for c in (LOWER, UPPER, DIGIT, SYMBOL, STOP)]
        width = (words.ends - words.starts).astype(float)
        mean = per_text(width, words.firsts) / some
        spread = np.sqrt(np.maximum(per_text(width**2, words.firsts) / some - mean**2, 0))
        text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
        _, first = np.unique(mixed(words.hashes + text * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        distinct = np.bincount(text[first].astype(np.int64), minlength=len(count)) / some
        again = np.zeros(len(width))
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        marked = SYMBOL[chunk.data[words.ends - 1]] if len(width) else width
        out.append(np.column_stack([
            np.log1p(count), np.arcsin(np.sqrt(share[1])), np.arcsin(np.sqrt(share[2])), np.arcsin(np.sqrt(share[3])),
            np.arcsin(np.sqrt(share[4])), np.log1p(mean), np.log1p(spread), distinct * np.log1p(count) ** 0.5,
            np.arcsin(np.sqrt(per_text(again, words.firsts) / some)), np.arcsin(np.sqrt(per_text(marked, words.firsts) / some)),
            share[0]]))
    return np.concatenate(out)


class Discriminant(NamedTuple):
    """Scale of the statistics, and per class (bad, good) the mean, the inverse
    Cholesky factor and the constant of the log-density."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.centre) / self.scale
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(x: np.ndarray, good: np.ndarray) -> Discriminant:
    """Fits the two classes.  With labels of one class only, every text
    belongs to it as likely as one more label would say; without any, to either."""
    if not len(x):
        n = x.shape[1]
        return Discriminant(np.zeros(n), np.ones(n), np.zeros((2, n)), np.zeros((2, n, n)), np.zeros(2))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / scale
    pooled = np.cov(x.T, bias=True) + np.eye(x.shape[1]) * 1e-9
    means, factors, constants = [], [], []
    for label in (False, True):
        own = x[good == label]
        mean = own.mean(axis=0) if len(own) else np.zeros(x.shape[1])
        spread = np.cov(own.T, bias=True) if len(own) > 1 else pooled
        spread = (1 - POOLED) * spread + POOLED * pooled + RIDGE * np.eye(x.shape[1])
        factor = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log((len(own) + 1) / (len(x) + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(centre, scale, np.array(means), np.array(factors), np.array(constants))


def _statistics(texts: pa.Array) -> pa.Array:
    return list_array(list(statistics(texts)), pa.float64())


def _scores(texts: pa.Array, model: Discriminant) -> pa.Array:
    return pa.array(model.scores(statistics(texts)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Discriminant:
    """Learns from texts of ``docs`` that ``labels`` (doc_id, quality) marks 0
    or 1; of more than ``most`` labels, a repeatable sample of that size."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    known = sample_of(known, most, "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = annotated(texts, _statistics, "array<double>", keep=("quality",)).select("row.quality", "found").toArrow()
    measured = np.array(found["found"].to_pylist()).reshape(len(found), -1) if len(found) else statistics(pa.array([""]))[:0]
    return fit_discriminant(measured, found["quality"].to_numpy() == 1)


def quality_scores(docs: DataFrame, model: Discriminant, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row as the struct ``row``, and its score
    from 0 (bad) to 1 (good).  Null texts count as empty."""
    return annotated(docs, partial(_scores, model=model), "double", keep).withColumnRenamed("found", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; every fifth doc_id by its checksum is
    held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_scores(docs, fit_quality(docs, labels.where(~held_out)), keep=("doc_id",))
    return scored.select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
