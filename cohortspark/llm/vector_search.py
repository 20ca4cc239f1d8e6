"""Exact top-k search by inner product with MaxScore.

The vectors of a task are cut into shards whose postings hold, for each
dimension, the component of every vector.  A query's term scores are shifted so
that none is negative; each has an upper bound over the shard.  Terms whose
bounds together cannot lift a vector over the score to beat are non-essential:
the postings of the others are traversed, and only vectors that stay competitive
are probed for the rest.  The shards' best are merged.

The queries go to all tasks in blocks of bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.vector_blocks import Block, block_of, products, search_in_blocks, whole_vectors, widened

MATCHES = "query_id long, rank int, vec_id long, score long"


def best_of_shard(query: np.ndarray, own: int, postings: np.ndarray, ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors that may be among the ``k`` with the highest inner
    products with ``query``, the vector ``own`` left out."""
    least = np.minimum(query * lows, query * highs)
    bounds = np.abs(query) * (highs - lows)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # bound of all terms from the nth on
    base = least.sum()

    # A first score to beat: the best k among those that lead in the strongest term.
    lead = postings[order[0]] * np.sign(query[order[0]])
    seeds = np.argpartition(-lead, min(64, len(ids) - 1))[:64]
    scores = query @ postings[:, seeds]
    scores = np.sort(scores[ids[seeds] != own])
    # Bounds of large components are rounded: some more vectors stay.
    beat = scores[-k] - 1e-12 * np.abs(query) @ np.maximum(np.abs(lows), np.abs(highs)) if len(scores) >= k else -np.inf

    essential = max(1, int(np.searchsorted(-rest, base - beat, "left"))) if np.isfinite(beat) else len(order)
    essential = min(essential, len(order))
    first = order[:essential]
    found = query[first] @ postings[first]
    live = np.flatnonzero((found + least[order[essential:]].sum() + rest[essential] >= beat) & (ids != own))
    found = found[live]
    for n in range(essential, len(order), 8):  # probe the others while competitive
        terms = order[n:n + 8]
        found = found + query[terms] @ postings[np.ix_(terms, live)]
        left = order[n + 8:]
        stay = found + least[left].sum() + bounds[left].sum() >= beat
        live, found = live[stay], found[stay]
    return live


def _search(batches, sent, k: int):
    """The task's best vectors for each query of the block, by its number."""
    queries = sent.value
    none = np.zeros(0, np.int64)
    kept = [(none, none)] * len(queries.ids)
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = block_of(batch)
        values = widened(shard.values, queries.values.shape[1])
        postings = np.ascontiguousarray(values.T, dtype=float)
        lows, highs = postings.min(axis=1), postings.max(axis=1)
        for n, query in enumerate(widened(queries.values, values.shape[1])):
            live = best_of_shard(query.astype(float), queries.ids[n], postings, shard.ids, lows, highs, k)
            ids, scores = np.append(kept[n][0], shard.ids[live]), np.append(kept[n][1], products(values[live], query))
            best = np.lexsort((ids, -scores))[:k]
            kept[n] = ids[best], scores[best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(kept)), [len(ids) for ids, _ in kept])), pa.array(np.repeat(queries.ids, [len(ids) for ids, _ in kept])),
         pa.array(np.concatenate([none, *(ids for ids, _ in kept)])), pa.array(np.concatenate([none, *(scores for _, scores in kept)]))],
        names=["query", "query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors (all, if fewer) with the highest inner
    products: query_id, rank from 1, vec_id, score.  Ties go to the smaller
    vec_id.  No vector is its own match, nor is another with the same vec_id; a
    query given twice is answered twice.

    Both tables have vec_id and vector, a list of whole numbers, none null.
    Missing components of shorter vectors count as 0.
    """
    vectors, queries = (table.select("vec_id", "vector") for table in (vectors, queries))

    def search(block: Block) -> DataFrame:
        sent = vectors.sparkSession.sparkContext.broadcast(block)
        found = vectors.mapInArrow(partial(_search, sent=sent, k=k), "query long, query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    return search_in_blocks(queries, search, MATCHES)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
