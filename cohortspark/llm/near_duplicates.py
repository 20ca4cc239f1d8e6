"""Near-duplicate documents: one-permutation MinHash with optimal
densification, banded buckets and star-shaped candidate edges.

A document's word shingles are hashed once; the hash range is cut into equal
bins and the smallest hash of each bin is the signature.  A bin without a
hash copies that of a filled bin, chosen by a random order of its own
(Shrivastava, "Optimal densification for fast and accurate minwise hashing",
2017).  Documents that agree in all bins of a band share a bucket.

Copies (equal shingle sets) are first folded into one representative.  Each
bucket has one hub, the member that shares most buckets with others, and a
document is compared with the few hubs it shares most buckets with, so a group
of n near copies costs a few times n comparisons.  What a star can miss is then found exactly: documents of buckets
that still hold several groups are joined on their rarest shingles, since sets
similar enough must share one of these.  Every link is confirmed on the full
shingle sets.

With 48 bands of 7 bins, a pair of similarity 0.8 shares no bucket with a
chance of 1 in 80,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.storage import stored
from cohortspark.llm.text import SPACED, chunks, mixed, shingles, split_words

BANDS, ROWS = 48, 7
BINS = BANDS * ROWS
# Hubs that a document is compared with at first.
HUBS = 4
# Documents that share a rare shingle are compared in blocks of about this size.
BLOCK = 1000
# Ids that are sent to all machines; texts are shuffled to more.
BROADCAST_IDS = 4_000_000


@cache
def _bin_edges() -> np.ndarray:
    return np.array([(k << 64) // BINS for k in range(1, BINS)], np.uint64)


@cache
def _donor_order() -> np.ndarray:
    """For each bin, a random rank of every other bin as its donor."""
    rng = np.random.default_rng(7)
    return np.argsort(rng.random((BINS, BINS)), axis=1).astype(np.uint16)


@cache
def _band_factors() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 62, (BANDS, ROWS), np.uint64) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins densified; ``hashes`` are
    sorted, distinct and not empty."""
    cuts = np.concatenate(([0], np.searchsorted(hashes, _bin_edges()), [len(hashes)]))
    filled = cuts[1:] > cuts[:-1]
    values = hashes[np.minimum(cuts[:-1], len(hashes) - 1)]
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    if len(empty):
        values[empty] = values[full[_donor_order()[np.ix_(empty, full)].argmin(axis=1)]]
    return values


def bucket_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    bands = mixed(signature(hashes)).reshape(BANDS, ROWS) * _band_factors()
    return mixed(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text."""
    for chunk in chunks(batch.column("text")):
        found = split_words(chunk, SPACED)
        for i in range(len(chunk.offsets) - 1):
            yield chunk.first + i, np.unique(shingles(found.hashes[found.firsts[i]:found.firsts[i + 1]], words))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)))


def _signatures(batches, words: int):
    none = np.zeros(0, np.int64)
    for batch in batches:
        sizes, sums, xors, keys = [], [], [], []
        for _, hashes in _shingle_sets(batch, words):
            spread = mixed(hashes)
            sizes.append(len(hashes))
            sums.append(spread.sum(dtype=np.uint64))
            xors.append(np.bitwise_xor.reduce(hashes) if len(hashes) else np.uint64(0))
            keys.append(bucket_keys(hashes) if len(hashes) else none)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
             pa.array(np.array(xors, np.uint64).view(np.int64)), _lists(keys)],
            names=["doc_id", "n_shingles", "sum", "xor", "keys"])


def _sets(batches, words: int):
    for batch in batches:
        rows = [hashes.view(np.int64) for _, hashes in _shingle_sets(batch, words)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(rows)], names=["doc_id", "shingles"])


def _full_sets(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents ``ids``."""
    ids = stored(ids.distinct(), "candidate-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return stored(texts.join(ids, "doc_id", "left_semi").mapInArrow(
        partial(_sets, words=words), "doc_id long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set")), "b"))
    shared = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - shared
    return stored(both.where(100 * shared >= percent * union).select("a", "b"), "links")


def _split_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows (key, doc_id, component, ...) whose key joins several
    components, with the largest component id as ``top`` and the number of rows
    of that key as ``held``."""
    split = rows.groupBy(key).agg(F.min("component").alias("least"), F.max("component").alias("top"), F.count("*").alias("held")).where("least != top")
    return rows.join(split.select(key, "top", "held"), key)


def _in_blocks(keys: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in its block ``own`` of its shingle, once for every block
    ``other`` that it is compared with."""
    blocks = F.ceil(F.col("held") / BLOCK)
    return (keys.withColumn(own, F.pmod(F.xxhash64("doc_id"), blocks))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents (doc_id, component, shingles) of different components
    that may be similar enough.

    With each set ordered by how many of the documents hold a shingle, two
    similar sets share one of the first few: else too much would differ.  From
    the first that they share, either must still have as many shingles that
    others hold too (``after``) as the two must have in common.
    """
    size = F.size("shingles")
    rows = sets.select("doc_id", "component", size.alias("size"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (rows.join(held, "shingle").groupBy("doc_id", "component", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    # Shingles of one document alone come first and match nothing.
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("common"))
    keys = ranked.where(first > 0).select("doc_id", "component", "size", F.size("common").alias("n"), F.posexplode(F.slice("common", 1, first.cast("int"))).alias("place", "s"))
    keys = stored(_split_groups(keys.select("doc_id", "component", "size", (F.col("n") - F.col("place")).alias("after"), "s.shingle"), "shingle"), "rare-shingles")
    left, right = _in_blocks(keys.where("component != top"), "one", "two").alias("l"), _in_blocks(keys, "two", "one").alias("r")
    close = f"{100 + percent} * least(l.after, r.after) >= {percent} * (l.size + r.size)"
    return (left.join(right, F.expr(f"l.shingle = r.shingle and l.one = r.one and l.two = r.two and l.component != r.component and {close}"))
            .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest id that links (a, b) reach from each
    linked id.  Alternates large-star and small-star steps until the edges
    form stars (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014); every step is one shuffle of the links."""
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lows = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = (both.join(lows, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct())
        lows = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(lows, "node")
        edges = stored(small.select("node", F.col("root").alias("low"))
                       .union(small.where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low")))
                       .distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("node").alias("doc_id"), F.col("low").alias("component"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the similarity (shared shingles over all
    shingles of both) of their sets of ``words``-word shingles is at least
    ``percent`` / 100.  ``component_id`` is the smallest doc_id that links
    reach, and ``kept`` marks the document with that id.  A text with fewer
    words than a shingle is one shingle; null, empty and blank texts have
    none and are linked with nothing.  Rows without doc_id are left out.  Each
    repeated row is returned; texts under one doc_id are one document, linked
    with all that any of them is similar to.
    Only the columns ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = stored(texts.mapInArrow(partial(_signatures, words=words),
                                     "doc_id long, n_shingles long, sum long, xor long, keys array<long>"), "signatures")
    same = ["n_shingles", "sum", "xor"]
    copies = stored(signed.where("n_shingles > 0").groupBy(*same)
                    .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    firsts = stored(signed.select("doc_id", *same).join(copies, same)
                    .where("doc_id != first_id").distinct(), "later-copies")
    # A copy is represented by the first, unless its doc_id has other texts too.
    text = F.struct(*same)
    several = signed.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high")
    bridges = stored(firsts.join(several, "doc_id", "left_semi").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")), "bridges")

    members = (signed.join(firsts, ["doc_id", *same], "left_anti")
               .select("doc_id", F.explode("keys").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    members = members.join(members.groupBy("doc_id").agg(F.sum("size").alias("weight")), "doc_id")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    near = (members.join(hubs, "bucket").where("doc_id != hub.doc_id")
            .groupBy("doc_id", F.col("hub.doc_id").alias("hub")).agg(F.count("*").alias("n"))
            .groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "hub")), asc=False), 1, HUBS).alias("hubs")))
    stars = stored(near.select("doc_id", F.explode("hubs.hub").alias("hub"))
                   .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct(), "candidates")
    links = _confirmed(stars, _full_sets(stars.select(F.explode(F.array("a", "b")).alias("doc_id")), texts, words), percent)
    links = links.union(bridges)
    groups = components(links)
    labelled = (members.select("bucket", "doc_id").join(groups, "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    contested = stored(_split_groups(labelled, "bucket").select("doc_id", "component").distinct(), "contested")
    sets = _full_sets(contested.select("doc_id"), texts, words)
    rest = stored(_rare_pairs(sets.join(contested, "doc_id"), percent).join(stars, ["a", "b"], "left_anti"), "other-candidates")
    groups = components(links.union(_confirmed(rest, sets, percent)))

    first = F.coalesce("first_id", "doc_id")
    found = (signed.select("doc_id", *same).join(firsts, ["doc_id", *same], "left").withColumn("first_id", first)
             .join(groups.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left")
             .withColumn("component_id", F.coalesce("component", "first_id")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates.  Rows get a key of
    their own, so repeated rows and rows without doc_id are copies like others."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), words, percent)
    return rows.join(groups.where("not kept").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
