"""Packing of tokenised documents into training sequences of equal length by
Karmarkar-Karp differencing.

Each task packs its documents in groups of about a million tokens.  Documents
longer than a sequence first give up whole sequences.  The rest is dealt into
as many windows as it fills: partial partitions are merged, largest imbalance
first, the fullest windows of one onto the emptiest of the other, which leaves
windows of nearly equal size.  What exceeds a window's capacity is cut off and
fills windows with room; when all are full, further windows are added, of
power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tokens import encoder, gathered, id_bytes, vocabulary_path

CAPACITY = 4096
GROUP_TOKENS = 1 << 20


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals the items out to ``windows`` windows of nearly equal total size;
    returns the items of each."""
    joined: list[tuple[int, int]] = []  # items beyond the given ones stand for two others
    heap = []
    for item, size in enumerate(sizes):
        loads, held = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[0], held[0] = size, item
        heap.append((-size, item, loads, held))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, loads, held = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        loads, others = loads + other[::-1], others[::-1]
        both = np.flatnonzero((held >= 0) & (others >= 0))
        held = np.where(held >= 0, held, others)
        for k in both.tolist():
            joined.append((int(held[k]), int(others[k])))
            held[k] = len(sizes) + len(joined) - 1
        order = np.argsort(-loads, kind="stable")
        loads, held = loads[order], held[order]
        turn += 1
        heapq.heappush(heap, (int(loads[-1] - loads[0]), turn, loads, held))
    out = []
    for root in heap[0][3].tolist() if heap else []:
        items, todo = [], [root] if root >= 0 else []
        while todo:
            node = todo.pop()
            if node < len(sizes):
                items.append(node)
            else:
                todo += joined[node - len(sizes)]
        out.append(items)
    return out


def arranged(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """(document, start, length, sequence) of every piece, in order of
    sequence and place in it.  Every sequence is full or has a power of two
    of tokens."""
    pieces, sequence = [], 0
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            pieces.append((doc, start, capacity, sequence))
            start, sequence = start + capacity, sequence + 1
        if length > start:
            rest.append((doc, start, length - start))
    total = sum(x[2] for x in rest)
    windows = [[rest[i] for i in items] for items in differencing([x[2] for x in rest], total // capacity)] if total >= capacity else []
    room = [capacity] * len(windows)
    cut = [] if windows else rest
    for w, held in enumerate(windows):
        windows[w] = []
        for doc, start, length in held:
            part = min(length, room[w])
            if part:
                windows[w].append((doc, start, part))
            if part < length:
                cut.append((doc, start + part, length - part))
            room[w] -= part
    over = total - capacity * len(windows)
    more = [1 << b for b in reversed(range(capacity.bit_length())) if over >> b & 1]
    windows, room = windows + [[] for _ in more], room + more
    w = 0
    for doc, start, length in cut:
        while length:
            while not room[w]:
                w += 1
            part = min(length, room[w])
            windows[w].append((doc, start, part))
            start, length, room[w] = start + part, length - part, room[w] - part
    return pieces + [(*piece, sequence + w) for w, held in enumerate(windows) for piece in held]


def _pack(batches, tokenizer: str, capacity: int):
    base = TaskContext.get().partitionId() << 33
    doc_ids, nameless, ids, lengths, n = [], [], [], [], 0

    def packed() -> pa.RecordBatch:
        nonlocal base, doc_ids, nameless, ids, lengths, n
        names, size = np.concatenate(doc_ids), np.concatenate(lengths)
        doc, start, length, sequence = np.array(arranged(size, capacity), np.int64).reshape(-1, 4).T
        ends = np.cumsum(length)
        before = ends - length
        first = np.searchsorted(sequence, sequence)
        found = pa.RecordBatch.from_arrays(
            [pa.array(names[doc], pa.int64(), mask=np.concatenate(nameless)[doc]),
             pa.array(start), pa.array(length), pa.array(size[doc]), pa.array(sequence + base), pa.array(before - before[first]),
             id_bytes(gathered(np.concatenate(ids), (np.cumsum(size) - size)[doc] + start, length), ends)],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        base += int(sequence[-1]) + 1
        doc_ids, nameless, ids, lengths, n = [], [], [], [], 0
        return found

    for batch in batches:
        names, unnamed = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        for first, found, ends in encoder(tokenizer).encode(batch.column("text")):
            doc_ids.append(names[first:first + len(ends)])
            nameless.append(unnamed[first:first + len(ends)])
            ids.append(found)
            lengths.append(np.diff(ends, prepend=0))
            n += len(found)
            if n >= GROUP_TOKENS:
                yield packed()
    if n:
        yield packed()


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's ids
    before it), length, doc_tokens, sequence_id, offset in the sequence, and
    ids as little-endian unsigned 32-bit numbers.

    Each document is closed by the end id, so null and empty texts have one
    token.  Repeated rows are packed each for itself, also without doc_id.
    ``capacity`` must be a power of two.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        partial(_pack, tokenizer=tokenizer or vocabulary_path(), capacity=capacity),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of all documents lie in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed_sequences(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
