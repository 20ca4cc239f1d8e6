"""Blocks of whole-number vectors: the queries of a search go to all tasks in
blocks of bounded size, and each task reads its own share of the other vectors.

What is sent does not grow with the number of tasks or rows searched, and no
row is paired with another outside a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.storage import new_path

# Bytes of query vectors sent to the tasks at a time.
BLOCK_BYTES = 16 << 20
PACKED_ROWS = 1024
EXACT = float(1 << 53)


class Block(NamedTuple):
    """Some vectors: their ids, labels (-1 throughout if there are none) and
    components, one row each."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def widened(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of at least ``width`` components; missing ones count as 0."""
    return np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))


def block_of(batch: pa.RecordBatch | pa.Table) -> Block:
    """The block of a batch with vec_id, vector and perhaps label."""
    table = pa.table(batch) if isinstance(batch, pa.RecordBatch) else batch
    lists = table["vector"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    width = max(1, int(lengths.max(initial=0)))
    values = np.zeros((len(lengths), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = flat
    labels = table["label"].to_numpy() if "label" in table.column_names else np.full(len(lengths), -1)
    return Block(table["vec_id"].to_numpy(), labels.astype(np.int64), values)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as long as they fit 64 bits.
    Doubles are faster and exact while no sum can reach 2**53."""
    largest = np.abs(vectors).max(initial=0).astype(float) * np.abs(query.astype(float)).sum()
    if largest < EXACT:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def whole_vectors(embeddings: DataFrame, *others: str, scale: int = 256) -> DataFrame:
    """vec_id, vector (the components times ``scale``, rounded down) and the
    columns ``others``.  Null vectors and those with null or non-finite
    components are left out, as are rows without vec_id."""
    real = F.col("embedding").cast("array<double>")
    finite = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & real.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(real, lambda x: F.floor(x * scale)).alias("vector"), *others))


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of rows as one binary value."""
    for batch in batches:
        for start in range(0, batch.num_rows, PACKED_ROWS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.slice(start, PACKED_ROWS))
            yield pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()]})


def query_blocks(queries: DataFrame, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of ``queries`` in blocks of about ``most`` bytes, one at a time."""
    held, size = [], 0
    for row in queries.mapInArrow(_packed, "rows binary").toLocalIterator(prefetchPartitions=True):
        held.append(pa.ipc.open_stream(row.rows).read_all())
        size += len(row.rows)
        if size >= most:
            yield block_of(pa.concat_tables(held))
            held, size = [], 0
    if held:
        yield block_of(pa.concat_tables(held))


def search_in_blocks(queries: DataFrame, search: Callable[[Block], DataFrame], result: str, most: int = BLOCK_BYTES) -> DataFrame:
    """What ``search`` finds for each block of queries, all blocks together.
    Each block's rows are stored before the next one is sent."""
    spark: SparkSession = queries.sparkSession
    paths = []
    for block in query_blocks(queries, most):
        paths.append(new_path(spark, "matches"))
        search(block).write.parquet(paths[-1])
    return spark.read.schema(result).parquet(*paths) if paths else spark.createDataFrame([], result)
