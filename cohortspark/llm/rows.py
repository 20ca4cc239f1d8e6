"""Text functions applied to the rows of a table.

The rows travel in one struct column beside the text, so a table may have
any other columns, whatever their names, and repeated rows stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _annotated(batches: Iterator[pa.RecordBatch], annotate: Callable[[pa.Array], pa.Array]):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), annotate(batch.column(1))], names=["row", "found"])


def annotated(docs: DataFrame, annotate: Callable[[pa.Array], pa.Array], result: str,
              keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row as the struct ``row``, and as
    ``found`` what ``annotate`` gives for its text, of the type ``result``."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"found {result}")])
    return rows.mapInArrow(partial(_annotated, annotate=annotate), schema)


def sample_of(rows: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of
    ``key``: the same rows in every run."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where((F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))))


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list for each array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.int64)])).cast(kind))


def struct_array(**columns) -> pa.Array:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))
