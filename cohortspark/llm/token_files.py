"""Token ids of a corpus as binary files, in ascending order of doc_id.

A file holds the ids of many documents as blocks of the frame codec, followed
by its index: where each block starts, the documents' ids and their numbers of
tokens.  The last 24 bytes give the number of blocks, the number of documents
and the magic word.  Blocks can thus be read from any place on.

Files lie in the folder that all machines share.  A task that is run again
writes another file; only the files that the finished tasks name count.
"""

from __future__ import annotations

import uuid
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import frame_codec
from cohortspark.llm.frame_codec import BLOCK
from cohortspark.llm.storage import new_path
from cohortspark.llm.tokens import encoder, id_bytes, vocabulary_path

MAGIC = 0x31444B4F54  # "TOKD1"
# Ids encoded or decoded at a time.
PART = BLOCK << 12


class TokenFile(NamedTuple):
    path: str
    documents: int
    tokens: int


def _write(batches, folder: str, tokenizer: str):
    """Writes the documents of one task to one file and returns its entry."""
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
    starts, doc_ids, lengths, written = [], [], [], 0
    waiting, n = [], 0
    with files.open_output_stream(f"{base}/{name}") as out:
        def flush(last: bool) -> None:
            nonlocal waiting, n, written
            ids = np.concatenate([*waiting, np.zeros(0, np.uint32)])
            upto = len(ids) if last else len(ids) // BLOCK * BLOCK
            data, places = frame_codec.encode(ids[:upto])
            out.write(data)
            starts.append(places + written)
            written += len(data)
            waiting, n = [ids[upto:]], len(ids) - upto

        for batch in batches:
            doc_ids.append(batch.column("doc_id").to_numpy())
            for _, ids, ends in encoder(tokenizer).encode(batch.column("text")):
                lengths.append(np.diff(ends, prepend=0))
                waiting.append(ids)
                n += len(ids)
                if n >= PART:
                    flush(last=False)
        flush(last=True)
        index = [np.concatenate([*x, np.zeros(0, np.int64)]).astype("<i8") for x in (starts, doc_ids, lengths)]
        out.write(np.concatenate([*index, np.array([len(index[0]), len(index[1]), MAGIC], "<i8")]))
    yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [name],
                                      "documents": [len(index[1])], "tokens": [int(index[2].sum())]})


def write_token_files(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> list[TokenFile]:
    """Encodes each text, closes it with the end id and writes all ids in
    ascending order of doc_id.  Returns one entry per file, in that order.
    Null texts are empty; rows without doc_id are left out."""
    folder = folder or new_path(docs.sparkSession, "tokens")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    made = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        partial(_write, folder=folder, tokenizer=tokenizer or vocabulary_path()),
        "part long, path string, documents long, tokens long").collect()
    return [TokenFile(f"{folder}/{r.path}", r.documents, r.tokens) for r in sorted(made, key=lambda r: r.part)]


def _read(batches, files: list[TokenFile]):
    before = np.cumsum([0, *(f.tokens for f in files)])
    for number in (i for batch in batches for i in batch.column(0).to_pylist()):
        source, path = FileSystem.from_uri(files[number].path)
        with source.open_input_file(path) as file:
            size = file.size()
            blocks, documents, magic = np.frombuffer(file.read_at(24, size - 24), "<i8").tolist()
            if magic != MAGIC:
                raise ValueError(f"{files[number].path} is no token file")
            at = size - 24 - 8 * (blocks + 2 * documents)
            index = np.frombuffer(file.read_at(size - 24 - at, at), "<i8")
            starts, doc_ids, lengths = np.split(index, [blocks, blocks + documents])
            starts, ends, first = np.append(starts, at), np.cumsum(lengths), 0
            while first < documents:
                begin = int(ends[first] - lengths[first])
                last = max(first + 1, int(np.searchsorted(ends, begin + PART, "right")))
                lo, hi = begin // BLOCK, -(-int(ends[last - 1]) // BLOCK)
                data = np.frombuffer(file.read_at(int(starts[hi] - starts[lo]), int(starts[lo])), np.uint8)
                ids = frame_codec.decode(data, starts[lo:hi] - starts[lo])[begin - lo * BLOCK:int(ends[last - 1]) - lo * BLOCK]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:last]), pa.array(before[number] + ends[first:last] - lengths[first:last]),
                     pa.array(lengths[first:last]), id_bytes(ids, ends[first:last] - begin)],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before
    it), n_tokens, and ids as little-endian unsigned 32-bit numbers."""
    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        partial(_read, files=files), "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents' token files and lists what they hold."""
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"))
    return read_token_files(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
