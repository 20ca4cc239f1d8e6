"""Maintain the long table while extract rows arrive as a stream.

Extract files are read with Structured Streaming.  Each micro-batch is
handled by ``foreachBatch``:

1. its rows are tokenised and mapped to concepts, and the mapped rows are
   written to a table partitioned by hash bucket of the patient id and batch id
   (re-running a batch after a failure overwrites its own partitions, so
   nothing is counted twice);
2. only the buckets that the batch touches are rebuilt, from the mapped rows in
   their folders, and written as the batch's version of them;
3. the list of buckets that a batch has rebuilt says which version of each
   is current, so a bucket whose last rows went away is simply empty.

A late abortive code therefore removes the episode's earlier rows, and a
new first event updates every row of that patient.  The stream's own
checkpoint records which files and batches are done, so a restart resumes
without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.long import (LONG_COLUMNS, build_long_from_mapped, clean_concepts, map_codes,
                          parse_deliveries, resolve_demographics, tokenize_extract)
from ..sources.tables import SCHEMAS, apply_null_tokens, read_table

BUCKETS = 64


def bucket_of(patient: str = "patient_id", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(patient)), F.lit(buckets)).cast("int")


class LongTableMaintainer:
    """Keeps ``<out>/long`` equal to the long table over every extract row
    received so far."""

    def __init__(self, spark: SparkSession, base: str, out: str, buckets: int = BUCKETS):
        self.spark, self.base, self.out, self.buckets = spark, base, out, buckets
        self.mapped_path = os.path.join(out, "mapped")
        self.long_path = os.path.join(out, "long")
        self.rebuilt_path = os.path.join(out, "rebuilt")
        self.concepts = clean_concepts(read_table(spark, base, "value_sets"))
        self.deliveries = parse_deliveries(read_table(spark, base, "deliveries"))
        self.demographics = resolve_demographics(read_table(spark, base, "demographics"),
                                                 read_table(spark, base, "race_xwalk"),
                                                 read_table(spark, base, "ethnicity_xwalk"))

    def _mapped(self, rows: DataFrame) -> DataFrame:
        return map_codes(tokenize_extract(apply_null_tokens(rows)), self.concepts) \
            .withColumn("bucket", bucket_of(buckets=self.buckets))

    def _long(self, mapped: DataFrame) -> DataFrame:
        return build_long_from_mapped(mapped.drop("batch_id", "bucket"), self.deliveries, self.demographics) \
            .withColumn("bucket", bucket_of(buckets=self.buckets))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(int(batch_id)).alias("batch_id")

        def write(rows: DataFrame, path: str, *by: str) -> None:
            (rows.select("*", number).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*by, "batch_id").parquet(path))

        # Rebalancing gives a bucket few files and spreads a large one over tasks.
        mapped = self._mapped(batch)
        write(mapped.hint("rebalance", "bucket"), self.mapped_path, "bucket")
        # A declared schema also reads a table that has no rows yet.
        every = spark.read.schema(mapped.select("*", number).schema).parquet(self.mapped_path)
        touched = [r.bucket for r in every.where(F.col("batch_id") == int(batch_id)).select("bucket").distinct().collect()]
        write(self._long(every.where(F.col("bucket").isin(touched))).hint("rebalance", "bucket"), self.long_path, "bucket")
        write(spark.createDataFrame([(b,) for b in touched], "bucket int"), self.rebuilt_path)

    def start(self, source_dir: str, pattern: str, checkpoint: str, files_per_trigger: int | None = 1,
              available_now: bool = True):
        """Starts the stream.  With ``files_per_trigger`` None, a batch takes every
        file that has arrived: a backlog is then built once, where smaller batches
        would rebuild the history in their buckets each time."""
        reader = (self.spark.readStream.schema(SCHEMAS["trimester_rows"])
                  .option("pathGlobFilter", pattern).option("recursiveFileLookup", True))
        if files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.handle_batch) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def table(self) -> DataFrame:
        read, empty = self.spark.read, self.spark.createDataFrame([], SCHEMAS["trimester_rows"])
        schema = self._long(self._mapped(empty)).withColumn("batch_id", F.lit(0)).schema
        current = (read.schema("bucket int, batch_id int").parquet(self.rebuilt_path)
                   .groupBy("bucket").agg(F.max("batch_id").alias("batch_id")))
        return read.schema(schema).parquet(self.long_path).join(current, ["bucket", "batch_id"], "left_semi").select(*LONG_COLUMNS)


def incremental_long_table(spark: SparkSession, base: str) -> DataFrame:
    """Streams the extract under ``base`` into a maintained long table in a
    new folder of the session's checkpoint directory and returns it."""
    import uuid
    from ..session import checkpoint_dir
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder")
    out = os.path.join(root, f"incremental-long-{uuid.uuid4().hex}")
    job = LongTableMaintainer(spark, base, out)
    query = job.start(os.path.join(base, "trimester_rows.parquet"), "*.parquet", os.path.join(out, "_stream"),
                      files_per_trigger=None)
    query.awaitTermination()
    return job.table()
