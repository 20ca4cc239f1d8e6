"""The maintained long table equals the batch long table after all rows
arrive in several files and batches, across a restart, and when a batch is
processed twice."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cohortspark.plans.long import long_table
from cohortspark.sources.tables import read_table
from cohortspark.streaming.incremental import LongTableMaintainer, incremental_long_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_restart_and_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(work, "in")
    raw = read_table(spark, sf001, "trimester_rows", tokens=False)
    # Rows arrive out of order in four files; the last two come after a restart.
    parts = raw.withColumn("f", F.pmod(F.xxhash64("MyLua_OBEpisode_ID", "trimester",
                                                  "Extract_DtTm"), F.lit(4)))
    for i in range(2):
        parts.where(F.col("f") == i).drop("f").coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    job = LongTableMaintainer(spark, sf001, os.path.join(work, "out"), buckets=8)
    ckpt = os.path.join(work, "ckpt")
    job.start(src, "*.parquet", ckpt).awaitTermination()
    half = _rows(job.table())
    for i in range(2, 4):
        parts.where(F.col("f") == i).drop("f").coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    job.start(src, "*.parquet", ckpt).awaitTermination()
    want = _rows(long_table(spark, sf001))
    got = _rows(job.table())
    assert sum(half.values()) < sum(want.values())
    assert got == want
    # Processing the last batch again changes nothing.
    last = parts.where(F.col("f") == 3).drop("f")
    batches = [int(d.split("=")[1]) for d in os.listdir(os.path.join(work, "out", "rebuilt"))
               if d.startswith("batch_id=")]
    job.handle_batch(last, max(batches))
    assert _rows(job.table()) == want


def test_late_abortive_code_empties_a_bucket(spark, sf001):
    """Made-up rows: a batch without mapped codes, one delivered episode, then
    an abortive code for it."""
    job = LongTableMaintainer(spark, sf001, tempfile.mkdtemp(prefix="stream-", dir="/tmp"), buckets=4)
    raw = read_table(spark, sf001, "trimester_rows", tokens=False)
    abortive = job.concepts.where("vsacname = 'AbortiveOutcome' and codesystem = 'ICD10CM'").select("code").first().code
    episode = long_table(spark, sf001).where("codesystem = 'ICD10CM'").select("patient_id", "episode_id").first()
    key = f"{episode.patient_id}-{episode.episode_id}"
    rows = raw.where(F.col("MyLua_OBEpisode_ID") == key)
    job.handle_batch(rows.withColumns({c: F.lit(None).cast("string") for c in ("DX_Codes", "Meds_RXNORM", "CPT_Codes", "ObsrvtnData_Obsrvtn_Array")}), 0)
    assert job.table().count() == 0
    job.handle_batch(rows, 1)
    assert job.table().count() > 0
    job.handle_batch(rows.limit(1).withColumn("DX_Codes", F.lit(abortive)), 2)
    assert job.table().count() == 0


def test_batch_reads_only_the_buckets_it_touches(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job = LongTableMaintainer(spark, sf001, out, buckets=4)
    raw = read_table(spark, sf001, "trimester_rows", tokens=False)
    job.handle_batch(raw, 0)
    want = _rows(job.table())
    episode = long_table(spark, sf001).select("patient_id", "episode_id").first()
    again = raw.where(F.col("MyLua_OBEpisode_ID") == f"{episode.patient_id}-{episode.episode_id}")
    own = job._mapped(again).select("bucket").distinct().collect()
    # Made-up damage: files of the other buckets can't be read any more.
    others = [b for b in range(4) if [b] != [r.bucket for r in own]]
    for b in others:
        with open(os.path.join(out, "mapped", f"bucket={b}", "batch_id=0", "part-broken.parquet"), "w") as f:
            f.write("not a table")
    job.handle_batch(again, 1)
    rebuilt = spark.read.parquet(job.rebuilt_path).where("batch_id = 1").collect()
    assert len(others) == 3 and [r.bucket for r in rebuilt] == [r.bucket for r in own]
    assert set(_rows(job.table())) == set(want)


def test_extract_may_be_a_dataset_folder(spark, sf001):
    base = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in os.listdir(sf001):
        if name != "trimester_rows.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(base, name))
    read_table(spark, sf001, "trimester_rows", tokens=False).repartition(2).write.parquet(os.path.join(base, "trimester_rows.parquet"))
    assert _rows(incremental_long_table(spark, base)) == _rows(long_table(spark, sf001))


def test_backlog_is_built_once(spark, sf001):
    """Files that have all arrived are one batch, so no bucket is built twice."""
    base = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in os.listdir(sf001):
        if name != "trimester_rows.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(base, name))
    read_table(spark, sf001, "trimester_rows", tokens=False).repartition(5).write.parquet(os.path.join(base, "trimester_rows.parquet"))
    table = incremental_long_table(spark, base)
    folders = {f.split("/batch_id=")[1].split("/")[0] for f in table.inputFiles() if "/long/" in f}
    assert folders == {"0"}
    assert _rows(table) == _rows(long_table(spark, base))
