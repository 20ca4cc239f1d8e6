"""Inputs as CSV, stored snapshots and the version of input files."""

import os
import re
import shutil

from pyspark.sql import functions as F

from cohortspark.plans import long, snapshots, study
from cohortspark.sources.sinks import read_snapshots, write_table
from cohortspark.sources.tables import BLANK_NULL_TABLES, SCHEMAS, files_version, read_table
from cohortspark.spec import DEFAULT_SPEC


def _same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_long_table_from_csv_equals_parquet(spark, sf001, tmp_path):
    for name in study.STUDY_TABLES:
        write_table(spark.read.parquet(os.path.join(sf001, f"{name}.parquet")),
                    str(tmp_path / f"{name}.csv"), "csv", null="NULL" if name in BLANK_NULL_TABLES else "NA")
    from_csv = long.Inputs(spark, str(tmp_path), "csv").long()
    assert from_csv.count() > 0
    assert _same_rows(from_csv, long.long_table(spark, sf001))


def test_study_rows_from_stored_snapshots(spark, sf001, tmp_path):
    paths = snapshots.write_episode_tables(spark, sf001, str(tmp_path))
    stored, names = study.study_rows(read_snapshots(spark, paths["snapshots"], [3]),
                                     DEFAULT_SPEC.lasso_dropped)
    fresh, fresh_names = study.study_rows(snapshots.snapshots_by_episode(spark, sf001),
                                          DEFAULT_SPEC.lasso_dropped, [3])
    assert names == fresh_names
    assert _same_rows(stored.withColumn("horizon", F.col("horizon").cast("int")),
                      fresh.withColumn("horizon", F.col("horizon").cast("int")))


def test_files_version_follows_the_files(spark, sf001, tmp_path):
    for name in ("race_xwalk", "ethnicity_xwalk"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    names = ["race_xwalk", "ethnicity_xwalk"]
    before = files_version(spark, str(tmp_path), names)
    assert files_version(spark, str(tmp_path), names) == before
    os.utime(tmp_path / "race_xwalk.parquet", (1, 1))
    assert files_version(spark, str(tmp_path), names) != before


def test_csv_keeps_all_kinds_of_text(spark, tmp_path):
    texts = ["a, b", 'say "so"', "two\nlines", "cr\r\nlf", "é", "  outer ", "", "NULL", "NA", None, "back\\slash"]
    demographics = spark.createDataFrame([(n, text, text, "x") for n, text in enumerate(texts)], SCHEMAS["demographics"])
    write_table(demographics, str(tmp_path / "demographics.csv"), "csv", null="NA")
    found = {r[0]: r.p_race for r in read_table(spark, str(tmp_path), "demographics", fmt="csv").collect()}
    assert found == {n: None if text == "NA" else text for n, text in enumerate(texts)}

    concepts = spark.createDataFrame([(text or "v", "CPT", f"{n:05}", text) for n, text in enumerate(texts)], SCHEMAS["value_sets"])
    write_table(concepts, str(tmp_path / "value_sets.csv"), "csv", null="NULL")
    found = {r.code: r.description for r in read_table(spark, str(tmp_path), "value_sets", fmt="csv").collect()}
    assert found == {f"{n:05}": None if text in ("", "NULL") else text for n, text in enumerate(texts)}


def test_csv_with_empty_fields_and_bad_numbers(spark, tmp_path):
    (tmp_path / "demographics.csv").write_text('id,m,r,e\n1,,NA,""\nx,"a\nb",NULL,c\n')
    rows = [tuple(r) for r in read_table(spark, str(tmp_path), "demographics", fmt="csv").collect()]
    assert rows == [(1, "", None, ""), (None, "a\nb", "NULL", "c")]
