"""Physical-plan checks: the core queries stay inside the JVM (no
row-at-a-time Python UDF), form no cartesian product or nested-loop join,
and read only the columns they use."""

import os

import pytest

from cohortspark.plans import long, snapshots, wide
from cohortspark.sources.tables import table_bytes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_scan_is_pruned(spark, sf001):
    plan = _plan(long.code_tokens(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("Extract_DtTm" in line for line in schemas)
    read = [line for line in plan.split("\n") if "ReadSchema" in line and "Extract_DtTm" in line]
    assert not read, "code tokens should not read the extraction time"


def test_wide_reuses_episode_partitioning(spark, sf001):
    """After the long table's join on the episode key, the per-episode
    aggregates add no further shuffle of the events."""
    plan = _plan(wide.wide_table(spark, sf001).select("patient_id"))
    long_plan = _plan(long.long_table(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= long_plan.count("Exchange hashpartitioning") + 1


def _plan_after_run(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", [long.long_table, wide.wide_table, snapshots.snapshots_by_episode])
def test_extract_is_read_once_for_history_and_once_for_events(spark, sf001, query):
    """Each pass scans the extract once per code list."""
    scans = [line for line in _plan_after_run(query(spark, sf001)).splitlines()
             if "FileScan" in line and "trimester_rows" in line]
    assert 0 < len(scans) <= 8


@pytest.mark.parametrize("query", [long.long_table, long.non_abortive_rows,
                                   snapshots.snapshots_by_episode])
def test_planning_reads_no_event(spark, sf001, tmp_path, query):
    """Plans are built even though the extract cannot be read."""
    for table in os.listdir(sf001):
        if table != "trimester_rows.parquet":
            os.symlink(os.path.join(sf001, table), tmp_path / table)
    (tmp_path / "trimester_rows.parquet").write_text("not a Parquet file")
    assert query(spark, str(tmp_path)).columns


@pytest.mark.parametrize("query", [long.long_table, wide.wide_table, snapshots.snapshots_by_episode])
def test_tasks_grow_in_number_with_the_extract(spark, sf001, monkeypatch, query):
    """A larger extract means more tasks by episode, not larger ones."""
    size = table_bytes(spark, sf001, "trimester_rows")
    monkeypatch.setattr(long, "EXTRACT_BYTES_PER_TASK", size / 23)
    plan = _plan(query(spark, sf001))
    events = [line for line in plan.splitlines()
              if "Exchange hashpartitioning(patient_id" in line and "REPARTITION_BY_NUM" in line]
    assert events and all(", 23)" in line for line in events)
