"""Features as of each horizon 0..8, in one pass for all horizons.

For horizon ``h`` an episode's features count distinct codes seen in
periods ``<= min(h, 3)``; from ``h = 4`` it also needs a row in ``4..h``
and gets ``PostnatalSleep`` over ``4..h``.  Instead of rebuilding the
table nine times, each (episode, concept, code) keeps its first prenatal
and first postnatal period, is exploded to the horizons at or after that
period, and one aggregate over (horizon, episode) builds every snapshot.
Both aggregates group by a superset of the episode key, so the long
table's episode partitioning is reused and nothing else is shuffled.

Labels and demographics are those of the wide table.  Taken from the same
episode, they give one row per feature episode.  Joining them on the
patient only, as the original study did, gives every pair of a patient's
wide rows and feature episodes; that pairing is quadratic in a patient's
episode count (the placeholder patient has thousands), so it is never
materialised: ``snapshot_row_counts`` computes its size from per-patient
counts instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_folder
from ..sources.sinks import write_snapshots, write_table
from ..spec import (DEFAULT_SPEC, DEPRESSION_CONCEPT, FIRST_POSTNATAL_PERIOD, SLEEP_CONCEPT,
                    StudySpec)
from .long import Inputs, by_episode
from .wide import (build_wide, code_windows, episode_values, fold, rename_concepts,
                   with_outcome)

K = ["patient_id", "episode_id"]
LABEL_COLUMNS = ["Age", "race", "marital_status", "hisp_latino_p", "Depression", "PHQ_Dep",
                 "EPDS_Dep"]


def horizon_features(windows: DataFrame, spec: StudySpec = DEFAULT_SPEC, labels=()) -> DataFrame:
    """Per (horizon, episode) present at that horizon: folded prenatal counts,
    ``PostnatalSleep`` (null before horizon 4) and the patient's first-event
    episodes, from the episodes' code windows.  ``labels`` are columns with
    one value per episode that are carried along."""
    last = max(spec.horizons)
    start = F.least(F.col("pre_min"), F.col("post_min"))
    exploded = (windows.where(start.isNotNull() & (start <= last))
                .select("*", F.explode(F.sequence(start, F.lit(last))).alias("horizon"))
                .where(F.col("horizon").isin(list(spec.horizons))))
    h, c = F.col("horizon"), F.col("vsacname")
    pre = F.col("pre_min") <= h
    post = F.col("post_min") <= h
    agg = exploded.groupBy("horizon", *K, *labels).agg(
        F.bool_or(pre).alias("has_prenatal"), F.bool_or(post).alias("has_postnatal"),
        *[F.count_if(pre & (c == v)).cast("long").alias(f"n::{v}") for v in spec.vocabulary],
        F.count_if(post & (c == SLEEP_CONCEPT)).cast("long").alias("sleep"),
        F.min("FirstDepressionInd").alias("FirstDepressionInd"),
        F.min("FirstAbortedInd").alias("FirstAbortedInd"))
    present = agg.where(F.col("has_prenatal") & ((h < FIRST_POSTNATAL_PERIOD) |
                                                 F.col("has_postnatal")))
    n = {v: F.col(f"`n::{v}`") for v in spec.vocabulary}
    return present.select(
        "horizon", *K, *labels, *fold(n, spec),
        F.when(h >= FIRST_POSTNATAL_PERIOD, F.col("sleep")).alias("PostnatalSleep"),
        "FirstDepressionInd", "FirstAbortedInd")


def labelled_windows(long: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Code windows of the wide table's episodes, each with its episode's
    labels.  The labels are windows over an episode's own rows, which the
    long table has already brought together, so the events are neither read
    nor shuffled a second time."""
    episode = Window.partitionBy(*K)
    windows = code_windows(rename_concepts(long), with_attributes=True)
    post = F.col("post_min").isNotNull()
    values = windows.select(
        *K, "vsacname", "pre_min", "post_min", "FirstDepressionInd", "FirstAbortedInd",
        F.count("pre_min").over(episode).alias("prenatal_rows"),
        F.count("post_min").over(episode).alias("postnatal_rows"),
        F.count(F.when(post & (F.col("vsacname") == DEPRESSION_CONCEPT), 1)).over(episode)
        .alias("depression_codes"),
        *episode_values(lambda aggregate: aggregate.over(episode)))
    return with_outcome(values.where((F.col("prenatal_rows") > 0)
                                     & (F.col("postnatal_rows") > 0)), spec)


def build_snapshots(long: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """All horizons' snapshots in one DataFrame with a ``horizon`` column: one
    row per feature episode that is also a wide-table episode, with that
    episode's labels."""
    features = horizon_features(labelled_windows(long, spec), spec, LABEL_COLUMNS)
    return features.select(
        "horizon", *K, *LABEL_COLUMNS, *spec.features, "PostnatalSleep",
        F.coalesce(F.col("FirstDepressionInd") < F.col("episode_id"), F.lit(False))
        .alias("PriorDepressionInd"),
        F.coalesce(F.col("FirstAbortedInd") < F.col("episode_id"), F.lit(False))
        .alias("PriorAbortiveOutcome"),
        F.coalesce((F.col("race") == "white") & (F.col("hisp_latino_p") == F.lit(False)),
                   F.lit(False)).alias("NonMinority"))


def patient_join_counts(features: DataFrame, wide: DataFrame) -> DataFrame:
    """Rows per horizon of the patient-level label join, computed as the sum
    over patients of (wide rows) x (feature episodes) without forming pairs."""
    per_patient = features.groupBy("horizon", "patient_id").agg(F.count(F.lit(1)).alias("b"))
    wide_rows = wide.groupBy("patient_id").agg(F.count(F.lit(1)).alias("a"))
    return (per_patient.join(wide_rows, "patient_id", "inner")
            .groupBy("horizon").agg(F.sum(F.col("a") * F.col("b")).alias("rows")))


def feature_episodes(long: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Every horizon's feature episodes with concept counts and prior flags,
    whether or not they have a label."""
    features = horizon_features(code_windows(rename_concepts(long), with_attributes=True), spec)
    return features.select(
        "horizon", *K, *spec.features, "PostnatalSleep",
        *[F.coalesce(F.col(first) < F.col("episode_id"), F.lit(False)).alias(prior)
          for first, prior in (("FirstDepressionInd", "PriorDepressionInd"),
                               ("FirstAbortedInd", "PriorAbortiveOutcome"))])


def write_study_tables(long: DataFrame, out: str, spec: StudySpec = DEFAULT_SPEC,
                       tasks: int | None = None) -> dict:
    """Stores the long table, the labelled episodes and each horizon's feature
    episodes, replacing earlier ones; the last two are built from the first as
    stored, by episode in ``tasks`` tasks.  Returns the stored tables."""
    read = long.sparkSession.read
    long = read.parquet(write_table(long, os.path.join(out, "long")))
    events = by_episode(long, tasks)
    return {"long": long,
            "episodes": read.parquet(write_table(build_wide(events, spec), os.path.join(out, "episodes"))),
            "snapshots": read.parquet(write_snapshots(feature_episodes(events, spec),
                                                      os.path.join(out, "snapshots")))}


def patient_pairs(features: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per horizon and patient, how many pairs its feature episodes and labelled
    episodes form, counted from both sides without forming them."""
    own = features.join(labelled.select(*K, F.lit(1).alias("own")), K, "left")
    sides = own.groupBy(F.col("horizon").cast("int").alias("horizon"), "patient_id").agg(
        F.count(F.lit(1)).alias("feature_episodes"), F.count("own").alias("own_pairs"))
    labels = labelled.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("labelled_episodes"), F.count_if(F.col("Depression") > 0).alias("positive"))
    a, b = F.col("feature_episodes"), F.col("labelled_episodes")
    return sides.join(labels, "patient_id").select(
        "horizon", "patient_id", a, b, (a * b).alias("pairs"), "own_pairs",
        (a * F.col("positive")).alias("positive_pairs"))


def stored_counts(tables: dict, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, patients and episodes of each stored table; for the snapshots, whose
    rows are the pairs of ``patient_pairs``, at each horizon."""
    counts = [F.count(F.lit(1)).alias("rows"), F.count_distinct("patient_id").alias("patients"),
              F.count_distinct(*K).alias("episodes")]
    whole = [tables[name].agg(*counts).select(F.lit(name).alias("dataset"), F.lit(None).cast("int").alias("horizon"), "*")
             for name in ("long", "episodes")]
    pairs = patient_pairs(tables["snapshots"], tables["episodes"]).groupBy("horizon").agg(
        F.sum("pairs").alias("rows"), F.count(F.lit(1)).alias("patients"), F.sum("feature_episodes").alias("episodes"))
    horizons = pairs.sparkSession.createDataFrame([(h,) for h in spec.horizons], "horizon int")
    parts = horizons.join(pairs, "horizon", "left").select(
        F.lit("snapshots").alias("dataset"), "horizon",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "patients", "episodes")])
    return whole[0].unionByName(whole[1]).unionByName(parts)


# ---------------------------------------------------------------- queries

def trimester_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Stores each horizon's feature episodes and the labelled episodes in a new
    folder of the session's checkpoint directory, and shows per patient how many
    pairs they form and how many of those carry a positive label."""
    inputs = Inputs(spark, base)
    tables = write_study_tables(inputs.long(), new_folder(spark, "snapshots"), tasks=inputs.event_tasks)
    return patient_pairs(tables["snapshots"], tables["episodes"])


def snapshots_by_episode(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots at horizons 0..8 with labels joined on the episode key."""
    return build_snapshots(Inputs(spark, base).long())


def snapshot_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per horizon under the patient-level and the episode-level label
    join; every horizon appears, with 0 when empty."""
    spec = DEFAULT_SPEC
    long = Inputs(spark, base).long()
    features = horizon_features(code_windows(rename_concepts(long), with_attributes=True), spec)
    wide = build_wide(long, spec)
    episode = (features.join(wide.select(*K), K, "left_semi")
               .groupBy("horizon").agg(F.count(F.lit(1)).alias("rows")))
    patient = patient_join_counts(features, wide)
    spark_ = long.sparkSession
    grid = spark_.createDataFrame([(h,) for h in spec.horizons], "horizon int")
    out = None
    for label, counts in (("patient", patient), ("episode", episode)):
        part = (grid.join(counts, "horizon", "left")
                .select(F.col("horizon").cast("int"), F.lit(label).alias("label_join"),
                        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def write_episode_tables(spark: SparkSession, base: str, out: str) -> dict:
    """Writes the wide table and the snapshots, one partition per horizon,
    replacing earlier ones.  ``study.fit_study`` can train from the stored
    snapshots (``sinks.read_snapshots``)."""
    long = Inputs(spark, base).long()
    return {"wide": write_table(build_wide(long), os.path.join(out, "wide")),
            "snapshots": write_snapshots(build_snapshots(long), os.path.join(out, "snapshots"))}
