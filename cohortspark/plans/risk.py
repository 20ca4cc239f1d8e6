"""Risk of postnatal depression for pregnancies that have no delivery yet.

Models are trained from stored snapshots of delivered pregnancies, one for each
prenatal horizon, checked on episodes kept out of training, and stored.  An open
pregnancy is scored by the model of its own last period, on features of its rows
up to then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.design import array_score
from ..operators.joins import small_side
from ..operators.splits import exact_split
from ..session import new_folder
from ..sources.sinks import read_snapshots, write_snapshots, write_table
from ..spec import DEFAULT_SPEC, LAST_PRENATAL_PERIOD, StudySpec
from .horizon_models import fit_unit_l1
from .long import Inputs, history_events, parse_deliveries
from .snapshots import build_snapshots
from .study import IDS, study_rows
from .wide import code_windows, episode_counts, fold, prenatal, rename_concepts, with_outcome

K = ["patient_id", "episode_id"]
PRENATAL_HORIZONS = range(LAST_PRENATAL_PERIOD + 1)
MODELS = "horizon int, feature string, weight double"


def train_risk_models(snapshots: DataFrame, out: str, spec: StudySpec = DEFAULT_SPEC) -> tuple:
    """Stores each prenatal horizon's model, a row for each feature and one, with
    a null name, for the intercept; and its check on a fifth of the episodes that
    it has not seen: how many, the share predicted correctly, and the mean score of
    those with and without depression.  Returns both as stored."""
    spark = snapshots.sparkSession
    rows, names = study_rows(snapshots, spec.lasso_dropped, PRENATAL_HORIZONS)
    split = exact_split(rows.checkpoint(eager=True), ["horizon", "y"], IDS, spec.seed, F.lit("risk"), spec.train_fraction, "ceil",
                        "train", "check").checkpoint(eager=True)
    fits = fit_unit_l1(split.where(F.col("part") == "train"))
    weights = [(h, name, float(w)) for h, beta in fits.items() for name, w in zip([None, *names], beta)]
    models = write_table(spark.createDataFrame(weights, MODELS), os.path.join(out, "risk_models"))
    betas = spark.createDataFrame([(h, [float(w) for w in beta]) for h, beta in fits.items()], "horizon int, beta array<double>")
    scored = split.where(F.col("part") == "check").join(F.broadcast(betas), "horizon").withColumn("p", array_score("beta"))
    ill = F.col("y") == 1
    checks = scored.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("episodes"), F.avg(((F.col("p") >= 0.5) == ill).cast("double")).alias("accuracy"),
        F.avg(F.when(ill, F.col("p"))).alias("mean_positive"), F.avg(F.when(~ill, F.col("p"))).alias("mean_negative"))
    return spark.read.parquet(models), spark.read.parquet(write_table(checks, os.path.join(out, "risk_checks")))


def open_episodes(mapped: DataFrame, deliveries: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Features of each episode without an abortive code or a delivery, as of its
    last prenatal period, ``horizon``.  Later rows of the episode play no part."""
    firsts, abortive = history_events(mapped)
    keyed = F.col("patient_id").isNotNull() & F.col("episode_id").isNotNull()
    left_out = abortive.unionByName(deliveries.where(keyed).select(*K)).distinct()
    blank = {name: F.lit(None).cast(kind) for name, kind in (("race", "string"), ("marital_status", "string"), ("hisp_latino_p", "boolean"))}
    rows = (mapped.where(keyed & prenatal(F.col("Trimester"))).join(left_out, K, "left_anti")
            .join(firsts, "patient_id", "left").withColumns(blank))
    last = rows.groupBy(*K).agg(F.max("Trimester").alias("horizon"))
    episodes = with_outcome(episode_counts(code_windows(rename_concepts(rows), with_attributes=True), spec, with_attributes=True), spec)
    counts = {v: F.col(f"`n::{v}`") for v in spec.vocabulary}
    priors = [F.coalesce(F.col(first) < F.col("episode_id"), F.lit(False)).alias(prior)
              for first, prior in (("FirstDepressionInd", "PriorDepressionInd"), ("FirstAbortedInd", "PriorAbortiveOutcome"))]
    return episodes.select(*K, "Age", "PHQ_Dep", "EPDS_Dep", *fold(counts, spec), *priors).join(last, K)


def scored_by(models: DataFrame, episodes: DataFrame) -> DataFrame:
    """Probability and prediction of each episode by the model of its horizon, or
    of the nearest horizon that has one.  A null feature gives null for both."""
    weights = {}
    for r in models.collect():  # a row for each horizon and feature
        weights.setdefault(r.horizon, {})[r.feature] = r.weight
    if not weights:
        raise ValueError("no labelled episode to learn from")
    names = sorted({name for own in weights.values() for name in own if name is not None})
    nearest = {h: min(weights, key=lambda known: (abs(known - h), known)) for h in PRENATAL_HORIZONS}
    betas = episodes.sparkSession.createDataFrame(
        [(h, [weights[known][None], *[weights[known].get(name, 0.0) for name in names]]) for h, known in nearest.items()],
        "horizon int, beta array<double>")
    x = F.array(*[F.col(f"`{name}`").cast("double") for name in names])
    scored = episodes.withColumn("x", x).join(small_side(betas), "horizon").withColumn("predicted_prob", array_score("beta"))
    return scored.select(*K, "horizon", "predicted_prob", (F.col("predicted_prob") >= 0.5).cast("int").alias("predicted_boolean"))


def open_episode_risk(spark: SparkSession, base: str) -> DataFrame:
    """Scores pregnancies without a delivery record.  Snapshots, models and their
    checks are stored in a new folder of the session's checkpoint directory."""
    inputs, out = Inputs(spark, base), new_folder(spark, "risk")
    stored = read_snapshots(spark, write_snapshots(build_snapshots(inputs.long()), os.path.join(out, "snapshots")), PRENATAL_HORIZONS)
    models, _ = train_risk_models(stored, out)
    return scored_by(models, open_episodes(inputs.mapped(), parse_deliveries(inputs("deliveries"))))
