"""The lasso study: per horizon, a hold-out set, repeated stratified
train/test trials, cross-validated L1 logistic models and their reports.

Every horizon, trial and fold is fitted in the same Spark passes (see
``models.lasso``); the study rows are built, split and checkpointed once,
and each report below is a lazy DataFrame over those rows and the fitted
coefficients (a few numbers per model, held on the Spark driver).

Study input at horizon h: the snapshot rows of h without the dropped
columns and the patient id, label ``Depression > 0`` (Depression removed),
rows with any null dropped; the episode number stays a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.design import array_score, design
from ..models.lasso import cv_lasso, prepare
from ..operators import metrics as M
from ..operators.reshape import pivot_values
from ..operators.splits import balanced_folds, draw_key, exact_split
from ..sources.tables import files_version
from ..spec import DEFAULT_SPEC, StudySpec
from .long import Inputs
from .snapshots import build_snapshots

IDS = ["patient_id", "episode_id"]
STUDY_TABLES = ("trimester_rows", "value_sets", "demographics", "deliveries", "race_xwalk",
                "ethnicity_xwalk")
ASSESSED = ("PCC", "AUC", "Sensitivity", "Specificity", "FScore", "TypeIError", "TypeIIError",
            "BrierScore", "PPV", "NPV")


def study_columns(snapshots: DataFrame, drop) -> list:
    """Feature columns of the study: everything but ids, label parts,
    horizon and the dropped columns (the episode number stays)."""
    skip = set(drop) | {"horizon", "patient_id", "Depression"}
    return [c for c in snapshots.columns if c not in skip]


def study_rows(snapshots: DataFrame, drop, horizons=None) -> tuple:
    """(rows with horizon, ids, ``x``, ``y``; feature names)."""
    snaps = snapshots if horizons is None else snapshots.where(F.col("horizon").isin(list(horizons)))
    cols = study_columns(snaps, drop)
    rows, names = design(snaps.withColumn("_label", F.col("Depression") > 0),
                         cols + ["_label"], label=F.col("_label"),
                         keep=["horizon", "patient_id", F.col("episode_id").alias("_episode")])
    names = [n for n in names if n != "_label"]
    rows = rows.withColumn("x", F.slice("x", 1, len(names))).withColumnRenamed("_episode",
                                                                               "episode_id")
    return rows, names


def mark_holdout(rows: DataFrame, seed: int, fraction: float = 0.1) -> DataFrame:
    """Part 'validation' for floor(fraction * n) rows per horizon, else 'rest'."""
    return exact_split(rows, ["horizon"], IDS, seed, F.lit("holdout"), fraction, "floor",
                       "validation", "rest")


def mark_trials(rest: DataFrame, seed: int, trials: int, train_fraction: float = 0.8) -> DataFrame:
    """Trials 1..t of stratified splits: ceil(train_fraction * n_c) rows of
    each label go to 'train', the rest to 'test'."""
    t = rest.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    return exact_split(t, ["horizon", "trial", "y"], IDS, seed, F.col("trial"), train_fraction,
                       "ceil", "train", "test")


def trial_folds(rest: DataFrame, spec: StudySpec, trials: int) -> DataFrame:
    """``rest`` with the row's fold in every trial, 0 where the trial tests it.
    Only the rows' keys and labels are repeated for the trials."""
    key = ["horizon", *IDS]
    split = mark_trials(rest.select(*key, "y"), spec.seed, trials,
                        spec.train_fraction).checkpoint(eager=True)
    train = balanced_folds(split.where(F.col("part") == "train"), ["horizon", "trial"], IDS,
                           spec.seed, F.concat(F.lit("fold"), F.col("trial").cast("string")),
                           spec.cv_folds)
    test = split.where(F.col("part") == "test").withColumn("fold", F.lit(0))
    folds = (train.unionByName(test).groupBy(*key)
             .agg(F.sort_array(F.collect_list(F.struct("trial", "fold"))).getField("fold")
                  .alias("folds")))
    return rest.join(folds, key)


def cell_id(horizon, trial) -> F.Column:
    return (horizon.cast("long") * 1000 + trial.cast("long"))


@dataclass
class StudyFit:
    """Fitted lasso study: split rows and per-cell coefficients."""
    rows: DataFrame          # study rows with part (holdout)
    folded: DataFrame        # rest rows with their fold in each trial
    names: list
    fits: dict               # cell -> cv result
    spark: SparkSession

    @property
    def trials(self) -> DataFrame:
        """Rest rows x trial with ``part``, train or test."""
        t = self.folded.select("*", F.posexplode("folds").alias("trial", "fold")).drop("folds")
        return t.withColumns({"trial": F.col("trial") + 1,
                              "part": F.when(F.col("fold") == 0, "test").otherwise("train")}).drop("fold")

    def betas(self, which: str = "beta_1se") -> DataFrame:
        data = [(int(g // 1000), int(g % 1000), [float(v) for v in r[which]])
                for g, r in self.fits.items()]
        return self.spark.createDataFrame(data, "horizon int, trial int, beta array<double>")

    def scored(self, df: DataFrame, which: str = "beta_1se", trial=None) -> DataFrame:
        b = self.betas(which)
        if trial is not None:
            b = b.where(F.col("trial") == trial).drop("trial")
            j = df.join(F.broadcast(b), ["horizon"], "inner")
        else:
            j = df.join(F.broadcast(b), ["horizon", "trial"], "inner")
        p = array_score("beta")
        return j.withColumn("predicted_prob", p) \
            .withColumn("predicted_boolean", (F.col("predicted_prob") >= 0.5).cast("int")) \
            .withColumn("actual_boolean", F.col("y") == 1).drop("beta")


def fit_study(snapshots: DataFrame, spec: StudySpec = DEFAULT_SPEC, drop=None, horizons=None,
              trials: int | None = None) -> StudyFit:
    """Builds the study rows, marks hold-out, trials and folds, and fits every
    cell's cross-validated lasso path in shared passes."""
    drop = spec.lasso_dropped if drop is None else drop
    trials = spec.trials if trials is None else trials
    rows, names = study_rows(snapshots, drop, horizons)
    # Each exact split reads its input twice (bucket counts, then rows), so
    # the study rows and each split are checkpointed before the next split.
    rows = rows.checkpoint(eager=True)
    rows = mark_holdout(rows, spec.seed, spec.holdout_fraction).checkpoint(eager=True)
    folded = trial_folds(rows.where(F.col("part") == "rest").drop("part"), spec,
                         trials).checkpoint(eager=True)
    numbers = F.sequence(F.lit(1), F.lit(trials))
    solver_rows = folded.select(
        F.transform(numbers, lambda trial: cell_id(F.col("horizon"), trial)).alias("g"),
        F.col("folds").alias("fold"), "x", "y", draw_key(spec.seed, F.lit("rid"), IDS).alias("rid"))
    prepared = prepare(solver_rows)
    cells = sorted(g for r in solver_rows.select("g").distinct().collect() for g in r.g)
    fits = cv_lasso(prepared, cells, len(names), folds=spec.cv_folds,
                    path_length=spec.path_length)
    return StudyFit(rows, folded, names, fits, snapshots.sparkSession)


_CACHE: dict = {}


def study_for(spark: SparkSession, base: str, ablation: bool = False) -> StudyFit:
    """The fitted study for an input folder, fitted once per session and state
    of the input files."""
    key = (spark.sparkContext.applicationId, base, files_version(spark, base, STUDY_TABLES),
           ablation)
    if key not in _CACHE:
        snaps = build_snapshots(Inputs(spark, base).long())
        if ablation:
            _CACHE[key] = fit_study(snaps, drop=DEFAULT_SPEC.lasso_dropped + ("PHQ_Dep", "EPDS_Dep"),
                                    horizons=[3], trials=3)
        else:
            _CACHE[key] = fit_study(snaps)
    return _CACHE[key]


def assessments(scored: DataFrame, by) -> DataFrame:
    """The ten test metrics as (by..., vari, val) rows."""
    cm = M.confusion_matrix(scored, by)
    cols = M.binary_metric_columns()
    y = F.col("actual_boolean").cast("double")
    brier = scored.groupBy(*by).agg(F.avg(F.pow(F.col("predicted_prob") - y, 2)).alias("b"))
    tp, tn, fp, fn = (F.col(c) for c in ("true_positives", "true_negatives", "false_positives",
                                          "false_negatives"))
    j = cm.join(brier, list(by), "inner")
    values = {**cols, "BrierScore": F.col("b"), "PPV": M.ratio(tp, tp + fp),
              "NPV": M.ratio(tn, tn + fn)}
    pairs = F.array(*[F.struct(F.lit(k).alias("vari"), values[k].alias("val")) for k in ASSESSED])
    return j.select(*by, F.inline(pairs))


# ---------------------------------------------------------------- queries

def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Rows per horizon in the validation part and the rest."""
    rows, _ = study_rows(build_snapshots(Inputs(spark, base).long()), DEFAULT_SPEC.lasso_dropped)
    marked = mark_holdout(rows.checkpoint(eager=True), DEFAULT_SPEC.seed,
                          DEFAULT_SPEC.holdout_fraction)
    return (marked.groupBy(F.col("horizon").cast("int").alias("horizon"), "part")
            .agg(F.count(F.lit(1)).alias("rows")))


def stratified_splits(spark: SparkSession, base: str) -> DataFrame:
    """Rows per horizon, trial, label and part of the ten stratified splits."""
    spec = DEFAULT_SPEC
    rows, _ = study_rows(build_snapshots(Inputs(spark, base).long()), spec.lasso_dropped)
    rest = mark_holdout(rows.checkpoint(eager=True), spec.seed, spec.holdout_fraction) \
        .checkpoint(eager=True).where(F.col("part") == "rest").drop("part")
    split = mark_trials(rest, spec.seed, spec.trials, spec.train_fraction)
    return (split.groupBy(F.col("horizon").cast("int").alias("horizon"),
                          F.col("trial").cast("int").alias("trial"),
                          (F.col("y") == 1).alias("label"), "part")
            .agg(F.count(F.lit(1)).alias("rows")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Rows per horizon 0..7 and part of one unstratified 80/20 split
    (test size rounded up); the study input keeps NonMinority."""
    spec = DEFAULT_SPEC
    drop = tuple(c for c in spec.lasso_dropped if c != "NonMinority")
    rows, _ = study_rows(build_snapshots(Inputs(spark, base).long()), drop, range(8))
    split = exact_split(rows.checkpoint(eager=True), ["horizon"], IDS, spec.seed, F.lit("tts"), 0.2, "ceil", "test",
                        "train")
    return (split.groupBy(F.col("horizon").cast("int").alias("horizon"), "part")
            .agg(F.count(F.lit(1)).alias("rows")))


def lasso_study(spark: SparkSession, base: str) -> DataFrame:
    """Test metrics per horizon, trial and metric of the lasso study."""
    fit = study_for(spark, base)
    test = fit.scored(fit.trials.where(F.col("part") == "test"))
    return assessments(test, ["horizon", "trial"]).select(
        F.col("horizon").cast("int").alias("trimester"), F.col("trial").cast("int").alias("trial"),
        "vari", "val")


def cv_lasso_path(spark: SparkSession, base: str) -> DataFrame:
    """lambda_max, lambda_min and lambda_1se per horizon and trial."""
    fit = study_for(spark, base)
    data = [(int(g // 1000), int(g % 1000), float(r["lambda_max"]), float(r["lambda_min"]),
             float(r["lambda_1se"])) for g, r in fit.fits.items()]
    return spark.createDataFrame(data, "horizon int, trial int, lambda_max double, "
                                       "lambda_min double, lambda_1se double")


def coefficient_rows(fit: StudyFit, which: str = "beta_1se") -> DataFrame:
    data = []
    for g, r in fit.fits.items():
        for name, v in zip(fit.names, r[which][1:]):
            data.append((int(g // 1000), int(g % 1000), name, None if v == 0 else float(v)))
    return fit.spark.createDataFrame(data, "trimester int, trial int, feature string, "
                                           "coefficient double")


def lasso_coefficient_table(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients per horizon, trial and feature at lambda_1se (zeros null)."""
    return coefficient_rows(study_for(spark, base))


def validation_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Percent correct of the trial-1 model on each horizon's validation part."""
    fit = study_for(spark, base)
    val = fit.scored(fit.rows.where(F.col("part") == "validation"), trial=1)
    acc = val.groupBy("horizon").agg(
        (F.avg((F.col("predicted_boolean") == F.col("y")).cast("double")) * 100)
        .alias("validation_set_accuracy"))
    horizons = fit.rows.select("horizon").distinct()
    return horizons.join(acc, "horizon", "left").select(
        F.col("horizon").cast("int").alias("trimester"), "validation_set_accuracy")


def scored_everyone(spark: SparkSession, base: str) -> DataFrame:
    """Every study row scored by the trial-1 model, distinct."""
    fit = study_for(spark, base)
    s = fit.scored(fit.rows, trial=1)
    return s.select(F.col("horizon").cast("int").alias("trimester"), "patient_id",
                    F.col("episode_id").cast("int").alias("patient_episode"), "predicted_prob",
                    "predicted_boolean", "actual_boolean").distinct()


def test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Test-part predictions of every trial."""
    fit = study_for(spark, base)
    s = fit.scored(fit.trials.where(F.col("part") == "test"))
    return s.select(F.col("horizon").cast("int").alias("trimester"), "trial", "patient_id",
                    F.col("episode_id").cast("int").alias("patient_episode"), "predicted_prob",
                    "predicted_boolean", "actual_boolean")


def study_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Threshold sweep over test predictions pooled across trials."""
    return M.threshold_sweep(test_predictions(spark, base), ["trimester"])


def study_metrics_wide(spark: SparkSession, base: str) -> DataFrame:
    """Test metrics with one column per metric, one row per horizon and trial."""
    return pivot_values(lasso_study(spark, base), ["trimester", "trial"], "vari", "val", ASSESSED)


def screening_ablation_study(spark: SparkSession, base: str) -> DataFrame:
    """Horizon-3 study without the two screening flags: three trials, test
    metrics at lambda_min."""
    fit = study_for(spark, base, ablation=True)
    test = fit.scored(fit.trials.where(F.col("part") == "test"), which="beta_min")
    return assessments(test, ["trial"]).select(F.col("trial").cast("int").alias("trial"), "vari",
                                                "val")


def screening_ablation_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the screening ablation at lambda_1se (zeros null)."""
    return coefficient_rows(study_for(spark, base, ablation=True))


def screening_ablation_validation(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out percent correct of the ablation's trial-1 model (lambda_1se)."""
    fit = study_for(spark, base, ablation=True)
    val = fit.scored(fit.rows.where(F.col("part") == "validation"), trial=1)
    return val.agg((F.avg((F.col("predicted_boolean") == F.col("y")).cast("double")) * 100)
                   .alias("validation_set_accuracy"))


def write_study(spark: SparkSession, base: str, out: str) -> dict:
    """Writes every output of the study, replacing earlier ones."""
    import os
    from ..sources.sinks import write_table
    tables = {"assessments": lasso_study, "assessments_wide": study_metrics_wide,
              "coefficients": lasso_coefficient_table, "sweep": study_threshold_sweep,
              "test_predictions": test_predictions, "validation_accuracy": validation_accuracy,
              "individual_predictions": scored_everyone}
    return {k: write_table(f(spark, base), os.path.join(out, k)) for k, f in tables.items()}
