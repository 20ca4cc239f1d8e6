"""Evaluation reports over scored episodes, trial metrics and coefficients.

These read the study's result tables (``episode_predictions``,
``lasso_assessments``, ``lasso_coefficients``) and the cohort tables for the
demographic audit.  Everything is a grouped aggregate; the audit's
patient-level join is computed from per-patient counts so a patient with
many episodes never produces a pair of rows per episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.joins import small_side
from ..operators.stats import biweight_mean, box_summary, chi_square
from .long import Inputs
from .wide import build_wide

H = ["trimester"]
FIXED_BASE_RATE = 88.0
COMPARISONS = (("FN_TN", ("false_negatives", "true_negatives")),
               ("FN_FP", ("false_negatives", "false_positives")))
AUDIT_GROUPS = ("black", "white")
AUDIT_HORIZON = 3
TRAJECTORY_HORIZON = 8
TRAJECTORY_MINIMUM = 0.15


def _predictions(spark, base):
    return Inputs(spark, base)("episode_predictions")


def _confusion(spark, base):
    return M.confusion_matrix(_predictions(spark, base), H)


def outcome_types(spark: SparkSession, base: str) -> DataFrame:
    """Each scored prediction labelled as a true/false positive/negative."""
    p = _predictions(spark, base)
    return p.withColumn("outcome_type", M.outcome_type())


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """The four confusion counts per horizon, zeros included."""
    return _confusion(spark, base)


def prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of correct hard predictions per horizon."""
    return M.accuracy(_confusion(spark, base), H)


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """PCC, hard AUC, sensitivity, specificity, F-score, type I/II error."""
    return M.binary_metrics(_confusion(spark, base), H)


def predictive_values(spark: SparkSession, base: str) -> DataFrame:
    """PPV and NPV, and the variant taking class 0 as the event."""
    return M.predictive_values(_confusion(spark, base), H)


def brier_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared and mean absolute error of the probabilities."""
    return M.brier_score(_predictions(spark, base), H)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and error rates at 51 cut-offs per horizon."""
    return M.threshold_sweep(_predictions(spark, base), H)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return M.classification_report(_confusion(spark, base), H)


def sweep_cells_by_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """The sweep pivoted: one row per horizon and cell, 51 counts by cut-off."""
    sweep = M.threshold_sweep(_predictions(spark, base), H)
    cells = F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("count"))
                      for c in M.CELLS])
    long = sweep.select(*H, "i", F.inline(cells))
    return (long.groupBy(*H, "cell")
            .agg(F.array_sort(F.collect_list(F.struct("i", "count"))).alias("s"))
            .select(*H, "cell", F.transform("s", lambda x: x["count"]).alias("cutoff_counts")))


def _assessments(spark, base):
    return Inputs(spark, base)("lasso_assessments")


def mean_metric_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each test metric across trials, per horizon."""
    return _assessments(spark, base).groupBy(*H, "vari").agg(
        F.avg("val").alias("mean_val"), F.count("val").alias("trials"))


def _biweight_pcc(spark, base):
    a = _assessments(spark, base).where(F.col("vari") == "PCC")
    return biweight_mean(a, "val", H).withColumnRenamed("biweight", "biweight_pcc")


def biweight_pcc_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Tukey biweight robust mean of percent correct across trials."""
    return _biweight_pcc(spark, base)


def pcc_against_base_rate(spark: SparkSession, base: str) -> DataFrame:
    """Robust PCC minus a fixed 88% line and minus the majority-class PCC."""
    bw = _biweight_pcc(spark, base)
    y = F.col("actual_boolean")
    maj = _predictions(spark, base).groupBy(*H).agg(
        (F.greatest(F.avg(y.cast("double")), F.avg((~y).cast("double"))) * 100)
        .alias("majority_pcc"))
    return bw.join(maj, H, "left").select(
        *H, "biweight_pcc", (F.col("biweight_pcc") - FIXED_BASE_RATE).alias("over_fixed"),
        "majority_pcc", (F.col("biweight_pcc") - F.col("majority_pcc")).alias("over_majority"),
        (F.col("trimester") <= 3).alias("prenatal"))


def metrics_by_trial_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per horizon and metric with every trial's value side by side
    (trials of the horizon in ascending order; missing values null)."""
    a = _assessments(spark, base).distinct()
    trials = a.groupBy(*H).agg(F.array_sort(F.collect_set("trial")).alias("trials"))
    vals = a.groupBy(*H, "vari").agg(
        F.map_from_entries(F.collect_list(F.struct("trial", "val"))).alias("m"))
    return vals.join(trials, H, "inner").select(
        *H, "vari", "trials",
        F.transform("trials", lambda t: F.try_element_at(F.col("m"), t)).alias("trial_values"))


def _coefficients(spark, base):
    return Inputs(spark, base)("lasso_coefficients")


def coefficient_box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outliers of each feature's coefficients."""
    return box_summary(_coefficients(spark, base), "coefficient", ["feature"])


def coefficient_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """Mean coefficient per horizon of features reaching 0.15 at horizon 8
    (a coefficient the fit set to zero counts as 0)."""
    c = _coefficients(spark, base).withColumn("coefficient",
                                              F.coalesce("coefficient", F.lit(0.0)))
    selected = (c.where(F.col("trimester") == TRAJECTORY_HORIZON).groupBy("feature")
                .agg(F.avg("coefficient").alias("m"))
                .where(F.col("m") >= TRAJECTORY_MINIMUM).select("feature"))
    return (c.join(small_side(selected), "feature", "left_semi")
            .groupBy("feature", *H).agg(F.avg("coefficient").alias("mean_coefficient")))


def race_contingency(predictions: DataFrame, wide: DataFrame,
                     horizon: int = AUDIT_HORIZON) -> DataFrame:
    """Error types of one horizon's predictions by race, for each comparison.

    The predictions are joined to every wide row of the same patient, as the
    audit defines; the count of a (race, type) cell is therefore the sum over
    patients of (predictions of that type) x (wide rows of that race), which
    is what is computed, from per-patient counts."""
    pred = (predictions.where(F.col("trimester") == horizon)
            .groupBy("patient_id", M.outcome_type().alias("outcome_type"))
            .agg(F.count(F.lit(1)).alias("a")))
    races = (wide.where(F.col("race").isin(*AUDIT_GROUPS))
             .groupBy("patient_id", "race").agg(F.count(F.lit(1)).alias("b")))
    cells = (pred.join(races, "patient_id", "inner")
             .groupBy("race", "outcome_type").agg(F.sum(F.col("a") * F.col("b")).alias("n")))
    grid_rows = [(comp, race, t) for comp, types in COMPARISONS for race in AUDIT_GROUPS
                 for t in types]
    spark = predictions.sparkSession
    grid = spark.createDataFrame(grid_rows, "comparison string, race string, outcome_type string")
    table = grid.join(cells, ["race", "outcome_type"], "left") \
        .select("comparison", "race", "outcome_type",
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return table


def race_outcome_contingency(spark: SparkSession, base: str) -> DataFrame:
    """Horizon-3 error types by race, as counts and shares of each table."""
    inp = Inputs(spark, base)
    table = race_contingency(inp("episode_predictions"), build_wide(inp.long()))
    from pyspark.sql import Window
    total = F.sum("n").over(Window.partitionBy("comparison"))
    return table.withColumn("share", M.ratio(F.col("n"), total))


def race_error_audit(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test (Yates-corrected) of race x error type per comparison."""
    inp = Inputs(spark, base)
    table = race_contingency(inp("episode_predictions"), build_wide(inp.long()))
    return chi_square(table, ["comparison"], "race", "outcome_type")
