"""Evaluation of scored predictions: confusion counts and the metrics
derived from them, threshold sweeps and per-class reports.

Every metric is one aggregate over the scored rows grouped by ``by``, so the
scored table is scanned once per metric family and only per-group counts
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = ("true_negatives", "false_negatives", "false_positives", "true_positives")


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def outcome_type(predicted="predicted_boolean", actual="actual_boolean") -> Column:
    """'true_positives', 'false_positives', 'false_negatives' or
    'true_negatives' from a 0/1 prediction and a boolean truth."""
    p, a = _c(predicted) == 1, _c(actual)
    return (F.when(p & a, "true_positives").when(p & ~a, "false_positives")
            .when(~p & a, "false_negatives").when(~p & ~a, "true_negatives"))


def confusion_matrix(df: DataFrame, by, predicted="predicted_boolean",
                     actual="actual_boolean") -> DataFrame:
    """The four confusion counts per group, zeros included, and their sum N."""
    t = outcome_type(predicted, actual)
    counts = [F.count_if(t == cell).cast("long").alias(cell) for cell in CELLS]
    out = df.groupBy(*by).agg(*counts)
    return out.withColumn("N", sum((F.col(c) for c in CELLS), F.lit(0)).cast("long"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is 0 (or null)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def binary_metric_columns(tp="true_positives", tn="true_negatives", fp="false_positives",
                          fn="false_negatives", n="N") -> dict:
    """Standard metrics of a confusion matrix with class 1 as the event."""
    tp, tn, fp, fn, n = map(F.col, (tp, tn, fp, fn, n))
    sens = ratio(tp, tp + fn)
    spec = ratio(tn, tn + fp)
    return {
        "PCC": ratio((tp + tn) * 100, n),
        "AUC": (sens + spec) / 2,
        "Sensitivity": sens,
        "Specificity": spec,
        "FScore": ratio(2 * tp, 2 * tp + fp + fn),
        "TypeIError": 1 - spec,
        "TypeIIError": 1 - sens,
    }


def binary_metrics(confusion: DataFrame, by) -> DataFrame:
    """Metric rows ``(by..., vari, val)`` from a confusion table."""
    cols = binary_metric_columns()
    pairs = F.array(*[F.struct(F.lit(k).alias("vari"), v.alias("val")) for k, v in cols.items()])
    return confusion.select(*by, F.inline(pairs))


def predictive_values(confusion: DataFrame, by) -> DataFrame:
    """PPV and NPV with class 1 as the event, and the swapped variant that
    takes class 0 as the event."""
    tp, tn, fp, fn = (F.col(c) for c in ("true_positives", "true_negatives", "false_positives",
                                          "false_negatives"))
    return confusion.select(*by, ratio(tp, tp + fp).alias("PPV"), ratio(tn, tn + fn).alias("NPV"),
                            ratio(tn, tn + fn).alias("PPV_event0"),
                            ratio(tp, tp + fp).alias("NPV_event0"))


def accuracy(confusion: DataFrame, by, name: str = "accuracy") -> DataFrame:
    return confusion.select(*by, ratio(F.col("true_positives") + F.col("true_negatives"),
                                       F.col("N")).alias(name))


def brier_score(df: DataFrame, by, probability="predicted_prob",
                actual="actual_boolean") -> DataFrame:
    """Mean squared and mean absolute error of probabilities."""
    y = _c(actual).cast("double")
    err = _c(probability) - y
    return df.groupBy(*by).agg(F.avg(err * err).alias("brier"),
                               F.avg(F.abs(err)).alias("mean_abs_error"))


def cutoff_grid(steps: int = 50):
    """Cut-offs i * (1/steps) as doubles computed like ``i * 0.02``."""
    step = 1.0 / steps
    return [i * step for i in range(steps + 1)]


def threshold_sweep(df: DataFrame, by, probability="predicted_prob", actual="actual_boolean",
                    steps: int = 50) -> DataFrame:
    """Confusion counts at every cut-off (positive when p >= cut-off).

    Each row is counted once, at the highest cut-off it reaches (found by
    comparing with the cut-off list, not by division, so rows equal to a
    cut-off land on it exactly); cumulative sums from the top give the
    positives at every cut-off.  Only per-(group, cut-off) counts are
    shuffled.
    """
    cuts = cutoff_grid(steps)
    arr = F.array(*[F.lit(c) for c in cuts])
    p = _c(probability)
    top = F.size(F.filter(arr, lambda c: p >= c)) - 1
    y = _c(actual)
    per = df.groupBy(*by, top.alias("i")).agg(
        F.count_if(y).cast("long").alias("pos"), F.count_if(~y).cast("long").alias("neg"))
    groups = df.select(*by).distinct()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    totals = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Nn"))
    w = Window.partitionBy(*by).orderBy(F.col("i").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (grid.join(per.where(F.col("i") >= 0), [*by, "i"], "left")
           .select(*by, "i", F.sum(F.coalesce("pos", F.lit(0))).over(w).alias("tp"),
                   F.sum(F.coalesce("neg", F.lit(0))).over(w).alias("fp")))
    out = cum.join(totals, list(by), "inner").select(
        *by, F.col("i").cast("int").alias("i"),
        (F.col("i").cast("double") * F.lit(1.0 / steps)).alias("prob_cutoff"),
        (F.col("P") - F.col("tp")).cast("long").alias("false_negatives"),
        F.col("fp").cast("long").alias("false_positives"),
        (F.col("Nn") - F.col("fp")).cast("long").alias("true_negatives"),
        F.col("tp").cast("long").alias("true_positives"),
        (F.col("P") + F.col("Nn")).cast("long").alias("N"))
    fp, tn, tp, fn, n = (F.col(c) for c in ("false_positives", "true_negatives",
                                             "true_positives", "false_negatives", "N"))
    share = ratio(fp, n)
    return out.select("*", ratio(fp, fp + tn).alias("FPR"), ratio(tp, tp + fn).alias("TPR"),
                      share.alias("fp_share"), (1 - share).alias("one_minus_fp_share"))


def classification_report(confusion: DataFrame, by) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and
    support-weighted means; a zero denominator gives 0."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("true_positives", "true_negatives",
                                             "false_positives", "false_negatives", "N"))

    def safe(num, den):
        return F.coalesce(ratio(num, den), F.lit(0.0))

    p1, r1, f1 = safe(tp, tp + fp), safe(tp, tp + fn), safe(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = safe(tn, tn + fn), safe(tn, tn + fp), safe(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    def weighted(a, b):
        return safe(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
            safe(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return confusion.select(*by, F.inline(rows))
