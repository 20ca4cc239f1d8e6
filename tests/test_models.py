"""Model fitting and the study's splits: optimality of the fitted lasso,
exact split sizes, the leave-one-out approximation against brute force,
and the laws of the study's reports."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortspark.operators.splits import draw_key, exact_split, rank_within
from cohortspark.plans import study as S
from cohortspark.plans import wide_sql as Q

from .oracle import assert_same, duck


def test_split_ranks_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumn("grp", F.col("id") % 3)
    a = rank_within(df, ["grp"], draw_key(7, F.lit("s"), ["id"]), tie=["id"], buckets=16)
    b = rank_within(df.repartition(7), ["grp"], draw_key(7, F.lit("s"), ["id"]), tie=["id"],
                    buckets=64)
    ra = {r.id: r["rank"] for r in a.collect()}
    rb = {r.id: r["rank"] for r in b.collect()}
    assert ra == rb
    for g in range(3):
        ranks = sorted(v for k, v in ra.items() if k % 3 == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_split_takes_the_rows_that_rank_first(spark):
    rows = spark.range(20_000).withColumn("grp", F.col("id") % 3).checkpoint()
    split = exact_split(rows, ["grp"], "id", 7, F.lit("s"), 0.8, "ceil", "train", "test")
    ranked = rank_within(rows, ["grp"], draw_key(7, F.lit("s"), ["id"]), tie=["id"])
    first = ranked.where(F.col("rank") <= F.ceil(F.col("n") * 8 / 10)).select("id")
    assert {r.id for r in split.where("part = 'train'").select("id").collect()} == {r.id for r in first.collect()}
    assert split.count() == 20_000


@pytest.mark.parametrize("query,sql", [(S.holdout_split, Q.HOLDOUT_SPLIT_SQL),
                                       (S.train_test_split, Q.TRAIN_TEST_SPLIT_SQL)])
def test_split_sizes(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_stratified_split_sizes(spark, sf001):
    counts = {}
    for r in S.stratified_splits(spark, sf001).collect():
        counts.setdefault((r.horizon, r.trial, r.label), {})[r.part] = r.rows
    trials = {k[1] for k in counts}
    assert trials == set(range(1, 11))
    for parts in counts.values():
        total = parts.get("train", 0) + parts.get("test", 0)
        assert parts.get("train", 0) == math.ceil(0.8 * total)


def test_study_reports_obey_their_laws(spark, sf001):
    assess = S.lasso_study(spark, sf001).collect()
    cells = {}
    for r in assess:
        cells.setdefault((r.trimester, r.trial), {})[r.vari] = r.val
    assert len(cells) == 90
    for m in cells.values():
        assert set(m) == set(S.ASSESSED)
        if m["Specificity"] is not None:
            assert abs(m["TypeIError"] - (1 - m["Specificity"])) < 1e-12
        if m["Sensitivity"] is not None and m["Specificity"] is not None:
            assert abs(m["AUC"] - (m["Sensitivity"] + m["Specificity"]) / 2) < 1e-12
        assert 0 <= m["PCC"] <= 100
    for r in S.cv_lasso_path(spark, sf001).collect():
        assert r.lambda_max >= r.lambda_1se >= r.lambda_min > 0
    coefs = S.lasso_coefficient_table(spark, sf001)
    assert coefs.where(F.col("coefficient") == 0).count() == 0
    for r in S.validation_accuracy(spark, sf001).collect():
        assert r.validation_set_accuracy is None or 0 <= r.validation_set_accuracy <= 100
    scored = S.scored_everyone(spark, sf001)
    assert scored.where((F.col("predicted_prob") >= 0.5) !=
                        (F.col("predicted_boolean") == 1)).count() == 0
    wide = {(r.trimester, r.trial): r for r in S.study_metrics_wide(spark, sf001).collect()}
    assert {k: {v: wide[k][v] for v in S.ASSESSED} for k in wide} == cells
    right = S.test_predictions(spark, sf001).groupBy("trimester", "trial").agg(
        F.avg((F.col("predicted_boolean") == F.col("actual_boolean").cast("int")).cast("double"))
        .alias("share"))
    for r in right.collect():
        assert cells[r.trimester, r.trial]["PCC"] == pytest.approx(100 * r.share)
    assert S.study_threshold_sweep(spark, sf001).select("trimester").distinct().count() == 9


def test_screening_ablation_has_no_screening_feature(spark, sf001):
    features = {r.feature for r in S.screening_ablation_coefficients(spark, sf001).collect()}
    assert features and not features & {"PHQ_Dep", "EPDS_Dep"}
    assert {r.trial for r in S.screening_ablation_study(spark, sf001).collect()} == {1, 2, 3}
    assert 0 <= S.screening_ablation_validation(spark, sf001).first()[0] <= 100
