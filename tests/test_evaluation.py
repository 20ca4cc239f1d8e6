"""Evaluation queries against their DuckDB statements."""

import math

import pytest

from cohortspark.plans import evaluation as E
from cohortspark.plans import evaluation_sql as Q

from .oracle import assert_same, duck

CASES = [
    (E.outcome_types, Q.OUTCOME_TYPES_SQL),
    (E.confusion_counts, Q.CONFUSION_COUNTS_SQL),
    (E.prediction_accuracy, Q.PREDICTION_ACCURACY_SQL),
    (E.binary_metrics, Q.BINARY_METRICS_SQL),
    (E.predictive_values, Q.PREDICTIVE_VALUES_SQL),
    (E.brier_score, Q.BRIER_SCORE_SQL),
    (E.threshold_sweep, Q.THRESHOLD_SWEEP_SQL),
    (E.sweep_cells_by_cutoff, Q.SWEEP_CELLS_BY_CUTOFF_SQL),
    (E.classification_report, Q.CLASSIFICATION_REPORT_SQL),
    (E.mean_metric_by_horizon, Q.MEAN_METRIC_BY_HORIZON_SQL),
    (E.biweight_pcc_by_horizon, Q.BIWEIGHT_PCC_BY_HORIZON_SQL),
    (E.pcc_against_base_rate, Q.PCC_AGAINST_BASE_RATE_SQL),
    (E.metrics_by_trial_wide, Q.METRICS_BY_TRIAL_WIDE_SQL),
    (E.coefficient_box_summary, Q.COEFFICIENT_BOX_SUMMARY_SQL),
    (E.coefficient_trajectories, Q.COEFFICIENT_TRAJECTORIES_SQL),
    (E.race_outcome_contingency, Q.RACE_OUTCOME_CONTINGENCY_SQL),
    (E.race_error_audit, Q.RACE_ERROR_AUDIT_SQL),
]


def _con(base):
    con = duck(base)
    con.create_function("erfc_sqrt_half",
                        lambda x: None if x is None else math.erfc(math.sqrt(x / 2)),
                        ["DOUBLE"], "DOUBLE", null_handling="special")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), _con(base), sql)


def test_sweep_has_every_cutoff(spark, sf001):
    rows = E.threshold_sweep(spark, sf001).collect()
    by_h = {}
    for r in rows:
        by_h.setdefault(r.trimester, set()).add(r.i)
        assert r.false_negatives + r.false_positives + r.true_negatives + r.true_positives == r.N
    assert all(v == set(range(51)) for v in by_h.values())
