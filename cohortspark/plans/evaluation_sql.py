"""DuckDB SQL stating what the evaluation queries return."""

from .wide_sql import WIDE_CTES

_OT = """
ot AS (
  SELECT *, CASE WHEN predicted_boolean = 1 AND actual_boolean THEN 'true_positives'
                 WHEN predicted_boolean = 1 AND NOT actual_boolean THEN 'false_positives'
                 WHEN predicted_boolean <> 1 AND actual_boolean THEN 'false_negatives'
                 WHEN predicted_boolean <> 1 AND NOT actual_boolean THEN 'true_negatives'
            END AS outcome_type
  FROM episode_predictions
),
cm AS (
  SELECT trimester,
    count(*) FILTER (WHERE outcome_type = 'true_negatives') AS true_negatives,
    count(*) FILTER (WHERE outcome_type = 'false_negatives') AS false_negatives,
    count(*) FILTER (WHERE outcome_type = 'false_positives') AS false_positives,
    count(*) FILTER (WHERE outcome_type = 'true_positives') AS true_positives
  FROM ot GROUP BY trimester
),
cmn AS (
  SELECT *, true_negatives + false_negatives + false_positives + true_positives AS N FROM cm
)"""

_BASE = "WITH " + _OT

OUTCOME_TYPES_SQL = _BASE + "\nSELECT * FROM ot"
CONFUSION_COUNTS_SQL = _BASE + "\nSELECT * FROM cmn"
PREDICTION_ACCURACY_SQL = _BASE + """
SELECT trimester, (true_positives + true_negatives) / nullif(N, 0) AS accuracy FROM cmn"""

_METRICS = """,
m AS (
  SELECT trimester, 100.0 * (true_positives + true_negatives) / nullif(N, 0) AS PCC,
    true_positives / nullif(true_positives + false_negatives, 0) AS sens,
    true_negatives / nullif(true_negatives + false_positives, 0) AS spec,
    2.0 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f
  FROM cmn
)"""

BINARY_METRICS_SQL = _BASE + _METRICS + """
SELECT trimester, 'PCC' AS vari, PCC AS val FROM m
UNION ALL SELECT trimester, 'AUC', (sens + spec) / 2 FROM m
UNION ALL SELECT trimester, 'Sensitivity', sens FROM m
UNION ALL SELECT trimester, 'Specificity', spec FROM m
UNION ALL SELECT trimester, 'FScore', f FROM m
UNION ALL SELECT trimester, 'TypeIError', 1 - spec FROM m
UNION ALL SELECT trimester, 'TypeIIError', 1 - sens FROM m"""

PREDICTIVE_VALUES_SQL = _BASE + """
SELECT trimester, true_positives / nullif(true_positives + false_positives, 0) AS PPV,
  true_negatives / nullif(true_negatives + false_negatives, 0) AS NPV,
  true_negatives / nullif(true_negatives + false_negatives, 0) AS PPV_event0,
  true_positives / nullif(true_positives + false_positives, 0) AS NPV_event0
FROM cmn"""

BRIER_SCORE_SQL = """
SELECT trimester, avg(pow(predicted_prob - CAST(actual_boolean AS DOUBLE), 2)) AS brier,
  avg(abs(predicted_prob - CAST(actual_boolean AS DOUBLE))) AS mean_abs_error
FROM episode_predictions GROUP BY trimester"""

_SWEEP = """
cut AS (SELECT CAST(range AS INTEGER) AS i, CAST(range AS DOUBLE) * CAST(0.02 AS DOUBLE) AS prob_cutoff FROM range(0, 51)),
sw AS (
  SELECT p.trimester, c.i, c.prob_cutoff,
    count(*) FILTER (WHERE p.predicted_prob < c.prob_cutoff AND p.actual_boolean) AS false_negatives,
    count(*) FILTER (WHERE p.predicted_prob >= c.prob_cutoff AND NOT p.actual_boolean) AS false_positives,
    count(*) FILTER (WHERE p.predicted_prob < c.prob_cutoff AND NOT p.actual_boolean) AS true_negatives,
    count(*) FILTER (WHERE p.predicted_prob >= c.prob_cutoff AND p.actual_boolean) AS true_positives,
    count(*) AS N
  FROM episode_predictions p, cut c GROUP BY ALL
)"""

THRESHOLD_SWEEP_SQL = "WITH " + _SWEEP + """
SELECT *, false_positives / nullif(false_positives + true_negatives, 0) AS FPR,
  true_positives / nullif(true_positives + false_negatives, 0) AS TPR,
  false_positives / nullif(N, 0) AS fp_share, 1 - false_positives / nullif(N, 0) AS one_minus_fp_share
FROM sw"""

SWEEP_CELLS_BY_CUTOFF_SQL = "WITH " + _SWEEP + """
SELECT trimester, 'false_negatives' AS cell, list(false_negatives ORDER BY i) AS cutoff_counts FROM sw GROUP BY trimester
UNION ALL SELECT trimester, 'false_positives', list(false_positives ORDER BY i) FROM sw GROUP BY trimester
UNION ALL SELECT trimester, 'true_negatives', list(true_negatives ORDER BY i) FROM sw GROUP BY trimester
UNION ALL SELECT trimester, 'true_positives', list(true_positives ORDER BY i) FROM sw GROUP BY trimester"""

CLASSIFICATION_REPORT_SQL = _BASE + """,
c AS (
  SELECT trimester, N,
    coalesce(true_negatives / nullif(true_negatives + false_negatives, 0), 0) AS p0,
    coalesce(true_negatives / nullif(true_negatives + false_positives, 0), 0) AS r0,
    coalesce(2.0 * true_negatives / nullif(2 * true_negatives + false_negatives + false_positives, 0), 0) AS f0,
    true_negatives + false_positives AS s0,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS p1,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS r1,
    coalesce(2.0 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1,
    true_positives + false_negatives AS s1,
    coalesce((true_positives + true_negatives) / nullif(N, 0), 0) AS acc
  FROM cmn
)
SELECT trimester, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c
UNION ALL SELECT trimester, '1', p1, r1, f1, s1 FROM c
UNION ALL SELECT trimester, 'accuracy', NULL, NULL, acc, N FROM c
UNION ALL SELECT trimester, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, N FROM c
UNION ALL SELECT trimester, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(N, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(N, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(N, 0), 0), N FROM c"""

MEAN_METRIC_BY_HORIZON_SQL = """
SELECT trimester, vari, avg(val) AS mean_val, count(val) AS trials
FROM lasso_assessments GROUP BY ALL"""

_BIWEIGHT = """
x AS (SELECT trimester, val AS x FROM lasso_assessments WHERE vari = 'PCC' AND val IS NOT NULL),
m AS (SELECT trimester, median(x) AS m FROM x GROUP BY trimester),
mad AS (SELECT x.trimester, median(abs(x.x - m.m)) AS mad FROM x JOIN m USING (trimester) GROUP BY 1),
u AS (SELECT x.trimester, x.x, (x.x - m.m) / (9 * mad.mad + 1e-6) AS u
      FROM x JOIN m USING (trimester) JOIN mad USING (trimester)),
bw AS (
  SELECT trimester,
    sum(CASE WHEN abs(u) < 1 THEN pow(1 - u * u, 2) ELSE 0 END * x)
      / nullif(sum(CASE WHEN abs(u) < 1 THEN pow(1 - u * u, 2) ELSE 0 END), 0) AS biweight_pcc
  FROM u GROUP BY trimester
)"""

BIWEIGHT_PCC_BY_HORIZON_SQL = "WITH " + _BIWEIGHT + "\nSELECT * FROM bw"

PCC_AGAINST_BASE_RATE_SQL = "WITH " + _BIWEIGHT + """,
maj AS (
  SELECT trimester, 100 * greatest(avg(CAST(actual_boolean AS DOUBLE)),
                                   avg(CAST(NOT actual_boolean AS DOUBLE))) AS majority_pcc
  FROM episode_predictions GROUP BY trimester
)
SELECT bw.trimester, biweight_pcc, biweight_pcc - 88 AS over_fixed, majority_pcc,
  biweight_pcc - majority_pcc AS over_majority, bw.trimester <= 3 AS prenatal
FROM bw LEFT JOIN maj USING (trimester)"""

METRICS_BY_TRIAL_WIDE_SQL = """
WITH a AS (SELECT DISTINCT * FROM lasso_assessments),
t AS (SELECT DISTINCT trimester, trial FROM a),
v AS (SELECT DISTINCT trimester, vari FROM a)
SELECT v.trimester, v.vari, list(t.trial ORDER BY t.trial) AS trials,
       list(a.val ORDER BY t.trial) AS trial_values
FROM v JOIN t USING (trimester)
LEFT JOIN a ON a.trimester = v.trimester AND a.vari = v.vari AND a.trial = t.trial
GROUP BY v.trimester, v.vari"""

COEFFICIENT_BOX_SUMMARY_SQL = """
WITH q AS (
  SELECT feature, count(coefficient) AS n,
    quantile_cont(coefficient, 0.25) AS q1, quantile_cont(coefficient, 0.5) AS median,
    quantile_cont(coefficient, 0.75) AS q3
  FROM lasso_coefficients GROUP BY feature
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.n, f.q1, f.median, f.q3,
  min(c.coefficient) FILTER (WHERE c.coefficient >= f.lo) AS lower_whisker,
  max(c.coefficient) FILTER (WHERE c.coefficient <= f.hi) AS upper_whisker,
  count(c.coefficient) FILTER (WHERE c.coefficient < f.lo OR c.coefficient > f.hi) AS outliers
FROM f LEFT JOIN lasso_coefficients c ON c.feature = f.feature AND c.coefficient IS NOT NULL
GROUP BY f.feature, f.n, f.q1, f.median, f.q3"""

COEFFICIENT_TRAJECTORIES_SQL = """
WITH c AS (SELECT trimester, trial, feature, coalesce(coefficient, 0) AS coefficient
           FROM lasso_coefficients),
s AS (SELECT feature FROM c WHERE trimester = 8 GROUP BY feature HAVING avg(coefficient) >= 0.15)
SELECT feature, trimester, avg(coefficient) AS mean_coefficient
FROM c WHERE feature IN (SELECT feature FROM s) GROUP BY ALL"""

_RACE = "," + _OT + """,
pairs AS (
  SELECT w.race, o.outcome_type FROM ot o JOIN wide_x w ON o.patient_id = w.patient_id
  WHERE o.trimester = 3 AND w.race IN ('black', 'white')
),
grid AS (
  SELECT * FROM (VALUES ('FN_TN', 'false_negatives'), ('FN_TN', 'true_negatives'),
                        ('FN_FP', 'false_negatives'), ('FN_FP', 'false_positives')) g(comparison, outcome_type),
                (VALUES ('black'), ('white')) r(race)
),
tab AS (
  SELECT g.comparison, g.race, g.outcome_type,
    (SELECT count(*) FROM pairs p WHERE p.race = g.race AND p.outcome_type = g.outcome_type) AS n
  FROM grid g
)"""

RACE_OUTCOME_CONTINGENCY_SQL = WIDE_CTES + _RACE + """
SELECT *, n / nullif(sum(n) OVER (PARTITION BY comparison), 0) AS share FROM tab"""

RACE_ERROR_AUDIT_SQL = WIDE_CTES + _RACE + """,
e AS (
  SELECT *, sum(n) OVER (PARTITION BY comparison, race) AS rt,
    sum(n) OVER (PARTITION BY comparison, outcome_type) AS ct,
    sum(n) OVER (PARTITION BY comparison) AS nt FROM tab
),
t AS (
  SELECT comparison, CAST(sum(n) AS BIGINT) AS n,
    CASE WHEN min(least(rt, ct)) > 0 THEN
      sum(pow(abs(n - rt * ct / nt) - least(0.5, abs(n - rt * ct / nt)), 2) / (rt * ct / nt)) END
      AS chi_square
  FROM e GROUP BY comparison
)
SELECT comparison, n, chi_square, erfc_sqrt_half(chi_square) AS p_value FROM t"""
