"""DuckDB SQL stating what the wide-stage and snapshot queries return."""

from ..spec import DEFAULT_SPEC
from .long_sql import LONG_CTES

_SPEC = DEFAULT_SPEC

_LONG_R = """,
long_r AS (
  SELECT * REPLACE (CASE WHEN vsacname = 'Emergency Visits' THEN 'EmergencyVisits'
                         ELSE vsacname END AS vsacname)
  FROM long
),
attrs AS (
  SELECT patient_id, episode_id,
    CASE WHEN count(Age) = count(*) THEN min(Age) END AS Age,
    min(FirstDepressionInd) AS FirstDepressionInd, min(FirstAbortedInd) AS FirstAbortedInd
  FROM long_r GROUP BY patient_id, episode_id
),
firstrow AS (
  SELECT * FROM (
    SELECT patient_id, episode_id, race, marital_status, hisp_latino_p, PHQ, EPDS,
      row_number() OVER (PARTITION BY patient_id, episode_id ORDER BY
        CASE codesystem WHEN 'ICD10CM' THEN 0 WHEN 'RXNORM' THEN 1 WHEN 'CPT' THEN 2 ELSE 3 END,
        coalesce(Trimester, 2147483647), race NULLS FIRST, marital_status NULLS FIRST,
        hisp_latino_p NULLS FIRST, PHQ NULLS FIRST, EPDS NULLS FIRST) AS rn
    FROM long_r) WHERE rn = 1
),
episode_attrs AS (
  SELECT a.patient_id, a.episode_id, a.Age, f.race, f.marital_status, f.hisp_latino_p, f.PHQ,
         f.EPDS, coalesce(f.PHQ >= 5, false) AS PHQ_Dep, coalesce(f.EPDS >= 14, false) AS EPDS_Dep,
         a.FirstDepressionInd, a.FirstAbortedInd
  FROM attrs a JOIN firstrow f USING (patient_id, episode_id)
),
pre_counts AS (
  SELECT patient_id, episode_id, vsacname, count(DISTINCT code) AS n
  FROM long_r WHERE Trimester BETWEEN 0 AND 3 GROUP BY ALL
),
post_counts AS (
  SELECT patient_id, episode_id,
    count(DISTINCT CASE WHEN vsacname = 'Depression' THEN code END) AS depression_codes,
    count(DISTINCT CASE WHEN vsacname = 'Sleep' THEN code END) AS sleep_codes
  FROM long_r WHERE Trimester >= 4 GROUP BY ALL
)"""


def _q(name):
    return '"' + name + '"'


def _pivot(source, keys):
    cols = ",\n    ".join(
        f"coalesce(sum(CASE WHEN vsacname = '{v}' THEN n END), 0) AS {_q(v)}"
        for v in _SPEC.vocabulary)
    return f"SELECT {keys},\n    {cols}\n  FROM {source} GROUP BY ALL"


def _folded(prefix=""):
    outputs = dict(_SPEC.folds)
    parts = []
    for name in _SPEC.features:
        ps = outputs.get(name, (name,))
        parts.append(" + ".join(f"{prefix}{_q(p)}" for p in ps) + f" AS {_q(name)}")
    return ",\n    ".join(parts)


_WIDE = _LONG_R + f""",
part1 AS (
  {_pivot('pre_counts', 'patient_id, episode_id')}
),
wide_x AS (
  SELECT e.patient_id, e.episode_id, e.Age, e.race, e.marital_status, e.hisp_latino_p,
    e.PHQ_Dep, e.EPDS_Dep,
    {_folded('p.')},
    p2.depression_codes + CAST(e.PHQ_Dep AS BIGINT) + CAST(e.EPDS_Dep AS BIGINT) AS Depression,
    p2.sleep_codes AS PostnatalSleep,
    coalesce(e.FirstDepressionInd < e.episode_id, false) AS PriorDepressionInd,
    coalesce(e.FirstAbortedInd < e.episode_id, false) AS PriorAbortiveOutcome,
    coalesce(e.race = 'white' AND e.hisp_latino_p = false, false) AS NonMinority,
    p2.depression_codes
  FROM episode_attrs e JOIN part1 p USING (patient_id, episode_id)
  JOIN post_counts p2 USING (patient_id, episode_id)
)"""

WIDE_CTES = LONG_CTES + _WIDE

EPISODE_ATTRIBUTES_SQL = WIDE_CTES + """
SELECT patient_id, episode_id, Age, race, marital_status, hisp_latino_p, PHQ, EPDS, PHQ_Dep,
       EPDS_Dep FROM episode_attrs"""

PRENATAL_CONCEPT_COUNTS_SQL = WIDE_CTES + "\nSELECT * FROM pre_counts"

POSTNATAL_OUTCOME_COUNTS_SQL = WIDE_CTES + "\nSELECT * FROM post_counts"

WIDE_TABLE_SQL = WIDE_CTES + "\nSELECT * EXCLUDE (depression_codes) FROM wide_x"

OUTCOME_SPLIT_COUNTS_SQL = WIDE_CTES + """
SELECT 'codes_only' AS measure, true AS positive, count(*) FILTER (WHERE depression_codes > 0) AS rows FROM wide_x
UNION ALL SELECT 'codes_only', false, count(*) FILTER (WHERE NOT depression_codes > 0) FROM wide_x
UNION ALL SELECT 'with_screening', true, count(*) FILTER (WHERE Depression > 0) FROM wide_x
UNION ALL SELECT 'with_screening', false, count(*) FILTER (WHERE NOT Depression > 0) FROM wide_x"""


def _frequency(column):
    return LONG_CTES + f""",
g AS (SELECT CAST({column} AS VARCHAR) AS value, count(*) AS count FROM deliv GROUP BY 1),
t AS (SELECT count(*) AS n FROM deliv)
SELECT value, false AS is_total, count, round(100.0 * count / n, 2) AS percent FROM g, t
UNION ALL SELECT 'TOTAL', true, n, round(100.0, 2) FROM t"""


DELIVERY_YEAR_FREQUENCY_SQL = _frequency("DLVRY_DT_YEAR")
RH_STATUS_FREQUENCY_SQL = _frequency("RH_STS")

# Snapshots the direct way: per horizon, rebuild the prenatal pivot over
# periods <= min(h, 3) and the postnatal rows over 4..h, then join labels.
_SNAP = f""",
horizons AS (SELECT CAST(range AS INTEGER) AS horizon FROM range(0, 9)),
snap_pre AS (
  SELECT h.horizon, l.patient_id, l.episode_id, l.vsacname, count(DISTINCT l.code) AS n
  FROM long_r l JOIN horizons h ON l.Trimester BETWEEN 0 AND least(h.horizon, 3)
  GROUP BY ALL
),
snap_part1 AS (
  {_pivot('snap_pre', 'horizon, patient_id, episode_id')}
),
snap_post AS (
  SELECT h.horizon, l.patient_id, l.episode_id,
         count(DISTINCT CASE WHEN l.vsacname = 'Sleep' THEN l.code END) AS PostnatalSleep
  FROM long_r l JOIN horizons h ON l.Trimester BETWEEN 4 AND h.horizon
  GROUP BY ALL
),
snap_features AS (
  SELECT p.horizon, p.patient_id, p.episode_id, {_folded('p.')},
         CASE WHEN p.horizon >= 4 THEN q.PostnatalSleep END AS PostnatalSleep
  FROM snap_part1 p LEFT JOIN snap_post q USING (horizon, patient_id, episode_id)
  WHERE p.horizon < 4 OR q.patient_id IS NOT NULL
),
priors AS (SELECT DISTINCT patient_id, FirstDepressionInd, FirstAbortedInd FROM long),
snap_episode AS (
  SELECT f.*, w.Age, w.race, w.marital_status, w.hisp_latino_p, w.Depression, w.PHQ_Dep,
         w.EPDS_Dep, pr.FirstDepressionInd, pr.FirstAbortedInd
  FROM snap_features f JOIN wide_x w USING (patient_id, episode_id)
  JOIN priors pr USING (patient_id)
),
snap_patient AS (
  SELECT f.horizon FROM snap_features f JOIN wide_x w ON f.patient_id = w.patient_id
)"""

SNAPSHOT_CTES = WIDE_CTES + _SNAP

SNAPSHOTS_BY_EPISODE_SQL = SNAPSHOT_CTES + f"""
SELECT horizon, patient_id, episode_id, Age, race, marital_status, hisp_latino_p, Depression,
  PHQ_Dep, EPDS_Dep, {", ".join(_q(f) for f in _SPEC.features)}, PostnatalSleep,
  coalesce(FirstDepressionInd < episode_id, false) AS PriorDepressionInd,
  coalesce(FirstAbortedInd < episode_id, false) AS PriorAbortiveOutcome,
  coalesce(race = 'white' AND hisp_latino_p = false, false) AS NonMinority
FROM snap_episode"""

SNAPSHOT_ROW_COUNTS_SQL = SNAPSHOT_CTES + """
SELECT h.horizon, 'patient' AS label_join,
       (SELECT count(*) FROM snap_patient s WHERE s.horizon = h.horizon) AS rows FROM horizons h
UNION ALL
SELECT h.horizon, 'episode', (SELECT count(*) FROM snap_episode s WHERE s.horizon = h.horizon)
FROM horizons h"""

# Study input sizes: snapshot rows with every study column present (only
# Age can be null among them), split by the exact-size rules.
HOLDOUT_SPLIT_SQL = SNAPSHOT_CTES + """,
n AS (SELECT horizon, count(*) AS n FROM snap_episode WHERE Age IS NOT NULL GROUP BY horizon)
SELECT horizon, 'validation' AS part, CAST(floor(n / 10) AS BIGINT) AS rows FROM n
UNION ALL SELECT horizon, 'rest', n - CAST(floor(n / 10) AS BIGINT) FROM n"""

TRAIN_TEST_SPLIT_SQL = SNAPSHOT_CTES + """,
n AS (SELECT horizon, count(*) AS n FROM snap_episode WHERE Age IS NOT NULL AND horizon <= 7
      GROUP BY horizon)
SELECT horizon, 'test' AS part, CAST(ceil(n / 5) AS BIGINT) AS rows FROM n
UNION ALL SELECT horizon, 'train', n - CAST(ceil(n / 5) AS BIGINT) FROM n"""
