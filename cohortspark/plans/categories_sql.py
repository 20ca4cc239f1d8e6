"""DuckDB SQL stating what the category queries return."""

from .wide_sql import SNAPSHOT_CTES

_BLANK = "('', 'NULL', chr(39) || ' ' || chr(39))"


def _slot(src):
    return f"CASE WHEN {src} IN {_BLANK} THEN NULL ELSE {src} END"


_CMAP = f"""
cmap AS (
  SELECT replace(icd_10_cm_code, '''', '') AS ICD10CM,
    {_slot('default_ccsr_category_description_ip')} AS ccsr_cat_1_ip,
    {_slot('default_ccsr_category_description_op')} AS ccsr_cat_1_op,
    {_slot('ccsr_category_1_description')} AS ccsr_cat_1,
    {_slot('ccsr_category_2_description')} AS ccsr_cat_2,
    {_slot('ccsr_category_3_description')} AS ccsr_cat_3,
    {_slot('ccsr_category_4_description')} AS ccsr_cat_4,
    {_slot('ccsr_category_5_description')} AS ccsr_cat_5,
    {_slot('ccsr_category_6_description')} AS ccsr_cat_6
  FROM dx_categories
),
pairs AS (
  SELECT DISTINCT ICD10CM, CCSR_cat FROM (
    UNPIVOT cmap ON ccsr_cat_1_ip, ccsr_cat_1_op, ccsr_cat_1, ccsr_cat_2, ccsr_cat_3,
      ccsr_cat_4, ccsr_cat_5, ccsr_cat_6 INTO NAME slot VALUE CCSR_cat)
  WHERE CCSR_cat IS NOT NULL
),
dx_tokens AS (
  SELECT patient_id, episode_id, Trimester, unnest(string_split(dx, '; ')) AS ICD10CM
  FROM parsed WHERE dx IS NOT NULL
),
clong AS (
  SELECT DISTINCT t.patient_id, t.episode_id, t.Trimester, t.ICD10CM, p.CCSR_cat
  FROM dx_tokens t JOIN pairs p ON t.ICD10CM = p.ICD10CM
),
cwide AS (
  SELECT patient_id, episode_id, CCSR_cat, count(DISTINCT ICD10CM) AS n
  FROM clong WHERE Trimester BETWEEN 0 AND 3 GROUP BY ALL
),
support AS (
  SELECT CCSR_cat, CAST(sum(n) AS BIGINT) AS total, sum(n) > 50 AS kept FROM cwide GROUP BY ALL
),
pruned AS (
  SELECT w.* FROM cwide w JOIN support s USING (CCSR_cat) WHERE s.kept
)"""

CATEGORY_CTES = SNAPSHOT_CTES + "," + _CMAP

CATEGORY_MAP_SQL = CATEGORY_CTES + "\nSELECT * FROM cmap"
CATEGORY_PAIRS_SQL = CATEGORY_CTES + "\nSELECT * FROM pairs"
CATEGORY_LONG_SQL = CATEGORY_CTES + "\nSELECT * FROM clong"
CATEGORY_WIDE_SQL = CATEGORY_CTES + "\nSELECT * FROM cwide"
CATEGORY_FEATURE_SUPPORT_SQL = CATEGORY_CTES + "\nSELECT * FROM support"
CATEGORY_PRUNED_SQL = CATEGORY_CTES + "\nSELECT * FROM pruned"

FREQUENT_CATEGORIES_SQL = CATEGORY_CTES + """
SELECT CCSR_cat, trim(substring(CCSR_cat, 1, 40)) AS label, count(*) AS rows
FROM clong GROUP BY CCSR_cat
HAVING count(*) >= 500 AND NOT contains(CCSR_cat, 'Unacceptable')"""

CATEGORY_ENRICHED_SQL = CATEGORY_CTES + """,
episodes AS (SELECT DISTINCT patient_id, episode_id FROM cwide),
kept AS (SELECT CCSR_cat FROM support WHERE kept),
grid AS (
  SELECT e.patient_id, e.episode_id,
    map_from_entries(list(struct_pack(k := k.CCSR_cat, v := coalesce(p.n, 0)) ORDER BY k.CCSR_cat)
      FILTER (WHERE k.CCSR_cat IS NOT NULL)) AS category_counts
  FROM episodes e LEFT JOIN kept k ON true
  LEFT JOIN pruned p ON p.patient_id IS NOT DISTINCT FROM e.patient_id
    AND p.episode_id IS NOT DISTINCT FROM e.episode_id AND p.CCSR_cat = k.CCSR_cat
  GROUP BY e.patient_id, e.episode_id
)
SELECT s.patient_id, s.episode_id, s.Age, s.race, s.marital_status, s.hisp_latino_p, s.PHQ_Dep,
       s.EPDS_Dep, s.Depression, coalesce(g.category_counts, MAP {}) AS category_counts
FROM snap_episode s JOIN grid g USING (patient_id, episode_id)
WHERE s.horizon = 3"""
