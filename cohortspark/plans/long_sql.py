"""DuckDB SQL stating what the long-table queries return, over views named
like the input tables.  Tests run each statement and compare it with the
Spark query of the same name."""

# Text columns of the extract and value sets: "" and "NULL" are null.
_EXTRACT = """
extract AS (
  SELECT MyLUA_Index_PatientID AS patient_id,
    CASE WHEN regexp_full_match(MyLua_OBEpisode_ID, '[0-9]+-[0-9]+')
         THEN TRY_CAST(regexp_extract(MyLua_OBEpisode_ID, '-([0-9]+)$', 1) AS INTEGER) END AS episode_id,
    trimester AS Trimester, Age_at_Trimester AS Age,
    NULLIF(NULLIF(DX_Codes, ''), 'NULL') AS dx,
    NULLIF(NULLIF(Meds_RXNORM, ''), 'NULL') AS rx,
    NULLIF(NULLIF(CPT_Codes, ''), 'NULL') AS cpt,
    NULLIF(NULLIF(ObsrvtnData_Obsrvtn_Array, ''), 'NULL') AS obs,
    NULLIF(NULLIF(PHQ_Scrs, ''), 'NULL') AS phq_l,
    NULLIF(NULLIF(EPDS_Scrs, ''), 'NULL') AS epds_l,
    NULLIF(NULLIF(GAD_Scrs, ''), 'NULL') AS gad_l,
    Extract_DtTm
  FROM trimester_rows
)"""


def _max_score(col):
    vals = f"list_transform(string_split({col}, '; '), lambda t: TRY_CAST(t AS DOUBLE))"
    return (f"CASE WHEN {col} IS NOT NULL AND list_count({vals}) = len({vals}) "
            f"THEN CAST(trunc(list_max({vals})) AS INTEGER) END")


_PARSED = f"""
parsed AS (
  SELECT patient_id, episode_id, Trimester, Age,
    {_max_score('phq_l')} AS PHQ, {_max_score('epds_l')} AS EPDS, {_max_score('gad_l')} AS GAD,
    Extract_DtTm, dx, rx, cpt, obs
  FROM extract
)"""

_TOKENS = """
raw_tokens AS (
  SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, 'ICD10CM' AS codesystem,
         unnest(string_split(dx, '; ')) AS token FROM parsed WHERE dx IS NOT NULL
  UNION ALL
  SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, 'RXNORM',
         unnest(string_split(rx, '; ')) FROM parsed WHERE rx IS NOT NULL
  UNION ALL
  SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, 'CPT',
         unnest(string_split(cpt, '; ')) FROM parsed WHERE cpt IS NOT NULL
  UNION ALL
  SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, 'LOINC',
         unnest(string_split(obs, '; ')) FROM parsed WHERE obs IS NOT NULL
),
tokens AS (
  SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, codesystem,
    CASE codesystem WHEN 'ICD10CM' THEN replace(token, '.', '')
                    WHEN 'LOINC' THEN regexp_replace(token, ':.+$', '')
                    ELSE token END AS code,
    CASE WHEN codesystem = 'LOINC' THEN regexp_replace(token, '^.+:([^:]+)$', '\\1') END AS loincvalue
  FROM raw_tokens
)"""

_CONCEPTS = """
concepts AS (
  SELECT NULLIF(NULLIF(vsacname, ''), 'NULL') AS vsacname,
         NULLIF(NULLIF(codesystem, ''), 'NULL') AS codesystem,
         CASE WHEN codesystem = 'ICD10CM' THEN replace(NULLIF(NULLIF(code, ''), 'NULL'), '.', '')
              ELSE NULLIF(NULLIF(code, ''), 'NULL') END AS code,
         NULLIF(NULLIF(description, ''), 'NULL') AS description
  FROM value_sets
)"""

_MAPPED = """
mapped AS (
  SELECT t.patient_id, t.episode_id, t.Trimester, t.Age, t.PHQ, t.EPDS, t.codesystem, t.code,
         t.loincvalue,
         CASE WHEN c.vsacname = 'Cesarean' THEN 'CesareanBirth' ELSE c.vsacname END AS vsacname,
         c.description
  FROM tokens t JOIN concepts c ON t.codesystem = c.codesystem AND t.code = c.code
)"""

_FIRSTS = """
firsts AS (
  SELECT patient_id,
    min(CASE WHEN vsacname IN ('Depression', 'AntidepressantMedication') THEN episode_id END)
      AS FirstDepressionInd,
    min(CASE WHEN vsacname = 'AbortiveOutcome' THEN episode_id END) AS FirstAbortedInd
  FROM mapped GROUP BY patient_id
),
abortive AS (
  SELECT DISTINCT patient_id, episode_id FROM mapped
  WHERE vsacname = 'AbortiveOutcome' AND episode_id IS NOT NULL AND patient_id IS NOT NULL
),
non_abortive AS (
  SELECT m.*, f.FirstDepressionInd, f.FirstAbortedInd
  FROM mapped m LEFT JOIN firsts f ON m.patient_id = f.patient_id
  WHERE NOT EXISTS (SELECT 1 FROM abortive a
                    WHERE a.patient_id = m.patient_id AND a.episode_id = m.episode_id)
)"""

_DEMO = """
demo AS (
  SELECT d.MyLUA_Index_PatientID AS patient_id, lower(d.MRTL_STS) AS marital_status, r.race,
         e.hisp_latino_p
  FROM demographics d JOIN race_xwalk r ON d.p_race = r.p_race
  JOIN ethnicity_xwalk e ON d.p_ethcty = e.p_ethcty
),
deliv AS (
  SELECT CASE WHEN regexp_full_match(MyLua_OBEpisode_ID, '[0-9]+-[0-9]+')
              THEN TRY_CAST(regexp_extract(MyLua_OBEpisode_ID, '^([0-9]+)-', 1) AS BIGINT) END
           AS patient_id,
         CASE WHEN regexp_full_match(MyLua_OBEpisode_ID, '[0-9]+-[0-9]+')
              THEN TRY_CAST(regexp_extract(MyLua_OBEpisode_ID, '-([0-9]+)$', 1) AS INTEGER) END
           AS episode_id,
         DLVRY_DT_YEAR, RH_STS, DLVRY_METHOD, GEST_AGE_WKS
  FROM deliveries
)"""

_LONG = """
long AS (
  SELECT n.patient_id, n.episode_id, n.Trimester, n.Age, n.PHQ, n.EPDS, n.codesystem, n.code,
         n.loincvalue, n.vsacname, n.description, n.FirstDepressionInd, n.FirstAbortedInd,
         dm.marital_status, dm.race, dm.hisp_latino_p,
         dl.DLVRY_DT_YEAR, dl.RH_STS, dl.DLVRY_METHOD, dl.GEST_AGE_WKS
  FROM non_abortive n LEFT JOIN demo dm ON n.patient_id = dm.patient_id
  JOIN deliv dl ON n.patient_id = dl.patient_id AND n.episode_id = dl.episode_id
)"""

LONG_CTES = "WITH " + ",".join([_EXTRACT, _PARSED, _TOKENS, _CONCEPTS, _MAPPED, _FIRSTS, _DEMO,
                                 _LONG])

PARSED_TRIMESTER_ROWS_SQL = LONG_CTES + """
SELECT patient_id, episode_id, Trimester, Age, PHQ, EPDS, GAD, Extract_DtTm FROM parsed"""

CODE_TOKENS_SQL = LONG_CTES + "\nSELECT * FROM tokens"

CLEAN_VALUE_SETS_SQL = LONG_CTES + "\nSELECT * FROM concepts"

MAPPED_CODE_ROWS_SQL = LONG_CTES + "\nSELECT * FROM mapped"

DEMOGRAPHICS_RESOLVED_SQL = LONG_CTES + "\nSELECT * FROM demo"

PARSED_DELIVERIES_SQL = LONG_CTES + "\nSELECT * FROM deliv"

FIRST_EVENT_EPISODES_SQL = LONG_CTES + "\nSELECT * FROM firsts"

ABORTIVE_EPISODES_SQL = LONG_CTES + "\nSELECT * FROM abortive"

NON_ABORTIVE_ROWS_SQL = LONG_CTES + "\nSELECT * FROM non_abortive"

LONG_TABLE_SQL = LONG_CTES + "\nSELECT * FROM long"

COHORT_STAGE_COUNTS_SQL = LONG_CTES + """
SELECT 'explode' AS stage, count(*) AS rows, count(DISTINCT patient_id) AS patients,
       count(DISTINCT (patient_id, episode_id)) FILTER (WHERE patient_id IS NOT NULL AND episode_id IS NOT NULL) AS episodes
FROM tokens
UNION ALL
SELECT 'concept_join', count(*), count(DISTINCT patient_id),
       count(DISTINCT (patient_id, episode_id)) FILTER (WHERE patient_id IS NOT NULL AND episode_id IS NOT NULL)
FROM mapped
UNION ALL
SELECT 'exclusion', count(*), count(DISTINCT patient_id),
       count(DISTINCT (patient_id, episode_id)) FILTER (WHERE patient_id IS NOT NULL AND episode_id IS NOT NULL)
FROM non_abortive
UNION ALL
SELECT 'delivery_join', count(*), count(DISTINCT patient_id),
       count(DISTINCT (patient_id, episode_id)) FILTER (WHERE patient_id IS NOT NULL AND episode_id IS NOT NULL)
FROM long"""

SCORE_COVERAGE_SQL = LONG_CTES + """,
c AS (SELECT count(*) AS n, count(PHQ) AS phq, count(EPDS) AS epds FROM long)
SELECT 'PHQ' AS score, 'FALSE' AS not_null, n - phq AS count, round(100.0 * (n - phq) / n, 2) AS percent FROM c
UNION ALL SELECT 'PHQ', 'TRUE', phq, round(100.0 * phq / n, 2) FROM c
UNION ALL SELECT 'PHQ', 'TOTAL', n, round(100.0 * n / n, 2) FROM c
UNION ALL SELECT 'EPDS', 'FALSE', n - epds, round(100.0 * (n - epds) / n, 2) FROM c
UNION ALL SELECT 'EPDS', 'TRUE', epds, round(100.0 * epds / n, 2) FROM c
UNION ALL SELECT 'EPDS', 'TOTAL', n, round(100.0 * n / n, 2) FROM c"""

LATEST_TRIMESTER_ROWS_SQL = """
SELECT DISTINCT t.* FROM trimester_rows t
JOIN (SELECT MyLUA_Index_PatientID, MyLua_OBEpisode_ID, trimester, max(Extract_DtTm) AS latest
      FROM trimester_rows GROUP BY ALL) m
  ON t.MyLUA_Index_PatientID IS NOT DISTINCT FROM m.MyLUA_Index_PatientID
 AND t.MyLua_OBEpisode_ID IS NOT DISTINCT FROM m.MyLua_OBEpisode_ID
 AND t.trimester IS NOT DISTINCT FROM m.trimester
 AND t.Extract_DtTm = m.latest"""
