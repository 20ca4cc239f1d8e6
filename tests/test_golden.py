"""A small hand-checked cohort: stage counts, the wide table and snapshot
row counts worked out by hand for traps in the rules (first-row scores,
null ages, ';' without a space, unlisted labels, history from excluded
episodes, codes in two folded concepts).

All records below are made up for the test."""

import datetime
import os
import tempfile

import pytest

from cohortspark.plans import long as L
from cohortspark.plans import snapshots as S
from cohortspark.plans import wide as W
from cohortspark.sources.tables import SCHEMAS

T0 = datetime.datetime(2021, 1, 1)

EXTRACT = [
    (1, "1-1", 1, 24, "O03.9; F32.9", None, None, None, None, None),
    (1, "1-2", 1, 26, "F41.1; F41.9; F41.1", "NULL", None, "718-7:11.2", "2; 7", None),
    (1, "1-2", 3, 27, "F41.1; E66.9", None, "59510", None, None, None),
    (1, "1-2", 4, 27, "G47.00", None, None, None, None, None),
    (2, "2-1", 0, 31, "Z99.9", "312940", None, None, "12", None),
    (2, "2-1", 2, 31, "F41.1", None, "99283", None, "1", "13"),
    (2, "2-1", 5, 32, "F32.9", None, None, None, None, None),
    (2, "2-2", 1, 33, "F41.9", None, None, "718-7:a:b", "9; x", None),
    (2, "2-2", 4, 34, "G47.00", None, None, None, None, "20"),
    (3, "3-1", 2, 19, "F41.1", None, None, "718-7", None, "14"),
    (4, "4-1", 1, 40, "F41.1", None, None, None, None, None),
    (4, "4-1", 4, 40, "F32.9", None, None, None, None, None),
    (5, "5-1", 3, None, "F41.1", None, None, None, None, "14"),
    (5, "5-1", 6, 29, "F41.1; F41.9;G47.00", None, None, None, None, None),
]
VALUE_SETS = [
    ("Depression", "ICD10CM", "F32.9", "d1"), ("Mood", "ICD10CM", "F32.9", "d2"),
    ("AntidepressantMedication", "RXNORM", "312940", "d3"),
    ("AbortiveOutcome", "ICD10CM", "O03.9", "d4"), ("Anxiety", "ICD10CM", "F41.1", "d5"),
    ("Anxiety", "ICD10CM", "F41.9", "d6"), ("Sleep", "ICD10CM", "G47.00", "d7"),
    ("Obesity", "ICD10CM", "E66.9", "d8"), ("Complication-Obesity", "ICD10CM", "E66.9", "d9"),
    ("Cesarean", "CPT", "59510", "d10"), ("Emergency Visits", "CPT", "99283", "d11"),
    ("Hemoglobin", "LOINC", "718-7", "d12"),
]
DEMOGRAPHICS = [(1, "Married", "White", "Not Hispanic or Latino"), (2, "SINGLE", "NULL", "NULL"),
                (3, "Single", "Black", "Latin American/Latin, Latino"),
                (4, "Single", "Asian", "Patient Declined"), (5, "Married", "Unlisted", "Mexican")]
DELIVERIES = [("1-1", 2017, "POS", None, None), ("1-2", 2020, "POS", None, None),
              ("2-1", 2018, "NEG", None, None), ("2-2", 2021, "NEG", None, None),
              ("3-1", 2021, "POS", None, None), ("5-1", 2020, "POS", None, None)]
RACE = [("White", "white"), ("Black", "black"), ("Asian", "asian"), ("NULL", "other")]
ETHNICITY = [("Not Hispanic or Latino", False), ("NULL", None), ("Patient Declined", None),
             ("Latin American/Latin, Latino", True), ("Mexican", True)]


@pytest.fixture(scope="module")
def golden(spark):
    base = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    tables = {
        "trimester_rows": [r[:10] + (None, T0) for r in EXTRACT],
        "value_sets": VALUE_SETS, "demographics": DEMOGRAPHICS, "deliveries": DELIVERIES,
        "race_xwalk": RACE, "ethnicity_xwalk": ETHNICITY,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def test_stage_counts(spark, golden):
    got = {r.stage: (r.rows, r.patients, r.episodes)
           for r in L.cohort_stage_counts(spark, golden).collect()}
    assert got == {"explode": (25, 5, 7), "concept_join": (27, 5, 7),
                   "exclusion": (24, 5, 6), "delivery_join": (21, 4, 5)}


def test_observation_values(spark, golden):
    got = {(r.patient_id, r.episode_id): r.loincvalue
           for r in L.long_table(spark, golden).where("codesystem = 'LOINC'").collect()}
    assert got == {(1, 2): "11.2", (2, 2): "b", (3, 1): "718-7"}


EXPECTED = {
    (1, 2): dict(Age=26, race="white", marital_status="married", hisp_latino_p=False,
                 PHQ_Dep=True, EPDS_Dep=False, Anxiety=2, Obesity=2, CesareanBirth=1,
                 EmergencyVisits=0, Hemoglobin=1, PrenatalDepressionInd=0, Depression=1,
                 PostnatalSleep=1, PriorDepressionInd=True, PriorAbortiveOutcome=True,
                 NonMinority=True),
    (2, 1): dict(Age=31, race="other", marital_status="single", hisp_latino_p=None,
                 PHQ_Dep=False, EPDS_Dep=False, Anxiety=1, Obesity=0, CesareanBirth=0,
                 EmergencyVisits=1, Hemoglobin=0, PrenatalDepressionInd=1, Depression=1,
                 PostnatalSleep=0, PriorDepressionInd=False, PriorAbortiveOutcome=False,
                 NonMinority=False),
    (2, 2): dict(Age=33, race="other", marital_status="single", hisp_latino_p=None,
                 PHQ_Dep=False, EPDS_Dep=False, Anxiety=1, Obesity=0, CesareanBirth=0,
                 EmergencyVisits=0, Hemoglobin=1, PrenatalDepressionInd=0, Depression=0,
                 PostnatalSleep=1, PriorDepressionInd=True, PriorAbortiveOutcome=False,
                 NonMinority=False),
    (5, 1): dict(Age=None, race=None, marital_status=None, hisp_latino_p=None,
                 PHQ_Dep=False, EPDS_Dep=True, Anxiety=1, Obesity=0, CesareanBirth=0,
                 EmergencyVisits=0, Hemoglobin=0, PrenatalDepressionInd=0, Depression=1,
                 PostnatalSleep=0, PriorDepressionInd=False, PriorAbortiveOutcome=False,
                 NonMinority=False),
}


def test_wide_table(spark, golden):
    rows = {(r.patient_id, r.episode_id): r.asDict() for r in W.wide_table(spark, golden).collect()}
    assert set(rows) == set(EXPECTED)
    for key, want in EXPECTED.items():
        got = {k: rows[key][k] for k in want}
        assert got == want, key
        others = [c for c in rows[key] if c not in want and c not in ("patient_id", "episode_id")]
        assert all(rows[key][c] == 0 for c in others), key


def test_snapshot_row_counts(spark, golden):
    got = {(r.horizon, r.label_join): r.rows for r in S.snapshot_row_counts(spark, golden).collect()}
    patient = [2, 5, 5, 6, 3, 5, 6, 6, 6]
    episode = [1, 3, 3, 4, 2, 3, 4, 4, 4]
    assert [got[(h, "patient")] for h in range(9)] == patient
    assert [got[(h, "episode")] for h in range(9)] == episode


def test_pairs_per_patient(spark, golden):
    got = {(r.horizon, r.patient_id): tuple(r)[2:] for r in S.trimester_snapshots(spark, golden).collect()}
    # Feature episodes, labelled episodes, all pairs, own pairs, positive pairs.
    assert got[(3, 2)] == (2, 2, 4, 2, 2)
    counts = {(r.horizon, r.label_join): r.rows for r in S.snapshot_row_counts(spark, golden).collect()}
    for h in range(9):
        own = [v for k, v in got.items() if k[0] == h]
        assert sum(v[2] for v in own) == counts[(h, "patient")]
        assert sum(v[3] for v in own) == counts[(h, "episode")]
