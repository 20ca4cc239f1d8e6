"""Scores of open pregnancies.  The records are made up for the test."""

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import long, risk, snapshots

MAPPED = "patient_id long, episode_id int, Trimester int, Age int, PHQ int, EPDS int, codesystem string, code string, loincvalue string, vsacname string, description string"


def event(patient, episode, period, concept, code="c", age=30, phq=None):
    return patient, episode, period, age, phq, None, "ICD10CM", code, None, concept, None


ROWS = [event(1, 1, 0, "Anxiety"), event(1, 1, 2, "Anxiety", "d", phq=9), event(1, 1, 2, "Obesity"),
        event(2, 1, 1, "Depression"), event(2, 2, 1, "Anxiety"), event(2, 3, 3, "AbortiveOutcome"),
        event(3, 1, 1, "Anxiety"), event(4, 1, 5, "Anxiety"), event(5, None, 1, "Anxiety"), event(6, 1, 1, "Anxiety", age=None)]


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame([(3, 1), (2, 1), (9, None)], "patient_id long, episode_id int")


def features(spark, rows, deliveries):
    found = risk.open_episodes(spark.createDataFrame(rows, MAPPED), deliveries)
    return {(r.patient_id, r.episode_id): r for r in found.collect()}


def test_open_episodes_as_of_their_last_period(spark, deliveries):
    found = features(spark, ROWS, deliveries)
    # Left out: delivered, abortive, without a prenatal row or an episode number.
    assert found.keys() == {(1, 1), (2, 2), (6, 1)}
    first, second = found[1, 1], found[2, 2]
    assert (first.horizon, first.Anxiety, first.Obesity, first.PHQ_Dep, first.Age) == (2, 2, 1, False, 30)
    assert (second.horizon, second.PriorDepressionInd, second.PriorAbortiveOutcome) == (1, True, False)


def test_later_rows_change_nothing(spark, deliveries):
    later = [event(1, 1, 6, "Depression", "f", age=20, phq=20), event(1, 1, None, "Anxiety", "g", age=None)]
    assert features(spark, ROWS + later, deliveries) == features(spark, ROWS, deliveries)


def test_models_are_stored_and_checked(spark, sf01, tmp_path):
    inputs = long.Inputs(spark, sf01)
    stored = spark.read.parquet(snapshots.write_snapshots(snapshots.build_snapshots(inputs.long()), str(tmp_path / "snapshots")))
    models, checks = risk.train_risk_models(stored, str(tmp_path))
    assert {r.horizon for r in checks.collect()} == {0, 1, 2, 3}
    assert all(r.mean_positive > r.mean_negative for r in checks.where("horizon > 0").collect())
    episodes = risk.open_episodes(inputs.mapped(), long.parse_deliveries(inputs("deliveries")))
    scores = risk.scored_by(models, episodes).collect()
    assert len(scores) == episodes.count() > 0
    ageless = {(r.patient_id, r.episode_id) for r in episodes.where(F.col("Age").isNull()).collect()}
    assert ageless == {(r.patient_id, r.episode_id) for r in scores if r.predicted_prob is None}
    assert all(r.predicted_prob is None or 0 <= r.predicted_prob <= 1 and r.predicted_boolean == (r.predicted_prob >= 0.5) for r in scores)
