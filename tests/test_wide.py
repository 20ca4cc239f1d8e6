"""Wide-stage and snapshot queries against their DuckDB statements."""

import pytest

from cohortspark.plans import snapshots as S
from cohortspark.plans import wide as W
from cohortspark.plans import wide_sql as Q

from .oracle import assert_same, duck

CASES = [
    (W.episode_attributes, Q.EPISODE_ATTRIBUTES_SQL),
    (W.prenatal_concept_counts, Q.PRENATAL_CONCEPT_COUNTS_SQL),
    (W.postnatal_outcome_counts, Q.POSTNATAL_OUTCOME_COUNTS_SQL),
    (W.wide_table, Q.WIDE_TABLE_SQL),
    (W.outcome_split_counts, Q.OUTCOME_SPLIT_COUNTS_SQL),
    (W.delivery_year_frequency, Q.DELIVERY_YEAR_FREQUENCY_SQL),
    (W.rh_status_frequency, Q.RH_STATUS_FREQUENCY_SQL),
    (S.snapshots_by_episode, Q.SNAPSHOTS_BY_EPISODE_SQL),
    (S.snapshot_row_counts, Q.SNAPSHOT_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def test_patient_join_never_below_episode_join(spark, sf001):
    rows = {(r.horizon, r.label_join): r.rows for r in S.snapshot_row_counts(spark, sf001).collect()}
    assert len(rows) == 18
    for h in range(9):
        assert rows[(h, "patient")] >= rows[(h, "episode")]
