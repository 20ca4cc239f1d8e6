"""The long-table queries against their DuckDB statements, on the regular
and the odd tables (nulls, repeated rows and keys)."""

import pytest

from cohortspark.plans import long as L
from cohortspark.plans import long_sql as Q

from .oracle import assert_same, duck

CASES = [
    (L.parsed_trimester_rows, Q.PARSED_TRIMESTER_ROWS_SQL),
    (L.code_tokens, Q.CODE_TOKENS_SQL),
    (L.clean_value_sets, Q.CLEAN_VALUE_SETS_SQL),
    (L.mapped_code_rows, Q.MAPPED_CODE_ROWS_SQL),
    (L.demographics_resolved, Q.DEMOGRAPHICS_RESOLVED_SQL),
    (L.parsed_deliveries, Q.PARSED_DELIVERIES_SQL),
    (L.first_event_episodes, Q.FIRST_EVENT_EPISODES_SQL),
    (L.abortive_episodes, Q.ABORTIVE_EPISODES_SQL),
    (L.non_abortive_rows, Q.NON_ABORTIVE_ROWS_SQL),
    (L.long_table, Q.LONG_TABLE_SQL),
    (L.cohort_stage_counts, Q.COHORT_STAGE_COUNTS_SQL),
    (L.score_coverage, Q.SCORE_COVERAGE_SQL),
    (L.latest_trimester_rows, Q.LATEST_TRIMESTER_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)
