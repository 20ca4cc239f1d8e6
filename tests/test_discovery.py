"""Code associations, observation values and lost episodes, against plain Python
over small tables made up for the test and over the sample tables."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators.ordered import adjusted_p_values, exact_quantiles
from cohortspark.plans import discovery, long, snapshots, wide


def test_adjusted_p_values_with_ties_and_nulls(spark):
    rng = random.Random(1)
    ps = [None, None] + [round(rng.random() ** 3, 2) for _ in range(400)]
    known = [p for p in ps if p is not None]
    expected = {p: min(len(known) * o / sum(x <= o for x in known) for o in known if o >= p) for p in known}
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "i int, p double")
    found = adjusted_p_values(df, "p", "q").collect()
    assert len(found) == len(ps)
    assert all(r.q is None if r.p is None else math.isclose(r.q, expected[r.p]) for r in found)


def test_exact_quantiles_of_a_dominant_group(spark):
    rng = random.Random(2)
    rows = [("common", float(rng.randint(0, 900))) for _ in range(3000)] + [("rare", 5.0), ("rare", None), ("pair", 1.0), ("pair", 4.0)]
    shares = {"q1": 0.25, "median": 0.5, "q9": 0.9}
    found = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", shares).collect()}
    for g in ("common", "rare", "pair"):
        values = [v for name, v in rows if name == g and v is not None]
        assert [found[g][name] for name in shares] == pytest.approx([np.quantile(values, s) for s in shares.values()])


def test_observation_values(spark):
    tokens = "a:1; a:2.5; a:x; a; a:; a:b:-7; 5; :5; b: 3; b:1e3"
    raw = spark.createDataFrame([(1, tokens), (2, "a:4"), (2, None)], "MyLUA_Index_PatientID long, ObsrvtnData_Obsrvtn_Array string")
    found = {r.code: r for r in discovery.profile(discovery.observations(raw)).collect()}
    # "a:" keeps its colon, as nothing follows it.
    assert {c: (r.tokens, r.patients, r.numeric) for c, r in found.items()} == {"a": (6, 2, 4), "a:": (1, 1, 0), "5": (1, 1, 0), "b": (2, 1, 0)}
    a = found["a"]
    assert (a.min, a.q1, a.median, a.q3, a["max"], a["mean"]) == (-7, -1, 1.75, 2.875, 4, 0.125)
    assert found["b"].median is None


def test_code_associations_of_all_episodes(spark, odd):
    found = {(r.codesystem, r.code): r for r in discovery.code_outcome_association(spark, odd).collect()}
    periods, cases = defaultdict(set), set()
    for r in long.long_table(spark, odd).select("patient_id", "episode_id", "Trimester", "vsacname").collect():
        if r.Trimester is not None:
            periods[r.patient_id, r.episode_id].add(r.Trimester >= 4)
            if r.Trimester >= 4 and r.vsacname == "Depression":
                cases.add((r.patient_id, r.episode_id))
    population = {e for e, sides in periods.items() if len(sides) == 2}
    having = defaultdict(set)
    for r in long.code_tokens(spark, odd).where("Trimester between 0 and 3 and code != ''").collect():
        if (r.patient_id, r.episode_id) in population:
            having[r.codesystem, r.code].add((r.patient_id, r.episode_id))
    assert found.keys() == having.keys()
    n, ill = len(population), len(population & cases)
    for key, episodes in having.items():
        a, r = len(episodes & cases), found[key]
        b, c, d = len(episodes) - a, ill - a, n - len(episodes) - ill + a
        assert (r.n, r.exposed, r.exposed_cases) == (n, a + b, a)
        assert r.odds_ratio is None if b * c == 0 else math.isclose(r.odds_ratio, a * d / (b * c))
        if 0 in (a + b, c + d, a + c, b + d):
            assert r.p_value is None and r.q_value is None
            continue
        off = abs(a * d - b * c)
        chi = n * max(0, off - n / 2) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
        assert math.isclose(r.p_value, math.erfc(math.sqrt(chi / 2)), rel_tol=1e-9)
        assert r.p_value <= r.q_value * (1 + 1e-12)


def test_every_episode_has_one_fate(spark, odd):
    found = discovery.episode_attrition(spark, odd).collect()
    rows = Counter((r.patient_id, r.episode_id) for r in long.parsed_trimester_rows(spark, odd).collect())
    assert {(r.patient_id, r.episode_id): r.extract_rows for r in found if r.extract_rows} == rows
    assert len(found) == len({(r.patient_id, r.episode_id) for r in found})
    fates = defaultdict(set)
    for r in found:
        fates[r.fate].add((r.patient_id, r.episode_id))

    def keys(df):
        return {(r.patient_id, r.episode_id) for r in df.select("patient_id", "episode_id").distinct().collect()}

    labelled = wide.wide_table(spark, odd)
    assert fates["no_age"] | fates["kept"] == keys(labelled)
    assert fates["no_age"] == keys(labelled.where(F.col("Age").isNull()))
    assert fates["abortive"] == keys(long.abortive_episodes(spark, odd)) - fates["no_extract"]
    delivered = keys(long.parsed_deliveries(spark, odd).where("patient_id is not null and episode_id is not null"))
    assert fates["no_extract"] == delivered - rows.keys()
