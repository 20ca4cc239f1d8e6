"""Column functions and the code explode on small rows built here, with odd
values: non-numbers, NaN, padded numbers, null and empty lists, repeated
tokens and observation tokens with and without a value.  The code lists and
scores below are made up for the test."""

from pyspark.sql import functions as F

from cohortspark.functions import codes
from cohortspark.functions.codes import max_of_list
from cohortspark.operators.reshape import explode_codes
from cohortspark.plans import long
from cohortspark.spec import CODE_SYSTEMS, LIST_SEPARATOR, SYSTEM_COLUMNS


def test_max_of_list(spark):
    rows = [("7.5; 3", 7), ("x; 2", None), (None, None), ("4", 4), ("NaN; 2", None),
            (" 5 ; 1", 5), ("-2; -7", -2), ("3; 3", 3)]
    df = spark.createDataFrame([(s,) for s, _ in rows], "s string")
    got = [r.m for r in df.select(max_of_list("s").alias("m")).collect()]
    assert got == [want for _, want in rows]


def _brute_force(rows):
    """Python explode of the four packed lists, one tuple per token."""
    out = []
    for rid, *lists in rows:
        for rank, (system, packed) in enumerate(zip(CODE_SYSTEMS, lists)):
            if packed is None:
                continue
            for token in packed.split(LIST_SEPARATOR):
                if system == "LOINC":
                    head, sep, tail = token.partition(":")
                    code = head if sep and tail else token
                    value = token.rsplit(":", 1)[1] if ":" in token[1:-1] and \
                        token.rsplit(":", 1)[0] and token.rsplit(":", 1)[1] else token
                    out.append((rid, system, rank, code, value))
                else:
                    code = token.replace(".", "") if system == "ICD10CM" else token
                    out.append((rid, system, rank, code, None))
    return sorted(out, key=repr)


def test_explode_codes_matches_brute_force(spark):
    rows = [
        (1, "O99.34; F32.A; O99.34", "1234", None, "44249-1:12; 8480-6:120"),
        (2, None, None, None, None),
        (3, "Z33.1", "99; 99; 100", "59400", "a:; 777-3"),
        (4, "", "5", None, "x:y:z"),
    ]
    cols = ["rid", *[SYSTEM_COLUMNS[s] for s in CODE_SYSTEMS]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'rid' else 'string'}"
                                               for c in cols))
    got = explode_codes(df, keep=["rid"]).select("rid", "codesystem", "system_rank", "code",
                                                  "loincvalue")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)


def test_token_path_has_no_lambda_functions(spark, sf001):
    """The explode and score parsing stay inside whole-stage codegen."""
    for df in (long.code_tokens(spark, sf001), long.parsed_trimester_rows(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "lambdafunction" not in plan.lower()
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_odd_observation_score_and_label_tokens(spark):
    rows = spark.createDataFrame([("a:b:", "7d", "label\t"), ("a:b:c", "0x1p3; 2", " x"), ("a:b", "2; 7", "y")], "token string, scores string, label string")
    got = rows.select(codes.observation_value("token"), codes.max_of_list("scores"), codes.shorten_label("label")).collect()
    assert [tuple(r) for r in got] == [("a:b:", None, "label"), ("c", None, "x"), ("b", 7, "y")]
