"""What the raw extract holds beyond the study's concepts: codes that go with a
later diagnosis, observed values, and where episodes are lost."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import observation_code
from ..operators.joins import small_side
from ..operators.ordered import adjusted_p_values, exact_quantiles
from ..operators.stats import erfc
from ..spec import ABORTIVE_CONCEPT, DEPRESSION_CONCEPT, LIST_SEPARATOR
from .long import Inputs, clean_concepts, parse_deliveries, parse_extract, tokenize_extract
from .wide import postnatal, prenatal

K = ["patient_id", "episode_id"]
# A whole number or a decimal one, and nothing else.
NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def four_cells(a: Column, b: Column, c: Column, d: Column) -> tuple[Column, Column]:
    """Odds ratio and p-value of the table ((a, b), (c, d)), by chi-square with
    Yates's correction; null where undefined."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n, terms, smallest = a + b + c + d, [], None
    for cell, row, column in ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)):
        expected = F.try_divide(row * column, n)
        apart = F.abs(cell - expected)
        terms.append(F.try_divide(F.pow(apart - F.least(F.lit(0.5), apart), 2), expected))
    for margin in (a + b, c + d, a + c, b + d):
        smallest = margin if smallest is None else F.least(smallest, margin)
    chi_square = F.when(smallest > 0, terms[0] + terms[1] + terms[2] + terms[3])
    return F.try_divide(a * d, b * c), erfc(F.sqrt(chi_square / 2))


def code_outcomes(tokens: DataFrame, long: DataFrame, concepts: DataFrame) -> DataFrame:
    """For every code of the prenatal periods, how often it goes with a postnatal
    depression diagnosis among episodes with rows before and after birth."""
    t = F.col("Trimester")
    episodes = (long.groupBy(*K).agg(F.bool_or(prenatal(t)).alias("before"), F.bool_or(postnatal(t)).alias("after"),
                                     F.coalesce(F.bool_or(postnatal(t) & (F.col("vsacname") == DEPRESSION_CONCEPT)), F.lit(False)).alias("case"))
                .where("before and after").select(*K, "case").checkpoint(eager=True))
    n, cases = episodes.agg(F.count(F.lit(1)), F.count_if("case")).first()
    exposed = (tokens.where(prenatal(t) & (F.col("code") != "")).select(*K, "codesystem", "code")
               .join(episodes, K).groupBy(*K, "codesystem", "code").agg(F.first("case").alias("case"))
               .groupBy("codesystem", "code").agg(F.count(F.lit(1)).alias("exposed"), F.count_if("case").alias("exposed_cases")))
    listed = concepts.where(F.col("code").isNotNull()).select("codesystem", "code").distinct().withColumn("listed", F.lit(True))
    codes = exposed.join(small_side(listed), ["codesystem", "code"], "left").withColumn("n", F.lit(n).cast("long"))
    a, b = F.col("exposed_cases"), F.col("exposed") - F.col("exposed_cases")
    c = F.lit(cases) - a
    odds, p = four_cells(a, b, c, F.col("n") - F.col("exposed") - c)
    tested = codes.select("codesystem", "code", F.coalesce("listed", F.lit(False)).alias("listed"), "n", "exposed", "exposed_cases",
                          odds.alias("odds_ratio"), p.alias("p_value")).checkpoint(eager=True)
    return adjusted_p_values(tested, "p_value", "q_value")


def observations(raw: DataFrame) -> DataFrame:
    """Patient, code and numeric value (or null) of each observation token."""
    token = F.col("token")
    tokens = raw.select(F.col("MyLUA_Index_PatientID").alias("patient_id"),
                        F.explode(F.split("ObsrvtnData_Obsrvtn_Array", re.escape(LIST_SEPARATOR), -1)).alias("token"))
    value = F.regexp_extract(token, r"(?s):([^:]+)\z", 1)  # empty without a colon or behind the last one
    return tokens.select("patient_id", observation_code(token).alias("code"),
                         F.when(value.rlike(NUMBER), value.cast("double")).alias("value")).where("code != ''")


def profile(observed: DataFrame) -> DataFrame:
    """Occurrence, patients and spread of the numeric values of each code."""
    counts = observed.groupBy("code").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("patient_id").alias("patients"), F.count("value").alias("numeric"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    quartiles = exact_quantiles(observed, ["code"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return counts.join(quartiles, "code", "left").select("code", "tokens", "patients", "numeric", "min", "q1", "median", "q3", "max", "mean")


def attrition(extract: DataFrame, concepts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every episode received and the first step that loses it, or ``kept``.

    The extract's codes are looked up in a table of one row per code and reduced
    to one row per episode, which meets the deliveries once."""
    code = F.col("vsacname")
    lookup = (concepts.where(F.col("code").isNotNull() & F.col("codesystem").isNotNull()).groupBy("codesystem", "code")
              .agg(F.bool_or(code == ABORTIVE_CONCEPT).alias("ends")))
    t = F.col("Trimester")
    mapped = (tokenize_extract(extract).join(small_side(lookup), ["codesystem", "code"]).groupBy(*K)
              .agg(F.bool_or("ends").alias("abortive"), F.coalesce(F.bool_or(prenatal(t)), F.lit(False)).alias("before"),
                   F.coalesce(F.bool_or(postnatal(t)), F.lit(False)).alias("after"), F.bool_or(F.col("Age").isNull()).alias("ageless"))
              .withColumn("mapped", F.lit(True)))
    received = parse_extract(extract).groupBy(*K).agg(F.count(F.lit(1)).alias("extract_rows"))
    delivered = deliveries.where("patient_id is not null and episode_id is not null").select(*K).distinct().withColumn("delivered", F.lit(True))
    # Null episode numbers are a group of their own on the extract's side.
    episodes = (received.alias("r").join(mapped.alias("m"), F.expr("r.patient_id <=> m.patient_id and r.episode_id <=> m.episode_id"), "left")
                .select("r.*", "abortive", "before", "after", "ageless", "mapped")
                .join(delivered, K, "full"))
    lost = [("no_extract", F.col("extract_rows").isNull()), ("no_episode_number", F.col("episode_id").isNull()), ("no_concept", F.col("mapped").isNull()),
            ("abortive", F.col("abortive")), ("no_delivery", F.col("delivered").isNull()), ("no_prenatal", ~F.col("before")),
            ("no_postnatal", ~F.col("after")), ("no_age", F.col("ageless"))]
    fate = F.lit("kept")
    for name, condition in reversed(lost):
        fate = F.when(condition, F.lit(name)).otherwise(fate)
    return episodes.select(*K, F.coalesce("extract_rows", F.lit(0)).cast("long").alias("extract_rows"), fate.alias("fate"))


# ---------------------------------------------------------------- queries

def code_outcome_association(spark: SparkSession, base: str) -> DataFrame:
    """Prenatal codes and how they go with a later depression diagnosis, to
    choose concepts worth adding."""
    inputs = Inputs(spark, base)
    return code_outcomes(tokenize_extract(inputs.extract), inputs.long(), clean_concepts(inputs("value_sets")))


def observation_profile(spark: SparkSession, base: str) -> DataFrame:
    """How often each observation occurs and how its numeric values spread."""
    raw = Inputs(spark, base)("trimester_rows", ["MyLUA_Index_PatientID", "ObsrvtnData_Obsrvtn_Array"])
    return profile(observations(raw))


def episode_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Accounts for every episode received: kept, or where it is lost."""
    inputs = Inputs(spark, base)
    return attrition(inputs.extract, clean_concepts(inputs("value_sets")), parse_deliveries(inputs("deliveries")))
