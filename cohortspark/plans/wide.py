"""Long table -> per-episode attributes, concept counts and the wide table.

The long table leaves its last join hash-partitioned by episode key, and
every aggregate here groups by the episode key (or a superset of it), so
Spark plans them without another shuffle.  The distinct-code counts are two
aggregates: first one row per (episode, concept, code) with the windows it
occurs in, then conditional sums per episode for the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import system_rank
from ..operators.aggregates import frequency_table
from ..spec import (DEFAULT_SPEC, DEPRESSION_CONCEPT, FIRST_POSTNATAL_PERIOD,
                    LAST_PRENATAL_PERIOD, SLEEP_CONCEPT, WIDE_RENAMES, StudySpec)
from .long import Inputs, parse_deliveries

K = ["patient_id", "episode_id"]
INT_MAX = 2_147_483_647


def rename_concepts(long: DataFrame, renames=WIDE_RENAMES) -> DataFrame:
    """'Emergency Visits' -> 'EmergencyVisits' (and any other renames)."""
    name = F.col("vsacname")
    for old, new in renames.items():
        name = F.when(F.col("vsacname") == old, F.lit(new)).otherwise(name)
    return long.withColumn("vsacname", name)


def prenatal(t: Column) -> Column:
    return t.between(0, LAST_PRENATAL_PERIOD)


def postnatal(t: Column) -> Column:
    return t >= FIRST_POSTNATAL_PERIOD


def _first_row_key() -> Column:
    """Order of an episode's rows: code system, then period (nulls last)."""
    return F.struct(system_rank("codesystem").alias("r"),
                    F.coalesce(F.col("Trimester"), F.lit(INT_MAX)).alias("t"))


def attributes(long: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Per episode: minimum age (null if any age is null), first-row
    demographics and scores (a null first score stays null), the screening
    flags and the patient's first-event episodes."""
    # Smallest (code system, period); ties are broken by the values
    # themselves so the result is repeatable.
    key = _first_row_key()
    first = F.min(F.struct(key.getField("r").alias("r"), key.getField("t").alias("t"), "race",
                           "marital_status", "hisp_latino_p", "PHQ", "EPDS"))
    agg = long.groupBy(*K).agg(
        F.when(F.count("Age") == F.count(F.lit(1)), F.min("Age")).alias("Age"),
        first.alias("f"),
        F.min("FirstDepressionInd").alias("FirstDepressionInd"),
        F.min("FirstAbortedInd").alias("FirstAbortedInd"))
    return agg.select(
        *K, "Age", "f.race", "f.marital_status", "f.hisp_latino_p", "f.PHQ", "f.EPDS",
        F.coalesce(F.col("f.PHQ") >= spec.phq_cutoff, F.lit(False)).alias("PHQ_Dep"),
        F.coalesce(F.col("f.EPDS") >= spec.epds_cutoff, F.lit(False)).alias("EPDS_Dep"),
        "FirstDepressionInd", "FirstAbortedInd")


def fold(counts: dict, spec: StudySpec = DEFAULT_SPEC) -> list:
    """Feature columns after adding folded concepts (``counts`` maps each
    vocabulary concept to its count column)."""
    outputs = dict(spec.folds)
    cols = []
    for name in spec.features:
        parts = outputs.get(name, (name,))
        expr = counts[parts[0]]
        for p in parts[1:]:
            expr = expr + counts[p]
        cols.append(expr.alias(name))
    return cols


def _first_row_struct() -> Column:
    key = _first_row_key()
    return F.struct(key.getField("r").alias("r"), key.getField("t").alias("t"), "race",
                    "marital_status", "hisp_latino_p", "PHQ", "EPDS")


def code_windows(long: DataFrame, with_attributes: bool = False) -> DataFrame:
    """One row per (episode, concept, code): first prenatal and first
    postnatal period (0..3 and 4..), and the patient's first events.  With
    ``with_attributes`` it also carries what the episode attributes need
    (the smallest first-row struct, minimum age and null-age count), all of
    which combine again per episode."""
    t = F.col("Trimester")
    extra = [F.min(_first_row_struct()).alias("first"), F.min("Age").alias("age_min"),
             F.count_if(F.col("Age").isNull()).alias("age_nulls")] if with_attributes else []
    return long.groupBy(*K, "vsacname", "code").agg(
        F.min(F.when(prenatal(t), t)).alias("pre_min"),
        F.min(F.when(postnatal(t), t)).alias("post_min"),
        F.min("FirstDepressionInd").alias("FirstDepressionInd"),
        F.min("FirstAbortedInd").alias("FirstAbortedInd"), *extra)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def episode_values(over) -> list:
    """Age, first-row demographics and scores of an episode from its code
    windows.  ``over`` gets every aggregate: it returns it as it is for a
    grouping, or turns it into a window expression."""
    first = over(F.min("first"))
    return [F.when(over(F.sum("age_nulls")) == 0, over(F.min("age_min"))).alias("Age"),
            *[first.getField(name).alias(name)
              for name in ("race", "marital_status", "hisp_latino_p", "PHQ", "EPDS")]]


def with_outcome(episodes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Adds the screening flags and the composite outcome ``Depression``:
    postnatal depression codes + PHQ_Dep + EPDS_Dep."""
    return episodes.withColumns({
        "PHQ_Dep": F.coalesce(F.col("PHQ") >= spec.phq_cutoff, F.lit(False)),
        "EPDS_Dep": F.coalesce(F.col("EPDS") >= spec.epds_cutoff, F.lit(False))}) \
        .withColumn("Depression", F.col("depression_codes") + F.col("PHQ_Dep").cast("long")
                    + F.col("EPDS_Dep").cast("long"))


def episode_counts(windows: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                   with_attributes: bool = False) -> DataFrame:
    """Per episode: distinct prenatal codes per vocabulary concept (zeros
    included), distinct postnatal Depression and Sleep codes, and whether the
    episode has any prenatal / postnatal row at all (plus the attributes when
    the windows carry them)."""
    pre, post, c = F.col("pre_min").isNotNull(), F.col("post_min").isNotNull(), F.col("vsacname")
    extra = [*episode_values(lambda aggregate: aggregate),
             F.min("FirstDepressionInd").alias("FirstDepressionInd"),
             F.min("FirstAbortedInd").alias("FirstAbortedInd")] if with_attributes else []
    return windows.groupBy(*K).agg(*extra,
        F.bool_or(pre).alias("has_prenatal"), F.bool_or(post).alias("has_postnatal"),
        *[_count_if(pre & (c == v)).alias(f"n::{v}") for v in spec.vocabulary],
        _count_if(post & (c == DEPRESSION_CONCEPT)).alias("depression_codes"),
        _count_if(post & (c == SLEEP_CONCEPT)).alias("PostnatalSleep"))


def build_wide(long: DataFrame, spec: StudySpec = DEFAULT_SPEC,
               keep_outcome_parts: bool = False) -> DataFrame:
    """The labelled episode table: episodes with a mapped code both before
    and after delivery, 47 folded prenatal counts, the composite outcome
    ``Depression`` (postnatal depression codes + PHQ_Dep + EPDS_Dep),
    ``PostnatalSleep``, history flags and ``NonMinority``."""
    long = rename_concepts(long)
    episodes = episode_counts(code_windows(long, with_attributes=True), spec,
                              with_attributes=True)
    joined = with_outcome(episodes.where(F.col("has_prenatal") & F.col("has_postnatal")), spec)
    n = {v: F.col(f"`n::{v}`") for v in spec.vocabulary}
    extra = [F.col("depression_codes")] if keep_outcome_parts else []
    return joined.select(
        *K, "Age", "race", "marital_status", "hisp_latino_p", "PHQ_Dep", "EPDS_Dep",
        *fold(n, spec),
        "Depression", "PostnatalSleep",
        F.coalesce(F.col("FirstDepressionInd") < F.col("episode_id"), F.lit(False))
        .alias("PriorDepressionInd"),
        F.coalesce(F.col("FirstAbortedInd") < F.col("episode_id"), F.lit(False))
        .alias("PriorAbortiveOutcome"),
        F.coalesce((F.col("race") == "white") & (F.col("hisp_latino_p") == F.lit(False)),
                   F.lit(False)).alias("NonMinority"),
        *extra)


# ---------------------------------------------------------------- queries

def episode_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Minimum age, first-row demographics and scores, screening flags."""
    return attributes(Inputs(spark, base).long()).drop("FirstDepressionInd", "FirstAbortedInd")


def prenatal_concept_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct codes per episode and concept over periods 0..3."""
    long = rename_concepts(Inputs(spark, base).long())
    return (long.where(prenatal(F.col("Trimester")))
                .groupBy(*K, "vsacname").agg(F.count_distinct("code").alias("n")))


def postnatal_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct postnatal Depression and Sleep codes per episode."""
    long = Inputs(spark, base).long()
    post = long.where(postnatal(F.col("Trimester")))
    c = F.col("vsacname")
    return post.groupBy(*K).agg(
        F.count_distinct(F.when(c == DEPRESSION_CONCEPT, F.col("code"))).alias("depression_codes"),
        F.count_distinct(F.when(c == SLEEP_CONCEPT, F.col("code"))).alias("sleep_codes"))


def wide_table(spark: SparkSession, base: str) -> DataFrame:
    """The labelled episode table."""
    return build_wide(Inputs(spark, base).long())


def outcome_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Wide-table episodes with and without the outcome: by postnatal
    depression codes alone, and with the screening flags added."""
    wide = build_wide(Inputs(spark, base).long(), keep_outcome_parts=True)
    agg = wide.agg(F.count_if(F.col("depression_codes") > 0).alias("cp"),
                   F.count_if(~(F.col("depression_codes") > 0)).alias("cn"),
                   F.count_if(F.col("Depression") > 0).alias("sp"),
                   F.count_if(~(F.col("Depression") > 0)).alias("sn"))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(p).alias("positive"),
                              F.col(c).cast("long").alias("rows"))
                     for m, p, c in [("codes_only", True, "cp"), ("codes_only", False, "cn"),
                                     ("with_screening", True, "sp"),
                                     ("with_screening", False, "sn")]])
    return agg.select(F.inline(rows))


def delivery_year_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of delivery records per year, with a total row."""
    return frequency_table(parse_deliveries(Inputs(spark, base)("deliveries")), "DLVRY_DT_YEAR")


def rh_status_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of delivery records per Rh status, with a total row."""
    return frequency_table(parse_deliveries(Inputs(spark, base)("deliveries")), "RH_STS")
