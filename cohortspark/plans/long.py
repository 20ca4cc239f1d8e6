"""Raw extract -> long table.

One lazy plan: scan the packed extract, explode every code list into
tokens in a single Generate, map tokens to concepts with a broadcast join
against the (fixed-size, checked) value sets, then attach history,
demographics and delivery attributes.

Scale notes.  History (each patient's first depression and abortive
episodes) is an aggregate with map-side partial aggregation, never a window
over a patient: the placeholder patient holds about a tenth of all rows and
a window would put them in one task.  The history, demographics and
exclusion list are joined to the per-episode delivery table first, so the
large token table is joined exactly once, on the episode key, which is not
skewed.  The tasks of that join, and of every aggregate that reuses its
partitioning, grow in number with the extract and not in size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import episode_number, max_of_list, normalize_code, patient_number
from ..operators.aggregates import null_breakdown
from ..operators.joins import small_side
from ..operators.reshape import explode_codes
from ..sources.tables import read_table, table_bytes
from ..spec import (ABORTIVE_CONCEPT, DEPRESSION_HISTORY_CONCEPTS, LONG_RENAMES,
                    SYSTEM_COLUMNS)

K = ["patient_id", "episode_id"]
# Bytes of the stored extract whose events one task brings together by episode.
# Packed lists grow about tenfold when they are unpacked, sorted and counted.
EXTRACT_BYTES_PER_TASK = 3_000_000

LONG_COLUMNS = ["patient_id", "episode_id", "Trimester", "Age", "PHQ", "EPDS", "codesystem",
                "code", "loincvalue", "vsacname", "description", "FirstDepressionInd",
                "FirstAbortedInd", "marital_status", "race", "hisp_latino_p", "DLVRY_DT_YEAR",
                "RH_STS", "DLVRY_METHOD", "GEST_AGE_WKS"]
TOKEN_COLUMNS = ["patient_id", "episode_id", "Trimester", "Age", "PHQ", "EPDS", "codesystem",
                 "code", "loincvalue"]
MAPPED_COLUMNS = TOKEN_COLUMNS + ["vsacname", "description"]
# Bits of the packed events of an episode.
DEPRESSION_EVENT, ABORTIVE_EVENT = 1, 2
DELIVERY_ATTRIBUTES = ["DLVRY_DT_YEAR", "RH_STS", "DLVRY_METHOD", "GEST_AGE_WKS"]


# ---------------------------------------------------------------- parsing

def parse_extract(raw: DataFrame, keep_lists: bool = False) -> DataFrame:
    """Typed view of the packed extract (null tokens already applied):
    patient and episode numbers, period, age and the largest score of each
    screening list."""
    lists = list(SYSTEM_COLUMNS.values()) if keep_lists else []
    return raw.select(
        F.col("MyLUA_Index_PatientID").alias("patient_id"),
        episode_number("MyLua_OBEpisode_ID").alias("episode_id"),
        F.col("trimester").alias("Trimester"),
        F.col("Age_at_Trimester").alias("Age"),
        max_of_list("PHQ_Scrs").alias("PHQ"),
        max_of_list("EPDS_Scrs").alias("EPDS"),
        max_of_list("GAD_Scrs").alias("GAD"),
        F.col("Extract_DtTm"),
        *lists)


def tokenize_extract(raw: DataFrame) -> DataFrame:
    """One row per code token of the four packed lists (repeats kept),
    scores parsed once per row before the explode."""
    parsed = parse_extract(raw, keep_lists=True)
    return explode_codes(parsed, keep=["patient_id", "episode_id", "Trimester", "Age", "PHQ",
                                       "EPDS"])


def clean_concepts(value_sets: DataFrame) -> DataFrame:
    """Value sets (null tokens applied) with dotless diagnosis codes."""
    return value_sets.select("vsacname", "codesystem",
                             normalize_code("codesystem", "code").alias("code"), "description")


def map_codes(tokens: DataFrame, concepts: DataFrame) -> DataFrame:
    """Inner, many-to-many join of tokens to concepts on (system, code);
    unmapped tokens vanish and 'Cesarean' becomes 'CesareanBirth'."""
    rename = F.col("vsacname")
    for old, new in LONG_RENAMES.items():
        rename = F.when(F.col("vsacname") == old, F.lit(new)).otherwise(rename)
    lookup = concepts.where(F.col("code").isNotNull() & F.col("codesystem").isNotNull()) \
        .select("codesystem", "code", rename.alias("vsacname"), "description")
    return tokens.join(small_side(lookup), ["codesystem", "code"], "inner") \
        .select(*MAPPED_COLUMNS)


def resolve_demographics(demo: DataFrame, race_xwalk: DataFrame,
                         ethnicity_xwalk: DataFrame) -> DataFrame:
    """Race and ethnicity through two inner lookups (an unlisted or null
    label drops the row); marital status in lower case."""
    return (demo.join(small_side(race_xwalk), "p_race", "inner")
                .join(small_side(ethnicity_xwalk), "p_ethcty", "inner")
                .select(F.col("MyLUA_Index_PatientID").alias("patient_id"),
                        F.lower("MRTL_STS").alias("marital_status"), "race", "hisp_latino_p"))


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery key split into patient and episode numbers, attributes kept."""
    return deliveries.select(patient_number("MyLua_OBEpisode_ID").alias("patient_id"),
                             episode_number("MyLua_OBEpisode_ID").alias("episode_id"),
                             *DELIVERY_ATTRIBUTES)


# ---------------------------------------------------------------- history

def episode_flags(mapped: DataFrame) -> DataFrame:
    """Per (patient, episode), null episode included: whether the episode has
    a depression-history code and whether it has an abortive code."""
    return mapped.groupBy(*K).agg(
        F.bool_or(F.col("vsacname").isin(*DEPRESSION_HISTORY_CONCEPTS)).alias("has_depression"),
        F.bool_or(F.col("vsacname") == ABORTIVE_CONCEPT).alias("has_abortive"))


def first_events(mapped: DataFrame) -> DataFrame:
    """Each patient's earliest depression/antidepressant episode and earliest
    abortive episode over all periods (null episodes ignored)."""
    flags = episode_flags(mapped)
    return flags.groupBy("patient_id").agg(
        F.min(F.when(F.col("has_depression"), F.col("episode_id"))).alias("FirstDepressionInd"),
        F.min(F.when(F.col("has_abortive"), F.col("episode_id"))).alias("FirstAbortedInd"))


def history_events(mapped: DataFrame) -> tuple:
    """(each patient's first events, the abortive episodes).

    Only rows of the history concepts are shuffled; a patient without any is
    absent.  An episode's events are packed into one number and both results
    ask for the same rows and columns, so Spark builds the per-episode table
    once and reuses its shuffle for the other."""
    concept = F.col("vsacname")
    events = (mapped.where(concept.isin(*DEPRESSION_HISTORY_CONCEPTS, ABORTIVE_CONCEPT)
                           & F.col("patient_id").isNotNull() & F.col("episode_id").isNotNull())
              .groupBy(*K).agg(F.bit_or(F.when(concept == ABORTIVE_CONCEPT, ABORTIVE_EVENT)
                                        .otherwise(DEPRESSION_EVENT)).alias("events")))

    def has(event):
        return F.col("events").bitwiseAND(F.lit(event)) != 0

    firsts = events.groupBy("patient_id").agg(
        F.min(F.when(has(DEPRESSION_EVENT), F.col("episode_id"))).alias("FirstDepressionInd"),
        F.min(F.when(has(ABORTIVE_EVENT), F.col("episode_id"))).alias("FirstAbortedInd"))
    return firsts, events.where(has(ABORTIVE_EVENT)).select(*K)


def abortive_keys(mapped: DataFrame) -> DataFrame:
    """Distinct episodes (non-null keys) carrying an abortive-outcome code."""
    return (mapped.where((F.col("vsacname") == ABORTIVE_CONCEPT) & F.col("episode_id").isNotNull()
                         & F.col("patient_id").isNotNull())
                  .select(*K).distinct())


def drop_abortive(mapped: DataFrame, abortive: DataFrame, firsts: DataFrame) -> DataFrame:
    """Anti join removing every row of an abortive episode (rows with a null
    episode stay), then each patient's first-event episodes."""
    kept = mapped.join(abortive, K, "left_anti")
    return kept.join(firsts, "patient_id", "left") \
        .select(*MAPPED_COLUMNS, "FirstDepressionInd", "FirstAbortedInd")


def episode_dimensions(deliveries: DataFrame, firsts: DataFrame, demographics: DataFrame,
                       abortive: DataFrame) -> DataFrame:
    """Per delivered, non-abortive episode: history, demographics (left, so a
    patient with two resolved rows doubles) and delivery attributes."""
    d = deliveries.where(F.col("patient_id").isNotNull() & F.col("episode_id").isNotNull())
    return (d.join(abortive, K, "left_anti")
             .join(firsts, "patient_id", "left")
             .join(demographics, "patient_id", "left"))


def by_episode(events: DataFrame, tasks: int | None) -> DataFrame:
    """Events with an episode's rows in one of ``tasks`` tasks; None leaves their
    number to Spark."""
    return events if tasks is None else events.repartition(tasks, *K)


def build_long_from_mapped(mapped: DataFrame, deliveries: DataFrame, demographics: DataFrame,
                           tasks: int | None = None) -> DataFrame:
    """The long table from mapped code rows, parsed deliveries and resolved
    demographics (history and exclusions are derived from ``mapped``)."""
    firsts, abortive = history_events(mapped)
    dims = episode_dimensions(deliveries, firsts, demographics, abortive)
    keyed = mapped.where(F.col("patient_id").isNotNull() & F.col("episode_id").isNotNull())
    return by_episode(keyed, tasks).join(dims, K, "inner").select(*LONG_COLUMNS)


def build_long(raw: DataFrame, value_sets: DataFrame, demo: DataFrame, deliveries: DataFrame,
               race_xwalk: DataFrame, ethnicity_xwalk: DataFrame,
               tasks: int | None = None) -> DataFrame:
    """The long table: one row per mapped code occurrence of delivered,
    non-abortive episodes, with history, demographics and delivery."""
    mapped = map_codes(tokenize_extract(raw), clean_concepts(value_sets))
    return build_long_from_mapped(mapped, parse_deliveries(deliveries),
                                  resolve_demographics(demo, race_xwalk, ethnicity_xwalk), tasks)


# ---------------------------------------------------------------- inputs

class Inputs:
    """The study's input tables under one folder, each read with its
    declared schema and only the columns a plan asks for.  ``fmt`` is
    "parquet" or, for folders of ``<table>.csv`` with header lines, "csv"."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark, self.base, self.fmt = spark, base, fmt

    def __call__(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns, fmt=self.fmt)

    @property
    def extract(self):
        return self("trimester_rows", ["MyLUA_Index_PatientID", "MyLua_OBEpisode_ID", "trimester",
                                       "Age_at_Trimester", *SYSTEM_COLUMNS.values(), "PHQ_Scrs",
                                       "EPDS_Scrs", "GAD_Scrs", "Extract_DtTm"])

    @property
    def event_tasks(self) -> int:
        """Tasks for work on the extract's events: as many as its size asks for,
        and for a small extract up to one per core."""
        size = table_bytes(self.spark, self.base, "trimester_rows", self.fmt)
        cores = self.spark.sparkContext.defaultParallelism
        return max(1, math.ceil(size / EXTRACT_BYTES_PER_TASK),
                   min(cores, 10 * size // EXTRACT_BYTES_PER_TASK))

    def long(self) -> DataFrame:
        return build_long(self.extract, self("value_sets"), self("demographics"),
                          self("deliveries"), self("race_xwalk"), self("ethnicity_xwalk"),
                          self.event_tasks)

    def mapped(self) -> DataFrame:
        return map_codes(tokenize_extract(self.extract), clean_concepts(self("value_sets")))

    def demographics_resolved(self) -> DataFrame:
        return resolve_demographics(self("demographics"), self("race_xwalk"),
                                    self("ethnicity_xwalk"))


# ---------------------------------------------------------------- queries

def parsed_trimester_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed, parsed extract: episode number, period, age and largest scores."""
    return parse_extract(Inputs(spark, base).extract)


def code_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per code token of the four packed lists."""
    return tokenize_extract(Inputs(spark, base).extract).select(*TOKEN_COLUMNS)


def clean_value_sets(spark: SparkSession, base: str) -> DataFrame:
    """Concept definitions with null tokens applied and dotless diagnoses."""
    return clean_concepts(Inputs(spark, base)("value_sets"))


def mapped_code_rows(spark: SparkSession, base: str) -> DataFrame:
    """Code tokens mapped to every concept listing them."""
    return Inputs(spark, base).mapped()


def demographics_resolved(spark: SparkSession, base: str) -> DataFrame:
    """Demographics with race and ethnicity resolved through the crosswalks."""
    return Inputs(spark, base).demographics_resolved()


def parsed_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Delivery records with patient and episode numbers."""
    return parse_deliveries(Inputs(spark, base)("deliveries"))


def first_event_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's first depression and first abortive episode."""
    return first_events(Inputs(spark, base).mapped())


def abortive_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Episodes carrying an abortive-outcome code."""
    return abortive_keys(Inputs(spark, base).mapped())


def non_abortive_rows(spark: SparkSession, base: str) -> DataFrame:
    """Mapped rows without abortive episodes, with first-event episodes."""
    mapped = Inputs(spark, base).mapped()
    firsts, abortive = history_events(mapped)
    return drop_abortive(mapped, abortive, firsts)


def long_table(spark: SparkSession, base: str) -> DataFrame:
    """The long table of delivered, non-abortive episodes."""
    return Inputs(spark, base).long()


def cohort_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, patients and episodes after explode, concept join, exclusion and
    delivery join, exposing silent row loss and multiplication.

    One pass instead of four pipelines: every token is looked up in a
    per-code table (how many concepts list it, whether one is the abortive
    concept) and reduced to one row per episode with its token and mapped
    row counts.  Each stage's rows are then sums over episodes, with the
    delivery and demographic row multiplicities joined per episode, so only
    per-episode partial aggregates are shuffled."""
    inp = Inputs(spark, base)
    tokens = tokenize_extract(inp.extract).select(*K, "codesystem", "code")
    per_code = (clean_concepts(inp("value_sets"))
                .where(F.col("code").isNotNull() & F.col("codesystem").isNotNull())
                .groupBy("codesystem", "code")
                .agg(F.count(F.lit(1)).alias("m"),
                     F.bool_or(F.col("vsacname") == ABORTIVE_CONCEPT).alias("a")))
    episodes = (tokens.join(small_side(per_code), ["codesystem", "code"], "left")
                .groupBy(*K)
                .agg(F.count(F.lit(1)).alias("tokens"),
                     F.coalesce(F.sum("m"), F.lit(0)).alias("mapped"),
                     F.coalesce(F.bool_or("a"), F.lit(False)).alias("abortive")))
    keyed = F.col("patient_id").isNotNull() & F.col("episode_id").isNotNull()
    delivery_rows = (parse_deliveries(inp("deliveries")).where(keyed)
                     .groupBy(*K).agg(F.count(F.lit(1)).alias("dn")))
    demographic_rows = (inp.demographics_resolved().groupBy("patient_id")
                        .agg(F.count(F.lit(1)).alias("pn")))
    # Both lookups have one row per key, so the left joins keep one row per
    # episode; all four stages come out of one aggregate over that table.
    per_episode = (episodes.join(delivery_rows, K, "left")
                   .join(demographic_rows, "patient_id", "left"))
    mapped = F.col("mapped") > 0
    kept = mapped & ~(F.col("abortive") & keyed)
    delivered = kept & F.col("dn").isNotNull()
    stages = [("explode", F.lit(True), F.col("tokens")),
              ("concept_join", mapped, F.col("mapped")),
              ("exclusion", kept, F.col("mapped")),
              ("delivery_join", delivered,
               F.col("mapped") * F.col("dn") * F.coalesce(F.col("pn"), F.lit(1)))]
    aggs = []
    for i, (_, member, rows) in enumerate(stages):
        aggs += [F.coalesce(F.sum(F.when(member, rows)), F.lit(0)).cast("long").alias(f"r{i}"),
                 F.count_distinct(F.when(member, F.col("patient_id"))).alias(f"p{i}"),
                 F.count_if(member & keyed).cast("long").alias(f"e{i}")]
    totals = per_episode.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"r{i}").alias("rows"),
                 F.col(f"p{i}").alias("patients"), F.col(f"e{i}").alias("episodes"))
        for i, (name, _, _) in enumerate(stages)])))


def score_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Long-table rows with and without a PHQ and an EPDS score."""
    long = Inputs(spark, base).long().select("PHQ", "EPDS")
    return null_breakdown(long, "PHQ", "PHQ").unionByName(null_breakdown(long, "EPDS", "EPDS"))


def latest_trimester_rows(spark: SparkSession, base: str) -> DataFrame:
    """Restated extract rows resolved: per patient, episode key and period,
    only rows of the latest extraction time, exact repeats reduced to one.

    The window is partitioned by the row's own key (patient, episode key,
    period), which is small even for the placeholder patient; the following
    de-duplication reuses that partitioning, so the plan has one shuffle."""
    from pyspark.sql import Window
    raw = read_table(spark, base, "trimester_rows", tokens=False)
    keys = ["MyLUA_Index_PatientID", "MyLua_OBEpisode_ID", "trimester"]
    latest = F.max("Extract_DtTm").over(Window.partitionBy(*keys))
    return (raw.withColumn("_latest", latest)
               .where(F.col("Extract_DtTm") == F.col("_latest"))
               .drop("_latest")
               .dropDuplicates())


def write_long(spark: SparkSession, base: str, out: str) -> dict:
    """Writes the long table and its stage counts beside it, replacing any
    earlier ones; returns the two paths."""
    from ..sources.sinks import write_table
    import os
    long_path = write_table(long_table(spark, base), os.path.join(out, "long"))
    counts_path = write_table(cohort_stage_counts(spark, base).coalesce(1),
                              os.path.join(out, "cohort_stage_counts"))
    return {"long": long_path, "cohort_stage_counts": counts_path}
