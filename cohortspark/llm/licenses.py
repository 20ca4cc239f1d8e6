"""Licence mentions in texts, found with DataFrame functions only.

Three set phrases are looked up word by word in every text.  Texts that
mention licences at all are also held against ordered signature rules, each
tried only where its keyword occurs.  Where matches overlap, one that lies
within a match of the same or a more telling form is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.license_rules import FORMS, NEEDED, USED, Rule, signature_rules

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _words(text: Column) -> Column:
    """How many words a run of words holds, each after a blank."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(text: Column, rule: Column) -> Column:
    """The places of a rule: start, minus end, order and label."""
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    pairs = F.arrays_zip(F.split(text, rule["pattern"], -1).alias("before"), found.alias("match"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int,order:int,label:string>>").alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["before"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), (-end).alias("back"), rule["order"].alias("order"), rule["label"].alias("label"))
        spans = F.when(pair["match"].isNotNull(), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pairs, none, add, lambda x: x["spans"])


def _resolved(spans: Column) -> Column:
    """Labels of the matches that no other suppresses, and the order of the
    most telling one."""
    forms = range(len(FORMS))
    none = F.struct(*(F.lit(-1).alias(f"reach{k}") for k in forms), F.lit(len(FORMS)).alias("best"), F.array().cast("array<string>").alias("labels"))

    def add(so_far: Column, span: Column) -> Column:
        end = -span["back"]
        inside = reduce(Column.__or__, ((span["order"] >= k) & (so_far[f"reach{k}"] >= end) for k in forms))
        reach = [F.when(~inside & (span["order"] == k), F.greatest(so_far[f"reach{k}"], end)).otherwise(so_far[f"reach{k}"]).alias(f"reach{k}") for k in forms]
        return F.struct(*reach, F.when(inside, so_far["best"]).otherwise(F.least(so_far["best"], span["order"])).alias("best"),
                        F.when(inside, so_far["labels"]).otherwise(F.array_union(so_far["labels"], F.array(span["label"]))).alias("labels"))

    return F.aggregate(F.sort_array(spans), none, add, lambda x: F.struct(x["best"].alias("best"), x["labels"].alias("labels")))


def license_mentions(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id; n_words; n_base, the places of the
    set phrases; first_word and last_word, where the first and the last of
    them start (from 0, else null); base_labels; labels, with those of the
    signature rules; and score, how telling the best mention is (0 to 1).

    Words are runs of digits, letters and characters beyond ASCII, in lower
    case.  Null and empty texts have none.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    rows = docs.select("doc_id", F.concat(F.lit(" "), F.trim(plain), F.lit(" ")).alias("words"))
    words = F.col("words")
    rows = rows.withColumn("n_words", F.when(F.trim(words) == "", 0).otherwise(_words(words) - 1))

    places = []
    for phrase in PHRASES:
        parts = F.when(F.contains(words, F.lit(f" {phrase} ")), F.split(words, f" {phrase}(?= )", -1))
        places.append(F.struct((F.size(parts) - 1).alias("n"), _words(parts[0]).alias("first"),
                               (F.col("n_words") - _words(F.element_at(parts, -1)) + 1 - len(phrase.split())).alias("last"), parts.isNotNull().alias("found")))
    rows = rows.withColumn("base", F.array(*places))
    base = F.filter("base", lambda p: p["found"])

    # One literal for each field: one for each field of each rule takes long to plan.
    fields = {name: F.split(F.lit("\n".join(map(str, values))), "\n") for name, values in zip(Rule._fields, zip(*signature_rules()))}
    rules = F.arrays_zip(*(values.cast("array<int>" if name == "order" else "array<string>").alias(name) for name, values in fields.items()))
    # Every rule's matches hold one of these.
    mentioned = reduce(Column.__or__, (F.contains(words, F.lit(part)) for part in NEEDED), words.rlike(USED))
    tried = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    rows = rows.withColumn("signatures", F.when(mentioned, _resolved(F.flatten(F.transform(tried, lambda rule: _matches(words, rule))))))

    base_labels = F.array_distinct(F.filter(F.array(*(F.when(F.col("base")[k]["found"], F.lit(label)) for k, label in enumerate(PHRASES.values()))), lambda x: x.isNotNull()))
    certainty = F.array(*(F.lit(share) for share, _ in FORMS), F.lit(0.0))
    return rows.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.aggregate(base, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["last"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("signatures.labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.get(certainty, F.col("signatures.best")), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions in all documents."""
    return license_mentions(spark.read.parquet(f"{folder}/documents.parquet"))
