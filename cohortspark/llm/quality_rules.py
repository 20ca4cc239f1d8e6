"""Quality rules as a ledger of failure bits, with DataFrame functions only.

Every rule is evaluated once per text.  The ledger stores what was measured and
one bit for each rule that the text fails.  A policy is a named set of rules, so
applying another version, or asking what a policy would keep without one of its
rules, takes a bitwise test of the stored numbers and never reads a text again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
WORD_GAP = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """A text fails where ``fails`` holds for what was measured."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """All rules.  A rule's place is its bit in stored ledgers, so new ones go
    to the end and none is ever removed."""
    words, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    return [
        Rule("under_10_words", words < 10),
        Rule("repeats_over_20_percent", 100 * F.col("n_repeat_words") > 20 * words),
        Rule("symbols_over_10_percent", 10 * F.col("n_symbols") > words),
        Rule("equal_lines_over_half", 2 * F.col("n_dup_lines") > lines),
        Rule("equal_lines_over_30_percent", 10 * F.col("n_dup_lines") > 3 * lines),
        Rule("words_under_2_letters", chars < 2 * words),
        Rule("words_over_12_letters", chars > 12 * words),
        Rule("under_50_words", words < 50),
    ]


BASE = ("under_10_words", "repeats_over_20_percent")
# Versions stay as they are once they have been used.  Neither judges long
# words, since some scripts put no spaces between words.
POLICIES = {
    "base": BASE,
    "web-1": (*BASE, "symbols_over_10_percent", "equal_lines_over_half", "words_under_2_letters"),
    "strict-1": (*BASE, "symbols_over_10_percent", "equal_lines_over_30_percent", "words_under_2_letters", "under_50_words"),
}


def policy_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << n for n, rule in enumerate(rules())}
    return sum(bits[name] for name in set(names))


def _measured(texts: DataFrame, row: str) -> DataFrame:
    """Adds the measurements to the rows of ``row`` and ``text``.

    Each step is its own projection, so that Spark works out an array once and
    not again for each element that looks into it.
    """
    text = F.col("text")
    texts = texts.select(
        row, text, F.array_remove(F.split(text, WORD_GAP, -1), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(HAS_WORD)).alias("lines"))
    counted = texts.select(
        row, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    measured = [row, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    hashes = F.col("hashes")
    windows = counted.select(*measured, F.slice(
        F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])),
        F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))).alias("windows"))
    # Most texts repeat nothing; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.select(*measured, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("sorted"))
    near = F.col("sorted")
    twice = placed.select(*measured, F.sort_array(F.transform(
        F.filter(near, lambda w, i: w["hash"].eqNullSafe(F.get(near, i + 1)["hash"])
                 | w["hash"].eqNullSafe(F.get(near, i - 1)["hash"])),
        lambda w: w["at"])).alias("starts"))
    # Windows in order: each adds the words that the one before did not hold.
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate("starts", none, lambda so_far, at: F.struct(
        (at + WINDOW).alias("end"), (so_far["words"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("words")))
    return twice.select(*measured, F.coalesce(covered["words"], F.lit(0).cast("long")).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each row as the struct ``row``, what was
    measured in its text, and ``failed``, the bits of the rules it fails.

    A null text has no words.  Repeated rows stay, each with the same numbers.
    Windows are compared by 64-bit hashes of their words.
    """
    texts = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ledger = _measured(texts, "row")
    bits = [F.when(rule.fails, F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(rules())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return ledger.withColumn("failed", failed)


def keeps(policy: str) -> Column:
    """Whether a row of a ledger passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame) -> DataFrame:
    """What each rule does in each policy: ``failed`` counts the rows that fail
    it, ``only`` those that fail no other rule of the policy and would be kept
    without it, ``kept`` those that the policy keeps.  One pass over the bits."""
    cells = []
    for policy, names in POLICIES.items():
        found = F.col("failed").bitwiseAND(F.lit(policy_mask(names)))
        for name in names:
            bit = policy_mask((name,))
            cells.append((policy, name, F.count_if(found.bitwiseAND(F.lit(bit)) != 0), F.count_if(found == bit), F.count_if(found == 0)))
    counts = ledger.agg(*[count.alias(f"{kind}{n}") for n, (_, _, *counts) in enumerate(cells)
                          for kind, count in zip(("failed", "only", "kept"), counts)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"),
                 *[F.col(f"{kind}{n}").alias(kind) for kind in ("failed", "only", "kept")])
        for n, (policy, name, *_) in enumerate(cells)])))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and the verdict of the web
    policy."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"), ("doc_id",))
    return ledger.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~keeps("base")).alias("base_failed"), keeps("web-1").alias("kept"), "n_lines", "failed")
