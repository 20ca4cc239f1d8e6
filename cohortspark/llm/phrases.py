"""Phrases whose words keep company, counted by dynamic itemset counting.

The texts are dealt to a few shards, which are scanned in turn, over and over.
Words are counted from the first scan.  As soon as both phrases that a longer one
is made of (all but its last word, all but its first) have reached the least
count, the longer one is counted too, from the next scan on and for exactly one
cycle, so short and long phrases are counted in the same scans.

Which phrases have reached the least count is told to the tasks by a table of
fixed size: a phrase's hash picks three slots, each of which holds the scan after
which a phrase of that slot first did.  A slot never changes once it is set, so
every phrase has one starting scan, and its count over the cycle is exact.
Phrases that share all slots with others by chance are counted needlessly, never
wrongly.  Phrases are told apart by 62-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.storage import discarded, new_path
from cohortspark.llm.text import Chunk, Words, chunks, delimiter_table, lower_case, mixed, split_words
from cohortspark.llm.tokens import gathered

LONGEST = 4
SHARDS = 4
# Slots of the table sent to the tasks, a byte each.  More of them mean fewer
# needless counts where tens of millions of phrases are frequent.
SLOTS = 1 << 24
NEVER = 255
# The bits of a key from which each of its slots is taken.
SHIFTS = (2, 21, 40)
# Phrases that a task holds before it counts them and passes the counts on.
HELD = 8_000_000
# Phrases that a task remembers to have spelled.
SPELLED = 1 << 20

BREAKS = b".,;:!?\n\v\f\r"
SPLIT = delimiter_table(b" \t" + BREAKS)
IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
_RADIX = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """The words of a run of texts: for each the text and piece that it stands
    in, by number, and a key that depends on the word and its language."""

    chunk: Chunk
    words: Words
    texts: np.ndarray
    pieces: np.ndarray
    keys: np.ndarray


def runs_of(batch: pa.RecordBatch) -> Iterator[Run]:
    """The texts of a batch with text and salt, a number for the language."""
    salts = mixed(batch["salt"].to_numpy().view(np.uint64))
    for chunk in chunks(batch["text"]):
        words = split_words(chunk, SPLIT)
        texts = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
        pieces = np.cumsum(IS_BREAK[chunk.data])[words.starts] + texts
        yield Run(chunk, words, texts, pieces, mixed(words.hashes ^ salts[chunk.first + texts]))


def reached_by(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The scan by which all slots of a key were set."""
    mask = np.uint64(len(slots) - 1)
    found = slots[(keys >> np.uint64(SHIFTS[0])) & mask]
    for shift in SHIFTS[1:]:
        at = np.flatnonzero(found < NEVER)
        found[at] = np.maximum(found[at], slots[(keys[at] >> np.uint64(shift)) & mask])
    return found


def phrases_of(run: Run, slots: np.ndarray) -> Iterator[tuple]:
    """For each length, where the phrases start whose parts have reached the
    least count, their keys, and the scan in which each began to be counted.
    The lowest two bits of a key hold the length less one."""
    where, own, begun = np.arange(len(run.keys)), run.keys & ~np.uint64(3), np.zeros(len(run.keys), np.uint8)
    for length in range(1, LONGEST + 1):
        yield where, own, begun
        if length < LONGEST:
            reached = np.full(len(run.keys) + 1, NEVER, np.uint8)
            reached[where] = reached_by(own, slots)
            where = np.flatnonzero((reached[:-1] < NEVER) & (reached[1:] < NEVER))
            where = where[run.pieces[where] == run.pieces[where + length]]
            begun = np.maximum(reached[where], reached[where + 1]) + 1
            own = run.keys[where]
            for n in range(1, length + 1):
                own = own * _RADIX + run.keys[where + n]
            own = mixed(own) & ~np.uint64(3) | np.uint64(length)


def _count(batches, slots, scan: int, cycle: int) -> Iterator[pa.RecordBatch]:
    """The task's share of the counts of one scan."""
    def counted(held: list) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "count"])

    held, size = [], 0
    for batch in batches:
        for run in runs_of(batch):
            for _, own, begun in phrases_of(run, slots.value):
                held.append(own[scan < begun.astype(int) + cycle])
                size += len(held[-1])
            if size > HELD:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _marked(keys: DataFrame, slots: np.ndarray, scan: int) -> bool:
    """Sets the free slots of the keys to ``scan``; whether there were any.
    Spark turns the keys into bitmaps, so what comes back has a fixed size."""
    places = F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(len(slots) - 1)) for shift in SHIFTS])
    place = F.col("place") + 1  # bitmaps count from 1
    bitmaps = keys.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = False
    for row in bitmaps.collect():
        at = (row.bucket - 1) * 32768 + np.flatnonzero(np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little"))
        at = at[slots[at] == NEVER]
        slots[at] = scan
        found |= len(at) > 0
    return found


def frequent_keys(shards: list[DataFrame], least: int, slots: np.ndarray) -> DataFrame:
    """key and count of all phrases that occur ``least`` times or more.
    Fills ``slots``, with which ``phrases_of`` finds these phrases again."""
    spark = shards[0].sparkSession
    cycle, scan, last, counts, path = len(shards), 0, -1, None, None
    while scan <= last + cycle:  # a phrase begins after its parts and takes a cycle
        sent = spark.sparkContext.broadcast(slots.copy())
        found = shards[scan % cycle].mapInArrow(partial(_count, slots=sent, scan=scan, cycle=cycle), "key long, count long")
        found = found.withColumn("met", F.lit(scan))
        counts = (counts.unionByName(found) if counts else found).groupBy("key").agg(F.sum("count").alias("count"), F.min("met").alias("met"))
        # Rare phrases are forgotten a cycle after they were first met.
        counts = counts.where((F.col("count") >= least) | (F.col("met") + cycle - 1 > scan))
        earlier, path = path, new_path(spark, "phrase-counts")
        counts.write.parquet(path)
        counts = spark.read.schema(counts.schema).parquet(path)
        if earlier:
            discarded(spark, earlier)
        sent.destroy()
        if _marked(counts.where((F.col("count") >= least) & (F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1)), slots, scan):
            last = scan
        scan += 1
    return counts.where(F.col("count") >= least).select("key", "count")


def _spelled(run: Run, where: np.ndarray, length: int) -> pa.Array:
    """The phrases that start at the given words, their words joined by spaces."""
    words = where[:, None] + np.arange(length)
    starts, sizes = run.words.starts[words], (run.words.ends - run.words.starts)[words]
    ends = np.cumsum(sizes.ravel() + 1)
    data = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    data[inside] = lower_case(gathered(run.chunk.data, starts.ravel(), sizes.ravel()))
    bounds = np.append(0, ends[length - 1::length])
    spelled = pa.LargeStringArray.from_buffers(len(where), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return pa.compute.utf8_slice_codeunits(spelled, 0, -1)  # without the last space


def _name(batches, slots, wanted) -> Iterator[pa.RecordBatch]:
    """Spells the wanted phrases, each at least once, and counts the words of
    each language."""
    known = np.zeros(SPELLED, np.uint64)
    for batch in batches:
        langs = batch["lang"]
        for run in runs_of(batch):
            totals = pa.table({"lang": langs.take(pa.array(run.chunk.first + np.arange(len(run.words.firsts) - 1))), "words": np.diff(run.words.firsts)})
            totals = totals.group_by("lang").aggregate([("words", "sum")])
            columns = [(totals["lang"].combine_chunks(), pa.nulls(len(totals), pa.int64()), pa.nulls(len(totals), pa.large_string()), totals["words_sum"].combine_chunks())]
            for length, (where, own, _) in enumerate(phrases_of(run, slots.value), 1):
                place = (own >> np.uint64(2)) & np.uint64(SPELLED - 1)
                new = np.flatnonzero((known[place] != own) & (reached_by(own, wanted.value) < NEVER))
                keys, first = np.unique(own[new], return_index=True)
                where = where[new[first]]
                known[place[new]] = own[new]
                columns.append((langs.take(pa.array(run.chunk.first + run.texts[where])), pa.array(keys.view(np.int64)), _spelled(run, where, length), pa.nulls(len(keys), pa.int64())))
            for column in columns:
                yield pa.RecordBatch.from_arrays([column[0], column[1], column[2].cast(pa.string()), column[3].cast(pa.int64())], names=["lang", "key", "phrase", "words"])


def dealt(texts: DataFrame, shards: int) -> list[DataFrame]:
    """The texts stored in ``shards`` parts of about equal size.  All rows of a
    task go to one part, so no more files are written than there are tasks."""
    spark, path = texts.sparkSession, new_path(texts.sparkSession, "phrase-texts")
    texts.withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(shards))).write.partitionBy("shard").parquet(path)
    whole = spark.read.schema("lang string, salt long, text string, shard int").parquet(path)
    return [whole.where(F.col("shard") == n).drop("shard") for n in range(shards)]


def counted_phrases(docs: DataFrame, least: int = 30, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Every word and phrase of up to four words that occurs ``least`` times or
    more in a language: lang, phrase, count, and n, all words of that language.

    A to Z count as lower case.  No phrase spans punctuation or a line break.
    Overlapping occurrences and repeated rows all count.  A null text is empty, a
    null lang is ``und``.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = dealt(texts, shards)
    reached = np.full(slots, NEVER, np.uint8)
    frequent = frequent_keys(parts, least, reached)
    wanted = np.full(slots, NEVER, np.uint8)
    _marked(frequent, wanted, 0)
    sent = [docs.sparkSession.sparkContext.broadcast(table) for table in (reached, wanted)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    names = whole.mapInArrow(partial(_name, slots=sent[0], wanted=sent[1]), "lang string, key long, phrase string, words long")
    names = names.groupBy("lang", "key").agg(F.min("phrase").alias("phrase"), F.sum("words").alias("n"))
    path = new_path(docs.sparkSession, "phrase-names")
    names.write.parquet(path)
    names = docs.sparkSession.read.schema(names.schema).parquet(path)
    totals = names.where(F.col("key").isNull()).select("lang", "n")  # a row for each language
    return frequent.join(names.drop("n"), "key").join(totals, "lang").select("lang", "phrase", "count", "n")


def _part(first: Column | int, size: Column | int) -> Column:
    """Some of a phrase's words, from the ``first`` on (counted from 1)."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(counted: DataFrame, most: int = 2000, scale: int = 2_000_000, share: int = 80) -> DataFrame:
    """Each language's ``most`` phrases that score highest, with ``rank``.

    A phrase is cut in two where the parts are least bound to each other: where
    ``scale * a / (l + r)``, rounded down, is lowest for the counts of the whole
    and its parts; ties go to the earliest cut.  A phrase is left out where a
    longer one around it has at least ``share`` percent of its count.  Equal
    scores are ordered by count, then by phrase.
    """
    counted = counted.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words"))
    longer = counted.where("length > 1")
    parts = counted.select("lang", "phrase", "count")

    def wide(count: str) -> Column:  # products may pass 64 bits
        return F.col(count).cast("decimal(28,0)")

    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), "n", "length", "words", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "n", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .withColumn("scaled", wide("a") * scale).withColumn("both", wide("l") + wide("r")))
    scored = (cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"),
                                                 F.min(F.struct(F.expr("scaled div both").alias("score"), "k", "l", "r")).alias("cut")))
    spans = F.expr("flatten(transform(sequence(2, length - 1), s -> transform(sequence(1, length - s + 1), f -> array_join(slice(words, f, s), ' '))))")
    around = (longer.where("length > 2").select("lang", F.explode(spans).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("around")))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (wide("around") * 100 < wide("a") * share))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(counted_phrases(spark.read.parquet(f"{folder}/documents.parquet")))
