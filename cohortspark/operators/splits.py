"""Exact-size, repeatable random splits without collecting a group.

A row's draw order is a 64-bit hash of (seed, salt, row id).  To find each
row's rank inside its group without a window over the whole group, rows are
counted per (group, hash bucket); cumulative counts give each bucket's
offset, and only the rows of one bucket are sorted together.  A group of
any size is therefore ranked by many small tasks, and the result is the
same for any partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import small_side

BUCKETS = 1024  # a power of two


def draw_key(seed: int, salt, row_id) -> Column:
    """Non-negative 63-bit draw order of a row for a seed and salt."""
    parts = [F.lit(int(seed))] + ([salt] if not isinstance(salt, (list, tuple)) else list(salt))
    parts += row_id if isinstance(row_id, (list, tuple)) else [row_id]
    return F.xxhash64(*[F.col(p) if isinstance(p, str) else p for p in parts]) \
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _placed(df: DataFrame, group: list, key: Column, buckets: int) -> DataFrame:
    """Each row with its key and bucket, the rows of its group in earlier buckets
    and in its own, and ``n``, the group's row count."""
    # Buckets are ranges of the key (its top bits), so ordering by bucket
    # then key is ordering by key, whatever the number of buckets.
    bits = max(0, int(buckets).bit_length() - 1)
    k = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), 63 - bits))
    counts = k.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*group, "_bucket", "_cnt",
                            (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy(*group)).alias("n"))
    return k.join(small_side(offsets), [*group, "_bucket"], "inner")


def _ranked(placed: DataFrame, group: list, tie: list) -> DataFrame:
    inner = Window.partitionBy(*group, "_bucket").orderBy("_key", *tie)
    return placed.withColumn("rank", F.col("_offset") + F.row_number().over(inner))


def rank_within(df: DataFrame, group, key: Column, tie=None, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``rank`` (1-based position by ``key`` within ``group``) and ``n``
    (the group's row count)."""
    group = list(group)
    return _ranked(_placed(df, group, key, buckets), group, list(tie or [])) \
        .drop("_key", "_bucket", "_cnt", "_offset")


def split_count(n: Column, fraction: float, rounding: str) -> Column:
    """floor / ceil of fraction * n, computed exactly for decimal fractions."""
    num, den = _as_ratio(fraction)
    exact = n * F.lit(num)
    return (F.floor(exact / F.lit(den)) if rounding == "floor"
            else F.ceil(exact / F.lit(den))).cast("long")


def _as_ratio(fraction: float):
    from fractions import Fraction
    f = Fraction(str(fraction))
    return f.numerator, f.denominator


def exact_split(df: DataFrame, group, row_id, seed: int, salt, fraction: float,
                rounding: str, first: str, second: str, part: str = "part") -> DataFrame:
    """Marks ``rounding(fraction * n)`` rows of each group as ``first`` and the
    others as ``second``, drawn without replacement.  Only the rows of the bucket
    in which a group is cut are sorted; ``df`` is read three times."""
    ids, group = list(row_id) if isinstance(row_id, (list, tuple)) else [row_id], list(group)
    placed = _placed(df, group, draw_key(seed, salt, ids), BUCKETS)
    take = split_count(F.col("n"), fraction, rounding)
    cut = (F.col("_offset") < take) & (F.col("_offset") + F.col("_cnt") > take)
    whole = placed.where(~cut).withColumn("rank", F.col("_offset") + 1)
    return (whole.unionByName(_ranked(placed.where(cut), group, ids))
            .withColumn(part, F.when(F.col("rank") <= take, F.lit(first)).otherwise(F.lit(second)))
            .drop("_key", "_bucket", "_cnt", "_offset", "rank", "n"))


def balanced_folds(df: DataFrame, group, row_id, seed: int, salt, folds: int,
                   name: str = "fold") -> DataFrame:
    """Assigns folds 1..k in turn along a random order, so fold sizes within a
    group differ by at most one."""
    ids = row_id if isinstance(row_id, (list, tuple)) else [row_id]
    ranked = rank_within(df, group, draw_key(seed, salt, ids), tie=ids)
    return ranked.withColumn(name, (F.pmod(F.col("rank") - 1, F.lit(folds)) + 1).cast("int")) \
        .drop("rank", "n")
