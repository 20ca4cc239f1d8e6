"""Running totals and exact quantiles over groups of any size.

Equal values are counted first.  Each group's distinct values are then cut into
ranges of about equal size, so a group that holds a third of all rows is worked
on by many tasks: a window never spans more than one range, and the ranges' own
totals carry over from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import small_side

RANGES = 64


def in_ranges(values: DataFrame, by: list, value: str, ranges: int = RANGES) -> DataFrame:
    """Adds ``range``: the number of the value's range within its group.  The
    result is stored, because limits found again could differ."""
    shares = F.array(*[F.lit(n / ranges) for n in range(1, ranges)])
    limits = F.percentile_approx(value, shares, F.lit(ranges * 20)).alias("_limits")
    if by:
        joined = values.join(small_side(values.groupBy(*by).agg(limits)), by)
    else:
        found = values.agg(limits).first()[0] or []
        joined = values.withColumn("_limits", F.lit(found).cast("array<double>"))
    place = F.size(F.filter("_limits", lambda limit: limit < F.col(value)))
    return joined.withColumn("range", place).drop("_limits").checkpoint(eager=True)


def running(ranged: DataFrame, by: list, value: str, amount: Column, name: str, total=F.sum, merge=lambda a, b: a + F.coalesce(b, F.lit(0)),
            descending: bool = False) -> DataFrame:
    """Adds ``name``: ``total`` of ``amount`` over the group's rows up to and with
    this one in the order of ``value``, which is unique within a group.
    ``merge`` joins the total within a range to that of the ranges before it."""
    def order(column: str) -> Column:
        return F.desc(column) if descending else F.asc(column)

    rows = ranged.withColumn("_amount", amount)
    before = Window.partitionBy(*by).orderBy(order("range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*by, "range").agg(total("_amount").alias("_range")).withColumn("_before", total("_range").over(before)).drop("_range")
    within = Window.partitionBy(*by, "range").orderBy(order(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_within", total("_amount").over(within)).join(small_side(carried), [*by, "range"])
            .withColumn(name, merge(F.col("_within"), F.col("_before"))).drop("_amount", "_within", "_before"))


def exact_quantiles(df: DataFrame, by: list, value: str, shares: dict) -> DataFrame:
    """Per group the quantiles of the non-null ``value``, repeats included:
    ``shares`` maps column names to shares.  They interpolate linearly between
    order statistics, at position ``(n - 1) * share``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = running(in_ranges(counts, by, value), by, value, F.col("_n"), "_upto")
    sizes = upto.groupBy(*by).agg(F.max("_upto").alias("_size"))
    rows = upto.join(small_side(sizes), by)
    found = []
    for name, share in shares.items():
        low = F.floor((F.col("_size") - 1) * share)
        for end, at in (("low", low), ("high", F.least(low + 1, F.col("_size") - 1))):
            holds = (F.col("_upto") - F.col("_n") <= at) & (at < F.col("_upto"))
            found.append(F.max(F.when(holds, F.col(value))).alias(f"_{name}_{end}"))
        found.append(F.max((F.col("_size") - 1) * share - low).alias(f"_{name}_part"))
    ends = rows.groupBy(*by).agg(*found)

    def between(name: str) -> Column:
        low, high, part = (F.col(f"_{name}_{end}") for end in ("low", "high", "part"))
        return F.least(high, low + (high - low) * part).alias(name)

    return ends.select(*by, *[between(name) for name in shares])


def adjusted_p_values(df: DataFrame, p: str, name: str) -> DataFrame:
    """Adds Benjamini-Hochberg values: for each row the smallest
    ``m * p' / (rows with a value up to p')`` over all ``p' >= p``, where ``m``
    counts the non-null values; null where ``p`` is."""
    counts = df.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = in_ranges(counts, [], "_p")
    ranked = running(ranged, [], "_p", F.col("_n"), "_rank")
    m = ranked.agg(F.max("_rank")).first()[0]
    scaled = ranked.withColumn("_scaled", F.lit(m).cast("long") * F.col("_p") / F.col("_rank"))
    least = running(scaled, [], "_p", F.col("_scaled"), name, F.min, F.least, descending=True)
    return df.join(least.select("_p", name), F.col(p) == F.col("_p"), "left").drop("_p")
