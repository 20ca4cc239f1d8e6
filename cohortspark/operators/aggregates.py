"""Counts, frequency tables and per-group statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _percent(count, total):
    return F.round(F.try_divide(count * F.lit(100.0), total), 2)


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count and percent per value (as text; null a group of its own), plus a
    ``TOTAL`` row told apart from a null value by ``grouping``.  Ordered by
    count descending, the total row last."""
    counts = (df.rollup(column)
              .agg(F.count(F.lit(1)).alias("count"), F.grouping(column).alias("g")))
    total = F.max(F.when(F.col("g") == 1, F.col("count"))).over(Window.partitionBy())
    return (counts
            .select(F.when(F.col("g") == 1, F.lit("TOTAL"))
                    .otherwise(F.col(column).cast("string")).alias("value"),
                    (F.col("g") == 1).alias("is_total"),
                    F.col("count"),
                    _percent(F.col("count"), total).alias("percent"))
            .orderBy(F.col("is_total").asc(), F.col("count").desc(), F.col("value").asc_nulls_first()))


def null_breakdown(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """``FALSE`` (null), ``TRUE`` (present) and ``TOTAL`` rows for "is not
    null", with count and percent of all rows to two places; empty
    categories show 0."""
    c = F.col(column)
    agg = df.agg(F.count_if(c.isNull()).alias("f"), F.count_if(c.isNotNull()).alias("t"),
                 F.count(F.lit(1)).alias("n"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("FALSE").alias("not_null"), F.col("f").alias("count")),
        F.struct(F.lit("TRUE").alias("not_null"), F.col("t").alias("count")),
        F.struct(F.lit("TOTAL").alias("not_null"), F.col("n").alias("count")))).alias("r"),
        F.col("n"))
    out = rows.select(F.col("r.not_null").alias("not_null"), F.col("r.count").alias("count"),
                      _percent(F.col("r.count"), F.col("n")).alias("percent"))
    if label is not None:
        out = out.select(F.lit(label).alias("score"), "*")
    return out
