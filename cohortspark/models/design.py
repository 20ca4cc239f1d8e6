"""Design matrices: study rows as numeric feature arrays and a 0/1 label.

Booleans become 0/1; a text column becomes one indicator per level except
the alphabetically first; numbers pass through.  Text levels are read from
the data (their number is bounded by the column's vocabulary, not by the
row count) and the feature list is fixed before any fitting.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def feature_plan(df: DataFrame, columns) -> list:
    """``[(name, Column)]`` of numeric features for the given columns."""
    plan = []
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in columns if isinstance(types[c], T.StringType)]
    levels = {}
    if text:
        rows = df.select(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").alias("v"))
                                   for c in text]).alias("a")) \
            .select(F.explode("a").alias("e")).select("e.c", "e.v").distinct().collect()
        for r in rows:
            if r.v is not None:
                levels.setdefault(r.c, set()).add(r.v)
    for c in columns:
        col = F.col(f"`{c}`")
        if c in levels or isinstance(types[c], T.StringType):
            for level in sorted(levels.get(c, ()))[1:]:
                plan.append((f"{c}{level}", (col == F.lit(level)).cast("double")))
        else:
            plan.append((c, col.cast("double")))
    return plan


def design(df: DataFrame, columns, label=None, keep=()) -> tuple:
    """Rows with ``x`` (array of doubles in feature order) and ``y`` (0/1
    double), after dropping rows with a null in any used column; returns
    (DataFrame, feature names)."""
    used = list(columns)
    # One condition per column: the planner moves each on its own, where a
    # joint test of all columns would be rewritten for every renamed one.
    complete = df
    if used:
        complete = df.where(reduce(and_, [F.col(f"`{c}`").isNotNull() for c in used]))
    plan = feature_plan(complete, used)
    cols = [*keep, F.array(*[c for _, c in plan]).alias("x")]
    if label is not None:
        cols.append(label.cast("double").alias("y"))
    return complete.select(*cols), [n for n, _ in plan]


def array_score(beta_col: str = "beta") -> F.Column:
    """Probability of class 1 from ``x`` and an array column of coefficients."""
    beta = F.col(beta_col)
    terms = F.aggregate(F.zip_with(F.col("x"), F.slice(beta, 2, F.size(beta) - 1),
                                   lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
    return 1.0 / (1.0 + F.exp(-(F.element_at(beta, 1) + terms)))
