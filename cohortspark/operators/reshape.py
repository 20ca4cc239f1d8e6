"""Reshaping: unpivot packed code lists, explode tokens, pivot counts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import normalize_code, observation_code, observation_value
from ..spec import CODE_SYSTEMS, LIST_SEPARATOR, SYSTEM_COLUMNS


def explode_codes(df: DataFrame, keep, columns: dict | None = None,
                  sep: str = LIST_SEPARATOR) -> DataFrame:
    """Unpivots the packed lists and explodes them into one row per token.
    Repeated tokens stay; tokens are not trimmed; null lists add nothing.
    Adds ``codesystem``, ``system_rank``, ``code`` (dotless for diagnoses)
    and ``loincvalue`` (observations only).

    Each list is exploded by its own plain Generate over a scan pruned to
    the kept columns and that list, and the four results are concatenated
    (a union, no shuffle).  This stays inside whole-stage codegen and gives
    the scan four times as many tasks, where one Generate over an array of
    tagged structs would run lambda functions row by row."""
    columns = columns or {s: SYSTEM_COLUMNS[s] for s in CODE_SYSTEMS}
    parts = []
    for rank, (system, column) in enumerate(columns.items()):
        token = F.col("token")
        if system == "LOINC":
            code, value = observation_code(token), observation_value(token)
        else:
            code, value = normalize_code(F.lit(system), token), F.lit(None).cast("string")
        exploded = df.select(*keep, F.explode(F.split(F.col(column), re.escape(sep), -1))
                             .alias("token"))
        parts.append(exploded.select(*keep, F.lit(system).alias("codesystem"),
                                     F.lit(rank).alias("system_rank"), code.alias("code"),
                                     value.alias("loincvalue")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unpivot_categories(df: DataFrame, code: str, columns, name: str = "CCSR_cat") -> DataFrame:
    """Category slots to distinct ``(code, category)`` pairs without nulls."""
    return (df.select(code, F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
            .where(F.col(name).isNotNull())
            .distinct())


def pivot_values(df: DataFrame, keys, name: str, value: str, names) -> DataFrame:
    """Long to wide with one value per cell (null where absent)."""
    return df.groupBy(*keys).pivot(name, list(names)).agg(F.first(value, ignorenulls=True))
