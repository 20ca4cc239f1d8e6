"""Scalar functions over codes, keys, score lists and labels."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import CODE_SYSTEMS, LIST_SEPARATOR

# An episode key is "<patient digits>-<episode digits>"; anything else
# (leading space, "_" for "-", a trailing "-") is unusable.
EPISODE_KEY_PATTERN = r"^[0-9]+-[0-9]+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def episode_number(key) -> Column:
    """Episode number of a key ``"1812-2"`` -> 2; null for malformed keys."""
    k = _col(key)
    return F.when(k.rlike(EPISODE_KEY_PATTERN),
                  F.regexp_extract(k, r"-([0-9]+)$", 1).try_cast("int"))


def patient_number(key) -> Column:
    """Patient number of a key ``"1812-2"`` -> 1812; null for malformed keys."""
    k = _col(key)
    return F.when(k.rlike(EPISODE_KEY_PATTERN),
                  F.regexp_extract(k, r"^([0-9]+)-", 1).try_cast("long"))


def normalize_code(system, code) -> Column:
    """Diagnosis (ICD10CM) codes lose every dot; other codes are unchanged."""
    return F.when(_col(system) == F.lit("ICD10CM"), F.translate(_col(code), ".", "")) \
        .otherwise(_col(code))


def observation_code(token) -> Column:
    """Observation code: the token cut at its first colon, unless nothing
    follows that colon ('a:' stays 'a:')."""
    return F.regexp_replace(_col(token), ":.+$", "")


def observation_value(token) -> Column:
    """Observation value: text after the last colon when text precedes and
    follows it; otherwise the whole token."""
    return F.regexp_replace(_col(token), "^.+:([^:]+)$", "$1")


def max_of_list(packed, sep: str = LIST_SEPARATOR) -> Column:
    """Largest number of a packed list, truncated toward zero ('7.5' -> 7).

    A token that is not a plain decimal number ('x', '7d', '0x1p3') makes the
    result null, as does a null list.
    """
    # Element-wise try_cast and sort_array keep the expression inside
    # whole-stage codegen (lambda functions are interpreted row by row).
    # Ascending order puts nulls (non-numbers) first and the largest last.
    values = F.split(_col(packed), re.escape(sep), -1).try_cast("array<double>")
    ordered = F.sort_array(values)
    # The cast alone would also take Java's number suffixes and hex floats.
    plain = ~_col(packed).rlike("[0-9.][dDfF]|[xX]")
    return F.when(plain & F.element_at(ordered, 1).isNotNull(),
                  F.element_at(ordered, -1).try_cast("int"))


def system_rank(system) -> Column:
    """Position of a code system in the extract's column order (0..3)."""
    s = _col(system)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(CODE_SYSTEMS))):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr


def shorten_label(column, n: int = 40) -> Column:
    """First ``n`` characters (not bytes), surrounding white space removed."""
    return F.regexp_replace(F.substring(_col(column), 1, n), r"^\s+|\s+$", "")


def column_name(label: str) -> str:
    """A column name for a label: its letters and digits in lower case, cut to
    40 characters, and 12 digits of its MD5 digest.  The name depends on the label
    alone, and labels that differ only in case or signs have different ones."""
    words = re.sub(r"[^0-9a-z]+", "_", label.lower())[:40].strip("_")
    return f"c_{words}_{hashlib.md5(label.encode()).hexdigest()[:12]}"
