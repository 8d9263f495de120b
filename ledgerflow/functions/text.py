"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """'' becomes null; every other value, white space included, is kept."""
    return F.nullif(c, F.lit(""))


def lower_text(c: Column) -> Column:
    return F.lower(blank_to_null(c))


def upper_text(c: Column) -> Column:
    return F.upper(blank_to_null(c))


def text_bool(c: Column) -> Column:
    """JSON true/false or the text 'true'/'false' in any case; anything else null."""
    v = F.lower(c)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def is_blank(c: Column) -> Column:
    """Null, or empty after trimming white space."""
    return c.isNull() | (F.trim(c) == "")


def matches_whole(c: Column, pattern: str) -> Column:
    """Case-sensitive match of the whole text; ``\\z`` so a final newline does not pass."""
    return c.rlike("^(?:" + pattern + r")\z")
