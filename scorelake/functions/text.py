"""Text cleaning as JVM-side column expressions.

White space follows Python's notion (Unicode White_Space plus the four ASCII separators 0x1c-0x1f),
so names typed with non-breaking or ideographic spaces clean the same way as plain ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x1c-\x1f]"
_EDGES = rf"(?U)^{WS}+|{WS}+$"
_RUNS = rf"(?U){WS}+"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space."""
    return F.regexp_replace(c, _EDGES, "")


def collapse_ws(c: Column) -> Column:
    """Trim, then turn every run of white space into one space."""
    return F.regexp_replace(trim_ws(c), _RUNS, " ")


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after trimming (an anchored match, cheap on long text)."""
    return c.isNull() | c.rlike(rf"(?U)^{WS}*$")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when blank."""
    t = trim_ws(c)
    return F.when(t != "", t)


def name_join_id(name: Column) -> Column:
    """Join key of an evaluation name: 'name:' plus the trimmed, lower-cased, space-collapsed name."""
    return F.concat(F.lit("name:"), F.regexp_replace(F.lower(trim_ws(name)), _RUNS, " "))


def slug(c: Column, replacement: str, lower: bool, default: str) -> Column:
    """Runs of characters outside A-Za-z0-9._- become `replacement`, which is then stripped from the ends."""
    s = F.regexp_replace(c, r"[^A-Za-z0-9._-]+", replacement)
    s = F.regexp_replace(s, rf"^{replacement}+|{replacement}+$", "")
    if lower:
        s = F.lower(s)
    return F.when(s.isNull() | (s == ""), F.lit(default)).otherwise(s)


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)
