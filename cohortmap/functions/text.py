"""Text expressions that compare and edit names the way the source registers do.

Names are compared ignoring case and trailing blanks, while leading blanks stay
significant. Every function here returns a built-in Spark ``Column``, so it is
evaluated inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Comparison key of a name: lower case, trailing blanks removed, leading blanks kept."""
    return F.lower(F.rtrim(_col(c)))


def text_equal_any(c: Column | str, values: Iterable[str]) -> Column:
    """True when ``c`` is text-equal to one of ``values``; NULL when ``c`` is NULL."""
    keys = sorted({v.rstrip(" ").lower() for v in values})
    return match_key(c).isin(keys)


def strip_phrase(c: Column | str, phrase: str) -> Column:
    """Remove every occurrence of ``phrase``, ignoring case, without trimming what is left."""
    return F.regexp_replace(_col(c), "(?iu)" + re.escape(phrase), "")


def contains_ci(c: Column | str, needle: str) -> Column:
    """True when ``c`` contains ``needle`` in any case; NULL when ``c`` is NULL."""
    return F.lower(_col(c)).contains(needle.lower())


def contains_any(cols: Iterable[Column | str], needles: Iterable[str]) -> Column:
    """True when any column contains any needle, ignoring case; NULL lines never match.

    The result is never NULL, so it can be negated safely.
    """
    tests = [contains_ci(c, n) for c in cols for n in needles]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def count_containing(cols: Iterable[Column | str], needle: str) -> Column:
    """How many of ``cols`` contain ``needle`` in any case."""
    return reduce(lambda a, b: a + b,
                  [F.coalesce(contains_ci(c, needle), F.lit(False)).cast("int") for c in cols])


def all_null(cols: Iterable[Column | str]) -> Column:
    """True when every column is NULL."""
    return reduce(lambda a, b: a & b, [_col(c).isNull() for c in cols])
