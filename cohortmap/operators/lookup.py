"""Lookup joins keyed on name comparison keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.functions.text import match_key

_KEY = "_match_key"


def conform_hierarchy(df: DataFrame, hierarchy: DataFrame, child: Column | str,
                      out_parent: str = "district", out_child: str = "subdistrict") -> DataFrame:
    """Add the hierarchy's canonical parent and child names for ``child``.

    The match is on the child alone, text-equal (case and trailing blanks
    ignored, leading blanks significant). No match, or a NULL child, gives two
    NULLs. The hierarchy is a fixed literal table, so it is always broadcast.
    Existing columns named ``out_parent``/``out_child`` are replaced.
    """
    h = hierarchy.select(match_key("subdistrict").alias(_KEY),
                         F.col("district").alias(f"{_KEY}_parent"),
                         F.col("subdistrict").alias(f"{_KEY}_child"))
    child = F.col(child) if isinstance(child, str) else child
    keep = [c for c in df.columns if c not in (out_parent, out_child)]
    joined = df.select(*keep, match_key(child).alias(_KEY)).join(F.broadcast(h), _KEY, "left")
    return joined.select(*keep, F.col(f"{_KEY}_parent").alias(out_parent),
                         F.col(f"{_KEY}_child").alias(out_child))


def keyed_lookup(df: DataFrame, lookup: DataFrame, df_key: Column, lookup_key: Column,
                 cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``lookup`` columns ``cols`` onto ``df`` where ``df_key`` equals ``lookup_key``.

    The caller decides whether ``lookup`` is broadcast (see ``bounded_broadcast``).
    A NULL key never matches.
    """
    lk = lookup.select(lookup_key.alias(_KEY), *[F.col(c) for c in cols])
    return df.select("*", df_key.alias(_KEY)).join(lk, _KEY, how).drop(_KEY)
