"""Relational operators over DataFrames: top row per key, set operations, broadcasts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   where: Column | None = None) -> DataFrame:
    """Filter, then keep the first row per ``key`` under ``order``.

    ``order`` must make the choice deterministic (end with a unique column).
    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key that owns a
    large share of the rows does not overload the task that receives it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if where is not None:
        df = df.where(where)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Concatenate DataFrames by column name and drop equal rows (NULLs compare equal)."""
    return union_all(*dfs).distinct()


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    ``bound_by`` is a frame known to have at least as many rows as ``df`` (for
    example the raw table ``df`` was reduced from); checking it instead avoids
    computing ``df`` twice. A larger side is returned unmarked, so the join
    falls back to a shuffle (and adaptive execution may still broadcast it at
    run time if it turns out small).
    """
    probe = df if bound_by is None else bound_by
    return F.broadcast(df) if _checked_small(probe, max_rows) else df


# Size checks already made, by the exact input files of a plain file scan.
# Written files get fresh names, so a changed table never reuses a result; column
# numbers, which differ with each read, are left out of the plan's text.
_SIZE_CHECKS: dict[tuple, bool] = {}


def _checked_small(df: DataFrame, max_rows: int) -> bool:
    try:
        files = tuple(sorted(df.inputFiles()))
    except Exception:
        files = ()
    if not files:
        return row_count_at_most(df, max_rows)
    key = (df.sparkSession.sparkContext.applicationId, files, str(df.schema), max_rows,
           re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString()))
    if key not in _SIZE_CHECKS:
        _SIZE_CHECKS[key] = row_count_at_most(df, max_rows)
    return _SIZE_CHECKS[key]


def filter_nulls(df: DataFrame, cols: Sequence[str], mode: str = "all_null") -> DataFrame:
    """Keep rows where ``cols`` are all NULL (``all_null``), all present (``all_present``)
    or at least one is present (``any_present``)."""
    nulls = [F.col(c).isNull() for c in cols]
    if mode == "all_null":
        pred = reduce(lambda a, b: a & b, nulls)
    elif mode == "all_present":
        pred = reduce(lambda a, b: a & b, [~n for n in nulls])
    elif mode == "any_present":
        pred = reduce(lambda a, b: a | b, [~n for n in nulls])
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.where(pred)


def filter_values(df: DataFrame, col: str, values: Sequence, negate: bool = False) -> DataFrame:
    """Keep rows whose ``col`` is in ``values`` (or, with ``negate``, is not).

    Text is compared text-equal (case and trailing blanks ignored); numbers
    exactly. A NULL ``col`` is kept by neither form.
    """
    from cohortmap.functions.text import text_equal_any

    if values and all(isinstance(v, str) for v in values):
        pred = text_equal_any(col, values)
    else:
        pred = F.col(col).isin(list(values))
    return df.where(~pred if negate else pred)


def left_enrich(left: DataFrame, right: DataFrame, key: str | Sequence[str], fill: dict[str, str]) -> DataFrame:
    """Left-join ``right`` and fill each column of ``left`` named in ``fill`` from the right
    column it maps to when the left value is NULL. Unmatched rows keep their values;
    several matching right rows give several output rows."""
    keys = [key] if isinstance(key, str) else list(key)
    renamed = right.select(*keys, *[F.col(src).alias(f"_enrich_{dst}") for dst, src in fill.items()])
    joined = left.join(renamed, keys, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_enrich_{c}")).alias(c) if c in fill else F.col(c)
                           for c in left.columns])


def join_latest(left: DataFrame, history: DataFrame, key: str, order: Sequence[Column],
                where: Column | None = None, prefix: str = "") -> DataFrame:
    """Attach to each ``left`` row the first qualifying ``history`` row per key (left join).

    History columns other than the key are prefixed with ``prefix``. The
    history is reduced to one row per key before the join, so the join never
    fans out.
    """
    latest = latest_per_key(history, key, order, where)
    latest = latest.select(key, *[F.col(c).alias(prefix + c) for c in latest.columns if c != key])
    return left.join(latest, key, "left")


def anti_join(df: DataFrame, other: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``.

    With ``null_aware`` this is SQL ``NOT IN``: one NULL key in ``other`` removes
    every row, and a row with a NULL key is never kept.
    """
    if not null_aware:
        return df.join(other.select(key), key, "left_anti")
    keys = other.select(F.col(key).alias("_other_key"))
    # One row: whether ``other`` holds a NULL key. It is joined on a constant,
    # so a large ``other`` is anti-joined by hash, never by nested loops.
    has_null = keys.agg(F.max(F.col("_other_key").isNull().cast("int")).alias("_has_null")) \
        .select(F.lit(1).alias("_one"), "_has_null")
    kept = df.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_other_key"), "left_anti")
    flagged = kept.withColumn("_one", F.lit(1)).join(F.broadcast(has_null), "_one", "left")
    return flagged.where(F.coalesce(F.col("_has_null"), F.lit(0)) == 0).drop("_one", "_has_null")


def filtered_count(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with a count per named predicate, all in one pass; 0 when nothing matches."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("bigint").alias(name)
                    for name, p in predicates.items()])


def best_per_key(df: DataFrame, key: str | Sequence[str], preference: Sequence[Column],
                 tiebreak: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first under ``preference``, then ``tiebreak``."""
    return latest_per_key(df, key, [*preference, *tiebreak])
