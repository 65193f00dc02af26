"""Disclosure control: hides small counts of the report, and just enough others to protect them.

For each sex, detail counts add up to a total inside and one outside the
province, and both to the grand total. A reader can subtract published counts
from published totals, so a hidden count is safe only if what stays published
leaves it a large value as well as another one. One more detail row per side
and the totals are all that ever needs hiding; every such choice is tried on one
row of sums per sex, and the one that hides least is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import DEFAULT_CONFIG, TOTAL_SEXES, Labels
from cohortmap.sources.schemas import REPORT
from cohortmap.sources.tables import inline_lookup

PROTECTED_REPORT = T.StructType([*REPORT.fields, T.StructField("hidden", T.BooleanType())])
# The two sides whose details are added up, and all three totals.
SIDES = ("province", "outside")
TOTALS = (*SIDES, "grand")
ENDLESS = 1 << 60


def choices(spark) -> DataFrame:
    """Every choice of totals and of one more detail row per side to hide, with its cost: totals first, then details."""
    flags = [f"hide_{t}" for t in TOTALS] + [f"more_{s}" for s in SIDES]
    rows = [(*c, 10 * sum(c[:3]) + sum(c[3:]), i) for i, c in enumerate(product((False, True), repeat=len(flags)))]
    schema = T.StructType([*(T.StructField(f, T.BooleanType()) for f in flags),
                           T.StructField("cost", T.IntegerType()), T.StructField("choice", T.IntegerType())])
    return inline_lookup(spark, rows, schema)


def is_safe(limit: int) -> Column:
    """Whether every count that a choice hides could be ``limit`` or more, and could be something else.

    Works on the sums of one sex: per side, the ``shown`` sum and the number
    ``n`` of hidden detail rows; and whether each total is hidden. Hidden
    counts are whole numbers above 0.
    """
    low, high = {}, {}
    for s in SIDES:
        known = ~F.col(f"hidden_{s}") | (F.col(f"n_{s}") == 0)
        low[s] = F.when(known, F.col(f"total_{s}")).otherwise(F.col(f"shown_{s}") + F.col(f"n_{s}"))
        high[s] = F.when(known, F.col(f"total_{s}")).otherwise(F.lit(ENDLESS))
    grand = F.col("total_grand")
    # A published grand total bounds each side by what the other can be.
    for s, other, lows, highs in (("province", "outside", dict(low), dict(high)), ("outside", "province", dict(low), dict(high))):
        low[s] = F.when(F.col("hidden_grand"), lows[s]).otherwise(F.greatest(lows[s], grand - highs[other]))
        high[s] = F.when(F.col("hidden_grand"), highs[s]).otherwise(F.least(highs[s], grand - lows[other]))
    open_ = lambda least, most: (most >= limit) & (most > least)
    safe = ~F.col("hidden_grand") | open_(low["province"] + low["outside"], high["province"] + high["outside"])
    for s in SIDES:
        n, shown = F.col(f"n_{s}"), F.col(f"shown_{s}")
        least = F.when(n == 1, low[s] - shown).otherwise(F.lit(1))
        safe &= (~F.col(f"hidden_{s}") | open_(low[s], high[s])) & ((n == 0) | open_(least, high[s] - shown - n + 1))
    return safe


def disclosure_control(report: DataFrame, limit: int = 5, labels: Labels = DEFAULT_CONFIG.labels,
                       sexes: Sequence[str] = TOTAL_SEXES) -> DataFrame:
    """The report with ``hidden`` counts replaced by NULL.

    Counts from 1 to ``limit`` - 1 are hidden; 0 never is. More are hidden only
    where a reader could otherwise tell that a hidden count is small, or what it is:
    the smallest detail count of at least ``limit`` on a side, and totals only where details
    don't suffice. Sexes without totals need no further rows. ``report`` is read twice; pass a stored one.
    """
    names = dict(zip(TOTALS, (labels.province_total, labels.outside_total, labels.grand_total)))
    total = {name: F.col("district") == label for name, label in names.items()}
    side = F.when(F.col("district") == labels.outside, "outside").when(~F.col("district").isin(list(names.values())), "province")
    rows = report.withColumn("side", side).withColumn("small", F.col("count").between(1, limit - 1))
    # Of equal counts the last row is taken; "Unknown" and outside details come late in the report.
    spare = F.when(F.col("count") >= limit, F.struct("count", (-F.col("row_id")).alias("minus_row")))
    sums = []
    for s in SIDES:
        here = F.col("side") == s
        sums += [F.count_if(here & F.col("small")).alias(f"small_{s}"), F.min(F.when(here, spare)).alias(f"spare_{s}"),
                 F.coalesce(F.sum(F.when(here & ~F.col("small"), F.col("count"))), F.lit(0)).alias(f"large_{s}")]
    sums += [F.coalesce(F.max(F.when(total[t], F.col("count"))), F.lit(0)).alias(f"total_{t}") for t in TOTALS]
    tried = rows.where(F.col("sex").isin(list(sexes))).groupBy("sex").agg(*sums).join(F.broadcast(choices(report.sparkSession)))
    for t in TOTALS:
        small = F.col(f"total_{t}").between(1, limit - 1)
        tried = tried.where(~F.col(f"hide_{t}") | (F.col(f"total_{t}") >= limit)).withColumn(f"hidden_{t}", small | F.col(f"hide_{t}"))
    for s in SIDES:
        more = F.col(f"more_{s}")
        tried = (tried.where(~more | F.col(f"spare_{s}").isNotNull())
                 .withColumn(f"n_{s}", F.col(f"small_{s}") + more.cast("int"))
                 .withColumn(f"shown_{s}", F.col(f"large_{s}") - F.when(more, F.col(f"spare_{s}.count")).otherwise(0)))
    chosen = F.min(F.struct("cost", "choice", *[f"hide_{t}" for t in TOTALS],
                            *[F.when(F.col(f"more_{s}"), -F.col(f"spare_{s}.minus_row")).alias(f"row_{s}") for s in SIDES])).alias("best")
    best = tried.where(is_safe(limit)).groupBy("sex").agg(chosen).select(F.col("sex").alias("of_sex"), "best.*")
    also = F.lit(False)
    for t in TOTALS:
        also |= total[t] & F.col(f"hide_{t}")
    for s in SIDES:
        also |= F.col("row_id") == F.col(f"row_{s}")
    hidden = F.col("small") | F.coalesce(also, F.lit(False))
    return (rows.join(F.broadcast(best), F.col("sex") == F.col("of_sex"), "left").withColumn("hidden", hidden)
            .select("row_id", "district", "subdistrict", "sex", "age_years", F.when(~F.col("hidden"), F.col("count")).alias("count"), "hidden"))
