"""Steady periods of each area's growth, to find the dates at which a fault or a real shift changed it."""

from __future__ import annotations

import datetime as _dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "district string, subdistrict string, from_date date, to_date date, mean_change double, previous_mean double"


def month_ends(first: _dt.date = _dt.date(2015, 1, 1), last: _dt.date = _dt.date(2025, 2, 28)) -> list[_dt.date]:
    """The last day of every month from ``first`` to ``last``."""
    starts = [_dt.date(y, m, 1) for y in range(first.year, last.year + 2) for m in range(1, 13)]
    return [end for end in (s - _dt.timedelta(days=1) for s in starts) if first <= end <= last]


def steady_runs(changes: list[int]) -> list[int]:
    """Where each run of the best cut of ``changes`` starts.

    The best cut has the least sum of squared distances from the runs' means plus a
    price per run; of equal ones the fewest runs, then the earliest starts.
    Squares are compared as whole numbers of a common fraction, so ties are exact.
    """
    n = len(changes)
    unit = math.lcm(*range(1, n + 1))
    sums, squares = [0], [0]
    for x in changes:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    spread = lambda a, b: (squares[b] - squares[a]) * unit - (sums[b] - sums[a]) ** 2 * (unit // (b - a))
    price = 3 * math.log(n) * max(1.0, spread(0, n) / unit / n)
    best: list[tuple[int, list[int]]] = [(0, [])]
    for end in range(1, n + 1):
        found = None
        for start in range(end):
            cost, starts = best[start][0] + spread(start, end), [*best[start][1], start]
            if found is not None:
                more = len(starts) - len(found[1])
                gain = (cost - found[0]) / unit + more * price if more else cost - found[0]
            if found is None or gain < 0 or (gain == 0 and (more, starts) < (0, found[1])):
                found = cost, starts
        best.append(found)
    return best[n][1]


def unusual_report_changes(placed: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """The steady periods of every area's number of children over the report ``dates``.

    ``placed`` has district, subdistrict and ``cohort_dates``, the dates on which
    a person counts, or just the first and last. These follow each other, so each person only adds one
    on the first and takes one away after the last. One date alone has no changes.
    """
    days = sorted(set(dates))
    if len(days) < 2:
        return placed.sparkSession.createDataFrame([], RUNS)
    number = F.create_map(*[F.lit(x) for pair in zip(days, range(len(days))) for x in pair])
    counted = F.transform("cohort_dates", lambda c: F.element_at(number, c["as_of"]))
    steps = F.array(F.struct(F.array_min(counted).alias("at"), F.lit(1).alias("step")), F.struct((F.array_max(counted) + 1).alias("at"), F.lit(-1).alias("step")))
    moved = (placed.select("district", "subdistrict", F.inline(steps)).groupBy("district", "subdistrict", "at").agg(F.sum("step").alias("step")))

    def cut(area: pd.DataFrame) -> pd.DataFrame:
        steps = dict(zip(area["at"].tolist(), area["step"].tolist()))
        changes = [steps.get(i, 0) for i in range(1, len(days))]
        starts = steady_runs(changes)
        ends = [*starts[1:], len(changes)]
        means = [sum(changes[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({"district": area["district"].iloc[0], "subdistrict": area["subdistrict"].iloc[0], "from_date": [days[a] for a in starts],
                             "to_date": [days[b] for b in ends], "mean_change": means, "previous_mean": [None, *means[:-1]][:len(means)]})

    return moved.groupBy("district", "subdistrict").applyInPandas(cut, RUNS)
