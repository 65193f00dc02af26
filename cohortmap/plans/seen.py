"""Distinct people over any range of dates, from small summaries that are stored once per day and area.

A summary is a HyperLogLog sketch of the day's people. Sketches of several
days merge into that of all of them, in which someone seen on each day still
counts once, so a range needs neither the geocodes nor a summary of its own.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.operators.lookup import conform_hierarchy
from cohortmap.plans.areas import clean_subdistrict
from cohortmap.sources.tables import inline_lookup

DAILY = T.StructType([T.StructField("seen_on", T.DateType()), T.StructField("district", T.StringType()),
                      T.StructField("subdistrict", T.StringType()), T.StructField("people", T.BinaryType())])
RANGES = T.StructType([T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())])
# 2 ** 14 registers: a standard error of 0.8%.
PRECISION = 14


def daily_summaries(geocodes: DataFrame, hierarchy: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One sketch of the people geocoded per day and subdistrict."""
    timed = geocodes.where(F.col("added_at").isNotNull()).select("person_id", "subdistrict", F.to_date("added_at").alias("seen_on"))
    known = conform_hierarchy(timed, hierarchy, clean_subdistrict(F.col("subdistrict"))).where(F.col("district").isNotNull())
    return known.groupBy("seen_on", "district", "subdistrict").agg(F.hll_sketch_agg("person_id", precision).alias("people"))


def months_and_years(first: int = 2008, last: int = 2024) -> list[tuple[_dt.date, _dt.date]]:
    """Every calendar month and every calendar year from ``first`` to ``last``."""
    months = [(_dt.date(y, m, 1), _dt.date(y, m, calendar.monthrange(y, m)[1])) for y in range(first, last + 1) for m in range(1, 13)]
    return months + [(_dt.date(y, 1, 1), _dt.date(y, 12, 31)) for y in range(first, last + 1)]


def people_seen(summaries: DataFrame, ranges: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Estimated number of different people per range (both dates included) and subdistrict with any."""
    asked = inline_lookup(summaries.sparkSession, sorted(set(ranges)), RANGES).where("first_date <= last_date")
    days = asked.select("*", F.explode(F.sequence("first_date", "last_date")).alias("seen_on"))
    return (summaries.join(days, "seen_on").groupBy("first_date", "last_date", "district", "subdistrict")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("people_estimate")))
