"""Cohort-component projection: children per subdistrict some years ahead, and what came.

One year's moves, deaths and arrivals are counted from the registers; they fit
into one small matrix per age, whose size is fixed by the area hierarchy. The
projection applies these matrices year by year.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import COHORT_AGES, hierarchy_rows
from cohortmap.functions.dates import age_in_years
from cohortmap.sources.tables import inline_lookup

PROJECTION = T.StructType([T.StructField("as_of", T.DateType()), T.StructField("district", T.StringType()), T.StructField("subdistrict", T.StringType()),
                           T.StructField("projected", T.DoubleType()), T.StructField("actual", T.LongType())])


def anniversary(day: _dt.date, years: int) -> _dt.date:
    """``day`` some years later; 29 February falls back to the 28th."""
    leap = day.month == 2 and day.day == 29
    return (day.replace(day=28) if leap else day).replace(year=day.year + years)


def populations(people: DataFrame, stays: DataFrame, dates: list[_dt.date], ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """``person_id``, ``as_of``, ``age`` and ``subdistrict`` of everyone who is a living child on one of ``dates``.

    ``people`` has date_of_birth and died_on; ``stays`` the area and time of each
    stay. A person lives where the last stay began by the end of the day.
    """
    ends = F.array(*[F.struct(F.lit(d).alias("as_of"), F.lit(d + _dt.timedelta(days=1)).cast("timestamp_ntz").alias("end")) for d in dates])
    there = F.filter(ends, lambda d: (F.col("valid_from") < d["end"]) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d["end"])))
    day, died = F.col("day.as_of"), F.col("died_on")
    return (stays.select("person_id", F.col("area.subdistrict").alias("subdistrict"), F.explode(there).alias("day")).join(people, "person_id")
            .select("person_id", day.alias("as_of"), age_in_years(F.col("date_of_birth"), day).alias("age"), "subdistrict", died)
            .where(F.col("age").between(*ages) & (died.isNull() | (died > F.col("as_of")))).drop("died_on"))


def project(start: np.ndarray, flows: np.ndarray, arrivals: np.ndarray, now: np.ndarray, years: int) -> list[np.ndarray]:
    """Children per age and area after 1 to ``years`` years.

    ``start`` and ``arrivals`` count people per age and area, ``flows`` those per
    age and area at the year's start who are in an area at its end. Where nobody
    of an age lived at the start, people of that age stay.
    """
    ages, areas = start.shape
    shares = np.where(start[:, :, None] > 0, flows / np.maximum(start, 1)[:, :, None], np.eye(areas))
    found = []
    for _ in range(years):
        older = np.zeros((ages, areas))
        older[1:] = np.einsum("as,ast->at", now[:-1], shares[:-1])
        now = older + arrivals
        found.append(now)
    return found


def subdistrict_projection(people: DataFrame, stays: DataFrame, base: _dt.date, years: int = 5, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Projected and actual number of children per subdistrict on each anniversary of ``base``."""
    dates = [anniversary(base, i) for i in range(-1, years + 1)]
    areas = {sub: (i, district) for i, (_, district, sub) in enumerate(hierarchy_rows())}
    children = populations(people, stays, dates, ages)
    at = lambda day, name: F.max(F.when(F.col("as_of") == F.lit(day), F.struct("age", "subdistrict"))).alias(name)
    year = (children.where(F.col("as_of").isin(dates[:2])).groupBy("person_id").agg(at(dates[0], "before"), at(dates[1], "after"))
            .groupBy("before", "after").count())
    size, low = ages[1] - ages[0] + 1, ages[0]
    start, now, arrivals = (np.zeros((size, len(areas))) for _ in range(3))
    flows = np.zeros((size, len(areas), len(areas)))
    for row in year.collect():  # at most one row per age and pair of areas
        before, after = ((r["age"] - low, areas[r["subdistrict"]][0]) if r else None for r in (row["before"], row["after"]))
        if before:
            start[before] += row["count"]
        if after:
            now[after] += row["count"]
            if before:
                flows[(*before, after[1])] += row["count"]
            else:
                arrivals[after] += row["count"]
    came = {(r["as_of"], r["subdistrict"]): r["count"] for r in
            children.where(F.col("as_of").isin(dates[2:])).groupBy("as_of", "subdistrict").count().collect()} if years else {}
    rows = [(day, district, sub, float(found[:, i].sum()), came.get((day, sub), 0))
            for day, found in zip(dates[2:], project(start, flows, arrivals, now, years)) for sub, (i, district) in areas.items()]
    return inline_lookup(people.sparkSession, rows, PROJECTION)
