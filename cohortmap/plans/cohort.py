"""Cohort stage: ages, death status and the living children of the report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import COHORT_AGES, TOTAL_SEXES
from cohortmap.functions.codes import recode_sex
from cohortmap.functions.dates import age_in_years, as_of_date
from cohortmap.sources.tables import inline_lookup


def _as_of(as_of: _dt.date | str | None) -> Column:
    return as_of_date(as_of)


def person_age_as_of(persons: DataFrame, as_of=None) -> DataFrame:
    """Whole-year age of every person on ``as_of`` (leap-day births age on 28 February)."""
    return persons.select("person_id", "date_of_birth",
                          age_in_years(F.col("date_of_birth"), _as_of(as_of)).alias("age_years"))


def register_status(deaths: DataFrame) -> DataFrame:
    """Per person in the death register: whether any entry is undated.

    An aggregate, so each map task combines its rows per person before the
    shuffle; a person with many entries costs one row per task.
    """
    return (deaths.where(F.col("person_id").isNotNull())
            .groupBy("person_id")
            .agg(F.max(F.col("date_of_death").isNull()).alias("has_undated")))


def dead_by_register(deaths: DataFrame) -> DataFrame:
    """People whose register entries are all dated (any date counts, even a later one)."""
    return register_status(deaths).where(~F.col("has_undated")).select("person_id")


def person_death_dates(persons: DataFrame, deaths: DataFrame) -> DataFrame:
    """One row per person and matching register row; the person's own date comes first.

    People without a register row get one row. The register drives the inner
    join, so a person with very many entries sits on the side that adaptive
    execution can split; people without entries come from an anti join
    against the register's distinct ids (combined per task before the shuffle).
    """
    p = persons.select("person_id", F.col("date_of_death").alias("_own_date"))
    matched = (deaths.select("person_id", F.col("date_of_death").alias("_register_date"))
               .join(p, "person_id", "inner")
               .select("person_id", F.coalesce("_own_date", "_register_date").alias("date_of_death")))
    registered = deaths.select("person_id").distinct()
    alone = p.join(registered, "person_id", "left_anti").select(
        "person_id", F.col("_own_date").alias("date_of_death"))
    return matched.unionByName(alone)


def child_cohort(persons: DataFrame, deaths: DataFrame, as_of=None,
                 ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Living people aged ``ages[0]``..``ages[1]`` on ``as_of``, with the recoded sex.

    Alive means: no own death date, and either no register entry or at least
    one undated entry. People without a person_id are never kept.
    """
    lo, hi = ages
    day = _as_of(as_of)
    age = age_in_years(F.col("date_of_birth"), day)
    # A superset of the age window on the raw birth date; it reaches the
    # Parquet scan as a pushed filter, before the exact age test.
    born = F.col("date_of_birth").between(F.add_months(day, -12 * (hi + 2)),
                                          F.add_months(day, 12 * max(0, -lo)))
    living = (persons
              .where(F.col("person_id").isNotNull() & born & F.col("date_of_death").isNull())
              .select("person_id", "sex", age.alias("age_years"))
              .where(F.col("age_years").between(lo, hi)))
    return (living.join(dead_by_register(deaths), "person_id", "left_anti")
            .select("person_id", recode_sex("sex").alias("sex"), "age_years"))


def cohort_age_sex_counts(cohort: DataFrame) -> DataFrame:
    """Cohort people per recoded sex and age; NULL sex is a group of its own."""
    return cohort.groupBy("sex", "age_years").agg(F.count(F.lit(1)).alias("people"))


def sex_code_profile(persons: DataFrame) -> DataFrame:
    """Every distinct raw sex code with its recoded value, row count and whether totals count it."""
    counts = persons.groupBy(F.col("sex").alias("sex_code")).agg(F.count(F.lit(1)).alias("persons"))
    recoded = recode_sex("sex_code")
    return counts.select("sex_code", recoded.alias("recoded"), "persons",
                         F.coalesce(recoded.isin(list(TOTAL_SEXES)), F.lit(False)).alias("in_totals"))


EXCLUSION_REASONS = ("no_birth_date", "future_birth", "over_18", "dead_own_record",
                     "dead_register", "included")


def cohort_exclusion_counts(persons: DataFrame, deaths: DataFrame, as_of=None,
                            ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Persons per first reason that keeps them out of the cohort; all six reasons present."""
    lo, hi = ages
    day = _as_of(as_of)
    status = register_status(deaths)
    p = persons.where(F.col("person_id").isNotNull()).join(status, "person_id", "left")
    age = age_in_years(F.col("date_of_birth"), day)
    reason = (F.when(F.col("date_of_birth").isNull(), "no_birth_date")
              .when(age < lo, "future_birth")
              .when(age > hi, "over_18")
              .when(F.col("date_of_death").isNotNull(), "dead_own_record")
              .when(F.col("has_undated") == F.lit(False), "dead_register")
              .otherwise("included"))
    counts = p.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("persons"))
    spark = persons.sparkSession
    grid = inline_lookup(spark, [(r,) for r in EXCLUSION_REASONS],
                         T.StructType([T.StructField("reason", T.StringType())]))
    return (grid.join(F.broadcast(counts), "reason", "left")
            .select("reason", F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons")))


def distinct_dates(dates) -> list[_dt.date]:
    """``dates`` (dates or ISO texts) without repeats, in their order."""
    return list(dict.fromkeys(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d) for d in dates))


def cohort_over_dates(persons: DataFrame, deaths: DataFrame, dates, ages: tuple[int, int] = COHORT_AGES,
                      ends_only: bool = False) -> DataFrame:
    """Living people with, per person, the report dates on which they are in the age range.

    One row per person in the cohort on at least one date: person_id, sex
    (recoded) and ``cohort_dates``, an array of struct(as_of, age_years), with
    ``ends_only`` just the earliest and the latest. Deaths are used whole, whatever
    the date. Ages are worked out once per birth date, of which there are at
    most as many as days in the age range, and no join multiplies the persons.
    """
    lo, hi = ages
    dates = distinct_dates(dates)
    if not dates:
        raise ValueError("at least one report date is needed")
    born = F.col("date_of_birth").between(F.add_months(F.lit(min(dates)), -12 * (hi + 2)),
                                          F.add_months(F.lit(max(dates)), 12 * max(0, -lo)))
    counted = F.struct("as_of", "age_years")
    births = (persons.where(born).select("date_of_birth").distinct()
              .select("date_of_birth", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
              .withColumn("age_years", age_in_years(F.col("date_of_birth"), F.col("as_of"))).where(F.col("age_years").between(lo, hi))
              .groupBy("date_of_birth").agg((F.array(F.min(counted), F.max(counted)) if ends_only else F.collect_list(counted)).alias("cohort_dates")))
    living = (persons
              .where(F.col("person_id").isNotNull() & born & F.col("date_of_death").isNull())
              .join(F.broadcast(births), "date_of_birth").select("person_id", "sex", "cohort_dates"))
    return (living.join(dead_by_register(deaths), "person_id", "left_anti")
            .select("person_id", recode_sex("sex").alias("sex"), "cohort_dates"))
