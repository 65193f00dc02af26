"""Movement stage: stays per area, moves of children, and what changes between report dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import COHORT_AGES
from cohortmap.functions.dates import age_in_years
from cohortmap.operators.lookup import conform_hierarchy
from cohortmap.operators.sequence import latest_before, neighbour_value
from cohortmap.plans.areas import clean_subdistrict
from cohortmap.plans.cohort import distinct_dates
from cohortmap.plans.history import latest_active_address, latest_usable_geocode
from cohortmap.plans.locations import placeholder_test
from cohortmap.sources.tables import Sources, inline_lookup

AREA = ("district", "subdistrict")


def death_dates(persons: DataFrame, deaths: DataFrame) -> DataFrame:
    """``persons`` with ``died_on``: the own date, else the earliest registered one unless an entry is undated."""
    register = deaths.groupBy("person_id").agg(
        F.min("date_of_death").alias("_first"), F.max(F.col("date_of_death").isNull()).alias("_undated"))
    died = F.coalesce("date_of_death", F.when(~F.col("_undated"), F.col("_first")))
    return persons.join(register, "person_id", "left").select(*persons.columns, died.alias("died_on"))


def death_record_conflicts(persons: DataFrame, deaths: DataFrame, as_of, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """People with different death dates, or with a date beside an undated register entry.

    ``in_cohort`` marks those whom the report counts as living on ``as_of``.
    """
    register = deaths.groupBy("person_id").agg(
        F.min("date_of_death").alias("first_register_date"), F.max("date_of_death").alias("last_register_date"),
        F.max(F.col("date_of_death").isNull()).alias("undated_entry"))
    own, first, last = F.col("date_of_death"), F.col("first_register_date"), F.col("last_register_date")
    counted = own.isNull() & F.col("undated_entry") & age_in_years(F.col("date_of_birth"), F.lit(as_of).cast("date")).between(*ages)
    known = persons.join(register, "person_id")
    return known.where((F.least(own, first) < F.greatest(own, last)) | (F.col("undated_entry") & F.coalesce(own, first).isNotNull())
                       ).select("person_id", own.alias("own_date"), first, last, "undated_entry",
                                F.coalesce(counted, F.lit(False)).alias("in_cohort"))


def default_forecast_dates() -> list[_dt.date]:
    """31 December of each year 2015 to 2025."""
    return [_dt.date(y, 12, 31) for y in range(2015, 2026)]


def cohort_ageing_forecast(persons: DataFrame, deaths: DataFrame, dates=None, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Children who join or leave the cohort between each two consecutive ``dates``, by reason.

    Each person is read once and yields only the periods in which they belong
    to the cohort at either end; these are combined per task before the shuffle.
    """
    days = sorted(distinct_dates(dates or default_forecast_dates()))
    periods = list(zip(days, days[1:]))
    schema = T.StructType([T.StructField("from_date", T.DateType()), T.StructField("to_date", T.DateType())])
    grid = inline_lookup(persons.sparkSession, periods, schema)
    died = F.col("died_on")

    def member(day: _dt.date):
        alive = died.isNull() | (died > F.lit(day))
        return F.coalesce(age_in_years(F.col("date_of_birth"), F.lit(day)).between(*ages) & alive, F.lit(False))

    states = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date"), member(a).alias("before"),
                                member(b).alias("after")) for a, b in periods]) if periods else F.array().cast(
        "array<struct<from_date:date,to_date:date,before:boolean,after:boolean>>")
    people = death_dates(persons.select("person_id", "date_of_birth", "date_of_death"), deaths)
    rows = people.select("died_on", F.explode(F.filter(states, lambda s: s["before"] | s["after"])).alias("s")).select("died_on", "s.*")
    before, after = F.col("before"), F.col("after")
    dead = F.coalesce(died <= F.col("to_date"), F.lit(False))
    counts = rows.groupBy("from_date", "to_date").agg(
        F.count_if(before).alias("cohort_start"), F.count_if(after & ~before).alias("born"),
        F.count_if(before & ~after & ~dead).alias("turned_19"), F.count_if(before & ~after & dead).alias("died"),
        F.count_if(after).alias("cohort_end"), F.count_if(after & died.isNotNull()).alias("died_later"))
    return grid.join(F.broadcast(counts), ["from_date", "to_date"], "left").na.fill(0)


def child_mortality_rates(located: DataFrame, years: list[int], ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Deaths per 1,000 children and year in each area.

    ``located`` has one row per person: date_of_birth, died_on, district and
    subdistrict. The base is the children living on 1 July.
    """
    birth, died = F.col("date_of_birth"), F.col("died_on")

    def in_year(year: int):
        middle = F.lit(_dt.date(year, 7, 1))
        child = age_in_years(birth, middle).between(*ages) & (died.isNull() | (died > middle))
        death = (F.year(died) == year) & age_in_years(birth, died).between(*ages)
        return F.struct(F.lit(year).alias("year"), F.coalesce(child, F.lit(False)).alias("child"),
                        F.coalesce(death, F.lit(False)).alias("death"))

    found = F.filter(F.array(*map(in_year, years)), lambda y: y["child"] | y["death"])
    counts = (located.select(*AREA, F.explode(found).alias("y")).groupBy("y.year", *AREA)
              .agg(F.count_if("y.child").alias("children"), F.count_if("y.death").alias("deaths")))
    rate = F.when(F.col("children") > 0, 1000 * F.col("deaths") / F.col("children"))
    return counts.select("year", *AREA, "children", "deaths", rate.cast("double").alias("deaths_per_1000"))


def area_stays(geocodes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each person's stays in one area after another: person_id, valid_from, valid_to, ``area`` and ``came_from``.

    Geocodes without a load time or a known area are ignored; of several at one
    time the smallest geocode_id counts. Histories are handled month by month,
    so the placeholder person, who owns many rows, is spread over many tasks.
    """
    timed = geocodes.where(F.col("added_at").isNotNull()).select("geocode_id", "person_id", "added_at", "subdistrict")
    known = conform_hierarchy(timed, hierarchy, clean_subdistrict(F.col("subdistrict"))).where(F.col("district").isNotNull())
    points = (known.groupBy("person_id", "added_at").agg(F.min_by(F.struct(*AREA), "geocode_id").alias("area"))
              .withColumn("month", F.trunc("added_at", "month")))
    area = F.col("area")
    starts = neighbour_value(points, "person_id", "month", "added_at", area, "came_from").where(~area.eqNullSafe(F.col("came_from")))
    return neighbour_value(starts, "person_id", "month", "added_at", F.col("added_at"), "valid_to", after=True).select(
        "person_id", F.col("added_at").alias("valid_from"), "valid_to", "area", "came_from")


def person_area_history(stays: DataFrame) -> DataFrame:
    """Stays with the names of their area."""
    return stays.select("person_id", "valid_from", "valid_to", "area.district", "area.subdistrict")


def child_migration_flows(stays: DataFrame, persons: DataFrame, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Moves between areas per year, of people who were children on the day they moved."""
    day = F.col("valid_from").cast("date")
    births = persons.where(F.col("date_of_birth").isNotNull()).select("person_id", "date_of_birth").distinct()
    moves = (stays.where(F.col("came_from").isNotNull()).join(births, "person_id")
             .where(age_in_years(F.col("date_of_birth"), day).between(*ages)))
    return (moves.groupBy(F.year(day).alias("year"), F.col("came_from.district").alias("from_district"),
                          F.col("came_from.subdistrict").alias("from_subdistrict"),
                          F.col("area.district").alias("to_district"), F.col("area.subdistrict").alias("to_subdistrict"))
            .agg(F.count("*").alias("moves"), F.count_distinct("person_id").alias("children")))


def suburb_key(text: Column | str) -> Column:
    """A suburb's name for comparison: what stands before a bracket, in lower case; NULL if nothing does."""
    return F.nullif(F.lower(F.trim(F.substring_index(text, "(", 1))), F.lit(""))


def known_suburbs(geocodes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Suburbs of which more than half of the geocodes lie in one subdistrict, with that area.

    Geocodes are counted per spelling first, so names are cleaned once per spelling.
    """
    rows = geocodes.select("geocode_id", suburb_key("suburb").alias("suburb"), "subdistrict").where("suburb IS NOT NULL").distinct()
    spelt = rows.groupBy("suburb", "subdistrict").agg(F.count("*").alias("n"))
    areas = (conform_hierarchy(spelt, hierarchy, clean_subdistrict(F.col("subdistrict")))
             .groupBy("suburb", *AREA).agg(F.sum("n").alias("n")))
    placed = F.when(F.col("district").isNotNull(), F.struct("n", *AREA))
    return (areas.groupBy("suburb").agg(F.sum("n").alias("total"), F.max(placed).alias("top"))
            .where(2 * F.col("top.n") > F.col("total")).select("suburb", "top.district", "top.subdistrict"))


def misplaced_outside_people(outside: DataFrame, suburbs: DataFrame) -> DataFrame:
    """People placed outside the province although a line of their address names a known suburb.

    The suburb line decides before the second and the last line.
    """
    lines = F.array(*map(suburb_key, ("line3", "line2", "line4")))
    named = outside.select("person_id", F.posexplode(lines).alias("place", "suburb")).where("suburb IS NOT NULL")
    first = F.min(F.struct("place", "suburb", *AREA)).alias("first")
    return (named.join(suburbs, "suburb").groupBy("person_id").agg(first)
            .select("person_id", "first.suburb", "first.district", "first.subdistrict"))


def regeocoding_worklist(cohort: DataFrame, addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Children whose latest address is newer than their latest geocode or was never geocoded; placeholders are left out."""
    address = latest_active_address(addresses).where(~placeholder_test())
    coded = latest_usable_geocode(geocodes).select("person_id", F.col("added_at").alias("geocoded_at"), F.lit(True).alias("coded"))
    stale = F.col("added_at").isNotNull() & (F.col("geocoded_at").isNull() | (F.col("geocoded_at") < F.col("added_at")))
    return (cohort.select("person_id").join(address, "person_id").join(coded, "person_id", "left")
            .where(F.col("coded").isNull() | stale)
            .select("person_id", "address_id", "line1", "line2", "line3", "line4", "postal_code", "geocoded_at"))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two reports whose counts differ or that only one has."""
    keys = ["district", "subdistrict", "sex", "age_years"]
    both = (before.select(*keys, F.col("count").alias("old"), F.lit(None).cast("long").alias("new"))
            .unionByName(after.select(*keys, F.lit(None).cast("long").alias("old"), F.col("count").alias("new"))))
    return (both.groupBy(*keys).agg(F.max("old").cast("long").alias("count_before"), F.max("new").cast("long").alias("count_after"))
            .where(~F.col("count_before").eqNullSafe(F.col("count_after")))
            .withColumn("change", F.coalesce("count_after", F.lit(0)) - F.coalesce("count_before", F.lit(0))))


def known_by(src: Sources, day: _dt.date) -> Sources:
    """The sources as they stood at the end of ``day``. Rows without a load time and undated deaths stay."""
    next_day = F.lit(day + _dt.timedelta(days=1))
    loaded = F.col("added_at").isNull() | (F.col("added_at") < next_day.cast("timestamp_ntz"))
    died = F.col("date_of_death")
    return src.replace(persons=src.persons.withColumn("date_of_death", F.when(died < next_day, died)),
                       deaths=src.deaths.where(died.isNull() | (died < next_day)),
                       addresses=src.addresses.where(loaded), geocodes=src.geocodes.where(loaded))


def geocode_at_address_time(addresses: DataFrame, geocodes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """For each address, the geocode that was its owner's latest when the address was loaded, with its conformed area.

    Usable geocodes have a district or a postal code; of several loaded at once the smallest id counts.
    """
    usable = geocodes.where(F.col("added_at").isNotNull() & (F.col("district").isNotNull() | F.col("postal_code").isNotNull()))
    event = F.struct("geocode_id", F.col("added_at").alias("geocoded_at"), "subdistrict")
    events = usable.groupBy("person_id", "added_at").agg(F.min_by(event, "geocode_id").alias("geocode"))
    once = addresses.select("address_id", "person_id", "added_at").dropDuplicates(["address_id"])
    found = latest_before(once, events, "person_id", F.trunc("added_at", "month"), "added_at", "geocode")
    return conform_hierarchy(found.select("address_id", "person_id", "added_at", "geocode.*"), hierarchy, clean_subdistrict(F.col("subdistrict"))).select(
        "address_id", "person_id", "added_at", "geocode_id", "geocoded_at", *AREA)
