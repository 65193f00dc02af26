"""A 19-person register worked through by hand, covering every rule that changes an answer.

All people, addresses and geocodes below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortmap import jobs
from cohortmap.plans import locations
from cohortmap.sources.schemas import ADDRESSES, DEATHS, GEOCODES, PERSONS, POSTAL_AREAS
from cohortmap.sources.tables import Sources

AS_OF = dt.date(2023, 2, 28)
D = dt.date
T = dt.datetime

PERSON_ROWS = [
    (1, "M", D(2015, 6, 1), None), (2, "F", D(2012, 2, 29), None), (3, "M", D(2004, 2, 29), None),
    (4, "F", D(2004, 3, 1), None), (5, "M", D(2023, 3, 1), None), (6, "U", D(2023, 2, 28), None),
    (7, "F", D(2010, 1, 1), D(2020, 1, 1)), (8, "M", D(2010, 1, 1), None), (9, "F", D(2010, 1, 1), None),
    (10, "M", D(2020, 12, 31), None), (11, "", D(2013, 1, 15), None), (12, "F", D(2018, 7, 7), None),
    (13, "M", D(2016, 3, 3), None), (14, "F", D(2014, 4, 4), None), (15, None, D(2017, 5, 5), None),
    (16, "M", D(2011, 11, 11), None), (17, "M", D(2015, 6, 2), None), (18, "I", D(2021, 1, 1), None),
    (19, "F", None, None),
]
DEATH_ROWS = [(8, D(2021, 5, 5)), (9, D(2021, 5, 5)), (9, None)]
ADDRESS_ROWS = [
    (1, 6, "1 Oak Road", None, None, None, "7001", 1, T(2023, 2, 28)),
    (2, 9, "2 Elm Road", None, None, None, "7002", 1, T(2019, 1, 1)),
    (3, 9, "3 Ash Road", None, None, None, "7001", 0, T(2020, 1, 1)),
    (4, 9, "4 Fir Road", None, None, None, None, 1, T(2021, 1, 1)),
    (5, 10, "XXX", None, "Khayelitsha", None, "9999", 1, T(2021, 1, 1)),
    (6, 11, None, None, "Phillipi (Mit) (Kli)", None, "9999", 1, T(2021, 1, 1)),
    (7, 12, None, None, "Khayelitsha (Tyg)", None, "9999", 1, T(2021, 1, 1)),
    (8, 13, None, None, None, "Clanwilliam", "9999", 1, T(2021, 1, 1)),
    (9, 14, None, None, "Far Town", None, "9999", 1, T(2021, 1, 1)),
]
GEOCODE_ROWS = [
    (1, 1, None, None, None, "City of Cape Town Metropolitan Municipality",
     "Cape Town Eastern Health sub-District", T(2021, 1, 1)),
    (2, 2, None, None, None, "Eden District Municipality", "George Local Municipality", T(2021, 1, 1)),
    (3, 15, None, None, None, "Overberg", "Overstrand Municipality", T(2021, 1, 1)),
    (4, 16, "7002", None, None, "Cape Town Metro", "Nowhere", T(2021, 1, 1)),
    (5, 17, None, None, None, "West Coast", "Swartland", T(2019, 1, 1)),
    (6, 17, None, None, None, "West Coast", "eastern", T(2021, 1, 1)),
    (7, 18, None, None, None, "Cape Town Metro",
     "Browns Farm, Cross Roads, Philippi, Nyanga and Guguletu", T(2021, 1, 1)),
]
POSTAL_ROWS = [("7001", "Zone A", "Cape Town", "Northern"), ("7001", "Zone B", "Cape Winelands", "Stellenbosch"),
               ("7002", "Zone C", "Cape Town", "Western")]

EXPECTED_LOCATIONS = {
    1: ("mapped", "Cape Town", "Eastern"), 2: ("mapped", "Garden Route", "George"),
    4: ("no_address", "Unknown District", "Unknown Subdistrict"),
    6: ("mapped", "Cape Winelands", "Stellenbosch"), 9: ("mapped", "Cape Town", "Western"),
    10: ("no_address", "Unknown District", "Unknown Subdistrict"),
    11: ("rule", "Cape Town", "Mitchells Plain"), 12: ("rule", "Cape Town", "Khayelitsha"),
    13: ("rule", "West Coast", "Cederberg"), 14: ("outside", "Outside Province", "Outside Province"),
    15: ("mapped", "Overberg", "Overstrand"), 16: ("outside", "Outside Province", "Outside Province"),
    17: ("mapped", "Cape Town", "Eastern"), 18: ("mapped", "Cape Town", "Mitchells Plain"),
}

OPT = "Outside Province  Total"
EXPECTED_REPORT = [
    (1, "Cape Town", "Eastern", "M", "7", 2), (2, "Cape Town", "Khayelitsha", "F", "4", 1),
    (3, "Cape Town", "Mitchells Plain", "Unknown", "10", 1), (4, "Cape Town", "Mitchells Plain", "Unknown", "2", 1),
    (5, "Cape Town", "Western", "F", "13", 1), (6, "Cape Winelands", "Stellenbosch", "Unknown", "0", 1),
    (7, "Garden Route", "George", "F", "11", 1), (8, "Overberg", "Overstrand", None, "5", 1),
    (9, "Unknown District", "Unknown Subdistrict", "F", "18", 1),
    (10, "Unknown District", "Unknown Subdistrict", "M", "2", 1), (11, "West Coast", "Cederberg", "M", "6", 1),
    (12, "Province Total", "Province Total", "F", "0 - 18", 4), (13, "Province Total", "Province Total", "M", "0 - 18", 4),
    (14, "Province Total", "Province Total", "Unknown", "0 - 18", 3),
    (15, "Outside Province", "Outside Province", "M", "11", 1), (16, "Outside Province", "Outside Province", "F", "8", 1),
    (17, OPT, OPT, "F", "0 - 18", 1), (18, OPT, OPT, "M", "0 - 18", 1), (19, OPT, OPT, "Unknown", "0 - 18", 0),
    (20, "Grand Total", "Grand Total", "F", "0 - 18", 5), (21, "Grand Total", "Grand Total", "M", "0 - 18", 5),
    (22, "Grand Total", "Grand Total", "Unknown", "0 - 18", 3),
]


@pytest.fixture(scope="module")
def golden(spark) -> Sources:
    return Sources(persons=spark.createDataFrame(PERSON_ROWS, PERSONS),
                   deaths=spark.createDataFrame(DEATH_ROWS, DEATHS),
                   addresses=spark.createDataFrame(ADDRESS_ROWS, ADDRESSES),
                   geocodes=spark.createDataFrame(GEOCODE_ROWS, GEOCODES),
                   postal_areas=spark.createDataFrame(POSTAL_ROWS, POSTAL_AREAS))


def test_cohort_ages_and_exclusions(golden):
    got = {r.person_id: r.age_years for r in jobs.build_cohort(golden, AS_OF).collect()}
    assert got == {1: 7, 2: 11, 4: 18, 6: 0, 9: 13, 10: 2, 11: 10, 12: 4, 13: 6, 14: 8, 15: 5,
                   16: 11, 17: 7, 18: 2}


def test_person_locations(golden):
    got = {r.person_id: (r.bucket, r.district, r.subdistrict)
           for r in jobs.build_locations(golden, AS_OF).collect()}
    assert got == EXPECTED_LOCATIONS


def test_bucket_counts(golden):
    got = {r.bucket: r.people for r in
           locations.location_bucket_counts(jobs.build_locations(golden, AS_OF)).collect()}
    assert got == {"mapped": 7, "no_address": 2, "rule": 3, "outside": 2}


def test_report(golden):
    got = [tuple(r) for r in jobs.build_report(golden, AS_OF).orderBy("row_id").collect()]
    assert got == EXPECTED_REPORT


def test_fused_best_location_equals_candidate_form(golden, spark):
    from cohortmap.sources.tables import area_hierarchy
    records = jobs.build_records(golden, AS_OF)
    direct = locations.best_location_from_candidates(
        locations.location_candidates(records, golden.postal_areas), area_hierarchy(spark))
    fused = jobs.build_best(golden, AS_OF).select(*locations.BEST_COLUMNS)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, fused.collect()), key=str)


def test_empty_input_gives_nine_zero_totals(spark):
    empty = Sources(persons=spark.createDataFrame([], PERSONS), deaths=spark.createDataFrame([], DEATHS),
                    addresses=spark.createDataFrame([], ADDRESSES), geocodes=spark.createDataFrame([], GEOCODES),
                    postal_areas=spark.createDataFrame([], POSTAL_AREAS))
    rows = jobs.build_report(empty, AS_OF).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == list(range(1, 10))
    assert all(r["count"] == 0 and r["age_years"] == "0 - 18" for r in rows)


def test_other_age_ranges_use_the_same_rules(golden):
    from cohortmap.plans import cohort
    got = {r.person_id: r.age_years for r in
           cohort.child_cohort(golden.persons, golden.deaths, AS_OF, ages=(-1, 0)).collect()}
    # Person 5 is born the day after the report date (age -1); person 6 on it (age 0).
    assert got == {5: -1, 6: 0}
