"""Movement jobs on small histories worked through by hand. All people and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortmap import jobs
from cohortmap.plans import movement
from cohortmap.sources.schemas import ADDRESSES, DEATHS, GEOCODES, PERSONS, POSTAL_AREAS
from cohortmap.sources.tables import Sources, area_hierarchy

D, T = dt.date, dt.datetime

PEOPLE = [
    (1, "M", D(2010, 6, 1), None), (2, "F", D(1998, 3, 1), None), (3, "F", D(2005, 1, 1), D(2016, 5, 5)),
    (4, "M", D(2016, 2, 2), None), (5, "F", D(2012, 2, 2), None), (6, "M", None, None), (7, "F", D(2011, 1, 1), D(2019, 1, 1)),
]
# Person 4 dies later; person 5 has a dated and an undated entry and so counts as living; 99 is no registered person.
DEATHS_ = [(4, D(2020, 1, 1)), (4, D(2020, 1, 1)), (5, D(2015, 1, 1)), (5, None), (7, D(2019, 1, 2)), (99, None), (99, D(2000, 1, 1))]


def code(number, person, area, when, suburb=None, district="Cape Town"):
    return number, person, None, None, suburb, district, area, when


GEOCODES_ = [
    code(1, 1, "Eastern", T(2015, 1, 1)), code(2, 1, "Eastern", T(2015, 1, 20)), code(3, 1, "Western", T(2015, 1, 25)),
    code(4, 1, "Nowhere", T(2015, 2, 1)), code(5, 1, "Western", T(2016, 3, 1)), code(6, 1, "eastern ", T(2017, 4, 1)),
    code(6, 1, "eastern ", T(2017, 4, 1)), code(7, 1, "Western", T(2017, 4, 1)), code(8, 1, "Western", None),
    code(9, 2, "George", T(2010, 1, 1)), code(10, 2, "Eastern", T(2020, 1, 1)),
]


@pytest.fixture(scope="module")
def source(spark) -> Sources:
    addresses = [
        (1, 1, "1 Oak Road", None, None, None, "9999", 1, T(2018, 1, 1)), (2, 4, "flat XX", None, None, None, "9999", 1, T(2018, 1, 1)),
        (3, 5, "5 Elm Road", None, "ROSDAL", None, "9999", 1, None),
    ]
    return Sources(persons=spark.createDataFrame(PEOPLE, PERSONS), deaths=spark.createDataFrame(DEATHS_, DEATHS),
                   addresses=spark.createDataFrame(addresses, ADDRESSES), geocodes=spark.createDataFrame(GEOCODES_, GEOCODES),
                   postal_areas=spark.createDataFrame([], POSTAL_AREAS))


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stays_join_rows_in_one_area_and_leave_no_gaps(source, spark):
    stays = movement.area_stays(source.geocodes, area_hierarchy(spark))
    assert found(movement.person_area_history(stays)) == [
        (1, T(2015, 1, 1), T(2015, 1, 25), "Cape Town", "Eastern"), (1, T(2015, 1, 25), T(2017, 4, 1), "Cape Town", "Western"),
        (1, T(2017, 4, 1), None, "Cape Town", "Eastern"),
        (2, T(2010, 1, 1), T(2020, 1, 1), "Garden Route", "George"), (2, T(2020, 1, 1), None, "Cape Town", "Eastern")]
    # Person 2 moved as an adult.
    assert found(movement.child_migration_flows(stays, source.persons)) == [
        (2015, "Cape Town", "Eastern", "Cape Town", "Western", 1, 1), (2017, "Cape Town", "Western", "Cape Town", "Eastern", 1, 1)]


def test_forecast_gives_each_change_one_reason(source):
    got = movement.cohort_ageing_forecast(source.persons, source.deaths, ["2016-12-31", "2015-12-31", "2017-12-31", "2015-12-31"])
    assert found(got) == [(D(2015, 12, 31), D(2016, 12, 31), 5, 1, 0, 1, 5, 2), (D(2016, 12, 31), D(2017, 12, 31), 5, 0, 1, 0, 4, 2)]


def test_death_conflicts(source):
    assert found(movement.death_record_conflicts(source.persons, source.deaths, D(2025, 2, 28))) == [
        (5, None, D(2015, 1, 1), D(2015, 1, 1), True, True), (7, D(2019, 1, 1), D(2019, 1, 2), D(2019, 1, 2), False, False)]


def test_mortality_counts_the_dead_in_their_last_year(source):
    got = {(r.year, r.subdistrict): (r.children, r.deaths, r.deaths_per_1000) for r in jobs.build_mortality(source, [2016, 2020]).collect()}
    assert got == {(2016, "Eastern"): (2, 0, 0.0), (2016, "Unknown Subdistrict"): (2, 1, 500.0), (2016, "Outside Province"): (1, 0, 0.0),
                   (2020, "Eastern"): (1, 0, 0.0), (2020, "Unknown Subdistrict"): (0, 1, None), (2020, "Outside Province"): (1, 0, 0.0)}


def test_worklist_has_newer_and_never_geocoded_addresses(source):
    got = movement.regeocoding_worklist(jobs.build_cohort(source, D(2018, 6, 1)), source.addresses, source.geocodes)
    assert [(r.person_id, r.address_id, r.geocoded_at) for r in got.orderBy("person_id").collect()] == [
        (1, 1, T(2017, 4, 1)), (5, 3, None)]


def test_first_line_that_names_a_known_suburb_decides(spark):
    rows = [code(1, 1, "Eastern", None, "Rosdal"), code(2, 1, "Eastern", None, " ROSDAL (Kha)"), code(3, 1, "Nowhere", None, "rosdal"),
            code(4, 1, "Western", None, "Split"), code(5, 1, "Eastern", None, "Split"), code(6, 1, "George", None, "Hill")]
    outside = spark.createDataFrame([(1, "Split", "Rosdal ", "Hill"), (2, "near Rosdal", None, "(Tyg)"), (3, None, "x", "HILL")],
                                    "person_id long, line3 string, line2 string, line4 string")
    suburbs = movement.known_suburbs(spark.createDataFrame(rows, GEOCODES), area_hierarchy(spark))
    assert found(movement.misplaced_outside_people(outside, suburbs)) == [
        (1, "rosdal", "Cape Town", "Eastern"), (3, "hill", "Garden Route", "George")]


def test_changes_match_null_names(spark):
    schema = "district string, subdistrict string, sex string, age_years string, count int"
    before = spark.createDataFrame([("a", "b", None, "1", 2), ("a", "b", "M", "1", 3), ("a", "b", "F", "1", 1)], schema)
    after = spark.createDataFrame([("a", "b", None, "1", 5), ("a", "b", "M", "1", 3), ("a", "c", "F", "1", 1)], schema)
    assert found(movement.report_changes(before, after)) == [
        ("a", "b", "F", "1", 1, None, -1), ("a", "b", None, "1", 2, 5, 3), ("a", "c", "F", "1", None, 1, 1)]


def test_sources_as_known_on_a_day(spark):
    day = D(2020, 1, 31)
    times = [(1, T(2020, 1, 31, 23, 59, 59, 999999)), (2, T(2020, 2, 1)), (3, None)]
    src = Sources(persons=spark.createDataFrame([(1, "M", D(2010, 1, 1), day), (2, "M", D(2010, 1, 1), D(2020, 2, 1)), (3, "M", None, None)], PERSONS),
                  deaths=spark.createDataFrame([(1, day), (2, D(2020, 2, 1)), (3, None)], DEATHS),
                  addresses=spark.createDataFrame([(i, i, None, None, None, None, "1", 1, t) for i, t in times], ADDRESSES),
                  geocodes=spark.createDataFrame([code(i, i, "Eastern", t) for i, t in times], GEOCODES))
    known = movement.known_by(src, day)
    assert found(known.persons.select("person_id", "date_of_death")) == [(1, day), (2, None), (3, None)]
    assert [sorted(r[0] for r in df.select("person_id").collect()) for df in (known.deaths, known.addresses, known.geocodes)] == [[1, 3]] * 3


def test_changes_between_two_published_reports(spark, tmp_path):
    """A child born, one died and one whose geocode came after the earlier date; everyone else stays as they are."""
    people = [(1, "M", D(2015, 1, 1), None), (2, "F", D(2015, 1, 1), None), (3, "F", D(2015, 1, 1), D(2025, 2, 10)), (4, "M", D(2025, 2, 1), None)]
    rows = {"persons": (people, PERSONS), "deaths": ([], DEATHS), "addresses": ([], ADDRESSES), "postal_areas": ([], POSTAL_AREAS),
            "geocodes": ([code(1, 1, "Eastern", T(2020, 1, 1)), code(2, 2, "Eastern", T(2020, 1, 1)), code(3, 2, "Western", T(2025, 2, 1)),
                          code(4, 3, "Eastern", T(2020, 1, 1)), code(5, 4, "Eastern", T(2025, 2, 3))], GEOCODES)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.report_change_between_versions(spark, str(tmp_path), target=str(tmp_path / "report"))
    detail = {(r["subdistrict"], r["sex"], r["age_years"]): (r["count_before"], r["count_after"], r["change"]) for r in got.collect()}
    assert detail == {("Eastern", "F", "10"): (2, None, -2), ("Western", "F", "10"): (None, 1, 1), ("Eastern", "M", "0"): (None, 1, 1),
                      ("Province Total", "F", "0 - 18"): (2, 1, -1), ("Province Total", "M", "0 - 18"): (1, 2, 1),
                      ("Grand Total", "F", "0 - 18"): (2, 1, -1), ("Grand Total", "M", "0 - 18"): (1, 2, 1)}
