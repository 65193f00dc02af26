"""Projection and steady periods against plain Python. All people and series are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from cohortmap import jobs
from cohortmap.plans.changes import month_ends, steady_runs, unusual_report_changes
from cohortmap.plans.cohort import cohort_over_dates
from cohortmap.plans.projection import project, subdistrict_projection

DICE = random.Random(9)
D, T = dt.date, dt.datetime


def best_cut(changes):
    """Of all cuts, the one with the least cost, the fewest runs and the earliest starts."""
    n = len(changes)
    spread = lambda part: sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)
    price = 3 * math.log(n) * max(1.0, float(spread(changes) / n))
    cuts = [[0, *c] for k in range(n) for c in combinations(range(1, n), k)]
    cost = {tuple(c): sum(spread(changes[a:b]) for a, b in zip(c, [*c[1:], n])) for c in cuts}
    return list(min(cost, key=lambda c: (round(float(cost[c]) + len(c) * price, 9), len(c), cost[c], c)))


def test_runs_equal_the_best_of_all_cuts():
    series = [[5], [0, 0], [0, 0, 0, 90, 90, 90], [0, 50, 0, 0, 50, 0, 0], [9] * 8, [1, -1] * 5]
    series += [[DICE.choice((0, 1, 40)) for _ in range(DICE.randrange(2, 11))] for _ in range(30)]
    series += [[0] * a + [60] * b + [0] * c for a, b, c in [(3, 3, 3), (2, 5, 2), (4, 1, 4)]]
    for changes in series:
        assert steady_runs(changes) == best_cut(changes), changes


def test_a_planted_shift_is_found_and_steady_areas_have_one_period(spark):
    days = month_ends(D(2020, 1, 1), D(2023, 4, 30))
    assert len(days) == 40 and days[1] == D(2020, 2, 29)
    rows = []
    for i in range(40):  # two people join a month, from the 21st on forty a month
        rows += [("A", "steady", [(d, 5) for d in days[i:]])] * 2 + [("B", "shift", [(d, 5) for d in days[i:]])] * (2 if i < 21 else 40)
    rows += [("C", "left", [(days[0], 1)])]
    placed = spark.createDataFrame(rows, "district string, subdistrict string, cohort_dates array<struct<as_of:date,age_years:int>>")
    assert sorted(map(tuple, unusual_report_changes(placed, days).collect())) == [
        ("A", "steady", days[0], days[-1], 2.0, None), ("B", "shift", days[0], days[20], 2.0, None), ("B", "shift", days[20], days[-1], 40.0, 2.0),
        ("C", "left", days[0], days[-1], -1 / 39, None)]
    assert unusual_report_changes(placed, days[:1]).count() == 0


def test_only_the_first_and_last_date_travel_with_each_person(spark):
    days = month_ends(D(2015, 1, 1), D(2024, 12, 31))
    persons = spark.createDataFrame([(i, "F", D(1996, 2, 29) + dt.timedelta(days=97 * i), None) for i in range(100)] + [(100, "M", None, None)],
                                    "person_id long, sex string, date_of_birth date, date_of_death date")
    deaths = spark.createDataFrame([(5, D(2020, 1, 1))], "person_id long, date_of_death date")
    every, ends = ({r["person_id"]: r["cohort_dates"] for r in cohort_over_dates(persons, deaths, days, ends_only=only).collect()} for only in (False, True))
    assert 5 not in every and 50 in every
    assert ends == {person: [min(found), max(found)] for person, found in every.items()}


def test_periods_match_the_backfilled_report(spark, sf0001, tmp_path):
    days = month_ends(D(2023, 1, 1), D(2024, 6, 30))
    report = jobs.report_backfill_as_of(spark, sf0001, str(tmp_path / "backfill"), days).where("age_years <> '0 - 18'")
    totals = {}
    for r in report.collect():
        key = r["district"], r["subdistrict"]
        totals.setdefault(key, dict.fromkeys(days, 0))[r["as_of"]] += r["count"]
    found = {}
    for r in jobs.unusual_report_changes(spark, sf0001, days).collect():
        area = totals[r["district"], r["subdistrict"]]
        months = days.index(r["to_date"]) - days.index(r["from_date"])
        assert math.isclose(r["mean_change"], (area[r["to_date"]] - area[r["from_date"]]) / months, abs_tol=1e-12)
        found.setdefault((r["district"], r["subdistrict"]), []).append((r["from_date"], r["to_date"]))
    assert set(found) == set(totals)
    for periods in found.values():
        periods.sort()
        assert periods[0][0] == days[0] and periods[-1][1] == days[-1] and all(a[1] == b[0] for a, b in zip(periods, periods[1:]))


def test_projection_of_a_small_register(spark):
    base, george, knysna = D(2020, 2, 29), ("Garden Route", "George"), ("Garden Route", "Knysna")
    people, stays = [], []

    def add(born, *places, died=None):
        number = len(people)
        people.append((number, born, died))
        ends = [start for start, _ in places[1:]] + [None]
        stays.extend((number, start, end, area) for (start, area), end in zip(places, ends))

    for _ in range(3):  # ten years old; one of four moves in the last year and one dies
        add(D(2009, 6, 1), (T(2015, 1, 1), george))
    add(D(2009, 6, 1), (T(2015, 1, 1), george), (T(2019, 8, 1), knysna))
    add(D(2009, 6, 1), (T(2015, 1, 1), george), died=D(2019, 12, 1))
    add(D(2019, 9, 9), (T(2019, 10, 1), george))  # born in that year
    add(D(2012, 1, 1), (T(2019, 10, 1), knysna))  # arrived in that year
    add(D(2001, 3, 1), (T(2015, 1, 1), george))  # eighteen, leaves
    add(D(2020, 6, 1), (T(2020, 7, 1), knysna))  # born later
    got = subdistrict_projection(spark.createDataFrame(people, "person_id long, date_of_birth date, died_on date"),
                                 spark.createDataFrame(stays, "person_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, area struct<district:string,subdistrict:string>"),
                                 base, 2).collect()
    assert len(got) == 64 and {r["as_of"] for r in got} == {D(2021, 2, 28), D(2022, 2, 28)}
    named = {(r["as_of"].year, r["subdistrict"]): (round(r["projected"], 9), r["actual"]) for r in got if r["subdistrict"] in ("George", "Knysna")}
    # George: three of eleven stay as nobody of that age was there a year before, one baby a year; Knysna: the mover, and one arrival a year.
    assert named == {(2021, "George"): (5.0, 4), (2021, "Knysna"): (3.0, 3), (2022, "George"): (6.0, 4), (2022, "Knysna"): (4.0, 3)}
    assert sum(r["projected"] for r in got) == 18


def test_flows_apply_per_age():
    start, flows, arrivals = np.array([[4.0], [0.0], [2.0]]), np.array([[[2.0]], [[0.0]], [[0.0]]]), np.array([[1.0], [0.0], [0.0]])
    first, second = project(start, flows, arrivals, np.array([[10.0], [6.0], [3.0]]), 2)
    assert first.ravel().tolist() == [1, 5, 6] and second.ravel().tolist() == [1, 0.5, 5]
