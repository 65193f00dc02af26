"""Jobs over address lines, shared places and stored summaries against plain Python. Small rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortmap import jobs
from cohortmap.plans import seen
from cohortmap.plans.spelling import misspelt_suburbs
from cohortmap.sources import load_sources
from cohortmap.sources.schemas import ADDRESSES, POSTAL_AREAS
from tests.compare import duckdb_rows

DICE = random.Random(2)


def groups(links):
    """Smallest member per node of every component, by following pointers."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_people_who_shared_an_address(spark, request, name):
    folder = request.getfixturevalue(name)
    visits = {}
    for person, line1, line2, line3, code in duckdb_rows(folder, "SELECT person_id, line1, line2, line3, postal_code FROM addresses")[1]:
        if line1 and any(c in "0123456789" for c in line1) and code and code.strip(" "):
            key = lambda x: (x or "").strip(" ").lower()
            visits.setdefault(person, set()).add((key(line1), key(line2), key((line3 or "").split("(")[0]), key(code)))
    at = {}
    for person, places in visits.items():
        if len(places) <= 100:
            for place in places:
                at.setdefault(place, []).append(person)
    want = groups((people[0], p) for people in at.values() for p in people[1:])
    sizes = {g: list(want.values()).count(g) for g in set(want.values())}
    found = jobs.shared_address_groups(spark, folder).collect()
    assert {tuple(r) for r in found} == {(p, g, sizes[g]) for p, g in want.items()} and len(found) == len(want)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_misspelt_suburbs_equal_a_comparison_of_all(spark, edits):
    suburbs = ["rosdal", "rösdal", "nuwedal", "kwadene east", "abcde"]
    spellings = {"near rosdal is a long free text", "ab", "rosdal", "dene east", "  eastern"}
    for suburb in suburbs:
        for _ in range(25):
            text = list(suburb)
            for _ in range(DICE.randrange(5)):
                at = DICE.randrange(len(text) + 1)
                text[at:at + DICE.randrange(2)] = DICE.choice(["", "a", "é", "s"])
            spellings.add("".join(text))
    rows = [(i, i, None, s.upper() + " (Kha)", s, None, DICE.choice(["7001 ", "7002", None]), 1, None) for i, s in enumerate(sorted(spellings))]
    lookup = [(DICE.choice(["7001", "7002"]), s.title(), None, None) for s in suburbs] + [("7001", None, None, None)]
    want = set()
    for i, _, _, _, text, _, code, _, _ in rows:
        key = text.strip(" ")
        near = {s: distance(key, s) for s in suburbs}
        if len(key) >= 5 and key not in suburbs and min(near.values()) <= edits:
            want |= {(key, s, d, 1, int(bool(code) and (code.strip(), s) in {(c, (x or "").lower()) for c, x, _, _ in lookup}))
                     for s, d in near.items() if d == min(near.values())}
    found = misspelt_suburbs(spark.createDataFrame(rows + rows[:9], ADDRESSES), spark.createDataFrame(lookup * 2, POSTAL_AREAS), edits)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_ranges_may_overlap_and_miss_every_day(spark, sf0001):
    src = load_sources(spark, sf0001)
    from cohortmap.sources.tables import area_hierarchy
    daily = seen.daily_summaries(src.geocodes, area_hierarchy(spark))
    day = dt.date
    found = seen.people_seen(daily, [(day(2010, 1, 1), day(2012, 1, 1)), (day(2011, 1, 1), day(2013, 1, 1)), (day(1990, 1, 1), day(1990, 2, 1)), (day(2012, 1, 1), day(2010, 1, 1))])
    assert {r["first_date"] for r in found.collect()} == {day(2010, 1, 1), day(2011, 1, 1)}
