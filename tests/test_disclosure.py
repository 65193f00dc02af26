"""Disclosure control against a reader who tries every value that hidden counts could have. All counts are made up for the test."""

from __future__ import annotations

import random
from itertools import chain, combinations, product

from cohortmap import jobs
from cohortmap.config import LABELS
from cohortmap.plans.disclosure import disclosure_control
from cohortmap.sources.schemas import REPORT

LIMIT = 3
DICE = random.Random(3)
TOTALS = (LABELS.province_total, LABELS.outside_total, LABELS.grand_total)


def possible_values(inside, outside, hidden):
    """Values that each hidden number can have. Numbers are named 'in0', 'out0' and by the totals; values run to a bound."""
    known = {**{f"in{i}": c for i, c in enumerate(inside)}, **{f"out{i}": c for i, c in enumerate(outside)},
             TOTALS[0]: sum(inside), TOTALS[1]: sum(outside), TOTALS[2]: sum(inside) + sum(outside)}
    details = [n for n in known if n in hidden and n not in TOTALS]
    bound = LIMIT + 2 + max([0, *(known[n] for n in hidden)])
    seen = {n: set() for n in hidden}
    for values in product(range(1, bound + 1), repeat=len(details)):
        now = known | dict(zip(details, values))
        now[TOTALS[0]] = sum(now[f"in{i}"] for i in range(len(inside)))
        now[TOTALS[1]] = sum(now[f"out{i}"] for i in range(len(outside)))
        now[TOTALS[2]] = now[TOTALS[0]] + now[TOTALS[1]]
        if all(now[t] == known[t] for t in TOTALS if t not in hidden):
            for n in hidden:
                seen[n].add(now[n])
    return known, seen


def is_safe(inside, outside, hidden) -> bool:
    _, seen = possible_values(inside, outside, hidden)
    return all(max(values) >= LIMIT and len(values) > 1 for values in seen.values())


def subsets(names):
    return chain.from_iterable(combinations(names, n) for n in range(len(names) + 1))


def test_nobody_can_work_hidden_counts_out(spark):
    systems = [([], []), ([1], []), ([], [1]), ([1], [2]), ([1], [9]), ([2, 1], [2]), ([2, 2], [1, 1]), ([9], [9]), ([1, 7], [7]), ([1, 1, 1], [1])]
    systems += [tuple([DICE.choice((1, 1, 2, 2, 3, 4, 5)) for _ in range(DICE.randrange(4))] for _ in range(2)) for _ in range(50)]
    rows, names = [], {}
    for number, (inside, outside) in enumerate(systems):
        sex = f"s{number}"  # each sex is a system of its own
        cells = [(f"in{i}", "Overberg", c) for i, c in enumerate(inside)] + [(f"out{i}", LABELS.outside, c) for i, c in enumerate(outside)]
        cells += [(t, t, c) for t, c in zip(TOTALS, (sum(inside), sum(outside), sum(inside) + sum(outside)))]
        for name, district, count in cells:
            rows.append((len(rows) + 1, district, "Place", sex, "7", count))
            names[len(rows)] = number, name
    rows += [(len(rows) + 1, "Overberg", "Place", None, "7", 1), (len(rows) + 2, "Overberg", "Place", "X", "7", 8)]
    found = disclosure_control(spark.createDataFrame(rows, REPORT), LIMIT, sexes=[f"s{i}" for i in range(len(systems))]).collect()
    assert sorted((r["row_id"], r["count"]) for r in found) == [(r[0], None if hidden else r[5]) for r, hidden in
                                                              zip(rows, (r["hidden"] for r in sorted(found)))]
    hidden = [set() for _ in systems]
    for r in found:
        if r["row_id"] in names:
            number, name = names[r["row_id"]]
            if r["hidden"]:
                hidden[number].add(name)
        else:  # sexes without totals: only the small count is hidden
            assert r["hidden"] == (r["sex"] is None)
    for (inside, outside), own in zip(systems, hidden):
        known, _ = possible_values(inside, outside, set())
        small = {n for n, c in known.items() if 0 < c < LIMIT}
        large = own - small
        assert small <= own and all(known[n] for n in own)
        assert is_safe(inside, outside, own), (inside, outside, own)
        assert not any(is_safe(inside, outside, own - {n}) for n in large), (inside, outside, own)
        totals = large & set(TOTALS)
        if totals:  # no choice of detail rows would do without hiding these totals
            spare = [n for n, c in known.items() if c >= LIMIT and n not in TOTALS]
            assert not any(is_safe(inside, outside, small | set(c)) for c in subsets(spare)), (inside, outside, own)


def test_protected_report_is_published(spark, sf0001, tmp_path):
    report = {r["row_id"]: r for r in jobs.child_population_report(spark, sf0001).collect()}
    for _ in range(2):  # a second run replaces the table
        found = jobs.report_disclosure_control(spark, sf0001, target=str(tmp_path / "protected")).collect()
        assert {r["row_id"] for r in found} == set(report)
        for r in found:
            whole = report[r["row_id"]]
            assert r["count"] == (None if r["hidden"] else whole["count"]) and (r["hidden"] or not 0 < whole["count"] < 5)
