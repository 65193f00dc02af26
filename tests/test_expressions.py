"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortmap.config import KEYWORD_RULES
from cohortmap.functions import age_in_years, contains_any, match_key, recode_sex, strip_phrase
from cohortmap.operators import classify_by_rules, rule_precedence

D = dt.date


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_age_uses_the_28_february_birthday_in_common_years(spark):
    cases = [(D(2004, 2, 29), D(2023, 2, 28), 19), (D(2004, 3, 1), D(2023, 2, 28), 18),
             (D(2023, 3, 1), D(2023, 2, 28), -1), (D(2012, 2, 29), D(2024, 2, 28), 11),
             (D(2012, 2, 29), D(2024, 2, 29), 12), (D(2000, 1, 1), D(2000, 1, 1), 0), (None, D(2020, 1, 1), None)]
    df = spark.createDataFrame(cases, "birth date, as_of date, expected int")
    got = df.select(age_in_years(F.col("birth"), F.col("as_of")).alias("age"), "expected").collect()
    assert all(r.age == r.expected for r in got)


def test_age_matches_whole_months_rule_over_three_years_of_births(spark):
    births = spark.range(0, 3 * 366).select(F.date_add(F.lit(D(2003, 1, 1)), F.col("id").cast("int")).alias("b"))
    dates = spark.createDataFrame([(D(2004, 2, 28),), (D(2004, 2, 29),), (D(2005, 2, 28),), (D(2007, 3, 1),),
                                   (D(2008, 2, 29),)], "d date")
    pairs = births.crossJoin(dates)
    mismatches = pairs.where(age_in_years(F.col("b"), F.col("d"))
                             != F.floor(F.months_between(F.col("d"), F.col("b")) / 12).cast("int"))
    assert mismatches.count() == 0


def test_sex_recode(spark):
    raw = ["M", "m", "F ", "I", "", " ", "U", "u", "Unknown", "UNKNOWN  ", "X", None]
    got = [r[0] for r in one_column(spark, raw).select(recode_sex("v")).collect()]
    assert got == ["M", "M", "F", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown",
                   "X", None]


def test_match_key_keeps_leading_blanks(spark):
    got = [r[0] for r in one_column(spark, [" Tygerberg", "Tygerberg  ", "TYGERBERG", None])
           .select(match_key("v")).collect()]
    assert got == [" tygerberg", "tygerberg", "tygerberg", None]


def test_strip_phrase_removes_every_occurrence_in_any_case_without_trimming(spark):
    raw = ["George Local Municipality", "Cape Town Eastern Health sub-District", "municipality MUNICIPALITY x", None]
    df = one_column(spark, raw)
    got = [r[0] for r in df.select(strip_phrase(strip_phrase(strip_phrase(F.col("v"), "cape town "),
                                                             "Health sub-District"), "Local Municipality"))
           .collect()]
    assert got == ["George ", "Eastern ", "municipality MUNICIPALITY x", None]
    assert one_column(spark, ["a.b(c)"]).select(strip_phrase(F.col("v"), ".b(")).first()[0] == "ac)"


def test_contains_any_never_returns_null(spark):
    df = spark.createDataFrame([(None, None), ("Flat XX", None), ("road", "xxville")], "a string, b string")
    assert [r[0] for r in df.select(contains_any(["a", "b"], ["xx"])).collect()] == [False, True, True]


def test_overriding_rule_wins_then_first_guarded_rule(spark):
    assert [r.number for r in rule_precedence(KEYWORD_RULES)][:3] == [4, 1, 2]
    # Made-up address lines that hit several rules at once.
    rows = [("x", "y", "Phillipi (Mit) (Kli)", None), ("x", "y", "Khayelitsha (Tyg)", None),
            ("Philippi Road", None, "Bellville (Tyg)", None), (None, None, None, "CLANWILLIAM"),
            (None, None, "Far Town", None)]
    df = spark.createDataFrame(rows, "line1 string, line2 string, line3 string, line4 string")
    got = [(r.c.rule, r.c.subdistrict) for r in df.select(classify_by_rules(KEYWORD_RULES).alias("c")).collect()]
    assert got == [(4, "Mitchells Plain"), (5, "Khayelitsha"), (8, "Mitchells Plain"), (7, "Cederberg"),
                   (None, None)]
