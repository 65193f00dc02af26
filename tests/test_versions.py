"""Published tables survive a stop at any step, and the incremental tables merge batch by batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortmap import jobs
from cohortmap.plans import learn


class Stopped(Exception):
    """Stands for a process that ends at this point."""


def stop(*_args, **_kwargs):
    raise Stopped


PERSON = "person_id long, sex string, date_of_birth date, date_of_death date"


def batch(spark, people=(), deaths=(), geocodes=()):
    born, loaded = dt.date(2015, 5, 1), dt.datetime(2020, 1, 1)
    found = {
        "persons": spark.createDataFrame([(p, "F", born, None) for p in people], PERSON),
        "deaths": spark.createDataFrame([(p, dt.date(2021, 1, 1)) for p in deaths], "person_id long, date_of_death date"),
        "addresses": spark.createDataFrame([], load_schema("addresses")),
        "geocodes": spark.createDataFrame([(g, p, None, None, None, district, sub, loaded + dt.timedelta(days=g))
                                           for g, p, district, sub in geocodes], load_schema("geocodes")),
    }
    return found


def load_schema(name):
    from cohortmap.sources.schemas import SOURCE_SCHEMAS
    return SOURCE_SCHEMAS[name]


def test_repeated_backfill_date_counts_once(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "reports")
    got = jobs.report_backfill_as_of(spark, sf0001, target, [dt.date(2024, 12, 31), "2024-12-31"])
    one = jobs.child_population_report(spark, sf0001, as_of=dt.date(2024, 12, 31))
    assert sorted(map(str, got.drop("as_of").collect())) == sorted(map(str, one.collect()))


def test_every_address_line_is_a_feature(spark):
    row = spark.createDataFrame([("12 Main Road", "Unit A", "Heights (Kha)", "Town", "7784")],
                                "line1 string, line2 string, line3 string, line4 string, postal_code string")
    assert row.select(learn.address_tokens().alias("t")).first()["t"] == [
        "pc:7784", "l1:main road", "l2:unit a", "l3:heights", "code:kha", "l4:town"]


def part_files(target):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(target) for f in files if f.endswith(".parquet")}
