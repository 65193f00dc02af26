"""Published tables: whole replacement, refusal on failed checks, per-date backfill, quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortmap import jobs
from cohortmap.plans import publish
from cohortmap.sources import  load_sources
from cohortmap.sources.schemas import PERSONS


def rows(df, order="row_id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_backfill_equals_one_report_per_date(spark, sf0001):
    dates = [dt.date(2016, 12, 31), dt.date(2020, 2, 29), dt.date(2024, 12, 31)]
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "reports")
    got = jobs.report_backfill_as_of(spark, sf0001, target, dates)
    for d in dates:
        one = rows(jobs.child_population_report(spark, sf0001, as_of=d))
        assert rows(got.where(F.col("as_of") == d).drop("as_of")) == one
    # Rewriting one date replaces only that date's rows.
    total = got.count()
    again = jobs.report_backfill_as_of(spark, sf0001, target, dates[:1])
    assert again.select("as_of").distinct().count() == 1
    table = spark.read.parquet(target)
    assert table.select("as_of").distinct().count() == 3
    assert table.count() == total


def test_quarantine_sets_aside_rows_without_a_usable_key(spark, sf0001, tmp_path):
    folder = tmp_path / "src"
    src = load_sources(spark, sf0001)
    # Made-up register rows: one without an id and two sharing an id.
    extra = spark.createDataFrame([(None, "F", dt.date(2010, 1, 1), None),
                                   (1, "M", dt.date(2011, 1, 1), None),
                                   (1, "F", dt.date(2012, 1, 1), None)], PERSONS)
    src.persons.unionByName(extra).write.parquet(str(folder / "persons.parquet"))
    for name in ("deaths", "addresses", "geocodes", "postal_areas"):
        src.table(name).write.parquet(str(folder / f"{name}.parquet"))
    out = {r.table_name: r for r in
           jobs.validated_source_load(spark, str(folder), str(tmp_path / "load")).collect()}
    n = src.persons.count()
    assert (out["persons"].rows_read, out["persons"].rows_quarantined) == (n + 3, 3)
    assert out["persons"].rows_loaded == n
    for name in ("deaths", "addresses", "geocodes", "postal_areas"):
        assert out[name].rows_quarantined == 0
        assert out[name].rows_read == src.table(name).count()
    load = str(tmp_path / "load")
    assert publish.quarantined_rows(spark, load, "persons").count() == 3
    assert publish.loaded_rows(spark, load, "persons").count() == n
    assert publish.loaded_rows(spark, load, "persons").columns == PERSONS.fieldNames()
