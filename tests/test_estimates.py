"""Approximate counts against exact ones, and learned areas against held-out people."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortmap import jobs
from cohortmap.config import hierarchy_rows
from cohortmap.plans import learn
from cohortmap.sources import load_sources


def test_people_per_postal_code_within_five_percent(spark, sf001):
    est = jobs.approx_persons_per_postal_code(spark, sf001)
    exact = (load_sources(spark, sf001).addresses.where(F.col("postal_code").isNotNull())
             .groupBy("postal_code").agg(F.countDistinct("person_id").alias("exact")))
    joined = exact.join(est, "postal_code", "full")
    assert joined.where(F.col("exact").isNull() | F.col("people_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("people_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_people_per_suburb_within_five_percent(spark, sf001):
    est = jobs.approx_people_per_suburb(spark, sf001)
    exact = (load_sources(spark, sf001).geocodes.where(F.col("suburb_id").isNotNull())
             .groupBy("suburb_id").agg(F.countDistinct("person_id").alias("exact")))
    joined = exact.join(est, "suburb_id", "full")
    assert joined.where(F.col("exact").isNull() | F.col("people_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("people_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_learned_areas_are_hierarchy_rows_and_accurate_on_the_hold_out(spark, sf001):
    src = load_sources(spark, sf001)
    resolved = jobs.build_resolved(src)
    predicted = learn.learned_subdistrict_from_address(resolved)
    areas = {(d, s) for _, d, s in hierarchy_rows()}
    got = predicted.collect()
    assert got and all((r.district, r.subdistrict) in areas for r in got)
    expected_people = resolved.where(
        F.col("bucket").isin("rule", "outside")
        | ((F.col("bucket") == "mapped") & (F.col("person_id") % 10 == 0))).count()
    assert len(got) == expected_people
    acc = learn.hold_out_accuracy(predicted, resolved).first()
    assert acc.held_out_people > 0 and acc.accuracy >= 0.75


def test_areas_are_predicted_even_if_nobody_teaches(spark):
    schema = "person_id long, bucket string, district string, subdistrict string, line1 string, line2 string, line3 string, line4 string, postal_code string"
    predict = lambda rows: learn.learned_subdistrict_from_address(spark.createDataFrame(rows, schema)).collect()
    assert predict([]) == []
    people = [(1, "outside", "Outside Province", "Outside Province", "1 Road", None, None, None, "1"), (10, "mapped", "Overberg", "Swellendam", None, None, None, None, None),
              (2, "no_address", "x", "y", None, None, None, None, None)]
    assert sorted(map(tuple, predict(people))) == [(1, False, "Cape Town", "Eastern"), (10, True, "Cape Town", "Eastern")]
