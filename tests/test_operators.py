"""Generic operators on small made-up frames, with NULLs, repeats and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortmap.operators import (
    anti_join,
    assign_labels,
    best_per_key,
    filter_nulls,
    filter_values,
    filtered_count,
    join_latest,
    latest_per_key,
    left_enrich,
    recode_values,
    route_rows,
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_filters(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", None), (3, "b", "c"), (4, "Cape Town ", None)],
                               "id int, x string, y string")
    assert [r.id for r in filter_nulls(df, ["x", "y"], "all_null").collect()] == [1]
    assert [r.id for r in filter_nulls(df, ["x", "y"], "all_present").collect()] == [3]
    assert sorted(r.id for r in filter_nulls(df, ["x", "y"], "any_present").collect()) == [2, 3, 4]
    assert [r.id for r in filter_values(df, "x", ["CAPE TOWN"]).collect()] == [4]
    assert sorted(r.id for r in filter_values(df, "x", ["cape town"], negate=True).collect()) == [2, 3]
    assert [r.id for r in filter_values(df, "id", [2]).collect()] == [2]


def test_latest_and_best_per_key_with_ties_and_null_times(spark):
    df = spark.createDataFrame([(1, 10, 5), (1, 11, 5), (1, 12, None), (2, 20, None), (2, 20, None)],
                               "k int, id int, t int")
    got = latest_per_key(df, "k", [F.col("t").desc_nulls_last(), F.col("id").asc()])
    assert rows(got) == [(1, 10, 5), (2, 20, None)]
    best = best_per_key(df, "k", [F.col("id").desc()])
    assert rows(best.select("k", "id")) == [(1, 12), (2, 20)]


def test_join_latest_and_left_enrich(spark):
    people = spark.createDataFrame([(1, None), (2, "2020-01-01"), (3, None)], "k int, d string")
    hist = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (3, "c", 1)], "k int, v string, t int")
    got = join_latest(people, hist, "k", [F.col("t").desc()], prefix="h_")
    assert rows(got.select("k", "h_v")) == [(1, "b"), (2, None), (3, "c")]
    reg = spark.createDataFrame([(1, "2019-05-05"), (1, None), (2, "1999-01-01")], "k int, rd string")
    enriched = left_enrich(people, reg, "k", {"d": "rd"})
    assert rows(enriched) == [(1, "2019-05-05"), (1, None), (2, "2020-01-01"), (3, None)]


def test_anti_join_plain_and_null_aware(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    other = spark.createDataFrame([(2,)], "k int")
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert rows(anti_join(df, other, "k")) == [(1,), (None,)]
    assert rows(anti_join(df, other, "k", null_aware=True)) == [(1,)]
    assert anti_join(df, with_null, "k", null_aware=True).count() == 0


def test_labels_recode_route_and_counts(spark):
    df = spark.createDataFrame([("u",), ("M",), (None,), ("x",)], "s string")
    recoded = df.select(recode_values("s", {"Unknown": ["U", "I"], "Male": ["m"]}).alias("r"))
    assert [r.r for r in recoded.collect()] == ["Unknown", "Male", None, "x"]
    labelled = assign_labels(df, {"s": "Z"}, where=F.col("s") == "x")
    assert [r.s for r in labelled.collect()] == ["u", "M", None, "Z"]
    routed = df.select(route_rows([("null", F.col("s").isNull()), ("upper", F.col("s") == F.upper("s"))],
                                  "other").alias("b"))
    assert [r.b for r in routed.collect()] == ["other", "upper", "null", "other"]
    counts = filtered_count(df, {"nulls": F.col("s").isNull(), "none": F.lit(False), "m": F.col("s") == "M"})
    assert tuple(counts.first()) == (1, 0, 1)


def test_literal_tables_round_trip_awkward_values(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from cohortmap.sources.tables import inline_lookup

    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("b", T.BooleanType()), T.StructField("d", T.DateType())])
    # Made-up values chosen to need escaping.
    data = [("O'Brien", 1, True, dt.date(2004, 2, 29)), ("back\\slash \\' end", -5, False, None),
            (None, None, None, dt.date(1900, 1, 1)), ("", 2**40, True, dt.date(2025, 2, 28))]
    df = inline_lookup(spark, data, schema)
    assert df.schema.simpleString() == schema.simpleString()
    assert [tuple(r) for r in df.collect()] == data
