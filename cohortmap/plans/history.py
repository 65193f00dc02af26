"""History stage: each person's latest usable address and geocode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.operators.relational import latest_per_key
from cohortmap.sources.tables import inline_lookup

ADDRESS_COLUMNS = ("person_id", "address_id", "line1", "line2", "line3", "line4",
                   "postal_code", "added_at")
GEOCODE_COLUMNS = ("person_id", "geocode_id", "postal_code", "suburb_id", "suburb",
                   "district", "subdistrict", "added_at")


def latest_active_address(addresses: DataFrame) -> DataFrame:
    """Per person, the newest address that is active and has a postal code.

    Newest by load time, a missing load time ranking last; ties go to the
    smallest address_id. Repeated copies of a row count once.
    """
    usable = (F.col("is_active") == 1) & F.col("postal_code").isNotNull()
    return latest_per_key(addresses.select(*ADDRESS_COLUMNS, "is_active"), "person_id",
                          [F.col("added_at").desc_nulls_last(), F.col("address_id").asc()],
                          where=usable & F.col("person_id").isNotNull()
                          ).select(*ADDRESS_COLUMNS)


def latest_usable_geocode(geocodes: DataFrame) -> DataFrame:
    """Per person, the newest geocode that has a district or a postal code."""
    usable = F.col("district").isNotNull() | F.col("postal_code").isNotNull()
    return latest_per_key(geocodes.select(*GEOCODE_COLUMNS), "person_id",
                          [F.col("added_at").desc_nulls_last(), F.col("geocode_id").asc()],
                          where=usable & F.col("person_id").isNotNull())


def cohort_latest_records(cohort: DataFrame, addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Cohort people with their latest address and latest geocode attached.

    Every cohort column is kept. The two records are chosen independently.
    The postal code is the address's when
    there is a latest address (which always has one), else the geocode's.
    All three inputs are hash-partitioned on person_id once; the joins reuse it.
    """
    a = latest_active_address(addresses).select(
        "person_id", "line1", "line2", "line3", "line4",
        F.col("postal_code").alias("_address_postal_code"))
    g = latest_usable_geocode(geocodes).select(
        "person_id", F.col("postal_code").alias("_geocode_postal_code"),
        "suburb_id", "suburb", "district", "subdistrict")
    return (cohort.join(a, "person_id", "left").join(g, "person_id", "left")
            .select(*cohort.columns, "line1", "line2", "line3", "line4",
                    F.coalesce("_address_postal_code", "_geocode_postal_code").alias("postal_code"),
                    "suburb_id", "suburb", "district", "subdistrict"))


def cohort_record_coverage(cohort: DataFrame, addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Cohort people by whether they have a latest address and a latest geocode; four rows."""
    a = latest_active_address(addresses).select("person_id", F.lit(True).alias("_a"))
    g = latest_usable_geocode(geocodes).select("person_id", F.lit(True).alias("_g"))
    flags = (cohort.select("person_id").join(a, "person_id", "left").join(g, "person_id", "left")
             .select(F.coalesce("_a", F.lit(False)).alias("has_address"),
                     F.coalesce("_g", F.lit(False)).alias("has_geocode")))
    counts = flags.groupBy("has_address", "has_geocode").agg(F.count(F.lit(1)).alias("people"))
    spark = cohort.sparkSession
    grid = inline_lookup(spark, [(a_, g_) for a_ in (False, True) for g_ in (False, True)],
                         T.StructType([T.StructField("has_address", T.BooleanType()),
                                       T.StructField("has_geocode", T.BooleanType())]))
    return (grid.join(F.broadcast(counts), ["has_address", "has_geocode"], "left")
            .select("has_address", "has_geocode",
                    F.coalesce("people", F.lit(0)).cast("bigint").alias("people")))
