"""Data-quality profiles of the source tables: orphans, copies, postal codes, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.operators.relational import bounded_broadcast, union_all

# Relative standard deviation asked of the approximate distinct counts; the
# estimates stay well within 5% of the exact counts at this setting.
APPROX_RSD = 0.01


def address_rows_per_postal_code(addresses: DataFrame) -> DataFrame:
    """Rows, distinct people and active rows per exact postal code (NULL is one group).

    Distinct people are counted by first reducing to (code, person) pairs, so
    the hot code is combined inside each task before any shuffle.
    """
    pairs = (addresses.groupBy("postal_code", "person_id")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count(F.when(F.col("is_active") == 1, 1)).alias("_active")))
    return pairs.groupBy("postal_code").agg(
        F.sum("_rows").cast("bigint").alias("address_rows"),
        F.count("person_id").alias("people"),
        F.sum("_active").cast("bigint").alias("active_rows"))


def unknown_postal_codes(addresses: DataFrame, geocodes: DataFrame, postal_areas: DataFrame,
                         broadcast_rows: int = 200_000) -> DataFrame:
    """Codes used in addresses or geocodes that no lookup code equals (trailing blanks ignored)."""
    used = union_all(
        addresses.where(F.col("postal_code").isNotNull())
        .select("postal_code", F.lit(1).alias("_a"), F.lit(0).alias("_g")),
        geocodes.where(F.col("postal_code").isNotNull())
        .select("postal_code", F.lit(0).alias("_a"), F.lit(1).alias("_g")))
    counts = used.groupBy("postal_code").agg(F.sum("_a").cast("bigint").alias("address_rows"),
                                             F.sum("_g").cast("bigint").alias("geocode_rows"))
    known = bounded_broadcast(postal_areas.select(F.rtrim("postal_code").alias("_k")).distinct(),
                              broadcast_rows, bound_by=postal_areas)
    return (counts.join(known, F.rtrim(counts["postal_code"]) == known["_k"], "left_anti")
            .select("postal_code", "address_rows", "geocode_rows"))


def orphan_history_rows(persons: DataFrame, deaths: DataFrame, addresses: DataFrame,
                        geocodes: DataFrame) -> DataFrame:
    """Per history table: all rows, rows of unknown persons, and distinct unknown persons.

    Each table is first reduced to (person_id, rows), then joined with the
    known ids and summed in one aggregation.
    """
    ids = (persons.select("person_id").where(F.col("person_id").isNotNull()).distinct()
           .withColumn("_known", F.lit(True)))

    def profile(name: str, df: DataFrame) -> DataFrame:
        per_person = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("_rows"))
        orphan = F.col("_known").isNull()
        flagged = per_person.join(ids, "person_id", "left")
        return flagged.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, F.col("person_id"))).cast("bigint").alias("orphan_people"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "orphan_rows", "orphan_people")

    return union_all(profile("deaths", deaths), profile("addresses", addresses),
                     profile("geocodes", geocodes))


def duplicate_history_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, rows left after removing exact copies, and the difference.

    Copies are found by grouping on every column, which combines them inside
    each task first; NULLs compare equal.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                             F.col("distinct_rows").cast("bigint").alias("distinct_rows")))
    return union_all(*parts).withColumn(
        "repeated_rows", (F.col("total_rows") - F.col("distinct_rows")).cast("bigint"))


def approx_persons_per_postal_code(addresses: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct people per non-NULL postal code (HyperLogLog++ sketches, merged per code)."""
    return (addresses.where(F.col("postal_code").isNotNull())
            .groupBy("postal_code")
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("people_estimate")))


def approx_people_per_suburb(geocodes: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct geocoded people per non-NULL suburb number."""
    return (geocodes.where(F.col("suburb_id").isNotNull())
            .groupBy("suburb_id")
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("people_estimate")))
