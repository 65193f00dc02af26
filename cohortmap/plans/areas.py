"""Area-name stage: cleaning geocoder and lookup spellings and conforming them to the hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.config import CLEANING_STEPS, Alias, Strip
from cohortmap.functions.text import match_key
from cohortmap.operators.lookup import conform_hierarchy
from cohortmap.operators.relational import latest_per_key
from cohortmap.operators.rules import apply_edits, edit_column


def clean_names(df: DataFrame, steps: Sequence[Alias | Strip] = CLEANING_STEPS) -> DataFrame:
    """Apply the ordered name edits to the ``district`` and ``subdistrict`` columns."""
    return apply_edits(df, steps)


def clean_subdistrict(c, steps: Sequence[Alias | Strip] = CLEANING_STEPS):
    """The cleaned form of a subdistrict expression."""
    return edit_column(c, "subdistrict", steps)


def clean_area_names(geocodes: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Geocode rows (one per geocode_id) with cleaned district and subdistrict names."""
    rows = (geocodes.select("geocode_id", "person_id", "district", "subdistrict")
            .dropDuplicates(["geocode_id"]))
    return clean_names(rows, steps)


def conform_geocode_areas(geocodes: DataFrame, hierarchy: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Geocode rows with the hierarchy's names, matched on the cleaned subdistrict alone."""
    rows = (geocodes.select("geocode_id", "person_id", "subdistrict")
            .dropDuplicates(["geocode_id"]))
    return (conform_hierarchy(rows, hierarchy, clean_subdistrict(F.col("subdistrict"), steps))
            .select("geocode_id", "person_id", "district", "subdistrict"))


def clean_postal_area_names(postal_areas: DataFrame, hierarchy: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Distinct postal lookup rows with cleaned names and the conformed hierarchy names."""
    rows = postal_areas.distinct()
    cleaned = clean_names(rows, steps).select(
        "postal_code", "suburb",
        F.col("district").alias("clean_district"), F.col("subdistrict").alias("clean_subdistrict"))
    return conform_hierarchy(cleaned, hierarchy, F.col("clean_subdistrict")).select(
        "postal_code", "suburb", "clean_district", "clean_subdistrict", "district", "subdistrict")


def best_postal_area(postal_areas: DataFrame, hierarchy: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Per postal-code key, the preferred conformed area among its lookup rows.

    Preference: alphabetically last district, then first subdistrict. Only
    rows that conform count. The key is the code compared as text (case and
    trailing blanks ignored). The result has at most one row per key.
    """
    conformed = conform_hierarchy(
        postal_areas.select(match_key("postal_code").alias("postal_key"), "subdistrict"),
        hierarchy, clean_subdistrict(F.col("subdistrict"), steps)).where(F.col("district").isNotNull())
    return latest_per_key(conformed, "postal_key",
                          [F.col("district").desc(), F.col("subdistrict").asc()]
                          ).select("postal_key", F.col("district").alias("lookup_district"),
                                   F.col("subdistrict").alias("lookup_subdistrict"))


def _spellings(geocodes: DataFrame, postal_areas: DataFrame) -> DataFrame:
    g = geocodes.select("district", "subdistrict", F.lit(1).alias("_g"), F.lit(0).alias("_p"))
    p = postal_areas.select("district", "subdistrict", F.lit(0).alias("_g"), F.lit(1).alias("_p"))
    return g.unionByName(p)


def area_name_cleaning_map(geocodes: DataFrame, postal_areas: DataFrame, hierarchy: DataFrame,
                           steps=CLEANING_STEPS) -> DataFrame:
    """Every raw (district, subdistrict) spelling with its cleaned and conformed names and row counts.

    Counting happens first (partial aggregation per task), so cleaning and
    conforming run once per distinct spelling, not once per row.
    """
    counts = (_spellings(geocodes, postal_areas)
              .groupBy(F.col("district").alias("raw_district"), F.col("subdistrict").alias("raw_subdistrict"))
              .agg(F.sum("_g").cast("bigint").alias("geocode_rows"),
                   F.sum("_p").cast("bigint").alias("postal_rows")))
    cleaned = counts.withColumns({
        "clean_district": edit_column(F.col("raw_district"), "district", steps),
        "clean_subdistrict": edit_column(F.col("raw_subdistrict"), "subdistrict", steps)})
    return conform_hierarchy(cleaned, hierarchy, F.col("clean_subdistrict")).select(
        "raw_district", "raw_subdistrict", "clean_district", "clean_subdistrict",
        "district", "subdistrict", "geocode_rows", "postal_rows")


def unmatched_area_names(geocodes: DataFrame, postal_areas: DataFrame, hierarchy: DataFrame,
                         steps=CLEANING_STEPS) -> DataFrame:
    """Cleaned subdistrict names that miss the hierarchy, keyed by their comparison key."""
    counts = (_spellings(geocodes, postal_areas).where(F.col("subdistrict").isNotNull())
              .groupBy("subdistrict").agg(F.sum("_g").alias("_g"), F.sum("_p").alias("_p")))
    keyed = counts.select(match_key(clean_subdistrict(F.col("subdistrict"), steps)).alias("name_key"),
                          "_g", "_p")
    known = hierarchy.select(match_key("subdistrict").alias("name_key"))
    return (keyed.join(F.broadcast(known), "name_key", "left_anti")
            .groupBy("name_key")
            .agg(F.sum("_g").cast("bigint").alias("geocode_rows"),
                 F.sum("_p").cast("bigint").alias("postal_rows")))


def postal_code_ambiguity(postal_areas: DataFrame, hierarchy: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Postal codes whose lookup rows conform to two or more areas."""
    conformed = conform_hierarchy(
        postal_areas.select(F.rtrim("postal_code").alias("postal_code"), "subdistrict"),
        hierarchy, clean_subdistrict(F.col("subdistrict"), steps))
    pair = F.when(F.col("district").isNotNull(), F.struct("district", "subdistrict"))
    return (conformed.groupBy("postal_code")
            .agg(F.count_distinct(pair).alias("areas"),
                 F.count_distinct("district").alias("districts"),
                 F.count(F.lit(1)).alias("lookup_rows"))
            .where(F.col("areas") >= 2))


def postal_code_majority_area(geocodes: DataFrame, postal_areas: DataFrame, hierarchy: DataFrame,
                              steps=CLEANING_STEPS) -> DataFrame:
    """Most frequent conformed area of geocoded rows per postal code, and whether the lookup knows the code."""
    rows = (geocodes.where(F.col("postal_code").isNotNull())
            .select("geocode_id", "postal_code", "subdistrict").dropDuplicates(["geocode_id"]))
    conformed = conform_hierarchy(rows.select(F.rtrim("postal_code").alias("postal_code"), "subdistrict"),
                                  hierarchy, clean_subdistrict(F.col("subdistrict"), steps)
                                  ).where(F.col("district").isNotNull())
    per_pair = conformed.groupBy("postal_code", "district", "subdistrict").agg(
        F.count(F.lit(1)).alias("top_rows"))
    top = latest_per_key(per_pair, "postal_code",
                         [F.col("top_rows").desc(), F.col("district").asc(), F.col("subdistrict").asc()])
    per_code = per_pair.groupBy("postal_code").agg(F.sum("top_rows").cast("bigint").alias("geocode_rows"))
    known = postal_areas.select(F.rtrim("postal_code").alias("postal_code")).distinct() \
        .withColumn("in_lookup", F.lit(True))
    return (top.join(per_code, "postal_code")
            .join(known, "postal_code", "left")
            .select("postal_code", "district", "subdistrict", "geocode_rows", "top_rows",
                    F.coalesce("in_lookup", F.lit(False)).alias("in_lookup")))
