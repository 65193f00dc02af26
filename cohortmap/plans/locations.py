"""Location stage: one district, subdistrict and bucket per cohort person.

A person's candidates are the latest geocode and, when that geocode has no
district, the postal lookup rows of the person's postal code. The preferred
candidate is one that conforms to the hierarchy, alphabetically last district
first. Because only the conformed names differ between candidates, the
preferred lookup area per postal code is computed once on the small lookup
table and broadcast; choosing between it and the geocode is then a per-row
expression, so the large tables never fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import ADDRESS_LINES, BUCKETS, DEFAULT_CONFIG, PLACEHOLDER_MARK, PipelineConfig
from cohortmap.functions.text import all_null, contains_any, match_key
from cohortmap.operators.lookup import conform_hierarchy, keyed_lookup
from cohortmap.operators.relational import bounded_broadcast, latest_per_key
from cohortmap.operators.rules import classify_by_rules, route_rows
from cohortmap.plans.areas import best_postal_area, clean_subdistrict
from cohortmap.sources.tables import inline_lookup

CANDIDATE_COLUMNS = ("person_id", "sex", "age_years", "line1", "line2", "line3", "line4",
                     "postal_code", "suburb_id", "suburb", "district", "subdistrict")
BEST_COLUMNS = ("person_id", "sex", "age_years", "line1", "line2", "line3", "line4",
                "postal_code", "district", "subdistrict")
LOCATION_COLUMNS = ("person_id", "sex", "age_years", "district", "subdistrict", "bucket")


# Columns of a records frame that describe the location; the others are carried through.
_LOCATION_INPUTS = ("line1", "line2", "line3", "line4", "postal_code", "suburb_id", "suburb",
                    "district", "subdistrict")


def _with_lookup_areas(records: DataFrame, postal_areas: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """``records`` with ``areas``: for people whose latest geocode has no district, the distinct lookup rows of their postal code.

    The lookup is small, so it is gathered into one array per code; people are read once and need no distinct.
    A code that the lookup does not know gives one area without names.
    """
    area = F.struct("suburb", "district", "subdistrict")
    gathered = postal_areas.groupBy(match_key("postal_code").alias("postal_key")).agg(F.collect_set(area).alias("areas"))
    joined = keyed_lookup(records, bounded_broadcast(gathered, cfg.broadcast_rows, bound_by=postal_areas),
                          F.when(F.col("district").isNull(), match_key("postal_code")), F.col("postal_key"), ["areas"])
    unnamed = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("suburb", "district", "subdistrict")]))
    return joined.withColumn("areas", F.when(F.col("district").isNull(), F.coalesce("areas", unnamed)))


def postal_fallback_candidates(records: DataFrame, postal_areas: DataFrame,
                               cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lookup rows offered to people whose latest geocode has no district (raw names)."""
    return (_with_lookup_areas(records, postal_areas, cfg)
            .select("person_id", "postal_code", "suburb_id", F.inline("areas")))


def location_candidates(records: DataFrame, postal_areas: DataFrame,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every candidate location per person: the geocode row plus any postal fallback rows, without repeats."""
    own = F.array(F.struct("suburb", "district", "subdistrict"))
    all_areas = F.when(F.col("areas").isNull(), own).otherwise(F.array_distinct(F.concat(own, "areas")))
    people = [c for c in CANDIDATE_COLUMNS if c not in ("suburb", "district", "subdistrict")]
    return _with_lookup_areas(records, postal_areas, cfg).select(*people, F.inline(all_areas)).select(*CANDIDATE_COLUMNS)


def best_location_from_candidates(candidates: DataFrame, hierarchy: DataFrame,
                                  cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Preferred candidate per person by cleaning and conforming every candidate row.

    The direct form of ``best_location_per_person``; it fans out and shuffles
    the candidates, so the report uses the fused form instead.
    """
    conformed = conform_hierarchy(candidates, hierarchy,
                                  clean_subdistrict(F.col("subdistrict"), cfg.cleaning))
    best = latest_per_key(conformed, "person_id",
                          [F.col("district").desc_nulls_last(), F.col("subdistrict").asc_nulls_last()])
    return best.select(*BEST_COLUMNS)


def _prefer(d1: Column, s1: Column, d2: Column, s2: Column) -> Column:
    """True when area (d1, s1) is preferred over (d2, s2): later district, then earlier subdistrict."""
    return (d2.isNull() & d1.isNotNull()) | (d1 > d2) | ((d1 == d2) & (s1 <= s2))


def best_location_per_person(records: DataFrame, postal_areas: DataFrame, hierarchy: DataFrame,
                             cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One preferred conformed location per cohort person (both names NULL when none conforms).

    Cohort columns of ``records`` (all but the location columns) are carried through.
    """
    best_lookup = bounded_broadcast(best_postal_area(postal_areas, hierarchy, cfg.cleaning),
                                    cfg.broadcast_rows, bound_by=postal_areas)
    geo = conform_hierarchy(records, hierarchy, clean_subdistrict(F.col("subdistrict"), cfg.cleaning),
                            out_parent="_geo_district", out_child="_geo_subdistrict")
    with_lookup = keyed_lookup(
        geo, best_lookup,
        F.when(F.col("district").isNull(), match_key("postal_code")), F.col("postal_key"),
        ["lookup_district", "lookup_subdistrict"])
    gd, gs = F.col("_geo_district"), F.col("_geo_subdistrict")
    ld, ls = F.col("lookup_district"), F.col("lookup_subdistrict")
    take_geo = F.coalesce(_prefer(gd, gs, ld, ls), F.lit(False)) | ld.isNull()
    carried = [c for c in records.columns if c not in _LOCATION_INPUTS]
    return with_lookup.select(
        *carried, "line1", "line2", "line3", "line4", "postal_code",
        F.when(take_geo, gd).otherwise(ld).alias("district"),
        F.when(take_geo, gs).otherwise(ls).alias("subdistrict"),
        # Whether the geocode's own names gave the chosen area.
        (take_geo & gd.isNotNull()).alias("placed_by_geocode"))


def placeholder_test(lines=ADDRESS_LINES, mark: str = PLACEHOLDER_MARK) -> Column:
    """True when any line contains the placeholder mark in any case."""
    return contains_any(lines, [mark])


def resolve_buckets(best: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add bucket, final district and subdistrict, and the winning rule, to preferred locations.

    First that applies: mapped (conformed), no_address (nothing to go on, or a
    placeholder line), rule (a keyword rule matches the lines), outside.
    """
    lab = cfg.labels
    rule = classify_by_rules(cfg.rules)
    no_address = all_null([*ADDRESS_LINES, "postal_code"]) | placeholder_test()
    bucket = route_rows([
        ("mapped", F.col("district").isNotNull()),
        ("no_address", no_address),
        ("rule", F.col("_rule.rule").isNotNull()),
    ], "outside")
    b = F.col("bucket")
    keep = [c for c in best.columns if c not in ("district", "subdistrict")]
    routed = best.select("*", rule.alias("_rule")).select("*", bucket.alias("bucket"))
    return routed.select(
        *keep,
        F.when(b == "mapped", F.col("district"))
        .when(b == "no_address", F.lit(lab.unknown_district))
        .when(b == "rule", F.col("_rule.district"))
        .otherwise(F.lit(lab.outside)).alias("district"),
        F.when(b == "mapped", F.col("subdistrict"))
        .when(b == "no_address", F.lit(lab.unknown_subdistrict))
        .when(b == "rule", F.col("_rule.subdistrict"))
        .otherwise(F.lit(lab.outside)).alias("subdistrict"),
        "bucket",
        F.when(b == "rule", F.col("_rule.rule")).alias("rule"))


def person_locations(best: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One final location and bucket per cohort person."""
    return resolve_buckets(best, cfg).select(*LOCATION_COLUMNS)


def location_bucket_counts(locations: DataFrame) -> DataFrame:
    """People per bucket; all four buckets present."""
    counts = locations.groupBy("bucket").agg(F.count(F.lit(1)).alias("people"))
    grid = inline_lookup(locations.sparkSession, [(b,) for b in BUCKETS],
                         T.StructType([T.StructField("bucket", T.StringType())]))
    return (grid.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", F.coalesce("people", F.lit(0)).cast("bigint").alias("people")))


def placement_source_counts(resolved: DataFrame) -> DataFrame:
    """Mapped people by whether the geocode itself or the postal lookup placed them."""
    mapped = resolved.where(F.col("bucket") == "mapped")
    src = F.when(F.col("placed_by_geocode"), "geocode").otherwise("postal_lookup")
    counts = mapped.groupBy(src.alias("source")).agg(F.count(F.lit(1)).alias("people"))
    grid = inline_lookup(resolved.sparkSession, [("geocode",), ("postal_lookup",)],
                         T.StructType([T.StructField("source", T.StringType())]))
    return (grid.join(F.broadcast(counts), "source", "left")
            .select("source", F.coalesce("people", F.lit(0)).cast("bigint").alias("people")))


def unmapped_cohort_people(resolved: DataFrame) -> DataFrame:
    """People not mapped by the hierarchy, with the address data that failed to place them."""
    return resolved.where(F.col("bucket") != "mapped").select(
        "person_id", "bucket", "district", "subdistrict", *ADDRESS_LINES, "postal_code")


def no_address_people(resolved: DataFrame) -> DataFrame:
    """People without a usable address, labelled with the unknown district and subdistrict."""
    return resolved.where(F.col("bucket") == "no_address").select(
        "person_id", "sex", "age_years", "district", "subdistrict")


def outside_province_people(resolved: DataFrame) -> DataFrame:
    """People whose address neither the hierarchy nor a keyword rule places."""
    return resolved.where(F.col("bucket") == "outside").select(
        "person_id", "sex", "age_years", "district", "subdistrict", *ADDRESS_LINES, "postal_code")


def top_outside_line3_values(resolved: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent suburb lines among people placed outside the province.

    A distributed top-k: each task keeps its best ``k`` groups and only those
    reach the final merge.
    """
    keyed = (resolved.where((F.col("bucket") == "outside") & F.col("line3").isNotNull())
             .select(F.lower(F.trim("line3")).alias("line3_key")))
    counts = keyed.groupBy("line3_key").agg(F.count(F.lit(1)).alias("people"))
    top = counts.orderBy(F.col("people").desc(), F.col("line3_key").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("people").desc(), F.col("line3_key").asc()))
        .cast("int").alias("rank"), "line3_key", "people")


def unplaced_people_by_postal_code(resolved: DataFrame, postal_areas: DataFrame,
                                   cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort people placed outside the province or without an address, per postal code.

    postal_code is the person's code with trailing blanks removed (NULL is one
    row); in_lookup tells whether some lookup code, trailing blanks removed,
    equals it. Codes that place many people outside are the ones the lookup
    should cover.
    """
    unplaced = resolved.where(F.col("bucket").isin("outside", "no_address"))
    counts = unplaced.groupBy(F.rtrim("postal_code").alias("postal_code")).agg(
        F.count(F.when(F.col("bucket") == "outside", 1)).alias("outside_people"),
        F.count(F.when(F.col("bucket") == "no_address", 1)).alias("no_address_people"))
    known = bounded_broadcast(postal_areas.select(F.rtrim("postal_code").alias("postal_code")).distinct()
                              .withColumn("in_lookup", F.lit(True)), cfg.broadcast_rows, bound_by=postal_areas)
    return counts.join(known, "postal_code", "left").select(
        "postal_code", "outside_people", "no_address_people",
        F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"))


def geocode_address_disagreement(cohort: DataFrame, addresses: DataFrame, geocodes: DataFrame,
                                 postal_areas: DataFrame, hierarchy: DataFrame,
                                 cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort people whose latest address and latest geocode point to different districts.

    The address's area is the preferred conformed lookup area of its postal
    code; the geocode's is its own conformed subdistrict. Only people with both
    areas known are compared. The two records are chosen independently, so this
    lists the people whose report placement depends on which one is trusted.
    """
    from cohortmap.plans.history import latest_active_address, latest_usable_geocode

    best_lookup = bounded_broadcast(best_postal_area(postal_areas, hierarchy, cfg.cleaning),
                                    cfg.broadcast_rows, bound_by=postal_areas)
    a = latest_active_address(addresses).select("person_id", "postal_code")
    g = latest_usable_geocode(geocodes).select("person_id", "subdistrict")
    both = cohort.select("person_id").join(a, "person_id").join(g, "person_id")
    geo = conform_hierarchy(both, hierarchy, clean_subdistrict(F.col("subdistrict"), cfg.cleaning),
                            out_parent="geocode_district", out_child="geocode_subdistrict")
    paired = keyed_lookup(geo, best_lookup, match_key("postal_code"), F.col("postal_key"),
                          ["lookup_district", "lookup_subdistrict"])
    return paired.where(F.col("geocode_district").isNotNull() & F.col("lookup_district").isNotNull()
                        & (F.col("geocode_district") != F.col("lookup_district"))).select(
        "person_id", "postal_code", F.col("lookup_district").alias("address_district"),
        F.col("lookup_subdistrict").alias("address_subdistrict"), "geocode_district", "geocode_subdistrict")


def paired_geocodes(addresses: DataFrame, geocodes: DataFrame, geocode_sources: DataFrame) -> DataFrame:
    """Geocodes from which each person's latest is to be chosen if it must have been made from their latest address.

    People without a latest address keep all their geocodes.
    """
    from cohortmap.plans.history import latest_active_address

    latest = latest_active_address(addresses).select("person_id", "address_id")
    made_from_it = geocode_sources.join(latest, "address_id").select("geocode_id", "person_id")
    return (geocodes.join(made_from_it, ["geocode_id", "person_id"], "left_semi")
            .unionByName(geocodes.join(latest, "person_id", "left_anti").select(*geocodes.columns)))


def area_shift(placed: DataFrame, paired: DataFrame) -> DataFrame:
    """People per pair of areas in which two placements of the same people put them."""
    other = paired.select("person_id", F.col("district").alias("paired_district"), F.col("subdistrict").alias("paired_subdistrict"))
    return (placed.join(other, "person_id").groupBy("district", "subdistrict", "paired_district", "paired_subdistrict")
            .agg(F.count("*").alias("children")))
