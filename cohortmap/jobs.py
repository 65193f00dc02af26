"""Runnable jobs: each reads the source tables from a folder and returns its result.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can be scheduled as is. ``folder`` holds one Parquet dataset per source
table (``persons``, ``deaths``, ``addresses``, ``geocodes``, ``postal_areas``).
The jobs compose the stage functions of ``cohortmap.plans``; Spark plans the
whole chain at once, so only the columns and rows a job needs are read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmap.config import DEFAULT_AS_OF, DEFAULT_CONFIG, PipelineConfig
from cohortmap.plans import (areas, changes, cohort, disclosure, history, households, learn, locations, movement, projection, publish, quality,
                             report, rules, seen, spelling, suggest)
from cohortmap.sources.sinks import refresh_table, snapshot_stage
from cohortmap.sources.schemas import GEOCODE_SOURCES
from cohortmap.sources.tables import Sources, area_hierarchy, load_sources, scan_table, table_path


def _sources(spark: SparkSession, folder: str) -> Sources:
    return load_sources(spark, folder)


# ---------------------------------------------------------------- stage builders

def build_cohort(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Living children on ``as_of``: person_id, sex, age_years."""
    return cohort.child_cohort(src.persons, src.deaths, as_of, cfg.ages)


def build_records(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort people with their latest address and geocode."""
    return history.cohort_latest_records(build_cohort(src, as_of, cfg), src.addresses, src.geocodes)


def build_best(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Preferred conformed location per cohort person (fused form)."""
    spark = src.persons.sparkSession
    return locations.best_location_per_person(build_records(src, as_of, cfg), src.postal_areas,
                                              area_hierarchy(spark), cfg)


def build_resolved(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Preferred location with bucket, final names and winning rule, per cohort person."""
    return locations.resolve_buckets(build_best(src, as_of, cfg), cfg)


def build_locations(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Final location and bucket per cohort person."""
    return build_resolved(src, as_of, cfg).select(*locations.LOCATION_COLUMNS)


def build_report(src: Sources, as_of=DEFAULT_AS_OF, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered population report."""
    return report.child_population_report(build_locations(src, as_of, cfg), cfg)


# ---------------------------------------------------------------- cohort jobs

def person_age_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole-year age of every person on the report date."""
    return cohort.person_age_as_of(_sources(spark, folder).persons, as_of)


def person_death_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Register death dates attached to people, own date first."""
    src = _sources(spark, folder)
    return cohort.person_death_dates(src.persons, src.deaths)


def child_cohort(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Living people aged 0 to 18 on the report date, with the recoded sex."""
    return build_cohort(_sources(spark, folder), as_of)


def cohort_age_sex_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Living children per recoded sex and age."""
    return cohort.cohort_age_sex_counts(build_cohort(_sources(spark, folder), as_of))


def sex_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sex code with its recoded value and row count."""
    return cohort.sex_code_profile(_sources(spark, folder).persons)


def cohort_exclusion_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Persons per first reason that keeps them out of the cohort."""
    src = _sources(spark, folder)
    return cohort.cohort_exclusion_counts(src.persons, src.deaths, as_of)


# ---------------------------------------------------------------- history jobs

def latest_active_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's newest active address with a postal code."""
    return history.latest_active_address(_sources(spark, folder).addresses)


def latest_usable_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's newest geocode with a district or postal code."""
    return history.latest_usable_geocode(_sources(spark, folder).geocodes)


def cohort_latest_records(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people with latest address and geocode attached."""
    return build_records(_sources(spark, folder), as_of)


def cohort_record_coverage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people by whether they have a latest address and a latest geocode."""
    src = _sources(spark, folder)
    return history.cohort_record_coverage(build_cohort(src, as_of), src.addresses, src.geocodes)


# ---------------------------------------------------------------- area-name jobs

def clean_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode rows with cleaned district and subdistrict names."""
    return areas.clean_area_names(_sources(spark, folder).geocodes)


def conform_geocode_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode rows with the hierarchy's canonical names."""
    return areas.conform_geocode_areas(_sources(spark, folder).geocodes, area_hierarchy(spark))


def clean_postal_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Postal lookup rows cleaned and conformed."""
    return areas.clean_postal_area_names(_sources(spark, folder).postal_areas, area_hierarchy(spark))


def area_name_cleaning_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw area spelling with its cleaned and conformed names and frequency."""
    src = _sources(spark, folder)
    return areas.area_name_cleaning_map(src.geocodes, src.postal_areas, area_hierarchy(spark))


def unmatched_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned subdistrict names that miss the hierarchy."""
    src = _sources(spark, folder)
    return areas.unmatched_area_names(src.geocodes, src.postal_areas, area_hierarchy(spark))


def postal_code_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes whose lookup rows conform to more than one area."""
    return areas.postal_code_ambiguity(_sources(spark, folder).postal_areas, area_hierarchy(spark))


def postal_code_majority_area(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent conformed area of geocoded rows per postal code."""
    src = _sources(spark, folder)
    return areas.postal_code_majority_area(src.geocodes, src.postal_areas, area_hierarchy(spark))


# ---------------------------------------------------------------- location jobs

def postal_fallback_candidates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lookup rows offered to cohort people whose latest geocode has no district."""
    src = _sources(spark, folder)
    return locations.postal_fallback_candidates(build_records(src, as_of), src.postal_areas)


def location_candidates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every candidate location per cohort person."""
    src = _sources(spark, folder)
    return locations.location_candidates(build_records(src, as_of), src.postal_areas)


def best_location_per_person(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One preferred conformed candidate per cohort person."""
    return build_best(_sources(spark, folder), as_of).select(*locations.BEST_COLUMNS)


def person_locations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One final district, subdistrict and bucket per cohort person."""
    return build_locations(_sources(spark, folder), as_of)


def location_bucket_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people per location bucket."""
    return locations.location_bucket_counts(build_locations(_sources(spark, folder), as_of))


def placement_source_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mapped people by whether the geocode or the postal lookup placed them."""
    return locations.placement_source_counts(build_resolved(_sources(spark, folder), as_of))


def unmapped_cohort_people(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Work list of cohort people without a conformed location."""
    return locations.unmapped_cohort_people(build_resolved(_sources(spark, folder), as_of))


def no_address_people(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unmapped cohort people without a usable address."""
    return locations.no_address_people(build_resolved(_sources(spark, folder), as_of))


def outside_province_people(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people placed outside the province."""
    return locations.outside_province_people(build_resolved(_sources(spark, folder), as_of))


def top_outside_line3_values(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """Most frequent suburb lines among people placed outside the province."""
    return locations.top_outside_line3_values(build_resolved(_sources(spark, folder), as_of), k)


# ---------------------------------------------------------------- rule jobs

def placeholder_address_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows marked as placeholders."""
    return rules.placeholder_address_rows(_sources(spark, folder).addresses)


def keyword_rule_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword rules applied to each person's latest address."""
    return rules.keyword_rule_placement(history.latest_active_address(_sources(spark, folder).addresses))


def keyword_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword rule matching each latest address, with the winner flagged."""
    return rules.keyword_rule_overlaps(history.latest_active_address(_sources(spark, folder).addresses))


def rule_hit_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People placed by each keyword rule in the report."""
    return rules.rule_hit_counts(build_resolved(_sources(spark, folder), as_of))


def keyword_rule_agreement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often each rule agrees with the hierarchy for mapped people."""
    return rules.keyword_rule_agreement(build_resolved(_sources(spark, folder), as_of))


# ---------------------------------------------------------------- report jobs

def report_detail_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People per resolved district, subdistrict, sex and age."""
    return report.report_detail_counts(build_locations(_sources(spark, folder), as_of))


def report_scoped_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's nine total rows."""
    return report.report_scoped_totals(
        report.report_detail_counts(build_locations(_sources(spark, folder), as_of)))


def child_population_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ordered report of living children per area, sex and age, with totals."""
    return build_report(_sources(spark, folder), as_of)


def report_invariant_checks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            target: str | None = None) -> DataFrame:
    """Write the report, check the written copy, and publish it at ``target`` only if every law holds.

    Returns each law with whether it holds.
    """
    src = _sources(spark, folder)
    size = build_cohort(src, as_of).agg(F.count(F.lit(1)).alias("people"))
    target = target or publish.default_target(spark, "child_population_report")
    return publish.guard_report(build_report(src, as_of), size, target)


# ---------------------------------------------------------------- quality jobs

def address_rows_per_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows and distinct people per postal code."""
    return quality.address_rows_per_postal_code(_sources(spark, folder).addresses)


def unknown_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes that the lookup does not know."""
    src = _sources(spark, folder)
    return quality.unknown_postal_codes(src.addresses, src.geocodes, src.postal_areas)


def orphan_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose person is missing, per table."""
    src = _sources(spark, folder)
    return quality.orphan_history_rows(src.persons, src.deaths, src.addresses, src.geocodes)


def duplicate_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per source table."""
    return quality.duplicate_history_rows(_sources(spark, folder).as_dict())


def approx_persons_per_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per postal code."""
    return quality.approx_persons_per_postal_code(_sources(spark, folder).addresses)


def approx_people_per_suburb(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct geocoded people per suburb number."""
    return quality.approx_people_per_suburb(_sources(spark, folder).geocodes)


# ---------------------------------------------------------------- publishing jobs

def publish_child_population_report(spark: SparkSession, folder: str, target: str | None = None,
                                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compute the report, check it, and replace the published report table with it.

    The table at ``target`` (default: ``tables/child_population_report`` under
    the session's checkpoint folder) is replaced only when every check holds;
    row_id restarts at 1 on each refresh. Returns the published report.
    """
    target = target or publish.default_target(spark, "child_population_report")
    return publish.publish_child_population_report(_sources(spark, folder), target, as_of)


def stage_person_locations(spark: SparkSession, folder: str, target: str | None = None,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resolve every cohort person's location and keep it as a stage table; returns the stage."""
    target = target or publish.default_target(spark, "person_locations")
    return publish.stage_person_locations(build_locations(_sources(spark, folder), as_of), target)


def validated_source_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the five sources with declared types, quarantining rows without a usable key."""
    target = target or publish.default_target(spark, "validated_sources")
    return publish.validated_source_load(spark, folder, target)


def report_backfill_as_of(spark: SparkSession, folder: str, target: str | None = None,
                          dates=None) -> DataFrame:
    """The report for each report date (default 31 December 2015 to 2024), published per date."""
    target = target or publish.default_target(spark, "child_population_report_by_date")
    return publish.publish_backfill(publish.report_backfill(_sources(spark, folder), dates), target, dates)


def report_disclosure_control(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, limit: int = 5,
                              target: str | None = None) -> DataFrame:
    """The population report without small counts, published as a table of its own for readers outside the service.

    Counts below ``limit`` are hidden, and so many others that nobody can work
    them out from the totals.
    """
    whole = snapshot_stage(build_report(_sources(spark, folder), as_of), publish.default_target(spark, "report_to_protect"))
    target = target or publish.default_target(spark, "protected_population_report")
    written = refresh_table(disclosure.disclosure_control(whole, limit), target, disclosure.PROTECTED_REPORT)
    return spark.read.schema(disclosure.PROTECTED_REPORT).parquet(written)


# ---------------------------------------------------------------- learning jobs

def learned_subdistrict_from_address(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Areas learned from mapped people's addresses, predicted for held-out and unplaced people."""
    return learn.learned_subdistrict_from_address(build_resolved(_sources(spark, folder), as_of))


def unplaced_people_by_postal_code(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people outside the province or without an address, per postal code."""
    src = _sources(spark, folder)
    return locations.unplaced_people_by_postal_code(build_resolved(src, as_of), src.postal_areas)


def geocode_address_disagreement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort people whose latest address and latest geocode conform to different districts."""
    src = _sources(spark, folder)
    return locations.geocode_address_disagreement(build_cohort(src, as_of), src.addresses, src.geocodes,
                                                  src.postal_areas, area_hierarchy(spark))


# ---------------------------------------------------------------- change over time

def report_change_between_versions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                   previous_as_of=_dt.date(2025, 1, 31), target: str | None = None) -> DataFrame:
    """Rows of the published report that change from one report date to the next.

    Publishes the report of ``previous_as_of`` from what was known that day, then
    that of ``as_of``, and compares the two versions as they were published.
    """
    target = target or publish.default_target(spark, "child_population_report")
    src = _sources(spark, folder)
    before = publish.publish_child_population_report(movement.known_by(src, previous_as_of), target, previous_as_of)
    return movement.report_changes(before, publish.publish_child_population_report(src, target, as_of))


def cohort_ageing_forecast(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """People who join or leave the child cohort between report dates, by reason."""
    src = _sources(spark, folder)
    return movement.cohort_ageing_forecast(src.persons, src.deaths, dates)


def build_mortality(src: Sources, years=range(2015, 2025), cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Child deaths per 1,000 children, year and area. People too old or young to count in any year aren't placed."""
    births = F.col("date_of_birth").between(F.lit(_dt.date(min(years) - cfg.ages[1] - 2, 1, 1)), F.lit(_dt.date(max(years), 12, 31)))
    people = movement.death_dates(
        src.persons.where(births).select("person_id", "date_of_birth", "date_of_death").distinct(), src.deaths)
    records = history.cohort_latest_records(people, src.addresses, src.geocodes)
    best = locations.best_location_per_person(records, src.postal_areas, area_hierarchy(people.sparkSession), cfg)
    return movement.child_mortality_rates(locations.resolve_buckets(best, cfg), list(years), cfg.ages)


def child_mortality_rates(spark: SparkSession, folder: str, years=range(2015, 2025)) -> DataFrame:
    """Yearly deaths per 1,000 children in each subdistrict."""
    return build_mortality(_sources(spark, folder), years)


def person_area_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's stays per subdistrict, from all their geocodes."""
    return movement.person_area_history(movement.area_stays(_sources(spark, folder).geocodes, area_hierarchy(spark)))


def child_migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of children between subdistricts per year."""
    src = _sources(spark, folder)
    return movement.child_migration_flows(movement.area_stays(src.geocodes, area_hierarchy(spark)), src.persons)


def misplaced_outside_people(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Children counted outside the province whose address names a suburb inside it."""
    src = _sources(spark, folder)
    return movement.misplaced_outside_people(locations.outside_province_people(build_resolved(src, as_of)),
                                             movement.known_suburbs(src.geocodes, area_hierarchy(spark)))


def regeocoding_worklist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Children whose latest address still needs geocoding."""
    src = _sources(spark, folder)
    return movement.regeocoding_worklist(build_cohort(src, as_of), src.addresses, src.geocodes)


def death_record_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People whose death dates contradict each other."""
    src = _sources(spark, folder)
    return movement.death_record_conflicts(src.persons, src.deaths, as_of)


def geocode_at_address_time(spark: SparkSession, folder: str) -> DataFrame:
    """For each address, where its owner was known to live when it was loaded."""
    src = _sources(spark, folder)
    return movement.geocode_at_address_time(src.addresses, src.geocodes, area_hierarchy(spark))


def subdistrict_projection(spark: SparkSession, folder: str, base=_dt.date(2019, 12, 31), years: int = 5) -> DataFrame:
    """Children per subdistrict projected from the year that ends on ``base``, beside those who came."""
    src = _sources(spark, folder)
    people = movement.death_dates(src.persons.select("person_id", "date_of_birth", "date_of_death"), src.deaths)
    return projection.subdistrict_projection(people, movement.area_stays(src.geocodes, area_hierarchy(spark)), base, years)


def unusual_report_changes(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Steady periods of each area's child population over the report dates (default: month ends since 2015)."""
    days = cohort.distinct_dates(dates or changes.month_ends())
    return changes.unusual_report_changes(publish.located_over_dates(_sources(spark, folder), days, ends_only=True), days)


def paired_geocode_shift(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Children per area by their latest geocode, and by the geocode made from their latest address."""
    src = _sources(spark, folder)
    made_from = scan_table(spark, table_path(folder, "geocode_sources"), GEOCODE_SOURCES)
    paired = src.replace(geocodes=locations.paired_geocodes(src.addresses, src.geocodes, made_from))
    return locations.area_shift(build_locations(src, as_of), build_locations(paired, as_of))


# ---------------------------------------------------------------- address jobs

def misspelt_suburbs(spark: SparkSession, folder: str, edits: int = 2) -> DataFrame:
    """Spellings in address lines that come close to a known suburb."""
    src = _sources(spark, folder)
    return spelling.misspelt_suburbs(src.addresses, src.postal_areas, edits)


def suggested_keyword_rules(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, least_people: int = 20,
                            least_accuracy: float = 0.8) -> DataFrame:
    """Phrases that would place people now counted outside the province."""
    return suggest.suggested_keyword_rules(build_resolved(_sources(spark, folder), as_of), least_people, least_accuracy)


def shared_address_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of people linked by addresses they have shared."""
    return households.shared_address_groups(_sources(spark, folder).addresses)


def people_seen_per_period(spark: SparkSession, folder: str, ranges=None, target: str | None = None) -> DataFrame:
    """Estimated number of people geocoded per subdistrict in each range of dates (default: months and years since 2008).

    Stores one summary per day and area at ``target``, replacing earlier ones, and answers from these alone.
    """
    target = target or publish.default_target(spark, "people_seen_daily")
    written = refresh_table(seen.daily_summaries(_sources(spark, folder).geocodes, area_hierarchy(spark)), target, seen.DAILY)
    return seen.people_seen(spark.read.schema(seen.DAILY).parquet(written), ranges or seen.months_and_years())
