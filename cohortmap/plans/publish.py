"""Publishing jobs: tables written for readers, replaced whole on each run."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import DEFAULT_AS_OF, DEFAULT_CONFIG, PipelineConfig
from cohortmap.plans import cohort, history, locations, report
from cohortmap.sources.schemas import REPORT, SOURCE_KEYS, SOURCE_SCHEMAS
from cohortmap.sources.sinks import TableCheckFailed, read_published, refresh_table
from cohortmap.sources.tables import Sources, area_hierarchy, inline_lookup, scan_table, table_path
from cohortmap.sources.workdir import shared_dir

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("sex", T.StringType()),
    T.StructField("age_years", T.IntegerType()), T.StructField("district", T.StringType()),
    T.StructField("subdistrict", T.StringType()), T.StructField("bucket", T.StringType()),
])

CHECKS = T.StructType([T.StructField("check", T.StringType()), T.StructField("passed", T.BooleanType())])


def default_target(spark: SparkSession, name: str) -> str:
    """Where table ``name`` is published when the caller names no place."""
    return os.path.join(shared_dir(spark), "tables", name)


def failed_checks(checks: DataFrame) -> list[str]:
    """Names of the failed checks in a (check, passed) frame; it has five rows."""
    return [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]


def publish_report(report_df: DataFrame, cohort_size: DataFrame, target: str,
                   cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the report as a new version, check it, and make it current only if every check holds.

    The checks read the written copy, so the pipeline runs once; the cohort
    size (a one-row frame with column ``people``) is counted independently of
    the location stages, in the same job as the checks. Returns the published
    report read back (the version this call wrote).
    """
    spark = report_df.sparkSession

    def validate(written: DataFrame) -> list[str]:
        return failed_checks(report.report_invariant_checks(written, cohort_size, cfg.labels))

    folder = refresh_table(report_df, target, REPORT, validate=validate)
    return spark.read.schema(REPORT).parquet(folder)


def guard_report(report_df: DataFrame, cohort_size: DataFrame, target: str,
                 cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the report as a candidate version and check that copy; returns the five checks.

    The candidate replaces the report at ``target`` only if every check holds.
    """
    found: list[tuple] = []

    def validate(written: DataFrame) -> list[str]:
        checks = report.report_invariant_checks(written, cohort_size, cfg.labels)
        found.extend((r["check"], r["passed"]) for r in checks.collect())
        return [name for name, passed in found if not passed]

    try:
        refresh_table(report_df, target, REPORT, validate=validate)
    except TableCheckFailed:
        pass  # the checks returned say so
    return inline_lookup(report_df.sparkSession, found, CHECKS)


def publish_child_population_report(src: Sources, target: str, as_of=DEFAULT_AS_OF,
                                    cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute, check and publish the population report at ``target``; returns it read back."""
    spark = src.persons.sparkSession
    cohort_df = cohort.child_cohort(src.persons, src.deaths, as_of, cfg.ages)
    records = history.cohort_latest_records(cohort_df, src.addresses, src.geocodes)
    best = locations.best_location_per_person(records, src.postal_areas, area_hierarchy(spark), cfg)
    locs = locations.person_locations(best, cfg)
    size = cohort_df.agg(F.count(F.lit(1)).alias("people"))
    return publish_report(report.child_population_report(locs, cfg), size, target, cfg)


def stage_person_locations(locs: DataFrame, target: str) -> DataFrame:
    """Keep the resolved people as a stage table, replacing its previous copy; returns it read back.

    Later jobs restart from this table instead of recomputing the pipeline.
    """
    folder = refresh_table(locs, target, LOCATIONS_SCHEMA)
    return locs.sparkSession.read.schema(LOCATIONS_SCHEMA).parquet(folder)


LOAD_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_quarantined", T.LongType()),
])


def quarantine_flag(name: str, df: DataFrame) -> DataFrame:
    """``df`` with a boolean ``_quarantined``: no usable key, or (persons) a key on several rows.

    Repeated person keys are found with an aggregate (combined per task before
    the shuffle) joined back on the key.
    """
    key = SOURCE_KEYS[name]
    flag = F.col(key).isNull()
    if name == "persons":
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
        df = df.join(repeated, key, "left")
        flag = flag | F.coalesce(F.col("_repeated"), F.lit(False))
        return df.select(*SOURCE_SCHEMAS[name].fieldNames(), flag.alias("_quarantined"))
    return df.select("*", flag.alias("_quarantined"))


def validated_source_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read each source with its declared types, publish its loaded and quarantined rows, count them.

    Each table is read once and written once, as a new version of
    ``target``/<table> partitioned by ``status`` ('loaded' or 'quarantined');
    every row keeps its declared columns and carries its table name. Readers
    of the loaded rows filter on ``status``, which prunes to that partition.
    The counts are taken from the written version.
    """
    counts = []
    for name, schema in SOURCE_SCHEMAS.items():
        flagged = quarantine_flag(name, scan_table(spark, table_path(folder, name), schema))
        rows = flagged.select(*schema.fieldNames(), F.lit(name).alias("table_name"),
                              F.when(F.col("_quarantined"), F.lit("quarantined"))
                              .otherwise(F.lit("loaded")).alias("status"))
        written = refresh_table(rows, os.path.join(target, name), partition_by=["status"])
        by_status = {r["status"]: r["n"] for r in
                     spark.read.parquet(written).groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        loaded, quarantined = by_status.get("loaded", 0), by_status.get("quarantined", 0)
        counts.append((name, loaded + quarantined, loaded, quarantined))
    return inline_lookup(spark, counts, LOAD_COUNTS)


def loaded_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The loaded rows of table ``name`` from the current validated load at ``target``."""
    return (read_published(spark, os.path.join(target, name)).where(F.col("status") == "loaded")
            .select(*SOURCE_SCHEMAS[name].fieldNames()))


def quarantined_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The quarantined rows of table ``name``, with their table name."""
    return read_published(spark, os.path.join(target, name)).where(F.col("status") == "quarantined") \
        .drop("status")


def default_backfill_dates() -> list[_dt.date]:
    """31 December of each year 2015 to 2024."""
    return [_dt.date(y, 12, 31) for y in range(2015, 2025)]


BACKFILL_SCHEMA = T.StructType([T.StructField("as_of", T.DateType()), *REPORT.fields])


def located_over_dates(src: Sources, dates: list[_dt.date], cfg: PipelineConfig = DEFAULT_CONFIG, ends_only: bool = False) -> DataFrame:
    """People in the cohort on any of ``dates``, with these dates (or the first and last) and their one location."""
    people = cohort.cohort_over_dates(src.persons, src.deaths, dates, cfg.ages, ends_only)
    records = history.cohort_latest_records(people, src.addresses, src.geocodes)
    best = locations.best_location_per_person(records, src.postal_areas, area_hierarchy(src.persons.sparkSession), cfg)
    return locations.resolve_buckets(best, cfg)


def report_backfill(src: Sources, dates=None, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The population report for each date in ``dates``, with an ``as_of`` column.

    Only the cohort depends on the date, so locations are resolved once per
    person and each person's cohort dates are expanded only at the end,
    just before the per-date counts.
    """
    dates = cohort.distinct_dates(dates or default_backfill_dates())
    per_date = located_over_dates(src, dates, cfg).select("district", "subdistrict", "sex", F.explode("cohort_dates").alias("c")) \
        .select(F.col("c.as_of").alias("as_of"), "district", "subdistrict", "sex",
                F.col("c.age_years").alias("age_years"))
    return report.report_from_locations(per_date, cfg.labels, by=["as_of"], groups=[(d,) for d in dates])


def publish_backfill(reports: DataFrame, target: str, dates=None) -> DataFrame:
    """Write the per-date reports, replacing only the dates being written.

    Returns the written dates read back (``dates``, default the backfill
    defaults); other dates already in the table are left as they are.
    """
    spark = reports.sparkSession
    days = cohort.distinct_dates(dates or default_backfill_dates())
    (reports.to(BACKFILL_SCHEMA).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(target))
    return (spark.read.schema(BACKFILL_SCHEMA).parquet(target).where(F.col("as_of").isin(days))
            .select(*BACKFILL_SCHEMA.fieldNames()))
