"""Alerts for addresses that the geocoder has not dealt with in time, kept current while rows arrive.

Four tables live under one folder:

- ``geocoded``: the usable geocodes and the addresses that geocodes were made from, by geocode_id,
- ``progress``: each watched address and when it was first geocoded,
- ``alerts``: the addresses that are overdue now,
- ``clock``: the latest load time seen, which stands for the present.

The tables hold all that later batches need, so the stream itself keeps no state
in memory, however many rows have arrived. A batch looks at the addresses it
touches and at those that fall due as the clock moves on. The clock is written last, so a batch that is repeated after a
stop does all of its work again and ends with the same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortmap.sources.schemas import ADDRESSES, GEOCODE_SOURCES
from cohortmap.sources.sinks import read_published, refresh_table
from cohortmap.streaming.merge import FRESH, current_or_empty, fold, upsert
from cohortmap.streaming.streams import read_arrivals, run_changes

PROGRESS = T.StructType([ADDRESSES["address_id"], ADDRESSES["person_id"], ADDRESSES["added_at"],
                         T.StructField("due_at", T.TimestampNTZType()), T.StructField("dealt_at", T.TimestampNTZType()),
                         T.StructField(FRESH, T.BooleanType())])
GEOCODED = T.StructType([GEOCODE_SOURCES["geocode_id"], GEOCODE_SOURCES["address_id"], PROGRESS["dealt_at"], PROGRESS[FRESH]])
ALERTS = T.StructType(PROGRESS.fields[:4])
CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType())])
# A geocode without a load time counts as made before every other.
EARLIEST = _dt.datetime(1, 1, 1)


def arrived_records(addresses: DataFrame, geocodes: DataFrame, geocode_sources: DataFrame) -> DataFrame:
    """Rows of the three tables in one shape: a watched address, a usable geocode, a link between two, or just a load time."""
    usable = F.col("district").isNotNull() | F.col("postal_code").isNotNull()
    watched = (F.col("is_active") == 1) & F.col("postal_code").isNotNull() & F.col("added_at").isNotNull()
    return (addresses.select("address_id", "added_at", F.when(watched, F.col("person_id")).alias("person_id"))
            .unionByName(geocodes.select("geocode_id", "added_at", F.when(usable, F.coalesce("added_at", F.lit(EARLIEST).cast("timestamp_ntz"))).alias("dealt_at")),
                         allowMissingColumns=True)
            .unionByName(geocode_sources.select("geocode_id", "address_id"), allowMissingColumns=True))


def apply_changes(spark: SparkSession, root: str, arrived: DataFrame, days: int) -> None:
    """Bring the tables up to date with ``arrived`` records, which are read several times."""
    geocoded, progress, alerts, clock = (f"{root}/{name}" for name in ("geocoded", "progress", "alerts", "clock"))
    made = arrived.where("geocode_id IS NOT NULL AND (address_id IS NOT NULL OR dealt_at IS NOT NULL)").select(*GEOCODED.fieldNames()[:3])
    known = fold(spark, geocoded, GEOCODED, made, "geocode_id", [F.min("dealt_at").alias("dealt_at")], ["address_id"])
    # A link or its geocode may come first; the pair counts when the second one arrives.
    links = known.where("address_id IS NOT NULL").select("geocode_id", "address_id", F.col(FRESH).alias("fresh_link"))
    dealt = (known.where("address_id IS NULL").select("geocode_id", "dealt_at", FRESH).join(links, "geocode_id")
             .where(F.col(FRESH) | F.col("fresh_link")).select("address_id", "dealt_at"))
    watched = arrived.where("person_id IS NOT NULL").select("address_id", "person_id", "added_at", (F.col("added_at") + F.make_dt_interval(F.lit(days))).alias("due_at"))
    now_known = fold(spark, progress, PROGRESS, watched.unionByName(dealt, allowMissingColumns=True), "address_id",
                     [F.max(c).alias(c) for c in ("person_id", "added_at", "due_at")] + [F.min("dealt_at").alias("dealt_at")])

    before = current_or_empty(spark, clock, CLOCK).first()
    before = before["latest"] if before else None
    latest = max(filter(None, [before, arrived.agg(F.max("added_at")).first()[0]]), default=None)
    time = lambda t: F.lit(t).cast("timestamp_ntz")
    falls_due = F.col("due_at") <= time(latest)
    if before is not None:
        falls_due &= F.col("due_at") > time(before)
    looked_at = now_known.where(F.col(FRESH) | falls_due)
    overdue = (F.col("due_at") <= time(latest)) & (F.col("dealt_at").isNull() | (F.col("dealt_at") > F.col("due_at")))
    upsert(spark, alerts, ALERTS, looked_at.select("address_id"), looked_at.where(overdue).select(*ALERTS.fieldNames()), "address_id")
    refresh_table(spark.createDataFrame([(latest,)], CLOCK), clock)


def overdue_geocode_alerts(spark: SparkSession, folders: dict[str, str], target: str, checkpoint: str, days: int = 30,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the alerts at ``target``/alerts current while addresses, geocodes and geocode_sources arrive in ``folders``.

    An active address with a postal code is due ``days`` after it was loaded. It
    is dealt with by a usable geocode that was made from it until then. Late
    rows raise or withdraw alerts.
    """
    records = arrived_records(**read_arrivals(spark, folders, files_per_batch))
    return run_changes(spark, records, checkpoint, lambda batch, _: apply_changes(spark, target, batch, days))


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that are open now."""
    return read_published(spark, f"{target}/alerts", ALERTS)
