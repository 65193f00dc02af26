"""Declared column types of the five source tables and of the published report."""

from __future__ import annotations

from pyspark.sql import types as T

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("date_of_death", T.DateType()),
])

DEATHS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("date_of_death", T.DateType()),
])

ADDRESSES = T.StructType([
    T.StructField("address_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("line1", T.StringType()),
    T.StructField("line2", T.StringType()),
    T.StructField("line3", T.StringType()),
    T.StructField("line4", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

GEOCODES = T.StructType([
    T.StructField("geocode_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("suburb_id", T.LongType()),
    T.StructField("suburb", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("subdistrict", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

POSTAL_AREAS = T.StructType([
    T.StructField("postal_code", T.StringType()),
    T.StructField("suburb", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("subdistrict", T.StringType()),
])

# The address each geocode was made from; read only by the jobs that need it.
GEOCODE_SOURCES = T.StructType([
    T.StructField("geocode_id", T.LongType()),
    T.StructField("address_id", T.LongType()),
])

HIERARCHY = T.StructType([
    T.StructField("row_id", T.IntegerType(), False),
    T.StructField("district", T.StringType(), False),
    T.StructField("subdistrict", T.StringType(), False),
])

REPORT = T.StructType([
    T.StructField("row_id", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("subdistrict", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age_years", T.StringType()),
    T.StructField("count", T.LongType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "persons": PERSONS,
    "deaths": DEATHS,
    "addresses": ADDRESSES,
    "geocodes": GEOCODES,
    "postal_areas": POSTAL_AREAS,
}

# Column that identifies the owner of a row; rows without it cannot be placed.
SOURCE_KEYS: dict[str, str] = {
    "persons": "person_id",
    "deaths": "person_id",
    "addresses": "person_id",
    "geocodes": "person_id",
    "postal_areas": "postal_code",
}
