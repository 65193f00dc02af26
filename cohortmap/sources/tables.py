"""Reading the source tables.

Each source is read with its declared schema, so the Parquet reader pushes
filters and column pruning down to the scan and no type is inferred.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortmap.config import hierarchy_rows
from cohortmap.sources.schemas import HIERARCHY, SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def scan_table(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with declared column types, keeping only the declared columns.

    The reader returns exactly the schema's columns, in its order and types;
    columns of the file that the schema does not declare are never read.
    """
    return spark.read.schema(schema).parquet(source)


class Sources:
    """The five source tables of the population report.

    Tables are read on first use, so a job that needs two of them lists and
    scans only those two.
    """

    NAMES = tuple(SOURCE_SCHEMAS)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown source tables: {sorted(unknown)}")
        self._loader = loader
        self._tables: dict[str, DataFrame] = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"source table {name!r} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    persons = property(lambda self: self.table("persons"))
    deaths = property(lambda self: self.table("deaths"))
    addresses = property(lambda self: self.table("addresses"))
    geocodes = property(lambda self: self.table("geocodes"))
    postal_areas = property(lambda self: self.table("postal_areas"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.NAMES}

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced; the others are still read on first use."""
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self._loader, **merged)


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """The five sources in ``folder``/``<name>.parquet``, each read on first use."""
    return Sources(lambda name: load_table(spark, folder, name))


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table by name."""
    return scan_table(spark, table_path(folder, name), SOURCE_SCHEMAS[name])


def _sql_value(value, dtype: T.DataType) -> str:
    """A Python value as a typed Spark SQL literal."""
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.DateType):
        return f"DATE '{value.isoformat()}'"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)):
        return f"CAST({value!r} AS {dtype.simpleString()})"
    raise TypeError(f"no literal form for {dtype.simpleString()}")


def inline_lookup(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A small table built from literal rows.

    It is written as one SQL ``VALUES`` list, so Spark plans it as a local
    relation (no job, broadcast for free) and building it costs one call.
    """
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema)
    names = [f"`{f.name}`" for f in schema.fields]
    values = ", ".join("(" + ", ".join(_sql_value(v, f.dataType) for v, f in zip(row, schema.fields)) + ")"
                       for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(names)})")


def area_hierarchy(spark: SparkSession) -> DataFrame:
    """The 32-row district/subdistrict hierarchy."""
    return inline_lookup(spark, hierarchy_rows(), HIERARCHY)
