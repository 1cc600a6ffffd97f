"""Reading the raw tables with their declared schemas.

A table is a Parquet file or folder named ``<table>.parquet`` inside a data
folder.  Reads always apply the declared schema, so column pruning and filter
pushdown reach the scan, and a file whose columns differ from the declaration
fails the job before any row is processed or published.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """The stored columns of a table differ from its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Where a file lacks a column, Spark fills in the column's default.  These defaults, as
# SQL literals, lie outside the values that real data holds.
_MARKERS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7976931348623157E308D",
    "string": "'\U0010fffd missing'",
    "date": "DATE'0001-01-02'",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-01-02 03:04:05'",
    "boolean": "true",
}


def files_lacking_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Files at ``path`` that hold rows but lack a column of ``schema``.

    The columns are read with a marker as their default, and only rows with a marker
    are asked for.  Parquet's statistics let tasks skip the rows of complete files, so
    little more than the footers is read.  Booleans have no value to spare: a file is
    suspected where all are true.  Every suspect's own columns decide.
    """
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    marked = T.StructType([T.StructField(c, schema[c].dataType, True, {"EXISTS_DEFAULT": _MARKERS[k]}) for c, k in kinds.items()])
    rows = spark.read.schema(marked).parquet(path)
    file = F.col("_metadata.file_path").alias("file")
    found = [F.col(c) == F.expr(_MARKERS[k]) for c, k in kinds.items() if k != "boolean"]
    suspects = [r.file for r in rows.where(reduce(or_, found)).select(file).distinct().collect()]
    for c in (c for c, k in kinds.items() if k == "boolean"):
        always = rows.groupBy(file).agg(F.every(F.coalesce(c, F.lit(False))).alias("always")).where("always")
        suspects += [r.file for r in always.collect()]
    return [f for f in sorted(set(suspects)) if set(kinds) - set(spark.read.parquet(f).columns)]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str = "") -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; raise :class:`SchemaMismatch` when any file differs.

    Spark's tasks read the footers of all files and merge their columns, which shows
    foreign columns and types.  Missing columns don't show there and are searched for.
    """
    stored = spark.read.parquet(path)
    several = len(stored.inputFiles()) > 1
    if several:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path)
        except Py4JJavaError as error:
            raise SchemaMismatch(f"table {name or path}: its files differ in type: {error.java_exception.getMessage()}") from error
    if _shape(stored.schema) != _shape(schema):
        raise SchemaMismatch(
            f"table {name or path}: stored columns {_shape(stored.schema)} differ from declared {_shape(schema)}"
        )
    lacking = files_lacking_columns(spark, path, schema) if several else []
    if lacking:
        raise SchemaMismatch(f"table {name or path}: columns are missing in {len(lacking)} files, for example {lacking[0]}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` read with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), RAW_TABLES[name], name)


class Tables:
    """The raw tables of one data folder, each read once on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("restaurant_sales")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("loyalty_members")

    @cached_property
    def menu(self) -> DataFrame:
        return self._read("menu")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._read("customer_orders")

    @cached_property
    def runner_orders(self) -> DataFrame:
        return self._read("runner_orders")

    @cached_property
    def dispatch_context(self) -> DataFrame:
        return self._read("dispatch_context")

    @cached_property
    def runners(self) -> DataFrame:
        return self._read("runners")

    @cached_property
    def pizza_names(self) -> DataFrame:
        return self._read("pizza_names")

    @cached_property
    def pizza_recipes(self) -> DataFrame:
        return self._read("pizza_recipes")

    @cached_property
    def toppings(self) -> DataFrame:
        return self._read("pizza_toppings")
