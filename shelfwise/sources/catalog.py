"""Typed, column-pruned scans of the catalog's source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources.schemas import ARCHIVE_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Fail unless every declared column exists with the declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str,
               verify: bool = False) -> DataFrame:
    """Scan one source table with its declared schema.

    With ``verify`` the file footers are compared with the declared schema
    first (a metadata read, no data scan), so a missing or retyped column
    fails instead of reading as NULL.
    """
    declared = {**SOURCE_SCHEMAS, **ARCHIVE_SCHEMAS}[name]
    path = table_path(root, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Catalog:
    """The source DataFrames of one catalog snapshot. Scans are lazy, so
    only the columns and rows a job uses are read."""

    hold_requests: DataFrame
    record_metadata: DataFrame
    volume_links: DataFrame
    bib_records: DataFrame
    patron_records: DataFrame
    item_records: DataFrame
    checkouts: DataFrame
    order_lines: DataFrame
    varfields: DataFrame
    material_types: DataFrame
    library_locations: DataFrame
    library_branches: DataFrame


def load_catalog(spark: SparkSession, root: str, verify: bool = False) -> Catalog:
    """Typed scans of every source table below ``root``."""
    return Catalog(**{name: read_table(spark, root, name, verify)
                      for name in SOURCE_SCHEMAS})
