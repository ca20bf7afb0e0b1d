"""Declared tables in the session catalog.

``create_tables`` declares typed Parquet tables in a database at a location;
``add_column`` alters one in place, keeping its rows, and records a new
foreign key both in the table's properties and in the returned spec.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from quadrant.sources.tables import ForeignKey, TableSpec, with_column


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, specs: dict[str, TableSpec],
                  location: str) -> list[str]:
    """Create ``database`` (if absent) and one empty Parquet table per spec
    under ``location``; returns the qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for name, spec in specs.items():
        qual = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qual} ({_ddl(spec.schema)}) USING parquet "
                  f"LOCATION '{location}/{name}'")
        names.append(qual)
    return names


def add_column(spark: SparkSession, table: str, spec: TableSpec, name: str,
               dtype: T.DataType, references: ForeignKey | None = None) -> TableSpec:
    """``ALTER TABLE ... ADD COLUMNS`` a nullable column (existing rows read
    NULL) and record its foreign key; returns the updated spec."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {dtype.simpleString()})")
    if references is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ("
                  f"'foreign_key.{name}' = '{references.parent}.{references.parent_column}')")
    return with_column(spec, name, dtype, references)
