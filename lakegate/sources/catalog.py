"""Catalog registration: databases, external tables over files and saved queries.

Names are normalised to ``[a-z0-9_]`` so that every statement is plain Spark
SQL. Tables are external: dropping or redefining one never touches its files.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def normalize_name(name: str) -> str:
    """Lower-case, then every character outside a-z, 0-9 and '_' as '_' (one for one)."""
    return re.sub(r"[^a-z0-9_]", "_", name.replace("İ", "i").lower())


def folder_table_name(folder: str) -> str:
    """The default table name for a folder: its last path segment, normalised."""
    return normalize_name(folder.rstrip("/").rsplit("/", 1)[-1])


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> str:
    db = normalize_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)}")
    return db


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_parquet_table(
    spark: SparkSession, database: str, name: str, location: str, schema: T.StructType
) -> str:
    """(Re)define an external Parquet table with a fixed schema over ``location``.

    Files in folders below the location are read too, and columns match file
    columns case-insensitively. Returns the qualified name.
    """
    db = ensure_database(spark, database)
    qualified = f"{_ident(db)}.{_ident(normalize_name(name))}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(
        f"CREATE TABLE {qualified} ({_columns_ddl(schema)}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_sql_string(location)}"
    )
    return qualified


def move_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Let a registered table read another folder from now on; does nothing if it isn't registered."""
    qualified = f"{_ident(normalize_name(database))}.{_ident(normalize_name(name))}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_sql_string(location)}")
        spark.catalog.refreshTable(qualified)


def save_query(spark: SparkSession, database: str, name: str, sql: str) -> str:
    """Keep a query under a name, as a view that follows its tables' schema changes."""
    db = ensure_database(spark, database)
    qualified = f"{_ident(db)}.{_ident(normalize_name(name))}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} WITH SCHEMA EVOLUTION AS {sql}")
    return qualified


def table_schema(spark: SparkSession, database: str, name: str) -> T.StructType:
    """The columns of a registered table; none if it isn't registered."""
    qualified = f"{_ident(normalize_name(database))}.{_ident(normalize_name(name))}"
    return spark.table(qualified).schema if spark.catalog.tableExists(qualified) else T.StructType([])


def column_changes(old: T.StructType, new: T.StructType) -> dict[str, str]:
    """Each column that differs between two schemas, as 'added', 'dropped' or 'retyped'."""
    before, after = ({f.name.lower(): f.dataType for f in schema} for schema in (old, new))
    return {
        name: "added" if name not in before else "dropped" if name not in after else "retyped"
        for name in sorted(before.keys() | after.keys())
        if before.get(name) != after.get(name)
    }
