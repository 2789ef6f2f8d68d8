"""Crawling the storage behind catalog tables: which objects lie under a table, and the columns they give it.

What an upload says about its columns is kept as facts that can be merged: how many
values a name has and whether all look like a bigint or a double. A table's
columns follow from the facts of its files, however those were gathered, so a
crawl reads only uploads that no earlier one has read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.expressions import inferred_type, inferred_type_checks
from lakegate.operators import uploads as up
from lakegate.operators.events import split_location
from lakegate.operators.scans import written
from lakegate.sources import landed

#: One row per upload and named column, and one without a name that counts the upload's records, NULL if it can't be read by name.
FACTS_SCHEMA = "file_id bigint, column_name string, place int, n_values bigint, all_bigint boolean, all_double boolean"


#: What a value can be read as, each kind also as the ones before it; 0 stands for NULL.
_STRING, _DOUBLE, _BIGINT = 1, 2, 3


def _kind(value: Column) -> Column:
    is_bigint, is_double = inferred_type_checks(value)
    return F.when(value.isNull(), 0).when(is_bigint, _BIGINT).when(is_double, _DOUBLE).otherwise(_STRING)


def column_facts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Facts (FACTS_SCHEMA) about the records and every named column of the given uploads; names are lower-cased and trimmed."""
    chosen = landed.lines_of(lines, written(uploads.select("file_id")))
    records = landed.parse_records(chosen).join(written(landed.header_lines(chosen)), "file_id")
    # Records are counted by the kinds of their values as they are parsed, so that none is stored or taken apart.
    seen = written(
        records.groupBy(
            "file_id", F.when(F.col("line_no") == F.col("header_line"), F.col("fields")).alias("header_fields"), F.transform("fields", _kind).alias("kinds")
        ).agg(F.count("*").alias("n"))
    )
    heads = up.named_headers(seen.where("header_fields IS NOT NULL").select("file_id", "header_fields"), uploads)
    data = seen.where("header_fields IS NULL")
    has_value = F.col("kind") > 0
    values = (
        data.select("file_id", "n", F.posexplode("kinds").alias("place", "kind"))
        .groupBy("file_id", "place")
        .agg(F.sum(F.when(has_value, F.col("n"))).alias("n"), F.min(F.when(has_value, F.col("kind"))).alias("kind"))
    )
    columns = heads.where("_usable").select("file_id", F.posexplode("_names").alias("place", "column_name")).where("column_name IS NOT NULL")
    named = columns.join(values, ["file_id", "place"], "left").select(
        "file_id",
        "column_name",
        "place",
        F.coalesce("n", F.lit(0)).alias("n_values"),
        (F.col("kind") == _BIGINT).alias("all_bigint"),
        (F.col("kind") >= _DOUBLE).alias("all_double"),
    )
    counts = data.groupBy("file_id").agg(F.sum("n").alias("n_records"))
    unknown = F.lit(None).cast("boolean")
    whole = heads.join(counts, "file_id", "left").select(
        "file_id",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("int").alias("place"),
        F.when(F.col("_usable"), F.coalesce("n_records", F.lit(0))).alias("n_values"),
        unknown.alias("all_bigint"),
        unknown.alias("all_double"),
    )
    return named.unionByName(whole)


def table_locations(catalog: DataFrame) -> DataFrame:
    """Catalog tables stored under 's3://bucket/prefix', with bucket and prefix in columns of their own."""
    bucket, prefix = split_location(F.col("location"))
    return catalog.where(F.col("location").startswith("s3://")).select(
        "database_name", "table_name", "location", "format", bucket.alias("bucket"), prefix.alias("prefix")
    )


def covering_prefixes(objects: DataFrame, locations: DataFrame) -> DataFrame:
    """``objects`` once for each of their key's beginnings that is as long as some location's prefix, in ``prefix``.

    Joined with the locations on bucket and prefix by hash, it finds the tables that an object
    belongs to without comparing every key with every location. Only the distinct
    lengths, no more than a key can have, reach the driver.
    """
    lengths = sorted(r[0] for r in locations.select(F.length("prefix")).distinct().collect())
    fitting = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length("object_key"))
    return objects.withColumn("prefix", F.explode(F.transform(fitting, lambda n: F.substring("object_key", F.lit(1), n))))


def objects_of_tables(objects: DataFrame, locations: DataFrame) -> DataFrame:
    """Every pair of a table and an object under its location, with the columns of both."""
    return covering_prefixes(objects, locations).join(locations, ["bucket", "prefix"])


def crawled_columns(tables_files: DataFrame, facts: DataFrame) -> DataFrame:
    """(database_name, table_name, column_name, place, data_type) from the facts of each table's files, taken together."""
    merged = (
        tables_files.select("database_name", "table_name", "file_id")
        .join(facts.where("column_name IS NOT NULL"), "file_id")
        .groupBy("database_name", "table_name", "column_name")
        .agg(
            F.min("place").alias("place"),
            F.sum("n_values").alias("n"),
            F.bool_and("all_bigint").alias("big"),
            F.bool_and("all_double").alias("dbl"),
        )
    )
    return merged.select("database_name", "table_name", "column_name", "place", inferred_type(F.col("big"), F.col("dbl"), F.col("n")).alias("data_type"))


def updated_catalog(catalog: DataFrame, crawled: DataFrame) -> DataFrame:
    """The catalog with the columns of crawled tables replaced; tables without a crawled column stay as they are."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "column_name", "data_type")))
    found = crawled.groupBy("database_name", "table_name").agg(in_order.alias("_found"))
    column = lambda c: F.struct(c["column_name"].alias("name"), c["data_type"].alias("type"))
    return catalog.join(found, ["database_name", "table_name"], "left").select(
        *[F.coalesce(F.transform("_found", column), "columns").alias("columns") if c == "columns" else c for c in catalog.columns]
    )


def declared_columns(catalog: DataFrame) -> DataFrame:
    """(database_name, table_name, column_name, data_type) as declared; a name counts once, by its first use in any case."""
    entries = catalog.select("database_name", "table_name", F.posexplode("columns").alias("place", "c")).where("c.name IS NOT NULL")
    first = F.min_by(F.struct("c.name", "c.type"), "place")
    return entries.groupBy("database_name", "table_name", F.lower("c.name").alias("_lower")).agg(first.alias("c")).select(
        "database_name", "table_name", F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type")
    )


def column_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every column of the catalog ``after`` a crawl, and whether the table did not declare it so ``before``."""
    old = declared_columns(before).select(
        "database_name", "table_name", F.lower("column_name").alias("_name"), F.lower("data_type").alias("_type")
    )
    new = declared_columns(after).withColumns({"_name": F.lower("column_name"), "_new": F.lower("data_type")})
    return new.join(old, ["database_name", "table_name", "_name"], "left").select(
        "database_name", "table_name", "column_name", "data_type", (~F.col("_type").eqNullSafe(F.col("_new"))).alias("changed")
    )


def schema_history(tables_files: DataFrame, facts: DataFrame) -> DataFrame:
    """How each upload changed the columns of its tables, in order of upload; no column is ever dropped.

    A column's type changes at most where it gets its first value, its first one
    that is no bigint and its first one that is no double. Those uploads are
    plain minima, so no table's uploads need to be gone through in order.
    """
    order = F.struct("uploaded_at", "file_id")
    first = lambda condition: F.min(F.when(condition, order))
    has_values = F.col("n_values") > 0
    columns = (
        tables_files.select("database_name", "table_name", "file_id", "uploaded_at")
        .join(facts.where("column_name IS NOT NULL"), "file_id")
        .groupBy("database_name", "table_name", "column_name")
        .agg(
            F.min(order).alias("seen"),
            first(has_values).alias("valued"),
            first(has_values & ~F.col("all_bigint")).alias("no_bigint"),
            first(has_values & ~F.col("all_double")).alias("no_double"),
        )
    )
    upto = lambda name, at: F.coalesce(F.col(name) <= at, F.lit(False))

    def type_at(at: Column) -> Column:
        return inferred_type(~upto("no_bigint", at), ~upto("no_double", at), upto("valued", at).cast("int"))

    turns = F.array_sort(F.array_distinct(F.filter(F.array("seen", "valued", "no_bigint", "no_double"), lambda x: x.isNotNull())))
    typed = columns.withColumn("turns", F.transform(turns, lambda at: F.struct(at.alias("at"), type_at(at).alias("type"))))
    steps = F.transform(
        "turns", lambda turn, i: F.struct(turn["at"].alias("at"), F.when(i > 0, F.get("turns", i - 1)["type"]).alias("old"), turn["type"].alias("new"))
    )
    changes = typed.select("database_name", "table_name", "column_name", F.inline(steps)).where("NOT old <=> new")
    return changes.select(
        "database_name",
        "table_name",
        "at.file_id",
        "column_name",
        "at.uploaded_at",
        F.when(F.col("old").isNull(), "added").otherwise("retyped").alias("change"),
        F.col("old").alias("old_type"),
        F.col("new").alias("new_type"),
    )


def table_freshness(locations: DataFrame, inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Current objects and bytes under each table's location, and when anything there last changed."""
    within = ["bucket", "prefix"]
    held = covering_prefixes(inventory, locations).groupBy(*within).agg(
        F.count("*").alias("object_count"), F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes")
    )
    changed = covering_prefixes(changes, locations).groupBy(*within).agg(F.max("event_time").alias("last_changed_at"))
    return locations.join(held, within, "left").join(changed, within, "left").select(
        "database_name",
        "table_name",
        F.coalesce("object_count", F.lit(0)).cast("long").alias("object_count"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        "last_changed_at",
    )


def missing_source_report(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Catalog tables whose location holds no current object (the tables stay; this only reports)."""
    tables = table_locations(catalog.where(F.coalesce("table_type", F.lit("")) != "VIRTUAL_VIEW"))
    found = covering_prefixes(inventory.select("bucket", "object_key"), tables).select("bucket", "prefix").distinct()
    return tables.join(found, ["bucket", "prefix"], "left_anti").select("database_name", "table_name", "location")
