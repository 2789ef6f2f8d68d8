"""Catalog crawls: the columns of every CSV table follow the files under its location."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import crawl
from lakegate.operators import events as ev
from lakegate.operators.scans import stored
from lakegate.plans import incremental
from lakegate.plans.tables import LandingTables
from lakegate.session import run_folder
from lakegate.sources import landed
from lakegate.sources.files import write_snapshot

log = logging.getLogger(__name__)


class Crawl(NamedTuple):
    """What a crawl did: the catalog after it, each column with whether it changed, tables without files, files left out."""

    catalog: DataFrame
    columns: DataFrame
    without_files: DataFrame
    left_out: DataFrame


def learn_uploads(uploads: DataFrame, lines: DataFrame, state_root: str) -> DataFrame:
    """Column facts of all uploads read so far; of those given, only new ones are read."""
    incremental.handle_uploads(uploads, lines, state_root, crawl.column_facts)
    return incremental.run_rows(uploads.sparkSession, state_root, crawl.FACTS_SCHEMA)


def csv_files_of_tables(catalog: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locations of the catalog's CSV tables, and every upload of a CSV object under one, once per table."""
    locations = stored(crawl.table_locations(catalog).where("format = 'csv'"))
    objects = files.where(F.col("object_key").endswith(".csv")).select("bucket", "object_key", "file_id", "uploaded_at")
    return locations, crawl.objects_of_tables(objects, locations)


def crawl_catalog(catalog: DataFrame, files: DataFrame, lines: DataFrame, state_root: str) -> Crawl:
    """Give every CSV table of the catalog the columns found in its current files.

    The updated catalog is the snapshot at ``{state_root}/catalog``; a later crawl
    given that one changes nothing unless files have. Tables without readable
    files keep their columns.
    """
    spark = files.sparkSession
    locations, versions = csv_files_of_tables(catalog, files)
    current = stored(landed.latest_versions(files).join(versions.select("file_id", "database_name", "table_name"), "file_id"))
    facts = learn_uploads(current.select("file_id", "object_key").distinct(), lines, state_root)
    columns = stored(crawl.crawled_columns(current, facts))
    after = spark.read.parquet(write_snapshot(crawl.updated_catalog(catalog, columns), f"{state_root}/catalog"))
    tables = ["database_name", "table_name"]
    without = locations.join(columns, tables, "left_anti").select(*tables, "location")
    unreadable = current.join(facts.where("column_name IS NULL AND n_values IS NULL"), "file_id", "left_semi").select(*tables, "file_id", "bucket", "object_key")
    # The reports are kept beside the catalog, so that they can be queried after the run.
    kept = [spark.read.parquet(write_snapshot(df, f"{state_root}/{name}")) for df, name in ((without, "without_files"), (unreadable, "left_out"))]
    return Crawl(after, crawl.column_report(catalog, after), *kept)


def extend_schema_history(catalog: DataFrame, files: DataFrame, lines: DataFrame, state_root: str) -> DataFrame:
    """How every upload so far changed the columns of the CSV tables it belongs to; only new uploads are read."""
    _, versions = csv_files_of_tables(catalog, files)
    versions = stored(versions)
    facts = learn_uploads(files.join(versions, "file_id", "left_semi"), lines, state_root)
    return crawl.schema_history(versions, facts)


def catalog_crawl_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the storage behind every CSV table of the catalog; returns all tables' columns and which changed."""
    t = LandingTables(spark, tables_dir)
    return crawl_catalog(t.catalog, t.files, t.lines, run_folder(spark, "catalog_crawl_update")).columns


def table_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column changes that each upload brought to the CSV tables it belongs to."""
    t = LandingTables(spark, tables_dir)
    return extend_schema_history(t.catalog, t.files, t.lines, run_folder(spark, "table_schema_history"))


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes behind every catalog table and when they last changed."""
    t = LandingTables(spark, tables_dir)
    locations = stored(crawl.table_locations(t.catalog))
    return crawl.table_freshness(locations, ev.object_inventory(t.events), ev.inventory_events(t.events))
