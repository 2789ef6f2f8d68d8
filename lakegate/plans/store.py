"""Jobs over store events, uploads and the catalog: arrivals, inventory and reconciliation.

Each function takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators import crawl
from lakegate.operators import events as ev
from lakegate.sources import landed
from lakegate.plans.tables import LandingTables


def arrival_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store events announcing an upload: key under the folder or named like the data file."""
    return ev.arrival_columns(ev.match_arrivals(LandingTables(spark, tables_dir).events, key_match="any"))


def arrival_filter_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload announcements whose key is under the folder and named like the data file."""
    return ev.arrival_columns(ev.match_arrivals(LandingTables(spark, tables_dir).events, key_match="all"))


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event_id: its first receipt and number of deliveries."""
    return ev.distinct_events(LandingTables(spark, tables_dir).events)


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events first received more than an hour after they happened."""
    return ev.late_events(LandingTables(spark, tables_dir).events, 3600)


def object_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's current objects, rebuilt from its create and delete events."""
    return ev.object_inventory(LandingTables(spark, tables_dir).events)


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The create and delete events behind every object, in order, to see why it is listed or not."""
    return ev.inventory_history(LandingTables(spark, tables_dir).events)


def upload_event_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads never announced, and announced objects with no upload record."""
    t = LandingTables(spark, tables_dir)
    return ev.upload_event_reconcile(t.files, t.events)


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version and upload count of every object in the landing zone."""
    return landed.latest_versions(LandingTables(spark, tables_dir).files)


def normalized_table_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark-safe catalog names, flagging names that collide once normalised."""
    return ev.normalized_table_names(LandingTables(spark, tables_dir).catalog)


def missing_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tables whose location holds no current object."""
    t = LandingTables(spark, tables_dir)
    return crawl.missing_source_report(t.catalog, ev.object_inventory(t.events))
