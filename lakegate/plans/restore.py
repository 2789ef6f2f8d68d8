"""The raw folder as it stood at a past moment, restored as real files and cleaned again."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.expressions import DEFAULT_FILL_VALUE
from lakegate.operators import events as ev
from lakegate.operators import uploads
from lakegate.operators.clean import fill_missing
from lakegate.operators.scans import written
from lakegate.plans.tables import LandingTables
from lakegate.session import run_folder
from lakegate.sources import landed, text_files
from lakegate.sources.files import write_snapshot

log = logging.getLogger(__name__)

#: The moment that the query restores.
RESTORED_MOMENT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def objects_at(files: DataFrame, events: DataFrame, moment: dt.datetime, bucket: str, prefix: str) -> DataFrame:
    """Objects that existed at ``moment`` by the store's events, with the upload (file_id) that holds their content.

    Events count by when they happened, not by when they came. file_id is NULL
    where no upload has the object's key and checksum.
    """
    there = ev.object_inventory(events.where(F.col("event_time") <= F.lit(moment)))
    there = there.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix))
    content = files.where(F.col("uploaded_at") <= F.lit(moment)).groupBy("bucket", "object_key", "etag")
    content = content.agg(F.max(F.struct("uploaded_at", "file_id")).alias("newest"))
    return there.join(content, ["bucket", "object_key", "etag"], "left").select("object_key", "etag", F.col("newest.file_id").alias("file_id"))


def restore_folder(
    files: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    moment: dt.datetime,
    path: str,
    bucket: str = "geo-lake-raw",
    prefix: str = "city-data/",
    fill_value: str = DEFAULT_FILL_VALUE,
) -> DataFrame:
    """Write the folder's objects as files below ``path``/files and clean the CSV files among them.

    Returns the clean rows, read from the restored files and kept in ``path``/clean.
    Objects that cannot be restored are listed in ``path``/lost, files skipped for
    their header in ``path``/skipped.
    """
    spark, folder = files.sparkSession, f"{path}/files"
    objects = written(objects_at(files, events, moment, bucket, prefix))
    restored = objects.where("file_id IS NOT NULL")
    # The store keeps the lines of every version of every object; those of one moment are taken out once.
    content = written(landed.lines_of(lines.select("file_id", "line_no", "text"), restored))
    text_files.write_objects(restored, content, folder)
    text_files.write_empty_objects(restored.join(content, "file_id", "left_anti"), folder)

    # In the restored files a key is the only id.
    tables = restored.where(F.col("object_key").endswith(".csv"))
    rows, skipped = uploads.dialect_rows(tables.select(F.col("object_key").alias("file_id"), "object_key"), text_files.read_lines(spark, folder))
    clean = fill_missing(rows, ["state"], fill_value).drop("file_id").join(tables.select("object_key", "file_id"), "object_key")
    lost = spark.read.parquet(write_snapshot(objects.where("file_id IS NULL").select("object_key", "etag"), f"{path}/lost"))
    log.info("%d objects cannot be restored", lost.count())
    write_snapshot(skipped.select("object_key"), f"{path}/skipped")
    return spark.read.parquet(write_snapshot(clean.select("file_id", "object_key", *uploads.CITY_COLUMNS), f"{path}/clean"))


def folder_restore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the raw folder as it stood at RESTORED_MOMENT; returns its clean rows."""
    t = LandingTables(spark, tables_dir)
    return restore_folder(t.files, t.lines, t.events, RESTORED_MOMENT, run_folder(spark, "folder_restore_job"))
