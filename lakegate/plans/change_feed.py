"""A feed of what each workflow run changed in the curated snapshot.

Consumers apply the feed's changes in order instead of reading the snapshot
again. Every publishing run extends it; a job that stops partway goes on where it
stopped, so no change is lost or repeated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.expressions import DEFAULT_FILL_VALUE, fill_missing_value
from lakegate.operators import events as ev
from lakegate.operators import uploads
from lakegate.operators.changes import changed_copies
from lakegate.operators.scans import previous_in_order, stored
from lakegate.plans import incremental
from lakegate.plans.tables import LandingTables
from lakegate.session import run_folder
from lakegate.sources import landed
from lakegate.streaming.sinks import batch_path, committed_batches, read_batches, write_batch_once

log = logging.getLogger(__name__)

RECORD = ("id", "country", "state", "city")
RUNS_SCHEMA = "event_id string, received_at timestamp, file_id bigint, passed boolean, previous_file_id bigint"
VERSION_SCHEMA = "file_id bigint, id string, country string, state string, city string, copies bigint"
FEED_SCHEMA = (
    "event_id string, received_at timestamp, file_id bigint, id string, country string, state string, city string, "
    "copies_before bigint, copies_after bigint"
)


def version_records(versions: DataFrame, lines: DataFrame, fill_value: str = DEFAULT_FILL_VALUE) -> DataFrame:
    """The distinct clean records of each version with their copies; NULL where its header lacks a column."""
    records = stored(landed.parse_records(landed.lines_of(lines, versions)))
    data = landed.with_headers(records, stored(landed.headers(records))).withColumn("names", uploads.header_names())
    values = {c: uploads.field_named("names", c) for c in RECORD}
    values["state"] = F.when(F.array_contains("names", "state"), fill_missing_value(values["state"], fill_value))
    return data.select("file_id", *[v.alias(c) for c, v in values.items()]).groupBy("file_id", *RECORD).agg(F.count(F.lit(1)).alias("copies"))


def extend_change_feed(
    files: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    state_root: str,
    bucket: str = "geo-lake-raw",
    key: str = "city-data/CityData.csv",
) -> DataFrame:
    """Add the changes of all runs not handled before to the feed; returns the whole feed.

    Runs are taken in order of receipt, so ``events`` must hold every event received
    before its newest one. A run that fails, or publishes what is already there, changes nothing.
    """
    spark = files.sparkSession
    runs_root, feed_root, versions_root = (f"{state_root}/{name}" for name in ("runs", "feed", "versions"))
    number = len(committed_batches(spark, feed_root))
    if not committed_batches(spark, runs_root)[number:]:
        earlier = read_batches(spark, runs_root, RUNS_SCHEMA)
        arrivals = incremental.first_arrivals(ev.match_arrivals(events, bucket=bucket)).join(earlier, "event_id", "left_anti")
        runs = stored(incremental.runs_for_arrivals(arrivals, files, lines, bucket, key))
        if runs.isEmpty():
            return read_batches(spark, feed_root, FEED_SCHEMA)
        published = earlier.where("passed").agg(F.max_by("file_id", F.struct("received_at", "event_id"))).first()[0]
        before = previous_in_order(runs.where("passed"), ["received_at", "event_id"], "file_id", "previous_file_id")
        before = before.select("event_id", F.coalesce("previous_file_id", F.lit(published)).cast("long").alias("previous_file_id"))
        write_batch_once(runs.join(before, "event_id", "left").select("event_id", "received_at", "file_id", "passed", "previous_file_id"), runs_root, number)

    runs = spark.read.schema(RUNS_SCHEMA).parquet(batch_path(runs_root, number)).where("passed AND NOT file_id <=> previous_file_id")
    versions = landed.select_uploads(files, bucket=bucket, key=key).join(runs, "file_id", "left_semi")
    incremental.handle_uploads(versions, lines, versions_root, version_records)
    records = incremental.run_rows(spark, versions_root, VERSION_SCHEMA)

    # Runs often switch between the same two versions; each such switch is compared once.
    switch = ("old_version", "new_version")
    switches = runs.select(F.col("previous_file_id").alias("old_version"), F.col("file_id").alias("new_version")).distinct()
    side = lambda version: records.join(switches, F.col("file_id") == F.col(version)).drop("file_id")
    changes = changed_copies(side("old_version"), side("new_version"), [*switch, *RECORD])
    same_switch = F.col("previous_file_id").eqNullSafe(F.col("old_version")) & (F.col("file_id") == F.col("new_version"))
    feed = runs.join(changes, same_switch).select("event_id", "received_at", "file_id", *RECORD, "copies_before", "copies_after")
    write_batch_once(feed, feed_root, number)
    log.info("change feed extended by batch %d", number)
    return read_batches(spark, feed_root, FEED_SCHEMA)


def curated_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that the workflow's runs made to the curated snapshot, in copies of each record."""
    t = LandingTables(spark, tables_dir)
    return extend_change_feed(t.files, t.lines, t.events, run_folder(spark, "curated_change_feed"))
