"""Operators over object-store change events and the table catalog.

Events may be redelivered (same event_id) and may arrive late. Per-key
choices ("first receipt", "latest event") are ``min_by``/``max_by``
aggregates, which combine map-side, so a key with many copies never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions.expressions import decoded_key, spark_identifier
from lakegate.operators.scans import stored

# The arrival rule of the workflow: what counts as an upload announcement.
STORE_SOURCE = "lake.storage"
CREATED = "Object Created"
DELETED = "Object Deleted"
UPLOAD_REASONS = ("PutObject", "CompleteMultipartUpload", "CopyObject")



def flatten_events(events: DataFrame) -> DataFrame:
    """Events with the nested detail spread into columns; a NULL part gives NULL columns."""
    return events.select(
        "event_id",
        "event_time",
        "received_at",
        "source",
        "detail_type",
        F.col("detail.bucket.name").alias("bucket"),
        F.col("detail.object.key").alias("object_key"),
        F.col("detail.object.size").alias("size"),
        F.col("detail.object.etag").alias("etag"),
        F.col("detail.reason").alias("reason"),
    )


def match_arrivals(
    events: DataFrame,
    source: str = STORE_SOURCE,
    detail_type: str = CREATED,
    bucket: str = "geo-lake-raw",
    prefix: str = "city-data/",
    suffix: str = "CityData.csv",
    reasons: Sequence[str] = UPLOAD_REASONS,
    key_match: str = "any",
) -> DataFrame:
    """Flattened events that announce an upload for the workflow.

    Exact, case-sensitive tests on the key as stored. ``key_match='any'``
    needs the prefix or the suffix, ``'all'`` both. Any NULL fails the match.
    Works on batch and streaming inputs alike.
    """
    flat = flatten_events(events) if "detail" in events.columns else events
    key = F.col("object_key")
    has_prefix, has_suffix = key.startswith(prefix), key.endswith(suffix)
    if key_match == "any":
        key_ok = has_prefix | has_suffix
    elif key_match == "all":
        key_ok = has_prefix & has_suffix
    else:
        raise ValueError("key_match must be 'any' or 'all'")
    cond = (
        (F.col("source") == source)
        & (F.col("detail_type") == detail_type)
        & (F.col("bucket") == bucket)
        & key_ok
        & F.col("reason").isin(list(reasons))
    )
    return flat.where(F.coalesce(cond, F.lit(False)))


def arrival_columns(arrivals: DataFrame) -> DataFrame:
    return arrivals.select("event_id", "event_time", "received_at", "bucket", "object_key", "reason")


def first_receipts(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first, its receipt time and the delivery count."""
    flat = flatten_events(events) if "detail" in events.columns else events
    payload = F.struct(*[c for c in flat.columns if c not in ("event_id",)])
    return flat.groupBy("event_id").agg(
        F.min_by(payload, F.col("received_at")).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "event_id",
        F.col("_first.event_time").alias("event_time"),
        F.col("_first.received_at").alias("first_received_at"),
        "deliveries",
        *[F.col(f"_first.{c}").alias(c) for c in flat.columns if c not in ("event_id", "event_time", "received_at")],
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """distinct_events columns: first receipt per event_id with the number of deliveries."""
    return first_receipts(events).select(
        "event_id", "event_time", "first_received_at", "deliveries",
        "source", "detail_type", "bucket", "object_key", "reason",
    )


def late_events(events: DataFrame, late_seconds: float = 3600) -> DataFrame:
    """First receipts that came more than ``late_seconds`` after the event happened."""
    first = first_receipts(events)
    lag = (F.unix_micros("first_received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return first.select(
        "event_id", "event_time", "first_received_at", lag.alias("lag_seconds")
    ).where(F.col("lag_seconds") > late_seconds)


def object_changes(events: DataFrame) -> DataFrame:
    """Flattened events of the store that create or delete a named object."""
    flat = flatten_events(events) if "detail" in events.columns else events
    return flat.where(
        (F.col("source") == STORE_SOURCE)
        & F.col("detail_type").isin(CREATED, DELETED)
        & F.col("bucket").isNotNull()
        & F.col("object_key").isNotNull()
    )


def inventory_events(events: DataFrame) -> DataFrame:
    """Store create/delete events with bucket and decoded key, ready for per-key ordering."""
    return object_changes(events).select(
        "bucket",
        decoded_key(F.col("object_key")).alias("object_key"),
        "event_id",
        "event_time",
        (F.col("detail_type") == DELETED).alias("deleted"),
        "size",
        "etag",
    )


def event_order() -> F.Column:
    """Order of events on one key: event time, then Deleted after Created, then event_id."""
    return F.struct("event_time", "deleted", "event_id")


def latest_per_object(inv: DataFrame) -> DataFrame:
    """The latest event of every (bucket, key), deletes included (so they can shadow older creates)."""
    last = F.max_by(F.struct("event_time", "deleted", "event_id", "size", "etag"), event_order())
    return inv.groupBy("bucket", "object_key").agg(last.alias("_l")).select(
        "bucket",
        "object_key",
        F.col("_l.event_time").alias("event_time"),
        F.col("_l.deleted").alias("deleted"),
        F.col("_l.event_id").alias("event_id"),
        F.col("_l.size").alias("size"),
        F.col("_l.etag").alias("etag"),
    )


def object_inventory(events: DataFrame) -> DataFrame:
    """The current object listing: objects whose latest event is a Created one.

    Redeliveries need no dedup: copies share the ordering key, so the latest
    event is the same whichever copy wins.
    """
    latest = latest_per_object(inventory_events(events))
    return latest.where(~F.col("deleted")).select(
        "bucket", "object_key", "size", "etag", F.col("event_time").alias("created_at")
    )


def inventory_history(events: DataFrame) -> DataFrame:
    """Every create and delete event of each object, numbered in the order that decides the inventory.

    ``applied`` is false for an event that arrived after a later one of the same
    object: a table kept from the stream had passed it by then. Events are dealt
    into ranges of their order with about equal row counts, so an object with
    many events spreads over many tasks; each range needs only the number of
    events before it and the earliest receipt after it.
    """
    changes = first_receipts(object_changes(events)).select(
        "bucket",
        decoded_key(F.col("object_key")).alias("object_key"),
        "event_id",
        "detail_type",
        "event_time",
        F.col("first_received_at").alias("received_at"),
        "size",
        "etag",
        (F.col("detail_type") == DELETED).alias("deleted"),
    )
    order = ["event_time", "deleted", "event_id"]
    ranges = stored(
        changes.repartitionByRange("bucket", "object_key", *order).withColumn("range", F.spark_partition_id())
    )
    named = ["bucket", "object_key"]
    by_range = Window.partitionBy(*named).orderBy("range")
    around = ranges.groupBy(*named, "range").agg(
        F.count(F.lit(1)).alias("events"), F.min("received_at").alias("earliest")
    ).select(
        *named,
        "range",
        F.coalesce(F.sum("events").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min("earliest").over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    within = Window.partitionBy(*named, "range")
    # Counted from the end, later events come first and the minimum is a running one.
    later = within.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("place", F.row_number().over(within.orderBy(*order))).withColumn(
        "next", F.min("received_at").over(later)
    )
    earliest_later = F.least("next", "after")
    return placed.join(around, [*named, "range"]).select(
        *named,
        (F.col("before") + F.col("place")).alias("seq"),
        "event_id",
        "detail_type",
        "event_time",
        "received_at",
        "size",
        "etag",
        F.coalesce(earliest_later >= F.col("received_at"), F.lit(True)).alias("applied"),
    )


def upload_event_reconcile(files: DataFrame, events: DataFrame) -> DataFrame:
    """Uploads without a creation event and creation events without an upload.

    Matching is on (bucket, key, etag); unmatched rows come from two anti-joins,
    so no pairs are ever formed. Events count once per event_id.
    """
    created = (
        first_receipts(events)
        .where((F.col("source") == STORE_SOURCE) & (F.col("detail_type") == CREATED))
        .select("event_id", "bucket", decoded_key(F.col("object_key")).alias("object_key"), "etag")
    )
    keys = ["bucket", "object_key", "etag"]
    event_keys = created.where(
        F.col("bucket").isNotNull() & F.col("object_key").isNotNull() & F.col("etag").isNotNull()
    ).select(*keys).distinct()
    upload_keys = files.select(*keys).distinct()
    no_event = files.join(event_keys, keys, "left_anti").select(
        F.lit("upload_without_event").alias("side"),
        "file_id",
        F.lit(None).cast("string").alias("event_id"),
        *keys,
    )
    no_upload = created.join(upload_keys, keys, "left_anti").select(
        F.lit("event_without_upload").alias("side"),
        F.lit(None).cast("bigint").alias("file_id"),
        "event_id",
        *keys,
    )
    return no_event.unionByName(no_upload)


def normalized_table_names(catalog: DataFrame) -> DataFrame:
    """Spark-safe database and table names, with a flag for names that collide afterwards."""
    names = catalog.select(
        "database_name",
        "table_name",
        spark_identifier(F.col("database_name")).alias("normalized_database"),
        spark_identifier(F.col("table_name")).alias("normalized_table"),
    )
    groups = (
        names.select("normalized_database", "normalized_table", "database_name", "table_name")
        .distinct()
        .groupBy("normalized_database", "normalized_table")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return names.join(groups, ["normalized_database", "normalized_table"]).select(
        "database_name", "table_name", "normalized_database", "normalized_table", (F.col("_n") > 1).alias("collides")
    )


def split_location(c: F.Column) -> tuple[F.Column, F.Column]:
    """(bucket, prefix) of an 's3://bucket/prefix' location."""
    m = r"^s3://([^/]*)/?(.*)$"
    return F.regexp_extract(c, m, 1), F.regexp_extract(c, m, 2)
