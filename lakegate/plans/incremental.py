"""Incremental work on the landing zone: bookmarked cleaning and the runs that arrivals start."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.expressions import DEFAULT_FILL_VALUE
from lakegate.operators import events as ev
from lakegate.operators import uploads
from lakegate.operators.clean import fill_missing
from lakegate.operators.scans import in_ranges, running_last
from lakegate.sources import landed
from lakegate.sources.files import _fs, _rename, path_exists, snapshot_folder, snapshot_rows, write_snapshot

log = logging.getLogger(__name__)

BOOKMARK_COLUMNS = ("file_id", "object_key") + uploads.CITY_COLUMNS
BOOKMARK_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("object_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in uploads.CITY_COLUMNS]
)

#: What a city's record says, as its history keeps it.
HISTORY_VALUES = ("country", "state", "city")
RECORD_SCHEMA = "id string, file_id bigint, uploaded_at timestamp, country string, state string, city string"


def _committed_runs(spark: SparkSession, state_root: str) -> list[str]:
    runs = f"{state_root}/runs"
    if not path_exists(spark, runs):
        return []
    fs, p = _fs(spark, runs)
    return sorted(
        s.getPath().toString() for s in fs.listStatus(p) if not s.getPath().getName().startswith("_")
    )


def bookmark_output(spark: SparkSession, state_root: str) -> DataFrame:
    """Every row appended by committed runs."""
    return run_rows(spark, state_root, BOOKMARK_SCHEMA)


def run_rows(spark: SparkSession, state_root: str, schema: T.StructType | str) -> DataFrame:
    """What committed runs took from the uploads they handled."""
    runs = _committed_runs(spark, state_root)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{r}/data" for r in runs])


def handled_uploads(spark: SparkSession, state_root: str) -> DataFrame:
    """file_id of every upload a committed run has handled."""
    runs = _committed_runs(spark, state_root)
    if not runs:
        return spark.createDataFrame([], "file_id bigint")
    return spark.read.schema("file_id bigint").parquet(*[f"{r}/handled" for r in runs])


def clean_uploads(uploads_df: DataFrame, lines: DataFrame, fill_value: str = DEFAULT_FILL_VALUE) -> DataFrame:
    """Each upload read by its own header, aligned by name and filled: the bookmark columns."""
    rows, _ = uploads.dialect_rows(uploads_df, lines)
    filled = fill_missing(rows, ["state"], fill_value)
    return filled.select(*BOOKMARK_COLUMNS)


def last_records(uploads_df: DataFrame, lines: DataFrame, fill_value: str = DEFAULT_FILL_VALUE) -> DataFrame:
    """The last record of every id in each upload, read and filled like :func:`clean_uploads`."""
    rows, _ = uploads.dialect_rows(uploads_df, lines)
    filled = fill_missing(rows, ["state"], fill_value).where(F.col("id").isNotNull())
    last = filled.groupBy("file_id", "id").agg(F.max_by(F.struct(*HISTORY_VALUES), "line_no").alias("_last"))
    return last.join(uploads_df.select("file_id", "uploaded_at"), "file_id").select(
        "id", "file_id", "uploaded_at", *[F.col(f"_last.{c}").alias(c) for c in HISTORY_VALUES]
    )


def history_periods(records: DataFrame) -> DataFrame:
    """Periods in which an id's records said the same, from rows of :func:`last_records`.

    An upload without the id ends nothing. An id has one row per upload at most,
    so the windows hold no more than the number of uploads.
    """
    in_order = Window.partitionBy("id").orderBy("uploaded_at", "file_id")
    said = F.struct(*HISTORY_VALUES)
    opened = records.withColumn("_before", F.lag(said).over(in_order)).where(~said.eqNullSafe(F.col("_before")))
    return opened.select(
        "id",
        "file_id",
        *HISTORY_VALUES,
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(in_order).alias("valid_to"),
    )


def extend_history(files: DataFrame, lines: DataFrame, state_root: str, until=None) -> DataFrame:
    """Add the uploads not seen before to the dated history of every city; returns the whole history.

    Late uploads take their place by upload time, so the history is the same
    however the uploads are split over runs. Without new uploads it stays as it is.
    """
    spark = files.sparkSession
    bookmark_clean(files, lines, state_root, until=until, read=last_records)
    # Named for the last run, so a history that a stopped job left unwritten is missed.
    last_run = (_committed_runs(spark, state_root) or ["none"])[-1].rsplit("/", 1)[-1]
    path = f"{state_root}/history/{last_run}"
    if not snapshot_folder(spark, path):
        write_snapshot(history_periods(run_rows(spark, state_root, RECORD_SCHEMA)), path)
    return snapshot_rows(spark, path)


def bookmark_clean(
    files: DataFrame,
    lines: DataFrame,
    state_root: str,
    bucket: str = "geo-lake-raw",
    prefix: str = "city-data/",
    fill_value: str = DEFAULT_FILL_VALUE,
    until=None,
    read: Callable[[DataFrame, DataFrame, str], DataFrame] = clean_uploads,
) -> int:
    """One run of the incremental clean: handle uploads no committed run has handled.

    Uploads are the versions in ``bucket`` under ``prefix`` ending in '.csv'
    (uploaded at or before ``until`` when given). Returns the number of uploads handled.
    """
    chosen = landed.select_uploads(files, bucket=bucket, prefix=prefix, suffix=".csv")
    if until is not None:
        chosen = chosen.where(F.col("uploaded_at") <= F.lit(until))
    return handle_uploads(chosen, lines, state_root, lambda new, text: read(new, text, fill_value))


def handle_uploads(
    chosen: DataFrame, lines: DataFrame, state_root: str, read: Callable[[DataFrame, DataFrame], DataFrame]
) -> int:
    """One run over those of the ``chosen`` uploads that no committed run has handled.

    The run's rows, which ``read`` takes from the uploads, and its
    bookmark entries are written under a pending folder and committed
    together by one rename, so a run stopped before the commit leaves no rows
    and its uploads are handled again by the next run. Returns the number of
    uploads handled.
    """
    spark = chosen.sparkSession
    new = chosen.join(handled_uploads(spark, state_root), "file_id", "left_anti").cache()
    count = new.count()
    if count == 0:
        new.unpersist()
        return 0
    run_id = uuid.uuid4().hex[:12]
    pending = f"{state_root}/runs/_pending_{run_id}"
    read(new, lines).write.mode("errorifexists").parquet(f"{pending}/data")
    new.select("file_id").write.mode("errorifexists").parquet(f"{pending}/handled")
    # The commit: a run's folder becomes visible to readers only by this rename.
    _rename(spark, pending, f"{state_root}/runs/{_run_name(spark, state_root)}-{run_id}")
    new.unpersist()
    log.info("bookmark run %s handled %d uploads", run_id, count)
    return count


def _run_name(spark: SparkSession, state_root: str) -> str:
    return f"run{len(_committed_runs(spark, state_root)):08d}"


def latest_version_at(versions: DataFrame, probes: DataFrame, time_col: str) -> DataFrame:
    """For each probe row, the file_id of the newest version uploaded at or before its time.

    An as-of join by ordered scan: versions and probes are interleaved by time
    (a version at the same instant counts as before), and the last version
    seen is carried forward. The scan goes over ranges of about equal row counts,
    so a busy day spreads over several tasks.
    """
    v = versions.select(
        F.col("uploaded_at").alias("_t"), F.lit(0).alias("_kind"), F.col("file_id").alias("_version"),
        F.lit(None).cast("string").alias("_probe"),
    )
    p = probes.select(
        F.col(time_col).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_version"),
        F.col("event_id").alias("_probe"),
    )
    both = v.unionByName(p).select(
        F.lit(0).alias("_key"),
        F.struct("_t", "_kind", F.coalesce("_version", F.lit(-1)).alias("_v")).alias("_pos"),
        "_version",
        "_probe",
    )
    scanned = running_last(in_ranges(both, "_pos"), "_key", "_pos", "_version", "_asof", F.col("_range"))
    found = scanned.where(F.col("_probe").isNotNull()).select(
        F.col("_probe").alias("event_id"), F.col("_asof").alias("file_id")
    )
    return probes.join(found, "event_id", "left")


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """First receipt of every matching event_id: event_id, event_time, received_at."""
    return arrivals.groupBy("event_id").agg(
        F.min_by(F.struct("event_time", "received_at"), F.col("received_at")).alias("_f")
    ).select("event_id", F.col("_f.event_time").alias("event_time"), F.col("_f.received_at").alias("received_at"))


def checked_runs(first: DataFrame, files: DataFrame, lines: DataFrame, bucket: str, key: str) -> DataFrame:
    """The run each arrival starts: the version current at its event time, its rows and its columns with NULLs.

    Every version used is checked once, in one job. A run without a version has a NULL file_id and record_count.
    """
    versions = landed.select_uploads(files, bucket=bucket, key=key)
    runs = latest_version_at(versions, first, "event_time")
    used = versions.join(runs.select("file_id").distinct(), "file_id", "left_semi")
    checks = uploads.violations_by_file(used, lines).select("file_id", "record_count", "violations")
    none_found = F.array().cast("array<struct<column_name:string,null_count:bigint>>")
    return runs.join(checks, "file_id", "left").select(
        "event_id",
        "event_time",
        "received_at",
        "file_id",
        F.when(F.col("file_id").isNotNull(), F.coalesce("record_count", F.lit(0))).cast("bigint").alias("record_count"),
        F.coalesce("violations", none_found).alias("violations"),
    )


def passed() -> Column:
    """Whether a run publishes: it has rows and none of them holds a NULL."""
    return F.coalesce(F.col("record_count") > 0, F.lit(False)) & (F.size("violations") == 0)


def runs_for_arrivals(
    first: DataFrame, files: DataFrame, lines: DataFrame, bucket: str, key: str
) -> DataFrame:
    """The run each arrival starts and the gate's verdict; a run without a version or without rows fails."""
    return checked_runs(first, files, lines, bucket, key).select(
        "event_id", "event_time", "received_at", "file_id", "record_count", passed().alias("passed")
    )


def failed_runs(
    files: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    bucket: str = "geo-lake-raw",
    key: str = "city-data/CityData.csv",
    **rule,
) -> DataFrame:
    """The runs of :func:`arrival_run_log` that failed, with the stage that stopped each and its quality report.

    The clean job stops without a version to read; the quality job stops at a
    version without rows or with a NULL in any column after the fill.
    """
    first = first_arrivals(ev.match_arrivals(events, bucket=bucket, **rule))
    return checked_runs(first, files, lines, bucket, key).where(~passed()).select(
        "event_id",
        "received_at",
        "file_id",
        F.when(F.col("file_id").isNull(), "clean_job").otherwise("quality_job").alias("failed_stage"),
        F.col("record_count").alias("row_count"),
        "violations",
    )


def arrival_run_log(
    files: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    bucket: str = "geo-lake-raw",
    key: str = "city-data/CityData.csv",
    **rule,
) -> DataFrame:
    """The workflow runs that matching arrivals start: one per distinct matching event at first receipt.

    Each run reads the version of ``key`` current at the event's time; its
    record count is the clean job's row count and it passes when those rows
    (after the State fill) hold no NULL. No version or no rows means a failed run.
    """
    first = first_arrivals(ev.match_arrivals(events, bucket=bucket, **rule))
    return runs_for_arrivals(first, files, lines, bucket, key)
