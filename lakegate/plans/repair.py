"""One best-known record per city, and the raw folder repaired with it.

A newer upload may leave a value out that an earlier one had. The city master
keeps, for every column by itself, the last value that any upload gave; the
repair fills the gaps of the current files from it, so that more of them pass the gate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.expressions import DEFAULT_FILL_VALUE, fill_missing_value, is_missing
from lakegate.operators import uploads
from lakegate.operators.scans import stored, written
from lakegate.plans.tables import LandingTables
from lakegate.plans.workflow import WorkflowConfig
from lakegate.session import run_folder
from lakegate.sources import landed
from lakegate.sources.files import snapshot_rows, write_snapshot

log = logging.getLogger(__name__)

VALUES = ("country", "state", "city", "population")
_PLACE = "struct<uploaded_at: timestamp, file_id: bigint, line_no: int>"
#: Per id: the place of its last record, and of each column the last known value with its place.
MASTER_STATE = f"id string, last {_PLACE}, " + ", ".join(f"{c} struct<place: {_PLACE}, value: string>" for c in VALUES)


def _latest(known: DataFrame) -> DataFrame:
    """One row per id. Taking the latest place makes the order and repetition of uploads irrelevant."""
    return known.groupBy("id").agg(*[F.max(c).alias(c) for c in ("last", *VALUES)])


def known_values(chosen: DataFrame, lines: DataFrame | uploads.ParsedUploads) -> DataFrame:
    """What the chosen uploads say about each id, in the form of MASTER_STATE."""
    rows, _ = uploads.dialect_rows(chosen, lines)
    placed = rows.where("id IS NOT NULL").join(chosen.select("file_id", "uploaded_at"), "file_id")
    place = F.struct("uploaded_at", "file_id", F.col("line_no").cast("int").alias("line_no"))
    values = [F.when(~is_missing(F.col(c)), F.struct(place.alias("place"), F.col(c).alias("value"))).alias(c) for c in VALUES]
    return _latest(placed.select("id", place.alias("last"), *values))


def extend_master(
    files: DataFrame, lines: DataFrame | uploads.ParsedUploads, state_root: str, bucket: str = "geo-lake-raw", prefix: str = "city-data/", until=None
) -> DataFrame:
    """Merge the uploads not seen before into the city master; returns :func:`master_records`.

    The merged table is written before the uploads are marked as handled. A job
    that stops in between merges them again, which changes nothing.
    """
    spark = files.sparkSession
    master, handled = f"{state_root}/master", f"{state_root}/handled"
    chosen = landed.select_uploads(files, bucket=bucket, prefix=prefix, suffix=".csv")
    if until is not None:
        chosen = chosen.where(F.col("uploaded_at") <= F.lit(until))
    seen = snapshot_rows(spark, handled, "file_id bigint")
    new = stored(chosen.join(seen, "file_id", "left_anti"))
    if not new.isEmpty():
        write_snapshot(_latest(snapshot_rows(spark, master, MASTER_STATE).unionByName(known_values(new, lines))), master)
        write_snapshot(seen.unionByName(new.select("file_id")), handled)
    return master_records(spark, state_root)


def master_records(spark: SparkSession, state_root: str, fill_value: str = DEFAULT_FILL_VALUE) -> DataFrame:
    """Each id's last known values, the upload of its last record and the one its state is from."""
    known = snapshot_rows(spark, f"{state_root}/master", MASTER_STATE)
    values = {c: F.col(f"{c}.value") for c in VALUES}
    values["state"] = F.coalesce(values["state"], F.lit(fill_value))
    return known.select(
        "id", *[v.alias(c) for c, v in values.items()], F.col("last.file_id").alias("file_id"), F.col("state.place.file_id").alias("state_file_id")
    )


def repair_folder(
    files: DataFrame, lines: DataFrame | uploads.ParsedUploads, master: DataFrame, cfg: WorkflowConfig, fill_value: str = DEFAULT_FILL_VALUE
) -> DataFrame:
    """Fill the gaps of the raw folder's current files from ``master`` and publish the files that pass the gate.

    Returns every record with the columns it took from the master (``repaired``) and
    whether its file ``passed``, that is, has no NULL left in any column of its
    header. The records of passing files replace the curated snapshot. Beside it are
    kept the columns with NULLs of each failed file and the files skipped for their header.
    """
    current = landed.current_uploads(files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    data, heads = uploads.records_by_name(current, lines)
    columns = F.transform("_names", lambda n, i: F.struct(F.coalesce(n, F.concat(F.lit("_c"), i.cast("string"))).alias("name"), F.try_element_at("fields", i + 1).alias("value")))
    others = F.filter(columns, lambda c: c["value"].isNull() & ~c["name"].isin(*VALUES))
    found = data.select(
        "object_key",
        "line_no",
        *[uploads.field_named("_names", c).alias(c) for c in uploads.CITY_COLUMNS],
        F.transform(others, lambda c: c["name"]).alias("null_others"),
        F.array_intersect("_names", F.array(*map(F.lit, VALUES))).alias("in_header"),
    )
    known = master.select("id", F.struct(*VALUES).alias("known"))
    from_master = {c: is_missing(F.col(c)) & F.col(f"known.{c}").isNotNull() for c in VALUES}
    from_master["state"] = from_master["state"] & (F.col("known.state") != fill_value)
    repaired = F.filter(F.array(*[F.when(taken, F.lit(c)) for c, taken in from_master.items()]), lambda c: c.isNotNull())
    values = {c: F.when(is_missing(F.col(c)), F.col(f"known.{c}")).otherwise(F.col(c)) for c in VALUES}
    values["state"] = fill_missing_value(values["state"], fill_value)
    rows = found.join(known, "id", "left").select(
        "object_key", "line_no", "id", *[v.alias(c) for c, v in values.items()], repaired.alias("repaired"), "null_others", "in_header"
    )
    rows = written(rows)

    still_null = F.array(*[F.when(F.col(c).isNull() & F.array_contains("in_header", c), F.lit(c)) for c in VALUES])
    gaps = rows.select("object_key", F.explode(F.concat("null_others", F.filter(still_null, lambda c: c.isNotNull()))).alias("column_name"))
    failed = written(gaps.groupBy("object_key", "column_name").agg(F.count(F.lit(1)).alias("null_count")))
    verdicts = failed.select("object_key", F.lit(False).alias("passed")).distinct()
    judged = rows.join(verdicts, "object_key", "left").select(
        "object_key", "line_no", *uploads.CITY_COLUMNS, "repaired", F.coalesce("passed", F.lit(True)).alias("passed")
    )
    write_snapshot(failed, f"{cfg.curated_path}_failed")
    write_snapshot(heads.where("NOT _usable").select("file_id", "object_key"), f"{cfg.curated_path}_skipped")
    write_snapshot(judged.where("passed").drop("passed"), cfg.curated_path)
    return judged


def city_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known values of every city across all uploads of the raw folder."""
    t = LandingTables(spark, tables_dir)
    return extend_master(t.files, t.lines, run_folder(spark, "city_master"))


def gap_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw folder's records with their gaps filled from the city master, and whether their file then passes."""
    t = LandingTables(spark, tables_dir)
    cfg = WorkflowConfig(zone_root=run_folder(spark, "gap_repair_job"))
    # The current files are among the uploads that the master is made from, so one parse serves both.
    chosen = landed.select_uploads(t.files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    records, heads = uploads.parse_uploads(chosen, t.lines)
    parsed = uploads.ParsedUploads(records, written(heads))
    return repair_folder(t.files, parsed, extend_master(t.files, parsed, f"{cfg.zone_root}/cities", cfg.bucket, cfg.raw_prefix), cfg)
