"""The clean and quality jobs on a folder of real CSV files, each file checked and published on its own."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.expressions import DEFAULT_FILL_VALUE, fill_missing_value
from lakegate.operators import uploads
from lakegate.operators.scans import stored, written
from lakegate.plans.tables import LandingTables
from lakegate.plans.workflow import WorkflowConfig
from lakegate.session import run_folder
from lakegate.sources import landed, text_files
from lakegate.sources.file_sets import file_rows, replace_files
from lakegate.sources.files import write_snapshot

log = logging.getLogger(__name__)


def publish_folder(
    spark: SparkSession, csv_path: str, processed_path: str, curated_path: str, fill_column: str = "state", fill_value: str = DEFAULT_FILL_VALUE
) -> DataFrame:
    """Clean, check and publish every CSV file below ``csv_path`` separately, all in the same few distributed steps.

    A file is read by its own header. It fails when that lacks ``fill_column`` or
    repeats a name, when it has no data record, or when a column holds a NULL
    after the fill. Each readable file's rows replace its processed snapshot, and
    its curated one only if it passes, so no file stops or changes another. Returns a report per failed file
    (object_key, problem, row_count, violations), which is kept beside the curated files.
    """
    records = stored(landed.parse_records(text_files.read_lines(spark, csv_path)).drop("record"))
    heads = landed.headers(records).withColumn("names", F.transform("header_fields", F.lower))
    named = F.filter("names", lambda n: n.isNotNull())
    heads = stored(
        heads.withColumn(
            "problem",
            F.when(~F.array_contains(named, fill_column), "header lacks the column to fill").when(
                F.size(F.array_distinct(named)) < F.size(named), "header repeats a name"
            ),
        )
    )
    # Written, so that its real size is known and records join it without being shuffled.
    readable = written(heads.where("problem IS NULL").select("file_id", "header_line", "names", uploads.header_names("names").alias("columns")))
    value = lambda name, i: F.when(name.eqNullSafe(fill_column), fill_missing_value(F.try_element_at("fields", i + 1), fill_value)).otherwise(
        F.try_element_at("fields", i + 1)
    )
    data = (
        records.join(readable, "file_id")
        .where(F.col("line_no") > F.col("header_line"))
        .select(F.col("file_id").alias("object_key"), "line_no", F.col("columns").alias("names"), F.transform("names", value).alias("values"))
    )

    # One pass counts each file's records (place -1) and the NULLs of its columns.
    null_places = F.filter(F.transform("values", lambda v, i: F.when(v.isNull(), i)), lambda i: i.isNotNull())
    counts = data.select(F.col("object_key").alias("file_id"), F.explode(F.concat(F.array(F.lit(-1)), null_places)).alias("place"))
    counts = counts.groupBy("file_id", "place").agg(F.count("*").alias("n")).join(readable, "file_id")
    violation = F.when(
        F.col("place") >= 0, F.struct("place", F.get("names", F.greatest("place", F.lit(0))).alias("column_name"), F.col("n").alias("null_count"))
    )
    checked = counts.groupBy("file_id").agg(
        F.max(F.when(F.col("place") < 0, F.col("n"))).alias("row_count"), F.array_sort(F.collect_list(violation)).alias("violations")
    )
    checked = stored(checked)
    files = heads.select("file_id", "problem").join(checked, "file_id", "left").select(
        F.col("file_id").alias("object_key"),
        F.coalesce(
            "problem", F.when(F.col("row_count").isNull(), "no data records").when(F.size("violations") > 0, "columns with NULLs")
        ).alias("problem"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.transform(
            F.coalesce("violations", F.array()), lambda v: F.struct(v["column_name"].alias("column_name"), v["null_count"].alias("null_count"))
        ).alias("violations"),
    )
    files = stored(files)

    filled = checked.select("file_id").join(readable, "file_id").select(F.col("columns").alias("names"))
    rows = uploads.spread_columns(data, filled)
    replace_files(rows, readable.select(F.col("file_id").alias("object_key")), processed_path)
    passed = files.where("problem IS NULL").select("object_key")
    replace_files(file_rows(spark, processed_path).join(passed, "object_key", "left_semi"), passed, curated_path)
    failed = spark.read.parquet(write_snapshot(files.where("problem IS NOT NULL"), f"{curated_path}/failed"))
    log.info("%d files published, %d failed", passed.count(), failed.count())
    return failed


def publish_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw folder's current CSV objects out as files, publish each that passes; returns the curated rows."""
    t, cfg = LandingTables(spark, tables_dir), WorkflowConfig(zone_root=run_folder(spark, "publish_folder_job"))
    current = landed.current_uploads(t.files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    raw, processed, curated = (f"{cfg.zone_root}/{zone}" for zone in ("raw", "processed", "curated"))
    text_files.write_objects(current, t.lines, raw)
    publish_folder(spark, raw, processed, curated)
    published = file_rows(spark, curated)
    return published.select(
        "object_key", *[F.col(c) if c in published.columns else F.lit(None).cast("string").alias(c) for c in uploads.CITY_COLUMNS]
    )
