"""Jobs over landed uploads (``landed_files`` + ``landed_lines``) and the workflow that cleans them.

Each function takes the session and the folder holding the tables. Jobs
that write (clean, publish, register) use a fresh folder below the shared
root of the session for every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import uploads
from lakegate.plans import incremental, workflow
from lakegate.plans.tables import LandingTables
from lakegate.session import run_folder
from lakegate.sources import landed

CFG_DEFAULTS = workflow.WorkflowConfig(zone_root="")
DIALECT_SCAN_PREFIX = "city-data/batch/"


def _cfg(spark: SparkSession, name: str) -> workflow.WorkflowConfig:
    return workflow.WorkflowConfig(zone_root=run_folder(spark, name))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of the fixed CSV object, as string columns named by its header."""
    t = LandingTables(spark, tables_dir)
    return workflow.csv_scan(t.files, t.lines, CFG_DEFAULTS.bucket, CFG_DEFAULTS.data_key)


def csv_dialect_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current CSV object under the batch folder as one table, aligned by header name."""
    t = LandingTables(spark, tables_dir)
    current = landed.current_uploads(t.files, bucket=CFG_DEFAULTS.bucket, prefix=DIALECT_SCAN_PREFIX, suffix=".csv")
    rows, _ = uploads.dialect_rows(current, t.lines)
    return rows.select("object_key", *uploads.CITY_COLUMNS)


def clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the fixed object into a processed Parquet snapshot; returns the snapshot."""
    t = LandingTables(spark, tables_dir)
    return workflow.clean_job(t.files, t.lines, _cfg(spark, "clean_job"))


def clean_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every current CSV object of the raw folder into one processed snapshot."""
    t = LandingTables(spark, tables_dir)
    cfg = _cfg(spark, "clean_folder_job")
    rows, _ = workflow.clean_folder_job(t.files, t.lines, cfg, cfg.processed_path)
    return rows


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the raw folder's sound records and set the bad ones aside; returns both with their problems."""
    t = LandingTables(spark, tables_dir)
    cfg = _cfg(spark, "quarantine_job")
    sound, bad, _ = workflow.quarantine_job(t.files, t.lines, cfg, f"{cfg.zone_root}/quarantine/records")
    return sound.unionByName(bad).select("object_key", "line_no", *uploads.CITY_COLUMNS, "problems")


def return_processed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the fixed object, register the processed table and run its saved query."""
    t = LandingTables(spark, tables_dir)
    cfg = _cfg(spark, "return_processed_cities")
    workflow.clean_job(t.files, t.lines, cfg)
    view = workflow.register_processed(spark, cfg)
    return spark.table(view)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the workflow once from an empty curated zone; returns the curated rows."""
    t = LandingTables(spark, tables_dir)
    cfg = _cfg(spark, "full_refresh_run")
    workflow.full_refresh(t.files, t.lines, cfg)
    return workflow.curated_rows(spark, cfg)


def city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each city's record said across all uploads of the raw folder, from when and until when."""
    t = LandingTables(spark, tables_dir)
    return incremental.extend_history(t.files, t.lines, run_folder(spark, "city_history"))


def raw_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the raw folder into the raw table and run its saved query: every record, uncleaned."""
    t = LandingTables(spark, tables_dir)
    cfg = _cfg(spark, "raw_table_query")
    saved_query, _ = workflow.crawl_raw_folder(t.files, t.lines, cfg)
    return spark.table(saved_query)


def bookmark_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental clean of the raw folder's uploads; returns everything appended.

    A second run right after the first finds nothing new and appends nothing.
    """
    t = LandingTables(spark, tables_dir)
    state = run_folder(spark, "bookmark_clean")
    incremental.bookmark_clean(t.files, t.lines, state)
    incremental.bookmark_clean(t.files, t.lines, state)
    return incremental.bookmark_output(spark, state)


def arrival_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workflow runs that matching arrivals start, with the version read and the gate's verdict."""
    t = LandingTables(spark, tables_dir)
    return incremental.arrival_run_log(t.files, t.lines, t.events)


def pipeline_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workflow run that failed, with the stage that stopped it and its quality report."""
    t = LandingTables(spark, tables_dir)
    return incremental.failed_runs(t.files, t.lines, t.events)


def file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical layout of every upload."""
    t = LandingTables(spark, tables_dir)
    return uploads.file_layouts(t.files, t.lines)


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lines with their upload counts and first/last upload time."""
    t = LandingTables(spark, tables_dir)
    return uploads.header_variants(t.files, t.lines)


def schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types of the current fixed object."""
    t = LandingTables(spark, tables_dir)
    current = landed.current_uploads(t.files, bucket=CFG_DEFAULTS.bucket, key=CFG_DEFAULTS.data_key)
    return uploads.schema_discovery(landed.lines_of(t.lines, current))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column changes between consecutive uploads of every object."""
    t = LandingTables(spark, tables_dir)
    return uploads.schema_drift_report(t.files, t.lines)


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    t = LandingTables(spark, tables_dir)
    return uploads.malformed_records(t.files, t.lines)


def null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per column of every CSV upload as the clean job reads it."""
    t = LandingTables(spark, tables_dir)
    return uploads.null_profile_by_file(t.files, t.lines)


def quality_gate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The State fill and the not-null gate on every CSV upload separately."""
    t = LandingTables(spark, tables_dir)
    return uploads.quality_gate_by_file(t.files, t.lines)


def _declared(catalog_df: DataFrame, database: str, table: str) -> DataFrame:
    return (
        catalog_df.where((F.col("database_name") == database) & (F.col("table_name") == table))
        .select(F.posexplode("columns").alias("position", "c"))
        .select(
            (F.col("position") + 1).alias("position"),
            F.lower("c.name").alias("column_name"),
            F.col("c.type").alias("data_type"),
        )
    )


def catalog_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns of the raw table against the schema discovered from the current file."""
    t = LandingTables(spark, tables_dir)
    declared = _declared(t.catalog, CFG_DEFAULTS.database, CFG_DEFAULTS.raw_table_name)
    current = landed.current_uploads(t.files, bucket=CFG_DEFAULTS.bucket, key=CFG_DEFAULTS.data_key)
    discovered = uploads.upload_schemas(landed.lines_of(t.lines, current)).where("first")
    return uploads.compare_columns(declared, discovered.select("column_name", "data_type"))


def header_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw-folder files whose header differs from the raw table's declared columns."""
    t = LandingTables(spark, tables_dir)
    declared = _declared(t.catalog, CFG_DEFAULTS.database, CFG_DEFAULTS.raw_table_name)
    expected = [r["column_name"] for r in declared.orderBy("position").collect()]
    current = landed.current_uploads(t.files, bucket=CFG_DEFAULTS.bucket, prefix=CFG_DEFAULTS.raw_prefix, suffix=".csv")
    return uploads.header_mismatches(current, t.lines, expected)
