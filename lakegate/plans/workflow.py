"""The landing workflow: crawl, clean, register, check and publish.

Stages run in order and each only after the previous one succeeded:

1. crawl the raw folder: discover the columns and types of its current CSV
   objects and create or update the raw table and its saved query;
2. clean the fixed file: read it by its header, fill missing State, write the
   processed Parquet snapshot;
3. register the processed table (a fixed schema over the snapshot) and its
   saved query;
4. check the snapshot for NULLs and publish it to the curated zone only when
   the check passes; a failure keeps the earlier curated snapshot.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.expressions import DEFAULT_FILL_COLUMNS, DEFAULT_FILL_VALUE
from lakegate.operators import uploads
from lakegate.operators.changes import changed_copies, count_copies
from lakegate.operators.clean import fill_missing
from lakegate.operators.quality import (
    DataQualityError,
    EmptyInputError,
    QualityReport,
    check_not_null,
    log_preview,
)
from lakegate.operators.scans import stored
from lakegate.sources import catalog, landed
from lakegate.sources.files import (
    ContentChangedError,
    CsvDialect,
    read_csv,
    read_parquet,
    recorded_content,
    snapshot_folder,
    snapshot_rows,
    write_snapshot,
)

log = logging.getLogger(__name__)

PROCESSED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "country", "state", "city")])


@dataclass(frozen=True)
class WorkflowConfig:
    """Where the workflow reads and writes; defaults follow the city-data deployment."""

    zone_root: str
    bucket: str = "geo-lake-raw"
    raw_prefix: str = "city-data/"
    data_key: str = "city-data/CityData.csv"
    fill_columns: tuple[str, ...] = DEFAULT_FILL_COLUMNS
    fill_value: str = DEFAULT_FILL_VALUE
    database: str = "city-data-db"
    raw_table: str | None = None
    processed_table: str = "city-data-processed"
    saved_query: str = "ReturnProcessedCities"
    raw_query: str = "ReturnCities"

    @property
    def raw_path(self) -> str:
        return f"{self.zone_root}/raw/{self.raw_table_name}"

    @property
    def processed_path(self) -> str:
        return f"{self.zone_root}/processed/city_data.parquet"

    @property
    def curated_path(self) -> str:
        return f"{self.zone_root}/curated/output"

    @property
    def raw_table_name(self) -> str:
        return self.raw_table or catalog.folder_table_name(self.raw_prefix)


class MissingSourceError(Exception):
    """The object that a job reads has no current version."""


@dataclass
class PipelineResult:
    """What a workflow run did: the stages that finished, the quality report and the outputs."""

    stages: list[str] = field(default_factory=list)
    report: QualityReport | None = None
    failed_stage: str | None = None
    error: Exception | None = None
    curated_path: str | None = None
    schema_changes: dict[str, str] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        return self.failed_stage is None


def _unique_names(names: list[str | None]) -> list[str]:
    """Column names from a header: NULL names become _c<pos>, repeats get a _<pos> suffix."""
    out, seen = [], set()
    for i, n in enumerate(names):
        name = n if n is not None else f"_c{i}"
        if name in seen:
            name = f"{name}_{i + 1}"
        seen.add(name)
        out.append(name)
    return out


def csv_scan(files: DataFrame, lines: DataFrame, bucket: str, key: str) -> DataFrame:
    """The current version of one landed CSV object, as string columns named by its header.

    The header names are lower-cased; each later record is one row, repeats
    and repeated header lines included. Only the header reaches the driver.
    """
    current = landed.current_uploads(files, bucket=bucket, key=key)
    records = landed.parse_records(landed.lines_of(lines, current))
    return _rows_by_header(files.sparkSession, records)


def upload_rows(files: DataFrame, lines: DataFrame, file_id: int) -> DataFrame:
    """One upload read like :func:`csv_scan`: string columns named by its own header."""
    chosen = files.where(F.col("file_id") == F.lit(file_id))
    return _rows_by_header(files.sparkSession, landed.parse_records(landed.lines_of(lines, chosen)))


def _rows_by_header(spark: SparkSession, records: DataFrame) -> DataFrame:
    heads = stored(landed.headers(records))
    first = heads.select("header_fields").first()
    if first is None:
        return spark.createDataFrame([], PROCESSED_SCHEMA)
    names = _unique_names([None if n is None else n.lower() for n in first["header_fields"]])
    data = landed.with_headers(records, heads)
    return data.select(*[F.try_element_at("fields", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def clean(rows: DataFrame, cfg: WorkflowConfig) -> DataFrame:
    return fill_missing(rows, cfg.fill_columns, cfg.fill_value)


def clean_job(files: DataFrame, lines: DataFrame, cfg: WorkflowConfig) -> DataFrame:
    """Read the fixed object, fill missing State and overwrite the processed snapshot.

    The rows are counted during the write, so the data is read once.
    Returns the written snapshot. Without a version of the object the job fails
    before it writes anything.
    """
    spark = files.sparkSession
    if landed.select_uploads(files, bucket=cfg.bucket, key=cfg.data_key).isEmpty():
        raise MissingSourceError(f"there is no {cfg.data_key} in {cfg.bucket}")
    rows = clean(csv_scan(files, lines, cfg.bucket, cfg.data_key), cfg)
    log_preview(rows)
    folder = write_snapshot(rows, cfg.processed_path)
    log.info("clean job wrote %s rows", recorded_content(spark, folder).partition(":")[0])
    catalog.move_table(spark, cfg.database, cfg.processed_table, folder)
    return spark.read.parquet(folder)


def clean_file(
    spark: SparkSession,
    csv_path: str,
    processed_path: str,
    fill_columns: Sequence[str] = DEFAULT_FILL_COLUMNS,
    fill_value: str = DEFAULT_FILL_VALUE,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """The clean job on a CSV file or folder: fill missing values and overwrite the processed snapshot."""
    rows = fill_missing(read_csv(spark, csv_path, dialect), fill_columns, fill_value)
    log_preview(rows)
    return spark.read.parquet(write_snapshot(rows, processed_path))


def publish_file(spark: SparkSession, processed_path: str, curated_path: str) -> QualityReport:
    """The quality job on a Parquet file or folder: publish it unchanged if no column holds a NULL."""
    folder = snapshot_folder(spark, processed_path) or processed_path
    return quality_job(read_parquet(spark, folder), processed_path, curated_path, content=recorded_content(spark, folder))


def register_processed(spark: SparkSession, cfg: WorkflowConfig) -> str:
    """Define the processed table over the current snapshot and its saved query."""
    folder = snapshot_folder(spark, cfg.processed_path)
    if folder is None:
        raise MissingSourceError(f"there is no snapshot at {cfg.processed_path}")
    table = catalog.register_parquet_table(spark, cfg.database, cfg.processed_table, folder, PROCESSED_SCHEMA)
    return catalog.save_query(spark, cfg.database, cfg.saved_query, f"SELECT * FROM {table}")


def quality_job(
    df: DataFrame, dataset: str, curated_path: str, allow_empty: bool = False, content: str | None = None
) -> QualityReport:
    """Check every column for NULLs in one pass and publish ``df`` unchanged only on a pass.

    Raises DataQualityError (naming each column and count) on a failure and
    EmptyInputError for an empty input. ``content`` is the checksum that the
    writer of ``df`` recorded: ContentChangedError says that a row was lost or
    changed since, or while publishing. In all these cases the curated snapshot
    stays as it was.
    """
    report = check_not_null(df, dataset)
    if content not in (None, report.content):
        raise ContentChangedError(f"{dataset}: {content} was written, {report.content} is there")
    report.raise_if_failed()
    if report.row_count == 0 and not allow_empty:
        raise EmptyInputError(f"{dataset} is empty; nothing is published")
    write_snapshot(df, curated_path, report.content)
    return report


def crawl_raw_folder(files: DataFrame, lines: DataFrame, cfg: WorkflowConfig) -> tuple[str, dict[str, str]]:
    """Create or update the raw table from the current CSV objects of the raw folder.

    The table takes the columns and types found now; columns that are gone are
    dropped from it. Returns the name of the saved query over the table and how
    its columns changed since the last crawl.
    """
    spark = files.sparkSession
    current = landed.current_uploads(files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    rows = uploads.folder_table(current, lines)
    changes = catalog.column_changes(catalog.table_schema(spark, cfg.database, cfg.raw_table_name), rows.schema)
    log.info("raw table %s: column changes %s", cfg.raw_table_name, changes)
    folder = write_snapshot(rows, cfg.raw_path)
    table = catalog.register_parquet_table(spark, cfg.database, cfg.raw_table_name, folder, rows.schema)
    return catalog.save_query(spark, cfg.database, cfg.raw_query, f"SELECT * FROM {table}"), changes


def zone_differences(spark: SparkSession, source_path: str, published_path: str) -> DataFrame:
    """Rows that two snapshots do not hold equally often, with their copies in each; none after a sound publish."""
    source, published = snapshot_rows(spark, source_path), snapshot_rows(spark, published_path)
    return changed_copies(count_copies(source), count_copies(published), source.columns)


def full_refresh(files: DataFrame, lines: DataFrame, cfg: WorkflowConfig) -> PipelineResult:
    """Run the whole workflow once; stop at the first failed stage."""
    spark = files.sparkSession
    result = PipelineResult(curated_path=cfg.curated_path)
    stage = "crawl_raw_folder"
    try:
        _, result.schema_changes = crawl_raw_folder(files, lines, cfg)
        result.stages.append(stage)
        stage = "clean_job"
        snapshot = clean_job(files, lines, cfg)
        result.stages.append(stage)
        stage = "register_processed_table"
        register_processed(spark, cfg)
        result.stages.append(stage)
        stage = "quality_job"
        content = recorded_content(spark, snapshot_folder(spark, cfg.processed_path))
        result.report = quality_job(snapshot, "processed_cities", cfg.curated_path, content=content)
        result.stages.append(stage)
    except (ContentChangedError, DataQualityError, EmptyInputError, MissingSourceError) as exc:
        result.failed_stage, result.error = stage, exc
        if isinstance(exc, DataQualityError):
            result.report = exc.report
        log.error("workflow stopped at %s: %s", stage, exc)
    return result


def curated_rows(spark: SparkSession, cfg: WorkflowConfig) -> DataFrame:
    return snapshot_rows(spark, cfg.curated_path, PROCESSED_SCHEMA)


def clean_folder_job(files: DataFrame, lines: DataFrame, cfg: WorkflowConfig, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Clean every current CSV object under the raw folder into one processed snapshot.

    Returns the written rows and the objects skipped for their header, which are
    kept in a table of their own beside the snapshot.
    """
    spark = files.sparkSession
    current = landed.current_uploads(files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    rows, skipped = uploads.dialect_rows(current, lines)
    filled = fill_missing(rows.drop("file_id", "line_no"), cfg.fill_columns, cfg.fill_value)
    return spark.read.parquet(write_snapshot(filled, output_path)), spark.read.parquet(write_snapshot(skipped, f"{output_path}_skipped"))


def quarantine_job(
    files: DataFrame, lines: DataFrame, cfg: WorkflowConfig, quarantine_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean the raw folder record by record: publish the sound records, set the others aside.

    The curated snapshot is replaced by the sound records, the one at
    ``quarantine_path`` by the others with their problems. Returns both and the
    objects skipped for their header, kept in a table beside the quarantine.
    """
    spark = files.sparkSession
    current = landed.current_uploads(files, bucket=cfg.bucket, prefix=cfg.raw_prefix, suffix=".csv")
    rows, skipped = uploads.judged_rows(current, lines)
    judged = stored(fill_missing(rows.drop("file_id"), cfg.fill_columns, cfg.fill_value))
    sound = F.size("problems") == 0
    # The bad records go first, so that no record is missing from both if the job stops in between.
    left_out = write_snapshot(skipped, f"{quarantine_path}_skipped")
    bad = write_snapshot(judged.where(~sound), quarantine_path)
    published = write_snapshot(judged.where(sound), cfg.curated_path)
    return tuple(spark.read.parquet(folder) for folder in (published, bad, left_out))
