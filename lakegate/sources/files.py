"""File sources and sinks: CSV and Parquet reads, and snapshot writes that survive failures.

Paths are Hadoop URIs (local, HDFS or object store); folder operations go
through the Hadoop FileSystem API of the session, never through ``os``.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from lakegate.functions.expressions import content_sum

log = logging.getLogger(__name__)


class ContentChangedError(Exception):
    """Rows were lost or changed between two zones."""


@dataclass(frozen=True)
class CsvDialect:
    """How a CSV folder is written: delimiter, quote character and whether a header is present."""

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    multi_line: bool = False


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = CsvDialect(),
    schema: T.StructType | str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read a CSV file or folder as one table.

    Values are strings unless ``schema`` or ``infer_schema`` says otherwise. A
    doubled quote inside quotes is one quote, and files in one folder must
    share their header layout (a folder mixing layouts raises instead of
    misaligning columns).
    """
    reader = spark.read.options(
        sep=dialect.delimiter,
        quote=dialect.quote,
        escape=dialect.quote,
        header=str(dialect.header).lower(),
        multiLine=str(dialect.multi_line).lower(),
        enforceSchema="false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a Parquet file or folder with its embedded schema."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the current call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _committed_version(spark: SparkSession, path: str) -> str | None:
    commits = f"{path}/_commits"
    if not path_exists(spark, commits):
        return None
    fs, p = _fs(spark, commits)
    return max((status.getPath().getName() for status in fs.listStatus(p)), default=None)


def snapshot_folder(spark: SparkSession, path: str) -> str | None:
    """The folder with the rows of the snapshot at ``path``; None when there is none yet."""
    version = _committed_version(spark, path)
    return version and f"{path}/{version}"


def recorded_content(spark: SparkSession, folder: str) -> str | None:
    """The :func:`content_sum` of the rows that a snapshot's writer put in ``folder``."""
    fs, note = _fs(spark, f"{folder}/_content")
    if not fs.exists(note):
        return None
    stream = fs.open(note)
    try:
        return stream.readLine()
    finally:
        stream.close()


def _record_content(spark: SparkSession, folder: str, content: str) -> None:
    fs, note = _fs(spark, f"{folder}/_content")
    stream = fs.create(note)
    stream.writeBytes(content)
    stream.close()


def write_snapshot(df: DataFrame, path: str, content: str | None = None) -> str:
    """Replace the snapshot at ``path`` with the rows of ``df``, unpartitioned.

    Every snapshot has a folder of its own below ``path``. It becomes the current
    one when an empty file with its name appears in ``_commits``, which every store
    creates in one step, so readers find the earlier or the new snapshot whole
    wherever a writer stops. Earlier snapshots are left to the store's retention
    rules. Rerunning with the same rows gives the same snapshot (no append).
    The rows' :func:`content_sum` is taken during the write and recorded in the
    folder; if ``content`` is given and differs from it, the write fails.
    Returns the new folder; :func:`snapshot_folder` finds it again.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    earlier = _committed_version(spark, path)
    version = f"{int(earlier.partition('-')[0]) + 1 if earlier else 1:08d}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/{version}"
    written = Observation()
    try:
        df.observe(written, content_sum(df.schema).alias("content")).write.mode("errorifexists").parquet(folder)
        found = written.get["content"]
        if content not in (None, found):
            raise ContentChangedError(f"{path}: expected the rows {content}, wrote {found}")
        _record_content(spark, folder, found)
    except Exception:
        _delete_own(spark, folder)
        raise
    commit_snapshot(spark, path, version)
    log.info("snapshot written to %s", folder)
    return folder


def commit_snapshot(spark: SparkSession, path: str, version: str) -> None:
    """Make a completely written version the current snapshot."""
    fs, commit = _fs(spark, f"{path}/_commits/{version}")
    if not fs.createNewFile(commit):
        raise OSError(f"could not commit {commit}")


def snapshot_rows(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of the current snapshot, or no rows (with ``schema``) when there is none yet."""
    folder = snapshot_folder(spark, path)
    if folder:
        return spark.read.parquet(folder)
    return spark.createDataFrame([], schema or T.StructType([]))
