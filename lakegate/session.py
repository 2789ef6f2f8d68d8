"""Session-level helpers: reading the named tables and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakegate-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakegate/{name}-{uuid.uuid4().hex[:12]}"


def bound_text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """From now on, hand Python functions at most ``rows`` rows at a time in this session.

    With whole documents, Spark's default of 10,000 rows makes batches of tens of
    megabytes, which every task holds several times outside the heap. A lower
    setting stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "0")) <= rows:
        spark.conf.set(setting, str(rows))
