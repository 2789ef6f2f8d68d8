"""Sets of snapshots, one per file, that one distributed job replaces together.

Each run writes the rows of its files into a folder of its own. Small files share
a Parquet file there, so the number of Parquet files follows the amount of data, not
the number of files. Each is in order of file and line, which lets a reader of one file skip the others.
A small table names the run that each file's current rows are from; it is itself
a snapshot, so all files of a run appear at once and files that it leaves out
keep their earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.scans import stored
from lakegate.sources.files import path_exists, snapshot_rows, write_snapshot

CURRENT_SCHEMA = "object_key string, run string"


def replace_files(rows: DataFrame, keys: DataFrame, path: str) -> None:
    """Replace the snapshots of all files in ``keys`` by their ``rows``; other files stay as they are.

    ``rows`` has object_key and line_no, which orders them and is kept. A file without rows has an empty snapshot.
    """
    spark, run = rows.sparkSession, f"run{uuid.uuid4().hex[:12]}"
    keys = stored(keys.select("object_key").distinct())
    # Small files share a task and a large one is split over several. Unlike ranges, this needs no look at the rows beforehand.
    dealt = rows.hint("rebalance", "object_key").sortWithinPartitions("object_key", "line_no")
    dealt.write.parquet(f"{path}/rows/run={run}")
    kept = snapshot_rows(spark, f"{path}/current", CURRENT_SCHEMA).join(keys, "object_key", "left_anti")
    write_snapshot(kept.unionByName(keys.withColumn("run", F.lit(run))), f"{path}/current")


def file_rows(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of all files, with every column that one of them has."""
    current = snapshot_rows(spark, f"{path}/current", CURRENT_SCHEMA)
    if not path_exists(spark, f"{path}/rows"):
        return current.drop("run")
    rows = spark.read.option("mergeSchema", "true").parquet(f"{path}/rows")
    return rows.join(current, ["run", "object_key"], "left_semi").drop("run")
