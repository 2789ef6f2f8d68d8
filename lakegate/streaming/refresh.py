"""The whole workflow for every new upload arrival, with a durable record of each stage.

A micro-batch may hold many arrivals. Each starts a run of its own, but the runs
of a batch go through a stage together, in one distributed step:

1. crawl: new uploads of the raw folder are read for their columns, and the raw
   table's columns follow the files current at the last run;
2. clean: every version of the data file that a run reads gets a processed
   snapshot of its own, unless an earlier run left one;
3. register: the processed table shows the snapshot of the last run;
4. quality: each run is checked, and the last one that passes is published.

A stage is recorded when it ends. A batch that was stopped goes on at its first
stage without a record, and handled arrivals never run again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.operators import crawl, uploads
from lakegate.operators import events as ev
from lakegate.operators.clean import fill_missing
from lakegate.operators.scans import total_at, written
from lakegate.plans import crawling, incremental, workflow
from lakegate.sources import landed
from lakegate.sources.file_sets import CURRENT_SCHEMA, file_rows, replace_files
from lakegate.sources.files import path_exists, snapshot_folder, snapshot_rows, write_snapshot
from lakegate.streaming.sinks import batch_path, read_batches, write_batch_once

log = logging.getLogger(__name__)

STAGES = ("crawl_raw_folder", "clean_job", "register_processed_table", "quality_job")
#: A run: the arrival at its first receipt and the version of the data file current at its event time.
RUN_SCHEMA = "event_id string, event_time timestamp, received_at timestamp, file_id bigint"
#: What the check of a version found, and the columns of its header.
REPORT_SCHEMA = "file_id bigint, record_count bigint, violations array<struct<column_name: string, null_count: bigint>>, names array<string>"


class _Batch:
    """The runs of one micro-batch and the stages they go through."""

    def __init__(self, runs: DataFrame, files: DataFrame, lines: DataFrame, cfg: workflow.WorkflowConfig, state_root: str, batch_id: int):
        self.spark, self.runs, self.files, self.lines = runs.sparkSession, runs, files, lines
        self.cfg, self.root, self.batch_id = cfg, state_root, batch_id
        in_order = runs.orderBy(F.desc("received_at"), F.desc("event_id"))
        self.last = in_order.first()
        self.last_read = in_order.where("file_id IS NOT NULL").first()
        self.versions = landed.select_uploads(files, bucket=cfg.bucket, key=cfg.data_key).join(runs, "file_id", "left_semi")

    def crawl_raw_folder(self) -> DataFrame:
        """Rows of the raw folder at each run's time; its columns now are kept as a snapshot."""
        raw = landed.select_uploads(self.files, bucket=self.cfg.bucket, prefix=self.cfg.raw_prefix, suffix=".csv")
        facts = crawling.learn_uploads(raw, self.lines, f"{self.root}/crawled")
        counts = facts.where("column_name IS NULL").select("file_id", F.coalesce("n_values", F.lit(0)).alias("rows"))
        before = uploads.previous_versions(raw).join(counts.select(F.col("file_id").alias("previous_file_id"), F.col("rows").alias("replaced")), "previous_file_id", "left")
        changes = raw.join(counts, "file_id", "left").join(before.select("file_id", "replaced"), "file_id", "left")
        amount = F.coalesce("rows", F.lit(0)) - F.coalesce("replaced", F.lit(0))
        totals = total_at(changes.select(F.col("uploaded_at").alias("at"), amount.alias("amount")), self.runs.select(F.col("event_time").alias("at"), F.col("event_id").alias("probe")))
        current = landed.latest_versions(raw.where(F.col("uploaded_at") <= F.lit(self.last["event_time"])))
        table = current.select("file_id", F.lit(self.cfg.database).alias("database_name"), F.lit(self.cfg.raw_table_name).alias("table_name"))
        write_snapshot(crawl.crawled_columns(table, facts), f"{self.root}/raw_columns")
        return self.runs.join(totals, F.col("event_id") == F.col("probe")).select(
            "event_id", "received_at", F.lit("succeeded").alias("status"), F.lit(None).cast("long").alias("file_id"), F.col("total").alias("row_count")
        )

    def clean_job(self) -> DataFrame:
        """Rows of each run's version; every version not cleaned before gets its processed snapshot."""
        done = snapshot_rows(self.spark, f"{self.root}/cleaned/current", CURRENT_SCHEMA).select(F.col("object_key").cast("long").alias("file_id"))
        new = self.versions.join(done, "file_id", "left_anti")
        # Parsing goes through the text several times, so these versions are first taken out of all uploads' lines.
        text = written(landed.lines_of(self.lines, new))
        records = written(landed.parse_records(text).drop("record"))
        heads = written(landed.headers(landed.first_records(records)))
        data = landed.with_headers(records, heads).select(
            F.col("file_id").cast("string").alias("object_key"), "line_no", uploads.header_names().alias("names"), F.col("fields").alias("values")
        )
        names = heads.select("file_id", uploads.header_names().alias("names"))
        reports = uploads.violations_in(new, records).join(names, "file_id")
        write_batch_once(reports.select("file_id", "record_count", "violations", "names"), f"{self.root}/reports", self.batch_id)
        rows = uploads.spread_columns(data, names)
        filled = [c for c in self.cfg.fill_columns if c in rows.columns]
        replace_files(fill_missing(rows, filled, self.cfg.fill_value), new.select(F.col("file_id").cast("string").alias("object_key")), f"{self.root}/cleaned")
        if self.last_read:
            write_snapshot(self.cleaned(self.last_read["file_id"]), self.cfg.processed_path)
        return self._of_versions(F.lit("succeeded"))

    def register_processed_table(self) -> DataFrame:
        if snapshot_folder(self.spark, self.cfg.processed_path):
            workflow.register_processed(self.spark, self.cfg)
        return self._of_versions(F.lit("succeeded"))

    def quality_job(self) -> DataFrame:
        """Each run's verdict; the last version that passes replaces the curated snapshot."""
        verdict = self._of_versions(F.when(incremental.passed(), "succeeded").otherwise("failed"))
        last_pass = verdict.where("status = 'succeeded'").orderBy(F.desc("received_at"), F.desc("event_id")).first()
        if last_pass:
            write_snapshot(self.cleaned(last_pass["file_id"]), self.cfg.curated_path)
        return verdict

    def cleaned(self, file_id: int) -> DataFrame:
        """The clean rows of one version, with the columns of its own header in order."""
        names = self.reports().where(F.col("file_id") == file_id).select("names").first()
        if names is None:
            return self.spark.createDataFrame([], workflow.PROCESSED_SCHEMA)
        rows = file_rows(self.spark, f"{self.root}/cleaned").where(F.col("object_key") == str(file_id))
        return rows.select(*[uploads.col(n) if n in rows.columns else F.lit(None).cast("string").alias(n) for n in names["names"]])

    def reports(self) -> DataFrame:
        return version_reports(self.spark, self.root)

    def _of_versions(self, status) -> DataFrame:
        """Ledger columns of a stage that needs a version to read."""
        none_found = F.array().cast("array<struct<column_name: string, null_count: bigint>>")
        found = self.runs.join(self.reports(), "file_id", "left").withColumns(
            {"record_count": F.coalesce("record_count", F.lit(0)), "violations": F.coalesce("violations", none_found)}
        )
        read = F.col("file_id").isNotNull()
        return found.select("event_id", "received_at", F.when(read, status).alias("status"), "file_id", F.when(read, F.col("record_count")).alias("row_count"))


def version_reports(spark: SparkSession, state_root: str) -> DataFrame:
    """One report (REPORT_SCHEMA) per version of the data file that a run has read."""
    return read_batches(spark, f"{state_root}/reports", REPORT_SCHEMA).dropDuplicates(["file_id"])


def _ledger_root(state_root: str, stage_no: int) -> str:
    return f"{state_root}/ledger/{stage_no}-{STAGES[stage_no - 1]}"


def start_refresh_on_arrival(
    events: DataFrame,
    read_tables: Callable[[], tuple[DataFrame, DataFrame]],
    cfg: workflow.WorkflowConfig,
    state_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rerun the workflow for every new matching arrival, in order of receipt.

    A redelivered event counts once, at its first receipt. Its run reads the
    version of the data file current at the event's time; without one it fails at
    the clean job and changes nothing. ``read_tables`` opens the files and lines
    tables; each batch calls it, to see uploads that landed meanwhile.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, runs_root = batch.sparkSession, f"{state_root}/runs"
        files, lines = read_tables()
        if not path_exists(spark, batch_path(runs_root, batch_id)):
            handled = read_batches(spark, runs_root, RUN_SCHEMA, before=batch_id).select("event_id")
            new = incremental.first_arrivals(batch).join(handled, "event_id", "left_anti")
            versions = landed.select_uploads(files, bucket=cfg.bucket, key=cfg.data_key)
            found = incremental.latest_version_at(versions, new, "event_time")
            write_batch_once(found.select("event_id", "event_time", "received_at", "file_id"), runs_root, batch_id)
        runs = spark.read.schema(RUN_SCHEMA).parquet(batch_path(runs_root, batch_id))
        if runs.isEmpty():
            return
        stages = _Batch(runs, files, lines, cfg, state_root, batch_id)
        for stage_no, stage in enumerate(STAGES, 1):
            root = _ledger_root(state_root, stage_no)
            if not path_exists(spark, batch_path(root, batch_id)):
                write_batch_once(getattr(stages, stage)(), root, batch_id)
                log.info("batch %d: %s done", batch_id, stage)

    query = ev.match_arrivals(events, bucket=cfg.bucket).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (query.trigger(**trigger) if trigger else query).start()


def run_ledger(spark: SparkSession, state_root: str) -> DataFrame:
    """Every stage of every run: whether it succeeded, failed or did not run, the version it read and its rows."""
    recorded = "event_id string, received_at timestamp, status string, file_id bigint, row_count bigint"
    stages = [
        read_batches(spark, _ledger_root(state_root, no), recorded).select(
            "event_id",
            F.lit(no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            "received_at",
            F.coalesce("status", F.lit("failed" if stage == "clean_job" else "not_run")).alias("status"),
            "file_id",
            "row_count",
        )
        for no, stage in enumerate(STAGES, 1)
    ]
    ledger = stages[0]
    for stage in stages[1:]:
        ledger = ledger.unionByName(stage)
    return ledger


def run_reports(spark: SparkSession, state_root: str) -> DataFrame:
    """The quality report of every run: its version's records and the columns that hold NULLs."""
    return read_batches(spark, f"{state_root}/runs", RUN_SCHEMA).join(version_reports(spark, state_root), "file_id", "left")
