"""Streaming jobs over the upload stream: clean and gate every upload as it lands.

The stream carries upload records (one per object version); each
micro-batch joins its uploads with the landed lines (a static table),
parses them and appends the result once per batch, so the output is
exactly-once across restarts whatever the micro-batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.functions.expressions import DEFAULT_FILL_VALUE
from lakegate.operators import uploads
from lakegate.plans import incremental
from lakegate.streaming.sinks import read_batches, write_batch_once

GATE_SCHEMA = (
    "file_id bigint, object_key string, record_count bigint, filled_count bigint, "
    "failed_columns array<string>, passed boolean"
)


def _selected(stream: DataFrame, bucket: str, prefix: str) -> DataFrame:
    key = F.col("object_key")
    return stream.where((F.col("bucket") == bucket) & key.startswith(prefix) & key.endswith(".csv"))


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_landing_clean(
    upload_stream: DataFrame,
    read_lines: Callable[[], DataFrame],
    output_root: str,
    checkpoint: str,
    bucket: str = "geo-lake-raw",
    prefix: str = "city-data/",
    fill_value: str = DEFAULT_FILL_VALUE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the filled rows of every landing CSV upload, each upload once.

    ``read_lines`` opens the lines table; each batch calls it, to see lines that landed meanwhile.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(incremental.clean_uploads(batch, read_lines(), fill_value), output_root, batch_id)

    writer = _selected(upload_stream, bucket, prefix).writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger)


def landing_clean_output(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, output_root, incremental.BOOKMARK_SCHEMA)


def start_landing_gate(
    upload_stream: DataFrame,
    read_lines: Callable[[], DataFrame],
    output_root: str,
    checkpoint: str,
    bucket: str = "geo-lake-raw",
    prefix: str = "city-data/",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report, once per landing CSV upload, whether its filled rows pass the not-null gate."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(uploads.gate_by_file(batch, read_lines()), output_root, batch_id)

    writer = _selected(upload_stream, bucket, prefix).writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger)


def landing_gate_output(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, output_root, GATE_SCHEMA)
