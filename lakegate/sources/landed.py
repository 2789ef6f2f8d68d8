"""Uploads of the landing zone, read from the tables that record them.

``landed_files`` has one row per uploaded object version; ``landed_lines`` has
the text of each upload, one row per physical line. This module picks current
versions and turns lines back into CSV records without sending any one upload
through a single task: a line's effect on the quoting state is computed where
the line is, states are found by a chunked prefix scan over the few lines that
hold quotes, and only records that span lines are regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.scans import automaton_states, running_last, stored, written
from lakegate.sources.csv_rules import BYTE_ORDER_MARK, clean_line, line_function, split_fields

# Lines per chunk of the quoting scan; a chunk is scanned by one task.
CHUNK_LINES = 1 << 16


def select_uploads(
    files: DataFrame,
    bucket: str | None = None,
    key: str | None = None,
    prefix: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Uploads filtered by bucket, exact key, key prefix and key suffix (all case-sensitive)."""
    cond = F.lit(True)
    if bucket is not None:
        cond = cond & (F.col("bucket") == bucket)
    if key is not None:
        cond = cond & (F.col("object_key") == key)
    if prefix is not None:
        cond = cond & F.col("object_key").startswith(prefix)
    if suffix is not None:
        cond = cond & F.col("object_key").endswith(suffix)
    return files.where(cond)


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per (bucket, object_key): its newest upload and how often it was uploaded.

    Newest is the latest ``uploaded_at``, ties going to the larger ``file_id``.
    A partial aggregate, so a key with many versions is combined map-side.
    """
    newest = F.max_by(
        F.struct("file_id", "uploaded_at", "etag"), F.struct("uploaded_at", "file_id")
    )
    return files.groupBy("bucket", "object_key").agg(
        newest.alias("_n"),
        F.count(F.lit(1)).alias("versions"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    ).select(
        "bucket",
        "object_key",
        F.col("_n.file_id").alias("file_id"),
        F.col("_n.uploaded_at").alias("uploaded_at"),
        F.col("_n.etag").alias("etag"),
        "versions",
        "first_uploaded_at",
    )


def current_uploads(
    files: DataFrame,
    bucket: str | None = None,
    key: str | None = None,
    prefix: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """The current version of every selected object: file_id, bucket, object_key, uploaded_at, etag."""
    chosen = select_uploads(files, bucket, key, prefix, suffix)
    return latest_versions(chosen).select("file_id", "bucket", "object_key", "uploaded_at", "etag")


def lines_of(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The lines of the given uploads."""
    return lines.join(uploads.select("file_id").distinct(), "file_id", "left_semi").select(lines.columns)


def clean_lines(lines: DataFrame) -> DataFrame:
    """file_id, line_no, text without the leading byte-order mark and each line's final CR."""
    return lines.select(
        "file_id", "line_no", clean_line(F.col("text"), F.col("line_no")).alias("text")
    )


def _record_spans(clean: DataFrame, chunk_lines: int) -> DataFrame:
    """(file_id, line_no, _rec_start) for every line of a record that spans lines.

    The scans below read their input several times, so the lines' effects and
    then the few changes of state are stored: the text is gone through once.
    Only uploads with a line that can open a quote take part in them.
    """
    flip, const = line_function(F.col("text"))
    quoted = written(
        clean.where(F.col("text").contains('"')).select("file_id", "line_no", flip.alias("_flip"), const.alias("_const"))
    )
    # Written, so that Spark knows how few they are and need not gather each upload's lines in one task to join them.
    opening = written(quoted.where((F.col("_flip") == 1) | (F.col("_const") == 1)).select("file_id").distinct())
    states = automaton_states(quoted.join(opening, "file_id", "left_semi"), "file_id", "line_no", chunk_lines)
    # Lines where the state changes: an opener starts a multi-line record, a closer ends it.
    transitions = stored(
        states.where(F.col("_state_before") != F.col("_state_after")).select(
            "file_id",
            "line_no",
            F.when(F.col("_state_after") == 1, F.col("line_no")).alias("_opener"),
        )
    )
    paired = stored(
        running_last(
            transitions, "file_id", "line_no", "_opener", "_open",
            F.floor(F.col("line_no") / F.lit(chunk_lines)),
        )
    )
    closed = paired.where(F.col("_opener").isNull()).select(
        "file_id", F.col("_open").alias("_start"), F.col("line_no").alias("_end")
    )
    openers = paired.where(F.col("_opener").isNotNull()).select("file_id", F.col("line_no").alias("_start"))
    unclosed = openers.join(closed, ["file_id", "_start"], "left_anti")
    last_line = clean.groupBy("file_id").agg(F.max("line_no").alias("_end"))
    spans = closed.withColumn("_unclosed", F.lit(False)).unionByName(
        unclosed.join(last_line, "file_id").withColumn("_unclosed", F.lit(True))
    )
    return spans.select(
        "file_id",
        F.col("_start").alias("_rec_start"),
        "_unclosed",
        F.explode(F.sequence(F.col("_start"), F.col("_end"))).alias("line_no"),
    )


def parse_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """CSV records of uploads given as lines.

    Returns file_id, line_no (the record's first line), record (its text, lines
    joined by LF) and fields (array of values, NULL for empty). Blank records
    are skipped; a header is an ordinary record here.
    """
    clean = clean_lines(lines)
    spans = stored(_record_spans(clean, chunk_lines))
    tagged = clean.join(spans, ["file_id", "line_no"], "left")
    single = tagged.where(F.col("_rec_start").isNull() & (F.col("text") != "")).select(
        "file_id", "line_no", F.col("text").alias("record")
    )
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    multi = (
        tagged.where(F.col("_rec_start").isNotNull())
        .groupBy("file_id", "_rec_start")
        .agg(
            F.array_join(F.transform(ordered, lambda x: x["text"]), "\n").alias("_joined"),
            F.max("_unclosed").alias("_unclosed"),
        )
        # A quote left open at the end of the upload keeps the final line feed.
        .select(
            "file_id",
            "_rec_start",
            F.when(F.col("_unclosed"), F.concat("_joined", F.lit("\n"))).otherwise(F.col("_joined")).alias("record"),
        )
        .withColumnRenamed("_rec_start", "line_no")
    )
    records = single.unionByName(multi)
    return records.withColumn("fields", split_fields(F.col("record")))


def headers(records: DataFrame) -> DataFrame:
    """The first record of each upload: file_id, header_line, header_fields."""
    first = F.min_by(F.struct("line_no", "fields"), F.col("line_no"))
    return records.groupBy("file_id").agg(first.alias("_h")).select(
        "file_id",
        F.col("_h.line_no").alias("header_line"),
        F.col("_h.fields").alias("header_fields"),
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Where the first record of each upload starts, from its lines: file_id, header_line."""
    return clean_lines(lines).where("text != ''").groupBy("file_id").agg(F.min("line_no").alias("header_line"))


def first_records(records: DataFrame) -> DataFrame:
    """The first record of each upload, from stored records: found by line number, before any text is read."""
    first = written(records.groupBy("file_id").agg(F.min("line_no").alias("line_no")))
    return records.join(first, ["file_id", "line_no"])


def with_headers(records: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Data records (those after the header) with their upload's header columns attached."""
    if header_table is None:
        header_table = headers(records)
    return records.join(header_table, "file_id").where(F.col("line_no") > F.col("header_line"))


def line_layout(lines: DataFrame) -> DataFrame:
    """Per upload with lines: has_bom, crlf, header (line 1 cleaned) and line_count."""
    first = F.col("line_no") == 1
    return lines.groupBy("file_id").agg(
        F.max(F.when(first, F.col("text").startswith(BYTE_ORDER_MARK))).alias("has_bom"),
        F.min(F.col("text").endswith("\r")).alias("crlf"),
        F.max(F.when(first, clean_line(F.col("text"), F.col("line_no")))).alias("header"),
        F.count(F.lit(1)).alias("line_count"),
    )
