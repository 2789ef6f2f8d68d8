"""Operators over parsed uploads: layouts, per-upload profiles, schemas and header checks.

Inputs are the records of :func:`lakegate.sources.landed.parse_records`.
Per-column work explodes each record over its header's positions and
aggregates by (file_id, position); the aggregates combine map-side, so one
large upload is spread over all tasks rather than collected in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions.expressions import (
    col,
    inferred_type,
    inferred_type_checks,
    lower_trim,
)
from lakegate.operators.scans import in_ranges, running_last, stored, written
from lakegate.sources import landed

# The columns a city file must name in its header to be read by name.
REQUIRED_COLUMNS = ("id", "country", "city")
# The columns of the processed city table, in order.
CITY_COLUMNS = ("id", "country", "state", "city", "population")


def header_columns(header_table: DataFrame, normalize=F.lower) -> DataFrame:
    """(file_id, position, column_name, first) for every header field; ``first`` marks a name's first use."""
    cols = header_table.select(
        "file_id", F.posexplode("header_fields").alias("_p", "_name")
    ).select("file_id", (F.col("_p") + 1).alias("position"), normalize(F.col("_name")).alias("column_name"))
    firsts = cols.groupBy(F.col("file_id").alias("_file"), F.col("column_name").alias("_named")).agg(
        F.min("position").alias("_firstpos")
    )
    # Null-safe, so that a column without a name is kept and checked too.
    same = (F.col("file_id") == F.col("_file")) & F.col("column_name").eqNullSafe(F.col("_named"))
    return cols.join(firsts, same, "left").select(
        "file_id",
        "position",
        "column_name",
        F.coalesce(F.col("position") == F.col("_firstpos"), F.lit(False)).alias("first"),
    )


def _values_by_position(data: DataFrame) -> DataFrame:
    """(file_id, position, value) for every data record and header position (short records padded)."""
    positions = F.sequence(F.lit(1), F.greatest(F.size("header_fields"), F.lit(1)))
    vals = F.transform(positions, lambda i: F.struct(i.alias("p"), F.try_element_at("fields", i).alias("v")))
    return data.where(F.size("header_fields") > 0).select(
        "file_id", F.inline(vals).alias("position", "value")
    )


def file_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: byte-order mark, CRLF endings, header text and width, record and line counts."""
    layout = landed.line_layout(lines)
    records = stored(landed.parse_records(lines))
    heads = landed.headers(records).select("file_id", F.size("header_fields").alias("_hf"))
    counts = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("_records"))
    return (
        files.select("file_id", "bucket", "object_key")
        .join(layout, "file_id", "left")
        .join(heads, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "bucket",
            "object_key",
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("crlf", F.lit(False)).alias("crlf"),
            "header",
            F.coalesce("_hf", F.lit(0)).cast("int").alias("header_fields"),
            F.coalesce(F.col("_records") - 1, F.lit(0)).cast("bigint").alias("record_count"),
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        )
    )


def header_variants(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header lines (exact text) with their upload count and first/last upload time."""
    first_lines = landed.clean_lines(lines.where(F.col("line_no") == 1)).select(
        "file_id", F.col("text").alias("header")
    )
    return (
        first_lines.join(files.select("file_id", "uploaded_at"), "file_id")
        .groupBy("header")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )


def csv_uploads(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Every version in every bucket whose key ends with ``suffix`` (case-sensitive)."""
    return files.where(F.col("object_key").endswith(suffix))


def malformed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data records of CSV uploads whose field count differs from their header's."""
    chosen = landed.lines_of(lines, csv_uploads(files))
    data = landed.with_headers(landed.parse_records(chosen))
    return data.select(
        "file_id",
        "line_no",
        F.size("fields").cast("int").alias("field_count"),
        F.size("header_fields").cast("int").alias("expected_fields"),
    ).where(F.col("field_count") != F.col("expected_fields"))


def _per_file_column_nulls(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(columns, per-position NULL counts, per-file record counts) of uploads given as stored records."""
    heads = written(landed.headers(landed.first_records(records)))
    data = landed.with_headers(records, heads)
    nulls = (
        _values_by_position(data)
        .groupBy("file_id", "position")
        .agg(F.count_if(F.col("value").isNull()).alias("null_count"))
    )
    counts = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("record_count"))
    return header_columns(heads), nulls, counts


def null_profile_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV upload and header column (first use of a name): records and NULL fields."""
    chosen = landed.lines_of(lines, csv_uploads(files))
    cols, nulls, counts = _per_file_column_nulls(written(landed.parse_records(chosen).drop("record")))
    return (
        cols.where("first")
        .join(nulls, ["file_id", "position"], "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "column_name",
            F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        )
    )


def gate_by_file(uploads: DataFrame, lines: DataFrame, fill_column: str = "state") -> DataFrame:
    """Per upload with lines: records, values the fill replaces, columns still NULL, passed."""
    violations = F.transform("violations", lambda v: v["column_name"]).alias("failed_columns")
    return violations_by_file(uploads, lines, fill_column).select(
        "file_id", "object_key", "record_count", "filled_count", violations, (F.size("violations") == 0).alias("passed")
    )


def violations_by_file(uploads: DataFrame, lines: DataFrame, fill_column: str = "state") -> DataFrame:
    """Per upload with lines: records, values the fill replaces, and the columns still NULL with their counts."""
    return violations_in(uploads, written(landed.parse_records(landed.lines_of(lines, uploads)).drop("record")), fill_column)


def violations_in(uploads: DataFrame, records: DataFrame, fill_column: str = "state") -> DataFrame:
    """:func:`violations_by_file` from the uploads' stored records."""
    cols, nulls, counts = _per_file_column_nulls(records)
    per_col = (
        cols.where("first")
        .join(nulls, ["file_id", "position"], "left")
        .select(
            "file_id",
            "position",
            "column_name",
            F.coalesce("null_count", F.lit(0)).alias("null_count"),
        )
    )
    is_fill = F.col("column_name").eqNullSafe(fill_column)
    per_file = per_col.groupBy("file_id").agg(
        F.sum(F.when(is_fill, F.col("null_count")).otherwise(0)).alias("filled_count"),
        F.array_sort(
            F.collect_list(F.when(~is_fill & (F.col("null_count") > 0), F.struct("position", "column_name", "null_count")))
        ).alias("_failed"),
    )
    return (
        uploads.select("file_id", "object_key")
        .join(per_file, "file_id")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "object_key",
            F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
            F.coalesce("filled_count", F.lit(0)).cast("bigint").alias("filled_count"),
            F.transform(
                "_failed",
                lambda s: F.struct(s["column_name"].alias("column_name"), s["null_count"].cast("bigint").alias("null_count")),
            ).alias("violations"),
        )
    )


def quality_gate_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The State fill and the not-null gate on every CSV upload separately."""
    return gate_by_file(csv_uploads(files), lines)


def upload_schemas(lines: DataFrame) -> DataFrame:
    """Inferred schema of each upload: file_id, position, column_name (lower-cased), data_type, first."""
    records = stored(landed.parse_records(lines))
    heads = stored(landed.headers(records))
    data = landed.with_headers(records, heads)
    is_big, is_dbl = inferred_type_checks(F.col("value"))
    types = (
        _values_by_position(data)
        .groupBy("file_id", "position")
        .agg(
            F.count("value").alias("_nn"),
            F.bool_and(is_big).alias("_big"),
            F.bool_and(is_dbl).alias("_dbl"),
        )
    )
    return (
        header_columns(heads)
        .join(types, ["file_id", "position"], "left")
        .select(
            "file_id",
            F.col("position").cast("int").alias("position"),
            "column_name",
            inferred_type(F.col("_big"), F.col("_dbl"), F.coalesce("_nn", F.lit(0))).alias("data_type"),
            "first",
        )
    )


def schema_discovery(lines_of_one_file: DataFrame) -> DataFrame:
    """position, column_name, data_type of one upload (every header column, in order)."""
    return upload_schemas(lines_of_one_file).select("position", "column_name", "data_type")


def previous_versions(files: DataFrame) -> DataFrame:
    """file_id and previous_file_id (the object's upload just before it, by uploaded_at then file_id).

    A chunked ordered scan: each upload contributes a probe placed just before
    its own value, so the last value seen by the probe is the previous upload.
    Chunks are ranges of about equal row counts, so an object with a long history is spread over tasks.
    """
    base = files.select(F.struct("bucket", "object_key").alias("_k"), "file_id", "uploaded_at")

    def rows(order: int, value: F.Column, probe: F.Column) -> DataFrame:
        return base.select(
            "_k",
            F.struct("uploaded_at", "file_id", F.lit(order).alias("o")).alias("_pos"),
            value.cast("bigint").alias("_v"),
            probe.cast("bigint").alias("_probe"),
        )

    both = rows(0, F.lit(None), F.col("file_id")).unionByName(rows(1, F.col("file_id"), F.lit(None)))
    scanned = running_last(in_ranges(both, "_k", "_pos"), "_k", "_pos", "_v", "_prev", F.col("_range"))
    return scanned.where(F.col("_probe").isNotNull()).select(
        F.col("_probe").alias("file_id"), F.col("_prev").alias("previous_file_id")
    )


def schema_drift_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Added, dropped and retyped columns between consecutive uploads of each object."""
    pairs = (
        files.select("bucket", "object_key", "file_id", "uploaded_at")
        .join(previous_versions(files), "file_id")
        .where(F.col("previous_file_id").isNotNull())
    )
    schemas = upload_schemas(lines).where("first").select("file_id", "column_name", "data_type")
    new = schemas.join(pairs.select("file_id"), "file_id").select(
        "file_id", "column_name", F.col("data_type").alias("new_type")
    )
    old = schemas.join(
        pairs.select("file_id", "previous_file_id"), schemas["file_id"] == pairs["previous_file_id"]
    ).select(pairs["file_id"].alias("file_id"), "column_name", F.col("data_type").alias("old_type"))
    diff = new.join(old, ["file_id", "column_name"], "full_outer").select(
        "file_id",
        "column_name",
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("dropped"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
        .alias("change"),
        "old_type",
        "new_type",
    ).where(F.col("change").isNotNull())
    return diff.join(pairs, "file_id").select(
        "bucket", "object_key", "file_id", "previous_file_id", "uploaded_at",
        "column_name", "change", "old_type", "new_type",
    )


def compare_columns(declared: DataFrame, discovered: DataFrame) -> DataFrame:
    """column_name, change, old_type, new_type between declared and discovered (name, type) rows."""
    d = declared.select("column_name", F.col("data_type").alias("old_type"))
    n = discovered.select("column_name", F.col("data_type").alias("new_type"))
    return (
        d.join(n, "column_name", "full_outer")
        .select(
            "column_name",
            F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), F.lit("added"))
            .when(F.col("new_type").isNull() & F.col("old_type").isNotNull(), F.lit("dropped"))
            .when(F.lower("old_type") != F.lower("new_type"), F.lit("retyped"))
            .alias("change"),
            "old_type",
            "new_type",
        )
        .where(F.col("change").isNotNull())
    )


def header_mismatches(uploads: DataFrame, lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Uploads whose header names (lower-cased, trimmed) differ from ``expected``, with the kind of difference."""
    chosen = landed.lines_of(lines, uploads)
    heads = landed.headers(landed.parse_records(chosen))
    first_line = landed.clean_lines(chosen.where(F.col("line_no") == 1)).select(
        "file_id", F.col("text").alias("header")
    )
    exp = F.array(*[F.lit(e) for e in expected]) if expected else F.array().cast("array<string>")
    names = F.transform("header_fields", lambda x: lower_trim(x))
    problem = (
        F.when(F.array_sort(F.col("_names")) == F.array_sort(exp), F.lit("reordered"))
        .when(F.size(F.array_except(exp, F.col("_names"))) > 0, F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return (
        heads.select("file_id", names.alias("_names"))
        .where(~F.coalesce(F.col("_names") == exp, F.lit(False)))
        .join(uploads.select("file_id", "object_key"), "file_id")
        .join(first_line, "file_id", "left")
        .select("file_id", "object_key", "header", problem.alias("problem"))
    )


def field_named(names: str, name: str) -> F.Column:
    """The record's value under header name ``name`` (first use), NULL when absent or short."""
    pos = F.array_position(names, name).cast("int")
    return F.when(pos > 0, F.try_element_at("fields", F.greatest(pos, F.lit(1))))


def dialect_rows(uploads: DataFrame, lines: DataFrame | ParsedUploads, columns: Sequence[str] = CITY_COLUMNS,
                 required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Records of many uploads aligned by header name, and the uploads skipped for their header.

    Each upload's header names are lower-cased and trimmed. An upload whose
    names lack a required column or repeat a name gives no rows; it is listed
    in the second result. Other names are ignored; a missing column is NULL.
    """
    data, skipped = _records_by_name(uploads, lines, required)
    return data.select("file_id", "line_no", "object_key", *[field_named("_names", c).alias(c) for c in columns]), skipped


def judged_rows(uploads: DataFrame, lines: DataFrame, filled: str = "state", columns: Sequence[str] = CITY_COLUMNS,
                required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """:func:`dialect_rows` with the ``problems`` of each record, an empty array for a sound one.

    Problems are the names of the header columns that are NULL in the record, in
    header order and apart from ``filled``, then 'field_count' when the record
    has more or fewer fields than the header.
    """
    data, skipped = _records_by_name(uploads, lines, required)
    fields = F.transform(
        "_names", lambda name, i: F.struct(name.alias("name"), F.try_element_at("fields", i + 1).alias("value"))
    )
    missing = F.filter(fields, lambda f: f["value"].isNull() & ~f["name"].eqNullSafe(F.lit(filled)))
    uneven = F.when(F.size("fields") != F.size("_names"), F.array(F.lit("field_count")))
    problems = F.concat(
        F.transform(missing, lambda f: f["name"]), F.coalesce(uneven, F.array().cast("array<string>"))
    )
    return data.select(
        "file_id", "line_no", "object_key", *[field_named("_names", c).alias(c) for c in columns], problems.alias("problems")
    ), skipped


def _records_by_name(uploads: DataFrame, lines: DataFrame | ParsedUploads, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Data records with their upload's header names (_names), and the uploads skipped for their header."""
    data, heads = records_by_name(uploads, lines, required)
    return data, heads.where(~F.col("_usable")).select("file_id", "object_key")


class ParsedUploads(NamedTuple):
    """All records of some uploads, and the header of each. Jobs that take ``lines`` by name take this too, and then parse nothing."""

    records: DataFrame
    headers: DataFrame


def parse_uploads(uploads: DataFrame, lines: DataFrame) -> ParsedUploads:
    """The uploads' records, stored, so that several jobs on these uploads or on a part of them can share them."""
    chosen = landed.lines_of(lines, written(uploads.select("file_id")))
    records = written(landed.parse_records(chosen).drop("record"))
    return ParsedUploads(records, landed.headers(landed.first_records(records)))


def records_by_name(uploads: DataFrame, lines: DataFrame | ParsedUploads, required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Data records of uploads that can be read by name, and every upload's header with its _names and whether it is _usable."""
    records, heads = records_and_headers(uploads, lines, required)
    return records.join(heads.where("_usable"), "file_id").where(F.col("line_no") > F.col("header_line")), heads


def records_and_headers(
    uploads: DataFrame, lines: DataFrame | ParsedUploads, required: Sequence[str] = REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """All records of the uploads, headers included, and every upload's header as in :func:`records_by_name`.

    Records given as ParsedUploads come back as they are, with those of other uploads; only the headers are chosen.
    """
    parsed = lines if isinstance(lines, ParsedUploads) else parse_uploads(uploads, lines)
    return parsed.records, named_headers(parsed.headers, uploads, required)


def named_headers(header_table: DataFrame, uploads: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Each upload's header with its names (_names) and whether they can be read by name (_usable)."""
    names = F.transform("header_fields", lambda x: lower_trim(x))
    heads = header_table.withColumn("_names", names)
    usable = F.forall(F.array(*[F.lit(r) for r in required]), lambda r: F.array_contains("_names", r)) & (
        F.size(F.array_distinct(F.filter("_names", lambda x: x.isNotNull())))
        == F.size(F.filter("_names", lambda x: x.isNotNull()))
    )
    # The object key rides in the per-upload header table, so records join only a broadcast side.
    heads = heads.withColumn("_usable", F.coalesce(usable, F.lit(False))).join(
        uploads.select("file_id", "object_key"), "file_id"
    )
    return written(heads)


def header_names(header_fields: str = "header_fields") -> F.Column:
    """Column names from a header: lower-cased, ``_c<place>`` for unnamed fields, a place added to repeats."""
    names = F.transform(header_fields, lambda n, i: F.coalesce(F.lower(n), F.concat(F.lit("_c"), i.cast("string"))))
    return F.transform(names, lambda n, i: F.when(F.array_position(names, n) == i + 1, n).otherwise(F.concat(n, F.lit("_"), (i + 1).cast("string"))))


def spread_columns(values: DataFrame, headers: DataFrame, keep: Sequence[str] = ("object_key", "line_no")) -> DataFrame:
    """Rows of many files, given as arrays ``names`` and ``values``, in one table with a column for every name.

    ``headers`` has the ``names`` of each file once. A file that lacks a name has NULL there. Only the names reach the driver.
    """
    names = headers.select(F.explode("names").alias("name")).distinct().orderBy("name").collect()
    at = lambda name: F.array_position("names", name).cast("int")
    return values.select(
        *keep, *[F.when(at(r.name) > 0, F.try_element_at("values", F.greatest(at(r.name), F.lit(1)))).alias(r.name) for r in names if r.name not in keep]
    )


def folder_table(uploads: DataFrame, lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every record of many uploads as one table, with the column types its values allow.

    The columns are all names in the uploads' headers, by their usual place. An
    upload whose header lacks a required name or repeats one is read by position
    from its first record on, as a table over the files would read it. Only the
    column names and types reach the driver.
    """
    records, heads = records_and_headers(uploads, lines, required)
    places = heads.where("_usable").select(F.posexplode("_names").alias("place", "name")).where("name IS NOT NULL")
    found = places.groupBy("name").agg(F.mode("place", True).alias("place")).orderBy("place", "name").collect()
    names = [r["name"] for r in found] or list(CITY_COLUMNS)
    rows = records.join(heads, "file_id").where(~F.col("_usable") | (F.col("line_no") > F.col("header_line")))
    values = [
        F.when(F.col("_usable"), field_named("_names", name)).otherwise(F.try_element_at("fields", F.lit(i + 1))).alias(name)
        for i, name in enumerate(names)
    ]
    table = stored(rows.select(*values))
    checks = [(*inferred_type_checks(col(name)), col(name)) for name in names]
    types = table.agg(
        *[inferred_type(F.bool_and(big), F.bool_and(double), F.count(value)).alias(f"t{i}") for i, (big, double, value) in enumerate(checks)]
    ).first()
    return table.select(*[col(name).cast(types[i]).alias(name) for i, name in enumerate(names)])
