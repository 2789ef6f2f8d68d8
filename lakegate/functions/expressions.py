"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The value written where a value is missing, and the columns the clean job fills.
DEFAULT_FILL_VALUE = "n/a"
DEFAULT_FILL_COLUMNS = ("state",)

_BIGINT_TEXT = r"^-?[0-9]{1,18}\z"
_DOUBLE_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_ALL_WHITE_SPACE = r"^\p{IsWhite_Space}+\z"


def col(name: str) -> Column:
    """A column by name, quoted so that dots and other characters resolve literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(c: Column) -> Column:
    """True when the value is NULL or exactly the empty string; never NULL. No trimming."""
    return F.coalesce(c == F.lit(""), F.lit(True))


def fill_missing_value(c: Column, value: str = DEFAULT_FILL_VALUE) -> Column:
    """The value, or ``value`` where it is missing (NULL or '')."""
    return F.when(is_missing(c), F.lit(value)).otherwise(c)


def is_blank(c: Column) -> Column:
    """True when the value is non-empty and every character is Unicode white space."""
    return F.coalesce(c.rlike(_ALL_WHITE_SPACE), F.lit(False))


def inferred_type_checks(c: Column) -> tuple[Column, Column]:
    """(looks like bigint, looks like double) for one string value; NULL stays NULL."""
    # Digits, signs and the point sort before the colon, letters after it: most text needs no pattern.
    may_be_number = c < F.lit(":")
    return may_be_number & c.rlike(_BIGINT_TEXT), may_be_number & c.rlike(_DOUBLE_TEXT)


def inferred_type(all_bigint: Column, all_double: Column, non_null: Column) -> Column:
    """Type name from aggregated checks: 'bigint', 'double' or 'string'."""
    return (
        F.when(non_null == 0, F.lit("string"))
        .when(all_bigint, F.lit("bigint"))
        .when(all_double, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def decoded_key(c: Column) -> Column:
    """An object key as sent in store events, URL-decoded: '+' is a space, %XX a byte of UTF-8."""
    return F.coalesce(F.try_url_decode(c), c)


def spark_identifier(c: Column) -> Column:
    """A name made safe for Spark SQL: lower-cased, then each character outside a-z, 0-9, '_' as '_'."""
    # The dotted capital I would become two characters.
    return F.regexp_replace(F.lower(F.translate(c, "İ", "i")), "[^a-z0-9_]", "_")


def lower_trim(c: Column) -> Column:
    """Lower-cased with Unicode white space trimmed at both ends."""
    return F.regexp_replace(F.lower(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def _cells(value: Column, data_type: T.DataType) -> list[Column]:
    """What tells a value from others, for hashes, which skip NULLs and take no maps."""
    inner: list[Column] = []
    if isinstance(data_type, T.StructType):
        inner = [cell for f in data_type.fields for cell in _cells(value[f.name], f.dataType)]
    elif isinstance(data_type, (T.ArrayType, T.MapType)):
        inner = [F.to_json(value, {"ignoreNullFields": "false"})]
    return [*(inner or [value]), value.isNull()]


def content_sum(schema: T.StructType) -> Column:
    """Aggregate: the row count and a checksum over all rows, repeats included, whatever their order."""
    row = F.xxhash64(*[cell for f in schema.fields for cell in _cells(col(f.name), f.dataType)])
    total = F.coalesce(F.sum(row.cast("decimal(28,0)")), F.lit(0))
    return F.concat_ws(":", F.count(F.lit(1)), total.cast("string"))
