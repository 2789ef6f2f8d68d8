"""Cleaning transforms: flag and fill missing values, in place and lazily."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.expressions import (
    DEFAULT_FILL_COLUMNS,
    DEFAULT_FILL_VALUE,
    col,
    fill_missing_value,
    is_missing,
)


def _resolve(df: DataFrame, name: str) -> str | None:
    """The schema's spelling of ``name`` (matched case-insensitively), or None."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def fill_missing(
    df: DataFrame, columns: Sequence[str] = DEFAULT_FILL_COLUMNS, value: str = DEFAULT_FILL_VALUE
) -> DataFrame:
    """Replace NULL or '' with ``value`` in the given string columns.

    Other columns, the column order and the row count are unchanged; names
    resolve case-insensitively and columns the input lacks are ignored.
    Filling twice gives the same result as filling once.
    """
    targets = {}
    for name in columns:
        real = _resolve(df, name)
        if real is None:
            continue
        if not isinstance(df.schema[real].dataType, T.StringType):
            raise TypeError(f"column {real} is not a string column; cannot fill it with {value!r}")
        targets[real] = fill_missing_value(col(real), value)
    if not targets:
        return df
    return df.select(*[targets[c].alias(c) if c in targets else col(c) for c in df.columns])


def missing_flags(df: DataFrame, column: str = "state", keep: Sequence[str] = ("id",)) -> DataFrame:
    """The kept columns, the column itself and ``{column}_missing`` (NULL or '')."""
    return df.select(*[col(k) for k in keep], col(column), is_missing(col(column)).alias(f"{column}_missing"))
