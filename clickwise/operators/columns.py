"""Column-level table operations: pad, drop, keep, check and identify rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.schema import IMPRESSION_COLUMNS, IMPRESSION_TYPES


def ensure_columns(df: DataFrame, names: Sequence[str] = IMPRESSION_COLUMNS,
                   types: Mapping[str, T.DataType] = IMPRESSION_TYPES) -> DataFrame:
    """Add every name in `names` that the table lacks as an all-null column of its
    declared type (text when undeclared). Names match case-sensitively; existing
    columns are left alone. Columns come out in the order of `names`, followed by any
    other columns of the table."""
    present = set(df.columns)
    missing = {
        n: F.lit(None).cast(types.get(n, T.StringType())) for n in names if n not in present
    }
    if missing:
        df = df.withColumns(missing)
    ordered = list(dict.fromkeys(names))
    extras = [c for c in df.columns if c not in set(ordered)]
    return df.select(*[F.col(f"`{c}`") for c in ordered + extras])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; a name that is not a column (case-sensitive) is an
    error naming it."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown column(s): {', '.join(unknown)}")
    dropped = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped])


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the table's own order; unknown names
    are ignored."""
    wanted = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def require_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Check that columns hold no null, failing the query with an error naming the
    column when a row holds one. The check runs inside the projection, so it costs no
    extra pass; a column whose expression cannot yield null (such as a coalesce with
    a literal, as cleaning produces) stays typed non-nullable."""
    for n in names:
        if n not in df.columns:
            raise ValueError(f"unknown column: {n}")
    checked = {
        n: F.coalesce(F.col(f"`{n}`"), F.raise_error(F.lit(f"column {n} holds a null value")))
        for n in names
    }
    return df.withColumns(checked)


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique, non-null 64-bit id. Ids are unique within one evaluation of
    the plan; they are not consecutive."""
    return df.select(F.monotonically_increasing_id().alias(name), "*")
