"""Column expressions that clean single impression fields.

Each function maps a Column to a Column and stays inside Spark's generated code:
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_element(size: Column, position: int) -> Column:
    """Element `position` (from 0) of the size array; a null array, a missing or a
    null element gives 0. `get` returns null out of bounds instead of failing."""
    return F.coalesce(F.get(size, position), F.lit(0).cast("bigint"))


def clean_type(type_: Column) -> Column:
    """Null and exactly 'CLICK' become the text '4'; every other value passes."""
    return F.when(type_.isNull() | (type_ == F.lit("CLICK")), F.lit("4")).otherwise(type_)


def normalize_os(os_: Column) -> Column:
    """Upper-case; white space and nulls are kept."""
    return F.upper(os_)


def fill_bidfloor(bidfloor: Column) -> Column:
    """Null becomes 0.0; NaN and negative values pass (unlike fillna, which also
    replaces NaN)."""
    return F.coalesce(bidfloor, F.lit(0.0))


def label_to_int(label: Column) -> Column:
    """True becomes 1; false and null (unlabelled) become 0."""
    return F.when(label, F.lit(1)).otherwise(F.lit(0))


def label_to_double(label: Column) -> Column:
    """1 becomes 1.0; every other value, null included, 0.0."""
    return F.when(label == F.lit(1), F.lit(1.0)).otherwise(F.lit(0.0))


def is_value(column: Column, value: str) -> Column:
    """1 when the column equals `value` exactly (case-sensitive), else 0."""
    return F.when(column == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def render_array(array: Column) -> Column:
    """Render an array as '[a,b]' with no spaces; a null element renders as null and a
    null array stays null. (A plain cast to string would add spaces.)"""
    body = F.array_join(array.cast("array<string>"), ",", "null")
    return F.when(array.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), body, F.lit("]"))
    )


def empty_after_trim(text: Column) -> Column:
    """True when the text is null or only white space."""
    return text.isNull() | (F.regexp_replace(text, r"^\s+|\s+$", "") == F.lit(""))
