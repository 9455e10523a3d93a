"""Cleaning raw impressions into the typed, filled columns the encoder reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.operators.columns import ensure_columns


def clean_impressions(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One output row per input row: `os` upper-cased, `type` with null and 'CLICK'
    mapped to '4', `bidfloor` null filled with 0.0, `label` as 0/1, `size` split into
    `size0`/`size1`, `timestamp` dropped; the other fields pass unchanged. Missing
    impression fields are added as typed nulls first. Columns named in `carry` are
    passed through after the cleaned ones.

    Everything is one projection, so Catalyst prunes the scan to the fields used.
    """
    df = ensure_columns(df)
    col = F.col
    return df.select(
        col("impid"),
        col("appOrSite"),
        C.fill_bidfloor(col("bidfloor")).alias("bidfloor"),
        col("city"),
        col("exchange"),
        col("interests"),
        C.label_to_int(col("label")).alias("label"),
        col("media"),
        col("network"),
        C.normalize_os(col("os")).alias("os"),
        col("publisher"),
        C.size_element(col("size"), 0).alias("size0"),
        C.size_element(col("size"), 1).alias("size1"),
        C.clean_type(col("type")).alias("type"),
        col("user"),
        *[col(f"`{c}`") for c in carry],
    )
