"""Spellings of one name, unified before dictionaries are fitted."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME_COLUMNS = ["appOrSite", "exchange", "publisher", "network", "city", "media", "os", "type"]

# The characters with the Unicode property White_Space, by code point.
WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def caseless(text: str) -> str:
    """Equal for canonical caseless matches, white space at both ends aside."""
    folded = unicodedata.normalize("NFD", text.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def _caseless(texts: pd.Series) -> pd.Series:
    return texts.map(caseless)


def category_spellings(impressions: DataFrame) -> DataFrame:
    """(column, value, name, spellings, rows) for every distinct value of the category columns:
    `name` is the most frequent of the values that differ only in case, outer white space or
    Unicode form, on a tie the first by code point, and `spellings` their number. Python only
    sees each distinct value once."""
    values = impressions.select(*NAME_COLUMNS).unpivot([], NAME_COLUMNS, "column", "value").where("value IS NOT NULL").groupBy(
        "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    key = F.pandas_udf(_caseless, "string")("value")
    same = Window.partitionBy("column", "key")
    return values.withColumn("key", key).select(
        "column", "value", F.min(F.struct(-F.col("rows"), "value")).over(same)["value"].alias("name"),
        F.count(F.lit(1)).over(same).alias("spellings"), "rows")


def unify_spellings(impressions: DataFrame, spellings: DataFrame) -> DataFrame:
    """The impressions with each category value replaced by its name."""
    changed = spellings.where("value <> name")

    def unified(table: DataFrame, column: str) -> DataFrame:
        own = changed.where(F.col("column") == column).select(F.col("value").alias(column), F.col("name").alias("_name"))
        return table.join(own, column, "left").withColumn(column, F.coalesce("_name", column)).drop("_name")

    return reduce(unified, NAME_COLUMNS, impressions).select(impressions.columns)
