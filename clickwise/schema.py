"""Column names and types of impression data."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen impression fields, in the order of the labelled impression table.
IMPRESSION_COLUMNS = [
    "impid", "appOrSite", "bidfloor", "city", "exchange", "interests", "label", "media",
    "network", "os", "publisher", "size", "timestamp", "type", "user",
]

IMPRESSION_TYPES: dict[str, T.DataType] = {
    "impid": T.StringType(),
    "appOrSite": T.StringType(),
    "bidfloor": T.DoubleType(),
    "city": T.StringType(),
    "exchange": T.StringType(),
    "interests": T.StringType(),
    "label": T.BooleanType(),
    "media": T.StringType(),
    "network": T.StringType(),
    "os": T.StringType(),
    "publisher": T.StringType(),
    "size": T.ArrayType(T.LongType()),
    "timestamp": T.LongType(),
    "type": T.StringType(),
    "user": T.StringType(),
}

IMPRESSION_SCHEMA = T.StructType(
    [T.StructField(c, IMPRESSION_TYPES[c], True) for c in IMPRESSION_COLUMNS]
)

CORRUPT_COLUMN = "_corrupt_record"

# Fields of a landed JSON line: the impression fields plus the extra `id` and
# `deal` keys some producers send. The column order is the order of the typed table.
LINE_FIELD_COLUMNS = [
    "impid", "appOrSite", "bidfloor", "city", "exchange", "id", "deal", "interests", "label",
    "media", "network", "os", "publisher", "size", "timestamp", "type", "user",
]
LINE_FIELD_TYPES: dict[str, T.DataType] = {
    **IMPRESSION_TYPES, "id": T.LongType(), "deal": T.StringType(),
}
LINE_SCHEMA = T.StructType(
    [T.StructField(c, LINE_FIELD_TYPES[c], True) for c in LINE_FIELD_COLUMNS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Landed lines as they sit in the landing area, one row per physical line.
LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# Category features in feature-vector order (slots 391-400).
CATEGORY_COLUMNS = [
    "appOrSite", "exchange", "publisher", "network", "city", "media", "os", "size0", "size1",
    "type",
]

LABEL = "label"
WEIGHT = "classWeightCol"
LABEL_INDEX = "labelIndex"
FEATURES = "features"
