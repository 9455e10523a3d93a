"""The feature encoder: interest flags, category indexes and the 402-slot vector.

Slots 0-390 hold the interest flags of the legacy vocabulary, slots 391-400 the
indexes of the ten categories and slot 401 the bid floor. The interest flags go
into the vector as a sparse vector (most impressions set a handful of the 391
flags), built by a stock CountVectorizerModel over slot numbers; the vector is
assembled by a stock VectorAssembler, which refuses null and NaN inputs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.feature import (CountVectorizerModel, IndexToString, StringIndexer,
                                VectorAssembler, VectorIndexer)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions import taxonomy
from clickwise.operators.dictionaries import (DEFAULT_BROADCAST_LIMIT, Dictionaries,
                                              fit_dictionaries)
from clickwise.schema import CATEGORY_COLUMNS, FEATURES, LABEL
from clickwise.workspace import current_version, new_version

INTEREST_SLOTS = "_interest_slots"
INTEREST_VECTOR = "_interest_vector"


def interest_flags(df: DataFrame, vocabulary_name: str = "legacy", match: str = "substring",
                   interests: str = "interests", out: str = "flags") -> DataFrame:
    """Add `out`, one 0.0/1.0 flag per vocabulary slot, as an array of doubles."""
    width = len(taxonomy.vocabulary(vocabulary_name))
    slots = taxonomy.interest_slots(F.col(interests), vocabulary_name, match)
    found = df.withColumn(INTEREST_SLOTS, slots)
    return found.withColumn(out, taxonomy.slots_to_flags(F.col(INTEREST_SLOTS), width)).drop(INTEREST_SLOTS)


def interest_vector(df: DataFrame, vocabulary_name: str = "legacy", match: str = "substring",
                    interests: str = "interests", out: str = INTEREST_VECTOR) -> DataFrame:
    """Add `out`, the interest flags as a sparse ML vector."""
    width = len(taxonomy.vocabulary(vocabulary_name))
    slots = taxonomy.interest_slots(F.col(interests), vocabulary_name, match)
    terms = df.withColumn(INTEREST_SLOTS, slots.cast("array<string>"))
    model = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(width)], inputCol=INTEREST_SLOTS, outputCol=out, binary=True
    )
    return model.transform(terms).drop(INTEREST_SLOTS)


class FeatureEncoder:
    """Fitted category dictionaries plus the layout of the feature vector.

    `fit` learns the ten category dictionaries and the label dictionary from cleaned
    impressions in one pass; `transform` adds `<category>Index` columns and the
    `features` vector to any cleaned table, sending null and unseen values to the
    unknown index. The encoder saves to and loads from a folder on any Hadoop file
    system.
    """

    def __init__(self, dictionaries: Dictionaries, vocabulary_name: str = "legacy",
                 match: str = "substring", categories: Sequence[str] = CATEGORY_COLUMNS):
        self.dictionaries = dictionaries
        self.vocabulary_name = vocabulary_name
        self.match = match
        self.categories = list(categories)

    @property
    def index_columns(self) -> list[str]:
        return [f"{c}Index" for c in self.categories]

    @property
    def feature_names(self) -> list[str]:
        return list(taxonomy.vocabulary(self.vocabulary_name)) + self.index_columns + ["bidfloor"]

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def label_counts(self) -> tuple[int, int]:
        """(negative rows, all rows) of the fitting table, from the label dictionary."""
        rows = (
            self.dictionaries.table.where(F.col("column") == F.lit(LABEL))
            .select("value", "rows").collect()
        )
        counts = {r["value"]: int(r["rows"]) for r in rows}
        return counts.get("0", 0), sum(counts.values())

    @classmethod
    def fit(cls, clean: DataFrame, vocabulary_name: str = "legacy", match: str = "substring",
            categories: Sequence[str] = CATEGORY_COLUMNS, path: str | None = None,
            broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> "FeatureEncoder":
        columns = list(categories) + ([LABEL] if LABEL in clean.columns else [])
        dictionaries = fit_dictionaries(clean, columns, path=path,
                                        broadcast_limit=broadcast_limit)
        return cls(dictionaries, vocabulary_name, match, categories)

    def index(self, clean: DataFrame) -> DataFrame:
        """Add the `<category>Index` columns only."""
        return self.dictionaries.index(clean, self.categories, self.index_columns)

    def transform(self, clean: DataFrame, out: str = FEATURES) -> DataFrame:
        """Add the index columns and the feature vector. A null or NaN bid floor makes
        the query fail."""
        indexed = interest_vector(self.index(clean), self.vocabulary_name, self.match)
        assembler = VectorAssembler(
            inputCols=[INTEREST_VECTOR, *self.index_columns, "bidfloor"],
            outputCol=out, handleInvalid="error",
        )
        return assembler.transform(indexed).drop(INTEREST_VECTOR)

    # Persistence -----------------------------------------------------------------

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write dictionaries and layout under `path`. A complete encoder there is kept (an
        error) unless `overwrite`; what a broken-off save left behind is not an encoder."""
        spark = self.dictionaries.table.sparkSession
        with new_version(spark, path, overwrite) as root:
            self.dictionaries.save(f"{root}/dictionaries")
            layout = {
                "vocabulary": self.vocabulary_name,
                "match": self.match,
                "categories": self.categories,
                "dictionaries": self.dictionaries.columns,
                "feature_names": self.feature_names,
            }
            spark.createDataFrame([(json.dumps(layout),)], "layout string") \
                .coalesce(1).write.text(f"{root}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str,
             broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> "FeatureEncoder":
        root = current_version(spark, path)
        layout = json.loads(spark.read.text(f"{root}/layout").first()["value"])
        # A category without any value has no rows, but still its unknown index.
        dictionaries = Dictionaries.load(spark, f"{root}/dictionaries", broadcast_limit,
                                         columns=layout["dictionaries"])
        return cls(dictionaries, layout["vocabulary"], layout["match"], layout["categories"])

    @classmethod
    def load_or_fit(cls, clean: DataFrame, path: str, overwrite: bool = False,
                    **fit_args) -> "FeatureEncoder":
        """Reuse the encoder saved at `path` when present; otherwise (or when
        `overwrite`) fit on `clean` and save it there."""
        spark = clean.sparkSession
        if current_version(spark, path) and not overwrite:
            return cls.load(spark, path)
        encoder = cls.fit(clean, **fit_args)
        encoder.save(path, overwrite=overwrite)
        return cls.load(spark, path)


def assemble_all(df: DataFrame, exclude: Sequence[str] = (LABEL, "classWeightCol", "labelIndex"),
                 label: str = LABEL, out: str = FEATURES) -> DataFrame:
    """Assemble every column except the label and its derivatives, in table order, and
    return (label, features). Excluding the weight and label index keeps the target
    out of the features."""
    skipped = set(exclude)
    inputs = [c for c in df.columns if c not in skipped]
    assembler = VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error")
    return assembler.transform(df).select(label, out)


def index_vector(df: DataFrame, max_categories: int = 100, features: str = FEATURES,
                 out: str = "indexedFeatures") -> DataFrame:
    """Re-code slots with at most `max_categories` distinct values as categories (0.0
    first, then ascending); other slots pass unchanged."""
    model = VectorIndexer(inputCol=features, outputCol=out,
                          maxCategories=max_categories).fit(df)
    return model.transform(df)


def label_indexer(label: str = LABEL, out: str = "indexedLabel", unknown: str = "keep") -> StringIndexer:
    """Label dictionary ordered by descending count, ties by ascending text. With `unknown`
    "keep", labels outside it form one more class; with "error" they are refused."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid=unknown)


def decode_labels(df: DataFrame, label: str = LABEL, prediction: str = "prediction",
                  indexed: str = "indexedLabel", decoded: str = "predictedLabel") -> DataFrame:
    """Index the label, and map numeric predictions back to the label text."""
    model = label_indexer(label, indexed).fit(df)
    converted = model.transform(df)
    return IndexToString(inputCol=prediction, outputCol=decoded,
                         labels=model.labelsArray[0]).transform(converted)
