"""Preparing the feature table that every classifier trains on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.balance import class_weights
from clickwise.operators.cleaning import clean_impressions
from clickwise.operators.features import FeatureEncoder
from clickwise.schema import FEATURES, LABEL, LABEL_INDEX, WEIGHT


@dataclass
class PreparedFeatures:
    """The feature table (impid, label, classWeightCol, labelIndex, features) with the
    encoder fitted for it and the class counts behind the weights."""

    table: DataFrame
    encoder: FeatureEncoder
    n_negative: int
    n_total: int

    @property
    def positive_rate(self) -> float | None:
        return (self.n_total - self.n_negative) / self.n_total if self.n_total else None


def prepare_features(impressions: DataFrame, encoder_path: str | None = None,
                     overwrite: bool = False, vocabulary_name: str = "legacy",
                     match: str = "substring") -> PreparedFeatures:
    """Clean impressions, fit the category dictionaries (one pass, which also counts
    the classes), weight the classes, and encode every row into the 402-slot vector.
    With `encoder_path`, the fitted encoder is saved there for later scoring.

    Passes over the input: one for the dictionaries and class counts, then the
    encoding itself, which is a map-side projection with broadcast lookups."""
    clean = clean_impressions(impressions)
    encoder = FeatureEncoder.fit(clean, vocabulary_name, match)
    if encoder_path is not None:
        encoder.save(encoder_path, overwrite=overwrite)
    n_negative, n_total = encoder.label_counts()
    rate = (n_total - n_negative) / n_total if n_total else 0.0
    weighted = class_weights(clean, rate)
    table = encoder.transform(weighted).select(
        "impid", LABEL, WEIGHT, F.col(LABEL).cast("double").alias(LABEL_INDEX), FEATURES,
    )
    return PreparedFeatures(table, encoder, n_negative, n_total)


def encode_with(encoder: FeatureEncoder, impressions: DataFrame) -> DataFrame:
    """Encode impressions with an already fitted encoder (no fitting): impid, label,
    labelIndex and features."""
    clean = clean_impressions(impressions)
    return encoder.transform(clean).select(
        "impid", LABEL, F.col(LABEL).cast("double").alias(LABEL_INDEX), FEATURES,
    )
