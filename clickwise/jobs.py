"""Named jobs over a data folder.

Each job takes a SparkSession and the folder holding the input tables
(`impressions`, `impression_lines`, `holdout_scores`, stored as
`<name>.parquet`), runs one step of the click-prediction workflow over the whole
tables, and returns the result as a DataFrame. Jobs that write files (cleaned
tables, models, CSV, quarantines) write under a fresh folder inside the cluster's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import tables
from clickwise.functions import cleaning as C
from clickwise.functions import taxonomy
from clickwise.operators import classifiers as K
from clickwise.operators import evaluation as E
from clickwise.operators import profiling as P
from clickwise.operators.balance import class_balance as _class_balance
from clickwise.operators.balance import class_weights as _class_weights
from clickwise.operators.cleaning import clean_impressions as _clean_impressions
from clickwise.operators.click_rates import out_of_fold_click_rates as _out_of_fold_click_rates
from clickwise.operators.columns import (add_row_id as _add_row_id, drop_columns as _drop_columns,
                                         keep_columns as _keep_columns,
                                         require_not_null as _require_not_null)
from clickwise.operators.dictionaries import fit_dictionaries
from clickwise.operators.features import (FeatureEncoder, assemble_all as _assemble_all,
                                          decode_labels as _decode_labels, interest_flags,
                                          index_vector as _index_vector)
from clickwise.operators.history import attach_user_history as _attach_user_history
from clickwise.operators.history import frequency_cap_report as _frequency_cap_report
from clickwise.operators.intervals import model_difference_intervals as _model_difference_intervals
from clickwise.operators.reach import daily_user_summaries, reach
from clickwise.operators.spellings import category_spellings, unify_spellings
from clickwise.plans import holdout as H
from clickwise.plans import models as M
from clickwise.plans.features import prepare_features as _prepare_features
from clickwise.plans.scoring import score_lines, score_records, score_undeclared_lines
from clickwise.plans.training import train_click_model as _train_click_model
from clickwise.plans.validation import ablate_click_model as _ablate_click_model
from clickwise.plans.validation import backtest_click_model as _backtest_click_model
from clickwise.plans.validation import train_rate_encoded_model as _train_rate_encoded_model
from clickwise.plans.validation import tune_click_model as _tune_click_model
from clickwise.schema import (CATEGORY_COLUMNS, CORRUPT_COLUMN, IMPRESSION_COLUMNS,
                              LINE_FIELD_COLUMNS, LINE_FIELD_TYPES, LABEL)
from clickwise.sources.csv_sink import read_predictions_csv, write_predictions_csv as _write_csv
from clickwise.sources.json_lines import parse_lines, rejected_lines
from clickwise.sources.model_store import ClickModel
from clickwise.workspace import fresh_path
from pyspark.sql import types as T


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.impressions(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_impressions(_impressions(spark, data_dir))


# Column operations -------------------------------------------------------------------

def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions without the unused `timestamp` and `impid`."""
    return _drop_columns(_impressions(spark, data_dir), ["timestamp", "impid"])


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only label, size and appOrSite, in table order; an unknown name is ignored."""
    return _keep_columns(_impressions(spark, data_dir), ["label", "size", "nonexistent", "appOrSite"])


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned size0, size1 and bidfloor, declared and checked non-null."""
    checked = _require_not_null(_clean(spark, data_dir), ["size0", "size1", "bidfloor"])
    return checked.select("impid", "size0", "size1", "bidfloor")


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _add_row_id(_impressions(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression with its side, 'train' for 80% of hashed ids (seed 123)."""
    return H.split_sides(_impressions(spark, data_dir), seed=123, fraction=0.8)


# Field cleaning ----------------------------------------------------------------------

def split_size(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("size")
    return _impressions(spark, data_dir).select(
        "impid", C.size_element(s, 0).alias("size0"), C.size_element(s, 1).alias("size1"))


def clean_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select("impid", C.clean_type(F.col("type")).alias("type"))


def normalize_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select("impid", C.normalize_os(F.col("os")).alias("os"))


def fill_bidfloor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select(
        "impid", C.fill_bidfloor(F.col("bidfloor")).alias("bidfloor"))


def label_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select(
        "impid", C.label_to_int(F.col("label")).alias("label"))


def label_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select(
        "impid", C.label_to_double(C.label_to_int(F.col("label"))).alias("label"))


def app_site_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    a = F.col("appOrSite")
    return _impressions(spark, data_dir).select(
        "impid", C.is_value(a, "app").alias("is_App"), C.is_value(a, "site").alias("is_Site"))


def render_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impressions(spark, data_dir).select("impid", C.render_array(F.col("size")).alias("size"))


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all impressions and write the cleaned table; returns the written table."""
    path = fresh_path(spark, "clean-impressions")
    _clean(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


# Interests ---------------------------------------------------------------------------

def interest_flags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """391 flags per impression, legacy vocabulary, substring match."""
    return interest_flags(_impressions(spark, data_dir), "legacy", "substring").select("impid", "flags")


def interest_flags_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """392 flags per impression, complete vocabulary, exact token match."""
    return interest_flags(_impressions(spark, data_dir), "complete", "token").select("impid", "flags")


def interest_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.interest_flag_counts(_impressions(spark, data_dir))


def interest_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.interest_code_counts(_impressions(spark, data_dir))


def ctr_by_interest_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of every interest code sent, beside that of its substring flag."""
    return P.ctr_by_interest_code(_impressions(spark, data_dir))


# Category dictionaries -----------------------------------------------------------------

def index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw publisher and its dictionary index."""
    imps = _impressions(spark, data_dir)
    d = fit_dictionaries(imps, ["publisher"])
    return d.index(imps, ["publisher"], ["publisherIndex"]).select("impid", "publisher", "publisherIndex")


def index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city, os and exchange replaced in place by their indexes."""
    cols = ["city", "os", "exchange"]
    imps = _impressions(spark, data_dir)
    d = fit_dictionaries(imps, cols)
    return d.index(imps, cols, cols).select("impid", *cols)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side impressions indexed with dictionaries fitted on the training side."""
    train, test = H.train_and_test(_impressions(spark, data_dir), 123, 0.8)
    encoder = FeatureEncoder.fit(_clean_impressions(train))
    return encoder.index(_clean_impressions(test)).select("impid", *encoder.index_columns)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category value with its index, plus the unknown index per category."""
    d = fit_dictionaries(_clean(spark, data_dir), CATEGORY_COLUMNS)
    return d.entries()


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_cardinality(_clean(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_category_cardinality(_clean(spark, data_dir))


def ctr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ctr_by_category(_clean(spark, data_dir))


def persist_feature_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the encoder, then reload the saved copy (no refit) and publish its
    dictionaries, the label dictionary included."""
    path = fresh_path(spark, "encoder")
    clean = _clean(spark, data_dir)
    FeatureEncoder.load_or_fit(clean, path)
    reloaded = FeatureEncoder.load_or_fit(clean, path)
    return reloaded.dictionaries.entries()


# Class balance -------------------------------------------------------------------------

def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_balance(_clean(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_weights(_clean(spark, data_dir)).select("impid", "label", "classWeightCol")


def validate_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.validate_training_input(_impressions(spark, data_dir))


# Features ------------------------------------------------------------------------------

def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 402-slot feature table; the fitted encoder is saved for later scoring."""
    return _prepare_features(_impressions(spark, data_dir),
                             encoder_path=fresh_path(spark, "encoder")).table


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare_features(_impressions(spark, data_dir)).table.select("impid", "features")


def assemble_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All numeric columns but the label and its derivatives, in table order."""
    clean = _clean(spark, data_dir)
    replaced = ["appOrSite", "city", "exchange", "media", "network", "os", "publisher", "type"]
    d = fit_dictionaries(clean, replaced)
    indexed = d.index(clean, replaced, replaced).drop("interests", "user", "impid")
    weighted = _class_weights(indexed).withColumn("labelIndex", F.col(LABEL).cast("double"))
    return _assemble_all(weighted)


def index_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _prepare_features(_impressions(spark, data_dir)).table
    return _index_vector(table, 100).select("impid", "indexedFeatures")


def feature_slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepare_features(_impressions(spark, data_dir))
    return P.feature_slot_summary(prepared.table, prepared.encoder.feature_names)


# Classifiers ---------------------------------------------------------------------------

def logistic_train(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepare_features(_impressions(spark, data_dir))
    model = K.fit_logistic(prepared.table)
    return M.coefficient_rows(spark, model, prepared.encoder.feature_names)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepare_features(_impressions(spark, data_dir))
    table = prepared.table
    return M.scored_predictions(K.fit_logistic(table), table)


def logistic_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the click model's log-loss fell, and how flat it is where the fit stopped."""
    table = _prepare_features(_impressions(spark, data_dir)).table
    return M.convergence_rows(table, *K.fit_logistic_history(table))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 scored impressions with the smallest ids (a distributed top-k)."""
    return logistic_predict(spark, data_dir).orderBy("impid").limit(20)


def bayes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _prepare_features(_impressions(spark, data_dir)).table
    return M.bayes_parameter_rows(spark, K.fit_bayes(table.where(K.non_negative())))


def bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _prepare_features(_impressions(spark, data_dir)).table.where(K.non_negative())
    return M.scored_predictions(K.fit_bayes(table), table)


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of a forest trained on all impressions."""
    prepared = _prepare_features(_impressions(spark, data_dir))
    model = K.fit_forest(prepared.table, max_bins=H.forest_bins(prepared))
    return M.forest_importance_rows(spark, model, prepared.encoder.feature_names)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    split = H.prepare_split(_impressions(spark, data_dir), 123, 0.8)
    model = K.fit_forest(split.train, max_bins=H.forest_bins(split.prepared))
    return K.scores(model, split.test).select("impid", "label", "prediction")


def perceptron_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per iteration of the perceptron fitted on all impressions."""
    table = _prepare_features(_impressions(spark, data_dir)).table
    return M.perceptron_history_rows(spark, K.fit_perceptron(table))


def perceptron_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    split = H.prepare_split(_impressions(spark, data_dir), 123, 0.8)
    model = K.fit_perceptron(split.train)
    return K.scores(model, split.test).select("impid", "label", "prediction")


def persist_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepare_features(_impressions(spark, data_dir))
    return M.persistence_check(prepared, fresh_path(spark, "classifiers"))


# Evaluation ----------------------------------------------------------------------------

def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.holdout_evaluation(_impressions(spark, data_dir), seed=123, fraction=0.8)


def bayes_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.bayes_holdout_evaluation(_impressions(spark, data_dir), seed=1234, fraction=0.8)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.compare_classifiers(_impressions(spark, data_dir), seed=123, fraction=0.8)


def _stored(spark: SparkSession, data_dir: str, model: str | None = "logistic") -> DataFrame:
    return E.counted_rows(tables.holdout_scores(spark, data_dir), model)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summary_metrics(_stored(spark, data_dir)).select("accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summary_metrics(_stored(spark, data_dir)).select("weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summary_metrics(_stored(spark, data_dir)).select("weighted_recall")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_stored(spark, data_dir))


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metrics_by_model(tables.holdout_scores(spark, data_dir))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.probability_quantiles(tables.holdout_scores(spark, data_dir))


def calibrate_click_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates to expect at each stored probability, for each model by itself."""
    return E.calibrate_probabilities(tables.holdout_scores(spark, data_dir))


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one stored model beats another: differences of metrics with 95% intervals."""
    return _model_difference_intervals(tables.holdout_scores(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = tables.holdout_scores(spark, data_dir)
    forest = scores.where((F.col("model") == "forest") & F.col("label").isNotNull())
    return _decode_labels(forest).select("impid", "label", "indexedLabel", "prediction",
                                         "predictedLabel")


# Training and scoring --------------------------------------------------------------------

def train_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the click model; report its intercept and coefficients."""
    model = _train_click_model(_impressions(spark, data_dir), fresh_path(spark, "click-model"))
    return model.coefficients(spark)


def tune_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularization strengths with their cross-validated ranking quality; the model trained
    with the best one is saved."""
    return _tune_click_model(_impressions(spark, data_dir), fresh_path(spark, "click-model"))


def backtest_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each week's impressions are ranked by a model of the weeks before."""
    return _backtest_click_model(_impressions(spark, data_dir))


def ablate_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse clicks are ranked by models that lack one input field each."""
    return _ablate_click_model(_impressions(spark, data_dir))


def train_rate_encoded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the click model on click rates, and compare it with that on indexes."""
    return _train_rate_encoded_model(_impressions(spark, data_dir), fresh_path(spark, "rate-model"))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out impressions scored by a saved and reloaded forest on re-coded slots."""
    return H.evaluate_saved_forest(_impressions(spark, data_dir), fresh_path(spark, "forest-model"))


SCORED_FIELDS = ["prediction", *LINE_FIELD_COLUMNS, CORRUPT_COLUMN]


def scored_schema() -> T.StructType:
    types = {**LINE_FIELD_TYPES, "size": T.StringType(), "prediction": T.DoubleType(),
             CORRUPT_COLUMN: T.StringType()}
    return T.StructType([T.StructField(c, types[c]) for c in SCORED_FIELDS])


def _score_to_csv(spark: SparkSession, data_dir: str) -> str:
    """Train the click model, score every landed line with the saved copy, and write
    the CSV; returns the CSV folder."""
    model_path = fresh_path(spark, "click-model")
    _train_click_model(_impressions(spark, data_dir), model_path)
    model = ClickModel.load(spark, model_path)
    scored = score_lines(tables.impression_lines(spark, data_dir), model)
    out = fresh_path(spark, "scored-csv")
    _write_csv(scored, out)
    return out


def score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines as written to CSV, read back with their types."""
    return read_predictions_csv(spark, _score_to_csv(spark, data_dir), scored_schema())


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines as written to CSV, read back as text."""
    return read_predictions_csv(spark, _score_to_csv(spark, data_dir))


def score_impressions_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner lines scored with every field they hold, as written to CSV: the prediction, and
    the names and texts of each record's fields."""
    model_path = fresh_path(spark, "click-model")
    _train_click_model(_impressions(spark, data_dir), model_path)
    out = fresh_path(spark, "scored-csv")
    _write_csv(score_undeclared_lines(tables.partner_lines(spark, data_dir), ClickModel.load(spark, model_path)), out)
    rows = read_predictions_csv(spark, out)
    fields = F.array_sort(F.filter(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("value")) for c in rows.columns if c != "prediction"
    ]), lambda f: f["value"].isNotNull()))
    return rows.select(F.col("prediction").cast("double"), F.transform(fields, lambda f: f["name"]).alias("field_names"),
                       F.transform(fields, lambda f: f["value"]).alias("field_values"))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw impression row with the prediction computed from it."""
    imps = _impressions(spark, data_dir)
    prepared = _prepare_features(imps)
    model = ClickModel(prepared.encoder, K.fit_logistic(prepared.table))
    return score_records(imps, model, IMPRESSION_COLUMNS)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(tables.impression_lines(spark, data_dir))


def validate_impression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable landed lines, written to a quarantine table and read back."""
    path = fresh_path(spark, "quarantine")
    rejected_lines(tables.impression_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of readable landed lines against those of the training impressions."""
    landed = parse_lines(tables.impression_lines(spark, data_dir)).where(F.col(CORRUPT_COLUMN).isNull())
    return P.category_drift(_clean(spark, data_dir), _clean_impressions(landed))


# Users and categories ------------------------------------------------------------------

def attach_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable landed lines with what their users saw and clicked before."""
    landed = parse_lines(tables.impression_lines(spark, data_dir)).where(F.col(CORRUPT_COLUMN).isNull())
    return _attach_user_history(landed, _impressions(spark, data_dir))


def frequency_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by a user's n-th impression of a day, and what a daily cap would keep."""
    return _frequency_cap_report(_impressions(spark, data_dir))


def out_of_fold_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category as the click rate of its value among other impressions."""
    return _out_of_fold_click_rates(_clean(spark, data_dir))


def unify_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each category name. The impressions with unified names are written too."""
    path = fresh_path(spark, "spellings")
    category_spellings(_impressions(spark, data_dir)).write.parquet(path)
    spellings = spark.read.parquet(path)
    unify_spellings(_impressions(spark, data_dir), spellings).write.parquet(fresh_path(spark, "unified-impressions"))
    return spellings


def reach_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each exchange's users per day, and tell from these how many users it
    reached in each 1, 7 and 28 days."""
    path = fresh_path(spark, "daily-users")
    daily_user_summaries(_impressions(spark, data_dir)).write.parquet(path)
    return reach(spark.read.parquet(path))
