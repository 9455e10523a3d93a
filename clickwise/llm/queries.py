"""Jobs that apply each corpus operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.exact_duplicates import digest_index, exact_duplicates
from clickwise.llm.hard_negatives import mine_hard_negatives
from clickwise.llm.language_models import cross_entropy_difference
from clickwise.llm.mixing import mixing_rates
from clickwise.llm.near_duplicates import near_duplicate_components
from clickwise.llm.near_vectors import near_duplicate_vectors
from clickwise.llm.packing import pack_documents
from clickwise.llm.personal_data import KINDS as PERSONAL_KINDS
from clickwise.llm.personal_data import find_personal_data
from clickwise.llm.phrases import collocations
from clickwise.llm.quality import grade_documents, train_grade_model
from clickwise.llm.repeated_lines import drop_repeated_lines, line_runs
from clickwise.llm.repeated_passages import remove_repeated_passages
from clickwise.llm.secrets import KINDS as SECRET_KINDS
from clickwise.llm.secrets import find_secrets
from clickwise.llm.sorted_runs import SortedRuns
from clickwise.workspace import fresh_path

# Grades of the quality model: unusable text, usable but toxic, clean.
GRADE = "CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 WHEN quality = 1 AND toxic = 0 THEN 2 END AS grade"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The word vocabulary's file in `folder`, by default the one TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def new_digest_index(spark: SparkSession) -> SortedRuns:
    """An empty index in the shared folder, with as many buckets as shuffles have partitions."""
    return digest_index(spark, fresh_path(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text up to white space, and which of each group stays?"""
    return exact_duplicates(_table(spark, data_dir, "documents"), new_digest_index(spark))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 80% of their word pairs, directly or through others?"""
    return near_duplicate_components(_table(spark, data_dir, "documents"), shingle_words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does every document's text go in sequences of 2048 tokens?"""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, as learned from the rated ones, and is it clean enough to keep?"""
    docs = _table(spark, data_dir, "documents")
    ratings = _table(spark, data_dir, "labels").select("doc_id", F.expr(GRADE))
    return grade_documents(docs, train_grade_model(docs, ratings))


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often should each document be used to make the languages' token shares more even?"""
    return mixing_rates(_table(spark, data_dir, "documents"))


def _span_report(found: DataFrame, kinds: tuple[str, ...], kind_first: bool) -> DataFrame:
    """Counts of certain spans per kind, a checksum of them, and all spans, as text."""
    rank = "array_position(array({}), s.kind)".format(", ".join(f"'{k}'" for k in kinds))
    order = f"{rank}, s.start" if kind_first else f"s.start, {rank}"

    def text(spans: str) -> str:
        ranked = f"array_sort(transform({spans}, s -> struct({order}, s.kind AS kind, s.start AS b, s.end AS e)))"
        return f"array_join(transform({ranked}, s -> concat_ws(':', s.kind, s.b, s.e)), ',')"

    return found.select("doc_id", *[
        F.expr(f"CAST(size(filter(certain, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in kinds if k != "novel"],
        F.expr(f"sha2({text('certain')}, 256) AS base_sha256"), F.expr(f"{text('concat(certain, added)')} AS spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold e-mail addresses, IP addresses, card and phone numbers?"""
    return _span_report(find_personal_data(_table(spark, data_dir, "documents")), PERSONAL_KINDS, kind_first=True)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and tokens?"""
    return _span_report(find_secrets(_table(spark, data_dir, "documents")), SECRET_KINDS, kind_first=False)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings point nearly the same way, and which of each group stays?"""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def clean_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more does each document read like those rated clean than like the whole corpus?"""
    docs = _table(spark, data_dir, "documents")
    # The rated ids grow with the corpus, so they are merged in, never broadcast.
    clean = _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    return cross_entropy_difference(docs, docs.join(clean.hint("merge"), "doc_id", "left_semi"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that occur elsewhere too?"""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the long lines that five or more documents share?"""
    runs = line_runs(spark, fresh_path(spark, "line-runs"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return drop_repeated_lines(_table(spark, data_dir, "documents"), runs)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings of other labels score nearly as high with an anchor as its own kind does?

    Every hundredth id is an anchor. Components are scaled to whole numbers, so that scores are
    exact. Every seventh id takes the next label, which mixes kinds that are otherwise far apart."""
    rows = _table(spark, data_dir, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))").select(
        "vec_id", F.expr("transform(embedding, x -> floor(256 * CAST(x AS DOUBLE)))").alias("embedding"),
        F.expr("IF(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"))
    return mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each language belong together, as names and set phrases do?"""
    return collocations(_table(spark, data_dir, "documents"))
