"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before
it kept. All but the last return the columns of `docs`. A stage's result is written as
Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.exact_duplicates import exact_duplicates
from clickwise.llm.mixing import mixing_rates
from clickwise.llm.near_duplicates import near_duplicate_components
from clickwise.llm.packing import pack_documents
from clickwise.llm.quality import grade_documents, train_grade_model
from clickwise.llm.queries import GRADE, new_digest_index, tokenizer_path
from clickwise.workspace import fresh_path, intermediate_tables


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """`docs` without those that `verdicts` (doc_id, kept) rejects."""
    return docs.join(verdicts.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model grades as clean. It learns from the rated documents in
    the folder's `documents` and `labels`."""
    ratings = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.expr(GRADE))
    model = train_grade_model(spark.read.parquet(f"{data_dir}/documents.parquet"), ratings)
    return _without(docs, grade_documents(docs, model))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text. Of rows that repeat a kept document whole, one stays."""
    return _without(docs, exact_duplicates(docs, new_digest_index(spark))).dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words."""
    return _without(docs, near_duplicate_components(docs))


def even_out_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of rarer languages repeated to come nearer to an even mix; every document
    stays at least once."""
    rates = mixing_rates(docs, least_rate=1.0, evenness=0.3)
    copies = rates.where("copies > 1").select("doc_id", "copies").dropDuplicates(["doc_id"])
    return (docs.join(copies, "doc_id", "left")
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", even_out_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
