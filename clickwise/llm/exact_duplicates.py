"""Exact deduplication against a persistent digest index.

The index holds the digests of all texts seen, bucketed and sorted by digest. A new batch of
documents is reduced to one row per distinct text, and a sort-merge anti-join with the index,
which is read in order without a shuffle or a sort, finds the texts it lacks. Those are
appended. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.sorted_runs import SortedRuns, in_file_order

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest_index(spark: SparkSession, path: str, buckets: int) -> SortedRuns:
    """The index in the folder `path`: every text's digest with the id of the document that stays."""
    return SortedRuns(spark, path, "keep_id", buckets)


def exact_duplicates(docs: DataFrame, index: SortedRuns, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256) for every row of `docs`; the texts that
    `index` lacks are added to it.

    Texts are equal when they are identical without white space (0x20, 0x09-0x0D); null counts
    as empty. Of equal texts in `docs` the longest original stays, in code points, then the
    smallest id, unless an earlier batch brought the text: then the document kept from that batch
    stays. `group_size` counts the equal rows of `docs`. Rows that repeat an id and its
    text are equal rows too, and all of them are marked as kept if one is. Other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = written(docs.select(
        F.col(id_col).cast("long").alias("id"), F.char_length(text).alias("length"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest")), "digests")
    groups = written(digests.groupBy("digest").agg(
        F.max(F.struct("length", (-F.col("id")).alias("id"))).alias("best"),
        F.count(F.lit(1)).alias("group_size")).select("digest", (-F.col("best.id")).alias("keep_id"), "group_size"),
        "texts")
    with in_file_order(docs.sparkSession):
        new = written(index.never_met(groups), "new-texts")
        # Written, so that both sides of the last join are shuffled for it alone: only then does
        # adaptive execution split a text with many copies.
        settled = written(new.unionByName(index.met(groups.drop("keep_id"))), "settled-texts")
    index.add(new.select("digest", "keep_id"))
    return digests.join(settled, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
