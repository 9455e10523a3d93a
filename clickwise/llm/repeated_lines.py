"""Removal of long lines that many documents share, such as licence and navigation lines.

The lines of earlier batches are kept as digests in sorted runs. The lines of a new batch are
reduced to one row per digest, merge-anti-joined with the runs to find those never met, and
added as a run of their own. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.sorted_runs import SortedRuns, in_file_order

_WHITE_SPACE = r"' \t\n\u000B\f\r'"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.sum("n_docs").alias("n_docs"))


def line_runs(spark: SparkSession, path: str, buckets: int, fanout: int = 4) -> SortedRuns:
    """The runs of line digests in the folder `path`, each with the number of documents per line."""
    return SortedRuns(spark, path, "n_docs", buckets, fanout, _counts)


def _long_lines(text: str, min_length: int) -> str:
    """Digest and position of every long line of a text, and whether it is the text's first line
    with that digest. The outer transform names the sorted lines, so that they are made once."""
    key = f"btrim(line, {_WHITE_SPACE})"
    lines = f"split(translate({text}, '{_CAPITALS}', '{_CAPITALS.lower()}'), '\\n')"
    return f"""transform(array(sort_array(filter(
        transform({lines}, (line, at) -> CASE WHEN char_length({key}) >= {min_length}
                  THEN struct(unhex(md5({key})) AS digest, at) END),
        line -> line IS NOT NULL))),
      lines -> transform(lines, (line, i) -> struct(
        line.digest, line.at, i = 0 OR lines[greatest(i - 1, 0)].digest <> line.digest AS first)))[0]"""


# The lines between the dropped ones, by slices; `gone` holds the positions of those.
_KEPT = r"""transform(array(struct(split(text, '\n') AS lines,
        concat(array(-1), sort_array(gone), array(n_lines)) AS edges)),
      t -> array_join(flatten(transform(sequence(0, size(t.edges) - 2),
        i -> slice(t.lines, t.edges[i] + 2, t.edges[i + 1] - t.edges[i] - 1))), '\n'))[0]"""


def drop_repeated_lines(docs: DataFrame, runs: SortedRuns, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 5, min_length: int = 40, with_text: bool = False) -> DataFrame:
    r"""(id_col, n_lines, n_dropped, kept_sha256) for every row of `docs`; its lines are added to `runs`.

    Texts are split at \n; a null or empty text is one empty line. Lines are equal when they are
    identical after white space (0x20, 0x09-0x0D) is stripped at both ends and A-Z lower-cased. A
    line of at least `min_length` code points that at least `min_docs` documents hold, in this and
    all earlier batches, is dropped wherever it stands but for the document of the largest id,
    which keeps all its copies. If an earlier batch held the line, it remains there, and this batch
    loses it altogether. `n_lines` counts the lines before, `kept_sha256` is the digest of the
    other lines, joined by \n, which `with_text` adds as `kept`.

    Rows that repeat an id count as documents of their own, and those of the largest id all keep
    the line; a null id is less than any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # An id may stand for several texts, so that lines belong to an id and a text's hash.
    lines = written(docs.select("id", F.xxhash64("text").alias("text_hash"),
                                F.explode(F.expr(_long_lines("text", min_length))).alias("line"))
                    .select("id", "text_hash", "line.*"), "long-lines")
    own = written(lines.groupBy("digest").agg(
        F.sum(F.col("first").cast("long")).alias("n_docs"), F.max("id").alias("keep_id")), "line-counts")
    met = runs.met(own.select("digest", F.col("n_docs").alias("own"))).groupBy("digest", "own").agg(
        F.sum("n_docs").alias("before"))
    with in_file_order(spark):
        decided = written(runs.never_met(own).withColumn("held_before", F.lit(False)).union(met.select(
            "digest", F.col("own") + F.col("before"), F.lit(None).cast("long"), F.lit(True))), "line-totals")
    common = written(decided.where(f"n_docs >= {min_docs}").drop("n_docs"), "common-lines")
    runs.add(own.select("digest", "n_docs"))

    gone = written(lines.join(common, "digest").where("held_before OR NOT id <=> keep_id")
                   .groupBy("id", "text_hash").agg(F.collect_set("at").alias("gone")), "dropped-lines")
    texts = docs.withColumn("text_hash", F.xxhash64("text")).alias("d").join(
        gone.alias("g"), F.expr("d.id <=> g.id AND d.text_hash = g.text_hash"), "left").select("d.id", "text", "gone")
    kept = texts.withColumn("n_lines", F.expr(r"octet_length(text) - octet_length(replace(text, '\n', '')) + 1")).select(
        F.col("id").alias(id_col), F.col("n_lines").cast("long"),
        F.expr("CASE WHEN gone IS NULL THEN 0L ELSE CAST(size(gone) AS BIGINT) END AS n_dropped"),
        F.expr(f"CASE WHEN gone IS NULL THEN text ELSE {_KEPT} END").alias("kept"))
    return kept.select(id_col, "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"), *["kept"] * with_text)
