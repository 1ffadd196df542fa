"""Exact duplicates of whole texts, whatever their white space, with built-in functions only.

Copies are merged where they are read, then within salted digest groups, then over the salts.
Each of these steps groups by digest and by the whole content, so texts that only share a digest
stay apart, and no task gets more rows of one text than there are tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

#: Tasks that share the first merge of one text's copies.
SALTS = 16


def content(text: str | Column) -> Column:
    """A text without white space, by which texts are compared; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that `find_copies` keeps."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.sha2(content(docs["text"]), 256) == kept["text_sha256"])
    return docs.join(kept, same, "left_semi")


def find_copies(docs: DataFrame) -> DataFrame:
    """Which row of `docs` (doc_id, text) stays of each group of equal texts.

    Texts are equal when they are identical without white space; NULL counts as empty.  The row
    with the most characters stays, then the one with the smallest doc_id, NULL last.  Returns one
    row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.  Rows that repeat both
    doc_id and text are one document: all of them are kept or none.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.char_length(text).alias("n_chars"), content("text").alias("content"))
    texts = texts.withColumn("digest", F.sha2("content", 256))

    # Inverted bits reverse the order of ids, so that the greatest pair has the smallest id.
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id")))
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS)
    merged = salted.groupBy("digest", "content", "salt").agg(best.alias("best"), F.count("*").alias("n"))
    groups = merged.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))

    # A second hash stands for the content, so that the texts themselves need not be joined.
    second = F.xxhash64("content").alias("second")
    groups = groups.select("digest", second, "best", "group_size")
    rows = texts.select("doc_id", "n_chars", "digest", second)
    keep = F.bitwise_not("best.id")
    return rows.join(groups, ["digest", "second"]).select(
        "doc_id",
        keep.alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(keep) & (F.col("n_chars") == F.col("best.n_chars"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
