"""Ready-to-run jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrefinery.llm import (
    exact_dedup,
    jaccard_join,
    language_spans,
    main_text,
    mixing,
    packing,
    quality_rules,
    token_counts,
    token_files,
    toxicity,
    vocabulary_alignment,
)
from tsrefinery.session import run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, folder), path, WORD_TOKENIZER, end_id=2)
    return token_files.read_token_files(spark, path)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_copies(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(_documents(spark, folder), BYTE_TOKENIZER, limit=512)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), 2048, BYTE_TOKENIZER, end_id=1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def _fold(parts: int):
    """A stable part of the documents, from 0 to `parts` - 1, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _labelled(docs: DataFrame, folder: str, label: str) -> DataFrame:
    """Documents with a label; of repeated labels of one document the greatest counts."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return _judged(scored, held_out=_fold(5) == 0, threshold=0.5, more=["evidence"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = _documents(spark, folder)
    model = quality_rules.fit_quality_rules(_labelled(docs, folder, "quality").where(_fold(4) != 2))
    return _judged(quality_rules.score_quality(docs, model), held_out=_fold(4) == 2, threshold=0.7, more=[])


def _judged(scored: DataFrame, held_out, threshold: float, more: list[str]) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"), *more)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_near_copies(_documents(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return vocabulary_alignment.align_vocabularies(_documents(spark, folder), BYTE_TOKENIZER, PIECE_TOKENIZER)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of its parts, learned from three quarters of them."""
    docs = _documents(spark, folder)
    model = language_spans.learn_languages(docs.where(_fold(4) != 2))
    found = language_spans.label_languages(docs, model)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "spans")
