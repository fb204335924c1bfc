"""The operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables ``documents``,
``pages``, ``embeddings`` and ``labels``, and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import (
    centroid_clusters,
    exact_copies,
    license_scan,
    line_labels,
    ngram_join,
    packing,
    personal_data,
    quality_model,
    repeated_passages,
    secret_scan,
    sentencepiece_codec,
    vector_codes,
    warc,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays, comparing texts without white space."""
    return exact_copies.exact_copies(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles."""
    return ngram_join.similar_documents(_documents(spark, folder), words_per_shingle=4, percent=85)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text and whether its content lines keep it."""
    return line_labels.judge_lines(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each text, learnt from the labelled ones."""
    return quality_model.score_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, tokens and passwords in each text."""
    return secret_scan.find_secrets(_documents(spark, folder))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each text, with the model named by ``TOKENIZER_DIR``."""
    return sentencepiece_codec.encode_documents(_documents(spark, folder), sentencepiece_codec.default_model())


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and padded batch of each text, by its number of tokens."""
    return packing.pack_texts(_documents(spark, folder), sentencepiece_codec.default_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through the capture index."""
    return warc.archive_and_read_back(spark.read.parquet(f"{folder}/pages.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in each text."""
    return personal_data.find_personal_data(_documents(spark, folder))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each text less the 50-word runs that an earlier document has: word counts and a digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for each embedding vector, with 256 entries per codebook."""
    return vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding vectors in eight clusters."""
    return centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each text names or quotes."""
    return license_scan.find_licenses(_documents(spark, folder))
