"""From raw documents to batches of clean training text.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns they were given.

Null and empty texts fail the quality rules. Of rows with equal texts one stays, whatever their
ids, and an empty table stays empty. Each stage sets the library's session defaults, which bound the
memory of Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm.exact_copies import drop_exact_copies
from tidelake.llm.line_labels import keep_content
from tidelake.llm.ngram_join import drop_similar
from tidelake.llm.packing import pack_texts
from tidelake.llm.personal_data import mask_personal_data
from tidelake.llm.sentencepiece_codec import default_model
from tidelake.llm.stored import stored
from tidelake.session import apply_defaults


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    apply_defaults(spark)
    return keep_content(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    apply_defaults(spark)
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class that shares 80% of its five-word shingles."""
    apply_defaults(spark)
    return drop_similar(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    apply_defaults(spark)
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put every document into a batch of texts with a similar number of tokens."""
    apply_defaults(spark)
    return pack_texts(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
