"""Streaming sinks and jobs: exactly-once after restarts, multi-batch marts, sink rules."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from tidelake.operators import decode, marts
from tidelake.sources.log import topic_stream_scan


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def fresh(spark, label):
    return f"{spark.sparkContext.getCheckpointDir()}/{label}-{uuid.uuid4().hex[:8]}"


def forget_last_commit(checkpoint: str) -> None:
    """Make the last micro-batch look unfinished: as if the run stopped after
    writing its output and before recording it in the checkpoint."""
    commits = os.path.join(local(checkpoint), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def split_feed(spark, source: str, target: str, pieces: int) -> None:
    """Copy a feed into ``pieces`` files by commit version, so a stream reads it in several batches."""
    feed = spark.read.parquet(source)
    bounds = feed.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    low, high = bounds[0], bounds[1]
    step = (high - low) // pieces + 1
    for i in range(pieces):
        part = feed.where((F.col("_commit_version") >= low + i * step) & (F.col("_commit_version") < low + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(target)


def test_not_null_on_a_binary_column_checks_nulls_only(spark):
    from tidelake.operators.refine import enforce_not_null
    df = spark.createDataFrame([(b"",), (b"x",)], "key binary")
    assert enforce_not_null(df, "key").count() == 2
