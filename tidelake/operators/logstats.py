"""Reports over the message log: positions, partition statistics, replay starts, duplicates.

A log position (topic, partition, offset) identifies a message. Overlapping
exports and backfills repeat whole rows, so every report first keeps one row
per position. All reports are aggregates whose shuffle carries one partial row
per group and input partition, so a hot partition or key does not overload one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.payload import text_to_timestamp
from tidelake.schemas import LOG_POSITION


def dedupe_positions(log: DataFrame) -> DataFrame:
    """One row per log position, its columns unchanged.

    Rows at one position are copies, so any of them may stand for it. Rows at
    different offsets are never merged, even with equal key and value.
    """
    return log.dropDuplicates(LOG_POSITION)


def topic_partition_stats(log: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, gaps, tombstones, time range."""
    positions = dedupe_positions(log.select("topic", "partition", "offset", "timestamp",
                                            F.col("value").isNull().alias("_tombstone")))
    stats = positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.col("_tombstone").cast("bigint")).alias("null_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return stats.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "null_values", "first_timestamp", "last_timestamp")


def offsets_for_time(log: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Per (topic, partition): the smallest offset with timestamp >= ``at`` (null when none).

    Text without a UTC offset is read as UTC.
    """
    at_col = text_to_timestamp(F.lit(at)) if isinstance(at, str) else F.lit(at)
    return log.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= at_col, F.col("offset"))).alias("offset"))


def producer_retry_duplicates(log: DataFrame) -> DataFrame:
    """Groups of distinct positions with equal topic, partition, key and value bytes.

    Null keys equal each other; null values are left out. One row per group
    with more than one offset. Bytes are compared through their length and
    SHA-256 digest, so the shuffles carry 80 bytes per message instead of its
    body.
    """
    def digest(column: str):
        return F.concat(F.sha2(F.coalesce(F.col(column), F.unhex(F.lit(""))), 256),
                        F.lit(":"), F.coalesce(F.length(column).cast("string"), F.lit("null")))

    keyed = log.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", digest("key").alias("_key"), digest("value").alias("_value"))
    grouped = dedupe_positions(keyed).groupBy("topic", "partition", "_key", "_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return (grouped.where(F.col("copies") > 1)
            .select("topic", "partition", "first_offset", "last_offset", "copies"))


def cdc_quality_report(log: DataFrame) -> DataFrame:
    """Messages per (topic, kind), kinds by how the envelope parses.

    First matching kind: tombstone (null value), empty (empty or white space),
    malformed (not JSON text of an object), no_payload (payload absent, null or
    not an object), bad_ts_ms (ts_ms present, not null and not an integer), ok.
    """
    positions = dedupe_positions(log.select("topic", "partition", "offset", "value"))
    text = positions.select("topic", F.make_valid_utf8(F.col("value").cast("string")).alias("v"))
    doc = text.select("topic", "v", F.try_parse_json(F.col("v")).alias("j"))
    payload = F.try_variant_get(F.col("j"), "$.payload", "variant")
    ts_ms = F.try_variant_get(F.col("j"), "$.payload.ts_ms", "variant")
    kind_of = F.schema_of_variant
    kind = (F.when(F.col("v").isNull(), "tombstone")
            .when(F.col("v").rlike(r"^\s*$"), "empty")
            .when(F.col("j").isNull() | ~kind_of(F.col("j")).startswith("OBJECT"), "malformed")
            .when(payload.isNull() | ~F.coalesce(kind_of(payload).startswith("OBJECT"), F.lit(False)),
                  "no_payload")
            .when(ts_ms.isNotNull() & (kind_of(ts_ms) != "NULL")
                  & ~kind_of(ts_ms).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "bad_ts_ms")
            .otherwise("ok"))
    return doc.groupBy("topic", kind.alias("kind")).agg(F.count(F.lit(1)).alias("messages"))
