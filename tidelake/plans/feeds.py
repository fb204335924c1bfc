"""Jobs over the change feed of raw.transaction and the merchant snapshots.

``transaction_feed`` is the raw table's change feed; ``merchant_snapshot``
holds full exports of the merchant table, one per snapshot version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.payload import parse_payload, parse_text_struct, text_to_timestamp
from tidelake.operators import changes, payload_checks, refine
from tidelake.operators.flatten import flatten_struct as flatten_columns
from tidelake.schemas import MERCHANT_COLUMNS
from tidelake.sources.files import read_table, spread

TRANSACTION_FEED, MERCHANT_SNAPSHOT = "transaction_feed", "merchant_snapshot"
PAYMENT_TIME_SCHEMA = T.StructType([T.StructField("transaction", T.StructType([
    T.StructField("time", T.TimestampType())]))])
_POSITION = ["topic", "partition", "offset", "_change_type", "_commit_version"]


def transaction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRANSACTION_FEED)


def transaction_feed_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw change feed spread over the cluster before its documents are parsed."""
    return spread(transaction_feed(spark, tables_dir))


def lineage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw change feed with log columns renamed _kafka_* and change columns _raw_*."""
    return refine.lineage_columns(transaction_feed(spark, tables_dir))


def derive_partition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment time and its UTC day for every raw change."""
    feed = transaction_feed_to_parse(spark, tables_dir)
    doc = parse_text_struct(F.col("data"), PAYMENT_TIME_SCHEMA)
    staged = feed.select(*_POSITION, doc.getField("transaction").getField("time").alias("_time"))
    timed = staged.select(*_POSITION, text_to_timestamp(F.col("_time")).alias("transaction_time"))
    return refine.derive_partition_date(timed)


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw changes whose clientId is null, empty or white space (the rows a write refuses)."""
    feed = transaction_feed(spark, tables_dir)
    return refine.not_null_violations(feed).select(
        "topic", "partition", "offset", "_commit_version", "_change_type", "clientId")


def change_feed_commit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts by change type for every commit of the raw change feed."""
    return changes.commit_summary(transaction_feed(spark, tables_dir))


def change_feed_from_version(spark: SparkSession, tables_dir: str,
                             starting_version: int | str = 0) -> DataFrame:
    """Raw changes from a commit version on (inclusive), or from 'latest'."""
    feed = transaction_feed(spark, tables_dir)
    return changes.changes_from(feed, changes.resolve_start_version(feed, starting_version=starting_version))


def change_feed_from_timestamp(spark: SparkSession, tables_dir: str,
                               starting_timestamp: str = "2025-03-20 00:00:00") -> DataFrame:
    """Raw changes from the first commit at or after a time (UTC) on."""
    feed = transaction_feed(spark, tables_dir)
    start = changes.resolve_start_version(feed, starting_timestamp=starting_timestamp)
    return changes.changes_from(feed, start)


def change_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A feed read with no start: the table at its newest version as inserts.

    Later commits would follow as they are; over the existing feed there are none.
    """
    feed = transaction_feed(spark, tables_dir)
    newest = changes.newest_commit(feed)
    if newest is None:
        return feed.limit(0)
    version, commit_time = newest
    snapshot = changes.snapshot_as_inserts(feed, version, commit_time)
    return snapshot.unionByName(changes.changes_from(feed, version + 1))


def raw_snapshot_as_of_version(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """raw.transaction rows as of commit ``version`` (the newest when None), rebuilt from its change feed."""
    return changes.net_rows(transaction_feed(spark, tables_dir), version)


def change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant table changes between consecutive full snapshots."""
    snapshots = read_table(spark, tables_dir, MERCHANT_SNAPSHOT)
    return changes.change_capture(snapshots, "id", MERCHANT_COLUMNS)


def refine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw changes as 92-column refined rows.

    Rows with a null or empty clientId cannot land in refined; they are left to
    the quarantine (see ``not_null_check``) so that the rest of the batch lands.
    """
    feed = transaction_feed_to_parse(spark, tables_dir)
    return refine.refine_changes(feed.where(~refine.violates_not_null("clientId")))


def json_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw change with its payment document as a typed nested struct."""
    feed = transaction_feed_to_parse(spark, tables_dir)
    return feed.select(*_POSITION, parse_payload(F.col("data")).alias("payment"))


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw change with one typed column per document leaf (path parts joined by '_')."""
    parsed = json_payload_parse(spark, tables_dir)
    return flatten_columns(parsed, "payment", keep_name=False)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw changes cleansed into the refined table's exact columns and types."""
    return refine.refine_changes(transaction_feed_to_parse(spark, tables_dir), check_not_null=False)


def conform_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed refined column, payload values that are present but do not convert."""
    return payload_checks.cast_failures(transaction_feed_to_parse(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload paths the refined schema does not know, with counts and first commit version."""
    return payload_checks.schema_drift(transaction_feed_to_parse(spark, tables_dir))


def current_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant table now, folded from its captured changes (one row per merchant).

    Applying every captured change in commit order gives the newest snapshot
    back, so downstream jobs can keep a merchant dimension from changes alone.
    """
    captured = changes.change_capture(read_table(spark, tables_dir, MERCHANT_SNAPSHOT), "id", MERCHANT_COLUMNS)
    return changes.net_rows(captured)
