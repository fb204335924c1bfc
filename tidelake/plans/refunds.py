"""Refunds: their topic lands in ``raw.refund``, and ``curated.client_net`` sets them against payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators import decode, marts
from tidelake.operators.refine import utc_date
from tidelake.plans import ingest, topics
from tidelake.plans.lakehouse import lake_root
from tidelake.plans.streams import REFINED_FEED, position_slot, refined_feed_stream
from tidelake.schemas import LOG_POSITION, LOG_SCHEMA, REFINED_CHANGE_KEY, REFINED_POSITION
from tidelake.sources import registry
from tidelake.sources.files import read_table, table_path
from tidelake.sources.log import topic_stream_scan
from tidelake.streaming import sinks
from tidelake.streaming.named import NamedTable
from tidelake.streaming.running import RunningMart, Source

_COORDINATES = ["topic", "partition", "offset", "timestamp"]
REFUND_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in _COORDINATES] + [
    T.StructField("clientId", T.StringType(), False), T.StructField("refundId", T.StringType()),
    T.StructField("amount", T.DoubleType())])
_LATER_FIELDS = [T.StructField("reason", T.StringType())]
_BYTES, _STATUS = "_bytes", "status"


class Refunds:
    """The named refund tables of a lake; the mart and the refunds behind it are kept in ``buckets``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.refunds = NamedTable(spark, "raw.refund", root, REFUND_SCHEMA, LOG_POSITION)
        self.quarantine = NamedTable(spark, "raw.refund_quarantine", root, ingest.quarantine_schema(spark), LOG_POSITION)
        self.net = RunningMart(
            spark, "curated.client_net", root, "clientId string, day date",
            f"payments bigint, refunds bigint, payment_amount {marts.MONEY_SUM}, refund_amount {marts.MONEY_SUM}",
            "sum(payments) AS payments, sum(refunds) AS refunds, CAST(sum(payment_amount) AS DOUBLE) AS payment_amount, "
            "CAST(sum(refund_amount) AS DOUBLE) AS refund_amount, "
            "CAST(sum(payment_amount) - sum(refund_amount) AS DOUBLE) AS net_amount",
            "sum(payments) <> 0 OR sum(refunds) <> 0", buckets)

    def open(self) -> Refunds:
        """Create the tables where they are absent; names that stand for another lake's tables move to this one's."""
        for zone in ("raw", "curated"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone} LOCATION '{self.root}/{zone}'")
        for table in (self.refunds, self.quarantine):
            table.create(move=True)
        self.net.create(move=True)
        return self

    def start_refunds(self, log_stream: DataFrame, versions: dict[int, str],
                      trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
        """Land refund messages, each decoded with its own version of the schema (``versions`` by id).

        Messages that cannot be decoded or name no client go to the quarantine with their bytes. A field that
        only some versions have becomes a column when the first message brings a value for it.
        """
        decoded = decode.decode_with_status(
            log_stream.withColumn(_BYTES, F.col("value")), versions, registry.with_fields_of_all(list(versions.values())),
            keep=[*_COORDINATES, "timestampType", "key", _BYTES])
        status = F.when((F.col(_STATUS) == "ok") & (F.col("clientId") == ""), "empty_client").otherwise(F.col(_STATUS))

        def land(batch: DataFrame, batch_id: int) -> None:
            batch = sinks.consumed(batch)   # decoded once for both tables
            try:
                good = batch.where(F.col(_STATUS) == "ok").select(
                    *REFUND_SCHEMA.names, *[f.name for f in _LATER_FIELDS if f.name in batch.columns])
                self.refunds.gain_columns([f for f in _LATER_FIELDS if f.name in good.columns
                                           and not good.where(F.col(f.name).isNotNull()).isEmpty()])
                for field in _LATER_FIELDS:
                    if field.name not in good.columns:
                        good = good.withColumn(field.name, F.lit(None).cast(field.dataType))
                self.refunds.land(good, batch_id)
                rejected = (batch.where(F.col(_STATUS) != "ok").withColumn("value", F.col(_BYTES))
                            .withColumn("reason", F.col(_STATUS)).select(*ingest.QUARANTINE_COLUMNS))
                self.quarantine.land(rejected, batch_id)
            finally:
                batch.unpersist()

        return sinks.start_batches(decoded.withColumn(_STATUS, status), f"{self.root}/_checkpoints/refunds", land, trigger=trigger)

    def start_net_payments(self, refined_changes: DataFrame,
                           trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
        """Count current payments into the net mart, following their corrections and deletes."""
        return self.net.start(refined_changes, _payments(), f"{self.root}/_checkpoints/net-payments", trigger=trigger)

    def start_net_refunds(self, trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
        """Count landed refunds into the net mart."""
        return self.net.start(self.refunds.changes_stream(), _refunds(self.buckets), f"{self.root}/_checkpoints/net-refunds", trigger=trigger)


def _payment_totals(changes: DataFrame) -> DataFrame:
    current = marts.current_by_position(changes, ["clientId", "transaction_date", "transaction_homeAmount"])
    return current.groupBy("clientId", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(marts.money("transaction_homeAmount")).alias("payment_amount"))


def _refund_totals(messages: DataFrame) -> DataFrame:
    """Messages with the same client and refund id are one refund, the earliest."""
    refunds = messages.groupBy("clientId", "refundId").agg(
        F.min(F.struct("timestamp", "partition", "offset", "amount")).alias("first"))
    return refunds.groupBy("clientId", utc_date(F.col("first.timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum(marts.money(F.col("first.amount"))).alias("refund_amount"))


def _payments() -> Source:
    return Source("payments", [*REFINED_CHANGE_KEY, "clientId", "transaction_date", "transaction_homeAmount"],
                  REFINED_CHANGE_KEY, REFINED_POSITION, position_slot(), _payment_totals)


def _refunds(slots: int) -> Source:
    slot = F.pmod(F.xxhash64("clientId", "refundId"), F.lit(slots))
    return Source("refunds", REFUND_SCHEMA.names, LOG_POSITION, ["clientId", "refundId"], slot, _refund_totals)


def client_net_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Payments, refunds and net amount per client and day, with all messages and changes that have arrived.

    Like ``lakehouse_refresh``, a later call continues the lake of its folder.
    """
    lake = Refunds(spark, root or lake_root(spark, tables_dir)).open()
    versions = registry.value_schema_versions(read_table(spark, tables_dir, topics.REGISTRY), topics.REFUND_TOPIC)
    log = topic_stream_scan(spark, topics.REFUND_TOPIC, path=table_path(tables_dir, topics.REFUND_LOG))
    payments = refined_feed_stream(spark, table_path(tables_dir, REFINED_FEED))
    sinks.run_to_end(lake.start_refunds(log, versions, sinks.AVAILABLE_NOW))
    sinks.run_to_end(lake.start_net_refunds(sinks.AVAILABLE_NOW))
    sinks.run_to_end(lake.start_net_payments(payments, sinks.AVAILABLE_NOW))
    return lake.net.rows()
