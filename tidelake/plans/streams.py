"""Streaming jobs: log to table with checkpoints, and curated marts fed by the refined change feed.

Every job here runs a real Structured Streaming query. Run from a lake folder,
each uses a fresh folder under the shared checkpoint folder, runs with an
available-now trigger (all input present, then stop) and returns the table it
wrote. In production the same functions run with the default 15-second
processing-time trigger.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators import marts
from tidelake.plans import topics
from tidelake.schemas import LOG_SCHEMA, REFINED_CHANGE_KEY, REFINED_POSITION
from tidelake.session import new_work_dir
from tidelake.sources.files import stream_source_path, table_path
from tidelake.sources.log import topic_stream_scan as open_topic_stream
from tidelake.streaming import named, sinks
from tidelake.streaming.running import RunningMart, Source

REFINED_FEED = "refined_feed"
DAILY_KEYS = ["clientId", "transaction_date"]
MERCHANT_KEYS = ["paymentStore_Merchant_id", "transaction_date", "transaction_merchantCurrency"]


def refined_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The refined change feed as a stream, with the table's own schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def distinct_changes_stream(changes: DataFrame) -> DataFrame:
    """Distinct refined changes of a stream (or batch), however late a repeat arrives.

    A stream keeps the identity of every change seen in its state store.
    """
    return changes.dropDuplicates(REFINED_CHANGE_KEY)


def weighted_daily(changes: DataFrame, keys: list[str], amount_col: str) -> DataFrame:
    """Distinct changes, weighted and summed per key (a streaming aggregation when streaming)."""
    distinct = distinct_changes_stream(changes)
    summed = marts.sum_weighted(marts.weighted_measures(distinct, amount_col), keys)
    return marts.finish_amount(summed)


def start_client_daily_mart(refined_stream: DataFrame, mart_path: str, checkpoint: str, *,
                            trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep payments and amount per client per day current in the curated table.

    A streaming aggregation holds the running sums in the checkpointed state
    store; each trigger upserts the groups it changed and removes groups whose
    count reached 0.
    """
    result = weighted_daily(refined_stream, DAILY_KEYS, "transaction_homeAmount")
    return sinks.start_update(result, mart_path, checkpoint, DAILY_KEYS, trigger=trigger,
                              keep=F.col("payments") != 0)


def start_merchant_daily_mart(refined_stream: DataFrame, mart_path: str, checkpoint: str, *,
                              trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Rewrite payments and merchant-currency amount per merchant, day and currency on each trigger."""
    result = weighted_daily(refined_stream, MERCHANT_KEYS, "transaction_merchantAmount")
    return sinks.start_complete(result, mart_path, checkpoint, trigger=trigger, keep=F.col("payments") != 0)


def position_slot() -> Column:
    """The range of log offsets that a refined change belongs to."""
    return F.concat_ws("-", "_kafka_partition", F.floor(F.col("_kafka_offset") / named.OFFSETS_PER_RANGE))


def start_incremental_mart(refined_stream: DataFrame, name: str, root: str, checkpoint: str, *,
                           keys: list[str] | None = None, amount_col: str = "transaction_homeAmount",
                           trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep payments and amount per group current in the named mart, from each micro-batch's changes alone.

    A change counts once however late it is repeated, and the stream itself keeps no state. Groups without
    payments are hidden; what their amounts came to still counts when payments return.
    """
    keys = keys or DAILY_KEYS
    groups = ", ".join(f"`{k}` {refined_stream.schema[k].dataType.simpleString()}" for k in keys)
    mart = RunningMart(refined_stream.sparkSession, name, root, groups, f"payments bigint, amount {marts.MONEY_SUM}",
                       "sum(payments) AS payments, CAST(sum(amount) AS DOUBLE) AS amount", "sum(payments) <> 0").create()

    def totals(changes: DataFrame) -> DataFrame:
        summed = marts.sum_weighted(marts.weighted_measures(changes, amount_col), keys)
        return summed.withColumnRenamed("_amount_exact", "amount")

    columns = list(dict.fromkeys([*REFINED_CHANGE_KEY, *keys, amount_col]))
    source = Source("changes", columns, REFINED_CHANGE_KEY, REFINED_POSITION, position_slot(), totals)
    return mart.start(refined_stream, source, checkpoint, trigger=trigger)


def start_rows_per_client(refined_stream: DataFrame, table: str, checkpoint: str, *,
                          trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Complete output: input rows so far per clientId, the whole table replaced each trigger."""
    counts = refined_stream.groupBy("clientId").agg(F.count(F.lit(1)).alias("rows"))
    return sinks.start_complete(counts, table, checkpoint, trigger=trigger)


def start_rows_per_client_day(refined_stream: DataFrame, table: str, checkpoint: str, keys: list[str], *,
                              trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Update output: input rows so far per key, changed groups upserted each trigger."""
    counts = refined_stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return sinks.start_update(counts, table, checkpoint, keys, trigger=trigger)


# ------------------------------------------------------------------ jobs on a lake folder

def _refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refined_feed_stream(spark, table_path(tables_dir, REFINED_FEED))


def _named(job: str) -> str:
    return f"{job}_{uuid.uuid4().hex[:12]}"


def _incremental(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    work, name = new_work_dir(spark, job), _named(job)
    sinks.run_to_end(start_incremental_mart(_refined(spark, tables_dir), name, work, f"{work}/_checkpoints/mart",
                                            trigger=sinks.AVAILABLE_NOW))
    return spark.table(name)


def client_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming client-day mart, a named table, after all of the refined feed has been read."""
    return _incremental(spark, tables_dir, "client_daily_mart")


def merchant_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant-day mart, rewritten in full on each trigger."""
    work = new_work_dir(spark, "merchant_daily_mart")
    query = start_merchant_daily_mart(_refined(spark, tables_dir), f"{work}/curated/merchant_daily",
                                      f"{work}/_checkpoints/mart", trigger=sinks.AVAILABLE_NOW)
    sinks.run_to_end(query)
    schema = ("paymentStore_Merchant_id string, transaction_date date, "
              "transaction_merchantCurrency string, payments bigint, amount double")
    return sinks.read_latest_version(spark, f"{work}/curated/merchant_daily", _schema(spark, schema))


def mart_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client-day mart kept by adding each micro-batch's changes to the table."""
    return _incremental(spark, tables_dir, "mart_incremental")


def stream_complete_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per client of the refined feed, in a named table that each trigger replaces."""
    work, name = new_work_dir(spark, "stream_complete_sink"), _named("rows_per_client")
    counts = _refined(spark, tables_dir).groupBy("clientId").agg(F.count(F.lit(1)).alias("rows"))
    sinks.run_to_end(named.start_complete_table(counts, name, work, f"{work}/_checkpoints/q", trigger=sinks.AVAILABLE_NOW))
    return spark.table(name)


def stream_update_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per client and day of the refined feed, in a named table into which each trigger upserts."""
    work, name = new_work_dir(spark, "stream_update_sink"), _named("rows_per_client_day")
    counts = _refined(spark, tables_dir).groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    sinks.run_to_end(named.start_update_table(counts, name, f"{work}/table", f"{work}/_checkpoints/q", DAILY_KEYS,
                                              trigger=sinks.AVAILABLE_NOW))
    return spark.table(name).select(*counts.columns)


def _log_to_table(spark: SparkSession, log_stream: DataFrame, work: str, restarts: int = 1) -> DataFrame:
    table, checkpoint = f"{work}/table", f"{work}/_checkpoints/q"
    for _ in range(1 + restarts):
        sinks.run_to_end(sinks.start_append(log_stream, table, checkpoint, trigger=sinks.AVAILABLE_NOW))
    return sinks.read_appended(spark, table, LOG_SCHEMA)


def checkpointed_microbatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log streamed into a table, then resumed from the same checkpoint; each message stored once."""
    work = new_work_dir(spark, "checkpointed_microbatch")
    stream = open_topic_stream(spark, topics.EVENT_TOPIC, path=table_path(tables_dir, topics.EVENT_LOG))
    return _log_to_table(spark, stream, work)


def stream_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log appended by a checkpointed stream to a named table, partitioned as the topic is."""
    work = new_work_dir(spark, "stream_append_sink")
    stream = open_topic_stream(spark, topics.EVENT_TOPIC, path=table_path(tables_dir, topics.EVENT_LOG))
    sinks.run_to_end(sinks.start_append_table(
        stream, f"appended_events_{uuid.uuid4().hex[:12]}", f"{work}/_checkpoints/q", partition_by=["partition"],
        location=f"{work}/table", trigger=sinks.AVAILABLE_NOW))
    return sinks.read_appended(spark, f"{work}/table", LOG_SCHEMA)


def topic_stream_scan(spark: SparkSession, tables_dir: str, topic: str = topics.EVENT_TOPIC,
                      starting_offsets: str | dict = "earliest") -> DataFrame:
    """What an unbounded read of a topic delivers from its starting offsets."""
    work = new_work_dir(spark, "topic_stream_scan")
    name = topics.EVENT_LOG if topic == topics.EVENT_TOPIC else topics.CDC_LOG
    stream = open_topic_stream(spark, topic, path=table_path(tables_dir, name),
                               starting_offsets=starting_offsets)
    return _log_to_table(spark, stream, work, restarts=0)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema

