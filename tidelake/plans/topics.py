"""Jobs over the archived message log of a lake folder.

Each job takes the session and the folder that holds the archived tables
(``event_log``, ``cdc_log``, ``schema_registry``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.operators import decode, logstats
from tidelake.sources import registry
from tidelake.sources.files import read_table, spread, table_path
from tidelake.sources.log import read_archived_log, read_topic_batch

EVENT_TOPIC, CDC_TOPIC, REFUND_TOPIC = "Transaction", "Client", "Refund"
EVENT_LOG, CDC_LOG, REFUND_LOG, REGISTRY = "event_log", "cdc_log", "refund_log", "schema_registry"


def event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archived_log(spark, table_path(tables_dir, EVENT_LOG))


def cdc_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archived_log(spark, table_path(tables_dir, CDC_LOG))


def both_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_log(spark, tables_dir).unionByName(cdc_log(spark, tables_dir))


def event_value_schema(spark: SparkSession, tables_dir: str, topic: str = EVENT_TOPIC) -> str:
    """The newest value schema of the event topic, looked up once per job."""
    return registry.latest_value_schema(read_table(spark, tables_dir, REGISTRY), topic)


def message_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture messages with key and value as UTF-8 text."""
    return decode.message_to_text(cdc_log(spark, tables_dir))


def strip_wire_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magic byte, schema id and Avro body of every event message."""
    return decode.strip_wire_header(event_log(spark, tables_dir))


def avro_decode(spark: SparkSession, tables_dir: str, mode: str = decode.PERMISSIVE) -> DataFrame:
    """Event messages decoded with the topic's newest value schema."""
    return decode.avro_decode(spread(event_log(spark, tables_dir)), event_value_schema(spark, tables_dir), mode)


def decode_by_schema_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event message decoded with the schema its header names, with a status."""
    reg = read_table(spark, tables_dir, REGISTRY)
    positions = logstats.dedupe_positions(event_log(spark, tables_dir))
    return decode.decode_with_status(positions, registry.schemas_by_id(reg),
                                     registry.latest_value_schema(reg, EVENT_TOPIC))


def refund_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct refund message decoded with its own version of the refund schema, with a status.

    Versions gained and lost the field ``reason``; it is null where a version lacks it.
    """
    versions = registry.value_schema_versions(read_table(spark, tables_dir, REGISTRY), REFUND_TOPIC)
    refunds = logstats.dedupe_positions(read_archived_log(spark, table_path(tables_dir, REFUND_LOG)))
    decoded = decode.decode_with_status(refunds, versions, registry.with_fields_of_all(list(versions.values())),
                                        keep=["topic", "partition", "offset", "timestamp"])
    return decoded.select("topic", "partition", "offset", "timestamp", "schema_id", "status",
                          "clientId", "refundId", "amount", "reason")


def latest_topic_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's newest registered schema."""
    return registry.latest_topic_schema(read_table(spark, tables_dir, REGISTRY))


def topic_batch_scan(spark: SparkSession, tables_dir: str, topic: str = EVENT_TOPIC,
                     starting_offsets: str | dict = "earliest",
                     ending_offsets: str | dict = "latest") -> DataFrame:
    """A bounded offset range of one topic's archived log."""
    name = EVENT_LOG if topic == EVENT_TOPIC else CDC_LOG
    return read_topic_batch(spark, topic, starting_offsets, ending_offsets, path=table_path(tables_dir, name))


def dedupe_topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with one row per log position."""
    return logstats.dedupe_positions(event_log(spark, tables_dir))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, message count, gaps, tombstones and time range per topic partition."""
    return logstats.topic_partition_stats(both_logs(spark, tables_dir))


def offsets_for_time(spark: SparkSession, tables_dir: str,
                     at: str = "2025-03-15 00:00:00") -> DataFrame:
    """Per topic partition, the first offset at or after time ``at`` (UTC)."""
    return logstats.offsets_for_time(both_logs(spark, tables_dir), at)


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event messages sent more than once with identical key and value."""
    return logstats.producer_retry_duplicates(event_log(spark, tables_dir))


def cdc_envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture messages parsed into the eight envelope columns."""
    return decode.cdc_envelope_parse(cdc_log(spark, tables_dir))


def expand_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture envelopes lifted beside the log coordinates."""
    return decode.expand_envelope(cdc_log(spark, tables_dir))


def cdc_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture messages counted by how their envelope parses."""
    return logstats.cdc_quality_report(cdc_log(spark, tables_dir))
