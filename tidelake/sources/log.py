"""Read a topic of the message log, live or archived, in batch or as a stream.

Offsets follow the broker's conventions: per-partition JSON such as
``{"Transaction": {"0": 1200}}``, ``-2`` for earliest, ``-1`` for latest, and the
words ``earliest`` / ``latest`` for all partitions. Starts are inclusive and
ends exclusive. A partition missing from the JSON keeps the default bound
(earliest for a start, latest for an end).

An archived log is a Parquet folder with the seven log columns. Offset bounds
become plain comparisons on ``partition`` and ``offset`` so that Parquet
row-group statistics can skip data. A live broker is read through Spark's Kafka
source when its package is on the classpath; connection options come from the
caller.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import fs
from tidelake.schemas import LOG_SCHEMA
from tidelake.sources.files import stream_source_path

EARLIEST, LATEST = -2, -1
_START_FILE = "_latest_offsets.json"


def parse_offsets(spec: str | dict | None, topic: str, default: int) -> tuple[int, dict[int, int]]:
    """Offset spec to (default bound, {partition: bound}); bounds may be -2 or -1."""
    if spec is None:
        return default, {}
    if isinstance(spec, str):
        word = spec.strip().lower()
        if word == "earliest":
            return EARLIEST, {}
        if word == "latest":
            return LATEST, {}
        spec = json.loads(spec)
    if not isinstance(spec, dict):
        raise ValueError(f"offsets must be 'earliest', 'latest' or JSON, got {spec!r}")
    unknown = [t for t in spec if t != topic]
    if unknown:
        raise ValueError(f"offsets name topics {unknown} but the read is of topic {topic!r}")
    per_partition = {int(p): int(o) for p, o in spec.get(topic, {}).items()}
    for p, o in per_partition.items():
        if o < -2:
            raise ValueError(f"offset {o} for partition {p} is not valid")
    return default, per_partition


def _one_bound(bound: int, is_start: bool, latest: Column | None = None) -> Column:
    if bound == EARLIEST:
        return F.lit(is_start)
    if bound == LATEST:
        if not is_start:
            return F.lit(True)
        return F.lit(False) if latest is None else F.col("offset") > latest
    return F.col("offset") >= F.lit(bound) if is_start else F.col("offset") < F.lit(bound)


def _bound_predicate(default: int, per_partition: dict[int, int], is_start: bool,
                     latest_by_partition: Column | None = None) -> Column:
    """Per-partition bounds as an OR of simple comparisons, which file sources push down."""
    listed = sorted(per_partition)
    terms = [(F.col("partition") == F.lit(p)) & _one_bound(b, is_start, latest_by_partition)
             for p, b in sorted(per_partition.items())]
    rest = _one_bound(default, is_start, latest_by_partition)
    if listed:
        rest = ~F.col("partition").isin(listed) & rest
    predicate = rest
    for term in terms:
        predicate = predicate | term
    return predicate


def offset_range_filter(starting: str | dict | None = "earliest", ending: str | dict | None = "latest",
                        topic: str = "") -> Column:
    """Predicate selecting start <= offset < end per partition (batch semantics)."""
    s_default, s_parts = parse_offsets(starting, topic, EARLIEST)
    e_default, e_parts = parse_offsets(ending, topic, LATEST)
    return _bound_predicate(s_default, s_parts, True) & _bound_predicate(e_default, e_parts, False)


def read_archived_log(spark: SparkSession, path: str) -> DataFrame:
    """The archived log as a batch DataFrame with the fixed seven-column schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def topic_batch_scan(log: DataFrame, topic: str, starting_offsets: str | dict = "earliest",
                     ending_offsets: str | dict = "latest") -> DataFrame:
    """Rows of ``topic`` whose offset lies in [start, end) for their partition.

    'latest' as the end includes every row present; an empty range gives no rows.
    Repeated rows stay repeated.
    """
    return log.where((F.col("topic") == topic)
                     & offset_range_filter(starting_offsets, ending_offsets, topic))


def read_topic_batch(spark: SparkSession, topic: str, starting_offsets: str | dict = "earliest",
                     ending_offsets: str | dict = "latest", *, path: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """A bounded read of ``topic``: from the archived log at ``path``, else from the broker."""
    if path is not None:
        return topic_batch_scan(read_archived_log(spark, path), topic, starting_offsets, ending_offsets)
    reader = (spark.read.format("kafka").option("subscribe", topic)
              .option("startingOffsets", starting_offsets if isinstance(starting_offsets, str)
                      else json.dumps(starting_offsets))
              .option("endingOffsets", ending_offsets if isinstance(ending_offsets, str)
                      else json.dumps(ending_offsets)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def topic_stream_scan(spark: SparkSession, topic: str, *, path: str | None = None,
                      starting_offsets: str | dict = "earliest", checkpoint: str | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """An unbounded read of ``topic``, from 'earliest' by default.

    With ``path`` the archived log folder is read as a file stream (new files are
    picked up on later triggers). Without it the Kafka source is used with the
    caller's connection ``options``. With 'latest', rows present when the stream
    is defined are skipped: the newest offset per partition is looked up once
    (one small aggregate, one row per partition). Give the query's ``checkpoint`` too: the
    start is then kept beside it, and a restarted stream reads what arrived while it was stopped.
    """
    options = dict(options or {})
    if path is None:
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        offsets = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
        reader = reader.option("startingOffsets", offsets)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()

    default, per_partition = parse_offsets(starting_offsets, topic, EARLIEST)
    stream = spark.readStream.schema(LOG_SCHEMA)
    for key, value in options.items():
        stream = stream.option(key, value)
    stream = stream.parquet(stream_source_path(spark, path)).where(F.col("topic") == topic)
    uses_latest = default == LATEST or LATEST in per_partition.values()
    latest_col = None
    if uses_latest:
        saved = fs.read_text(spark, f"{checkpoint}/{_START_FILE}") if checkpoint else None
        if saved:
            mapping = {int(partition): offset for partition, offset in json.loads(saved).items()}
        else:
            newest = (read_archived_log(spark, path).where(F.col("topic") == topic)
                      .groupBy("partition").agg(F.max("offset").alias("o")).collect())
            mapping = {row["partition"]: row["o"] for row in newest}
            if checkpoint:
                fs.write_text(spark, f"{checkpoint}/{_START_FILE}", json.dumps(mapping))
        latest_col = F.lit(-1).cast("bigint")
        for partition, offset in sorted(mapping.items()):
            latest_col = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(latest_col)
    return stream.where(_bound_predicate(default, per_partition, True, latest_col))
