"""Merge the small files of a named table's partitions while readers and writers go on.

The rows of a fragmented partition are written to a folder of their own, and the catalog then
switches the partition to it. Readers see the old files or the merged ones, other partitions are not
touched, and the table's change feed holds no trace of it. The old files are left to the vacuum.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.storage import DEFAULT_MIN_FILES, DEFAULT_TARGET_BYTES
from tidelake.streaming.named import create_table, insert, location


def small_files(table: DataFrame, partition_by: list[str], target_bytes: int = DEFAULT_TARGET_BYTES,
                written: DataFrame | None = None) -> DataFrame:
    """Rows, bytes and files of each partition, and how many of the files are under ``target_bytes``.

    With ``written``, only the partitions of those rows are looked at.
    """
    files = table.select(*partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    if written is not None:
        files = files.join(written.select(*partition_by).distinct(), partition_by, "left_semi")
    return (files.groupBy(*partition_by, "file").agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("rows"))
            .groupBy(*partition_by).agg(
                F.sum("rows").alias("rows"), F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files"),
                F.count(F.when(F.col("size") < target_bytes, 1)).alias("small_files")))


def _literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def merge_fragmented(spark: SparkSession, name: str, partition_by: list[str], written: DataFrame | None = None,
                     target_bytes: int = DEFAULT_TARGET_BYTES, min_files: int = DEFAULT_MIN_FILES) -> int:
    """Merge every partition with ``min_files`` small files or more; returns how many there were.

    ``written`` holds rows of the last append: only their partitions can have become fragmented, so only
    those are looked at. A merge rewrites the whole partition, so a table with very large ones should
    be partitioned further, by day for example. What was merged is noted in the table ``<name>_merges``.
    Partition columns must not be null.
    """
    fragmented = small_files(spark.table(name), partition_by, target_bytes, written).where(F.col("small_files") >= min_files)
    merges, path = f"{name}_merges", location(spark, name).rstrip("/")
    key_fields = [spark.table(name).schema[c] for c in partition_by]
    create_table(spark, merges, T.StructType([*key_fields, T.StructField("small_files", T.LongType()),
                                              T.StructField("files", T.LongType()), T.StructField("merged_at", T.TimestampType())]),
                 f"{path}_merges")
    chosen = spark.createDataFrame(fragmented.collect(), fragmented.schema)   # a row per partition that is due
    if chosen.isEmpty():
        return 0

    # Files of two to four times the target do not count as small again.
    slot = F.pmod(F.xxhash64("_source.file_path", "_source.row_index"),
                  F.greatest(F.lit(1), F.floor(F.col("bytes") / (2 * target_bytes))))
    columns = [F.col(f"`{c}`") for c in spark.table(name).columns]
    folder = f"{path}_merged/{uuid.uuid4().hex[:12]}"
    (spark.table(name).withColumn("_source", F.col("_metadata")).join(F.broadcast(chosen.select(*partition_by, "bytes")), partition_by)
     .select(*columns, slot.alias("_slot")).repartition(*partition_by, "_slot").drop("_slot")
     .write.partitionBy(*partition_by).parquet(folder))

    merged = spark.read.schema(spark.table(name).schema).parquet(folder)
    encoded = F.regexp_replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), "[+]", "%2B")   # a URL's path keeps its plus signs
    folders = merged.select(*partition_by, F.url_decode(encoded).alias("folder")).distinct()
    for row in folders.collect():
        spec = ", ".join(f"`{c}` = {_literal(row[c])}" for c in partition_by)
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {_literal(row['folder'])}")
    spark.catalog.refreshTable(name)
    insert(chosen.withColumn("merged_at", F.current_timestamp()), merges, [])
    return chosen.count()
