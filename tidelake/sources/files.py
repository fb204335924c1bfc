"""Read the archived tables of a lake folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake import fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; the schema is the file's own."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: folders as they are, a single file as an exact glob.

    File streams watch folders; a table stored as one file is read through the
    glob ``<parent>/{<name>}``, which matches that file alone.
    """
    if fs.is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``minimum`` tasks (default: the cluster's
    parallelism) when its files give fewer, before a CPU-heavy step. A table of
    many files is left as it is. ``df`` must be a scan: after a shuffle, asking for the
    number of partitions would run it."""
    try:
        target = minimum or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except AttributeError:  # sessions without RDD access keep the input as it is
        return df
    return df.repartition(target) if current < target else df
