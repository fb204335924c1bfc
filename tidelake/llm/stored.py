"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.session import new_work_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet under ``spark.checkpoint.dir`` and read them back.

    Later steps then read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without_ids(rows: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not among the dropped ids; rows without an id stay."""
    return rows.join(dropped.select(id_col), id_col, "left_anti").select(*rows.columns)
