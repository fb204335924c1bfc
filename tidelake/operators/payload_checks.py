"""Quality checks on the payment document: conversion failures and schema drift."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.payload import parse_text_struct, text_to_type
from tidelake.schemas import PAYMENT_LEAVES, PAYMENT_SCHEMA


def is_json_object(text: Column) -> Column:
    """True when the text is a complete JSON object (not an array, scalar or truncated text)."""
    return F.json_object_keys(text).isNotNull()


def cast_failures(feed: DataFrame, data_col: str = "data",
                  schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Per typed leaf (named as its refined column): values present, non-null and not convertible.

    Rows whose document is not a JSON object are left out; repeated rows count.
    One row per typed leaf, with 0 when nothing failed.
    """
    typed = [(path, dtype) for path, dtype in PAYMENT_LEAVES if not isinstance(dtype, T.StringType)]
    docs = feed.where(is_json_object(F.col(data_col))).select(
        parse_text_struct(F.col(data_col), schema).alias("_doc"))
    sums = []
    for path, dtype in typed:
        text = F.col("_doc")
        for part in path:
            text = text.getField(part)
        failed = text.isNotNull() & text_to_type(text, dtype).isNull()
        sums.append(F.sum(failed.cast("bigint")).alias("_".join(path)))
    totals = docs.agg(*sums)
    names = ["_".join(path) for path, _ in typed]
    stacked = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) as (column_name, failures)")


def known_paths(schema: T.StructType = PAYMENT_SCHEMA) -> list[str]:
    """Dotted paths of every leaf and every parent object of a schema."""
    out = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for field in struct.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            out.append(path)
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path)

    walk(schema, "")
    return out


def schema_drift(feed: DataFrame, data_col: str = "data", version_col: str = "_commit_version",
                 schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Object-member paths the schema does not know, with row counts and first version.

    Documents are parsed once into variants and walked level by level: each
    level explodes the members of the objects found at the previous one. Known
    non-object leaves are dropped at once, so each level carries only what can
    still lead to an unknown path, and the frontier shrinks with depth. Members
    of unknown objects are listed too. Levels are persisted while the walk runs
    so that no document is parsed twice; the small result is checkpointed to
    the shared checkpoint folder before they are released.
    """
    known = known_paths(schema)
    docs = feed.select(F.try_parse_json(F.col(data_col)).alias("_node"),
                       F.col(version_col).alias("_version"))
    frontier = docs.where(F.schema_of_variant("_node").startswith("OBJECT")).select(
        F.lit("").alias("_path"), "_node", "_version")
    held = []
    found = []
    while True:
        members = frontier.select(
            "_path", "_version",
            F.explode(F.col("_node").cast("map<string,variant>")).alias("_name", "_child"))
        path = F.when(F.col("_path") == "", F.col("_name")).otherwise(
            F.concat(F.col("_path"), F.lit("."), F.col("_name")))
        level = (members.select(path.alias("_path"), "_version", "_child",
                                F.schema_of_variant("_child").startswith("OBJECT").alias("_is_object"))
                 .where(~F.col("_path").isin(known) | F.col("_is_object"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        held.append(level)
        found.append(level.where(~F.col("_path").isin(known)).select("_path", "_version"))
        frontier = level.where(F.col("_is_object")).select(
            "_path", F.col("_child").alias("_node"), "_version")
        if frontier.isEmpty():
            break
    unknown = found[0]
    for part in found[1:]:
        unknown = unknown.unionByName(part)
    result = unknown.groupBy(F.col("_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_version").cast("bigint").alias("first_commit_version")).checkpoint(eager=True)
    for level in held:
        level.unpersist()
    return result
