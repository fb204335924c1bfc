"""Raw-to-refined steps: lineage names, partition date, exact schema, key check.

``refine_changes`` chains them: it turns the change feed of ``raw.transaction``
into rows of ``refined.transaction``. Every step is a narrow projection, so the
whole refine hop runs as one shuffle-free stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.payload import parse_text_struct, typed_leaves
from tidelake.schemas import (CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, LOG_COORDINATES,
                              PAYMENT_SCHEMA, REFINED_SCHEMA)

# Log coordinates become _kafka_* and raw change columns _raw_* in the refined zone.
LOG_LINEAGE = {name: f"_kafka_{name}" for name in LOG_COORDINATES}
CHANGE_LINEAGE = {CHANGE_TYPE: "_raw_change_type", COMMIT_VERSION: "_raw_commit_version",
                  COMMIT_TIMESTAMP: "_raw_commit_timestamp"}


def lineage_columns(df: DataFrame) -> DataFrame:
    """Rename log and change-feed columns to their refined-zone names.

    Order: the five ``_kafka_`` columns, the remaining columns in their order,
    then the three ``_raw_`` columns.
    """
    head = [F.col(f"`{c}`").alias(LOG_LINEAGE[c]) for c in LOG_COORDINATES if c in df.columns]
    tail = [F.col(f"`{c}`").alias(n) for c, n in CHANGE_LINEAGE.items() if c in df.columns]
    middle = [F.col(f"`{c}`") for c in df.columns if c not in LOG_LINEAGE and c not in CHANGE_LINEAGE]
    return df.select(*head, *middle, *tail)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def derive_partition_date(df: DataFrame, source: str = "transaction_time",
                          name: str = "transaction_date") -> DataFrame:
    """Add the partition date as the UTC day of ``source``."""
    return df.withColumn(name, utc_date(source))


def conform_schema(df: DataFrame, schema: T.StructType = REFINED_SCHEMA) -> DataFrame:
    """Select exactly ``schema``: its column order, its types (values that do not
    convert become null) and typed nulls for columns the input lacks."""
    present = {c.lower(): c for c in df.columns}
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            columns.append(F.col(f"`{source}`").alias(field.name))
        else:
            columns.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def violates_not_null(column: str) -> Column:
    """True when a key column is null, empty or only white space."""
    return F.col(column).isNull() | F.col(column).rlike(r"^\s*$")


def not_null_violations(df: DataFrame, column: str = "clientId") -> DataFrame:
    """The rows that break the NOT NULL constraint on ``column``."""
    return df.where(violates_not_null(column))


def enforce_not_null(df: DataFrame, column: str = "clientId") -> DataFrame:
    """Fail any job writing ``df`` if a row has a null or empty ``column``.

    The check is part of the write's own projection, so the task that meets the
    row raises before its output is committed and nothing of the batch lands.
    """
    dtype = df.schema[column].dataType
    broken = violates_not_null(column) if isinstance(dtype, T.StringType) else F.col(column).isNull()
    guard = F.when(broken, F.raise_error(F.lit(f"NOT NULL constraint violated: {column} is null or empty")))
    return df.withColumn(column, F.coalesce(guard.cast(dtype), F.col(column)))


def flatten_payload(df: DataFrame, data_col: str = "data", schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Replace the JSON ``data`` column by one typed column per document leaf.

    The document is parsed once into a struct of texts; every leaf is then
    converted from that one column.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != data_col]
    staged = df.select(*others, parse_text_struct(F.col(data_col), schema).alias("_doc"))
    return staged.select(*others, *typed_leaves(F.col("_doc"), schema))


def refine_changes(raw_changes: DataFrame, check_not_null: bool = True) -> DataFrame:
    """Change rows of raw.transaction to refined.transaction rows.

    Keeps every change (inserts, pre/post images, deletes) with its type in
    ``_raw_change_type``; downstream marts weight by it. With
    ``check_not_null`` a null or empty clientId fails the job that writes the
    result; read-only analyses may turn the check off and see such rows.
    """
    flat = flatten_payload(lineage_columns(raw_changes))
    dated = derive_partition_date(flat)
    conformed = conform_schema(dated, REFINED_SCHEMA)
    return enforce_not_null(conformed) if check_not_null else conformed
