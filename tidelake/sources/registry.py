"""The schema registry kept as a table of (subject, version, schema_id, schema).

Looking up a topic's value schema is a query on that table: the row with the
highest version of subject ``<topic>-value`` (not the highest id, since ids do
not rise with versions in every subject).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_topic_schema(registry: DataFrame) -> DataFrame:
    """One row per subject: the row with its highest version, columns unchanged."""
    newest = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("r"))
    return newest.select("subject", "r.version", "r.schema_id", "r.schema")


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def latest_value_schema(registry: DataFrame, topic: str) -> str:
    """The newest value schema text of ``topic`` (topic name case-sensitive)."""
    rows = (latest_topic_schema(registry.where(F.col("subject") == value_subject(topic)))
            .select("schema").collect())
    if not rows:
        raise LookupError(f"no schema registered for subject {value_subject(topic)!r}")
    return rows[0]["schema"]


def schemas_by_id(registry: DataFrame) -> dict[int, str]:
    """Every registered schema by id, for decoding messages by their header id."""
    return {row["schema_id"]: row["schema"]
            for row in registry.select("schema_id", "schema").distinct().collect()}


def value_schema_versions(registry: DataFrame, topic: str) -> dict[int, str]:
    """The value schemas of ``topic`` by id, oldest version first; of one id the highest version."""
    rows = registry.where(F.col("subject") == value_subject(topic)).select("version", "schema_id", "schema").collect()
    found: dict[int, str] = {}
    for row in sorted(rows, key=lambda row: row["version"]):
        found.pop(row["schema_id"], None)
        found[row["schema_id"]] = row["schema"]
    return found


def with_fields_of_all(versions: list[str]) -> str:
    """The last of several record schemas, with the fields that only earlier ones have added to it."""
    fields: dict[str, dict] = {}
    for schema in map(json.loads, versions):
        fields |= {field["name"]: field for field in schema["fields"]}
    return json.dumps({**json.loads(versions[-1]), "fields": list(fields.values())})
