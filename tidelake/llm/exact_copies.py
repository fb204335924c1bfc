"""Exact duplicates found by sorting texts by content.

Sampled splitters range-partition the texts, each partition is sorted (spilling
to disk where needed), and equal texts are then neighbours that are compared in
full. The sort key starts with the first characters of the text without white
space and goes on with its digest, so splitters stay small however long the texts
are. It ends with the order in which copies are preferred: a group of copies of
any size is spread over several partitions, and its first row is the one to keep.
Only a run that touches a partition's edge can go on in the next partition; those
runs (two per partition at most) are joined up by digest afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored, without_ids
from tidelake.llm.words import WHITE_SPACE

PREFIX_CHARS = 32  # characters of the text that lead the sort key


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(chr(char)), F.lit(""))
    return F.coalesce(text, F.lit(""))


def _normal(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode().translate(None, WHITE_SPACE)


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of one sorted partition and say which run of copies each row is in.

    Texts are dropped as soon as they are compared; ids and digests are held until
    the partition ends.
    """
    narrow, starts_run, digest, text = [], [], None, None
    for batch in batches:
        for row, next_digest in enumerate(batch["digest"].to_pylist()):
            next_text = batch["text"][row]
            starts_run.append(next_digest != digest or _normal(next_text) != _normal(text))
            digest, text = next_digest, next_text
        narrow.append(batch.select(["id", "digest"]))
    if not starts_run:
        return
    rows = pa.Table.from_batches(narrow).combine_chunks()
    starts = np.flatnonzero(starts_run)
    sizes = np.diff(np.append(starts, len(rows)))
    edge = np.zeros(len(starts), bool)
    edge[[0, -1]] = True
    marked = (rows.append_column("keep_id", rows["id"].take(pa.array(np.repeat(starts, sizes))))
              .append_column("run_size", pa.array(np.repeat(sizes, sizes)))
              .append_column("first", pa.array(np.array(starts_run)))
              .append_column("edge", pa.array(np.repeat(edge, sizes)))
              .append_column("part", pa.array(np.full(len(rows), TaskContext.get().partitionId(), np.int32))))
    yield from marked.to_batches()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when they are identical without ASCII white space; a null text
    counts as empty, and empty texts are copies of each other. Of equal texts the
    longest original stays, then the smallest id (null ids last); of rows with the
    same id and text one counts as kept. Other columns are ignored, and an empty
    table gives an empty result.

    Returns ``<id_col>, keep_id, group_size long, kept boolean, text_sha256 string``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    normal = without_white_space(text)
    rows = docs.select(
        F.col(id_col).alias("id"), F.substring(normal, 1, PREFIX_CHARS).alias("prefix"),
        F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("chars"), text.alias("text"))
    order = ["prefix", "digest", F.desc("chars"), F.asc_nulls_last("id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "digest", "text")
    marks = stored(ordered.mapInArrow(
        _mark_runs, f"id {id_type}, digest binary, keep_id {id_type}, run_size long, first boolean, "
                    "edge boolean, part int"), "copies")

    # Partitions follow the sort order, so a group's first row is in its first partition.
    spanning = (marks.where("edge and first").groupBy("digest")
                .agg(F.min("part").alias("first_part"), F.min_by("keep_id", "part").alias("group_keep_id"),
                     F.sum("run_size").alias("size"), F.count("*").alias("runs"))
                .where("runs > 1").drop("runs"))
    in_first_part = F.col("first_part").isNull() | (F.col("part") == F.col("first_part"))
    return marks.join(F.broadcast(spanning), "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("group_keep_id")).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("first") & in_first_part).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the copies that ``exact_copies`` finds, with all their columns.

    Rows that repeat an id and its text are reduced to one of them. Rows without an
    id are only compared with each other.
    """
    ids = exact_copies(docs, id_col, text_col).groupBy(id_col).agg(F.max("kept").alias("kept"))
    return without_ids(docs, ids.where("not kept"), id_col).dropDuplicates([id_col, text_col])
