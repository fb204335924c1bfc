"""Passages that a document shares with an earlier one, and texts without them.

Every run of ``window`` words has an anchor: the smallest hash among the half-length runs
inside it. Equal runs have equal anchors, and neighbouring runs mostly share one, so a first
pass compares about one anchor per dozen words. Anchors that two documents have are kept as
a bitmap of fixed size. The second pass compares only the runs whose anchor is in it, sorted
by hash so that the smallest document of each run comes first; every later document loses
the words of that run. A full bitmap would let more runs through, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored
from tidelake.llm.words import split_words, window_hashes

BITMAP_BITS = 1 << 27   # 16 MB
PART_BITS = 1 << 15     # of one part of Spark's bitmaps; values from 1 on start with part 1


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Runs:
    """All runs of ``window`` words inside the texts of a batch."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        self.words = split_words(texts)
        half = window // 2
        anchors = (_sliding_minimum(window_hashes(self.words.hashes, half), window - half + 1)
                   if len(self.words.hashes) >= window else np.empty(0, np.uint64))
        text = np.repeat(np.arange(len(self.words)), np.diff(self.words.offsets))
        self.at = np.flatnonzero(text[:len(anchors)] == text[window - 1:window - 1 + len(anchors)])
        self.text, self.anchors = text[self.at], anchors[self.at]
        self.first_word = self.at - self.words.offsets[self.text]

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        return window_hashes(self.words.hashes, self.window)[self.at[chosen]]


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Runs(batch["text"], window)
            new = np.ones(len(runs.at), bool)
            new[1:] = (runs.anchors[1:] != runs.anchors[:-1]) | (runs.text[1:] != runs.text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.anchors[new].view(np.int64)), batch["id"].take(pa.array(runs.text[new]))],
                ["anchor", "id"])
    return rows


def _shared_anchors(docs: DataFrame, id_type: str, window: int) -> np.ndarray:
    """A bitmap of the anchors that at least two documents have."""
    shared = (docs.mapInArrow(_anchor_rows(window), f"anchor long, id {id_type}").groupBy("anchor")
              .agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
              .select(F.expr(f"(anchor & {BITMAP_BITS - 1}) + 1").alias("bit")))
    parts = shared.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()   # 16 MB in all at most
    bitmap = np.zeros(BITMAP_BITS // PART_BITS + 1, "V4096")
    for row in parts:
        bitmap[row["part"]] = np.frombuffer(row["bits"], "V4096")[0]
    return bitmap.view(np.uint8)


def _run_rows(window: int, shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            runs = Runs(batch["text"], window)
            place = (runs.anchors & np.uint64(BITMAP_BITS - 1)).astype(np.int64) + PART_BITS
            chosen = np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.hashes(chosen).view(np.int64)), batch["id"].take(pa.array(runs.text[chosen])),
                 pa.array(runs.first_word[chosen].astype(np.int32))], ["run", "id", "first_word"])
    return rows


def _later_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of a sorted partition that a smaller id has too.

    Runs at the partition's edges may go on in the next one and keep their hash.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    run = rows["run"].to_numpy()
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    first_id = rows["id"].take(pa.array(np.repeat(starts, np.diff(np.append(starts, len(run))))))
    later = pc.not_equal(rows["id"], first_id).to_numpy()
    edge = (run == run[0]) | (run == run[-1])
    found = rows.append_column("first_id", first_id).append_column("edge", pa.array(edge))
    yield from found.filter(pa.array(later | edge)).to_batches(max_chunksize=100_000)


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"], strict=True):
                words = (text or "").encode().split()   # bytes are split at ASCII white space alone
                n_words.append(len(words))
                if starts.is_valid and len(starts.values):
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    at = at[at < len(words)]
                    edges[at] += 1
                    edges[at + window] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:len(words)] == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document with its text, less the words that an earlier document has in the same run.

    A run is ``window`` consecutive words, split at ASCII white space; it is repeated when the same words
    also start in a document with a smaller id. Runs are judged on the input, not on what is left. A null
    or empty text has no words. Rows that share an id count as one document; a row without an id is
    neither compared nor changed. Other columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, n_words long, n_removed long, kept_text string``, words joined by one space.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = docs.where("id is not null")
    shared = spark.sparkContext.broadcast(_shared_anchors(known, id_type, window))

    order = ["run", "id", "first_word"]
    found = stored(
        known.mapInArrow(_run_rows(window, shared), f"run long, id {id_type}, first_word int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_later_runs, f"run long, id {id_type}, first_word int, first_id {id_type}, edge boolean"), "runs")
    # At most two runs per partition touch its edges.
    edges = found.where("edge").groupBy("run").agg(F.min("first_id").alias("whole_first_id"))
    starts = (found.join(F.broadcast(edges), "run", "left")
              .where(F.col("id") > F.coalesce("whole_first_id", "first_id"))
              .groupBy("id").agg(F.collect_list("first_word").alias("starts")))   # as long as the text at most
    return docs.join(starts, "id", "left").mapInArrow(
        _cut(window), f"id {id_type}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
