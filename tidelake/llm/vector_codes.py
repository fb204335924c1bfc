"""Short codes for embedding vectors: each part of a vector becomes the number of a codebook entry.

Vectors are sorted along a Hilbert curve, so that neighbours in the table are near each other,
and stored in flat blocks. A block keeps the smallest and largest value of every component (its
box) and the components' sums. In each round, an entry that is farther from the whole box than
another entry's farthest corner cannot be the nearest one of any row, which leaves a shortlist
per block. When it names one entry, the block's sums are all that is needed; otherwise exact
distances to the listed entries decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored
from tidelake.llm.vectors import lists, matrix, squared_distances, summed, task_sums, whole_vectors

DIMENSIONS = 64
PARTS = 4
ENTRIES = 256          # a code is one byte per part
ROWS_PER_BLOCK = 64
CURVE_BITS = 3         # steps per component that the sort order tells apart, as a power of two


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Where points with whole coordinates from 0 to 2^bits - 1 lie on a Hilbert curve, as sortable bytes.

    Going from the coarsest bit to the finest, each cube's sub-curve is a reflected or rotated
    copy of the whole. Undoing these turns leaves a Gray code of the position.
    """
    axes = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    digits = (axes[None] >> np.arange(bits - 1, -1, -1)[:, None, None] & 1).reshape(bits * len(axes), -1)
    position = np.bitwise_xor.accumulate(digits, axis=0)   # from Gray code to plain binary
    return [key.tobytes() for key in np.packbits(position.astype(np.uint8), axis=0).T]


def _sorted_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors in curve order, in blocks: ``ids, labels, vectors, low, high, sums``, all arrays."""
    range_of = vectors.select(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, width = range_of[0] or 0, (range_of[1] or 0) - (range_of[0] or 0) + 1
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (matrix(batch["vector"], DIMENSIONS).astype(np.int64) - low << CURVE_BITS) // width
            yield batch.append_column("key", pa.array(hilbert_keys(steps, CURVE_BITS), pa.binary()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = matrix(batch["vector"], DIMENSIONS)
            starts = np.arange(0, len(own), ROWS_PER_BLOCK)
            offsets = pa.array(np.append(starts, len(own)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, batch["id"]), pa.ListArray.from_arrays(offsets, batch["label"]),
                 pa.ListArray.from_arrays(pa.array(offsets.to_numpy() * DIMENSIONS), batch["vector"].flatten()),
                 lists(np.minimum.reduceat(own, starts)), lists(np.maximum.reduceat(own, starts)),
                 lists(np.add.reduceat(own.astype(np.int64), starts))],
                ["ids", "labels", "vectors", "low", "high", "sums"])

    located = vectors.mapInArrow(locate, f"id {id_type}, vector array<int>, label {label_type}, key binary")
    order = ["key", "id"]   # ids spread equal vectors over several partitions
    return stored(located.repartitionByRange(*order).sortWithinPartitions(*order).drop("key").mapInArrow(
        build, f"ids array<{id_type}>, labels array<{label_type}>, vectors array<int>, low array<int>, high array<int>, "
               "sums array<long>"), "vector-blocks")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the nearest one of a point inside."""
    nearest, farthest = np.zeros((len(low), len(entries)), np.int64), np.zeros((len(low), len(entries)), np.int64)
    for own_low, own_high, at in zip(low.T.astype(np.int64), high.T.astype(np.int64), entries.T, strict=True):
        below, above = own_low[:, None] - at, at - own_high[:, None]
        nearest += np.maximum(np.maximum(below, above), 0) ** 2
        farthest += np.maximum(np.abs(below), np.abs(above)) ** 2
    return nearest <= farthest.min(axis=1, keepdims=True)


def _parts(width: int) -> list[slice]:
    return [slice(k * width // PARTS, (k + 1) * width // PARTS) for k in range(PARTS)]


def _learn(codebooks: np.ndarray):
    """Sum the parts nearest to each entry; slots count through the codebooks one after another."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, width = codebooks.shape[1:]
        totals = np.zeros((PARTS, count, width + 1), np.int64)
        for batch in batches:
            rows, bounds = matrix(batch["vectors"], DIMENSIONS), batch["vectors"].offsets.to_numpy() // DIMENSIONS
            bounds = bounds - bounds[0]
            low, high, sums = (matrix(batch[c], DIMENSIONS) for c in ("low", "high", "sums"))
            for own, part, entries in zip(totals, _parts(DIMENSIONS), codebooks, strict=True):
                listed = shortlists(low[:, part], high[:, part], entries)
                alone = listed.sum(axis=1) == 1
                np.add.at(own, listed[alone].argmax(axis=1),
                          np.hstack([sums[alone, part], np.diff(bounds)[alone, None]]))
                for block in np.flatnonzero(~alone):
                    held, chosen = rows[bounds[block]:bounds[block + 1], part], np.flatnonzero(listed[block])
                    code = chosen[squared_distances(held, entries[chosen]).argmin(axis=1)]
                    np.add.at(own, code, np.insert(held.astype(np.int64), width, 1, axis=1))
        yield from task_sums(totals.reshape(PARTS * count, width + 1))
    return learn


def _encode(codebooks: np.ndarray):
    """Each vector's code and squared error."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, bounds = matrix(batch["vectors"], DIMENSIONS), batch["vectors"].offsets.to_numpy() // DIMENSIONS
            bounds = bounds - bounds[0]
            low, high = (matrix(batch[c], DIMENSIONS) for c in ("low", "high"))
            codes, errors = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for k, (part, entries) in enumerate(zip(_parts(DIMENSIONS), codebooks, strict=True)):
                for block, listed in enumerate(shortlists(low[:, part], high[:, part], entries)):
                    held, chosen = slice(bounds[block], bounds[block + 1]), np.flatnonzero(listed)
                    distances = squared_distances(rows[held, part], entries[chosen])
                    codes[held, k] = chosen[distances.argmin(axis=1)]
                    errors[held] += distances.min(axis=1)
            text, size = codes.tobytes().hex(), 2 * PARTS
            yield pa.RecordBatch.from_arrays(
                [batch["ids"].flatten(), batch["labels"].flatten(),
                 pa.array([text[k:k + size] for k in range(0, len(text), size)], pa.string()), pa.array(errors)],
                ["id", "label", "code", "error"])
    return encode


def compress_vectors(rows: DataFrame, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """One row per usable vector with its code.

    Components are taken times 1024 and rounded down; unusable vectors are left out, see
    ``whole_vectors``. Each part of the vectors has a codebook that starts as that part of the
    vectors with the smallest ids (null ids only when all are null) and moves, in each round, every
    entry to the mean of its nearest parts, rounded down. Equally near entries go by their number, and
    an entry without parts stays. With fewer than 256 vectors the codebooks are smaller. Repeated rows
    count as often as they occur, other columns are ignored, and an empty table gives an empty result.

    Returns ``<id_col>, code string, error long, label_error long, codebooks_sha256 string``: two
    hexadecimal digits per part, the squared distance to the coded vector, its sum over all vectors
    with the same label (null labels together), and a digest of all final entries.
    """
    vectors = whole_vectors(rows, id_col, vector_col, DIMENSIONS, F.col(label_col).alias("label"))
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).collect()
    if any(row["id"] is not None for row in first):
        first = [row for row in first if row["id"] is not None]
    start = np.array([row["vector"] for row in first], np.int64).reshape(-1, DIMENSIONS)
    codebooks = np.stack([start[:, part] for part in _parts(DIMENSIONS)])
    blocks = _sorted_blocks(vectors)

    count, width = codebooks.shape[1:]
    for _ in range(rounds if count else 0):
        totals = summed(blocks.mapInArrow(_learn(codebooks), "slot int, sums array<long>"), PARTS * count, width + 1)
        totals = totals.reshape(PARTS, count, width + 1)
        sizes = totals[..., -1:]
        codebooks = np.where(sizes > 0, totals[..., :-1] // np.maximum(sizes, 1), codebooks)

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    coded = stored(blocks.mapInArrow(_encode(codebooks), f"id {id_type}, label {label_type}, code string, error long"),
                   "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
