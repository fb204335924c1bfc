"""Quality scores: word vectors by random indexing, pooled per document, and a small network.

Every word has a fixed sparse random index vector. A word's own vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike point alike.
Every distinct word has its own vector, in a table: those of common words go to all tasks,
and rare words are joined to theirs.
A document is described by the mean and spread of its words' vectors; a two-layer network
turns that into a probability, and a temperature fitted on rows set aside calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored
from tidelake.llm.words import mix, split_words

DIMENSIONS = 32
COMMON_WORDS = 1 << 18          # words whose vectors every task holds, at most (32 MB)
WORDS_AT_ONCE = 2_000_000       # words of whole texts whose contexts are summed together
NEIGHBOURS = 2                  # words on each side that count as context
MAX_TRAINING_ROWS = 12_000      # labelled documents that the network is fitted to
HIDDEN, STEPS, BATCH, RATE = 32, 3000, 256, 3e-3


_SUMS = [f"d{k}" for k in range(DIMENSIONS)]
_SQUARES = [f"q{k}" for k in range(DIMENSIONS)]


def _index_vectors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two random dimensions of each word hash and their signs."""
    bits = mix(words)
    places = np.stack([bits % np.uint64(DIMENSIONS), (bits >> np.uint64(20)) % np.uint64(DIMENSIONS)])
    signs = np.stack([(bits >> np.uint64(40)) & np.uint64(1), (bits >> np.uint64(41)) & np.uint64(1)])
    return places.astype(np.int64), signs.astype(np.float64) * 2 - 1


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What groups of whole texts add to the vector of each of their words."""
    for batch in batches:
        split = split_words(batch["text"])
        cuts = np.searchsorted(split.offsets, np.arange(0, len(split.hashes), WORDS_AT_ONCE))
        cuts = np.unique(np.append(cuts, len(split)))
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            offsets = split.offsets[low:high + 1]
            words, own = np.unique(split.hashes[offsets[0]:offsets[-1]], return_inverse=True)
            places, signs = _index_vectors(words)
            text = np.repeat(np.arange(high - low), np.diff(offsets))
            total = np.zeros(len(words) * DIMENSIONS)
            for distance in range(1, NEIGHBOURS + 1):
                together = text[distance:] == text[:-distance]
                left, right = own[:-distance][together], own[distance:][together]
                for word, neighbour in ((left, right), (right, left)):
                    for place, sign in zip(places, signs, strict=True):
                        total += np.bincount(word * DIMENSIONS + place[neighbour], sign[neighbour], len(total))
            vectors = total.reshape(-1, DIMENSIONS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(own, minlength=len(words))),
                 *(pa.array(vectors[:, k]) for k in range(DIMENSIONS))], ["word", "n", *_SUMS])


def word_vectors(docs: DataFrame) -> DataFrame:
    """The vector of each distinct word of all texts and how often it occurs: ``word, n, d0, d1, ... (long)``."""
    return stored(docs.select("text").mapInArrow(_context_sums, ", ".join(f"{n} long" for n in ("word", "n", *_SUMS)))
                  .groupBy("word").agg(*(F.sum(n).alias(n) for n in ("n", *_SUMS))), "word-vectors")


def _least_common(vectors: DataFrame) -> int:
    """The power of two from which on words count as common, so that they are ``COMMON_WORDS`` at most."""
    bits = F.length(F.bin("n"))
    sizes = {row["bits"]: row["count"] for row in vectors.groupBy(bits.alias("bits")).count().collect()}
    least, words = max(sizes, default=0) + 1, 0
    while least > 1 and words + sizes.get(least - 1, 0) <= COMMON_WORDS:
        least -= 1
        words += sizes.get(least, 0)
    return 1 << (least - 1)


def _sum_common(words: np.ndarray, vectors: np.ndarray):
    """Sum the vectors of each text's common words and list its rare ones."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = split_words(batch["text"])
            at = np.searchsorted(words, split.hashes)
            at[at == len(words)] = 0
            rare = words[at] != split.hashes if len(words) else np.ones(len(at), bool)
            totals = np.zeros((len(split), 2 * DIMENSIONS))
            for row, (first, end) in enumerate(zip(split.offsets[:-1], split.offsets[1:], strict=True)):
                own = vectors[at[first:end][~rare[first:end]]]
                totals[row] = np.concatenate([own.sum(axis=0, dtype=float), (own ** 2).sum(axis=0, dtype=float)])
            offsets = np.append(0, np.cumsum(rare))[split.offsets].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(np.diff(split.offsets)),
                 pa.array([total.tobytes() for total in totals], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(split.hashes[rare].view(np.int64)))],
                ["row", "id", "n_words", "common", "rare"])
    return sums


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and spread of each text's word vectors, and how far its words agree."""
    for batch in batches:
        totals = np.frombuffer(b"".join(batch["common"].to_pylist())).reshape(-1, 2 * DIMENSIONS)
        totals = totals + np.stack([batch[n].to_numpy(zero_copy_only=False) for n in (*_SUMS, *_SQUARES)], axis=1)
        means = totals / np.maximum(batch["n_words"].to_numpy(), 1)[:, None]
        mean, squares = means[:, :DIMENSIONS], means[:, DIMENSIONS:]
        spread = np.sqrt(np.maximum(squares - mean ** 2, 0))
        pooled = np.hstack([mean, spread, np.linalg.norm(mean, axis=1, keepdims=True)]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([row.tobytes() for row in pooled], pa.binary())],
                                         ["id", "pooled"])


def pool_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``id, text``: ``id, pooled binary``, 32-bit floats that describe the text's words."""
    id_type = docs.schema["id"].dataType.simpleString()
    vectors = word_vectors(docs)
    least = _least_common(vectors)
    common = vectors.where(F.col("n") >= least).toPandas()   # COMMON_WORDS rows at most
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    lengths = common[_SUMS].to_numpy(np.float32)[order]
    lengths /= np.maximum(np.linalg.norm(lengths, axis=1, keepdims=True), 1e-9)
    texts = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _sum_common(words[order], lengths),
        f"row long, id {id_type}, n_words long, common binary, rare array<long>"), "common-words")

    square = sum((F.col(n) * F.col(n) for n in _SUMS), F.lit(0)).cast("double")
    rare = (texts.select("row", F.explode("rare").alias("word"))
            .join(vectors.where(F.col("n") < least).withColumn("square", F.greatest(square, F.lit(1.0))), "word")
            .repartition("row").groupBy("row").agg(   # small whole numbers are sent, not their sums
                *(F.sum(F.col(n) / F.sqrt("square")).alias(n) for n in _SUMS),
                *(F.sum(F.col(n) * F.col(n) / F.col("square")).alias(q) for n, q in zip(_SUMS, _SQUARES, strict=True))))
    return stored(texts.drop("rare").join(rare, "row", "left").fillna(0.0, [*_SUMS, *_SQUARES])
                  .mapInArrow(_pool, f"id {id_type}, pooled binary"), "pooled-texts")


@dataclass
class Network:
    """Two layers over standardised inputs; the temperature softens or sharpens the result."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.maximum((inputs - self.centre) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2[0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the rest; the same rows give the same network."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    width = inputs.shape[1]
    net = Network(inputs[train].mean(axis=0), inputs[train].std(axis=0) + 1e-6,
                  rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                  rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1))
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x_all = (inputs - net.centre) / net.scale
    for step in range(1, STEPS + 1):
        rows = rng.choice(train, BATCH)
        x = x_all[rows]
        hidden = np.maximum(x @ net.w1 + net.b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.w2 + net.b2[0], -30, 30))) - labels[rows]) / BATCH
        back = np.outer(error, net.w2) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * net.w1, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for w, slope, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(inputs[held]), labels[held]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is never learnt from: one in ``folds``, chosen by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per document: ``<id_col>, held_out boolean, score double, predicted int``.

    ``labels`` gives some ids a label of 0 or 1. Those with a null id or label are left out, and at
    most ``MAX_TRAINING_ROWS`` of the others, chosen by a hash of their id, are learnt from. Without
    any, all scores are 0.5. Only the text is an input: null and empty texts all get the same score,
    and repeated rows, null ids and other columns change nothing.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    pooled = pool_documents(docs)

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~is_held_out(F.col("id"))).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS))

    sample = pooled.join(F.broadcast(chosen), "id").toPandas().sort_values("id")
    net = None
    if len(sample):
        net = fit_network(np.stack([np.frombuffer(row, np.float32) for row in sample["pooled"]]).astype(float),
                          sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.frombuffer(b"".join(batch["pooled"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS + 1)
            scores = net.probabilities(inputs) if net else np.full(len(inputs), 0.5)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores.astype(float))], ["id", "score"])

    return pooled.mapInArrow(score, f"id {id_type}, score double").select(
        F.col("id").alias(id_col), F.coalesce(is_held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
