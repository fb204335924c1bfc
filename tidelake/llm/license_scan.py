"""Licenses that texts are under, found by voting on diagonals.

Every run of three words of a text is joined to the places where license notices have the same
run. A match at word i of a text and word j of a notice votes for the diagonal i - j, which is
where the notice would start in the text. A quoted notice collects its votes on one diagonal,
or, where words were added or left out, on neighbouring ones, which are merged. What enough
runs vote for is then compared with the notice word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.license_texts import NOTICES, PHRASES
from tidelake.llm.stored import stored
from tidelake.llm.words import Words, small_batches, split_words, window_hashes

RUN = 3                 # words that are looked up together; no phrase is shorter
GAP = 4                 # diagonals this near to each other belong to one copy of a notice
LEAST_VOTES = 0.3       # share of a notice's runs that makes it worth comparing
LEAST_SHARE = 0.8       # share of a notice's words that a text must have, in order
RUNS_AT_ONCE = 1 << 18  # runs handed over together

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True

# Label, whether every word must match, and text
_TEMPLATES = [*((label, True, phrase) for phrase, label in PHRASES.items()), *((label, False, text) for label, text in NOTICES)]


def _split(texts: pa.Array) -> Words:
    """Runs of letters, digits and characters beyond ASCII, with A-Z as a-z."""
    return split_words(texts, lower=True, in_word=_IN_WORD)


def _spell(words: Words, first: int, end: int) -> list[bytes]:
    return [words.data[a:b].tobytes().lower() for a, b in zip(words.starts[first:end], words.ends[first:end], strict=True)]


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of every run of words inside one text."""
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    whole = np.flatnonzero(text[RUN - 1:] == text[:len(text) - RUN + 1]) if len(text) >= RUN else np.empty(0, int)
    return text[whole], whole - words.offsets[text[whole]], window_hashes(words.hashes, RUN)[whole].view(np.int64)


def _template_runs(spark: SparkSession) -> DataFrame:
    """Where each run occurs in the templates: ``run long, template int, place int``, a few hundred rows."""
    text, place, run = _runs(_split(pa.array([text for _, _, text in _TEMPLATES])))
    return spark.createDataFrame(list(zip(run.tolist(), text.tolist(), place.tolist(), strict=True)),
                                 "run long, template int, place int")


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        text, place, run = _runs(_split(batch["text"]))
        for low in range(0, len(run), RUNS_AT_ONCE):
            part = slice(low, low + RUNS_AT_ONCE)
            of = pa.array(text[part])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(of), batch["digest"].take(of), pa.array(run[part]), pa.array(place[part])],
                ["id", "digest", "run", "at"])


def _candidates(docs: DataFrame) -> DataFrame:
    """Where the templates may start in each text: ``of_id, of_digest, places array<struct<template, start>>``.

    Rows with the same id and text vote together, which the comparison afterwards sets right.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    runs = docs.mapInArrow(_text_runs, f"id {id_type}, digest long, run long, at long")
    text = ["id", "digest", "template"]
    diagonals = (runs.join(F.broadcast(_template_runs(docs.sparkSession)), "run")
                 .groupBy(*text, (F.col("at") - F.col("place")).alias("start")).agg(F.count("*").alias("votes")))

    needed = F.element_at(F.array(*(F.lit(max(1, int((len(_split(pa.array([t])).hashes) - RUN + 1) * (1 if exact else LEAST_VOTES))))
                                    for _, exact, t in _TEMPLATES)), F.col("template") + 1)
    in_order = f"over (partition by {', '.join(text)} order by start"
    apart = F.when(F.col("template") < len(PHRASES), 0).otherwise(GAP)
    merged = (diagonals.withColumn("previous", F.expr(f"lag(start) {in_order})"))
              .withColumn("opens", F.coalesce(F.col("start") - F.col("previous") > apart, F.lit(True)).cast("long"))
              .withColumn("copy", F.expr(f"sum(opens) {in_order} rows unbounded preceding)"))
              .groupBy(*text, "copy").agg(F.sum("votes").alias("votes"), F.max_by("start", F.struct("votes", -F.col("start"))).alias("start"))
              .where(F.col("votes") >= needed))
    return stored(merged.groupBy(F.col("id").alias("of_id"), F.col("digest").alias("of_digest"))
                  .agg(F.collect_list(F.struct("template", "start")).alias("places")), "license-places")


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest sequence of words that both lists have in this order.

    The bits of a number stand for the words of ``a``; each word of ``b`` updates all of them at once.
    """
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the templates at the places that were voted for."""
    templates = _split(pa.array([text for _, _, text in _TEMPLATES]))
    spelled = [_spell(templates, *templates.offsets[k:k + 2]) for k in range(len(_TEMPLATES))]
    for batch in small_batches(batches):
        words, rows = _split(batch["text"]), []
        for (first, end), places in zip(zip(words.offsets[:-1], words.offsets[1:], strict=True), batch["places"].to_pylist(), strict=True):
            phrases, notices, score = [], [], 0.0
            for template, start in {(p["template"], p["start"]) for p in places or ()}:
                label, exact, _ = _TEMPLATES[template]
                own, spare = spelled[template], 0 if exact else GAP
                low, high = max(first, first + start - spare), min(end, first + start + len(own) + spare)
                there = _spell(words, low, high)
                if exact:
                    phrases += [(start, label)] * (there == own)
                    continue
                common = common_words(own, there)
                score = max(score, common / len(own))
                if common >= LEAST_SHARE * len(own):
                    notices.append((-common, len(own), start, label))
            taken: list[tuple[int, int]] = []
            labels = {label for _, label in phrases}
            for _, size, start, label in sorted(notices):   # of overlapping notices, the one with most words in common
                if all(start + size <= a or b <= start for a, b in taken):
                    taken.append((start, start + size))
                    labels.add(label)
            starts = [start for start, _ in phrases]
            rows.append((int(end - first), len(phrases), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in phrases})), ",".join(sorted(labels)), 1.0 if phrases else score))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                         ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licenses that its text names or quotes.

    Words are runs of letters, digits and characters beyond ASCII, in lower case, counted from 0. A null
    or empty text has none. Repeated rows, null ids and other columns change nothing; an empty table gives
    an empty result.

    Returns ``<id_col>, n_words, n_base, first_word, last_word (long), base_labels, labels (string), score
    double``: how often license phrases occur word for word and where the first and last of them start, the
    labels of those phrases, the same with the labels of quoted notices, and how much of the best-matching
    notice the text has (1 with a phrase).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    found = _candidates(docs)   # its size on disk decides how it is joined
    return (docs.join(found, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest")), "left")
            .select("id", "text", "places")
            .mapInArrow(_compare, f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
            .withColumnRenamed("id", id_col))
