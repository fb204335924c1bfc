"""Quality rules: label each line of a text as content or boilerplate and judge the text by it.

A linear-chain conditional random field scores every line by its features and by the
label of the line before; Viterbi decoding finds the best labelling of the whole text.
The share of words in content lines decides whether the text is kept. Texts that are
very short or mostly repeat their own phrases fail before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.words import mix, segment_hashes, small_batches, split_words, text_bytes, window_hashes

BOILERPLATE, CONTENT = 0, 1
LINE_FEATURES = ("bias", "symbols per word", "capitals", "exclamation", "digits", "repeated phrases",
                 "repeated line", "few words")


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: content against boilerplate for each line feature, and for
    each pair of neighbouring labels."""

    features: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]


# Fitted by fit_line_model to 28,000 lines: content are the lines of documents labelled good,
# except repeated ones.
DEFAULT_MODEL = LineModel(features=(1.173, -6.405, -1.187, -0.399, -0.016, -4.045, -3.465, -1.401),
                          transitions=((1.738, -2.878), (-1.597, 2.737)))


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS, _EXCLAMATION, _DIGITS = _bytes_in("#*$%&|<>"), _bytes_in("!"), _bytes_in("0123456789")
_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CHARS = (np.arange(256) & 0xC0) != 0x80   # the first byte of each code point
_CHARS[list(b"\x20\x09\x0a\x0b\x0c\x0d")] = False


@dataclass(frozen=True)
class Lines:
    """Counts of a batch of texts, per text and per line."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    offsets: np.ndarray      # first line of each text, and the end
    line_words: np.ndarray   # words of each line
    features: np.ndarray     # a row for each line, a column for each of LINE_FEATURES


def describe_lines(texts: pa.Array) -> Lines:
    words = split_words(texts)
    data, count = words.data, len(words)
    text_starts = text_bytes(texts)[1]

    def within(table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:])
        return (sums[ends] - sums[starts]).astype(np.int64)

    # Lines: each text starts one, and so does the byte after each line feed.
    feeds = np.flatnonzero(data == 10) + 1
    text_of = np.searchsorted(text_starts[1:], feeds, side="right")
    # A line feed that ends a text opens an empty last line there, not in the next text.
    ends_text = np.isin(feeds, text_starts[1:])
    text_of[ends_text] = np.searchsorted(text_starts[1:], feeds[ends_text], side="left")
    text = np.concatenate([np.arange(count), text_of])
    order = np.lexsort((np.concatenate([text_starts[:-1], feeds]), text))
    starts, text = np.concatenate([text_starts[:-1], feeds])[order], text[order]
    offsets = np.searchsorted(text, np.arange(count + 1))
    ends = text_starts[1:][text]
    same = np.flatnonzero(text[1:] == text[:-1])
    ends[same] = starts[same + 1] - 1

    line_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    has_word = line_words > 0
    keys = mix(segment_hashes(data, starts, ends) ^ mix(text.astype(np.uint64)))
    repeated_line = has_word.copy()
    lines_with_words = np.flatnonzero(has_word)
    repeated_line[lines_with_words[np.unique(keys[lines_with_words], return_index=True)[1]]] = False

    n_words = np.diff(words.offsets)
    word_text = np.repeat(np.arange(count), n_words)
    repeats = np.zeros(len(word_text), bool)
    windows = window_hashes(words.hashes, 3)
    inside = np.flatnonzero(word_text[:len(windows)] == word_text[2:2 + len(windows)])
    _, inverse, counts = np.unique(mix(windows[inside] ^ mix(word_text[inside].astype(np.uint64))),
                                   return_inverse=True, return_counts=True)
    found = inside[counts[inverse] > 1]
    for k in range(3):
        repeats[found + k] = True
    repeat_sums = np.append(0, np.cumsum(repeats))

    chars = np.maximum(within(_CHARS, starts, ends), 1)
    line_symbols = within(_SYMBOLS, starts, ends)
    first_word = np.searchsorted(words.starts, starts)
    features = np.column_stack([
        np.ones(len(starts)), np.minimum(line_symbols / np.maximum(line_words, 1), 1), within(_CAPITALS, starts, ends) / chars,
        within(_EXCLAMATION, starts, ends) / chars, within(_DIGITS, starts, ends) / chars,
        (repeat_sums[first_word + line_words] - repeat_sums[first_word]) / np.maximum(line_words, 1),
        repeated_line, line_words < 3])
    repeated_lines = np.append(0, np.cumsum(repeated_line))
    return Lines(n_words, within(_CHARS, text_starts[:-1], text_starts[1:]),
                 within(_SYMBOLS, text_starts[:-1], text_starts[1:]), repeated_lines[offsets[1:]] - repeated_lines[offsets[:-1]],
                 repeat_sums[words.offsets[1:]] - repeat_sums[words.offsets[:-1]], offsets, line_words, features)


def decode_labels(lines: Lines, model: LineModel) -> np.ndarray:
    """The best labelling of each text's lines (Viterbi), all texts of the batch side by side."""
    content = lines.features @ np.array(model.features)
    moves = np.array(model.transitions)
    counts = np.diff(lines.offsets)
    order = np.argsort(-counts, kind="stable")
    starts = lines.offsets[:-1][order]
    active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    came_from = np.zeros((len(content), 2), np.int8)
    best = np.zeros((len(order), 2))
    for step, n in enumerate(active):
        at = starts[:n] + step
        if step:
            options = best[:n, :, None] + moves   # text, label before, label now
            came_from[at] = options.argmax(axis=1)
            best[:n] = options.max(axis=1)
        best[:n, CONTENT] += content[at]
    labels = np.zeros(len(content), np.int8)
    now = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = now[:n]
        now[:n] = came_from[at, now[:n]]
    return labels


def fit_line_model(lines: Lines, labels: np.ndarray, rounds: int = 300, rate: float = 2.0,
                   shrink: float = 1e-3) -> LineModel:
    """Fit the field to labelled lines by gradient ascent on their conditional likelihood."""
    features, moves = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    spans = [(a, b) for a, b in zip(lines.offsets[:-1], lines.offsets[1:], strict=True) if b > a]
    for _ in range(rounds):
        slope, move_slope = np.zeros_like(features), np.zeros_like(moves)
        scores = np.column_stack([np.zeros(len(labels)), lines.features @ features])
        for a, b in spans:
            score, n = scores[a:b], b - a
            forward, backward = score.copy(), np.zeros((n, 2))
            for t in range(1, n):
                forward[t] += np.logaddexp(forward[t - 1, 0] + moves[0], forward[t - 1, 1] + moves[1])
            for t in range(n - 2, -1, -1):
                ahead = score[t + 1] + backward[t + 1]
                backward[t] = np.logaddexp(moves[:, 0] + ahead[0], moves[:, 1] + ahead[1])
            total = np.logaddexp(*forward[-1])
            slope += (labels[a:b] - np.exp(forward[:, 1] + backward[:, 1] - total)) @ lines.features[a:b]
            for t in range(1, n):
                pair = forward[t - 1][:, None] + moves + score[t] + backward[t]
                move_slope -= np.exp(pair - total)
                move_slope[labels[a + t - 1], labels[a + t]] += 1
        features += rate * (slope / len(labels) - shrink * features)
        moves += rate * (move_slope / len(labels) - shrink * moves)
    return LineModel(tuple(features.round(3).tolist()), tuple(map(tuple, moves.round(3).tolist())))


def _verdicts(lines: Lines, model: LineModel, min_words: int, max_repeat_percent: int,
              min_content_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: whether it fails before labelling, whether it is kept, its share of content words."""
    content = np.append(0, np.cumsum(lines.line_words * (decode_labels(lines, model) == CONTENT)))
    share = (content[lines.offsets[1:]] - content[lines.offsets[:-1]]) / np.maximum(lines.n_words, 1)
    failed = (lines.n_words < min_words) | (100 * lines.n_repeat_words > max_repeat_percent * lines.n_words)
    return failed, ~failed & (share >= min_content_share), share


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: LineModel = DEFAULT_MODEL,
                min_words: int = 50, max_repeat_percent: int = 50, min_content_share: float = 0.5) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in three-word phrases that the text repeats. ``kept``: the text passes that and at
    least ``min_content_share`` of its words are in content lines. A null or empty text has no
    words and fails. Each input row is judged by itself, so repeated rows, null ids and other
    columns change nothing; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines = describe_lines(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c) for c in (
                    lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words,
                    *_verdicts(lines, model, min_words, max_repeat_percent, min_content_share)))],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "content_share"])

    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        judge, f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, content_share double")
    return judged.withColumnRenamed("id", id_col)


def keep_content(docs: DataFrame, text_col: str = "text", model: LineModel = DEFAULT_MODEL, min_words: int = 50,
                 max_repeat_percent: int = 50, min_content_share: float = 0.5) -> DataFrame:
    """The documents that ``judge_lines`` keeps, with all their columns and without a shuffle."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            lines = describe_lines(batch[text_col])
            kept = _verdicts(lines, model, min_words, max_repeat_percent, min_content_share)[1]
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
