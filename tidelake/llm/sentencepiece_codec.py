"""SentencePiece models run by the ``tokenizers`` library.

The model file is parsed here and its parts are rebuilt: the normaliser, the marker that
stands for spaces, the pieces with their scores, and bytes for characters without a piece.
Batches are then encoded by several threads, and ids equal those of the original library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tidelake.llm.words import segment_hashes, small_batches, text_bytes

SPACE = "▁"
_MARK = SPACE.encode()
MAX_KNOWN_WORDS = 500_000                    # words whose ids a process remembers at a time
MAX_KNOWN_LENGTHS = 1_000_000                # words whose number of ids it remembers, 16 bytes each
CHARS_AT_ONCE, WORDS_AT_ONCE = 1 << 20, 1 << 14   # worked on together, whatever the batch
UNIGRAM, BPE = 1, 2                          # model types of the file format
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6   # piece types of the file format


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
        yield key >> 3, data[at:at + size]
        at += size

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)   # text, score, type
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: struct.pack("<f", 0.0), 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            model.charsmap = normaliser.get(2, b"")
            model.add_dummy_prefix = bool(normaliser.get(3, 1))
            model.remove_extra_whitespaces = bool(normaliser.get(4, 1))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to another piece, the best-scored result first."""
    known = {text for text, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((p for p in pieces if p[2] == NORMAL and len(p[0]) > 1), key=lambda p: -p[1])
    return [(text[:k], text[k:]) for text, _, _ in ranked for k in range(1, len(text))
            if text[:k] in known and text[k:] in known]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    unknown = next((k for k, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.model_type == BPE:
        tokenizer = Tokenizer(models.BPE(
            {text: k for k, (text, _, _) in enumerate(model.pieces)}, _merges(model.pieces),
            unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback))
    elif model.model_type == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(text, score) for text, score, _ in model.pieces], unknown,
                                             byte_fallback=model.byte_fallback))
    else:
        raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
    steps = []
    if model.charsmap:
        steps.append(normalizers.Precompiled(model.charsmap))
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in text.lstrip(SPACE) for text, _, _ in model.pieces):
        # No piece goes on past the end of a word, so words can be encoded (and cached) one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``CHARS_AT_ONCE`` characters; a longer text is a group of its own."""
    group, chars = [], 0
    for text in texts:
        if group and chars + len(text) > CHARS_AT_ONCE:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group


class Codec:
    """Encodes and decodes texts with one model.

    Where no piece goes on past the end of a word, each distinct word is encoded once and
    remembered, which changes no id. Other models encode whole texts.
    """

    def __init__(self, data: bytes):
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        self.by_word = self.tokenizer.pre_tokenizer is not None
        self.words = Tokenizer(self.tokenizer.model)
        self.known: dict[str, bytes] = {}
        self.hashes, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64)
        # Without a table of characters, normalising only marks the spaces.
        self.only_marks = not model.charsmap and not model.remove_extra_whitespaces
        self.prefix = SPACE if model.add_dummy_prefix else ""

    def _normalise(self, text: str) -> str:
        if self.only_marks:
            return text and self.prefix + text.replace(" ", SPACE)
        return text and self.tokenizer.normalizer.normalize_str(text)

    def _encode_words(self, words: list[str]) -> Iterator[Encoding]:
        for low in range(0, len(words), WORDS_AT_ONCE):
            yield from self.words.encode_batch_fast(words[low:low + WORDS_AT_ONCE], add_special_tokens=False)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            return [np.array(e.ids, np.uint32)
                    for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = []
        for group in _slices(texts):
            split = [_WORDS.findall(self._normalise(text)) for text in group]
            if len(self.known) > MAX_KNOWN_WORDS:
                self.known.clear()
            new = list({word for words in split for word in words if word not in self.known})
            for word, found in zip(new, self._encode_words(new), strict=True):
                self.known[word] = np.array(found.ids, np.uint32).tobytes()
            ids += [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in split]
        return ids

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text: of each distinct word, only its hash and its number are kept."""
        if not self.by_word:
            return np.array([len(e) for text in texts
                             for e in self.tokenizer.encode_batch_fast([text], add_special_tokens=False)], np.int64)
        return np.concatenate([np.empty(0, np.int64), *map(self._count_group, _slices(texts))])

    def _count_group(self, texts: list[str]) -> np.ndarray:
        data, bounds = text_bytes(pa.array([self._normalise(text) for text in texts], pa.large_string()))
        if not len(data):
            return np.zeros(len(texts), np.int64)
        mark = np.zeros(len(data) + 3, bool)   # a word starts at the first of a run of marks
        mark[3:-2] = (data[:-2] == _MARK[0]) & (data[1:-1] == _MARK[1]) & (data[2:] == _MARK[2])
        begins = mark[3:] & ~mark[:-3]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        words, first, own = np.unique(segment_hashes(data, starts, ends), return_index=True, return_inverse=True)

        at = np.searchsorted(self.hashes, words)
        missing = np.ones(len(words), bool)
        inside = at < len(self.hashes)
        missing[inside] = self.hashes[at[inside]] != words[inside]
        new = [data[starts[k]:ends[k]].tobytes().decode() for k in first[missing]]
        sizes = np.fromiter(map(len, self._encode_words(new)), np.int64, len(new))
        if len(self.hashes) + len(new) > MAX_KNOWN_LENGTHS:
            self.hashes, self.sizes = words[~missing], self.sizes[at[~missing]]
            at = np.searchsorted(self.hashes, words)
        self.hashes, self.sizes = np.insert(self.hashes, at[missing], words[missing]), np.insert(self.sizes, at[missing], sizes)
        per_word = self.sizes[np.searchsorted(self.hashes, words)][own]
        totals = np.append(0, np.cumsum(per_word))
        return np.diff(totals[np.searchsorted(starts, bounds)])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def default_model() -> bytes:
    """The bytes of the model file in the folder named by ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@lru_cache(maxsize=2)
def load(data: bytes) -> Codec:
    """The codec of a model file's bytes, built once per process."""
    return Codec(data)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the ids of its whole text: ``<id_col>, n_tokens long, ids array<int>``.

    ``model`` holds the bytes of a model file (a few megabytes), which go to the tasks with the
    job. A null or empty text has no ids. Each row is encoded by itself, so repeated rows, null
    ids and other columns change nothing; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in small_batches(batches):
            found = codec.encode([text or "" for text in batch["text"].to_pylist()])
            sizes = np.array([len(ids) for ids in found], np.int64)
            values = pa.array(np.concatenate([np.empty(0, np.uint32), *found]).view(np.int32))
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                                             ["id", "n_tokens", "ids"])

    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"id {id_type}, n_tokens long, ids array<int>")
    return encoded.withColumnRenamed("id", id_col)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the number of ids of its whole text: ``<id_col>, n_tokens long``.

    The numbers are those of ``encode_documents``, without the ids.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in small_batches(batches):
            sizes = codec.count([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes)], ["id", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        count, f"id {id_type}, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The texts of encoded documents: ``<id_col>, text string``; null ids give an empty text."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            ids = [np.array(i or [], np.int64) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codec.decode(ids), pa.string())], ["id", "text"])

    decoded = encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(decode, f"id {id_type}, text string")
    return decoded.withColumnRenamed("id", id_col)
