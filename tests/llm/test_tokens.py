"""Token ids and counts equal those of the library that the model file was made for."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece

import corpus_pipeline
from tidelake.llm import queries
from tidelake.llm import sentencepiece_codec as codec

TEXTS = ["", " ", "plain words", "  two  spaces ", "▁x", "日本語 😀\x00", "<s> </s>", "line\n\n\tbreak", "word " * 3000]


def test_ids_and_texts_match(spark):
    data = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    docs = spark.createDataFrame([*enumerate(TEXTS), (len(TEXTS), None)], "doc_id long, text string")
    encoded = codec.encode_documents(docs, data)
    ids = {row["doc_id"]: row["ids"] for row in encoded.collect()}
    assert [ids[i] for i in range(len(TEXTS))] == original.encode(TEXTS) and ids[len(TEXTS)] == []
    texts = {row["doc_id"]: row["text"] for row in codec.decode_documents(encoded, data).collect()}
    assert [texts[i] for i in range(len(TEXTS))] == [text.replace("▁", " ") for text in TEXTS]


def test_batches_are_filled_by_tokens(spark, tmp_path):
    data = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = [*TEXTS, "Zx81qqPw7" * 4000, *["日本語の文章" * k for k in range(1, 400)]]   # made up, few words but many tokens
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for packed in (queries.packed_batches(spark, str(tmp_path)), corpus_pipeline.packing(spark, docs, str(tmp_path))):
        got = packed.toPandas().sort_values("doc_id")
        assert got.n_tokens.tolist() == [len(ids) for ids in original.encode(texts)]
        batches = got.groupby("batch").agg(n=("doc_id", "size"), padded=("padded_to", "max"))
        assert ((batches.n * batches.padded <= 16_384) | (batches.n == 1)).all()


def test_counts_equal_the_number_of_ids(monkeypatch):
    data = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = [*TEXTS, *(f"▁▁ {k} ▁word{k % 97}  x\n" * (k % 7) for k in range(300)), "▁", "end▁"]
    want = [len(ids) for ids in codec.Codec(data).encode(texts)]
    monkeypatch.setattr(codec, "CHARS_AT_ONCE", 500)
    for known in (10, 10_000):
        monkeypatch.setattr(codec, "MAX_KNOWN_LENGTHS", known)
        counter = codec.Codec(data)
        for only_marks in (True, False):
            counter.only_marks = only_marks
            assert counter.count(texts).tolist() == want
    assert codec.Codec(data).count([]).tolist() == [] and codec.Codec(data).count(["", ""]).tolist() == [0, 0]
