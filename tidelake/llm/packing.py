"""Length buckets and token-budget batches that waste little padding.

A batch is padded to its longest text. Dynamic programming over the histogram of all
lengths picks the bucket boundaries with the least padding in total; inside a bucket,
batches hold as many padded texts as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.sentencepiece_codec import count_tokens
from tidelake.llm.stored import stored

EXACT_BITS = 7            # lengths below 128 are told apart exactly, longer ones to 1 part in 64
ROWS_PER_DEAL = 10_000    # texts of one bucket that are numbered together


def word_count(text_col: str) -> Column:
    """The number of words of a text, split at ASCII white space."""
    return F.regexp_count(F.col(text_col), F.lit("[^\\x20\\x09-\\x0D]+"))


def _cell(length: Column) -> Column:
    """The histogram cell of a length; there are at most 64 per doubling of the length."""
    shift = F.greatest(F.length(F.bin(length)) - EXACT_BITS, F.lit(0))
    width = F.pow(F.lit(2.0), shift).cast("long")
    return (length - length % width).cast("long")


def choose_boundaries(longest: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Bucket boundaries with the least padding.

    ``longest``, ``counts`` and ``totals`` describe the histogram cells in ascending order:
    longest text, number of texts and sum of lengths. A bucket takes whole cells and is
    padded to its longest text.
    """
    n = len(longest)
    rows, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    low = np.arange(n)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        after[0] = 0
        for high in range(1, n + 1):
            cost = best[:high] + longest[high - 1] * (rows[high] - rows[low[:high]]) - (tokens[high] - tokens[low[:high]])
            cut[high] = cost.argmin()
            after[high] = cost[cut[high]]
        best = after
        cuts.append(cut)
    boundaries, high = [], n
    for cut in reversed(cuts):
        if high:
            boundaries.append(int(longest[high - 1]))
            high = cut[high]
    return boundaries[::-1]


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16,
         token_budget: int = 16_384) -> DataFrame:
    """One row per document with its bucket and batch.

    Every text goes into a batch whole; one longer than the budget is a batch of its own.
    A null length counts as 0. Repeated rows are packed as often as they occur, other
    columns are ignored, and an empty table gives an empty result. Of each bucket, one batch
    in every ``ROWS_PER_DEAL`` texts may be left partly filled.

    Returns ``<id_col>, n_tokens long, bucket int, padded_to long, batch string, slot int``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    histogram = (rows.groupBy(_cell(F.col("n_tokens")).alias("cell"))
                 .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n"), F.sum("n_tokens").alias("total"))
                 .orderBy("cell").collect())   # a few thousand rows for any input
    longest, counts, totals = (np.array([r[k] for r in histogram], np.int64) for k in ("longest", "n", "total"))
    boundaries = choose_boundaries(longest, counts, totals, buckets) if len(histogram) else [0]
    in_bucket = np.bincount(np.searchsorted(boundaries, longest), weights=counts, minlength=len(boundaries))

    def per_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*(F.lit(int(v)) for v in values)), F.col("bucket") + 1)

    bucket = F.size(F.filter(F.array(*(F.lit(b).cast("long") for b in boundaries)), lambda b: b < F.col("n_tokens")))
    dealt = (rows.withColumn("bucket", bucket)
             .withColumn("padded_to", per_bucket(boundaries).cast("long"))
             .withColumn("deal", F.pmod(F.xxhash64("id"), per_bucket(
                 np.maximum(1, -(-in_bucket // ROWS_PER_DEAL)).tolist()).cast("long"))))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1))))
    number = F.expr("row_number() over (partition by bucket, deal order by id, n_tokens)") - 1
    return dealt.withColumn("number", number).select(
        F.col("id").alias(id_col), "n_tokens", "bucket", "padded_to",
        F.concat_ws("-", "bucket", "deal", F.floor(F.col("number") / capacity)).alias("batch"),
        (F.col("number") % capacity).cast("int").alias("slot"))


def pack_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole texts by the number of tokens that a SentencePiece model makes of them; see ``pack``."""
    lengths = count_tokens(docs, model, id_col, text_col)
    return pack(stored(lengths, "token-counts"), F.col("n_tokens"), id_col)   # read twice, counted once
