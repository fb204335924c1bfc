"""Personal data in texts, found with DataFrame functions alone.

Fixed formats (mail addresses, IP addresses, card and phone numbers) are always reported.
Looser number groups are only candidates. Three labelers vote on every span: its exact
format, a gazetteer of known prefixes and endings, and the words before it. Expectation
maximisation over the counts of all vote patterns estimates how reliable each labeler is
and how likely each pattern is to be real; a classifier over the span's own features,
trained on those estimates, decides which candidates are reported.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

PIECE = 1024             # code points
FOLDED_TOGETHER = 128    # a power of two

KINDS = ("email", "ip", "card", "phone", "number")
LABELERS = ("format", "gazetteer", "context")

# Possessive loops keep Java's matcher from recursing or retrying on very long runs. A run that
# fails at its first character fails at every later one, so only its start is tried.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,4}(?![0-9.-])"

BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT = (r"(?i)(?:mail|contact|write to|phone|mobile|tel|call|fax|whatsapp|card|visa|account|iban|ssn|"
           r"social security|passport|ip|address|host)[^A-Za-z0-9]{0,6}(?:no|number|is|at|id)?[^A-Za-z0-9]{0,4}$")
# What real values start or end with: common top-level domains, card issuers, country calling codes.
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|nl|eu)$",
    "ip": r"^(?!0|127|255|22[4-9]|2[3-4][0-9]).",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "number": r"^\(?(?!000|666|9)[0-9]{3}",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the last digit fits the others: every second digit from the right counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is referred to."""
    return F.transform(F.array(value), use)[0]


def _folded_before(values: Column, start: int, fold: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, the fold of all numbers before it.

    Numbers are folded within blocks and then by block, so the work stays in proportion to the array.
    """
    whole = lambda part: F.aggregate(part, F.lit(start), lambda done, value: fold(done, value))

    def by_block(blocks: Column) -> Column:
        return _let(F.transform(blocks, whole), lambda totals: F.flatten(F.transform(blocks, lambda block, k: _let(
            whole(F.slice(totals, F.lit(1), k)),
            lambda base: F.transform(block, lambda _, i: fold(base, whole(F.slice(block, F.lit(1), i))))))))

    return _let(values, lambda all_: _let(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)).bitwiseAND(-FOLDED_TOGETHER), F.lit(FOLDED_TOGETHER)),
        lambda low: F.slice(all_, low + 1, F.lit(FOLDED_TOGETHER))), by_block))


def _pieces(text: Column) -> Column:
    """A text in pieces of ``PIECE`` code points, for ``_cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, without counting code points from its beginning."""
    first = F.floor(start / PIECE).cast("int")
    count = F.ceil(end / PIECE).cast("int") - first
    return F.when(start < end, F.substring(F.array_join(F.slice(pieces, first + 1, F.greatest(count, F.lit(0))), ""),
                                           start - first * PIECE + 1, end - start)).otherwise("")


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with the code points where they start and end.

    What lies between the matches gives their positions.
    """
    def place(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.char_length)
        return _let(gaps, lambda gaps: _let(
            _folded_before(F.zip_with(gaps, found, lambda gap, value: gap + F.char_length(value)), 0, Column.__add__),
            lambda before: F.transform(found, lambda value, i: F.struct(
                F.lit(kind).alias("kind"), (before[i] + gaps[i]).alias("start"),
                (before[i] + gaps[i] + F.char_length(value)).alias("end"), value.alias("value")))))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _spans(text: Column) -> Column:
    """Fixed-format spans and loose candidates of a text, by kind and then by start."""
    text = F.coalesce(text, F.lit(""))

    def guarded(hint: str, pattern: str, kind: str, valid) -> Column:
        none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
        return F.when(text.rlike(hint), F.filter(_matches(text, pattern, kind), lambda s: valid(s["value"]))).otherwise(none)

    digit_count = lambda v: F.length(_digits(v))
    return F.concat(
        guarded("@", EMAIL, "email", lambda v: F.lit(True)),
        guarded(r"[0-9]\.[0-9]", IP, "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        guarded(CARD, CARD, "card", lambda v: digit_count(v).between(16, 19) & _passes_luhn(v)),
        guarded(r"\+[0-9]", PHONE, "phone", lambda v: digit_count(v).between(8, 15)),
        guarded(NUMBER, NUMBER, "number", lambda v: F.lit(True)))


def _cell(span: Column) -> Column:
    """The features that the final classifier sees: kind, digits, separators."""
    return F.concat_ws(":", span["kind"], F.least(F.length(_digits(span["value"])), F.lit(20)),
                       F.least(F.length(F.regexp_replace(span["value"], "[^ ().-]", "")), F.lit(6)))


def _votes(pieces: Column, span: Column) -> list[Column]:
    exact = (span["kind"] != "number") | span["value"].rlike(r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4})$")
    known = F.lit(False)
    for kind, pattern in KNOWN.items():
        known = known | ((span["kind"] == kind) & span["value"].rlike(pattern))
    before = _cut(pieces, F.greatest(span["start"] - 30, F.lit(0)), span["start"])
    return [exact, known, before.rlike(CONTEXT)]


def estimate(patterns: list[Row], rounds: int = 50) -> tuple[dict[str, tuple[float, float]], dict[str, float]]:
    """Labelers' reliabilities and each feature cell's probability of being personal data.

    ``patterns`` counts spans by cell and votes; its size depends on the number of labelers and
    cells, not on the corpus. Returns for each labeler how often it votes for real spans and for
    others, and the classifier: the mean estimate of the spans in a cell, drawn to the prior.
    """
    rates = [(0.9, 0.2), (0.8, 0.4), (0.5, 0.1)]
    prior, belief = 0.5, []
    for _ in range(rounds):
        belief = []
        for row in patterns:
            real, other = (
                share * prod(rate[side] if vote else 1 - rate[side] for rate, vote in zip(rates, row["votes"], strict=True))
                for side, share in ((0, prior), (1, 1 - prior)))
            belief.append(real / (real + other))
        mass = [(row["n"] * b, row["n"] * (1 - b)) for row, b in zip(patterns, belief, strict=True)]
        real, other = (sum(m[side] for m in mass) + 2 for side in (0, 1))
        prior = real / (real + other)
        rates = [tuple((sum(m[side] for m, row in zip(mass, patterns, strict=True) if row["votes"][k]) + 1) / total
                       for side, total in ((0, real), (1, other))) for k in range(len(rates))]
    cells: dict[str, list[float]] = {}
    for row, b in zip(patterns, belief, strict=True):
        cell = cells.setdefault(row["cell"], [prior, 1.0])
        cell[0] += row["n"] * b
        cell[1] += row["n"]
    return dict(zip(LABELERS, rates, strict=True)), {cell: real / n for cell, (real, n) in cells.items()}


def _reported(docs: DataFrame, text_col: str, threshold: float) -> Column:
    """A column with the spans to report; counts the votes on all spans of ``docs`` first."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    votes = _let(_spans(text), lambda spans: F.when(F.size(spans) > 0, _let(_pieces(text), lambda pieces: F.transform(
        spans, lambda s: F.struct(_cell(s).alias("cell"), F.array(*_votes(pieces, s)).alias("votes"))))))
    patterns = docs.select(F.explode(votes).alias("vote")).groupBy("vote.cell", "vote.votes").agg(F.count("*").alias("n")).collect()
    _, cells = estimate(sorted(patterns, key=lambda r: (r["cell"], r["votes"])))
    accepted = F.array(*(F.lit(cell) for cell, p in cells.items() if p >= threshold and cell.startswith("number")),
                       F.lit("none"))
    fixed = lambda s: s["kind"] != "number"
    return _let(_spans(text), lambda found: F.when(F.exists(found, lambda s: ~fixed(s)), F.concat(
        F.filter(found, fixed), F.filter(_uncovered(found), lambda s: F.array_contains(accepted, _cell(s))))).otherwise(found))


def _uncovered(found: Column) -> Column:
    """The loose candidates that no span of a fixed format overlaps, by start."""
    far = (1 << 31) - 1
    fixed = lambda s: s["kind"] != "number"

    def apart(spans: Column) -> Column:
        ends = _folded_before(F.transform(spans, lambda s: F.when(fixed(s), s["end"]).otherwise(0)), 0, F.greatest)
        starts = F.reverse(_folded_before(
            F.reverse(F.transform(spans, lambda s: F.when(fixed(s), s["start"]).otherwise(far))), far, F.least))
        return _let(ends, lambda ends: _let(starts, lambda starts: F.filter(
            spans, lambda s, i: ~fixed(s) & (ends[i] <= s["start"]) & (s["end"] <= starts[i]))))

    in_order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    return F.transform(_let(in_order, apart), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """One row per document with the personal data in its text.

    Spans count code points, end exclusive, and are written ``kind:start:end`` by kind and then
    by start. A null or empty text has none. Repeated rows, null ids and other columns change
    nothing; an empty table gives an empty result.

    Returns ``<id_col>, n_email, n_ip, n_card, n_phone, n_number (long), base_sha256, spans (string)``,
    where the digest covers the fixed formats.
    """
    found = docs.select(F.col(id_col), _reported(docs, text_col, threshold).alias("found"))
    spell = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        id_col, *(_count(F.col("found"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spell(F.filter("found", lambda s: s["kind"] != "number")), 256).alias("base_sha256"),
        spell(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents with each span replaced by its kind, as in ``[EMAIL]``; null texts stay null."""
    text = F.col(text_col)
    spans = F.array_sort(F.transform(_reported(docs, text_col, threshold), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(spans: Column, pieces: Column, reached: Column) -> Column:
        """Each span's kind after the text before it; a span that overlaps the ones before adds nothing."""
        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= reached[i], F.concat(
            _cut(pieces, reached[i], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        rest = _cut(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.char_length(text))
        return F.concat(F.array_join(parts, ""), rest)

    return docs.withColumn(text_col, _let(spans, lambda spans: F.when(F.size(spans) > 0, _let(_pieces(text), lambda pieces: _let(
        _folded_before(F.transform(spans, lambda s: s["end"]), 0, F.greatest),
        lambda reached: masked(spans, pieces, reached)))).otherwise(text)))
