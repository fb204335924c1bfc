"""License phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import re

from tidelake.llm import license_scan
from tidelake.llm.license_texts import NOTICES, PHRASES

MIT = dict(NOTICES)["mit"]
SHARE_ALIKE = dict(NOTICES)["cc-by-sa"]
WORDS = MIT.split()
TEXTS = [
    None, "", "cc by", "CC BY-NC 4.0", "cc by nc cc by nc by nc", "Released under the MIT License.", "sous the mit license",
    "xcc by nc", "écc by nc", "cc by ncé", "under\nthe\tmit --- LICENSE", "Licensed under the Apache License, Version 2.0. " * 3,
    "apache license version 20", "apache license license version 2", MIT, f"intro {MIT} outro", "before " * 5000 + MIT + " under the mit license",
    " ".join(WORDS[:40] + ["added", "words"] + WORDS[40:70] + WORDS[72:]), " ".join(WORDS[:25]), "of the software " * 300,
    SHARE_ALIKE, f"{SHARE_ALIKE} {dict(NOTICES)['unlicense']}", dict(NOTICES)["cc-by"], "under the mit license " * 2000]


def test_licenses(spark):
    rows = [(i, text, "kept", 0) for i, text in enumerate(TEXTS)]
    got = {row["doc_id"]: row for row in license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string, digest string, places int").repartition(3)).collect()}
    for i, text in enumerate(TEXTS):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert tuple(got[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                      ",".join(sorted({label for _, label in places})))
        assert 0 <= got[i]["score"] <= 1 and (not places or got[i]["score"] == 1)
    labels = [got[i]["labels"] for i in range(len(TEXTS))]
    assert labels[14:24] == ["mit", "mit", "mit", "mit", "", "", "cc-by-sa", "cc-by-sa,unlicense", "cc-by", "mit"]


def test_repeated_and_nameless_rows(spark):
    rows = [(1, "apache license version"), (1, "apache license version")] * 5 + [(None, "cc by nc")] * 3
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["n_base"]) for row in got) == [(0, 1)] * 3 + [(1, 0)] * 10
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_words():
    assert license_scan.common_words([b"a", b"b", b"c", b"a"], [b"b", b"x", b"a", b"c", b"a"]) == 3
    assert license_scan.common_words([], [b"a"]) == license_scan.common_words([b"a"], []) == 0
