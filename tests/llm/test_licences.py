"""Licence scan against a plain search, on made-up texts that quote licences."""

from __future__ import annotations

import re

import numpy as np
import pytest

from skuflow.llm import licences
from skuflow.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = LICENCE_TEXTS["mit"][1]


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def noise(seed: int, n: int) -> str:
    """Made-up text out of common words of licences and others."""
    common = ["the", "license", "cc", "by", "mit", "apache", "general", "public", "gnu", "of", "Ünï", "software", "x9"]
    return " ".join(np.random.default_rng(seed).choice(common, n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    changed = MIT.replace("free of charge", "at no charge").replace("merge, publish", "merge, quote, publish")
    return [
        None,
        "",
        "?!",
        "CC",
        "BY the way",
        "cc-by CC BY/cc by",
        "GNU general\npublic LICENSE",
        "GNU general public licensed",
        f"{noise(1, 50)} {MIT} {noise(2, 50)}",
        changed,
        " ".join(MIT.split()[:60]),
        f"{noise(3, 400)}. Licensed under CC BY-NC 4.0. {noise(4, 10)} Licensed under the Apache License, Version 2.0.",
        noise(5, 40_000),
        "x" * 50_000 + " mit license",
        "MİT LICENSE mit license日本 mit\x00license",
    ] + [noise(i, 30) for i in range(10, 60)]


@pytest.mark.parametrize("slice_bytes", [64, 1 << 22])
def test_phrases_and_texts(spark, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(licences, "SLICE_BYTES", slice_bytes)
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, score string").repartition(3)
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        places = sorted(
            (k, label)
            for phrase, label in LICENCE_PHRASES.items()
            for k in range(len(own))
            if own[k : k + len(phrase.split())] == phrase.split()
        )
        assert found[i].n_words == len(own)
        assert sorted((s.first_word, s.label) for s in found[i].spans if s.kind == licences.PHRASE) == places
        assert 0 <= found[i].score <= 1
    quoted = {i: {s.label for s in r.spans if s.kind == licences.TEXT} for i, r in found.items()}
    assert {i: labels for i, labels in quoted.items() if labels} == {
        8: {"mit"},
        9: {"mit"},
        11: {"cc-by-nc-4.0", "apache-2.0"},
    }
    (whole,) = [s for s in found[8].spans if s.kind == licences.TEXT]
    assert (whole.first_word, whole.last_word) == (50, 49 + len(words(MIT))) and whole.covered == 1
    assert 0.3 < found[10].score < 0.9 and found[0].score == 0


def test_matching_statistics():
    random = np.random.default_rng(2)
    sequences = [random.integers(0, 3, 40).tolist() for _ in range(4)]
    automaton, text = licences.SuffixAutomaton(sequences), random.integers(0, 4, 300).tolist()
    for i, (state, length) in enumerate(automaton.walk(text)):
        own = text[i - length + 1 : i + 1]
        ends = {(n, k + length - 1) for n, s in enumerate(sequences) for k in range(41 - length) if s[k : k + length] == own}
        longer = text[max(i - length, 0) : i + 1]
        assert not length or automaton.places[state] == ends != set()
        assert length == i + 1 or not any(s[k : k + length + 1] == longer for s in sequences for k in range(40 - length))


def test_no_documents(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
