"""Spelling variants compared with a loop over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from posy.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize(("cell", "sample"), [(spelling.CELL, spelling.SAMPLE), (30, 90)])
def test_forms_equal_comparing_all_pairs(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    rng = random.Random(cell)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(700)} | {"a" * n for n in range(1, 40)} | {"𝒳yz", "yz"}
    counts = {w: 5 ** rng.randint(0, 9) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n long, form string").repartition(3)
    got = spelling.spelling_forms(table, 5).collect()
    assert {r.word: tuple(r[1:]) for r in got} == plain_forms(counts, 5) and len(got) == len(counts)


def test_counts_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = ["Été ÉTÉ été", "don't stop,stop STOP\nstop", None, "", "x" * 100_000, "Straße straße STRASSE", "a-b_c4d"] * 2
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    plain = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in spelling.word_counts(table, 3, 2).collect()}
    assert got == {w: n for w, n in plain.items() if len(w) >= 3 and n >= 2}


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_forms(spelling.word_counts(empty, 6, 5), 5).collect() == []
