"""Personal data: patterns against their plain form, the network on texts it hasn't seen.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from posy.llm import personal


def plain_spans(text: str) -> set[tuple[str, int, int]]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = set()
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0 or kind == "phone" and 8 <= len(digits) <= 15):
                found.add((kind, *m.span()))
    return found


def test_patterns_equal_their_plain_form():
    rng = random.Random(5)
    texts = ["".join(rng.choices("a.@-1 ", k=40)) for _ in range(3000)]
    texts += ["".join(rng.choices("0123456789 -+().", weights=[9] * 10 + [1] * 6, k=60)) for _ in range(3000)]
    texts += ["".join(rng.choices(["1", ".", "25", "256", "007", " "], k=20)) for _ in range(2000)]
    for text in texts:
        got = personal.patterned_spans(text)
        assert set(got) == plain_spans(text) and len(set(got)) == len(got), text


def test_long_runs_take_no_longer():
    for text in ("a" * 300_000 + "@", "1" * 300_000 + ".1.1", "@" * 300_000, "+1" + "(" * 300_000, "1." * 150_000):
        personal.patterned_spans(text)


def made_text(rng: random.Random, phone: str) -> tuple[str, str]:
    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeinrstlomé", k=rng.randint(2, 9))) for _ in range(n))
    number = phone.format(*[rng.randint(200, 999) for _ in range(2)], rng.randint(1000, 9999))
    other = rng.choice(["in 2019", "12 of 30", "a@b", f"id {rng.randint(10**6, 10**7)}x", words(2)])
    return f"{words(rng.randint(3, 12))} {number} {words(4)} {other} {words(3)}", number


@pytest.fixture(scope="module")
def net(spark):
    rng = random.Random(1)
    texts = [made_text(rng, rng.choice(["+1 ({}) {}-{}", "joe{}.{}@mail{}.example.com", "none {}"]))[0] for _ in range(900)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3)
    inputs, tags = personal.labelled_windows(docs, limit=1200)
    assert len(inputs) > 1000
    return personal.fit_tagger(inputs, tags, steps=250)


def test_network_finds_unseen_spellings(net):
    rng = random.Random(2)
    held_out = [made_text(rng, "({}) {}-{}") for _ in range(200)]  # without a country code, so no pattern matches
    assert not any(personal.patterned_spans(text) for text, _ in held_out)
    found = [[text[a:b] for _, a, b in spans] for (text, _), spans in zip(held_out, personal.read_spans(net, [t for t, _ in held_out]), strict=True)]
    assert np.mean([number in spans for (_, number), spans in zip(held_out, found, strict=True)]) >= 0.9
    clean = [made_text(rng, "none {}")[0] for _ in range(200)]
    assert np.mean([len(spans) > 0 for spans in personal.read_spans(net, clean)]) <= 0.02


def test_windows_agree_on_one_set_of_spans():
    pieces = [(0, 10, "ip", 9.0), (8, 30, "phone", 20.0), (20, 45, "phone", 24.0), (44, 50, "card", 6.0), (45, 60, "card", 14.0), (45, 52, "ip", 7.0)]
    assert personal.reconciled(pieces) == [(8, 45, "phone", 44.0), (45, 52, "ip", 7.0)]
    assert personal.reconciled(pieces[:1] + pieces[3:5]) == [(0, 10, "ip", 9.0), (44, 60, "card", 20.0)]
    assert personal.reconciled([]) == []


def test_odd_documents(spark, net):
    long = "word " * 50_000 + "joe@mail.example.com"
    rows = [(1, None, 0), (2, "", 0), (3, "no numbers", 0), (None, "ip 10.0.0.255", 0), (5, long, 0), (5, long, 0), (6, "é𝒳 +1 (974) 555-3436", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = personal.personal_report(docs, net).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in got) == [
        (0, 0, 1, 0, 0, "ip:3:13"), (1, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, ""), (3, 0, 0, 0, 0, ""),
        *[(5, 1, 0, 0, 0, "email:250000:250020")] * 2, (6, 0, 0, 0, 1, "phone:3:20")]
    assert personal.personal_report(docs.limit(0), net).collect() == []


def test_nothing_to_learn_from(spark):
    inputs, tags = personal.labelled_windows(spark.createDataFrame([("no numbers",)], "text string"))
    assert personal.read_spans(personal.fit_tagger(inputs, tags, steps=5), ["no numbers"]) == [[]]
