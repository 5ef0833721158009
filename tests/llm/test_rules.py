"""Line rules, secrets and shards against plain loops over small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from posy.llm import line_rules, secrets, sharding
from tests.llm.odd import TEXTS, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if n[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_a_plain_loop(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()} | {-i - 1: t for i, t in enumerate(TEXTS)}
    odd = spark.createDataFrame([(-i - 1, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    found = line_rules.line_quality(docs.select("doc_id", "text", "source").union(odd)).collect()
    assert len(found) == len(texts)
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, r.doc_id
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    notice = "This page is shown to you by courtesy of the town library"
    own = "{} people came to hear number {} of the long series of evening talks about {}"
    rows = [(i, f"{notice}\n{own.format(w, w, w)}", "a") for i, w in enumerate("red green blue black white".split())]
    rows += [(10, notice + "\nshort end", "a"), (11, notice.upper(), "b"), (12, notice + "\nshort end", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_rules.line_quality(docs).collect()}
    assert found[0].kept and found[0].lost_lines is None  # the first text keeps the line
    assert all(found[i].kept and len(found[i].lost_lines) == 1 for i in range(1, 5))
    assert not found[10].kept and not found[12].kept and not found[10].base_failed
    assert found[11].kept  # another host
    clean = {r.doc_id: r.text for r in line_rules.clean_documents(docs).collect()}
    assert clean[0] == rows[0][1] and clean[1] == rows[1][1].split("\n")[1] and set(clean) == {0, 1, 2, 3, 4, 11}


def test_a_mix_of_documents_gets_the_same_verdict_at_every_size(spark):
    notice, saying = "all rights to these pages are held by the town", "a rolling stone gathers no moss"
    for n in (200, 6000):
        rows = []
        for i in range(n):
            name = "".join(chr(97 + int(d)) for d in str(i))
            own = " ".join(f"{name}{word}" for word in "one two three four five six seven eight nine ten".split())
            rows.append((i, own + f"\n{notice}" * (i % 10 == 0) + f"\n{saying}" * (i % 50 == 1), "a"))
        found = line_rules.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        changed = {r.doc_id for r in found.where("kept AND size(lost_lines) = 1").collect()}
        assert changed == set(range(10, n, 10)) and found.where("kept").count() == n


def test_copies_of_one_text_do_not_make_its_lines_frequent(spark):
    text = "every one of these documents is the very same text as all of the others here"
    docs = spark.createDataFrame([(i, text, "a") for i in range(30)], "doc_id long, text string, source string")
    assert line_rules.line_quality(docs).where("kept").count() == 30


def plain_spans(text):
    text, out = text or "", []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate(
            [("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        out += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(out)]


#: Made up for this test; none of them is a real credential.
SECRETS = ["é token=token: abcdefgh", "Password = 'hunter-22' and API_KEY:abc", "AKIA" + "Q7" * 9 + "SECRET=abcdefg",
           "x" + "0a1b" * 8 + " secret: " + "0a1b" * 8, "AKIA" + "X" * 15, "passwd=" + "z" * 40 + "\ntoken := 123456", ""]


def test_secret_places_match_a_plain_search(spark):
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate([*SECRETS, *TEXTS, " ".join(SECRETS * 40)])]
    rows.append(rows[3])
    found = secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = plain_spans(rows[r.doc_id][1])
        assert r.spans == ",".join(spans), r.doc_id
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert r.n_assign == sum(s.startswith("assign") for s in spans)


def test_only_secrets_of_few_owners_are_masked(spark):
    rows = [(i, f"é use token={'e' * 12} here", f"s{i}") for i in range(6)]
    rows += [(9, "AKIA" + "Q7" * 9 + "SECRET=abcdefg, then more", "s0"), (10, None, None), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = sorted((r.doc_id, r.text) for r in secrets.redact_secrets(docs).collect() if r.text)
    assert masked[:6] == [r[:2] for r in rows[:6]] and masked[6][1] == "[secret], then more"
    assert secrets.redact_secrets(docs).count() == 9


@pytest.mark.parametrize("n", [1, 3, 24])
def test_shards_are_contiguous_and_even(spark, sf001, n):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = sorted((r.shard, r.slot, r.doc_id, r.size, r.text_crc32) for r in sharding.byte_shards(docs, n).collect())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    assert [r[2] for r in rows] == sorted(texts)
    assert all(size == len(texts[i]) + 8 and crc == zlib.crc32(texts[i]) for _, _, i, size, crc in rows)
    target, largest = sum(r[3] for r in rows) / n, max(r[3] for r in rows)
    for shard in range(n):
        mine = [r for r in rows if r[0] == shard]
        assert [r[1] for r in mine] == list(range(len(mine)))
        assert abs(sum(r[3] for r in mine) - target) <= largest


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    for job in (line_rules.line_quality, secrets.secret_report, lambda d: sharding.byte_shards(d, 4)):
        assert job(docs).count() == docs.count()
        assert job(docs.limit(0)).count() == 0
    assert secrets.redact_secrets(docs).columns == line_rules.clean_documents(docs).columns == docs.columns
    assert line_rules.clean_documents(docs.limit(0)).count() == secrets.redact_secrets(docs.limit(0)).count() == 0
