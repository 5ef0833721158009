"""Near copies and leaked benchmark items against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from posy.llm import leaks, near_copies
from posy.llm.graph import components
from tests.llm.odd import PLAIN, odd_documents


def groups_of(nodes, links):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_components_match_a_plain_search(spark):
    pick = random.Random(5)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == groups_of(nodes, links) and len(found) == len(nodes)


def test_groups_match_a_comparison_of_all_pairs(spark):
    """Copies with ever more changed words, around and below the limit, in groups larger than one block."""
    pick = random.Random(7)
    base = [f"w{pick.randrange(5000)}" for _ in range(90)]
    texts = [None, "", "one two", "One two", "one two three four five"]
    for _ in range(330):
        words = list(base)
        for _ in range(pick.randrange(7)):
            words[pick.randrange(90)] = f"v{pick.randrange(5000)}"
        texts.append(" ".join(words))
    texts += texts[100:110] + [" ".join(f"u{pick.randrange(99)}" for _ in range(40)) for _ in range(30)]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {i * 3: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups_of(sets, links)
    found = near_copies.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum((t or "").lower() == " ".join(PLAIN) for t in texts) == 1
    assert {"only row of its kind without an id", "another text under a repeated id", None, ""} <= set(texts)
    assert near_copies.without_near_copies(docs.limit(0)).count() == 0


def test_leaks_are_found_with_words_replaced(spark):
    pick = random.Random(3)
    items = {i: [f"b{pick.randrange(900)}" for _ in range(n)] for i, n in enumerate((30, 16, 9, 5, 60))}
    filler = [f"f{i}" for i in range(40)]
    near = list(items[0])
    near[5] = near[14] = near[23] = "other"
    far = [w if i % 3 else "other" for i, w in enumerate(items[4])]
    texts = {1: filler + near + filler, 2: filler, 3: items[1], 4: filler + items[2], 5: filler + items[3], 6: filler + far,
             7: items[4][20:50] + filler}
    docs = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in texts.items()] + [(8, None), (9, "")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(7, None), (None, "x"), (8, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_equal) for r in leaks.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 0): (40, 27), (3, 1): (0, 16), (4, 2): (40, 9), (7, 4): (0, 30)}
    assert sorted(r.doc_id for r in leaks.without_leaks(docs, benchmark).collect()) == [2, 5, 6, 8, 9]
    assert leaks.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_long_benchmarks_are_taken_in_blocks(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = sorted(leaks.leaked_items(docs, items).collect())
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 2000)
    assert sorted(leaks.leaked_items(docs, items).collect()) == whole != []


def test_odd_documents(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, " ".join(PLAIN[3:23]))], "item_id long, text string")
    assert near_copies.near_copy_groups(docs).count() == docs.count()
    assert {r.item_id for r in leaks.leaked_items(docs, items).collect()} == {1}
    assert leaks.without_leaks(docs, items).columns == docs.columns
