"""Spelling variants: words that differ by one letter, found with k-d trees over letter counts.

Inserting or deleting a letter changes one letter count by one; replacing a letter changes
two.  So near words have letter counts at a distance of at most two, and lie close together
in a k-d tree over these counts.  A search goes down only into boxes that the allowed changes
can reach, and compares letters in order only for the words it ends at.

Words of one length form trees of their own; a word looks for replacements among words of its
length and for insertions among those that are one letter longer.  The upper levels of the
trees deal all words into cells of bounded size, each of which is searched in a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from posy.llm.shared import stored

#: Letters are counted in this many classes (by code point), so that any alphabet fits.
CLASSES = 32
#: Words in a cell of the upper tree, words from which that tree is built (about), and words in a leaf of the tree of a cell.
CELL, SAMPLE, LEAF = 20_000, 100_000, 24
#: Different words that a task counts before it passes them on.
COUNTED = 200_000
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n`` of all runs of Latin letters in ``text``, with A-Z in lower case.

    Words with fewer code points than ``min_length`` or fewer occurrences than ``min_count`` are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for word, n in seen.items():
                if len(word) >= min_length:
                    words[word.translate(_LOWER)] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(_RUN.findall(text.as_py() or ""))
                if len(seen) > COUNTED:
                    yield counted()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class Words(NamedTuple):
    """Words of one length: code points and letter counts, a row for each."""

    points: np.ndarray
    counts: np.ndarray


def _words(words: list[str]) -> Words:
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    counts = np.zeros((len(words), CLASSES), np.int16)
    for column in (points % CLASSES).T:
        counts[np.arange(len(words)), column] += 1
    return Words(points, counts)


class Tree(NamedTuple):
    """A k-d tree: per node the letter class, the largest count that goes left, and both children; leaves are negative."""

    letter: list[int]
    left_to: list[int]
    children: list[tuple[int, int]]
    leaves: list[np.ndarray]


def build_tree(counts: np.ndarray, leaf: float) -> Tree:
    """Split rows at the most even cut of any letter's count until ``leaf`` rows or equal ones are left."""
    tree = Tree([], [], [], [])

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            held = counts[rows]
            shares = np.stack([(held <= cut).mean(0) for cut in range(4)])
            cut, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[cut, letter] < 1:
                node = len(tree.letter)
                tree.letter.append(int(letter))
                tree.left_to.append(int(cut))
                tree.children.append((0, 0))
                left = held[:, letter] <= cut
                tree.children[node] = (grow(rows[left]), grow(rows[~left]))
                return node
        tree.leaves.append(rows)
        return -len(tree.leaves)

    grow(np.arange(len(counts)))
    return tree


def reached(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves with the rows of ``counts`` that reach them by ``more`` added and ``fewer`` removed letters (each 0 or 1)."""
    n = len(counts)
    todo = [(0 if tree.letter else -1, np.arange(n), np.full(n, more, np.int16), np.full(n, fewer, np.int16))]
    while todo:
        node, rows, more_left, fewer_left = todo.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -node - 1, rows
            continue
        held, cut = counts[rows, tree.letter[node]], tree.left_to[node]
        # The box on the other side costs at least the letters that lie between.
        down, up = np.maximum(held - cut, 0), np.maximum(cut + 1 - held, 0)
        left, right = down <= fewer_left, up <= more_left
        todo += [(tree.children[node][0], rows[left], more_left[left], (fewer_left - down)[left]),
                 (tree.children[node][1], rows[right], (more_left - up)[right], fewer_left[right])]


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``long`` are those of ``short`` with one letter replaced (same length) or inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    from_start = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    from_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return from_start + from_end >= short.shape[1]


def near_pairs(short: Words, long: Words) -> np.ndarray:
    """Row numbers (two columns) of words of ``short`` and ``long`` that are one edit apart."""
    if not len(short.points) or not len(long.points):
        return np.zeros((0, 2), np.int64)
    same = short.points.shape[1] == long.points.shape[1]
    # Up to two of each letter as bits: words that are one edit apart differ in two bits at most.
    bits = np.uint64(1) << (2 * np.arange(CLASSES, dtype=np.uint64))
    marks = [((w.counts > 0) * bits + (w.counts > 1) * (bits << np.uint64(1))).sum(1, dtype=np.uint64) for w in (short, long)]
    tree, found = build_tree(long.counts, LEAF), []
    for leaf, rows in reached(tree, short.counts, more=1, fewer=int(same)):
        held = tree.leaves[leaf]
        for at in range(0, len(held), 200):  # more than a leaf's share only where all letters are the same
            part = held[at:at + 200]
            a, b = np.nonzero(np.bitwise_count(marks[0][rows][:, None] ^ marks[1][part]) <= 2)
            near = _one_edit(short.points[rows[a]], long.points[part[b]])
            found.append(np.column_stack([rows[a[near]], part[b[near]]]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _upper_trees(words: DataFrame) -> dict[int, tuple[int, Tree]]:
    """Per word length: the number of its first cell, and the tree that deals words into cells.

    Built from about ``SAMPLE`` words, drawn at random.  The cells depend on the draw, what is found doesn't.
    """
    share = min(1.0, SAMPLE / max(words.count(), 1))
    sample = [r.word for r in words.where(F.rand(0) < share).collect()]
    per_cell = CELL * share
    trees, cells = {}, 0
    for length in sorted({len(w) for w in sample}):
        trees[length] = cells, build_tree(_words([w for w in sample if len(w) == length]).counts, per_cell)
        cells += len(trees[length][1].leaves)
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` for each pair of different words in ``word`` that are one edit apart, once per pair.

    An edit inserts, deletes or replaces one code point.  Null and empty words have no pairs;
    repeated words should be counted together first.
    """
    words = words.where("word <> ''").select("word")
    trees = _upper_trees(words)
    spare = Tree([], [], [], [np.zeros(0)])  # for lengths that the sample lacks
    first_spare = sum(len(tree.leaves) for _, tree in trees.values())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_length: dict[int, list[str]] = {}
            for word in batch["word"].to_pylist():
                of_length.setdefault(len(word), []).append(word)
            for length, held in of_length.items():
                counts = _words(held).counts
                for role, of, more, fewer in (("held", length, 0, 0), ("same", length, 1, 1), ("longer", length + 1, 1, 0)):
                    start, tree = trees.get(of, (first_spare + of, spare))
                    for leaf, rows in reached(tree, counts, more, fewer):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), start + leaf)), pa.array([role] * len(rows)), pa.array([held[i] for i in rows])],
                            ["cell", "role", "word"])

    def search(cell: pa.Table) -> pa.Table:
        roles: dict[str, list[str]] = {"held": [], "same": [], "longer": []}
        for role, word in zip(cell["role"].to_pylist(), cell["word"].to_pylist(), strict=True):
            roles[role].append(word)
        pairs: list[tuple[str, str]] = []
        if roles["held"]:
            held = _words(roles["held"])
            for role in ("same", "longer"):
                for at in range(0, len(roles[role]), CELL):
                    asking = roles[role][at:at + CELL]
                    pairs += [(asking[i], roles["held"][j]) for i, j in near_pairs(_words(asking), held).tolist()
                              if role == "longer" or asking[i] < roles["held"][j]]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())})

    # A task for each cell, as a search takes much longer than its few bytes suggest.
    return (words.mapInArrow(deal, "cell long, role string, word string").repartition(first_spare + 1, "cell").groupBy("cell")
            .applyInArrow(search, "a string, b string"))


def spelling_forms(counts: DataFrame, times: int) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``, each word once).

    ``form`` is the most frequent near word (the smallest of equals) if it occurs at least
    ``times`` as often as the word, else null.  ``root`` follows forms to the last; a word
    without a form is its own.
    """
    counts = stored(counts.select("word", "n"), "word_counts")
    pairs = stored(near_words(counts), "near_words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    known = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count first, then the smallest word.
    best = known.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= times * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")), "spelling_forms")
    roots = stored(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:  # each pass doubles the way to the root, and counts grow along it, so it ends soon
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(on, "root")
        if longer.isEmpty():
            break
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
