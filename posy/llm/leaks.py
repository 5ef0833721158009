"""Benchmark items that leaked into training documents, with words replaced or not.

Seeds are spaced: each mask reads some places of an eight-word window and ignores the
others, so a seed still agrees where ignored words were changed.  Around each agreeing
seed the whole item is laid over the document and compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from posy.llm.words import in_pieces, windows, words_of

#: Places of an eight-word window that each mask reads.  Whichever words of a leak were changed, one mask misses them all.
MASKS = ([0, 1, 2, 3], [0, 1, 2, 4], [0, 2, 5, 6])
#: A leak is a run of this many item words (or the whole item if shorter), so many percent of them equal in place.
RUN, PERCENT = 13, 75
SHORTEST = 8
#: Benchmark words held by each task at once; longer benchmarks are taken in several blocks.
BLOCK_WORDS = 1_000_000
_BITS = 24


class Block(NamedTuple):
    items: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray  # sorted
    places: np.ndarray  # of each seed in words
    held: np.ndarray  # whether a seed with these last bits exists


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for i, mask in enumerate(MASKS):
        found = windows(hashes, mask, seed=10 + i)
        at = np.flatnonzero(owner[:len(found)] == owner[len(owner) - len(found):])
        yield found[at], at


def _block(items: list[int], texts: list[str]) -> Block:
    w = words_of(pa.array(texts, pa.string()), lower=True)
    seeds, places = (np.concatenate(x) for x in zip(*_seeds(w.hashes, w.bounds), strict=True))
    order = np.argsort(seeds, kind="stable")
    held = np.zeros(1 << _BITS, bool)
    held[seeds & np.uint64((1 << _BITS) - 1)] = True
    return Block(np.array(items, np.int64), w.hashes, w.bounds, seeds[order], places[order], held)


def _blocks(benchmark: DataFrame) -> Iterator[Block]:
    items, texts, size = [], [], 0
    for item, text in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text) // 2
        if size >= BLOCK_WORDS:
            yield _block(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield _block(items, texts)


def _best_run(equal: np.ndarray, length: int) -> int:
    """Most equal places in any ``length`` successive ones."""
    sums = np.append(0, np.cumsum(equal))
    return int((sums[length:] - sums[:-length]).max()) if len(equal) >= length else 0


def _find(texts: pa.Array, block: Block) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, first word in the text, equal words and words of the item, for each leak."""
    w = words_of(texts, lower=True)
    laid = set()
    for seeds, at in _seeds(w.hashes, w.bounds):
        some = np.flatnonzero(block.held[seeds & np.uint64((1 << _BITS) - 1)])
        low, high = (np.searchsorted(block.seeds, seeds[some], side) for side in ("left", "right"))
        for i, a, b in zip(some[high > low], low[high > low], high[high > low], strict=True):
            laid.update((int(at[i]) - int(p), int(np.searchsorted(block.bounds, p, "right")) - 1, int(at[i]))
                        for p in block.places[a:b])
    # Seeds on one line (text place less item place) belong to one overlap.
    done = set()
    for shift, item, at in sorted(laid):
        text = int(np.searchsorted(w.bounds, at, "right")) - 1
        if (shift, item, text) in done:
            continue
        done.add((shift, item, text))
        start, end = int(block.bounds[item]), int(block.bounds[item + 1])
        low, high = max(start + shift, int(w.bounds[text])), min(end + shift, int(w.bounds[text + 1]))
        equal = w.hashes[low:high] == block.words[low - shift:high - shift]
        length = min(RUN, end - start)
        if end - start >= SHORTEST and 100 * _best_run(equal, length) >= PERCENT * length:
            yield text, int(block.items[item]), low - int(w.bounds[text]), int(equal.sum()), end - start


def _finder(shared) -> Callable:
    """A column function giving the leaks of a text, against one broadcast block."""
    kind = pa.struct([(n, pa.int64()) for n in ("item_id", "first_word", "n_equal", "n_item_words")])

    def work(texts: pa.Array) -> pa.Array:
        rows: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text, item, *leak in _find(texts, shared.value):
            if item not in rows[text] or rows[text][item][1] < leak[1]:
                rows[text][item] = tuple(leak)
        return pa.array([[dict(zip(kind.names, (item, *leak), strict=True)) for item, leak in row.items()] for row in rows],
                        pa.list_(kind))

    return arrow_udf(lambda texts: in_pieces(work, texts),
                     "array<struct<item_id: long, first_word: long, n_equal: long, n_item_words: long>>")


def _finders(benchmark: DataFrame) -> list[Callable]:
    context = benchmark.sparkSession.sparkContext
    return [_finder(context.broadcast(block)) for block in _blocks(benchmark)]


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it; documents without leaks give none.

    Columns: ``doc_id, item_id, first_word`` (place in the document), ``n_equal`` and
    ``n_item_words``.  An item is found where ``PERCENT`` of a run of ``RUN`` of its words
    stand in place (letter case of A-Z aside).  Items of fewer than ``SHORTEST`` words, null
    texts and null items match nothing; repeated rows each give their leaks.
    """
    none = docs.select(F.col(id_col).alias("doc_id")).limit(0).selectExpr(
        "doc_id", "0L AS item_id", "0L AS first_word", "0L AS n_equal", "0L AS n_item_words")
    for find in _finders(benchmark):
        none = none.unionByName(docs.select(F.col(id_col).alias("doc_id"), F.inline(find(F.col(text_col)))))
    return none


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found; columns as they were."""
    for find in _finders(benchmark):
        docs = docs.where(F.size(F.coalesce(find(F.col("text")), F.array())) == 0)
    return docs
