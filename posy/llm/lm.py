"""Scores of documents by how well both sides of each word foretell it.

A small window network sees the two words before and the two after a masked word and gives
a probability to every word class.  A word's own probability is that of its class times the
word's share of all occurrences of the class.  A document's score is the sum of the
logarithms of the probabilities of its words.

Words are hashed into ``CLUSTERS`` times ``MEMBERS`` classes; the network foretells first
the cluster, then the member.  Every task trains on all texts of its partition, and Spark
averages the weights by number of words.  The network keeps its size; the table of word
counts grows with the corpus and is joined with the documents by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from posy.llm.shared import stored
from posy.llm.words import Words, in_pieces, words_of

CLUSTERS, MEMBERS, HIDDEN = 32, 32, 16
WINDOW = (-2, -1, 1, 2)
BATCH, RATE = 8192, 0.1
#: Words with at least one in so many occurrences are looked up in every task, not joined: there are no more of them than this.
FREQUENT = 100_000
_EDGE = CLUSTERS * MEMBERS  # stands for places outside the text

Weights = dict[str, np.ndarray]


class LanguageModel(NamedTuple):
    weights: Weights
    counts: DataFrame  # ``word, n``: hash and occurrences of every word



def new_weights(seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)

    def some(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    return {"context": some(len(WINDOW), _EDGE + 1, HIDDEN), "hidden": np.zeros(HIDDEN, np.float32),
            "cluster": some(HIDDEN, CLUSTERS), "cluster_bias": np.zeros(CLUSTERS, np.float32),
            "member": some(CLUSTERS, HIDDEN, MEMBERS), "member_bias": np.zeros((CLUSTERS, MEMBERS), np.float32)}


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflatten(flat: np.ndarray) -> Weights:
    out, at = new_weights(), 0
    for name, w in out.items():
        out[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
        at += w.size
    return out


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes around each word, its own class, and the number of words of each text."""
    return _windows(words_of(texts, lower=True))


def _windows(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    own = (w.hashes % np.uint64(_EDGE)).astype(np.uint16)
    text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
    around = np.full((len(WINDOW), len(own)), _EDGE, np.uint16)
    for row, step in zip(around, WINDOW, strict=True):
        here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        row[here] = np.where(text[here] == text[there], own[there], _EDGE)
    return around, own, np.diff(w.bounds)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _forward(weights: Weights, around: np.ndarray):
    hidden = np.tanh(sum((c[a] for c, a in zip(weights["context"], around, strict=True)), weights["hidden"]))
    return hidden, _log_softmax(hidden @ weights["cluster"] + weights["cluster_bias"])


def _by_cluster(own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    cluster = own // MEMBERS
    order = np.argsort(cluster, kind="stable")
    ends = np.searchsorted(cluster[order], np.arange(CLUSTERS + 1))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), order[ends[i]:ends[i + 1]]


def log_probabilities(weights: Weights, around: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Of each word, given the words around it."""
    out = np.empty(len(own))
    for at in range(0, len(own), BATCH):
        a, o = around[:, at:at + BATCH], own[at:at + BATCH]
        hidden, cluster = _forward(weights, a)
        found = cluster[np.arange(len(o)), o // MEMBERS]
        for i, rows in _by_cluster(o):
            member = _log_softmax(hidden[rows] @ weights["member"][i] + weights["member_bias"][i])
            found[rows] += member[np.arange(len(rows)), o[rows] % MEMBERS]
        out[at:at + BATCH] = found
    return out


def _gradients(weights: Weights, around: np.ndarray, own: np.ndarray) -> Weights:
    out = {name: np.zeros_like(w) for name, w in weights.items()}
    hidden, cluster = _forward(weights, around)
    wrong = np.exp(cluster)
    wrong[np.arange(len(own)), own // MEMBERS] -= 1
    out["cluster"], out["cluster_bias"] = hidden.T @ wrong, wrong.sum(axis=0)
    back = wrong @ weights["cluster"].T
    for i, rows in _by_cluster(own):
        h = hidden[rows]
        wrong = np.exp(_log_softmax(h @ weights["member"][i] + weights["member_bias"][i]))
        wrong[np.arange(len(rows)), own[rows] % MEMBERS] -= 1
        out["member"][i], out["member_bias"][i] = h.T @ wrong, wrong.sum(axis=0)
        back[rows] += wrong @ weights["member"][i].T
    back *= 1 - hidden * hidden
    out["hidden"] = back.sum(axis=0)
    for total, classes in zip(out["context"], around, strict=True):
        order = np.argsort(classes, kind="stable")
        found, first = np.unique(classes[order], return_index=True)
        total[found] = np.add.reduceat(back[order], first, axis=0)
    return {name: g / len(own) for name, g in out.items()}


def train(weights: Weights, texts: Iterator[pa.Array]) -> tuple[Weights, int]:
    """Go over all words of ``texts`` once; each weight's step shrinks as its gradients add up."""
    weights = {name: w.copy() for name, w in weights.items()}
    squares = {name: np.full_like(w, 1e-6) for name, w in weights.items()}
    seen = 0
    for part in texts:
        around, own, _ = windows_of(part)
        for at in range(0, len(own), BATCH):
            for name, g in _gradients(weights, around[:, at:at + BATCH], own[at:at + BATCH]).items():
                squares[name] += g * g
                weights[name] -= RATE * g / np.sqrt(squares[name])
        seen += len(own)
    return weights, seen


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: the hash of every word in the texts and how often it occurs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                found, n = np.unique(words_of(batch.column(0).slice(i, 2000), lower=True).hashes, return_counts=True)
                yield pa.record_batch({"word": pa.array(found.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    return docs.select(text_col).mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_language_model(docs: DataFrame, text_col: str = "text", rounds: int = 3) -> LanguageModel:
    """Count all words, and train on every text once, in ``rounds`` disjoint parts; weights are averaged after each part.

    Texts are dealt to parts by their hash.  Null and empty texts teach nothing, and an
    empty table leaves the starting weights.
    """
    shared = docs.sparkSession.sparkContext
    weights = new_weights()
    for part in range(rounds):
        start = shared.broadcast(flatten(weights))

        def work(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            pieces = (batch.column(0).slice(i, 200) for batch in batches for i in range(0, batch.num_rows, 200))
            learnt, seen = train(unflatten(start.value), pieces)
            if seen:
                flat = flatten(learnt)
                yield pa.record_batch({"place": pa.array(np.arange(len(flat), dtype=np.int32)),
                                       "value": pa.array(flat.astype(np.float64) * seen),
                                       "words": pa.array(np.full(len(flat), float(seen)))})

        mine = docs.select(text_col).where(F.pmod(F.xxhash64(text_col), F.lit(rounds)) == part)
        learnt = (mine.mapInArrow(work, "place int, value double, words double").groupBy("place")
                  .agg((F.sum("value") / F.sum("words")).alias("value")).toArrow())
        if learnt.num_rows:
            flat = np.empty(learnt.num_rows, np.float32)
            flat[learnt["place"].to_numpy()] = learnt["value"].to_numpy()
            weights = unflatten(flat)
    return LanguageModel(weights, stored(count_words(docs, text_col), "word_counts"))


def _class_totals(counts: DataFrame) -> np.ndarray:
    """Occurrences of all words of each class."""
    # The number of classes is a power of two, so signed and unsigned hashes fall into the same class.
    found = counts.groupBy(F.pmod("word", F.lit(_EDGE)).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(_EDGE)
    totals[found["class"].to_numpy()] = found["n"].to_numpy()
    return totals


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word``; a text without words scores 0, and null per word.

    In each class, one further occurrence stands for all words that the model has not seen.
    """
    totals = _class_totals(model.counts)
    frequent = model.counts.where(F.col("n") * FREQUENT >= F.lit(float(totals.sum()))).orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (flatten(model.weights), np.log(totals + 1), frequent["word"].to_numpy(), np.log(frequent["n"].to_numpy())))

    def work(texts: pa.Array) -> pa.Array:
        flat, log_totals, common, log_counts = shared.value
        w = words_of(texts, lower=True)
        around, own, sizes = _windows(w)
        words = w.hashes.view(np.int64)
        scores = log_probabilities(unflatten(flat), around, own) - log_totals[own]
        at = np.searchsorted(common, words)
        known = np.append(common, 0)[at] == words
        known &= at < len(common)
        scores[known] += log_counts[at[known]]
        sums, rare = np.append(0, np.cumsum(scores)), np.append(0, np.cumsum(~known))
        ends = np.append(0, np.cumsum(sizes))
        others = pa.ListArray.from_arrays(pa.array(rare[ends], pa.int32()), pa.array(words[~known]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sums[ends[1:]] - sums[ends[:-1]]), others],
            ["n_words", "log_likelihood", "others"])

    score = arrow_udf(lambda texts: in_pieces(work, texts), "n_words long, log_likelihood double, others array<long>")
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                                score(F.col(text_col)).alias("s")).select("row", "doc_id", "s.*"), "word_scores")
    # The logarithm of a single occurrence is 0, so words found once or never add nothing here.
    others = (scored.select("row", F.explode("others").alias("word")).join(model.counts.where("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.ln("n")).alias("log_counts")))
    total = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
    return (scored.join(others, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))
