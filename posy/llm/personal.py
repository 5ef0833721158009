"""Personal data in texts: email addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find the usual spellings.  A network reads the characters around digits and @
signs in both directions and finds other spellings too, such as national phone numbers.  It is
a bidirectional LSTM whose tags are tied together by a CRF, trained in numpy on labelled spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ["email", "ip", "card", "phone"]
#: Characters in a window, and from the start of one to that of the next.
WIDTH, STEP = 96, 48
#: Units that read in each direction; windows to learn from at most, and how many at once.
UNITS, EXAMPLES, BATCH, STEPS = 24, 4000, 64, 400

Span = tuple[str, int, int]

_LOCAL = ascii_letters + digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(numbers: list[int]) -> bool:
    return (sum(numbers[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in numbers[-2::-2])) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether numbers have the size and check digit that their kind asks for."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) < 256 for part in text.split("."))
    numbers = _digits(text)
    return 8 <= len(numbers) <= 15 if kind == "phone" else 16 <= len(numbers) <= 19 and _luhn(numbers)


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def patterned_spans(text: str) -> list[Span]:
    """Spans of the usual spellings, by kind and place.  Every pattern takes time in proportion to the text."""
    return [*_emails(text), *((kind, *m.span()) for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE))
                              for m in pattern.finditer(text) if plausible(kind, m[0]))]


# ---------------------------------------------------------------- the network

#: Tags: 0 for other text, then for each kind one for its first character and one for the others.
TAGS = 1 + 2 * len(KINDS)
#: All digits look alike, as do all letters beyond ASCII; 1 stands for any other character and 0 for none.
_INPUTS = np.array([ord("0") if chr(i).isdigit() else i for i in range(128)] + [2, 1])


class Tagger(NamedTuple):
    """Weights: input and recurrent ones of both directions, the tags' weights and bias, and the steps between tags."""

    read: np.ndarray
    recur: np.ndarray
    tag: np.ndarray
    bias: np.ndarray
    step: np.ndarray


def character_inputs(texts: list[str]) -> np.ndarray:
    """The network's input for texts of up to ``WIDTH`` characters, a row for each."""
    points = np.zeros((len(texts), WIDTH), np.uint32)
    for row, text in zip(points, texts, strict=True):
        row[:len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(points < 0x250, 128, 129)
    return _INPUTS[np.where(points < 128, points, letters)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(net: Tagger, inputs: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """What the units say at each character (both directions side by side), and the states behind it."""
    both = np.stack([inputs, inputs[:, ::-1]])
    h = c = np.zeros((2, len(inputs), UNITS), np.float32)
    said, states = np.empty((inputs.shape[1], 2, len(inputs), UNITS), np.float32), []
    for t in range(inputs.shape[1]):
        z = np.stack([net.read[0][both[0, :, t]], net.read[1][both[1, :, t]]]) + h @ net.recur
        gates, new = _sigmoid(z[..., :3 * UNITS]), np.tanh(z[..., 3 * UNITS:])
        into, forget, out = gates[..., :UNITS], gates[..., UNITS:2 * UNITS], gates[..., 2 * UNITS:]
        before, c = c, forget * c + into * new
        shown = np.tanh(c)
        if keep:
            states.append((h, before, into, forget, out, new, shown))
        said[t] = h = out * shown
    return np.concatenate([said[:, 0], said[::-1, 1]], 2), states


def _chances(scores: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each tag at each character and of each step between tags, by the CRF over whole windows."""
    ways, weight = np.exp(step), np.exp(scores - scores.max(2, keepdims=True))
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    ahead[0] = weight[0]
    for t in range(1, len(weight)):
        ahead[t] = (ahead[t - 1] / ahead[t - 1].sum(1, keepdims=True)) @ ways * weight[t]
    for t in range(len(weight) - 2, -1, -1):
        behind[t] = (behind[t + 1] * weight[t + 1]) @ ways.T
        behind[t] /= behind[t].sum(1, keepdims=True)
    tags = ahead * behind
    tags /= tags.sum(2, keepdims=True)
    steps = ahead[:-1, :, :, None] * ways * (weight[1:] * behind[1:])[:, :, None, :]
    return tags, steps / steps.sum((2, 3), keepdims=True)


def _slopes(net: Tagger, inputs: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """By how much each weight changes the log-likelihood of ``tags``."""
    said, states = _read(net, inputs, keep=True)
    chance, steps = _chances(said @ net.tag + net.bias, net.step)
    gold = np.eye(TAGS, dtype=np.float32)[tags.T]
    off = (gold - chance) / len(inputs)
    taken = np.einsum("tni,tnj->ij", gold[:-1], gold[1:]) - steps.sum((0, 1))
    back = off @ net.tag.T
    back = np.stack([back[..., :UNITS], back[::-1, :, UNITS:]], 1)
    dh = dc = np.zeros((2, len(inputs), UNITS), np.float32)
    recur, before = np.zeros_like(net.recur), np.empty((len(states), 2, len(inputs), 4 * UNITS), np.float32)
    for t in range(len(states) - 1, -1, -1):
        h, c, into, forget, out, new, shown = states[t]
        dh = dh + back[t]
        dc = dc + dh * out * (1 - shown * shown)
        dz = np.concatenate([dc * new * into * (1 - into), dc * c * forget * (1 - forget), dh * shown * out * (1 - out),
                             dc * into * (1 - new * new)], 2)
        recur += h.transpose(0, 2, 1) @ dz
        before[t], dh, dc = dz, dz @ net.recur.transpose(0, 2, 1), dc * forget
    read = np.zeros_like(net.read)
    for way, seen in enumerate((inputs, inputs[:, ::-1])):
        seen = np.eye(len(net.read[0]), dtype=np.float32)[seen.T.ravel()]
        read[way] = seen.T @ before[:, way].reshape(len(seen), -1)
    return [read, recur, np.einsum("tnh,tnk->hk", said, off), off.sum((0, 1)), taken / len(inputs)]


def fit_tagger(inputs: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> Tagger:
    """Learn to tag characters from labelled windows (``character_inputs`` and their tags), by Adam steps."""
    rng = np.random.default_rng(seed)
    net = Tagger(*[rng.normal(0, 0.15, shape).astype(np.float32)
                   for shape in ((2, 128, 4 * UNITS), (2, UNITS, 4 * UNITS), (2 * UNITS, TAGS), (TAGS,), (TAGS, TAGS))])
    net.read[:, :, UNITS:2 * UNITS] += 0.5  # remember at first
    mean, square = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    for n in range(1, steps + 1 if len(inputs) else 1):
        rows = rng.integers(0, len(inputs), BATCH)
        for w, slope, m, s in zip(net, _slopes(net, inputs[rows], tags[rows]), mean, square, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            w += 0.02 * (1 - n / (steps + 1)) * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-6)
    return net


def best_tags(net: Tagger, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely tags of each window as a whole (Viterbi), and the chance of each of them."""
    said, _ = _read(net, inputs)
    scores = said @ net.tag + net.bias
    best, came = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        ways = best[:, :, None] + net.step
        came[t] = ways.argmax(1)
        best = ways.max(1) + scores[t]
    tags, rows = np.empty(scores.shape[:2], np.int64), np.arange(len(inputs))
    tags[-1] = best.argmax(1)
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = came[t, rows, tags[t]]
    chance, _ = _chances(scores, net.step)
    return tags.T, np.take_along_axis(chance, tags[:, :, None], 2)[..., 0].T


# ---------------------------------------------------------------- labelled windows

def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @; no kind does without."""
    at = {m.start() // STEP for m in re.finditer("[0-9@]", text)}
    return sorted({STEP * k for n in at for k in (n - 1, n) if k >= 0})


def span_tags(spans: list[Span], start: int, size: int = WIDTH) -> np.ndarray:
    """Tags of the characters from ``start`` on."""
    tags = np.zeros(size, np.int64)
    for kind, low, high in spans:
        if high > start and low < start + size:
            inside = 2 + 2 * KINDS.index(kind)
            tags[max(low - start, 0):high - start] = inside
            if low >= start:
                tags[low - start] = inside - 1
    return tags


def _respelled(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its spans in other common spellings, which the patterns don't know."""
    out, moved, done = "", [], 0
    for kind, low, high in sorted(spans, key=lambda s: s[1]):
        if low < done:
            continue
        value, pick = text[low:high], rng.integers(3)
        if kind == "phone":
            value = [re.sub(r"^\+[0-9]+[ .-]*", "", value), "00" + value[1:], re.sub("[() -]+", ".", value[1:]).strip(".")][pick]
        elif kind == "card":
            value = [".", "/", " - "][pick].join(re.findall("....|.+$", "".join(map(str, _digits(value)))))
        elif kind == "email":
            value = value.replace("@", [" @ ", "@ ", " @"][pick])
        out += text[done:low]
        moved.append((kind, len(out), len(out) + len(value)))
        out, done = out + value, high
    return out + text[done:], moved


def _labelled(texts: pa.Array) -> Iterator[tuple[int, str, bytes]]:
    for text in filter(None, texts.to_pylist()):
        spans = patterned_spans(text)
        for start in windows(text):
            near = [s for s in spans if s[2] > start and s[1] < start + WIDTH]
            yield len(near), text[start:start + WIDTH], span_tags(near, start).astype(np.uint8).tobytes()


def labelled_windows(docs: DataFrame, limit: int = EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and tags of up to ``limit`` random windows, labelled by the patterns; half of them hold a span if there are as many.

    Windows with spans come a second time with the spans spelled otherwise.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_labelled(batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                              enumerate((pa.int32(), pa.string(), pa.binary()))], ["spans", "text", "tags"])

    found = (docs.select(_with_numbers().alias("text")).where("text IS NOT NULL")
             .mapInArrow(work, "spans int, text string, tags binary"))
    held = {r.some: r["count"] for r in found.groupBy((F.col("spans") > 0).alias("some")).count().collect()}
    share = F.when(F.col("spans") > 0, limit / 2 / held.get(True, 1)).otherwise(limit / 2 / held.get(False, 1))
    rows = found.where(F.rand(0) < share).limit(limit).collect()
    texts, tags = [r.text for r in rows], [np.frombuffer(r.tags, np.uint8) for r in rows]
    rng = np.random.default_rng(0)
    for r in rows:
        spans = patterned_spans(r.text)
        if spans and len(spans) == r.spans:  # none is cut by the window's edge
            text, spans = _respelled(r.text, spans, rng)
            texts.append(text[:WIDTH])
            tags.append(span_tags(spans, 0))
    return character_inputs(texts), np.array(tags, np.int64).reshape(-1, WIDTH)


# ---------------------------------------------------------------- whole texts

#: Windows read at once, and how sure the network must be of a span's characters on average.
AT_ONCE, SURE = 1024, 0.8


def _pieces(tags: np.ndarray, chance: np.ndarray, start: int) -> Iterator[tuple[int, int, str, float]]:
    """Spans of one window: start, end, kind and the sum of their characters' chances."""
    edges = np.flatnonzero((np.diff((tags + 1) // 2, prepend=0, append=0) != 0) | np.append(tags % 2 == 1, False))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if tags[low]:
            yield start + low, start + high, KINDS[(tags[low] - 1) // 2], float(chance[low:high].sum())


def reconciled(pieces: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Spans of a whole text from those of its windows.

    What windows say of the same kind about overlapping places is one span.  Of the sets of spans
    that don't overlap, the one that all windows together are surest of is kept.
    """
    spans: list[list] = []
    open_: dict[str, list] = {}
    for low, high, kind, weight in sorted(pieces):
        span = open_.get(kind)
        if span and low < span[1]:
            span[1], span[3] = max(span[1], high), span[3] + weight
        else:
            open_[kind] = span = [low, high, kind, weight]
            spans.append(span)
    spans.sort(key=lambda s: s[1])
    ends = [s[1] for s in spans]
    best: list[float] = [0.0]  # of the first n spans
    for n, span in enumerate(spans):
        best.append(max(best[n], best[bisect_right(ends, span[0], 0, n)] + span[3]))
    kept, n = [], len(spans)
    while n:
        if best[n] > best[n - 1]:
            kept.append(tuple(spans[n - 1]))
            n = bisect_right(ends, spans[n - 1][0], 0, n - 1)
        else:
            n -= 1
    return kept[::-1]


def _acceptable(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value and "." in value
    return plausible(kind, value) if kind != "ip" else bool(_IP.fullmatch(value)) and plausible(kind, value)


def read_spans(net: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the network finds in each text, in order of place."""
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    pieces: list[list] = [[] for _ in texts]
    for at in range(0, len(places), AT_ONCE):
        part = places[at:at + AT_ONCE]
        tags, chance = best_tags(net, character_inputs([texts[i][start:start + WIDTH] for i, start in part]))
        for (i, start), t, c in zip(part, tags, chance, strict=True):
            size = min(WIDTH, len(texts[i]) - start)
            pieces[i] += [p for p in _pieces(t[:size], c[:size], start) if p[3] >= SURE * (p[1] - p[0])]
    found = []
    for text, held in zip(texts, pieces, strict=True):
        spans = []
        for low, high, kind, _ in reconciled(held):
            value = text[low:high]
            low += len(value) - len(value.lstrip())
            if _acceptable(kind, value.strip()):
                spans.append((kind, low, low + len(value.strip())))
        found.append(spans)
    return found


def _with_numbers() -> Column:
    """The text where it holds a digit or an @; others hold no span."""
    return F.when(F.col("text").rlike("[0-9@]"), F.col("text"))


def personal_spans(docs: DataFrame, net: Tagger) -> DataFrame:
    """``docs`` with ``spans``: an array of ``kind, start, end, patterned``, by kind and place.

    Places are code points, ends exclusive.  Spans of the patterns (``patterned``) are all there;
    what the network finds is added where it overlaps none of them.  Null and empty texts have no
    spans.  A column ``spans`` that was there before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))

    def work(texts: pa.Array) -> pa.Array:
        texts, net = [t or "" for t in texts.to_pylist()], Tagger(*shared.value)
        rows = []
        for text, read in zip(texts, read_spans(net, texts), strict=True):
            sure = patterned_spans(text)
            more = [s for s in read if all(s[2] <= low or high <= s[1] for _, low, high in sure)]
            rows.append(sorted([(KINDS.index(k), a, b, True) for k, a, b in sure] + [(KINDS.index(k), a, b, False) for k, a, b in more]))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "patterned": p} for k, a, b, p in row] for row in rows], _SPANS)

    found = arrow_udf(work, "array<struct<kind: string, start: int, end: int, patterned: boolean>>")(_with_numbers())
    return docs.withColumn("spans", found)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("patterned", pa.bool_())]))


def personal_report(docs: DataFrame, net: Tagger) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every document.

    Counts and digest cover the patterns' spans; ``spans`` lists all as kind:start:end.
    """
    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    sure = F.filter("spans", lambda s: s["patterned"])
    counts = [F.expr(f"coalesce(size(filter(spans, s -> s.patterned AND s.kind = '{k}')), 0)").cast("long").alias(f"n_{k}") for k in KINDS]
    return personal_spans(docs.select("doc_id", "text"), net).select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"),
                                                                     listed(F.col("spans")).alias("spans"))
