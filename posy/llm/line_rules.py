"""Quality rules for documents: counts within the text, and lines that a host repeats everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from posy.llm.shared import row_key, stored
from posy.llm.words import constants, in_pieces, mix, windows, words_of

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_FACTS = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                    ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))])
_FACTS_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "lines array<struct<line: long, words: long>>")


def _line_hash(words: list[bytes]) -> int:
    """Of a line in lower case with single spaces and every digit as 0, as a signed 64-bit number."""
    return xxhash.xxh64_intdigest(b" ".join(words).lower().translate(_DIGITS)) - (1 << 63)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a five-word window found twice or more in it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    window = windows(hashes, [0, 1, 2, 3, 4])
    at = np.flatnonzero(text[:len(window)] == text[len(text) - len(window):])
    key = mix(window[at] ^ (text[at].astype(np.uint64) * constants(1, 77)[0]))
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    step = np.bincount(again, minlength=len(text) + 1) - np.bincount(again + 5, minlength=len(text) + 1)
    return _per_text(np.cumsum(step[:len(text)]) > 0, bounds)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(flags, dtype=np.int64))[bounds[1:]] - np.append(
        0, np.cumsum(flags, dtype=np.int64))[bounds[:-1]]


def _facts(texts: pa.Array) -> pa.Array:
    w = words_of(texts)
    solid = (w.data != 32) & ((w.data < 9) | (w.data > 13))
    repeats, lines, words, ends = [], [], [], [0]
    for start, end in zip(w.offsets[:-1], w.offsets[1:], strict=True):
        seen, n = set(), 0
        for line in w.data[start:end].tobytes().split(b"\n"):
            if parts := line.split():
                n += 1
                seen.add(line)
                lines.append(_line_hash(parts))
                words.append(len(parts))
        repeats.append(n - len(seen))
        ends.append(len(lines))
    held = pa.StructArray.from_arrays([pa.array(lines, pa.int64()), pa.array(words, pa.int64())], ["line", "words"])
    columns = [np.diff(w.bounds), _per_text(solid & (w.data & 0xC0 != 0x80), w.offsets),
               _per_text(_SYMBOLS[w.data], w.offsets), np.array(repeats, np.int64), _repeated_words(w.hashes, w.bounds)]
    return pa.StructArray.from_arrays(
        [*[pa.array(c, pa.int64()) for c in columns], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)],
        fields=list(_FACTS))


def text_facts(text: Column) -> Column:
    """Counts of a text and the hash and length of each of its lines; all zero for null."""
    return arrow_udf(lambda texts: in_pieces(_facts, texts), _FACTS_DDL)(text)


def _frequent_lines(facts: DataFrame, max_percent: int) -> DataFrame:
    """Per host and text: the lines it loses and the words in them."""
    texts = facts.groupBy("host", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    held = (texts.select("host", "text_key", "doc_id", F.inline("lines"))
            .groupBy("host", "line", "text_key").agg(F.sum("words").alias("words"), F.min("doc_id").alias("doc_id")))
    repeated = (held.groupBy("host", "line")
                .agg(F.count("*").alias("n"), F.min_by("text_key", "doc_id").alias("keeper")).where("n > 1"))
    hosts = (facts.select("host", "text_key").distinct().groupBy(F.col("host").alias("of_host"))
             .agg(F.count("*").alias("n_texts")))
    frequent = (repeated.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
                .where(100 * F.col("n") > max_percent * F.col("n_texts"))
                .select(F.col("host").alias("on_host"), F.col("line").alias("frequent"), "keeper"))
    lost = held.join(frequent, held["host"].eqNullSafe(frequent["on_host"]) & (F.col("line") == F.col("frequent")))
    return (lost.where(~F.col("text_key").eqNullSafe(F.col("keeper"))).groupBy("host", "text_key")
            .agg(F.sum("words").alias("lost_words"), F.collect_list("line").alias("lost_lines")))


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 max_percent: int = 5, min_words: int = 10, min_left_percent: int = 10,
                 max_repeated_percent: int = 20) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    A line is frequent if more than ``max_percent`` of a host's different texts have it
    (letter case, spacing and digits aside), so a host that grows evenly keeps its verdicts.
    All but the first of these texts lose the line.  A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeated_percent`` of its words lie in repeated five-word windows, or if its lost lines
    leave fewer than ``min_words`` words or less than ``min_left_percent`` of them.

    Copies of a text count once and share their fate, so copying does not make a text
    boilerplate.  A null text has no words; null hosts count as one host.
    """
    facts = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                               row_key(F.col(text_col)).alias("text_key"), text_facts(F.col(text_col)).alias("f"))
                   .select("doc_id", "host", "text_key", "f.*"), "line_facts")
    lost = _frequent_lines(facts, max_percent).withColumnsRenamed({"host": "on_host", "text_key": "of_text"})
    left = F.col("n_words") - F.coalesce("lost_words", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    depleted = (left < min_words) | (100 * left < min_left_percent * F.col("n_words"))
    return (facts.join(lost, facts["host"].eqNullSafe(lost["on_host"]) & (F.col("text_key") == F.col("of_text")), "left")
            .select("doc_id", "host", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                    left.alias("n_words_left"), "lost_lines"))


def _without_lines(texts: pa.Array, lost: pa.Array) -> pa.Array:
    out = []
    for text, hashes in zip(texts, lost, strict=True):
        text, hashes = text.as_py(), hashes.as_py()
        if text is not None and hashes:
            gone = set(hashes)
            lines = ((line, line.encode().split()) for line in text.split("\n"))
            text = "\n".join(line for line, words in lines if not words or _line_hash(words) not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def without_lines(text: Column, lost: Column) -> Column:
    """The text less the lines whose hashes are in ``lost``; unchanged where that is null."""
    return arrow_udf(_without_lines, "string")(text, lost)


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that ``line_quality`` keeps, without their frequent lines; columns as they were."""
    verdict = (line_quality(docs, **limits).where("kept").select("host", "text_key", "lost_lines")
               .dropDuplicates(["host", "text_key"]))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of_host"), row_key(F.col("text")).alias("key"))
    rows = rows.join(verdict, F.col("of_host").eqNullSafe(F.col("host")) & (F.col("key") == F.col("text_key")))
    return rows.select(*[(without_lines(F.col("row.text"), F.col("lost_lines")) if c == "text" else F.col("row")[c])
                         .alias(c) for c in docs.columns])
