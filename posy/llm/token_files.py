"""Token ids of documents in ORC files, in order of document id.

ORC packs the ids by integer run-length encoding.  Its stripes can be read in parallel, and
row indexes and Bloom filters on ``doc_id`` let a reader skip stripes and row groups that
lack the documents it wants.
"""

from __future__ import annotations

import codecs
import itertools
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from posy.llm.running import running_totals
from posy.llm.shared import stored
from posy.llm.words import in_pieces

#: Words whose ids a worker remembers between batches.
REMEMBERED = 400_000
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


_IDS = pa.list_(pa.int32())
# Letters that byte-level tokenizers keep together, and characters that surely are neither letters nor digits.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώА-ҁҊ-ԣぁ-ゖァ-ヺ一-龥가-힣"
_OTHERS = r"\t\n\r -/:-@\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞€"


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class Encoder:
    """A byte-level tokenizer that encodes each distinct word once.

    Its tokens never reach past a space that follows other text, so words are encoded with
    the space before them.  Only where white space surrounds a space do words depend on
    each other; such texts are encoded whole.

    Calling the tokenizer for a word costs more than merging its letters.  So words of common
    characters are cut as the tokenizer would cut them, and its model merges many of them at once.
    """

    _TANGLED = re.compile(r"\s (?:\s|\Z)")
    # UTF-8 has no bytes FE and FF, so no token joins them to anything.
    _CUT, _END = "\udcfe", "\udcff"
    _RARE = re.compile(f"[^{_LETTERS}0-9{_OTHERS}{_END}]")
    _PARTS = re.compile(rf"{_END}|'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}{_END}]+"
                        rf"|\s+(?![^\s{_END}])|\s+")
    _BYTES = _byte_letters()
    _AT_ONCE = 2000  # parts

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        model, cutter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        model._resize_cache(0)  # each word comes once, so the model's own cache only costs time
        self.merger = Tokenizer(model)
        self.cut_id, self.end_of_text = (self.merger.token_to_id(self._BYTES[b]) for b in (0xFE, 0xFF))
        self.cuts_as_usual = (isinstance(model, BPE) and not model.ignore_merges and self.tokenizer.normalizer is None
                              and isinstance(cutter, ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
                              and None not in (self.cut_id, self.end_of_text))
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = pa.array([[end_id]], _IDS)
        self.known = pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)})  # words of the last texts
        self.before = self.known  # words of earlier texts, the latest first

    def _is_common(self, text: str) -> bool:
        return self.cuts_as_usual and not self._RARE.search(text) and not any(token in text for token in self.added)

    def _merge(self, joined: str) -> pa.Array:
        parts, ids = self._PARTS.findall(joined), [np.zeros(0, np.int32)]
        for i in range(0, len(parts), self._AT_ONCE):
            cut = self._CUT.join(parts[i:i + self._AT_ONCE]).encode("utf-8", "surrogateescape")
            merged = self.merger.encode_batch_fast([codecs.charmap_decode(cut, "strict", self._BYTES)[0]])
            ids.append(np.array(merged[0].ids, np.int32))
        ids = np.concatenate(ids)
        ids = ids[ids != self.cut_id]
        ends = np.flatnonzero(ids == self.end_of_text)
        return _lists(np.diff(ends, prepend=-1) - 1, ids[ids != self.end_of_text])

    def _encode(self, texts: list[str]) -> pa.Array:
        joined = "".join([text + self._END for text in texts])
        if self._is_common(joined):
            return self._merge(joined)
        common = np.array([self._is_common(text) for text in texts], bool)
        merged = self._merge("".join([text + self._END for text in itertools.compress(texts, common)]))
        others = self.tokenizer.encode_batch_fast([*itertools.compress(texts, ~common)], add_special_tokens=False)
        order = np.argsort(np.argsort(~common, kind="stable"))
        return pa.concat_arrays([merged, pa.array([e.ids for e in others], _IDS)]).take(pa.array(order))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words that follow a space."""
        held = pa.concat_tables([self.known, self.before]).combine_chunks()
        places = pc.index_in(words, held["word"]).fill_null(-1).to_numpy().copy()
        missing = places < 0
        unused = np.ones(len(held), bool)
        unused[places[~missing]] = False
        new = pc.binary_join_element_wise(" ", words.filter(pa.array(missing)), "")
        places[missing] = np.arange(len(held), len(held) + len(new))
        # Much faster than to_pylist.
        encoded = self._encode(new.to_numpy(zero_copy_only=False).tolist())
        ids = pa.concat_arrays([*held["ids"].chunks, encoded]).take(pa.array(places))
        self.known = pa.table({"word": words, "ids": ids})
        self.before = held.filter(pa.array(unused))[:max(0, REMEMBERED - len(words))]
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.string()), "")
        tangled = pa.array([self._TANGLED.search(text) is not None for text in texts.to_pylist()], pa.bool_())
        split = pc.split_pattern(pc.if_else(tangled, "", texts), " ")
        firsts = self._encode(pc.if_else(tangled, texts, pc.list_element(split, 0)).to_pylist())
        bounds = split.offsets.to_numpy()
        later = np.ones(bounds[-1], bool)
        later[bounds[:-1]] = False
        words = split.flatten().filter(pa.array(later)).dictionary_encode()
        # Each text is its first word, its later ones and the end.
        ids = pa.concat_arrays([firsts, self._encode_words(words.dictionary), self.end])
        places = np.empty(len(later), np.int64)
        places[~later] = np.arange(len(texts))
        places[later] = words.indices.to_numpy() + len(texts)
        encoded = ids.take(pa.array(np.insert(places, bounds[1:], len(ids) - 1)))
        return pa.ListArray.from_arrays(encoded.offsets.take(pa.array(bounds + np.arange(len(bounds)))), encoded.values)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


@lru_cache(1)
def _encoder(definition: str, end_id: int) -> Encoder:
    return Encoder(definition, end_id)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, text: Column, definition: str, end_id: int) -> Column:
    """Token ids of a text by a byte-level tokenizer, then ``end_id``; null counts as empty."""
    shared = spark.sparkContext.broadcast(definition)
    return arrow_udf(lambda texts: in_pieces(_encoder(shared.value, end_id).encode, texts), "array<int>")(text)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Write ``doc_id, ids`` of every row, ascending by ``doc_id`` within and across files."""
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.select("doc_id", token_ids(spark, F.col("text"), definition, end_id).alias("ids"))
     .write.options(**ORC_OPTIONS).orc(folder))


def _checksums(lists: pa.Array) -> pa.Array:
    ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
    ends = lists.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the whole sequence: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    held = spark.read.orc(folder)
    # Stored, because dealing rows into ranges reads them twice.
    sizes = stored(held.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                               arrow_udf(_checksums, "long")(F.col("ids")).alias("ids_crc32")), "token_counts")
    return (running_totals(sizes, ["doc_id", "ids_crc32"], ["n_tokens"])
            .select("doc_id", F.col("n_tokens_before").alias("start"), "n_tokens", "ids_crc32"))
