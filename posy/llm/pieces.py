"""SentencePiece ids of texts as the model itself gives them, and texts from ids.

A text is cut before every run of spaces.  No piece reaches over such a cut, so each
distinct word is encoded once, by the model's own merges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from posy.llm.words import in_pieces

#: Words whose ids a task remembers between batches.
REMEMBERED = 300_000
#: Stands for a space in the model's pieces.
MARK = "▁"
#: A word with all but the first of the spaces before it.
_WORD = re.compile(" ( *[^ ]*)")


class Pieces:
    """The encoder of one SentencePiece model, and the text of each of its pieces."""

    def __init__(self, model: bytes):
        self.source = source = SentencePieceProcessor(model_proto=model)
        self.spelled = [b""] * source.get_piece_size()
        n_bytes = 0
        for i in range(source.get_piece_size()):
            if source.is_byte(i):
                self.spelled[i] = bytes([int(source.id_to_piece(i)[3:-1], 16)])
                n_bytes += 1
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                piece = source.id_to_piece(i).replace(MARK, " ")
                if " " in piece.lstrip(" "):
                    raise ValueError("the model has pieces that go on into the next word, so words can't be encoded alone")
                self.spelled[i] = piece.encode()
        if n_bytes < 256:
            raise ValueError("the model has no byte pieces, so texts with other characters can't be restored")
        self.mark_bytes = [self.spelled.index(bytes([b])) for b in MARK.encode()]
        self.known: dict[str, bytes] = {}

    def _with_marks(self, word: str) -> list[int]:
        """Ids of a word that holds ``MARK`` itself, which the model would take for a space."""
        first, *others = word.split(MARK)
        ids = self.source.encode(first) if first else [self.source.piece_to_id(MARK)]
        # No piece joins a line feed to what follows, so it keeps the encoder from putting a space before the part.
        start = len(self.source.encode("\n"))
        for part in others:
            ids += self.mark_bytes + self.source.encode("\n" + part)[start:]
        return ids

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word and the space before it, packed as 32-bit integers."""
        out = {word: array("i", ids).tobytes()
               for word, ids in zip(words, self.source.encode(words, num_threads=1), strict=True)}
        for word in words:
            if not word or MARK in word:
                out[word] = array("i", self._with_marks(word)).tobytes()
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        split = [_WORD.findall(" " + text) if text else [] for text in texts.to_pylist()]
        words = {word for text in split for word in text}
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {}
        self.known |= self.encode_words(list(words.difference(self.known)))
        packed = [b"".join(map(self.known.__getitem__, text)) for text in split]
        ends = np.append(0, np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), ids, mask=texts.is_null() if texts.null_count else None)

    def decode(self, ids: pa.Array) -> pa.Array:
        ends = ids.offsets.to_numpy()
        low = ends[0]
        parts = [self.spelled[i] for i in ids.values[low:ends[-1]].to_numpy(zero_copy_only=False).tolist()]
        texts = [b"".join(parts[a:b])[1:].decode() for a, b in pairwise((ends - low).tolist())]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Piece ids of a text.

    They are the ids that the model's own encoder gives for the whole text.  Characters
    without a piece become byte pieces, also the one that stands for a space in the model, so
    ``decode_pieces`` gives back the same text.  Null gives null, an empty text no ids.
    """
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)  # its memory ends with the task
        for texts in batches:
            yield in_pieces(pieces.encode, texts)

    return arrow_udf(work, "array<int>")(text)


def decode_pieces(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that was encoded as ``ids``; null for null."""
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, step = Pieces(shared.value), 500
        for lists in batches:
            parts = [pieces.decode(lists.slice(i, step)) for i in range(0, len(lists), step)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return arrow_udf(work, "string")(ids)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` for every document; ``restored`` tells whether decoding gives its text.

    A null text has null ids, an empty one no ids; both have no pieces and count as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def both_ways(pieces: Pieces, texts: pa.Array) -> pa.Array:
        ids = pieces.encode(texts)
        restored = [a == b for i in range(0, len(texts), 500)
                    for a, b in zip(texts.slice(i, 500).to_pylist(), pieces.decode(ids.slice(i, 500)).to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for texts in batches:
            yield in_pieces(partial(both_ways, pieces), texts)

    both = arrow_udf(work, "piece_ids array<int>, restored boolean")
    return (docs.select("doc_id", both(F.col("text")).alias("s"))
            .select("doc_id", "s.piece_ids", F.coalesce(F.size("s.piece_ids"), F.lit(0)).alias("n_pieces"), "s.restored"))
