"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from posy.llm.running import running_totals

#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 8


def byte_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents, in id order, into ``n_shards`` runs of nearly equal byte size.

    A document's size is its text in UTF-8 (null: none) plus ``RECORD_OVERHEAD``.  The
    total size is cut at equal targets; a document goes to the shard in which its middle
    byte lies, so a shard misses its target by less than one document.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0 in each shard.
    Repeated ids and repeated rows each keep a slot of their own, a null id sorts first,
    an empty table gives no rows, and other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc_id"),
                        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("one"))
    placed = running_totals(sized, ["doc_id", "size", "text_crc32"], ["size", "one"])
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.expr("2 * size_before + size")
    shard = F.least(F.lit(n_shards - 1), F.floor(middle.cast("decimal(38,0)") * n_shards / F.lit(2 * total)))
    cut = placed.withColumn("shard", shard.cast("int"))
    first = cut.groupBy("shard").agg(F.min("one_before").alias("first_row"))
    return (cut.join(first, "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("one_before") - F.col("first_row")).alias("slot")))
