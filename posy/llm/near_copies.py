"""Near copies of documents: texts whose five-word shingles overlap by three quarters or more.

Two texts are compared only if they agree on the first shingle under several token orders
at once.  ``GROUPS`` groups of ``ORDERS`` random orders are tried; texts that overlap by
exactly 75 % miss all of them about once in 10^9 pairs, closer ones less often.  What
agrees is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from posy.llm.graph import components
from posy.llm.shared import row_key, stored
from posy.llm.words import constants, in_pieces, mix, windows, words_of

SHINGLE, PERCENT = 5, 75
#: Orders that must agree, and how many such groups are tried: (1 - 0.75 ** 5) ** 80 is 4e-10.
ORDERS, GROUPS = 5, 80
#: Texts compared with each other in one task step.
BLOCK = 256

_FACTORS = (constants(ORDERS * GROUPS, 20_000) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (constants(ORDERS * GROUPS, 30_000) >> np.uint64(32)).astype(np.uint32)
_SKETCH = pa.struct([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("firsts", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text: its distinct shingles as sorted hashes; one for all words where there are fewer than five."""
    w = words_of(texts, lower=True)
    shingles = windows(w.hashes, list(range(SHINGLE)))
    for start, end in zip(w.bounds[:-1], w.bounds[1:], strict=True):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start:end - SHINGLE + 1])
        else:
            yield windows(w.hashes[start:end], list(range(end - start)), seed=1) if end > start else w.hashes[:0]


def _firsts(shingles: np.ndarray) -> np.ndarray:
    """One hash per group of orders, of the first shingles under each of them."""
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):
        low = np.minimum(low, ((short[at:at + 1024, None] + _SHIFTS) * _FACTORS).min(axis=0))
    low = low.reshape(GROUPS, ORDERS).astype(np.uint64) * constants(ORDERS, 40_000)
    return mix(low.sum(axis=1, dtype=np.uint64) ^ constants(GROUPS, 50_000))


def _sketch(texts: pa.Array) -> pa.Array:
    sizes, sums, firsts, ends = [], [], [], [0]
    for shingles in shingle_sets(texts):
        sizes.append(len(shingles))
        sums.append((shingles.sum(dtype=np.uint64), mix(shingles ^ _FACTORS[0]).sum(dtype=np.uint64)))
        if len(shingles):
            firsts.append(_firsts(shingles))
        ends.append(ends[-1] + GROUPS * bool(len(shingles)))
    sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
    flat = np.concatenate(firsts).view(np.int64) if firsts else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], fields=list(_SKETCH))


def sketch(text: Column) -> Column:
    """Size and 128-bit digest of a text's shingle set, and its first shingles under the groups of orders."""
    return arrow_udf(lambda texts: in_pieces(_sketch, texts),
                     "n_shingles long, set_a long, set_b long, firsts array<long>")(text)


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``a`` with every set of ``b``."""
    left, right = np.concatenate(a), np.concatenate(b)
    row = np.repeat(np.arange(len(a)), [len(x) for x in a])
    column = np.repeat(np.arange(len(b)), [len(x) for x in b])
    shared = np.intersect1d(left, right)
    out = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        x, y = np.zeros((len(a), len(part)), np.float32), np.zeros((len(b), len(part)), np.float32)
        for grid, tokens, owner in ((x, left, row), (y, right, column)):
            place = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
            held = part[place] == tokens
            grid[owner[held], place[held]] = 1
        out += x @ y.T
    return out


def _block_links(rows: pa.Table) -> pa.Table:
    """Links that join up the similar texts of one pair of blocks (or of one block with itself)."""
    ids, side = rows["node"].to_numpy(), rows["side"].to_numpy()
    sets = [s for chunk in rows["text"].chunks for s in shingle_sets(chunk)]
    first = np.flatnonzero(side != 2)
    second = np.flatnonzero(side != 1)
    links: list[tuple[int, int]] = []
    if len(first) and len(second):
        n = np.array([len(s) for s in sets], np.float64)
        common = _overlaps([sets[i] for i in first], [sets[i] for i in second]).astype(np.float64)
        near = 100 * common >= PERCENT * (n[first][:, None] + n[second][None, :] - common)
        group = {int(i): int(i) for i in ids}

        def top(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for i, j in zip(*np.nonzero(near), strict=True):
            a, b = top(int(ids[first[i]])), top(int(ids[second[j]]))
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((int(ids[first[i]]), int(ids[second[j]])))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _links(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compare the texts (``node, text``) within each cluster, block by block."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (clusters.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("long")))
    # A text meets every other block once; side 0 stands for a block compared with itself.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (texts.join(placed, "node").withColumn("other", meets)
             .select("component", "node", "text", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
                     .cast("int").alias("side")))
    return pairs.groupBy("component", "low", "high").applyInArrow(_block_links, "a long, b long")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group`` for every row.

    Rows are linked if their shingle sets (A-Z in lower case) overlap by ``PERCENT`` of
    their union; ``component_id`` is the smallest id reached over such links.  Rows without
    words are linked with nothing and have no ``group``.  Rows with a null id are grouped
    too, but give no id; ``group`` tells groups apart even where no row has one.

    Equal sets are reduced to one text before anything is compared, so exact copies cost
    one row each.  A group of m different near copies is compared in blocks: its work grows
    with m squared over the block size, spread over tasks of bounded size.
    """
    facts = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(F.col(text_col)).alias("text_key"),
                               sketch(F.col(text_col)).alias("s")).select("doc_id", "text_key", "s.*"), "shingles")
    same = ["n_shingles", "set_a", "set_b"]
    sets = stored(facts.where("n_shingles > 0").groupBy(*same)
                  .agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"),
                       F.first("firsts").alias("firsts"))
                  .withColumn("node", F.xxhash64(*same)), "shingle_sets")
    agreed = sets.select("node", F.posexplode("firsts").alias("group", "first"))
    hubs = (agreed.groupBy("group", "first").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1")
            .select("group", "first", "hub"))
    clusters = components(agreed.join(hubs, ["group", "first"]).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    nodes = clusters.join(sets.select("node", "text_key"), "node").select("node", "text_key")
    texts = (docs.select(row_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
             .join(nodes, "text_key").dropDuplicates(["node"]).select("node", "text"))
    linked = components(_links(texts, clusters))
    grouped = sets.join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    found = grouped.join(least, "group").select(*[F.col(c).alias(f"_{c}") for c in same], "component_id", "group")
    return (facts.join(found, [facts[c] == found[f"_{c}"] for c in same], "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    "group"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id`` (null last); columns as they were.

    Rows without words stay, as they are copies of nothing.
    """
    groups = near_copy_groups(docs).where("n_shingles > 0")
    kept = groups.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("keep"))
    # One key for id and text: rows are dealt out once, for the join and for repeated rows alike.
    kept = kept.select(_id_and_text("keep.doc_id", "keep.text_key").alias("key"))
    worded = F.rlike(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       row_key(F.col("text")).alias("text_key"), worded.alias("worded"))
    keyed = rows.where("worded").select(_id_and_text("id", "text_key").alias("key"), "row")
    chosen = keyed.join(kept, "key", "left_semi").dropDuplicates(["key"])
    return chosen.select("row.*").unionByName(rows.where("NOT worded").select("row.*"))


def _id_and_text(id_col: str, key_col: str) -> Column:
    return row_key(F.col(id_col), F.col(f"{key_col}.a"), F.col(f"{key_col}.b"))
