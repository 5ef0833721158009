"""Secrets in texts, told apart from published examples by who else has them.

Candidates are found by pattern.  A value that many independent owners carry is a copied
example; one that stays with few owners looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from posy.llm.shared import row_key, stored

#: Kind, pattern, group that holds the secret itself, and the fewest characters of that group.
#: The last kind covers tokens that start with a provider's public prefix.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]+", 0, 24),
]
BASE_KINDS = 3


def _found(text: Column, pattern: str, group: int) -> Column:
    """Per match: characters since the match before, the match, and its secret part."""
    return F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      owner_col: str = "source") -> DataFrame:
    """Every candidate with its place and how many owners and repositories have its value.

    ``id_col`` names the repository (the unit that is copied as a whole) and ``owner_col``
    its owner.  Returns ``key`` (``candidate_key`` of the row), ``kind`` (place in
    ``KINDS``), ``first``, ``last`` (characters, end exclusive), ``n_owners`` and
    ``n_repositories``.  Null texts have no candidates, null owners and ids count as one
    value each, and repeated rows count once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ("gap", "hit", "value")
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"),
                               _found(text, p, g).cast("array<struct<gap:int,hit:string,value:string>>").alias("found"))
                      for i, (_, p, g, _) in enumerate(KINDS)])
    per_kind = docs.select(candidate_key(id_col, text_col, owner_col).alias("key"), F.col(id_col).alias("repository"),
                           F.col(owner_col).alias("owner"), F.explode(kinds).alias("k")).where("size(k.found) > 1")
    matches = (per_kind.select("key", "repository", "owner", F.col("k.kind").alias("kind"), F.posexplode("k.found"))
               .where("col.hit IS NOT NULL")
               .select("key", "repository", "owner", "kind", "pos", *[F.col(f"col.{n}").alias(n) for n in names])
               .dropDuplicates(["key", "kind", "pos"]))
    so_far = Window.partitionBy("key", "kind").orderBy("pos")
    fewest = F.element_at(F.array(*[F.lit(n) for *_, n in KINDS]), F.col("kind") + 1)
    placed = stored(
        matches.withColumn("last", F.sum(F.col("gap") + F.length("hit")).over(so_far))
        .where(F.length("value") >= fewest)
        .select("key", "repository", "owner", "kind", (F.col("last") - F.length("hit")).alias("first"), "last",
                F.sha2("value", 256).alias("value")), "secret_candidates")
    spread = (placed.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("*").alias("n"))
              .groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")))
    return placed.join(spread, "value").select("key", "kind", "first", "last", "n_owners", "n_repositories")


def candidate_key(id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> Column:
    return row_key(F.col(id_col), F.col(owner_col), F.col(text_col))


def secret_report(docs: DataFrame, example_owners: int = 5) -> DataFrame:
    """Per document: counts, places and digest of its secrets, and how many look live.

    A value held by ``example_owners`` owners or more is a copied example.  Pattern-only
    kinds are reported whoever has them; provider tokens only where they look live.
    """
    found = (secret_candidates(docs).withColumn("live", F.col("n_owners") < example_owners)
             .where((F.col("kind") < BASE_KINDS) | F.col("live")))
    names = F.array(*[F.lit(name) for name, *_ in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["first"].cast("string"), s["last"].cast("string"))), ",")

    per_text = found.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("first", "kind", "last"))).alias("spans"),
        *[F.count_if(F.col("kind") == i).alias(f"n_{name}") for i, (name, *_) in enumerate(KINDS)],
        F.count_if("live").alias("n_live"))
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    per_text = per_text.select("key", listed(base).alias("base"), listed(F.col("spans")).alias("spans"), "n_live",
                               *[f"n_{name}" for name, *_ in KINDS])
    counts = [F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name, *_ in KINDS[:BASE_KINDS]]
    return (docs.select("doc_id", candidate_key().alias("key")).join(per_text, "key", "left")
            .select("doc_id", *counts, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans"),
                    F.coalesce("n_vendor", F.lit(0)).alias("n_vendor"), F.coalesce("n_live", F.lit(0)).alias("n_live")))


def redact_secrets(docs: DataFrame, example_owners: int = 5, mask: str = "[secret]") -> DataFrame:
    """Replace every live-looking secret in ``text`` by ``mask``; all rows and columns stay.

    Copied examples and all other text are left as they are; a null text stays null.
    """
    live = secret_candidates(docs).where(F.col("n_owners") < example_owners)
    before = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("key").orderBy("first", "last")
    # Overlapping spans are masked as one.
    merged = (live.withColumn("reached", F.coalesce(F.max("last").over(before), F.lit(0)))
              .withColumn("apart", (F.col("first") >= F.col("reached")).cast("int"))
              .withColumn("island", F.sum("apart").over(ordered))
              .groupBy("key", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                            F.min(F.when(F.col("apart") == 1, F.col("reached"))).alias("since")))
    cuts = merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "since", "last"))).alias("cuts"))
    rows = docs.select(F.struct("*").alias("row"), candidate_key().alias("key")).join(cuts, "key", "left")
    text = F.col("row.text")
    kept = F.transform("cuts", lambda c: F.concat(
        F.substring(text, c["since"].cast("int") + 1, (c["first"] - c["since"]).cast("int")), F.lit(mask)))
    tail = F.substring(text, F.element_at("cuts", -1)["last"].cast("int") + 1, F.length(text))
    redacted = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), tail))
    return rows.select(*[(redacted if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
