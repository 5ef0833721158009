"""Bill updates by staff and the stock depletion of fulfilment.

When a bill goes to send state 1, every line of the bill draws its materials
once: a catalog line the flower, paper and banknote fold of its product's
recipe, a custom line those of its bundle.  Each drawn material row loses its
ratio (units per bouquet) from its stock.  The shop does this with one UPDATE
per line and material; here the draws are counted per material id in one
aggregate and applied with one join per material table.

Draw counting is skew-safe: lines are first counted per product or bundle id
(partial aggregation absorbs a product that sits on a tenth of all lines),
and only those counts meet the recipes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.operators.changes import last_per_key, update_by_key
from posy.operators.lines import lines_with_bills
from posy.operators.running import running
from posy.functions.columns import as_int, bouquets, present
from posy.sources.requests import PARSED_REQUESTS_SQL_CTE, field, parsed_requests
from posy.sources.tables import ShopTables

# Material tables that stock depletion changes: key, amount and ratio columns.
MATERIALS = {
    "flowers": ("id_flower", "amount_flower", "ratio_flower", "delete_up"),
    "paper": ("id_paper", "amount_paper", "ratio_paper", "delete_up"),
    "paper_money": ("id_pm", "amount_pm", "ratio_pm", "delete_at"),
    "accessories": ("id_acc", "amount_acc", None, "delete_at"),
}


def bill_payment_requests(t: ShopTables) -> DataFrame:
    """Valid /update_billPayment requests, typed, with the shop's defaults applied."""
    parsed = (parsed_requests(t.shop_requests.where(F.col("route") == "/update_billPayment"))
              .where(F.col("is_valid")))
    given, state_given, comment_given = (present(field(f"$.flowerData.{name}")) for name in ("total_payment", "send_state", "comment"))
    return parsed.select(
        "request_id", "received_at", field("$.choose", "int").alias("choose"),
        field("$.flowerData.id").alias("id_bill_flower"),
        F.when(given, field("$.flowerData.total_payment", "decimal(18,2)"))
        .otherwise(F.lit(0).cast("decimal(18,2)")).alias("total_payment"),
        F.when(state_given, field("$.flowerData.send_state", "int")).otherwise(F.lit(0)).alias("status_send"),
        F.when(comment_given, field("$.flowerData.comment")).otherwise(F.lit("")).alias("comment"))


def apply_bill_payments(spark: SparkSession, tables) -> tuple[DataFrame, DataFrame]:
    """(changed bills, new bill_flower): the last edit per live bill sets payment, state, comment."""
    t = ShopTables.of(spark, tables)
    reqs = bill_payment_requests(t).select("id_bill_flower", "request_id", "received_at", "total_payment",
                                           "status_send", "comment")
    last = last_per_key(reqs, ["id_bill_flower"], ["received_at", "request_id"])
    live = t.bill_flower.where(F.col("delete_up").isNull()).select(F.col("id_bill_flower").alias("_b"))
    changed = (last.join(live, last["id_bill_flower"] == live["_b"], "left_semi")
               .select("id_bill_flower", "total_payment", "status_send", "comment", "request_id"))
    new_bills = update_by_key(t.bill_flower, "id_bill_flower", last, ["total_payment", "status_send", "comment"],
                              live_col="delete_up")
    return changed, new_bills


def update_bill_payment(spark: SparkSession, tables) -> DataFrame:
    """Bills changed by staff payment edits: the winning request's payment, state and comment."""
    return apply_bill_payments(spark, tables)[0]


def material_draws(t: ShopTables, product_lines: DataFrame, custom_lines: DataFrame,
                   accessories: bool = False) -> DataFrame:
    """Draws per material row: (material, id, draws).

    ``product_lines`` has an ``id_bflower`` per drawing line and
    ``custom_lines`` an ``id_create_bflower``; a row draws once, or ``times`` where it has
    that column.  Ids <= 0 or naming no material row draw nothing.
    """
    def times(lines: DataFrame) -> F.Column:
        return F.col("times") if "times" in lines.columns else F.lit(1).cast("bigint")

    per_product = (product_lines.where(F.col("id_bflower").isNotNull())
                   .groupBy("id_bflower").agg(F.sum(times(product_lines)).alias("n")))
    per_bundle = (custom_lines.where(F.col("id_create_bflower").isNotNull())
                  .groupBy("id_create_bflower").agg(F.sum(times(custom_lines)).alias("n")))
    recipes = t.bunch_flowers.select(F.col("id_bflower").alias("_p"), F.col("id_flower").alias("f"),
                                     F.col("paper_id").alias("p"), F.col("paper_m_id").alias("m"),
                                     F.col("acc_id").alias("a"))
    bundles = t.detail_flowers.select(F.col("id_df").alias("_d"), F.col("flower_id").alias("f"),
                                      F.col("paper_id").alias("p"), F.col("pm_id").alias("m"),
                                      F.col("acc_id").alias("a"))
    drawn = (per_product.join(recipes, per_product["id_bflower"] == recipes["_p"]).select("n", "f", "p", "m", "a")
             .unionByName(per_bundle.join(bundles, per_bundle["id_create_bflower"] == bundles["_d"])
                          .select("n", "f", "p", "m", "a")))
    pairs = "stack(4, 'flowers', f, 'paper', p, 'paper_money', m, 'accessories', a)" if accessories \
        else "stack(3, 'flowers', f, 'paper', p, 'paper_money', m)"
    draws = (drawn.select(F.expr(f"{pairs} AS (material, id)"), "n")
             .where(F.col("id") > 0)
             .groupBy("material", "id").agg(F.sum("n").cast("bigint").alias("draws")))
    known = None
    for material, (key, *_rest) in MATERIALS.items():
        if material == "accessories" and not accessories:
            continue
        ids = getattr(t, material).select(F.lit(material).alias("_m"), F.col(key).alias("_id"))
        known = ids if known is None else known.unionByName(ids)
    return draws.join(known, (draws["material"] == known["_m"]) & (draws["id"] == known["_id"]), "left_semi")


def apply_draws(t: ShopTables, draws: DataFrame) -> dict[str, DataFrame]:
    """New versions of the material tables after ``draws`` (amount minus draws x ratio, within INT)."""
    out = {}
    for material, (key, amount, ratio, _deleted) in MATERIALS.items():
        table = getattr(t, material)
        d = draws.where(F.col("material") == material).select(F.col("id").alias("_id"), "draws")
        joined = table.join(d, table[key] == d["_id"], "left")
        per_draw = F.col(ratio) if ratio else F.lit(1)
        new_amount = as_int(F.col(amount) - F.coalesce(F.col("draws"), F.lit(0)) * per_draw)
        out[material] = joined.select(*[new_amount.alias(c) if c == amount else F.col(c) for c in table.columns])
    return out


def material_rows(t: ShopTables) -> DataFrame:
    """All material rows in one frame: material, id, amount, ratio (1 for accessories), live."""
    rows = None
    for material, (key, amount, ratio, deleted) in MATERIALS.items():
        part = getattr(t, material).select(
            F.lit(material).alias("material"), F.col(key).alias("id"), F.col(amount).alias("amount"),
            (F.col(ratio) if ratio else F.lit(1)).alias("ratio"), F.col(deleted).isNull().alias("live"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def _before_after(t: ShopTables, draws: DataFrame) -> DataFrame:
    rows = material_rows(t).withColumnRenamed("material", "_m").withColumnRenamed("id", "_id")
    joined = draws.join(rows, (draws["material"] == rows["_m"]) & (draws["id"] == rows["_id"]))
    return joined.select("material", "id", "draws", F.col("amount").alias("amount_before"),
                         (F.col("amount").cast("bigint") - F.col("draws") * F.col("ratio")).alias("amount_after"))


def _fulfilled_lines(t: ShopTables) -> DataFrame:
    """Each distinct line (deleted ones included) of a live bill in send state 1."""
    bills = t.bill_flower.where((F.col("status_send") == 1) & F.col("delete_up").isNull()).select("id_bill_flower")
    return lines_with_bills(t.bill_detail_flower, bills, ["id_bflower", "id_create_bflower"], [])


def deplete_stock(spark: SparkSession, tables) -> DataFrame:
    """Stock of every drawn material after each bill in send state 1 drew its lines once."""
    t = ShopTables.of(spark, tables)
    lines = _fulfilled_lines(t)
    return _before_after(t, material_draws(t, lines, lines))


def deplete_stock_with_accessories(spark: SparkSession, tables) -> DataFrame:
    """As deplete_stock, plus one accessory unit per line whose recipe or bundle names one."""
    t = ShopTables.of(spark, tables)
    lines = _fulfilled_lines(t)
    return _before_after(t, material_draws(t, lines, lines, accessories=True))


def fulfilment_draws(t: ShopTables) -> DataFrame:
    """Draws of the staff requests that set a bill to send state 1 (each request draws once)."""
    reqs = (bill_payment_requests(t).where(F.col("status_send") == 1)
            .groupBy("choose", F.col("id_bill_flower").alias("_bill")).agg(F.count(F.lit(1)).alias("times")))
    lines = (t.bill_detail_flower.where(F.col("bill_id_flower").isNotNull())
             .select("id_detail_flower", "bill_id_flower", "id_bflower", "id_create_bflower")
             .join(reqs.select("_bill").distinct(), F.col("bill_id_flower") == F.col("_bill"), "left_semi")
             .distinct())
    per_request = lines.join(reqs, lines["bill_id_flower"] == reqs["_bill"])
    product_lines = per_request.where(F.col("choose") == 1).select("id_bflower", "times")
    custom_lines = per_request.where(F.col("choose") == 2).select("id_create_bflower", "times")
    return material_draws(t, product_lines, custom_lines)


def bill_draws(t: ShopTables, bills: DataFrame) -> DataFrame:
    """What the lines of ``bills`` (``bill``) draw: bill, choose, material, id, ratio, draws.

    ``choose`` is 1 for the bill's catalog lines and 2 for its custom lines.
    """
    lines = (t.bill_detail_flower.select("id_detail_flower", "bill_id_flower", "id_bflower", "id_create_bflower")
             .join(bills, F.col("bill_id_flower") == F.col("bill"), "left_semi").distinct())
    recipes = t.bunch_flowers.select(F.col("id_bflower").alias("recipe"), F.col("id_flower").alias("f"),
                                     F.col("paper_id").alias("p"), F.col("paper_m_id").alias("m"))
    bundles = t.detail_flowers.select(F.col("id_df").alias("recipe"), F.col("flower_id").alias("f"),
                                      F.col("paper_id").alias("p"), F.col("pm_id").alias("m"))
    drawn = None
    for choose, key, used in ((1, "id_bflower", recipes), (2, "id_create_bflower", bundles)):
        # Lines with equal recipes in one bill are counted before they meet the recipe.
        part = (lines.where(F.col(key).isNotNull()).groupBy(F.col("bill_id_flower").alias("bill"), F.col(key).alias("recipe"))
                .agg(F.count("*").alias("n")).join(used, "recipe")
                .select("bill", F.lit(choose).alias("choose"), "n", "f", "p", "m"))
        drawn = part if drawn is None else drawn.unionByName(part)
    rows = material_rows(t).where("material <> 'accessories'").select("material", "id", "ratio")
    return (drawn.select("bill", "choose", "n", F.expr("stack(3, 'flowers', f, 'paper', p, 'paper_money', m) AS (material, id)"))
            .where("id > 0").groupBy("bill", "choose", "material", "id").agg(F.sum("n").alias("draws"))
            .join(rows, ["material", "id"]))


def stock_allocation(spark: SparkSession, tables) -> DataFrame:
    """Stock given to fulfilment requests in received order: what each needs, what is left, what it lacks.

    A request draws for each line of its bill, as in ``fulfil_bills``.  Units that are missing are drawn
    too, so a balance below 0 is what has to be reordered.  ``first_short`` marks the request that first ran
    a material out.
    """
    t = ShopTables.of(spark, tables)
    requests = (bill_payment_requests(t).where(F.col("status_send") == 1)
                .select("request_id", "received_at", "choose", F.col("id_bill_flower").alias("bill")))
    needs = (requests.join(bill_draws(t, requests.select("bill").distinct()), ["bill", "choose"])
             .select("request_id", "received_at", "material", "id", (F.col("draws") * F.col("ratio")).alias("needed")))
    stock = material_rows(t).select("material", "id", F.col("amount").cast("bigint").alias("amount"))
    before = F.col("amount") - F.col("needed_before")
    return (running(needs, ["material", "id"], ["received_at", "request_id"], totals=["needed"])
            .join(stock, ["material", "id"])
            .withColumn("short", F.greatest(F.lit(0), F.col("needed") - F.greatest(F.lit(0), before)))
            .select("request_id", "material", "id", "needed", (before - F.col("needed")).alias("balance"), "short",
                    # A shortage leaves less than nothing, so only the first one starts from stock or from the first draw.
                    ((F.col("short") > 0) & ((before >= 0) | (F.col("needed_before") == 0))).alias("first_short")))


@dataclass
class FulfilmentResult:
    summary: DataFrame
    bill_flower: DataFrame
    materials: dict[str, DataFrame]


def apply_fulfilment(spark: SparkSession, tables, keep=None) -> FulfilmentResult:
    """Apply staff bill updates and deplete stock for every request setting send state 1."""
    t = ShopTables.of(spark, tables)
    draws = fulfilment_draws(t)
    if keep is not None:
        draws = keep(draws)
    summary = _before_after(t, draws).select("material", "id", F.col("draws").alias("depletions"),
                                             as_int(F.col("amount_after")).alias("amount"))
    materials = apply_draws(t, draws)
    return FulfilmentResult(summary=summary, bill_flower=apply_bill_payments(spark, t)[1], materials=materials)


def fulfil_bills(spark: SparkSession, tables) -> DataFrame:
    """Material rows depleted by the fulfilment requests: depletions and final amount."""
    return apply_fulfilment(spark, tables).summary


def stock_tiers_after_fulfilment(spark: SparkSession, tables) -> DataFrame:
    """Stock tiers of flowers, paper and banknote folds after the fulfilment requests."""
    t = ShopTables.of(spark, tables)
    draws = fulfilment_draws(t).withColumnRenamed("material", "_m").withColumnRenamed("id", "_id")
    rows = material_rows(t).where(F.col("material") != "accessories")
    after = (rows.join(draws, (rows["material"] == draws["_m"]) & (rows["id"] == draws["_id"]), "left")
             .where(F.col("live") & (F.col("id") != 0))
             .select("material", bouquets(F.col("amount") - F.coalesce(F.col("draws"), F.lit(0)) * F.col("ratio"),
                                          "ratio").alias("_q")))
    tiers = after.groupBy("material").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("_q") > 3, 1).otherwise(0)).cast("bigint").alias("available"),
        F.sum(F.when(F.col("_q").between(1, 3), 1).otherwise(0)).cast("bigint").alias("almost"),
        F.sum(F.when(F.col("_q") == 0, 1).otherwise(0)).cast("bigint").alias("sold_out"))
    # A material without live rows still gets its row: total 0, tiers null.
    names = spark.createDataFrame([(m,) for m in ("flowers", "paper", "paper_money")], "material STRING")
    return (names.join(tiers, "material", "left")
            .select("material", F.coalesce(F.col("total"), F.lit(0)).alias("total"), "available", "almost",
                    "sold_out"))

UPDATE_BILL_PAYMENT_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + """,
u AS (SELECT request_id, received_at, j->'flowerData'->>'id' AS id_bill_flower,
             CASE WHEN COALESCE(j->'flowerData'->>'total_payment', '') = ''
                  THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(trim(j->'flowerData'->>'total_payment') AS DECIMAL(18,2)) END
               AS total_payment,
             CASE WHEN COALESCE(j->'flowerData'->>'send_state', '') = ''
                  THEN 0 ELSE TRY_CAST(trim(j->'flowerData'->>'send_state') AS INTEGER) END AS status_send,
             COALESCE(j->'flowerData'->>'comment', '') AS comment
      FROM req WHERE route = '/update_billPayment' AND is_valid),
w AS (SELECT u.*, ROW_NUMBER() OVER (PARTITION BY u.id_bill_flower ORDER BY received_at DESC, request_id DESC) AS rn
      FROM u JOIN bill_flower b ON b.id_bill_flower = u.id_bill_flower AND b.delete_up IS NULL)
SELECT id_bill_flower, total_payment, status_send, comment, request_id FROM w WHERE rn = 1
"""


def _deplete_sql(with_accessories: bool) -> str:
    acc_pairs = "UNION ALL SELECT 'accessories', a, 1 FROM drawn" if with_accessories else ""
    acc_rows = ("UNION ALL SELECT 'accessories', id_acc, amount_acc, 1 FROM accessories"
                if with_accessories else "")
    return f"""
WITH d AS (SELECT DISTINCT l.id_detail_flower, l.id_bflower, l.id_create_bflower
           FROM bill_detail_flower l JOIN bill_flower b ON b.id_bill_flower = l.bill_id_flower
           WHERE b.status_send = 1 AND b.delete_up IS NULL),
drawn AS (SELECT bf.id_flower AS f, bf.paper_id AS p, bf.paper_m_id AS m, bf.acc_id AS a
          FROM d JOIN bunch_flowers bf ON bf.id_bflower = d.id_bflower
          UNION ALL
          SELECT df.flower_id, df.paper_id, df.pm_id, df.acc_id
          FROM d JOIN detail_flowers df ON df.id_df = d.id_create_bflower),
pairs AS (SELECT 'flowers' AS material, f AS id FROM drawn UNION ALL SELECT 'paper', p FROM drawn
          UNION ALL SELECT 'paper_money', m FROM drawn {acc_pairs.replace(", 1 FROM", " FROM")}),
draws AS (SELECT material, id, COUNT(*) AS draws FROM pairs WHERE id > 0 GROUP BY material, id),
rows_ AS (SELECT 'flowers' AS material, id_flower AS id, amount_flower AS amount, ratio_flower AS ratio FROM flowers
          UNION ALL SELECT 'paper', id_paper, amount_paper, ratio_paper FROM paper
          UNION ALL SELECT 'paper_money', id_pm, amount_pm, ratio_pm FROM paper_money {acc_rows})
SELECT draws.material, draws.id, draws.draws, rows_.amount AS amount_before,
       CAST(rows_.amount AS BIGINT) - draws.draws * rows_.ratio AS amount_after
FROM draws JOIN rows_ ON rows_.material = draws.material AND rows_.id = draws.id
"""


DEPLETE_STOCK_SQL = _deplete_sql(False)
DEPLETE_STOCK_WITH_ACCESSORIES_SQL = _deplete_sql(True)


def apply_deplete_stock(spark: SparkSession, tables, accessories: bool = False) -> dict[str, DataFrame]:
    """New material tables after every bill in send state 1 drew its lines once."""
    t = ShopTables.of(spark, tables)
    lines = _fulfilled_lines(t)
    new = apply_draws(t, material_draws(t, lines, lines, accessories=accessories))
    return new if accessories else {k: v for k, v in new.items() if k != "accessories"}


_FULFILMENT_DRAWS_SQL = PARSED_REQUESTS_SQL_CTE + """,
u AS (SELECT request_id, TRY_CAST(trim(j->>'choose') AS INTEGER) AS choose, j->'flowerData'->>'id' AS bill,
             CASE WHEN COALESCE(j->'flowerData'->>'send_state', '') = ''
                  THEN 0 ELSE TRY_CAST(trim(j->'flowerData'->>'send_state') AS INTEGER) END AS send_state
      FROM req WHERE route = '/update_billPayment' AND is_valid),
d AS (SELECT DISTINCT id_detail_flower, bill_id_flower, id_bflower, id_create_bflower FROM bill_detail_flower),
x AS (SELECT u.choose, d.id_bflower, d.id_create_bflower FROM u JOIN d ON d.bill_id_flower = u.bill WHERE u.send_state = 1),
drawn AS (SELECT bf.id_flower AS f, bf.paper_id AS p, bf.paper_m_id AS m
          FROM x JOIN bunch_flowers bf ON bf.id_bflower = x.id_bflower WHERE x.choose = 1
          UNION ALL
          SELECT df.flower_id, df.paper_id, df.pm_id
          FROM x JOIN detail_flowers df ON df.id_df = x.id_create_bflower WHERE x.choose = 2),
pairs AS (SELECT 'flowers' AS material, f AS id FROM drawn UNION ALL SELECT 'paper', p FROM drawn
          UNION ALL SELECT 'paper_money', m FROM drawn),
draws AS (SELECT material, id, COUNT(*) AS draws FROM pairs WHERE id > 0 GROUP BY material, id),
rows_ AS (SELECT 'flowers' AS material, id_flower AS id, amount_flower AS amount, ratio_flower AS ratio,
                 delete_up IS NULL AS live FROM flowers
          UNION ALL SELECT 'paper', id_paper, amount_paper, ratio_paper, delete_up IS NULL FROM paper
          UNION ALL SELECT 'paper_money', id_pm, amount_pm, ratio_pm, delete_at IS NULL FROM paper_money)
"""

FULFIL_BILLS_SQL = "WITH " + _FULFILMENT_DRAWS_SQL + """
SELECT draws.material, draws.id, draws.draws AS depletions, CAST(rows_.amount - draws.draws * rows_.ratio AS INTEGER) AS amount
FROM draws JOIN rows_ ON rows_.material = draws.material AND rows_.id = draws.id
"""

STOCK_TIERS_AFTER_FULFILMENT_SQL = "WITH " + _FULFILMENT_DRAWS_SQL + """,
q AS (SELECT rows_.material,
             floor((rows_.amount - COALESCE(draws.draws, 0) * rows_.ratio)::DOUBLE / NULLIF(rows_.ratio, 0)) AS q
      FROM rows_ LEFT JOIN draws ON draws.material = rows_.material AND draws.id = rows_.id
      WHERE rows_.live AND rows_.id <> 0),
m AS (SELECT * FROM (VALUES ('flowers'), ('paper'), ('paper_money')) v(material))
SELECT m.material, COUNT(q.material) AS total,
       CAST(SUM(CASE WHEN q.q > 3 THEN 1 WHEN q.material IS NOT NULL THEN 0 END) AS BIGINT) AS available,
       CAST(SUM(CASE WHEN q.q BETWEEN 1 AND 3 THEN 1 WHEN q.material IS NOT NULL THEN 0 END) AS BIGINT) AS almost,
       CAST(SUM(CASE WHEN q.q = 0 THEN 1 WHEN q.material IS NOT NULL THEN 0 END) AS BIGINT) AS sold_out
FROM m LEFT JOIN q ON q.material = m.material GROUP BY m.material
"""


def pending_material_demand(spark: SparkSession, tables) -> DataFrame:
    """Stock that paid, not yet sent orders will draw, against the stock there is.

    Bills: status 1, live, send state 0.  Each distinct line draws as on
    fulfilment (recipe or bundle; flowers, paper and banknote folds by their
    ratio, accessories one unit).  One row per drawn material row: material,
    id, draws, units_needed, amount (in stock), shortfall (units missing, 0
    when the stock covers it).
    """
    t = ShopTables.of(spark, tables)
    bills = (t.bill_flower.where((F.col("status") == 1) & F.col("delete_up").isNull() & (F.col("status_send") == 0))
             .select("id_bill_flower"))
    lines = lines_with_bills(t.bill_detail_flower, bills, ["id_bflower", "id_create_bflower"], [])
    draws = material_draws(t, lines, lines, accessories=True)
    rows = material_rows(t).withColumnRenamed("material", "_m").withColumnRenamed("id", "_id")
    needed = F.col("draws") * F.col("ratio")
    return (draws.join(rows, (draws["material"] == rows["_m"]) & (draws["id"] == rows["_id"]))
            .select("material", "id", "draws", needed.alias("units_needed"), "amount",
                    F.greatest(needed - F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)).alias("shortfall")))


PENDING_MATERIAL_DEMAND_SQL = """
WITH d AS (SELECT DISTINCT l.id_detail_flower, l.id_bflower, l.id_create_bflower
           FROM bill_detail_flower l JOIN bill_flower b ON b.id_bill_flower = l.bill_id_flower
           WHERE b.status = 1 AND b.delete_up IS NULL AND b.status_send = 0),
drawn AS (SELECT bf.id_flower AS f, bf.paper_id AS p, bf.paper_m_id AS m, bf.acc_id AS a
          FROM d JOIN bunch_flowers bf ON bf.id_bflower = d.id_bflower
          UNION ALL
          SELECT df.flower_id, df.paper_id, df.pm_id, df.acc_id FROM d JOIN detail_flowers df ON df.id_df = d.id_create_bflower),
pairs AS (SELECT 'flowers' AS material, f AS id FROM drawn UNION ALL SELECT 'paper', p FROM drawn
          UNION ALL SELECT 'paper_money', m FROM drawn UNION ALL SELECT 'accessories', a FROM drawn),
draws AS (SELECT material, id, COUNT(*) AS draws FROM pairs WHERE id > 0 GROUP BY material, id),
rows_ AS (SELECT 'flowers' AS material, id_flower AS id, amount_flower AS amount, ratio_flower AS ratio FROM flowers
          UNION ALL SELECT 'paper', id_paper, amount_paper, ratio_paper FROM paper
          UNION ALL SELECT 'paper_money', id_pm, amount_pm, ratio_pm FROM paper_money
          UNION ALL SELECT 'accessories', id_acc, amount_acc, 1 FROM accessories)
SELECT draws.material, draws.id, draws.draws, draws.draws * rows_.ratio AS units_needed, rows_.amount,
       greatest(draws.draws * rows_.ratio - COALESCE(rows_.amount, 0), 0) AS shortfall
FROM draws JOIN rows_ ON rows_.material = draws.material AND rows_.id = draws.id
"""
