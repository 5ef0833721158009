"""Stock depletion equals the shop's one-line-at-a-time loop, on random tiny tables."""

from __future__ import annotations

import random
from decimal import Decimal

from posy.plans import fulfilment
from posy.sources.tables import ShopTables

MATERIALS = {"flowers": ("id_flower", "amount_flower", "ratio_flower"),
             "paper": ("id_paper", "amount_paper", "ratio_paper"),
             "paper_money": ("id_pm", "amount_pm", "ratio_pm")}


def random_shop(seed: int):
    rnd = random.Random(seed)
    ids = [None, 0, 1, 2, 3, 4, 9]                       # 0 = none, 9 names no material row
    tables = {
        "flowers": [{"id_flower": i, "name": f"f{i}", "amount_flower": rnd.randint(-3, 20),
                     "ratio_flower": rnd.choice([0, 1, 2, 3])} for i in range(5)],
        "paper": [{"id_paper": i, "name_paper": f"p{i}", "amount_paper": rnd.randint(0, 9),
                   "ratio_paper": rnd.choice([1, 2])} for i in range(5)],
        "paper_money": [{"id_pm": i, "name_pm": f"m{i}", "amount_pm": rnd.randint(0, 9), "ratio_pm": 1}
                        for i in range(5)],
        "bunch_flowers": [{"id_bflower": f"p{i}", "name_code": f"P{i}", "price": Decimal("1.00"),
                           "status_flowers": 1, "id_flower": rnd.choice(ids), "paper_id": rnd.choice(ids),
                           "paper_m_id": rnd.choice(ids)} for i in range(6)],
        "detail_flowers": [{"id_df": f"d{i}", "flower_id": rnd.choice(ids), "paper_id": rnd.choice(ids),
                            "pm_id": rnd.choice(ids)} for i in range(4)],
        "bill_flower": [{"id_bill_flower": f"b{i}", "txt_id_order": "o", "user_customers_id": "u", "status": 1,
                         "status_send": rnd.choice([0, 1, 1, 2, None]), "delete_up": None} for i in range(6)],
    }
    lines = []
    for i in range(25):
        custom = rnd.random() < 0.3
        row = {"id_detail_flower": f"l{i}", "bill_id_flower": rnd.choice([f"b{j}" for j in range(7)]),
               "id_bflower": None if custom else rnd.choice([f"p{j}" for j in range(7)]),
               "id_create_bflower": rnd.choice([f"d{j}" for j in range(5)]) if custom else None, "amount": 1}
        lines.append(row)
        if rnd.random() < 0.2:
            lines.append(dict(row))                     # a repeated delivery
    tables["bill_detail_flower"] = lines
    return tables


def loop_depletion(tables):
    """The shop's way: for every distinct line of a bill in send state 1, one update per material."""
    stock = {m: {r[k]: r[a] for r in tables[m]} for m, (k, a, _) in MATERIALS.items()}
    ratio = {m: {r[k]: r[rt] for r in tables[m]} for m, (k, _, rt) in MATERIALS.items()}
    draws = {}
    recipe = {p["id_bflower"]: (p.get("id_flower"), p.get("paper_id"), p.get("paper_m_id"))
              for p in tables["bunch_flowers"]}
    bundle = {d["id_df"]: (d.get("flower_id"), d.get("paper_id"), d.get("pm_id")) for d in tables["detail_flowers"]}
    sent = {b["id_bill_flower"] for b in tables["bill_flower"] if b["status_send"] == 1 and b["delete_up"] is None}
    seen = set()
    for line in tables["bill_detail_flower"]:
        if line["id_detail_flower"] in seen or line["bill_id_flower"] not in sent:
            continue
        seen.add(line["id_detail_flower"])
        for parts in (recipe.get(line["id_bflower"]), bundle.get(line["id_create_bflower"])):
            for material, mid in zip(MATERIALS, parts or ()):
                if mid is not None and mid > 0 and mid in stock[material]:
                    stock[material][mid] -= ratio[material][mid]
                    draws[(material, mid)] = draws.get((material, mid), 0) + 1
    return {key: (n, stock[key[0]][key[1]]) for key, n in draws.items()}


def test_set_form_equals_the_loop(spark):
    for seed in range(4):
        tables = random_shop(seed)
        t = ShopTables.from_rows(spark, tables)
        got = {(r.material, r.id): (r.draws, r.amount_after) for r in fulfilment.deplete_stock(spark, t).collect()}
        assert got == loop_depletion(tables), seed
