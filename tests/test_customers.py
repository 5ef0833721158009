"""The customer directory, accounts of one person, and buyers over ranges of months."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from posy.operators.groups import linked_groups
from posy.plans import customers
from posy.sources.tables import ShopTables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def groups_of(links) -> dict:
    top = {n: n for link in links for n in link}
    for _ in top:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return top


def test_groups_match_a_plain_search(spark):
    pick = random.Random(4)
    chain = list(range(100, 140))
    pick.shuffle(chain)
    links = [(pick.randrange(90), pick.randrange(90)) for _ in range(50)] + list(itertools.pairwise(chain))
    found = linked_groups(spark.createDataFrame([*links, (None, 5), (200, 200)], "a long, b long")).collect()
    expected = groups_of([(a, b) for a, b in links if a != b])
    assert {r.node: r.least for r in found} == expected and len(found) == len(expected)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_same_people_match_a_comparison_of_all_accounts(spark):
    """Made-up accounts with few phones and very similar names, some of one or two letters."""
    pick = random.Random(8)
    names = ["", "a", "Som", "somsri", "Somchai", "สมชาย", "สมหญิง", "Anna-Maria"]
    rows = []
    for i in range(220):
        name = list(pick.choice(names))
        for _ in range(pick.randrange(4)):
            name.insert(pick.randrange(len(name) + 1), pick.choice("abก"))
        phone = pick.choice(["081-234-567", "+6681234567", None, "12", *[f"09{i:08}" for i in range(6)]])
        email = pick.choice([None, " ", f"M{i % 80}@shop.example ", f"m{i}@shop.example"])
        rows.append((f"id{i}", email, "".join(name), pick.choice(["Lee", "lee", "Li", None]), phone))
    rows += rows[:3]
    found = customers.same_people(spark.createDataFrame(rows, "id_uc string, email string, fname string, lname string, tel string"))

    def known(row):
        _, email, first, last, tel = row
        digits = "".join(c for c in tel or "" if c.isdigit())
        return (email or "").strip().lower(), digits[-8:] if len(digits) >= 8 else "", f"{first} {last or ''}".lower()

    links = []
    for a, b in itertools.combinations(dict.fromkeys(rows), 2):
        (email, phone, name), (email_b, phone_b, name_b) = known(a), known(b)
        if (email and email == email_b) or (phone and phone == phone_b and edits(name, name_b) <= 2):
            links.append((a[0], b[0]))
    person = groups_of(links)
    sizes = [*person.values()]
    assert sorted(map(tuple, found.collect())) == sorted((i, p, sizes.count(p)) for i, p in person.items())
    assert 5 < len(set(sizes)) < len(person) < 220


def test_directory_is_in_thai_order(spark, sf001):
    """Made-up names: a vowel written first sorts after its consonant, tone marks and case hardly count."""
    gone = dt.datetime(2024, 1, 1)
    names = [("กา", "ข"), ("ก่า", "ก"), ("แก", ""), ("ลาน", ""), (" เล็ก", ""), ("สม", ""), ("ann", "B"), ("Ann ", "c"), ("ANN", "C"), ("Bo", "")]
    rows = [dict(id_uc=f"u{i}", fname=f, lname=last, role=0) for i, (f, last) in enumerate(names)]
    pick = random.Random(2)
    pick.shuffle(rows)
    rows += [dict(id_uc="staff", fname="a", lname="a", role=1), dict(id_uc="gone", fname="a", lname="a", role=0, delete_up=gone)]
    found = customers.customer_directory(spark, ShopTables.from_rows(spark, {"user_customers": rows})).collect()
    assert [r.id for r in sorted(found)] == [f"u{i}" for i in range(10)]
    assert sorted(r.position for r in found) == [*range(1, 11)]
    whole = customers.customer_directory(spark, sf001)
    assert sorted(r.position for r in whole.collect()) == [*range(1, whole.count() + 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buyers_of_every_range(spark, request, folder):
    t = ShopTables(spark, request.getfixturevalue(folder))
    orders = [(b.create_up.strftime("%Y-%m"), b.user_customers_id)
              for b in t.bill_flower.where("status = 1 AND delete_up IS NULL").collect()]
    months = sorted({m for m, _ in orders})
    found = {(r.first_month, r.last_month): r for r in customers.buyers_by_period(spark, t).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in found.items():
        within = [who for month, who in orders if first <= month <= last]
        exact = len({*within} - {None})
        assert r.orders == len(within) and abs(r.customers - exact) <= max(1, 0.03 * exact)


def test_many_buyers_stay_within_the_error(spark):
    bills = spark.range(400_000).selectExpr(
        "CAST(id AS STRING) AS id_bill_flower", "CAST(id % 150000 AS STRING) AS user_customers_id", "1 AS status",
        "TIMESTAMP_NTZ'2024-01-01 10:00:00' + MAKE_DT_INTERVAL(CAST(id % 90 AS INT)) AS create_up",
        "CAST(NULL AS TIMESTAMP_NTZ) AS delete_up")
    found = customers.buyers_by_period(spark, ShopTables.from_frames(spark, {"bill_flower": bills}))
    exact = bills.selectExpr("date_format(create_up, 'yyyy-MM') AS m", "user_customers_id AS u").distinct().collect()
    for r in found.collect():
        people = len({e.u for e in exact if r.first_month <= e.m <= r.last_month})
        assert abs(r.customers - people) <= 0.03 * people


def test_a_new_day_needs_no_earlier_orders(spark, scratch):
    """Made-up orders of three days; the last day is added from a table that holds nothing else, twice."""
    def bills(*orders):
        rows = [dict(id_bill_flower=str(i), user_customers_id=u, status=1, create_up=at) for i, (u, at) in enumerate(orders)]
        return ShopTables.from_rows(spark, {"bill_flower": rows})

    early = [("a", dt.datetime(2024, 1, 30)), ("b", dt.datetime(2024, 1, 31, 23, 59))]
    late = [("a", dt.datetime(2024, 2, 1)), ("c", dt.datetime(2024, 2, 1, 9))]
    customers.summarise_days(spark, bills(*early), f"{scratch}/days")
    for _ in range(2):
        customers.summarise_days(spark, bills(("z", early[0][1]), *late), f"{scratch}/days", since=dt.date(2024, 2, 1))
    assert sorted(map(tuple, customers.buyers_between(spark, f"{scratch}/days").collect())) == [
        ("2024-01", "2024-01", 2, 2), ("2024-01", "2024-02", 4, 3), ("2024-02", "2024-02", 2, 2)]
    customers.summarise_days(spark, bills(), f"{scratch}/none")
    assert customers.buyers_between(spark, f"{scratch}/none").count() == 0
