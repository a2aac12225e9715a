"""Recommendations: what may be offered, and that tastes count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.operators import recommendations
from shoplens.sources.tables import ShopTables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_offers_new_named_products(spark, data_root, name):
    t = ShopTables(spark, f"{data_root}/{name}")
    got = recommendations.product_recommendations(t.products, t.order_items, t.shop_orders).collect()
    names = {r["product_id"]: r["product_name"] for r in t.products.collect()}
    buyers = {r["order_id"]: r["order_customer_id"] for r in t.shop_orders.collect()
              if r["order_status"] in ("COMPLETE", "CLOSED")}
    bought: dict = {}
    for r in t.order_items.collect():
        customer = buyers.get(r["order_item_order_id"])
        name = names.get(r["order_item_product_id"])
        if customer is not None and name is not None:
            bought.setdefault(customer, set()).add(name)
    sold = set().union(*bought.values())
    assert {r["order_customer_id"] for r in got} == {c for c in bought if bought[c] != sold}
    for customer in bought:
        mine = sorted((r for r in got if r["order_customer_id"] == customer), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, min(10, len(sold - bought[customer])) + 1))
        offered = {r["product_name"] for r in mine}
        assert len(offered) == len(mine) and offered <= sold - bought[customer]
        assert all(names[r["product_id"]] == r["product_name"] for r in mine)


def test_beats_the_most_popular_products_on_held_out_purchases(spark):
    # Made-up customers: each buys mostly from one of eight groups of 25 products, and a
    # tenth of all purchases go to three products that everybody buys.
    draw = random.Random(4)
    kept, hidden = [], {}
    for customer in range(400):
        group = customer % 8
        items = list({draw.choice((1, 2, 3)) if draw.random() < 0.1 else 100 * (group + 1) + draw.randrange(25)
                      for _ in range(18)})
        hidden[customer] = set(items[:4])
        kept += [(customer, item, 1) for item in items[4:]]
    bought = spark.createDataFrame(kept, "customer long, item long, orders long")
    got = recommendations.unbought(bought).collect()
    has = {(c, i) for c, i, _ in kept}
    assert not has & {(r["customer"], r["item"]) for r in got}
    hits = sum(r["item"] in hidden[r["customer"]] for r in got)
    popular = [i for i, _ in Counter(i for _, i, _ in kept).most_common()]
    plain = sum(len(hidden[c] & set([i for i in popular if (c, i) not in has][:10])) for c in hidden)
    assert hits > 3 * plain


def test_no_purchases(spark):
    bought = spark.createDataFrame([], "customer long, item long, orders long")
    assert recommendations.unbought(bought).count() == 0


def test_ids_may_be_longer_than_32_bits(spark):
    # Made-up purchases; real shops get such ids when they merge tables.
    draw = random.Random(7)
    has = sorted({(draw.randrange(40), draw.randrange(30)) for _ in range(300)})
    far = 5_000_000_000
    bought = spark.createDataFrame([(far * (1 + c % 3) + c, -far + i, 1) for c, i in has],
                                   "customer long, item long, orders long")
    got = recommendations.unbought(bought, k=3).collect()
    offered = {(r["customer"] % far, r["item"] + far) for r in got}
    assert len(offered) == len(got) and not offered & set(has)
    assert {(r["customer"], r["rank"]) for r in got} == {
        (far * (1 + c % 3) + c, rank) for c, _ in has for rank in (1, 2, 3)}
    assert {i for _, i in offered} <= {i for _, i in has}
