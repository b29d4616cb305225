"""Co-purchase components against a brute-force union-find over the same links."""

from souk.operators.graph import copurchase_components, product_links
from souk.plans import jobs
from souk.plans.inputs import sales
from tests.conftest import SF001


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for order, product in pairs:
        parent.setdefault(product, product)
        by_order.setdefault(order, []).append(product)
    for products in by_order.values():
        for p in products[1:]:
            a, b = find(products[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {p: min(q for q in parent if find(q) == find(p)) for p in parent}


def test_components_match_union_find(spark):
    pairs = [(r.order_id, r.product_id) for r in sales(spark, SF001).select("order_id", "product_id").collect()]
    got = {r.product_id: r.component_id for r in jobs.product_copurchase_components(spark, SF001).collect()}
    assert got == brute_force(pairs)


def test_chain_and_isolated_products(spark):
    # Made-up orders: a chain p5-p4-p3-p2 through three orders, p9 alone, and a large order.
    rows = [("o1", "p5"), ("o1", "p4"), ("o2", "p4"), ("o2", "p3"), ("o3", "p3"), ("o3", "p2"), ("o4", "p9")]
    rows += [("big", f"q{i:03d}") for i in range(200)] + [("big", "p9")]
    fact = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: r.component_id for r in copurchase_components(fact).collect()}
    assert got == brute_force(rows)
    assert got["p5"] == "p2" and got["p9"] == "p9" and got["q199"] == "p9"


def test_long_chain_converges(spark):
    # Made-up orders linking p000-p001, p001-p002, ... into one chain of 300 products.
    rows = []
    for i in range(299):
        rows += [(f"o{i}", f"p{i:03d}"), (f"o{i}", f"p{i + 1:03d}")]
    fact = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: r.component_id for r in copurchase_components(fact).collect()}
    assert set(got.values()) == {"p000"} and len(got) == 300


def test_links_do_not_grow_with_repeated_orders(spark):
    # Made-up orders: 50 with the same three products and 50 with a single one.
    rows = [(f"o{i}", p) for i in range(50) for p in ("p1", "p2", "p3")] + [(f"s{i}", "p1") for i in range(50)]
    links = product_links(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert sorted(map(tuple, links)) == [("p2", "p1"), ("p3", "p1")]
