"""Customer versions over several loads, on rows made up for the test."""

from datetime import datetime

from souk.operators.history import new_versions, sales_by_history

SCHEMA = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
JULY, AUGUST = datetime(2018, 7, 1), datetime(2018, 8, 1)


def _load(spark, **states):
    return spark.createDataFrame([(k, f"p{k}", "01000", None, v) for k, v in states.items()], SCHEMA)


def test_versions_grow_and_sales_follow_them(spark):
    history = new_versions(_load(spark, a="SP", b=None, c="RJ"), None)
    for when, load in [(None, _load(spark, a="SP", b=None, c="RJ")), (JULY, _load(spark, a="MG", b=None, d="BA")), (JULY, _load(spark, a="MG", b=None, d="BA")), (AUGUST, _load(spark, a="SP", b="RJ"))]:
        history = history.unionByName(new_versions(load, history, when))
    rows = sorted((r.customer_key, r.customer_id, r.customer_state, r.valid_from) for r in history.collect())
    assert rows == [(1, "a", "SP", None), (2, "b", None, None), (3, "c", "RJ", None), (4, "a", "MG", JULY), (5, "d", "BA", JULY), (6, "a", "SP", AUGUST), (7, "b", "RJ", AUGUST)]

    lines = [("a", datetime(2018, 6, 30), 1.0), ("a", JULY, 2.0), ("a", AUGUST, 4.0), ("a", None, 8.0), ("b", JULY, 16.0), ("c", AUGUST, None), ("d", datetime(2017, 1, 1), 32.0)]
    fact = spark.createDataFrame(lines, "customer_id string, order_purchase_timestamp timestamp_ntz, total_sales double")
    got = {r.customer_state: (r.revenue_at_purchase, r.revenue_now) for r in sales_by_history(fact, history).collect()}
    assert got == {"SP": (13.0, 15.0), "MG": (2.0, None), None: (16.0, None), "RJ": (None, 16.0), "BA": (32.0, 32.0)}
    assert sales_by_history(fact.limit(0), history).count() == 0
