"""A hand-sized marketplace, made up for the tests, with every kind of bad row.

customers: a repeated row, a NULL city, a customer with no sale and a NULL key.
products: a repeated row, a shared category, a NULL category, zero and NULL weights,
a NULL key. orders: o1 late, o2 delivered on the promised day (status capitalised),
o3 undelivered, o4 delivered hours before its purchase, o5 without lines, o6 with an
unknown customer, a NULL key. lines: o1/1 has conflicting copies, o2/2 names a rejected
product, o3/1 has NULL freight, o3/2 loses its line because its zero-price copy sorts
first, o4/1 is a rounding tie, o9 has no order, and NULL order and product keys.
"""

from datetime import datetime as dt

from souk.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

CUSTOMER_ROWS = [
    ("c1", "u1", "01001", " sao paulo ", "SP"),
    ("c1", "u1", "01001", " sao paulo ", "SP"),
    ("c2", "u2", "20000", "Rio", "RJ"),
    ("c3", "u1", "30000", None, "MG"),
    ("c4", "u4", "50000", "recife", "PE"),
    (None, "u9", "99999", "nowhere", "XX"),
]

PRODUCT_ROWS = [
    ("p1", " toys ", 10, 100, 1, 500, 10, 10, 10),
    ("p1", " toys ", 10, 100, 1, 500, 10, 10, 10),
    ("p2", "toys", 10, 100, 1, 200, 10, 10, 10),
    ("p3", None, 10, 100, 1, 100, 10, 10, 10),
    ("p4", "books", 10, 100, 1, 0, 10, 10, 10),
    ("p5", "books", 10, 100, 1, None, 10, 10, 10),
    (None, "books", 10, 100, 1, 300, 10, 10, 10),
]

ORDER_ROWS = [
    ("o1", "c1", "delivered", dt(2018, 1, 1, 23, 59), None, None, dt(2018, 1, 12, 0, 1), dt(2018, 1, 10)),
    ("o1", "c1", "delivered", dt(2018, 1, 1, 23, 59), None, None, dt(2018, 1, 12, 0, 1), dt(2018, 1, 10)),
    ("o2", "c1", "Delivered", dt(2018, 2, 1, 10), None, None, dt(2018, 2, 10, 23), dt(2018, 2, 10)),
    ("o3", "c2", "shipped", dt(2018, 2, 15, 10), None, None, None, dt(2018, 2, 25)),
    ("o4", "c3", "delivered", dt(2018, 3, 5, 20), None, None, dt(2018, 3, 5, 8), dt(2018, 3, 10)),
    ("o5", "c4", "canceled", dt(2018, 3, 6, 10), None, None, None, dt(2018, 3, 20)),
    ("o6", "c9", "delivered", dt(2018, 3, 7, 10), None, None, dt(2018, 3, 9, 10), dt(2018, 3, 20)),
    (None, "c2", "shipped", dt(2018, 3, 8, 10), None, None, None, dt(2018, 3, 20)),
]

ITEM_ROWS = [
    ("o1", 1, "p1", "s1", None, 120.0, 10.0),
    ("o1", 1, "p1", "s1", None, 100.0, 10.0),
    ("o1", 2, "p2", "s1", None, 50.0, 5.0),
    ("o2", 1, "p1", "s2", None, 30.0, 3.0),
    ("o2", 2, "p4", "s2", None, 40.0, 4.0),
    ("o3", 1, "p2", "s1", None, 20.0, None),
    ("o3", 2, "p1", "s1", None, 25.0, 1.0),
    ("o3", 2, "p1", "s1", None, 0.0, 1.0),
    ("o4", 1, "p3", "s3", None, 1.005, 1.0),
    ("o6", 1, "p1", "s1", None, 70.0, 7.0),
    ("o9", 1, "p1", "s1", None, 60.0, 6.0),
    (None, 1, "p1", "s1", None, 10.0, 1.0),
    ("o4", 2, None, "s3", None, 10.0, 1.0),
]


def write_golden(spark, folder: str) -> str:
    for name, data, schema in [
        ("customers", CUSTOMER_ROWS, CUSTOMERS),
        ("products", PRODUCT_ROWS, PRODUCTS),
        ("shop_orders", ORDER_ROWS, ORDERS),
        ("order_items", ITEM_ROWS, ORDER_ITEMS),
    ]:
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
