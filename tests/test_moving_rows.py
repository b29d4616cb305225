"""Steps of a refresh that move few bytes give the rows of the plain ones."""

import pytest
from pyspark.sql import functions as F

from souk.functions import pack_ids, unpack_ids
from souk.operators.cleaning import keep_first_in_place, keep_first_per_key
from souk.plans import refresh
from souk.sources.tables import Release
from tests.conftest import SF001, assert_same_rows

# Made-up ids: digits of even and odd number, capitals, other texts, and texts that look like packed ones.
IDS = ["00ff", "0ff", "00FF", "", "a", "é", "\x00", "\x01a", "0" * 32, "f" * 31, " 00ff", None]


def test_packed_ids_come_back_and_stay_different(spark):
    ids = spark.createDataFrame([(i, x) for i, x in enumerate(IDS)], "n int, some_id string")
    packed = pack_ids(ids)
    assert packed.select("some_id").distinct().count() == len(IDS)
    assert_same_rows(unpack_ids(packed).collect(), ids.collect())
    digits = pack_ids(spark.range(5).select(F.md5(F.col("id").cast("string")).alias("some_id")))
    assert {len(r.some_id) for r in digits.collect()} == {17}


@pytest.mark.parametrize("most", [0, 1000])
def test_one_row_for_each_key_without_moving_the_others(spark, most):
    rows = [(f"k{i}", i % 3 or None, float(i)) for i in range(50)] + [("k1", 1, 0.5), ("k3", None, 7.0), ("k3", None, 2.0), ("k3", 3, 1.0), (None, 1, 1.0), (None, 1, 0.0)]
    df = spark.createDataFrame(rows, "a string, b int, v double")
    assert_same_rows(keep_first_in_place(df, ["a", "b"], most).collect(), keep_first_per_key(df, ["a", "b"]).collect())


def test_silver_rows_and_fact_are_written_where_they_are(spark, scratch, monkeypatch):
    plans = {}
    write = Release._write

    def seen(self, name, df, *args):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, name, df, *args)

    monkeypatch.setattr(Release, "_write", seen)
    refresh.full_refresh(spark, SF001, scratch)
    for name in ("silver_orders", "silver_order_items", "fact_sales"):
        assert "RebalancePartitions" not in plans[name]
