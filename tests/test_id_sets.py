"""Sets of ids pick rows of a wide table in place."""

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.id_sets import id_sets, in_sets


@pytest.mark.parametrize("held", [0, 100])
def test_id_sets_hold_exactly_their_ids(spark, held):
    ids = [-65, -64, -1, 0, 63, 64, 7_000_000_000_001, None]
    rows = spark.createDataFrame([(i,) for i in ids * 2], "id long")
    sets = id_sets(rows, odd=F.col("id") % 2 != 0, high=F.col("id") > 63)
    found = in_sets(rows, sets, held).collect()
    assert sorted(map(str, found)) == sorted(f"Row(id={i}, odd={bool(i and i % 2)}, high={bool(i and i > 63)})" for i in ids * 2)
