"""Panel derivations against the same results stated in SQL."""

import pytest

from shelfprice import jobs
from shelfprice.operators import panel
from tests.compare import assert_same, duck

CASES = [
    ("normalize_observations", jobs.normalize_observations, panel.NORMALIZE_OBSERVATIONS_SQL, ["id"]),
    ("dedup_snapshot", jobs.dedup_snapshot, panel.DEDUP_SNAPSHOT_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, key, which):
    import os
    d = os.path.join(data_root, which)
    assert_same(job(spark, d), duck(d), sql, key=key)


def test_name_key_ignores_case_and_outer_space(spark):
    from shelfprice.functions.text import name_key

    # made-up names with tabs, no-break and ideographic spaces around them
    df = spark.createDataFrame([(" LECHE\t",), (" leche　",), ("Leche Entera ",)], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == ["leche", "leche", "leche entera"]


def test_dedup_twice_equals_once(spark, sf0001):
    from shelfprice.operators.panel import dedup_snapshot
    shelf = spark.read.parquet(f"{sf0001}/shelf_rows.parquet")
    once = dedup_snapshot(shelf)
    again = dedup_snapshot(shelf.join(once.select("id"), "id", "left_semi"))
    assert sorted(r.id for r in once.collect()) == sorted(r.id for r in again.collect())
