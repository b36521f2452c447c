"""Run-log reports against the same results stated in SQL over the sf0.01 tables."""

import pytest

from shelfprice import jobs
from tests.compare import assert_same, duck


def test_append_run_log_round_trip(spark, odd_dir):
    back = jobs.append_run_log(spark, odd_dir)
    assert_same(back, duck(odd_dir), "SELECT * FROM run_log")


def test_append_twice_keeps_first_copy(spark, sf0001, tmp_path):
    target = str(tmp_path / "log")
    jobs.append_run_log(spark, sf0001, target)
    back = jobs.append_run_log(spark, sf0001, target)
    assert_same(back, duck(sf0001), "SELECT * FROM run_log UNION ALL SELECT * FROM run_log")


def test_recent_runs_order(spark, sf001):
    rows = jobs.recent_runs(spark, sf001).collect()
    keys = [(r.fecha, r.hora) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert len(rows) <= 100


def test_run_log_facets(spark, odd_dir):
    con = duck(odd_dir)
    for column in ("tipo_ejecucion", "estado", "fecha"):
        sql = f"""
        SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS pos, v AS facet_value
        FROM (SELECT DISTINCT CAST({column} AS VARCHAR) AS v FROM run_log WHERE {column} IS NOT NULL)
        """
        assert_same(jobs.facet_values(spark, odd_dir, column=column), con, sql, key=["pos"])
    limited = jobs.facet_values(spark, odd_dir, column="fecha", limit=3).collect()
    assert [r.pos for r in limited] == [1, 2, 3]
