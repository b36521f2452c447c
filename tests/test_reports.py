"""Page reports hold every cell of every section."""

from collections import Counter

import pytest

from shelfprice import jobs
from shelfprice.plans import reports


def _rebuilt(long_table):
    rows = {}
    for r in long_table.collect():
        rows.setdefault((r.section, r.row), {})[r.metric] = r.text
    return rows


def _check(sections, long_table):
    rows = _rebuilt(long_table)
    for name, df in sections.items():
        expected = [tuple(r) for r in df.select([df[c].cast("string") for c in df.columns]).collect()]
        got = [tuple(cells[c] for c in df.columns) for (section, _), cells in sorted(rows.items()) if section == name]
        assert Counter(got) == Counter(expected), name


def test_inflation_report(spark, sf0001):
    shelf = spark.read.parquet(f"{sf0001}/shelf_rows.parquet")
    report = jobs.inflation_report(spark, sf0001)
    sections = reports.inflation_sections(shelf)
    _check(sections, report)
    change = report.where("section = 'kpis' AND metric = 'daily_change_pct'").first()
    assert change.value == pytest.approx(sections["kpis"].first().daily_change_pct)


def test_dashboard_report(spark, sf0001):
    shelf = spark.read.parquet(f"{sf0001}/shelf_rows.parquet")
    _check(reports.dashboard_sections(shelf), jobs.dashboard_report(spark, sf0001))


def test_run_log_report(spark, sf001):
    log = spark.read.parquet(f"{sf001}/run_log.parquet")
    _check(reports.run_log_sections(log), jobs.run_log_report(spark, sf001))
