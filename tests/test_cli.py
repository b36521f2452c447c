"""The command line lists jobs and runs one into a Parquet folder."""

from shelfprice.__main__ import job_names, main, parameter


def test_list(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "price_index" in names and names == job_names()


def test_run_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "index")
    main(["price_index", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_parameters(spark, sf0001, tmp_path):
    out = str(tmp_path / "movers")
    main(["most_expensive", sf0001, "--set", "n=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
    assert [parameter(p) for p in ("pattern=leche", 'store="12"', "lo=1.5")] == [("pattern", "leche"), ("store", "12"), ("lo", 1.5)]
