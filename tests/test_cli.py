"""The command line runs report jobs and lists them."""

from __future__ import annotations

import pytest

from bazaar.__main__ import main


def test_list_and_report(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fact_daily_marketplace_kpis" in listed and "executive_kpis" in listed
    out = str(tmp_path / "kpis")
    assert main(["report", "fact_daily_marketplace_kpis", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 1827


def test_unknown_job_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(SystemExit):
        main(["report", "no_such_job", sf0001, str(tmp_path / "x")])
