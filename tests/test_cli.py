"""The command line lists every job and runs one over a data folder."""

from slotpack.__main__ import main
from slotpack.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job_and_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "distribution")
    assert main(["active_days_distribution", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["active_days", "entity_months"] and written.count() > 0
