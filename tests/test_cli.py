"""The command line lists the jobs and runs one into a Parquet folder."""

from arenalytics.__main__ import main
from oracle import data_dir


def test_list_prints_every_job(capsys):
    from arenalytics.plans.jobs import JOBS

    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)


def test_run_writes_the_result(spark, tmp_root):
    out = f"{tmp_root}/cli-attendance"
    assert main(["run", "venue_attendance", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "venue", "players"]
