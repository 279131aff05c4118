"""The command-line entry point runs a job and shows or writes its result."""

import tempfile

import pytest

from staylake.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "revenue_by_room_type" in names and "model_build_run" in names
    assert "layers" not in names and "warehouse" not in names


def test_shows_and_writes(spark, sf001, capsys):
    main(["top_cities", sf001, "--rows", "3"])
    assert "total_revenue" in capsys.readouterr().out
    out = f"{tempfile.mkdtemp(prefix='staylake-cli-')}/top_cities"
    main(["top_cities", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_rejects_unknown_job(sf001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001])
