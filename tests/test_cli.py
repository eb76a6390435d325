"""The command line lists the jobs and publishes a job's result."""

import os

from climaledger.__main__ import main
from climaledger.plans.catalog import JOBS
from climaledger.sinks.published import read_dataset


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_publishes_the_result(spark, data_root, tmp_path, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    main(["run", "station_relocations", data_dir, "--out", str(tmp_path)])
    folder = capsys.readouterr().out.strip().splitlines()[-1]
    assert os.path.isdir(folder)
    stored = read_dataset(spark, str(tmp_path), "station_relocations", "parquet")
    assert stored.count() == JOBS["station_relocations"](spark, data_dir).count()
