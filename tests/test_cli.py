import os

import pytest

from conftest import data_dir
from postlake import cli


def test_every_job_is_reachable_by_name():
    names = set(cli.jobs())
    assert {"daily_engagement", "backfill_silver", "incremental_silver", "account_rank", "search_extract"} <= names
    assert len(names) >= 70


def test_cli_writes_a_result(spark, scratch_dir):
    cli.main(["daily_post_counts", os.path.join(data_dir(), "sf0.001"), "--out", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0


def test_job_parameters_from_text():
    assert cli.parameters(cli.jobs()["export_spread"], ["n=3", "dest=/exports/a=b"]) == {"n": 3, "dest": "/exports/a=b"}
    with pytest.raises(SystemExit):
        cli.parameters(cli.jobs()["export_spread"], ["files=3"])
