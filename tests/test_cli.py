from datetime import date
from decimal import Decimal

import pytest

from lendframe import DayCount, Policy, cli
from lendframe.jobs import find_jobs
from lendframe.streaming.runner import TriggerConfig
from tests.support.tables import multiset, book, day, loan


def parse_job_arguments(command):
    return cli.build_job_kwargs(cli.build_parser().parse_args(command.split()))


def test_cli_options_map_to_job_kwargs():
    command = "stream_return_fines in --today 2022-01-31 --daily-fine 0.25 --files-per-batch 2"
    policy = Policy(
        date(2022, 1, 31), daily_fine=Decimal("0.25"), day_count=DayCount.ELAPSED
    )
    assert parse_job_arguments(command) == {
        "output_dir": None,
        "policy": policy,
        "pace": TriggerConfig(None, 2),
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_result_can_be_printed_or_saved(spark, library, tmp_path, capsys):
    data_dir = library(
        books=[book(1)], loans=[loan(1), loan(2, loan_date=day(-500))]
    ).root
    cli.main(["loans_by_genre", data_dir])
    assert "Saga" in capsys.readouterr().out

    cli.main(
        [
            "loans_by_genre",
            data_dir,
            "--since",
            "2000-01-01",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert multiset(spark.read.parquet(f"{tmp_path}/report")) == multiset([("Saga", 2)])
