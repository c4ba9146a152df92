from __future__ import annotations

import json
from datetime import date

import pytest

from matinee import cli
from matinee.models.hybrid import HybridSettings
from matinee.models.sharded import Sharding
from tests.builders import make_watch_events, write_bronze


def parse_args(*arguments):
    return cli.build_parser().parse_args(arguments)


def test_arguments_are_parsed_to_job_parameter_types():
    ingest_args = parse_args(
        "ingest",
        "topic",
        "bronze",
        "--limit",
        "none",
        "--event-types",
        "watch",
        "rating",
    )
    assert (ingest_args.limit, ingest_args.event_types) == (None, ["watch", "rating"])
    weekly_args = parse_args(
        "publish-weekly-watch-through", "bronze", "metrics", "2025-04-11", "--backfill"
    )
    assert (weekly_args.run_date, weekly_args.backfill) == (date(2025, 4, 11), True)
    train_args = parse_args(
        "train",
        *"abcd",
        "--cutoffs",
        "3",
        "--hybrid",
        '{"n_epochs": 5, "sharding": {"min_shards": 2}}',
    )
    assert (train_args.cutoffs, train_args.hybrid) == (
        [3],
        HybridSettings(n_epochs=5, sharding=Sharding(min_shards=2)),
    )


def test_unknown_setting_is_a_usage_error():
    with pytest.raises(SystemExit) as exc_info:
        parse_args("build-silver", "bronze", "silver", "--rules", '{"colour": 1}')
    assert exc_info.value.code == 2


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help_text(job, capsys):
    with pytest.raises(SystemExit):
        parse_args(job.__name__.replace("_", "-"), "--help")
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_prints_report_on_success_and_exits_nonzero_on_failure(
    spark, tmp_path, capsys
):
    bronze_path = write_bronze(
        tmp_path / "bronze", watch=make_watch_events("7", "a", 1)
    )
    assert cli.main(["build-silver", bronze_path, str(tmp_path / "silver")]) == 0
    assert json.loads(capsys.readouterr().out)["rows_removed"] == 1
    assert (
        cli.main(["retrain", *(str(tmp_path / "absent" / name) for name in "abcde")])
        == 1
    )


def test_named_query_runs_from_command_line(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "popular")
    assert (
        cli.main(
            ["run-query", "popular_movies", tiny_dir, "--output-path", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 50
    assert cli.main(["run-query", "unheard_of", tiny_dir]) == 1
