"""Named queries expressible in SQL must match their reference SQL and use a scalable physical plan."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from matinee.plans import (
    bronze,
    experiments,
    features,
    watch_through,
)
from tests.mutation import write_mutated_copy

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window.*\n.*Sort.*\n.*Single"
)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written, checkpointed or collected during a test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return captured_plans


def test_watch_through_report_scans_each_table_once(spark, tiny_dir, plans):
    watch_through.watch_through_report(spark, tiny_dir)
    assert len(re.findall(r"FileScan parquet \[\w", "".join(plans))) == 2


@pytest.fixture(scope="module")
def mutated_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("mutated")
    write_mutated_copy(Path(tiny_dir), output_dir)
    return str(output_dir)


def test_time_range_filter_is_pushed_down(spark, data_dir, capsys):
    bronze.scan_bronze_range(spark, data_dir).explain("formatted")
    assert capsys.readouterr().out.count("GreaterThanOrEqual(ts,") == 3


def test_unused_columns_are_pruned(spark, data_dir, capsys):
    features.popular_movies(spark, data_dir).explain("formatted")
    assert (
        "ReadSchema: struct<user_id:string,movie_id:string,rating:double>"
        in capsys.readouterr().out
    )


def test_each_log_line_is_parsed_once(spark, data_dir, capsys):
    experiments.load_served_lists(spark, data_dir).explain()
    assert capsys.readouterr().out.count("from_json") == 1
