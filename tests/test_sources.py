from __future__ import annotations

import hashlib
import math
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from matinee.jobs.monitoring import export_gauges
from matinee.operators.interactions import normalize_interactions, genre_list
from matinee.operators.log_records import parse_records
from matinee.runtime import scratch, storage
from matinee.sources import digests, logs, topic
from matinee.sources.bronze import Bronze, latest_files, sample_files
from matinee.sources.interactions import read_interactions
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.metric_store import GAUGE_SCHEMA, MetricStore
from matinee.sources.replaced_table import current_data_path, replace_table
from tests.builders import (
    time_at,
    make_df,
    single_row,
    rows_of,
    make_watch_events,
    write_bronze,
    write_parquet_file,
)


def write_topic_file(tmp_path, payloads):
    rows = [
        (10 * i, time_at(), f"2025-04-03T00:00,7,{payload}")
        for i, payload in enumerate(payloads)
    ]
    return write_parquet_file(
        tmp_path / "topic.parquet", topic.TOPIC_SCHEMA, rows[::-1]
    )


def test_kafka_records_are_converted_to_topic_rows(spark):
    assert (
        topic.kafka_options("kafka://a:1,b:2/activity")["kafka.bootstrap.servers"]
        == "a:1,b:2"
    )
    with pytest.raises(ValueError, match="topic"):
        topic.kafka_options("kafka://a:1")
    messages_df = make_df(
        spark,
        "offset bigint, timestamp timestamp, value binary",
        [(3, time_at(), b"a\xffb")],
    )
    assert rows_of(topic.from_kafka(messages_df)) == [
        (3, time_at(), "a\N{REPLACEMENT CHARACTER}b")
    ]


def test_file_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    files_df = spark.range(11_000).selectExpr("lpad(id, 5, '0') AS path")
    names = rows_of(files_df)
    sampled = rows_of(sample_files(files_df))
    assert rows_of(sample_files(files_df.filter("path < '00100'"))) == names[:100]
    assert (len(sampled), sample_files(files_df.filter("path < '00110'")).count()) == (
        3300,
        33,
    )
    assert (
        sampled
        == rows_of(sample_files(files_df.repartition(3)))
        != rows_of(sample_files(files_df, seed=1))
    )
    assert all(
        230 < count < 370 for count in Counter(name[:2] for (name,) in sampled).values()
    )
    assert [rows_of(latest_files(files_df, n)) for n in (2, 0, 20_000)] == [
        names[-2:],
        [],
        names,
    ]


def test_kafka_options_set_trigger_thresholds_and_starting_offsets():
    assert topic.kafka_batching_options(None, 5000, 30) == {
        "minOffsetsPerTrigger": "5000",
        "maxTriggerDelay": "30000ms",
    }
    assert topic.kafka_batching_options(100, None, None) == {
        "maxOffsetsPerTrigger": "100"
    }
    starting_offsets = [
        topic.kafka_options("kafka://a:1/t", start)["startingOffsets"]
        for start in ({}, "latest", {"0": 7})
    ]
    assert starting_offsets == ["earliest", "latest", '{"t": {"0": 7}}']


def test_replace_table_keeps_previous_data_after_failed_write(spark, tmp_path):
    path = str(tmp_path / "my [table]")
    for n_rows in (1, 2, 3):
        replace_table(spark.range(n_rows), path)
        with pytest.raises(Exception, match="disk full"):
            replace_table(
                spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id"),
                path,
            )
        assert len(pq.read_table(current_data_path(spark, path))) == n_rows
    assert len(storage.children(spark, path)) == 2


def test_small_upserts_do_not_compact_large_keyed_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("matinee.sources.keyed_table._SMALLEST_VERSION_BYTES", 0)

    def upsert_and_count_superseded(n_rows):
        table = KeyedTable(
            spark, str(tmp_path), "id bigint, value bigint", ["id"], compact_after=2
        )
        table.upsert(spark.range(n_rows).selectExpr("id", "xxhash64(id) AS value"))
        return len(table.superseded())

    assert list(map(upsert_and_count_superseded, [20_000, 1, 1, 1, 15_000, 1])) == [
        0,
        0,
        0,
        0,
        0,
        5,
    ]


def test_bronze_read_opens_only_selected_files(spark, tmp_path):
    bronze_dir = tmp_path / "100% of it"
    write_bronze(bronze_dir, "b", watch=make_watch_events("7", "a", 2))
    # Deliberately write a corrupt Parquet file.
    (bronze_dir / "watch_events" / "a.parquet").write_bytes(b"not Parquet")
    bronze = Bronze(spark, str(bronze_dir))
    assert bronze.read("watch", latest_files(bronze.files("watch"), 1)).count() == 2


def test_read_log_reads_json_lines_and_treats_missing_log_as_empty(spark, tmp_path):
    # Synthetic log lines, two of which are deliberately malformed.
    (tmp_path / "ab.jsonl").write_text(
        '{"user_id":"\\u00e9","timestamp":"2025-04-03T00:00:00"}\n{"user\n\n{}\n'
    )
    parsed_df = parse_records(
        logs.read_log(spark, str(tmp_path), "ab"), "user_id", "timestamp"
    )
    assert rows_of(parsed_df, "line_id", "user_id", "timestamp") == [
        (0, "é", time_at()),
        (3, None, None),
    ]
    assert logs.read_log(spark, str(tmp_path / "absent"), "ab").isEmpty()
    with pytest.raises(FileNotFoundError):
        logs.read_log(spark, str(tmp_path / "absent"), "ab", required=True)


def test_read_interactions_requires_existing_path_and_id_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_interactions(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="movie_id"):
        read_interactions(
            spark,
            write_parquet_file(tmp_path / "rows.parquet", "user_id string", [("7",)]),
        )


def test_interactions_are_normalized_to_canonical_schema(spark):
    schema = "user_id int, movie_id int, timestamp timestamp_ntz, rating string, runtime double, genres array<string>"
    df = normalize_interactions(
        make_df(
            spark,
            schema,
            [(7, 8, time_at().replace(tzinfo=None), "bad", math.nan, [" A", None, ""])],
        )
    )
    actual = single_row(df.withColumn("genres", genre_list(df)))
    assert {name: value for name, value in actual.items() if value is not None} == {
        "user_id": "7",
        "movie_id": "8",
        "ts": time_at(),
        "genres": ["A"],
    }


def test_keyed_table_upsert_is_idempotent_per_version_and_compacts(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    expected = {}
    assert table.read().isEmpty()
    for version in range(6):
        previous_snapshot = dict(expected)
        expected |= {"always": version, f"new{version}": version}
        table.upsert(
            make_df(spark, schema, [("always", version), (f"new{version}", version)]),
            version,
        )
    table.upsert(make_df(spark, schema, [("always", -1)]), 5)
    assert dict(rows_of(table.read())) == expected
    assert dict(rows_of(table.read(before=5))) == previous_snapshot
    assert rows_of(
        table.read(matching=make_df(spark, "key string", [("always",)]))
    ) == [("always", 5)]
    assert len(list(tmp_path.iterdir())) < 6


def test_keyed_table_ignores_uncommitted_version(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    write_parquet_file(
        tmp_path / "v000000000000-changes" / "part.parquet",
        schema,
        [("half-written", 0)],
    )
    assert table.read().isEmpty()
    table.upsert(make_df(spark, schema, [("whole", 1)]))
    assert rows_of(table.read()) == [("whole", 1)]


def test_gauges_are_upserted_by_name_and_labels(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path / "metrics"))
    store.publish(
        make_df(
            spark,
            GAUGE_SCHEMA,
            [("rate", {"a": "1", "b": "2"}, 1.0), ("rate", {"a": 'say "x"'}, 2.0)],
        )
    )
    store.publish(make_df(spark, GAUGE_SCHEMA, [("rate", {"b": "2", "a": "1"}, 3.0)]))
    export_gauges(spark, str(tmp_path / "metrics"), str(tmp_path / "gauges.prom"))
    assert (
        tmp_path / "gauges.prom"
    ).read_text() == 'rate{a="1",b="2"} 3.0\nrate{a="say \\"x\\""} 2.0\n'


def test_write_json_produces_strict_json(spark, tmp_path):
    path = str(tmp_path / "deep" / "report.json")
    storage.write_json(
        spark, path, {"day": date(2025, 4, 3), "errors": (math.nan, 1.5), "name": "é"}
    )
    assert storage.read_json(spark, path) == {
        "day": "2025-04-03",
        "errors": [None, 1.5],
        "name": "é",
    }
    assert storage.is_same_path(spark, path, Path(path).as_uri())


def test_file_digests_match_sha256_for_small_and_large_files(spark, tmp_path):
    contents = {"a small one.bin": b"a" * 10, "a tall one.bin.gz": b"b" * 1000}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    digests_df = digests.file_digests(spark, str(tmp_path), in_memory_bytes=100)
    expected = [
        f"sha256:{hashlib.sha256(content).hexdigest()}" for content in contents.values()
    ]
    assert [digest for _, digest in rows_of(digests_df)] == expected
    assert (
        digests.combined_digest(digests_df.filter("uri LIKE '%small one%'"))
        == expected[0]
    )
    original_digest = digests.combined_digest(digests_df)
    assert original_digest == digests.combined_digest(
        digests.file_digests(spark, str(tmp_path))
    )
    (tmp_path / "a small one.bin").write_bytes(b"c" * 10)
    assert original_digest != digests.combined_digest(
        digests.file_digests(spark, str(tmp_path))
    )


def test_rolling_checkpoint_uses_checkpoint_dir_and_keeps_only_latest_state(spark):
    checkpoint = scratch.RollingCheckpoint(spark, "counting")
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.save(df.selectExpr("id + 1 AS id"))
    assert rows_of(df) == [(3,), (4,), (5,)]
    scratch_dir = df.inputFiles()[0].rsplit("/", 2)[0]
    assert storage.is_same_path(
        spark, scratch_dir.rsplit("/", 1)[0], spark.sparkContext.getCheckpointDir()
    )
    assert storage.children(spark, scratch_dir) == ["state-3"]


def test_get_checkpoint_dir_raises_if_unset_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
