"""Tests for table commits, upserts and the response archive."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from takerflow.jobs.loading import merge_staged_loads
from takerflow.jobs.maintenance import compact, compact_and_report
from takerflow.sources import bar_store, upserts
from takerflow.sources.bar_store import BarStore
from takerflow.sources.committed import (
    CommittedTable,
    insert_missing_rows,
    overwrite_table,
)
from takerflow.sources.payloads import archive_polls, scan_archive, scan_landed_bodies
from takerflow.sources.upserts import UpsertTable
from tests.rows import (
    collect_row_counts,
    make_bar,
    create_input_df,
    utc_time,
    make_poll,
    collect_rows,
    create_stored_bars_df,
    kst_time,
)

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)


def create_keyed_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int, day_kst date")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path)
    overwrite_table(spark.range(3), path)
    failing_df = spark.range(0, 80, numPartitions=8).filter(
        F.assert_true(F.col("id") != 79).isNull()
    )
    with pytest.raises(PySparkException):
        overwrite_table(failing_df, path)
    assert sorted(collect_rows(CommittedTable(spark, path).read())) == [
        (0,),
        (1,),
        (2,),
    ]


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    df = spark.range(1)
    first_writer, second_writer = (
        CommittedTable.open_or_create(spark, str(tmp_path), df.schema) for _ in "ab"
    )
    first_writer.append(df)
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert collect_rows(CommittedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CommittedTable(spark, str(tmp_path))


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshot(
    spark, tmp_path
):
    df = create_keyed_df(spark, ("a", 1, MONDAY), ("b", 2, TUESDAY))
    table = CommittedTable.open_or_create(spark, str(tmp_path), df.schema, ["day_kst"])
    table.append(df)
    snapshot_df = table.read()
    table.replace(create_keyed_df(spark, ("c", 3, TUESDAY)), partitions=())
    assert sorted(collect_rows(table.read())) == [("a", 1, MONDAY), ("c", 3, TUESDAY)]
    assert collect_row_counts(snapshot_df) == collect_row_counts(df)
    [unreferenced_dir] = table.unused_folders()
    assert unreferenced_dir.endswith(f"day_kst={TUESDAY}")


def test_insert_missing_rows_adds_only_new_keys(spark, tmp_path):
    insert_missing_rows(
        create_keyed_df(spark, ("a", 1, MONDAY), ("a", 1, MONDAY)),
        str(tmp_path),
        ["key"],
    )
    insert_missing_rows(
        create_keyed_df(spark, ("a", 9, MONDAY), ("b", 2, MONDAY)),
        str(tmp_path),
        ["key"],
    )
    result_df = CommittedTable(spark, str(tmp_path)).read()
    assert sorted(collect_rows(result_df, "key", "value")) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
    ]


def test_upserts_update_and_delete_keys_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "UPSERTS_PER_FOLD", 3)

    def create_changes_df(*rows):
        return create_keyed_df(spark, *rows).withColumn(
            "withdrawn", F.col("value").eqNullSafe(0)
        )

    table = UpsertTable.like(create_changes_df(), str(tmp_path), ["key"])
    table.upsert(
        create_changes_df(("a", 1, MONDAY), ("b", 2, MONDAY), ("c", 3, TUESDAY))
    )
    table.upsert(create_changes_df(("a", None, MONDAY), ("b", 0, MONDAY)))
    assert dict(collect_rows(table.read())) == {"a": None, "c": 3}
    table.upsert(create_changes_df(("d", 4, MONDAY)), {"step": 3})
    table = UpsertTable(spark, str(tmp_path))
    assert dict(collect_rows(table.read())) == {"a": None, "c": 3, "d": 4}
    assert table.progress == {"step": 3}
    assert len(table.read().inputFiles()) == 2


def test_compaction_and_merge_do_not_rewrite_unchanged_compacted_partitions(
    spark, tmp_path
):
    store = BarStore(spark, str(tmp_path / "bars"))
    store.append(
        create_stored_bars_df(
            spark, [make_bar(minute, 1, 1) for minute in (-1, -1, 0, 1440)]
        )
    )
    compact(store)
    [first_day_file] = (
        file for file in store.read().inputFiles() if "2024-02-29" in file
    )

    store.append(create_stored_bars_df(spark, [make_bar(0, 2, 2, loaded=1)]))
    report = collect_rows(compact_and_report(store), "minute_kst", "removed_rows")
    assert sorted(report) == [(kst_time(-1), 0), (kst_time(0), 1), (kst_time(1440), 0)]

    staged_load = make_bar(0, 3, 3) | {
        "load_id": 1,
        "minute_text": str(kst_time(1440)),
        "loaded_at": utc_time(1),
    }
    exchange_dim_df = create_input_df(
        spark, "dim_exch", [{"exchange_id": 3, "exchange_name": "bybit"}]
    )
    merge_args = (
        create_input_df(spark, "bar_loads", [staged_load]),
        exchange_dim_df,
        store,
        str(tmp_path / "refused"),
    )
    outcomes = collect_rows(
        merge_staged_loads(*merge_args).orderBy("minute_kst"), "outcome"
    )
    assert outcomes == [("kept",), ("kept",), ("updated",)]

    files = store.read().inputFiles()
    merge_staged_loads(*merge_args)
    assert first_day_file in files and store.read().inputFiles() == files
    assert sorted(collect_rows(store.read(), "taker_buy_volume")) == [(1,), (2,), (3,)]


def test_receipt_compaction_preserves_processed_load_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bar_store, "MOST_RECEIPT_FOLDERS", 2)
    loads_df = create_stored_bars_df(spark, [make_bar(n, 1, 1) for n in range(4)])
    loads_df = loads_df.withColumn("load_id", F.minute("minute_kst").cast("bigint"))
    store = BarStore(spark, str(tmp_path))
    for load_id in range(3):
        store.append_loads(loads_df.filter(F.col("load_id") == load_id), "load_id")
    assert collect_rows(store.not_yet_loaded(loads_df, "load_id"), "load_id") == [(3,)]


def test_archive_deduplicates_polls_and_preserves_raw_values(spark, tmp_path):
    names = ["bybit", "Bybit", "bybit ", "", "a/b=%20", "ｂybit", "x" * 300]
    bodies = [None, "", " [\r\n] ", "\x00é…", "[]", "{", "\ufeff"]
    polls = [make_poll(n, name, bodies[n], symbol=name) for n, name in enumerate(names)]
    path = str(tmp_path)
    archive_polls(create_input_df(spark, "payloads", polls[:4] * 2), path)
    archive_polls(create_input_df(spark, "payloads", polls), path)
    assert collect_row_counts(scan_archive(spark, path)) == collect_row_counts(
        create_input_df(spark, "payloads", polls)
    )
    assert collect_rows(scan_archive(spark, path, "bybit ", "bybit "), "poll_id") == [
        (2,)
    ]


def test_landed_files_are_read_as_polls(spark, tmp_path):
    partition_dir = tmp_path / "exchange_name=bybit/symbol=1000/run_id=4"
    partition_dir.mkdir(parents=True)
    (partition_dir / "17.json").write_text('{"result":\n[]}')
    (partition_dir / "18.json.partial").write_text("{")
    polls_df = scan_landed_bodies(spark, str(tmp_path)).drop("polled_at")
    assert collect_rows(polls_df) == [(17, 4, "bybit", "1000", '{"result":\n[]}')]
