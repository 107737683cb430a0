"""Tests for physical plans (scans and shuffles) and the location of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from takerflow import workspace
from takerflow.operators.bars import aggregate_archive_by_minute
from takerflow.operators.decode import filter_accepted_trades, decode_records
from takerflow.plans import indicators, stages
from takerflow.serving.newest import answer_request
from takerflow.sources.bar_store import BarStore
from takerflow.sources.tables import read_table
from tests.rows import MIDNIGHT_S, make_bar, create_stored_bars_df


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_single_request_prunes_partitions_and_avoids_shuffle(spark, tmp_path, explain):
    store = BarStore(spark, str(tmp_path)).seed(
        create_stored_bars_df(spark, [make_bar(0, 1, 1)])
    )
    plan = explain(
        answer_request(store.read_with_day(), "bybit", "BTCUSD", MIDNIGHT_S, MIDNIGHT_S)
    )
    assert re.search(r"PartitionFilters: .*day_kst#\d+ >= 2024-03-01.* = bybit", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(minute_kst.*EqualTo\(symbol", plan
    )
    assert (
        count_plan_operators(plan, "TakeOrderedAndProject"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 0)


def test_time_range_filter_prunes_day_partitions(spark, tmp_path, explain):
    BarStore(spark, str(tmp_path / "bars")).seed(
        create_stored_bars_df(spark, [make_bar(0, 1, 1)])
    )
    plan = explain(
        stages.filter_time_range(spark, str(tmp_path), MIDNIGHT_S, MIDNIGHT_S)
    )
    assert re.search(
        r"PartitionFilters: .*day_kst#\d+ >= 2024-03-01.* <= 2024-03-01", plan
    )


def test_exchange_dimension_is_broadcast_without_checkpoint(spark, sample_dir, explain):
    plan = explain(stages.join_exchange_dim(spark, sample_dir))
    assert (
        count_plan_operators(plan, "BroadcastHashJoin"),
        count_plan_operators(plan, "Scan ExistingRDD"),
    ) == (1, 0)


def test_minute_aggregation_prunes_price_column_and_uses_partial_aggregates(
    spark, sample_dir, explain
):
    plan = explain(aggregate_archive_by_minute(read_table(spark, sample_dir, "trades")))
    assert "price" not in plan
    assert "PushedFilters: [In(side, [Buy,Sell])]" in plan
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "HashAggregate"),
    ) == (2, 4)


@pytest.mark.parametrize("stage", [stages.keep_latest, stages.dedup_trades])
def test_deduplication_uses_partial_aggregates_and_one_shuffle(
    spark, sample_dir, explain, stage
):
    plan = explain(stage(spark, sample_dir))
    assert re.search("partial_(min|max)", plan)
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Window"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "report", [indicators.cumulative_volume_delta, indicators.smoothed_taker_volume]
)
def test_running_total_and_block_summaries_share_one_scan(
    spark, sample_dir, explain, report
):
    result_df = report(spark, sample_dir)
    result_df.toArrow()
    assert count_plan_operators(explain(result_df), "ReusedExchange") == 1


def test_filtering_decoded_trades_does_not_reparse_json(spark, sample_dir, explain):
    trades_df = filter_accepted_trades(
        decode_records(read_table(spark, sample_dir, "payloads"))
    )
    plan = explain(trades_df.filter("side = 'Buy'"))
    assert "from_json" in plan
    assert not re.search(r"Condition : .*from_json", plan)
    assert count_plan_operators(plan, "Exchange") == 0


def test_scratch_files_use_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {workspace.CHECKPOINT_SETTING: "hdfs://shared/scratch/"}
    )
    assert workspace.resolve_output_folder(session).startswith(
        "hdfs://shared/scratch/takerflow-"
    )
    assert workspace.resolve_output_folder(session) != workspace.resolve_output_folder(
        session
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)
