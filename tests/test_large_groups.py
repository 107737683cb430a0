"""Tests that skew-resistant operators give exact results and split large groups across tasks."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from takerflow.operators import joins, ordering, paging
from takerflow.operators.components import connected_components
from takerflow.operators.gaps import find_gaps
from takerflow.operators.numbering import number_rows
from takerflow.operators.paging import fetch_pages
from takerflow.workspace import materialize
from tests.rows import collect_row_counts, collect_rows

# Skewed (key, at, id, weight) rows: half share a hot key, and half of those also share a time.
_random = Random(3)
ROWS = [
    (
        "hot" if n % 2 else f"key{n % 14}",
        50 if n % 4 == 1 else _random.randrange(999),
        n,
        n % 7,
    )
    for n in range(4000)
]
GROUPS = {
    key: sorted(row for row in ROWS if row[0] == key)
    for key in {row[0] for row in ROWS}
}


@pytest.fixture(scope="module")
def rows(uncoalesced):
    df = uncoalesced.createDataFrame(ROWS, "key string, at long, id long, weight long")
    return materialize(df.repartition(8, "id"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)


def max_partition_share(df, group_col=None):
    """Return the largest fraction of rows in one partition, or in one ``group_col`` group."""
    row_counts = collect_row_counts(
        df.select(F.spark_partition_id() if group_col is None else F.hash(group_col))
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, either_join, how):
    lookup_df = rows.filter("key != 'key0'").groupBy("key").count()
    assert collect_row_counts(
        joins.lookup_join(rows, lookup_df, ["key"], how)
    ) == collect_row_counts(rows.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(rows, either_join):
    joined_df = joins.lookup_join(rows, rows.groupBy("key").count(), ["key"])
    assert max_partition_share(materialize(joined_df).filter("key = 'hot'")) <= 0.5


def test_summary_join_spreads_unmatched_hot_key_across_partitions(rows, either_join):
    summary_df = rows.groupBy("key").agg(F.count("*").alias("row_count"))
    is_small_group = F.col("row_count") < 1000
    joined_df = materialize(
        joins.join_summary(rows, summary_df, ["key"], where=is_small_group, how="left")
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        rows.join(summary_df.filter(is_small_group), "key", "left")
    )
    assert max_partition_share(joined_df.filter("key = 'hot'")) <= 0.5


def test_gaps_are_found_within_and_between_bitmaps(spark, either_join):
    numbers = [-(2**63), -65, -64, -1, 0, *range(60, 200), 255, 257, 319, 2**63 - 1]
    df = spark.createDataFrame(
        [("a", n) for n in numbers * 2] + [("b", 7)], ["key", "number"]
    )
    expected = [
        ("a", low + 1, high - 1) for low, high in pairwise(numbers) if high - low > 1
    ]
    assert (
        sorted(collect_rows(find_gaps(df, ["key"]), "key", "first", "last")) == expected
    )


def test_row_numbers_match_sort_order_within_each_group(rows, either_join):
    numbered_df = number_rows(rows, ["key"], ["at", "id"])
    expected = [
        (*row, n) for key in sorted(GROUPS) for n, row in enumerate(GROUPS[key], 1)
    ]
    assert collect_rows(numbered_df) == expected
    assert max_partition_share(numbered_df) < 0.2


def test_quantile_blocks_split_single_skewed_value(rows):
    bucketed_df = ordering.with_quantile_blocks(rows, "at", tie=F.shiftright("id", 8))
    assert max_partition_share(bucketed_df, ordering.BLOCK) < 0.1


def test_running_totals_carry_across_blocks(rows):
    bucketed_df = ordering.with_quantile_blocks(rows, "at", tie=F.shiftright("id", 8))
    sums_df = ordering.with_running_sums(
        bucketed_df, ["key"], ["at", "id"], {"sum": F.col("weight")}
    )
    lag_exprs = {"previous": F.struct("at", "id")}
    lags_df = ordering.with_running_maxima(
        bucketed_df, ["key"], ["at", "id"], lag_exprs, inclusive=False
    )
    expected_sums, expected_lags = {}, {}
    for group in GROUPS.values():
        _, _, ids, weights = zip(*group, strict=True)
        expected_sums |= zip(ids, accumulate(weights), strict=True)
        expected_lags |= {row_id: prev_id for prev_id, row_id in pairwise((None, *ids))}
    assert dict(collect_rows(sums_df, "id", "sum")) == expected_sums
    assert (
        dict(collect_rows(lags_df, "id", F.col("previous.id").alias("before")))
        == expected_lags
    )


def test_exact_quantiles_match_sorted_values(rows):
    counts_df = rows.withColumn("count", F.col("weight") + 1)
    quantiles_df = ordering.exact_quantiles(
        counts_df, ["key"], "at", lambda n: [F.lit(1), F.lit(277), n]
    )
    expected = Counter()
    for key, group in GROUPS.items():
        values = [at for _, at, _, weight in group for _ in range(weight + 1)]
        expected.update((key, rank, values[rank - 1]) for rank in (1, 277, len(values)))
    assert collect_row_counts(quantiles_df) == expected


def create_requests_df(spark, requests):
    schema = "request_id long, key string, first long, last long, skip int, take int"
    return spark.createDataFrame(requests, f"{schema}, newest_first boolean")


def test_pages_match_slices_of_sorted_rows(rows, either_join):
    choice = Random(5).choice
    bounds = (None, 0, 49, 50, 51, 500, 2000)
    options = (
        ("hot", "key2", "absent"),
        bounds,
        bounds,
        (0, 1, 40, 5000),
        (1, 32, 100),
        (False, True),
    )
    requests = [(n, *map(choice, options)) for n in range(300)]
    expected = Counter()
    for request_id, key, first, last, offset, limit, newest_first in requests:
        times = range(first or 0, 1000 if last is None else last + 1)
        ids = [row[2] for row in GROUPS.get(key, []) if row[1] in times]
        page = (ids[::-1] if newest_first else ids)[offset : offset + limit]
        expected.update((request_id, n, row_id) for n, row_id in enumerate(page, 1))
    pages_df = fetch_pages(
        rows, create_requests_df(rows.sparkSession, requests), ["key"], ["id"], 25
    )
    assert collect_row_counts(pages_df, "request_id", "row_no", "id") == expected


def test_requests_for_same_page_are_spread_across_partitions(rows, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    requests = [(n, "hot", None, None, 0, 1, True) for n in range(2000)]
    pages_df = fetch_pages(
        rows, create_requests_df(rows.sparkSession, requests), ["key"], ["id"], 25
    )
    assert max_partition_share(pages_df) <= 0.5


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(7).sample(range(100, 600), 500)
    star = [(1000, node) for node in range(900, 1100)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, (-2, -1), (-1, -2)], "a long, b long"
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(900, 1100), 900)
        | {-2: -2, -1: -2}
    )
    assert dict(collect_rows(connected_components(edges_df))) == expected


def test_pagination_prunes_unneeded_history_before_sorting(spark, monkeypatch):
    sort_evenly = paging.sort_evenly
    sorted_row_counts = []

    def sort_spy(*args, **kwargs):
        sorted_df = sort_evenly(*args, **kwargs)
        sorted_row_counts.append(sorted_df.count())
        return sorted_df

    monkeypatch.setattr(paging, "sort_evenly", sort_spy)
    requests_df = create_requests_df(spark, [(1, "hot", None, None, 5, 20, True)])
    for n_days in (5, 370):
        unique_df = spark.range(-10 * n_days, 0).selectExpr(
            "'hot' AS key", "id AS at", "id"
        )
        duplicates_df = spark.range(1000).selectExpr("'hot'", "-1L", "-1L")
        history_df = unique_df.union(duplicates_df)
        page_df = fetch_pages(
            history_df, requests_df, ["key"], ["id"], 10, lambda df: df.distinct()
        )
        assert sorted(collect_rows(page_df, "row_no", "id")) == [
            (n, -5 - n) for n in range(1, 21)
        ]
    assert sorted_row_counts == [32, 32]
