"""Tests for repeated span removal against a brute-force count of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from takerflow.llm import suffix_dedup
from takerflow.llm.frames import ship_library_to_workers
from takerflow.llm.radix import split_runs_by_anchor, find_duplicate_suffixes
from takerflow.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

TEXTS = st.text("ab\0", min_size=20, max_size=120).map(str.encode)


def sliding_windows(text: bytes, window_size: int) -> list[bytes]:
    return [text[i : i + window_size] for i in range(len(text) - window_size + 1)]


def brute_force_suffix_dedup(docs: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, window_size)
    )
    result = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(sliding_windows(text, window_size)):
            if window_counts[window] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return sort_rows(result)


def run_suffix_dedup(df, **options) -> list[tuple]:
    rows = remove_repeated_spans(df, **options).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


@given(TEXTS, st.integers(1, 20))
def test_find_duplicate_suffixes_returns_repeated_windows_in_sorted_order(text, depth):
    windows = sliding_windows(text, depth)
    duplicate_indices = find_duplicate_suffixes(
        text, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert sorted(duplicate_indices) == [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[i] for i in duplicate_indices] == sorted(
        windows[i] for i in duplicate_indices
    )


@given(TEXTS, st.integers(1, 20), st.integers(0, 19))
def test_identical_windows_share_a_repeated_anchor(text, window_size, size_diff):
    _, n_windows, anchors, anchor_counts = split_runs_by_anchor(
        text, window_size, max(window_size - size_diff, 1)
    )
    anchor_by_window = {}
    for window, anchor in zip(
        sliding_windows(text, window_size), np.repeat(anchors, n_windows), strict=True
    ):
        if window in anchor_by_window:
            assert (
                anchor_by_window[window] == anchor
                and anchor_counts[anchors == anchor].sum() > 1
            )
        anchor_by_window[window] = anchor


def test_matches_brute_force_for_threshold_lengths_self_repeats_and_edge_cases(
    tiny_batches,
):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    long_text = make_edge_case_docs()[-1][1]
    docs = [
        *make_edge_case_docs(),
        *((n, f"{n}{passage[:399]}{n}") for n in (1, 2)),
        *((n, f"{n}{passage[400:800]}{n}") for n in (3, 4)),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "abc" * 40_000),
        (8, f"é{generate_text(8, 90)}é and ©{generate_text(8, 90)}è"),
        (9, long_text[25_000:36_000]),
    ]
    docs_df = with_conflicting_columns(create_documents_df(tiny_batches, docs))
    assert run_suffix_dedup(docs_df) == brute_force_suffix_dedup(docs, 400)


@pytest.mark.parametrize(("size", "bucket_bytes"), [(1, 100), (17, 0), (48, 600)])
def test_splitting_skewed_buckets_preserves_results(spark, size, bucket_bytes):
    rng = random.Random(size)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 70)))

    shared_text = generate_text("shared", 7)
    docs = [
        (
            doc_id,
            generate_noise() + shared_text[: rng.randint(20, 60)] + generate_noise(),
        )
        for doc_id in range(150)
    ]
    result = run_suffix_dedup(
        create_documents_df(spark, docs), min_bytes=size, bucket_bytes=bucket_bytes
    )
    assert result == brute_force_suffix_dedup(docs, size)


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(create_documents_df(spark, [])) == []


def test_splits_buckets_exceeding_per_task_size(spark, monkeypatch):
    original_sort_buckets = suffix_dedup._sort_buckets
    bucket_sizes = []

    def sort_buckets_spy(runs_df, window_size):
        bucket_sizes.extend(
            row["count"] for row in runs_df.groupBy("anchor").count().collect()
        )
        return original_sort_buckets(runs_df, window_size)

    monkeypatch.setattr(suffix_dedup, "_sort_buckets", sort_buckets_spy)
    passage = generate_text("shared", 200)[:300]
    texts = [
        f"{generate_text(n, 40)} {n:04} {passage} {n:04} {generate_text(f'end {n}', 40)}"
        for n in range(2000)
    ]
    docs_df = spark.createDataFrame(
        enumerate([*texts, texts[0]]), "doc_id bigint, text string"
    )
    changed_rows = (
        remove_repeated_spans(docs_df).filter("size(removed_spans) > 0").collect()
    )
    assert sorted((row.doc_id, row.kept_bytes) for row in changed_rows) == [
        (0, b""),
        (2000, b""),
    ]
    assert max(bucket_sizes) < len(texts) / 3


def test_bucket_splitting_adds_no_rows_for_duplicate_docs(spark):
    passage = generate_text("shared", 200)
    texts = [f"{generate_text(n % 5, 40)} {passage}".encode() for n in range(20)]
    docs_df = spark.createDataFrame(
        [((n, 0), text, 1) for n, text in enumerate(texts)],
        "id struct<doc: bigint, digest: bigint>, text binary, copies bigint",
    )
    ship_library_to_workers(spark)
    unsplit_rows, split_rows = (
        sorted(
            suffix_dedup._find_repeated_windows(
                docs_df, 400, [134, 375], bucket_bytes
            ).collect()
        )
        for bucket_bytes in (1 << 20, 1)
    )
    assert unsplit_rows and split_rows == unsplit_rows


def test_materialized_row_count_is_bounded_for_widely_shared_passage(
    narrow, monkeypatch
):
    original_stored = suffix_dedup.stored
    row_counts = []

    def stored_spy(df):
        materialized_df = original_stored(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(suffix_dedup, "stored", stored_spy)
    passage = generate_text("shared", 200)[:700]
    docs = [(n, f"{n:03}{passage}{n:03}") for n in range(200)]
    assert run_suffix_dedup(
        create_documents_df(narrow, docs), bucket_bytes=2000
    ) == brute_force_suffix_dedup(docs, 400)
    assert max(row_counts) < 12 * len(docs)
