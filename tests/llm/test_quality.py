"""Tests for the quality rules against hand-computed cases and a pure Python reference."""

import re
from collections import Counter

from takerflow.llm.quality import STATISTICS, apply_quality_rules
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def compute_expected_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_docs(spark):
    docs = [
        *make_edge_case_docs(),
        (1, "a a a a"),
        (2, "a a a"),
        (3, "a b c x a b c\n\n\na b c x a b c\n a\na \n#*$%&|<>@"),
        (4, "a\r\na\r\na"),
        (5, "\n".join(["same line"] * 20_000)),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, docs))
    )
    rows = result_df.select("doc_id", "text", *STATISTICS).collect()
    assert sort_rows(rows) == sort_rows(
        (*doc, *compute_expected_stats(doc[1])) for doc in docs
    )
    assert result_df.first()["a.b"] == {1: 2}


def test_base_rules_at_thresholds(spark):
    def make_repetitive_text(n_repeated: int) -> str:
        repeated_words = [f"r{chr(97 + i)}" for i in range(n_repeated)]
        unique_words = [f"s{chr(0x430 + i)}" for i in range(100 - 2 * n_repeated)]
        return " ".join(repeated_words + unique_words + repeated_words)

    docs = [
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, make_repetitive_text(25)),
        (4, make_repetitive_text(26)),
        (5, None),
    ]
    rows = (
        apply_quality_rules(create_documents_df(spark, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True, True]
    assert [row.kept for row in rows] == [False, True, True, False, False]


def test_removes_boilerplate_by_per_host_document_frequency(uncoalesced):
    def make_page(doc_id: int, host: str | None) -> tuple:
        footer = [
            "© 2023  The Shop",
            "(2024) the shop!",
            "1 THE SHOP",
            "- 7, the shop",
        ][doc_id % 4]
        return doc_id, f"{generate_text(doc_id, 60)}\n-----\n{footer}", host

    hosts = ["four"] * 4 + [None] * 4 + ["three"] * 3
    docs = [make_page(doc_id, host) for doc_id, host in enumerate(hosts)]
    duplicate_docs = [(doc_id, docs[-1][1], "three") for doc_id in range(20, 30)]
    rows = (
        apply_quality_rules(create_documents_df(uncoalesced, docs + duplicate_docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_boilerplate_lines for row in rows] == [1] * 8 + [0] * 13
    assert (rows[0].text, rows[0].n_boilerplate_words) == (
        f"{generate_text(0, 60)}\n-----",
        4,
    )
    assert all(row.kept for row in rows)


def test_boilerplate_must_exceed_max_line_share(spark):
    footers = ["rare"] * 4 + ["less rare"] * 5 + [""] * 31
    docs = [(i, f"{generate_text(i, 3)}\n{footer}") for i, footer in enumerate(footers)]
    rows = apply_quality_rules(
        create_documents_df(spark, docs), max_line_share=0.1
    ).collect()
    assert sorted(row.doc_id for row in rows if row.n_boilerplate_lines) == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_rejects_documents_that_are_more_than_half_boilerplate(spark):
    docs = [
        (n_words, f"{generate_text('menu', 60)}\n{generate_text(n_words, n_words)}")
        for n_words in (0, 59, 60, 61)
    ]
    rows = (
        apply_quality_rules(create_documents_df(spark, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [False, False, True, True]
    assert not any(row.base_failed for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
