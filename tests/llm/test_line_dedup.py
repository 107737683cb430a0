"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from takerflow.llm.line_dedup import dedup_lines, within_edit_distance
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_line_dedup(
    docs: list[tuple[int, str]], max_edits: int, min_words: int
) -> list[tuple]:
    seen_lines, result = [], []
    for doc_id, text in sorted(docs):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            words = split_words(line)
            candidates = [
                other
                for other in seen_lines
                if min(len(words), len(other)) >= min_words
            ]
            if words and words in seen_lines:
                n_exact += 1
            elif any(edit_distance(words, other) <= max_edits for other in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen_lines.append(words)
        result.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return result


def run_line_dedup(df, **options) -> list[tuple]:
    result_df = dedup_lines(df, **options)
    return sort_rows(
        result_df.select("doc_id", "text", "n_exact_lines", "n_near_lines").collect()
    )


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 5), (1, 9), (2, 13)])
def test_dedup_lines_matches_brute_force(uncoalesced, max_edits, longest):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        return rng.choice([" ", "  ", "\t"]).join(
            rng.choices("abc", k=rng.randint(0, longest))
        )

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in rng.sample(range(99), 50)
    ]
    options = {"max_edits": max_edits, "min_words": max_edits + 2}
    expected = sort_rows(brute_force_line_dedup(docs, **options))
    assert run_line_dedup(create_documents_df(uncoalesced, docs), **options) == expected
    assert max_edits == 0 or sum(row[3] for row in expected) > 50


@pytest.mark.parametrize("max_edits", [1, 2])
def test_within_edit_distance_matches_reference(spark, max_edits):
    lines = [list(line) for length in range(5) for line in product("ab", repeat=length)]
    pairs_df = spark.createDataFrame(
        list(product(lines, lines)), "a array<string>, b array<string>"
    )
    for a, b, is_match in pairs_df.select(
        "*", within_edit_distance(F.col("a"), F.col("b"), max_edits)
    ).collect():
        assert is_match == (edit_distance(a, b) <= max_edits), (a, b)


def test_candidate_beyond_max_edits_does_not_mask_near_duplicate(spark):
    docs = [(1, "x a b c d e"), (2, "a b c d e y"), (3, "a b c d e z"), (4, "a b c z")]
    assert [row[3] for row in run_line_dedup(create_documents_df(spark, docs))] == [
        0,
        0,
        1,
        0,
    ]


def test_preserves_edge_case_docs_and_deduplicates_long_lines(spark):
    edge_case_docs = make_edge_case_docs(long_words=100_000)
    duplicate_docs = [
        (906, f"{edge_case_docs[-1][1]} more"),
        (None, generate_text("one id", 90)),
    ]
    result = run_line_dedup(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_docs + duplicate_docs)
        )
    )
    unchanged = [(*doc, 0, 0) for doc in edge_case_docs]
    assert result == sort_rows([*unchanged, (906, "", 0, 1), (None, "", 1, 0)])


def test_keeps_only_first_occurrence_of_templated_line(spark):
    template = F.format_string("this page was seen %d times", "id")
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), template.alias("text")
    )
    assert [
        row.doc_id for row in dedup_lines(docs_df).filter("text != ''").collect()
    ] == [0]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(create_documents_df(spark, [])) == []


def test_min_words_must_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="min_words"):
        dedup_lines(create_documents_df(spark, []), max_edits=2, min_words=2)
