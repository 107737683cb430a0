"""Tests for secret scanning against Python regexes and brute-force sliding window entropy.

All keys, tokens and passwords in this module are synthetic test data.
"""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from takerflow.llm.secret_scan import find_high_entropy_spans, scan_secrets
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    with_conflicting_columns,
)

SAMPLE_SECRET = "q7Zr2LmX9vTb4KcW1nHy8PdF5sJg3AeU"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_expected_pattern_spans(text: str) -> list[tuple]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def find_expected_entropy_spans(
    text: str, window_size: int, min_entropy: float
) -> list[tuple]:
    spans = []
    for start in range(len(text) - window_size + 1):
        probabilities = [
            n / window_size for n in Counter(text[start : start + window_size]).values()
        ]
        if -sum(p * math.log2(p) for p in probabilities) >= min_entropy:
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + window_size))
    return spans


def run_entropy_scan(spark, texts: list[str], **options) -> list[list[str]]:
    rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [r.text[s.start : s.end] for s in r.secrets if s.kind == "entropy"]
        for r in rows
    ]


def test_pattern_spans_are_sorted_and_use_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "apikey",
            "ſecret",
            "=",
            ": ",
            '"',
            " ",
            "\n",
            "😀",
            "é",
        ),
        *("abcde", "AKIA", "AKIA" + "Q" * 15, "7", "0a1b2c3d4e5f", "f" * 23),
    ]
    docs = [
        (i, "".join(rng.choices(fragments, k=80))) for i in range(150)
    ] + make_edge_case_docs()
    docs += [(200, "token: token: abcdef"), (201, "😀 secret=abcdef " * 20_000)]
    rows = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, docs))
    ).collect()
    actual = [
        (r.doc_id, [tuple(s) for s in r.secrets if s.kind != "entropy"]) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (i, find_expected_pattern_spans(text or "")) for i, text in docs
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    alphabets = ["ab", "abcdef", string.ascii_letters, "9+/_=-"]
    texts = [
        "".join("".join(rng.choices(rng.choice(alphabets), k=15)) for _ in range(8))
        for _ in range(100)
    ]
    spans_col = find_high_entropy_spans(F.col("text"), 12, F.lit(2.7))
    for text, spans in (
        create_documents_df(spark, enumerate(texts)).select("text", spans_col).collect()
    ):
        assert list(map(tuple, spans)) == find_expected_entropy_spans(text, 12, 2.7)


def test_detects_full_random_keys_with_high_recall_for_each_charset(spark):
    rng = random.Random(3)
    for letters in ("abcdef", string.ascii_uppercase, string.ascii_letters + "+/"):
        keys = ["".join(rng.choices(string.digits + letters, k=40)) for _ in range(200)]
        detected = run_entropy_scan(spark, [f"é {key}, ok" for key in keys])
        assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 194


def test_detects_key_inside_long_low_entropy_string(spark):
    ((span,),) = run_entropy_scan(spark, ["A" * 50_000 + SAMPLE_SECRET + "A" * 500])
    assert SAMPLE_SECRET in span and len(span) < len(SAMPLE_SECRET) + 16


def test_ignores_benign_and_allowlisted_strings(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen 31415926535897932384626433832795",
        "AbstractSingletonProxyFactoryBean /usr/local/lib/python3/site-packages/numpy",
        "how-to-bake-25-quick-vegan-muffins-for-your-kids aaaaaaaaaaaaaaaaaaaaaaaaaaa1",
        f"3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e3f4a59 sha384-{SAMPLE_SECRET} {SAMPLE_SECRET}EXAMPLE",
        string.ascii_letters + string.digits,
    ]
    assert run_entropy_scan(spark, texts) == [[]] * len(texts)
    assert run_entropy_scan(
        spark, [SAMPLE_SECRET, SAMPLE_SECRET[::-1]], allowed=[f"^{SAMPLE_SECRET}$"]
    ) == [[], [SAMPLE_SECRET[::-1]]]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
