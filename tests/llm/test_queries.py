"""Tests for the queries on the sample corpus against SQL or Python reference implementations."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from takerflow.llm import queries, sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import sort_rows, split_words
from tests.llm.test_packing import split_into_chunks
from tests.llm.test_secret_scan import find_expected_pattern_spans
from tests.llm.test_simhash import compute_expected_simhash, brute_force_clusters
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup


@pytest.fixture(scope="module")
def corpus_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return read_docs(corpus_dir)


def read_docs(data_dir: str) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"]) for row in rows)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.QUALITY_VERDICTS_SQL),
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["quality_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    assert_matches_sql(query(spark, sample_dir), connection, statement)


def test_repeated_spans(spark, corpus_dir, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert sort_rows(queries.repeated_spans(spark, corpus_dir).collect()) == sort_rows(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in brute_force_suffix_dedup(docs, 400)
    )


def test_near_duplicate_groups(spark, corpus_dir, docs):
    fingerprints = {doc_id: compute_expected_simhash(text) for doc_id, text in docs}
    cluster_ids = brute_force_clusters(set(fingerprints.values()), 2)
    min_doc_ids = {
        cluster_ids[fingerprints[doc_id]]: doc_id for doc_id in reversed(fingerprints)
    }
    assert sort_rows(
        queries.near_duplicate_groups(spark, corpus_dir).collect()
    ) == sort_rows(
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[cluster_ids[value]])
        for doc_id, value in fingerprints.items()
    )


def test_packed_sequences(spark, corpus_dir, docs, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (doc_id, start, length, zlib.crc32(ids), n_tokens)
        for doc_id, text in docs
        for _, n_tokens, start, length, ids in split_into_chunks(
            doc_id, tokenizer.encode(text).ids + [1], 2048
        )
    )
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
    assert {row.offset for row in rows} == {0}


def test_secret_spans(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).orderBy("doc_id").collect()
    for (doc_id, text), row in zip(read_docs(sample_dir), rows, strict=True):
        spans = find_expected_pattern_spans(text)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row[:4] == (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode())
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
    assert any(row.n_entropy for row in rows)


def test_document_likelihoods_use_ten_percent_holdout(spark, corpus_dir, docs):
    rows = queries.document_likelihoods(spark, corpus_dir).orderBy("doc_id").collect()
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs]
    n_train_tokens = sum(
        len(split_words(text)) + 1
        for (_, text), is_held_out in zip(docs, held_out)
        if not is_held_out
    )
    assert [(row.held_out, row.train_tokens) for row in rows] == [
        (h, n_train_tokens) for h in held_out
    ]


def test_contaminated_documents_detects_quoted_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        ids, texts, *_ = (
            pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pydict().values()
        )
        return {
            i: " ".join(re.findall(r"\w+", text.lower())) for i, text in zip(ids, texts)
        }

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    exact_matches = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    detected = {
        row[:2] for row in queries.contaminated_documents(spark, sample_dir).collect()
    }
    assert (
        exact_matches
        and exact_matches <= detected
        and len(detected) <= 1.2 * len(exact_matches)
    )


def test_pseudonymisation_replaces_all_emails_phones_and_ips(spark, corpus_dir, docs):
    rows = (
        queries.pseudonymised_documents(spark, corpus_dir).orderBy("doc_id").collect()
    )
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    for (_, text), row in zip(docs, rows, strict=True):
        assert not set(pii_pattern.findall(text)) & set(pii_pattern.findall(row.text))
        assert (row.text != text) == any(row[2:])
    assert any(row.n_email for row in rows)


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.deduplicated_lines, queries.secret_spans],
)
def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, corpus_dir, steps, query
):
    for df in [query(spark, corpus_dir), *steps]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
