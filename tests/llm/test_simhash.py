"""Tests for SimHash clustering against a brute-force pairwise Hamming distance reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from takerflow.llm.golay import bit_masks, fuzzy_keys, find_nearby_codeword_indices
from takerflow.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from takerflow.operators.components import connected_components
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def compute_expected_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63


def brute_force_clusters(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the minimum fingerprint in its connected component."""
    values, cluster_ids = np.array(sorted(fingerprints)), {}
    for start in values.tolist():
        frontier = [] if start in cluster_ids else [start]
        while frontier:
            within_distance = (
                np.bitwise_count((values ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            unvisited = [
                value
                for value in values[within_distance].tolist()
                if value not in cluster_ids
            ]
            cluster_ids |= dict.fromkeys(unvisited, start)
            frontier += unvisited
    return cluster_ids


def make_near_duplicates() -> list[tuple]:
    docs = []
    for seed in range(6):
        words = generate_text(seed, 700).split()
        for step in range(12):
            words[step * 50] = f"edit{step}"
            docs.append((500 - len(docs), " ".join(words)))
    return docs


def test_golay_lookup_returns_one_or_six_codewords():
    sample = np.arange(0, 2**23, 101)
    assert find_nearby_codeword_indices(sample, 0).shape[1] == 1
    assert len(np.unique(find_nearby_codeword_indices(sample, 0))) == 2**12
    assert {
        len(set(row)) for row in find_nearby_codeword_indices(sample, 1).tolist()
    } == {1, 6}


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_distance_share_bucket_key(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = rng.permutation(bit_masks(64, max_distance))[:2100]
    for base_fingerprint in rng.integers(-(2**63), 2**63, 12):
        base_keys = fuzzy_keys(np.array([base_fingerprint]), max_distance)[1]
        row_indices, keys = fuzzy_keys(base_fingerprint ^ flip_masks, max_distance)
        assert len(np.unique(row_indices[np.isin(keys, base_keys)])) == len(flip_masks)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for n_bits, n_members in [(9, 300), (14, 1500), (20, 300), (64, 200)]:
        base_fingerprint, bits = rng.getrandbits(64), rng.sample(range(64), n_bits)
        for _ in range(n_members):
            fingerprints.add(
                (base_fingerprint ^ sum(rng.getrandbits(1) << bit for bit in bits))
                - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        connected_components(
            build_fingerprint_edges(fingerprints_df, max_distance)
        ).collect()
    )
    expected = brute_force_clusters(fingerprints, max_distance)
    assert {value: actual.get(value, value) for value in fingerprints} == expected


def test_clusters_and_deduplicates_near_duplicates_and_edge_case_docs(tiny_batches):
    docs = [
        *make_edge_case_docs(60_000),
        *make_near_duplicates(),
        (1, "One"),
        (2, "one  TWO"),
        (3, "ONE\ntwo"),
    ]
    fingerprints = [compute_expected_simhash(text) for _, text in docs]
    cluster_ids = brute_force_clusters(set(fingerprints), 2)
    doc_ids_by_cluster = defaultdict(list)
    for (doc_id, _), value in zip(docs, fingerprints):
        doc_ids_by_cluster[cluster_ids[value]] += [] if doc_id is None else [doc_id]
    min_doc_ids = {
        cluster_id: min(members, default=None)
        for cluster_id, members in doc_ids_by_cluster.items()
    }
    assert len(min_doc_ids) < len(set(fingerprints)) - 10

    docs_df = with_conflicting_columns(create_documents_df(tiny_batches, docs))
    expected = [
        (doc[0], value, min_doc_ids[cluster_ids[value]])
        for doc, value in zip(docs, fingerprints)
    ]
    assert sort_rows(cluster_by_simhash(docs_df).collect()) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(min_doc_ids.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
