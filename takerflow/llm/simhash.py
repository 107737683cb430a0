"""Near-duplicate document clustering using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so exact duplicates add no matching cost. Distinct fingerprints
are shuffled by fuzzy key, and candidates sharing a key are verified by Hamming distance. Each bucket
emits at most one edge per member instead of all pairs. The connected components are the clusters.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from takerflow.llm.batches import run_starts, rebatch_by_group
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    pack_with_doc_key,
    stored,
    ship_library_to_workers,
    unpack_rows,
)
from takerflow.llm.golay import bit_masks, fuzzy_keys
from takerflow.operators.components import connected_components
from takerflow.workspace import repartition_for_expansion

SEED = 42
FINGERPRINT_BITS = 64
MAX_HAMMING_DISTANCE = 4
SHINGLE_BATCH_SIZE = 50_000


def cluster_by_simhash(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``
    (0 to 4). ``component_id`` is the smallest id in the cluster, or null if all its ids are null.

    Null and empty texts have fingerprint 0, which is matched like any other. Texts are never
    truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    return _assign_components(
        pack_with_doc_key(docs), shingle_words, max_distance
    ).select(
        "doc_id",
        "fingerprint",
        F.nullif("first.doc", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_by_simhash`` cluster, unchanged.

    Null ids sort last. Ties are broken by text hash, then by the remaining columns.
    """
    packed_docs = pack_with_doc_key(docs)
    clusters = _assign_components(packed_docs, shingle_words, max_distance)
    canonical_keys = stored(clusters.select("first.*").distinct())
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    return unpack_rows(
        packed_docs.join(canonical_keys, DOC_KEY, "left_semi")
        .groupBy(*DOC_KEY)
        .agg(canonical_row.alias("row"))
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text_bytes.as_py(), shingle_words) for text_bytes in texts],
            pa.int64(),
        )

    return simhash(or_empty(text).cast("binary"))


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``fingerprint`` edges with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    ship_library_to_workers(fingerprints.sparkSession)
    return (
        repartition_for_expansion(fingerprints.select("fingerprint").distinct())
        .mapInArrow(partial(_emit_keys, max_distance), "key bigint, fingerprint bigint")
        .repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(partial(_link_buckets, max_distance), "member bigint, least bigint")
    )


def _assign_components(
    packed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and fingerprint, with its cluster's smallest document key as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_library_to_workers(packed_docs.sparkSession)
    fingerprints = stored(
        packed_docs.select(
            "row.doc_id",
            *DOC_KEY,
            fingerprint("row.text", shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    members = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        *fingerprints.columns, F.coalesce("component", "fingerprint").alias("group")
    )
    members = stored(members)
    canonical_keys = stored(
        members.groupBy("group").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    return members.join(canonical_keys, "group")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def _emit_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        fingerprints = batch["fingerprint"].to_numpy()
        rows, keys = fuzzy_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[rows]})


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each fingerprint to the smallest one in its bucket-local component."""
    for batch in rebatch_by_group(batches, "key"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            batch["key"].to_numpy(), fingerprints, max_distance
        ):
            roots = _union_sets(roots, left, right)
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {
                "member": fingerprints[is_non_root],
                "least": fingerprints[roots[is_non_root]],
            }
        )


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket row index pairs within ``max_distance``, at most one match per row at a time.

    A key fixes most bits, so bucket size is bounded regardless of corpus size. If a bucket has more
    members than a fingerprint has possible neighbours, binary search replaces pairwise comparison.
    """
    flip_masks = bit_masks(FINGERPRINT_BITS, max_distance)[1:]
    starts = run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    is_large = sizes > len(flip_masks) + 1

    for start, size in zip(starts[is_large], sizes[is_large]):
        members = fingerprints[start : start + size]
        varying_bits = np.bitwise_or.reduce(members ^ members[0])
        for mask in flip_masks[flip_masks & ~varying_bits == 0]:
            positions = np.searchsorted(members, members ^ mask) % size
            matches = np.flatnonzero(members[positions] == members ^ mask)
            yield start + matches, start + positions[matches]

    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(~is_large, sizes))
    for lag in range(1, sizes[~is_large].max(initial=0)):
        rows = rows[rows + lag < ends[rows]]
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
        )
        matched_rows = rows[distances <= max_distance]
        yield matched_rows, matched_rows + lag


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return the updated ``roots`` (smallest index in each set)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
