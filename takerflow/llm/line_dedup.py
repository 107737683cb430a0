"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

An edit inserts, deletes or substitutes one word. Two lines within ``k`` edits become equal after
deleting at most ``k`` words from each (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). Each line's deletion variants are hashed, the hashes are joined to produce
candidate pairs, and each pair is verified by edit distance.

A line has at least as many variants as words, so two lossless pruning steps skip variant generation
for most lines: exact duplicates are collapsed first, and lines that share none of their ``k + 1``
segments with another line are excluded because they cannot have a near duplicate. Only built-in
Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.expressions import (
    expand_struct,
    indices,
    let,
    lines,
    prefix_scan,
    remove_lines,
    words,
)
from takerflow.llm.frames import (
    DOC_KEY,
    pack_with_doc_key,
    stored,
    materialize_lists,
    unpack_rows,
)
from takerflow.sources.tables import union_all

LINE_KEY = [*DOC_KEY, "line_no"]
WORDS_PER_EDIT = 5


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int | None = None
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` word edits of an earlier line.

    Lines are compared against the original input, so the earlier line may itself be removed. Lines
    are ordered by document id (nulls last), then by text hash for different texts with the same id,
    then by line number. Duplicate rows get the same result.

    Matching is sensitive to case and punctuation but ignores spacing. Blank lines are always kept,
    null and empty texts are unchanged, and lines are never truncated. Empty input returns no rows.

    Args:
        docs: Input documents.
        max_edits: Maximum word-level edit distance. A line of ``n`` words has about
            ``n ** max_edits`` variants.
        min_words: Minimum line length for near-duplicate matching; shorter lines only match exact
            duplicates. The default of five words per edit ensures that matching lines agree in at
            least 80% of their words.

    Returns:
        The input rows with deduplicated ``text`` and the removed line counts ``n_exact_lines`` and
        ``n_near_lines``.
    """
    min_words = max(WORDS_PER_EDIT * max_edits, 1) if min_words is None else min_words
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0, and less than min_words")

    packed_docs = pack_with_doc_key(docs)
    line_hashes = stored(_hash_lines(packed_docs, max_edits, min_words))
    distinct_lines = stored(
        line_hashes.groupBy("content").agg(
            F.min(F.struct(*LINE_KEY)).alias("first"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    repeated_lines = line_hashes.join(
        distinct_lines.filter("copies > 1").select("content", "first"), "content"
    )
    exact_duplicates = repeated_lines.filter(F.struct(*LINE_KEY) != F.col("first"))
    near_duplicates = _find_near_duplicates(
        stored(_find_candidates(packed_docs, distinct_lines)), max_edits
    )
    lines_to_remove = materialize_lists(
        union_all(
            duplicates.select(*DOC_KEY, F.col("line_no").alias(match_type))
            for match_type, duplicates in (
                ("exact", exact_duplicates),
                ("near", near_duplicates),
            )
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("exact").alias("exact"), F.collect_set("near").alias("near"))
    )
    return unpack_rows(
        packed_docs.join(lines_to_remove, DOC_KEY, "left"),
        text=remove_lines(F.col("row.text"), F.concat("exact", "near")),
        n_exact_lines=F.coalesce(F.array_size("exact"), F.lit(0)).cast("bigint"),
        n_near_lines=F.coalesce(F.array_size("near"), F.lit(0)).cast("bigint"),
    )


def within_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two arrays is at most ``max_edits``.

    Tracks the furthest row (position in ``first``) reachable on each diagonal of the edit distance
    matrix with each additional edit (Ukkonen, 1985). Runs in time linear in the array length.
    """

    def extend_match(row: Column, diagonal: Column) -> Column:
        remaining = F.least(F.size(first), F.size(second) - diagonal) - row
        matches = F.transform(
            indices(remaining), lambda i: first[row + i] == second[row + diagonal + i]
        )
        mismatch_pos = F.nullif(F.array_position(matches, False), F.lit(0)).cast("int")
        return F.when(
            row + diagonal >= 0, row + F.coalesce(mismatch_pos - 1, remaining)
        )

    def advance_frontier(frontier: Column, _: Column) -> Column:
        def advance_diagonal(row: Column, i: Column) -> Column:
            next_row = F.greatest(
                row + 1, F.get(frontier, i - 1), F.get(frontier, i + 1) + 1
            )
            return let(next_row, lambda start: extend_match(start, i - max_edits))

        return F.transform(frontier, advance_diagonal)

    null_padding = [F.lit(None).cast("int")] * max_edits
    initial_frontier = F.array(
        *null_padding, extend_match(F.lit(0), F.lit(0)), *null_padding
    )
    frontier = F.aggregate(
        indices(F.lit(max_edits)), initial_frontier, advance_frontier
    )
    furthest_row = F.get(frontier, F.size(second) - F.size(first) + max_edits)
    return F.coalesce(furthest_row >= F.size(first), F.lit(False))


def _hash_lines(packed_docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the line key, 128-bit ``content`` hash and ``segments`` of each non-blank line."""

    def hash_line(line_words: Column) -> Column:
        content_hash = F.when(
            F.size(line_words) > 0, F.unhex(F.md5(F.concat_ws(" ", line_words)))
        )
        segments = _segment_keys(line_words, max_edits, min_words)
        return F.struct(content_hash.alias("content"), segments.alias("segments"))

    return (
        packed_docs.select(
            *DOC_KEY, F.posexplode(lines("row.text")).alias("line_no", "raw")
        )
        .select(*LINE_KEY, expand_struct(let(words("raw"), hash_line)))
        .filter(F.col("content").isNotNull())
    )


def _segment_keys(line_words: Column, max_edits: int, min_words: int) -> Column:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one.

    At least one segment of the shorter line is unaffected by the edits, and its position in the
    longer line can differ only by the shifts enumerated here (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_len = F.size(line_words) - length_diff
        width = F.floor(shorter_len / (max_edits + 1)).cast("int")
        for segment in range(max_edits + 1):
            n_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_after),
                min(segment, length_diff + n_after) + 1,
            ):
                segment_words = F.slice(line_words, segment * width + shift + 1, width)
                keys.append(
                    F.when(
                        shorter_len >= min_words,
                        F.xxhash64(shorter_len, F.lit(segment), segment_words),
                    )
                )
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _find_candidates(packed_docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the text of distinct lines that share a segment, with a ``rank`` in line key order."""
    segments = distinct_lines.select("first.*", F.explode("segments").alias("segment"))
    shared_segments = stored(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    candidate_line_nos = materialize_lists(
        segments.join(shared_segments, "segment", "left_semi")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line_no").alias("line_nos"))
    )

    def select_lines(doc_lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda n: F.struct(n.alias("line_no"), doc_lines[n].alias("raw")),
        )

    return (
        packed_docs.join(candidate_line_nos, DOC_KEY)
        .select(*DOC_KEY, F.inline(let(lines("row.text"), select_lines)))
        .distinct()
        .orderBy(*LINE_KEY)
        .withColumn("rank", F.monotonically_increasing_id())
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of candidates within ``max_edits`` of an earlier candidate.

    Lines that produce the same variant with the same gaps are interchangeable as matches, so the
    join uses only the earliest. This bounds join fan-out even when many lines share a variant.
    """
    candidates = candidates.select(*LINE_KEY, "rank", words("raw").alias("words"))
    variants = stored(_generate_deletion_variants(candidates, max_edits))
    representatives = stored(
        variants.groupBy("variant", F.col("gaps").alias("partner_gaps")).agg(
            F.min("rank").alias("partner")
        )
    )
    n_edits = F.size(F.array_union("gaps", "partner_gaps"))
    candidate_pairs = (
        variants.join(representatives, "variant")
        .filter((F.col("partner") < F.col("rank")) & (n_edits <= max_edits))
        .select("rank", "partner")
        .distinct()
    )
    earlier_lines = candidates.select(
        F.col("rank").alias("partner"), F.col("words").alias("earlier")
    )
    return (
        candidate_pairs.join(earlier_lines, "partner")
        .join(candidates, "rank")
        .filter(within_edit_distance(F.col("words"), F.col("earlier"), max_edits))
        .select(*LINE_KEY)
    )


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash and ``gaps`` of every variant with up to ``max_edits`` words deleted.

    A gap encodes a deletion position as the number of retained words before it times ``max_edits``,
    plus the number of words deleted immediately before it. The edit count for two lines is the size
    of the union of their gaps; a gap present in both is a single substitution.
    """
    hashes = F.col("hashes")
    gaps = F.col("gaps")
    position = F.col("at")
    last_gap = F.coalesce(F.array_max(gaps), F.lit(-1))
    is_after_last_gap = (position + 1) * max_edits > last_gap
    updated_gaps = F.array_append(
        gaps, F.greatest(position * max_edits, last_gap + 1)
    ).alias("gaps")

    subsequences = candidates.select(
        "rank",
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.array().cast("array<int>").alias("gaps"),
    )
    variant_dfs = [
        subsequences.select("rank", gaps, _sequence_hash(hashes).alias("variant"))
    ]
    for _ in range(max_edits):
        deletions = subsequences.select(
            "*", F.posexplode(_single_deletion_hashes(hashes)).alias("at", "variant")
        ).filter(is_after_last_gap)
        variant_dfs.append(deletions.select("rank", updated_gaps, "variant"))
        remaining_hashes = F.filter(hashes, lambda _, i: i != position)
        subsequences = deletions.select(
            "rank", remaining_hashes.alias("hashes"), updated_gaps
        )
    return union_all(variant_dfs)


def _sequence_hash(hashes: Column) -> Column:
    """Hash each word hash together with its position and XOR the results."""
    positional_hashes = F.transform(
        hashes, lambda word_hash, i: F.xxhash64(i, word_hash)
    )
    return F.aggregate(
        positional_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _single_deletion_hashes(hashes: Column) -> Column:
    """Return the ``_sequence_hash`` of each single-word deletion.

    Computed as a prefix scan, since advancing the deletion position changes only one XOR term.
    """

    def hash_delta(word_hash: Column, i: Column) -> Column:
        delta = F.xxhash64(i - 1, word_hash).bitwiseXOR(
            F.xxhash64(i - 1, hashes[i - 1])
        )
        return F.when(i > 0, delta).otherwise(
            _sequence_hash(F.slice(hashes, 2, F.size(hashes)))
        )

    return prefix_scan(
        F.transform(hashes, hash_delta), lambda acc, x: acc.bitwiseXOR(x)
    )
