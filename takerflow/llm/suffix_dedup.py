"""Exact substring deduplication across a corpus using a depth-limited suffix sort.

Suffixes only need to be sorted by their first ``min_bytes`` bytes, called a *window*: ties at that
depth are exactly the repeated windows. One row per suffix would be many times the corpus size, so
adjacent suffixes are grouped into *runs* that share their bytes:

1. Assign each window a content-defined anchor. Identical windows share an anchor, as do long runs
   of adjacent windows. Only the runs' anchors are shuffled and counted.
2. Drop runs whose anchor occurs once, since they contain no repeats. Fetch the bytes of the
   remaining runs and deduplicate them.
3. Bucket the runs by anchor and radix sort each bucket's suffixes by their actual bytes.
4. Emit the unique windows; all other windows in these runs are repeated. A unique window carries
   its only position with it, so nothing has to be joined back to a run's duplicates.

A passage shared by many documents creates a skewed bucket that exceeds a task's memory or its share
of the work. Runs in skewed buckets are split again with longer anchors; once the anchor is as long
as the window, a bucket contains only duplicates. Hashes are used only for bucketing, and the sort
determines equality.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.batches import (
    iter_bounded_slices,
    run_start_mask,
    offsets,
    concat_ranges,
    run_starts,
    iter_text_slices,
    rebatch_by_group,
)
from takerflow.llm.expressions import indices, let, or_empty
from takerflow.llm.frames import (
    DOC_KEY,
    pack_with_doc_key,
    stored,
    materialize_lists,
    ship_library_to_workers,
    unpack_rows,
)
from takerflow.llm.radix import (
    POSITION_BITS,
    split_runs_by_anchor,
    find_duplicate_suffixes,
)
from takerflow.workspace import get_shuffle_partitions, repartition_for_expansion

WINDOW_BATCH_SIZE = 1 << 15
SORT_BATCH_BYTES = 1 << 18
MAX_WINDOW_BYTES = 2**POSITION_BITS - WINDOW_BATCH_SIZE

_ID_SCHEMA = "struct<doc: bigint, digest: bigint>"


def remove_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 400, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are processed in full as UTF-8. All occurrences are removed, including overlapping ones
    and those within one document. Matches never cross document boundaries. Duplicate rows count as
    separate occurrences. Null text is treated as empty, ids may be null or non-unique, and empty
    input returns no rows.

    Args:
        docs: Input documents.
        min_bytes: Minimum length of a repeated substring to remove.
        bucket_bytes: Size above which a bucket is split. Bounds memory without affecting results.

    Returns:
        The input rows with ``removed_spans`` (maximal removed byte ranges, as ``start`` and
        exclusive ``end``) and ``kept_bytes`` (binary, since a span may end mid-character).
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    ship_library_to_workers(docs.sparkSession)
    text_bytes = or_empty("row.text").cast("binary")
    packed_docs = pack_with_doc_key(docs).select("row", F.struct(*DOC_KEY).alias("id"))
    texts = packed_docs.select("id", text_bytes.alias("text"), F.lit(1).alias("copies"))
    anchor_lengths = sorted(
        {min_bytes - margin for margin in (min_bytes * 2 // 3, min_bytes // 16, 0)}
    )
    repeated_windows = _find_repeated_windows(
        texts, min_bytes, anchor_lengths, bucket_bytes
    )

    spans_by_doc = materialize_lists(
        _compute_covered_spans(repeated_windows, min_bytes)
    )
    spans = F.coalesce("spans", F.array())
    return unpack_rows(
        packed_docs.join(spans_by_doc, "id", "left"),
        removed_spans=spans,
        kept_bytes=let(text_bytes, lambda text: _remove_spans(text, spans)),
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return intervals of repeated windows as ``id``, ``start`` and ``n_windows``.

    ``copies`` is the occurrence count of each ``text``. ``anchor_lengths`` lists the remaining
    anchor lengths to try.
    """
    runs = stored(_find_shared_anchor_runs(texts, window, anchor_lengths[0]))
    candidates = runs.select(
        "id", "start", (F.length("text") - window + 1).alias("n_windows")
    )
    return _subtract_intervals(
        candidates,
        stored(_find_unique_windows(runs, window, anchor_lengths[1:], bucket_bytes)),
    )


def _find_unique_windows(
    runs: DataFrame, window: int, anchor_lengths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return intervals of windows that occur only once in the runs, with their document offsets."""
    # A duplicated run has no unique windows, so its id and start can be arbitrary.
    doc_key = F.struct(*(F.max(F.col("id")[name]).alias(name) for name in DOC_KEY))
    distinct_runs = stored(
        runs.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"),
            doc_key.alias("id"),
            F.max("start").alias("start"),
        )
    )
    if (
        not anchor_lengths
        or (
            skewed_anchors := _find_skewed_anchors(distinct_runs, bucket_bytes)
        ).isEmpty()
    ):
        return _sort_buckets(distinct_runs, window)
    non_skewed_runs, skewed_runs = (
        distinct_runs.join(skewed_anchors, "anchor", how) for how in ("anti", "semi")
    )
    subruns = repartition_for_expansion(skewed_runs, "text").mapInArrow(
        partial(_resplit_runs, window, anchor_lengths[0]),
        f"id {_ID_SCHEMA}, start int, anchor bigint, text binary, copies bigint",
    )
    unique_in_subruns = _find_unique_windows(
        subruns, window, anchor_lengths[1:], bucket_bytes
    )
    return _sort_buckets(non_skewed_runs, window).unionByName(unique_in_subruns)


def _subtract_intervals(intervals: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Subtract ``exclusions`` from the non-overlapping ``intervals`` that contain them."""
    start = F.col("start")
    end = F.col("start") + F.col("n_windows")

    def select_boundaries(df: DataFrame, lower: Column, upper: Column) -> DataFrame:
        boundary = F.struct(lower.alias("opens"), upper.alias("closes"))
        return df.select("id", boundary.alias("edge"))

    def build_interval(lower: Column, upper: Column) -> Column:
        return F.struct(lower.alias("start"), (upper - lower).alias("n_windows"))

    boundaries = select_boundaries(intervals, start, end).unionByName(
        select_boundaries(exclusions, end, start)
    )
    remaining = F.zip_with(
        F.sort_array("edges.opens"), F.sort_array("edges.closes"), build_interval
    )
    return (
        boundaries.groupBy("id")
        .agg(F.collect_set("edge").alias("edges"))
        .select(
            "id", F.inline(F.filter(remaining, lambda interval: interval.n_windows > 0))
        )
    )


def _compute_covered_spans(intervals: DataFrame, window: int) -> DataFrame:
    """Return the maximal byte ``spans`` covered by the window intervals of each ``id``."""
    end = F.col("start") + F.col("n_windows") + window - 1
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", end.alias("end"))))
    return intervals.groupBy("id").agg(let(sorted_spans, _merge_spans).alias("spans"))


def _find_skewed_anchors(runs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return anchors whose bucket exceeds ``bucket_bytes`` or the average shuffle partition size.

    The partition size is floored at one sort batch, since smaller buckets are not worth splitting.
    """
    bucket_sizes = stored(
        runs.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
    )
    (total_bytes,) = bucket_sizes.agg(F.sum("size")).first()
    partition_bytes = max(
        (total_bytes or 0) // get_shuffle_partitions(runs.sparkSession),
        SORT_BATCH_BYTES,
    )
    return stored(
        bucket_sizes.filter(F.col("size") > min(bucket_bytes, partition_bytes))
    )


def _find_shared_anchor_runs(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, with their bytes as ``text``."""
    schema = f"id {_ID_SCHEMA}, start int, n_windows int, anchor bigint, places bigint"
    runs = stored(texts.mapInArrow(partial(_split_into_runs, window, anchor), schema))
    shared_anchors = stored(
        runs.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1")
    )
    candidate_runs = materialize_lists(
        runs.join(shared_anchors, "anchor", "semi")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "n_windows", "anchor"))).alias(
                "runs"
            )
        )
    )

    def extract_runs(text: Column) -> Column:
        def add_run_text(run: Column) -> Column:
            run_text = F.substring(text, run.start + 1, run.n_windows + window - 1)
            return run.dropFields("n_windows").withField("text", run_text)

        return F.transform("runs", add_run_text)

    return texts.join(candidate_runs, "id").select(
        "id", "copies", F.inline(let(F.col("text"), extract_runs))
    )


def _sort_buckets(runs: DataFrame, window: int) -> DataFrame:
    return (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_unique_in_batches, window),
            f"id {_ID_SCHEMA}, start int, n_windows int",
        )
    )


def _split_into_runs(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        chunks = []
        for row, text in enumerate(batch["text"].to_pylist()):
            for starts, *rest in _iter_text_runs(text, window, anchor):
                chunks.append((np.full(len(starts), row), starts, *rest))
        if chunks:
            rows, starts, n_windows, anchors, n_occurrences = map(
                np.concatenate, zip(*chunks)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "start": starts.astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "anchor": anchors,
                    "places": n_occurrences * batch["copies"].to_numpy()[rows],
                }
            )


def _resplit_runs(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split runs by a longer anchor and merge duplicate subruns, which dominate skewed buckets."""
    for batch in iter_text_slices(batches, limit=SORT_BATCH_BYTES):
        subruns, copy_counts = {}, Counter()
        runs = zip(*(batch[name].to_pylist() for name in ("text", "start", "copies")))
        for row, (text, start, n_copies) in enumerate(runs):
            for starts, n_windows, anchors, _ in _iter_text_runs(text, window, anchor):
                for offset, n, anchor_hash in zip(
                    starts.tolist(), n_windows.tolist(), anchors.tolist()
                ):
                    subrun = text[offset : offset + n + window - 1]
                    subruns[subrun] = row, start + offset, anchor_hash
                    copy_counts[subrun] += n_copies
        if subruns:
            rows, starts, anchors = zip(*subruns.values())
            yield pa.record_batch(
                {
                    "id": batch["id"].take(pa.array(rows)),
                    "start": pa.array(starts, pa.int32()),
                    "anchor": pa.array(anchors, pa.int64()),
                    "text": pa.array(list(subruns), pa.binary()),
                    "copies": pa.array(
                        [copy_counts[subrun] for subrun in subruns], pa.int64()
                    ),
                }
            )


def _iter_text_runs(
    text: bytes, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Apply ``split_runs_by_anchor`` block by block to support texts of any length."""
    for offset in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
        block = text[offset : offset + WINDOW_BATCH_SIZE + window - 1]
        starts, *rest = split_runs_by_anchor(block, window, anchor)
        yield offset + starts, *rest


def _find_unique_in_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find unique windows by sorting a few complete buckets at a time."""
    for batch in rebatch_by_group(batches, "anchor"):
        bounds = np.append(run_starts(batch["anchor"].to_numpy()), len(batch))
        bucket_sizes = np.diff(
            offsets(pc.binary_length(batch["text"]).to_numpy())[bounds]
        )
        for buckets in iter_bounded_slices(bucket_sizes, SORT_BATCH_BYTES):
            yield _find_unique_in_runs(
                batch[bounds[buckets.start] : bounds[buckets.stop]], window
            )


def _find_unique_in_runs(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return intervals of windows that are unique in their bucket and not in a duplicated run."""
    lengths = pc.binary_length(runs["text"]).to_numpy()
    # A separator byte prevents windows from different runs from being adjacent.
    text = b" ".join(runs["text"].to_pylist())
    run_offsets = offsets(lengths + 1)[:-1]
    n_windows = lengths - window + 1
    suffixes = concat_ranges(run_offsets, n_windows)
    bucket_ids = np.repeat(
        np.cumsum(run_start_mask(runs["anchor"].to_numpy())), n_windows
    )

    is_unique = np.zeros(len(text) + 1, bool)
    is_unique[suffixes] = np.repeat(runs["copies"].to_numpy() == 1, n_windows)
    is_unique[find_duplicate_suffixes(text, suffixes, bucket_ids, window)] = False
    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(run_offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "id": runs["id"].take(rows),
            "start": (
                runs["start"].to_numpy()[rows] + starts - run_offsets[rows]
            ).astype(np.int32),
            "n_windows": (ends - starts).astype(np.int32),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` with the given spans removed."""

    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, i).start, F.length(text))
        return F.substring(text, start + 1, end - start).cast("string")

    return F.array_join(F.transform(indices(F.size(spans) + 1), extract_gap), "").cast(
        "binary"
    )
