"""Array helpers for the steps that work on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to less than the limit plus their last row's."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``limit`` bytes of a column without nulls, to bound memory."""
    for batch in batches:
        for rows in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer key, cut again so that none ends inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(run_starts(keys)[-1])
        if last_group or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts in a row, and where each text's begin.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), offsets(filled)[parts.offsets.to_numpy()]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several stretches begins when they lie end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of its stretch for each element of stretches that lie end to end."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, end to end."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(run_start_mask(values))
