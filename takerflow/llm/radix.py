"""NumPy kernels for suffix deduplication: anchor selection and depth-limited suffix sorting."""

import numpy as np

from takerflow.llm.batches import run_start_mask, run_starts

DIGIT_BYTES = 5
# Bits reserved for a byte offset, which limits the input size of ``split_runs_by_anchor``.
POSITION_BITS = 20
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_runs_by_anchor(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split the sliding windows of a text into consecutive runs that share an anchor.

    A window's anchor (minimizer) is its substring of length ``anchor_bytes`` with the smallest
    hash. It depends only on content, so identical windows have the same anchor at any offset.

    Returns:
        Arrays of each run's start offset, window count, anchor hash and anchor occurrence count.
        If the anchor occurs only once in a run, all windows in that run are distinct.
    """
    hashes = _substring_hashes(text, anchor_bytes)
    minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    change_points = run_starts(minimizers)
    anchors = hashes[minimizers[change_points] & 2**POSITION_BITS - 1].view(np.int64)
    runs = run_starts(anchors)
    starts = change_points[runs]
    n_windows = np.diff(starts, append=len(minimizers))
    n_occurrences = np.diff(runs, append=len(change_points))
    return starts, n_windows, anchors[runs], n_occurrences


def find_duplicate_suffixes(
    text: bytes, suffixes: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another in the same bucket.

    Uses a depth-limited most-significant-digit radix sort. Each pass sorts every group by its next
    digit and splits it where the digit changes. Suffixes in singleton groups are unique and are
    dropped from later passes.

    Args:
        text: Buffer containing the suffixes.
        suffixes: Start offset of each suffix.
        bucket_ids: Bucket id of each suffix. Must be below ``2 ** 24``.
        depth: Number of leading bytes to compare.
    """
    uint64_windows = _read_uint64_windows(text)
    group_ids = bucket_ids.astype(np.uint64)
    for offset in range(0, depth, DIGIT_BYTES):
        digit_bits = 8 * min(DIGIT_BYTES, depth - offset)
        keys = (
            group_ids << digit_bits
            | uint64_windows[offset:][suffixes] >> 64 - digit_bits
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        if not len(suffixes):
            break
    return suffixes


def _read_uint64_windows(text: bytes) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(text), ">u8", text + bytes(8), strides=1).astype(np.uint64)


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by iteratively combining shorter substring hashes."""
    base_length = min(length, 8)
    hashes = (
        _read_uint64_windows(text)[: len(text) - base_length + 1]
        >> 64 - 8 * base_length
    ) * HASH_MULTIPLIER
    for step in _doubling_steps(base_length, length):
        left = hashes[:-step]
        hashes = (left ^ left >> 29) * HASH_MULTIPLIER + hashes[step:]
    return hashes


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the increments that grow ``width`` to ``target``, at most doubling it per step."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps
