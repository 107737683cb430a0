"""Secret detection using regex rules and sliding-window Shannon entropy.

Random keys have a more uniform character distribution than words. Every long run of key characters
is a candidate and is checked against the entropy threshold of its character class. Entropy is
updated incrementally, since each window step changes only two character counts. The scan uses only
built-in Spark functions and runs in a single pass without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.expressions import expand_struct, indices, let, or_empty, prefix_scan
from takerflow.llm.frames import pack_rows, unpack_rows


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret. ``group`` must capture at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


class CharacterClass(NamedTuple):
    """An entropy threshold, in bits, for candidates that match a pattern."""

    name: str
    pattern: str
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
ENTROPY = "entropy"
KINDS = (*(rule.kind for rule in RULES), ENTROPY)

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
WINDOW = 24
# The first matching class applies. Words and plain numbers match none and are never reported.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 4.05),
    CharacterClass("base36", r"^(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z_=]+$", 3.8),
    CharacterClass("mixed_case", r"^(?>.*?[a-z][A-Z]){6}", 4.2),
)
# High-entropy false positives: UUIDs, integrity hashes, placeholders and alphabet sequences.
ALLOWLIST_PATTERNS = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)

# Sums of count * log2(count) use fixed-point integers so incremental updates add no rounding error.
_FIXED_POINT_SCALE = 2**32
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def scan_secrets(
    docs: DataFrame,
    *,
    window: int = WINDOW,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret.

    Offsets are in code points. Spans are sorted by start, then by ``KINDS`` order; spans of
    different kinds may overlap. Each row is scanned in full and independently, so duplicate rows
    get the same result. Null or empty text has no secrets, and empty input returns no rows.

    Args:
        docs: DataFrame with a ``text`` column.
        window: Entropy window size in characters, which is also the minimum candidate length.
        classes: Entropy thresholds per character class. Must be calibrated for the window size.
        allowed: Allowlist patterns. Candidates containing a match are excluded from entropy
            detection.
    """

    def scan_text(text: Column) -> Column:
        spans = [_rule_spans(text, rule) for rule in RULES]
        spans.append(_entropy_spans(text, window, classes, allowed))
        sorted_spans = F.sort_array(
            F.concat(*map(_to_sortable_spans, spans, range(len(spans))))
        )
        return F.transform(
            sorted_spans,
            lambda span: F.struct(
                F.lit(list(KINDS))[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    secrets = F.struct(let(or_empty("row.text"), scan_text).alias("secrets"))
    return unpack_rows(pack_rows(docs).select("row", expand_struct(secrets)), "secrets")


def find_high_entropy_spans(candidate: Column, window: int, min_bits: Column) -> Column:
    """Return the maximal spans covered by windows with at least ``min_bits`` of entropy.

    ``candidate`` must contain only key characters. A window's entropy is
    ``log2(window) - weight / window``, where ``weight`` is the sum of ``count * log2(count)`` over
    its distinct characters.
    """
    weights = F.lit(
        [round(n * math.log2(n or 1) * _FIXED_POINT_SCALE) for n in range(window + 1)]
    )
    max_weight = (math.log2(window) - min_bits) * window * _FIXED_POINT_SCALE

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = state.counts
        old_count = state.counts[code]
        tail = F.slice(counts, code + 2, len(KEY_CHARACTERS))
        return F.struct(
            F.concat(F.slice(counts, 1, code), F.array(old_count + delta), tail).alias(
                "counts"
            ),
            (state.weight + weights[old_count + delta] - weights[old_count]).alias(
                "weight"
            ),
            state.spans.alias("spans"),
        )

    def update_spans(state: Column, end: Column) -> Column:
        spans = state.spans
        last_span = F.try_element_at(state.spans, F.lit(-1))
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), _span(last_span.start, end)
        )
        appended = F.array_append(spans, _span(end - window, end))
        updated_spans = F.when(last_span.end >= end - window, extended).otherwise(
            appended
        )
        is_high_entropy = (end >= window) & (state.weight <= max_weight)
        return F.when(
            is_high_entropy, state.withField("spans", updated_spans)
        ).otherwise(state)

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            after_evict = F.when(
                i >= window, update_count(state, codes[i - window], -1)
            ).otherwise(state)
            after_insert = let(after_evict, lambda acc: update_count(acc, codes[i], 1))
            return let(after_insert, lambda acc: update_spans(acc, i + 1))

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(KEY_CHARACTERS)).alias("counts"),
            F.lit(0).cast("bigint").alias("weight"),
            F.array().cast(_SPANS_SCHEMA).alias("spans"),
        )
        return F.aggregate(indices(F.size(codes)), initial_state, advance_window).spans

    characters = F.split(candidate, "")
    alphabet = F.lit(KEY_CHARACTERS)
    return let(
        F.transform(characters, lambda char: F.instr(alphabet, char) - 1), scan_windows
    )


def _rule_spans(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, rule.pattern, rule.group))
            >= rule.min_chars
        )

    return F.filter(_find_matches(text, rule.pattern), meets_min_length)


def _entropy_spans(
    text: Column, window: int, classes: Sequence[CharacterClass], allowed: Sequence[str]
) -> Column:
    """Return the high-entropy spans of all candidates.

    A span is extended to its candidate's boundary if the remainder is shorter than one window.
    """

    def find_candidate_spans(match: Column) -> Column:
        def to_text_span(span: Column) -> Column:
            start = match.start + span.start
            end = match.start + span.end
            return _span(
                F.when(span.start < window, match.start).otherwise(start),
                F.when(match.end - end < window, match.end).otherwise(end),
            )

        def apply_threshold(min_bits: Column) -> Column:
            spans = F.transform(
                find_high_entropy_spans(match.text, window, min_bits), to_text_span
            )
            return F.when(min_bits.isNotNull(), spans).otherwise(F.array())

        threshold = F.when(F.lit(False), F.lit(0.0))
        for pattern in allowed:
            threshold = threshold.when(match.text.rlike(pattern), None)
        for character_class in classes:
            matches_class = match.text.rlike(character_class.pattern)
            threshold = threshold.when(matches_class, character_class.min_bits)
        return let(threshold, apply_threshold)

    return F.flatten(
        F.transform(
            _find_matches(text, f"[{KEY_CHARACTERS}]{{{window},}}"),
            find_candidate_spans,
        )
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``text``.

    Spark returns the matches and the gaps between them; offsets are prefix sums of their lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            prefix_scan(lengths, lambda a, b: a + b),
            matches,
            lambda end, match: _span(end - F.length(match), end).withField(
                "text", match
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _to_sortable_spans(spans: Column, rank: int) -> Column:
    """Convert spans to structs that sort by start, then by the rank of their kind."""
    return F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"), F.lit(rank).alias("rank"), span.end.alias("end")
        ),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
