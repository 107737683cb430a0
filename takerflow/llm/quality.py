"""Quality filtering: remove per-host boilerplate lines and flag low-quality documents.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host.
Only hashes are shuffled to compute the frequencies, and only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.expressions import (
    WORD_PATTERN,
    expand_struct,
    indices,
    let,
    lines,
    or_empty,
    remove_lines,
    words,
)
from takerflow.llm.frames import (
    pack_with_doc_key,
    stored,
    materialize_lists,
    unpack_rows,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(
    docs: DataFrame,
    *,
    host: str = "source",
    max_line_docs: int = 3,
    max_line_share: float = 0.005,
    min_share_left: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag whether each document passes the rules.

    Lines are normalised for comparison by lowercasing, stripping punctuation and masking numbers.
    Lines without a letter or digit are always kept. Identical texts and duplicate rows count as one
    document; they are left for the deduplication step, which keeps one copy.

    Null hosts are grouped as a single host. A null text stays null; null and empty texts have no
    words and are rejected. Texts are never truncated. Empty input returns no rows.

    Args:
        docs: Input documents.
        host: Name of the column that identifies a document's site.
        max_line_docs: A line is boilerplate if it appears in more than this many of a host's
            documents and also exceeds ``max_line_share``.
        max_line_share: Fraction of a host's documents that a line must exceed to be boilerplate.
        min_share_left: Minimum fraction of words that must remain after boilerplate removal.
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.

    Returns:
        The input rows with cleaned ``text``, the ``text_statistics`` of the original text,
        ``base_failed``, ``kept`` (passes both the base rules and ``min_share_left``),
        ``n_boilerplate_lines`` and ``n_boilerplate_words``.
    """
    packed_docs = pack_with_doc_key(docs, host=F.xxhash64(host))
    line_hashes = stored(_hash_lines(packed_docs))
    frequent_lines = stored(
        _find_frequent_lines(line_hashes, max_line_docs, max_line_share)
    )
    boilerplate = materialize_lists(
        line_hashes.join(frequent_lines, ["host", "line"], "left_semi")
        .groupBy("host", "digest")
        .agg(
            F.collect_list("line_no").alias("line_nos"),
            F.sum("line_words").alias("lost"),
        )
    )

    n_words = F.col("n_words")
    n_removed_words = F.coalesce("lost", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | is_repetitive
    docs_with_stats = packed_docs.select(
        "*", expand_struct(text_statistics(F.col("row.text")))
    )
    return unpack_rows(
        docs_with_stats.join(boilerplate, ["host", "digest"], "left"),
        *STATISTICS,
        text=remove_lines(F.col("row.text"), F.col("line_nos")),
        base_failed=base_failed,
        kept=~base_failed & (n_words - n_removed_words >= min_share_left * n_words),
        n_boilerplate_lines=F.coalesce(F.array_size("line_nos"), F.lit(0)).cast(
            "bigint"
        ),
        n_boilerplate_words=n_removed_words,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for a null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in trigrams that occur more than once in the text).
    """
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(all_words: Column) -> Column:
        counts = (
            F.size(all_words),
            F.length(F.concat_ws("", all_words)),
            F.regexp_count(or_empty(text), F.lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            _count_repeated_words(all_words),
        )
        return F.struct(
            *(n.cast("bigint").alias(name) for name, n in zip(STATISTICS, counts))
        )

    return let(words(text), compute_stats)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(" ", *(all_words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_word_positions(rank: Column) -> Column:
            starts = (sorted_ngrams[rank].start, sorted_ngrams[rank + 1].start)
            return F.array(
                *(start + i for start in starts for i in range(REPEAT_WINDOW))
            )

        duplicate_ranks = F.filter(
            indices(F.size(sorted_ngrams) - 1),
            lambda rank: sorted_ngrams[rank].phrase == sorted_ngrams[rank + 1].phrase,
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_ranks, get_word_positions))
            )
        )

    starts = indices(F.size(all_words) - REPEAT_WINDOW + 1)
    return let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)


def _hash_lines(packed_docs: DataFrame) -> DataFrame:
    """Return the normalised hash and word count of each line in a host's distinct texts."""
    raw_line = F.col("raw")
    numbers_masked = F.regexp_replace(raw_line, r"\p{N}+", "0")
    normalised = F.lower(
        F.trim(F.regexp_replace(numbers_masked, r"[^\p{L}\p{M}0]+", " "))
    )
    return (
        packed_docs.select(
            "host", "digest", F.posexplode(lines("row.text")).alias("line_no", "raw")
        )
        .filter(raw_line.rlike(r"[\p{L}\p{N}]"))
        .select(
            "host",
            "digest",
            "line_no",
            F.xxhash64(normalised).alias("line"),
            F.size(words(raw_line)).alias("line_words"),
        )
        .distinct()
    )


def _find_frequent_lines(
    line_hashes: DataFrame, max_docs: int, max_share: float
) -> DataFrame:
    n_docs = F.count_distinct("digest")
    docs_per_line = line_hashes.groupBy("host", "line").agg(n_docs.alias("line_docs"))
    docs_per_host = stored(line_hashes.groupBy("host").agg(n_docs.alias("host_docs")))
    return (
        docs_per_line.filter(F.col("line_docs") > max_docs)
        .join(docs_per_host, "host")
        .filter(F.col("line_docs") > max_share * F.col("host_docs"))
        .select("host", "line")
    )
