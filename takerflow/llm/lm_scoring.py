"""Document likelihood scoring with a subword lattice model and a word unigram baseline.

Subword pieces never span whitespace, so a document's marginal probability over all segmentations is
the product of its words' marginals. Each distinct word in the corpus is therefore scored once, and
the word scores are summed per document. A bounded set of common words is looked up in a broadcast
table; the remaining words are resolved with a join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.llm.batches import offsets, segment_ids, split_words, iter_text_slices
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import stored, ship_library_to_workers
from takerflow.llm.lattice import Vocabulary, expected_counts, log_marginals

SMOOTHING = 0.1
MAX_COMMON_WORD_BYTES = 32

_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_words bigint, rare array<string>, "
    "n_known double, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    *,
    adapt_steps: int = 1,
    prior_pieces: float = 10_000.0,
    common_words: int = 1_000_000,
) -> DataFrame:
    """Compute the log10 probability of each row's text under the subword and baseline models.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with one end-of-sequence
    (EOS) token. ``score`` marginalises over all segmentations of the words into vocabulary pieces.
    ``base_score`` uses additive smoothing, ``(c + 0.1) / (N + 0.1 * (V + 1))``, where ``c`` is the
    token's training count and ``N`` and ``V`` are the total and distinct training token counts.

    A null or empty text is scored as EOS only, and texts and words are never truncated. Duplicate
    rows are each used for training and scored, and ids may be null. Other columns are ignored.
    Empty input returns no rows. Without training rows, the vocabulary's original scores are used.

    Args:
        docs: Input documents.
        vocabulary: Subword pieces and their initial scores.
        is_training: True for training rows. Rows where it is false or null are ``held_out``.
        adapt_steps: Number of EM iterations that refit piece scores to their expected counts over
            all training words. The set of pieces is fixed; 0 also leaves the scores unchanged.
        prior_pieces: Weight of the initial scores during fitting, as a total pseudocount.
        common_words: Maximum number of words to broadcast. Bounds memory without affecting results.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (``N``), ``base_score`` and ``score``.
    """
    spark = docs.sparkSession
    ship_library_to_workers(spark)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        (~F.coalesce(is_training, F.lit(False))).alias("held_out"),
        or_empty("text").alias("text"),
    )
    word_counts = stored(
        texts.mapInArrow(_count_words, "word string, count bigint, trained bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("trained").alias("trained"))
    )
    totals = word_counts.agg(
        F.sum("count"), F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    total_words, train_words, distinct_train_words = (total or 0 for total in totals)
    n_train_docs = texts.filter(~F.col("held_out")).count()
    train_tokens = train_words + n_train_docs
    train_vocab_size = distinct_train_words + (n_train_docs > 0)

    def base_score(count: Column) -> Column:
        return F.log10(
            (count + SMOOTHING) / (train_tokens + SMOOTHING * (train_vocab_size + 1))
        )

    model = vocabulary
    for _ in range(adapt_steps):
        model = vocabulary.weighted(
            _compute_piece_counts(word_counts, model)
            + prior_pieces * np.exp(vocabulary.log_probs),
            n_train_docs + prior_pieces * math.exp(vocabulary.log_end),
        )
    is_frequent = F.col("count") >= total_words / common_words
    word_scores = stored(
        word_counts.select(
            "word",
            (is_frequent & (F.octet_length("word") <= MAX_COMMON_WORD_BYTES)).alias(
                "common"
            ),
            (F.col("trained") > 0).cast("double").alias("n_known"),
            base_score(F.col("trained")).alias("base_score"),
            _log10_marginal(spark.sparkContext.broadcast(model)).alias("score"),
        )
    )
    return _sum_word_scores(texts, word_scores).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known").cast("bigint") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + base_score(F.lit(n_train_docs))).alias("base_score"),
        (F.col("score") + model.log_end / math.log(10)).alias("score"),
    )


def _compute_piece_counts(word_counts: DataFrame, model: Vocabulary) -> np.ndarray:
    """Compute the expected count of each piece over all training words (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(broadcast_model.value.log_probs)
        for batch in batches:
            counts += expected_counts(
                broadcast_model.value, batch["word"], batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.filter("trained > 0").mapInArrow(
        accumulate_counts, "piece bigint, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _log10_marginal(broadcast_model: Broadcast) -> Column:
    @F.arrow_udf("double")
    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(log_marginals(broadcast_model.value, words) / math.log(10))

    return score_words("word")


def _sum_word_scores(texts: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Return ``n_words`` and the summed word scores for each text."""
    common_scores = (
        word_scores.filter("common")
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    sum_common = partial(
        _sum_common_words, texts.sparkSession.sparkContext.broadcast(common_scores)
    )
    partial_sums = stored(
        texts.mapInArrow(sum_common, _PARTIAL_SCORES_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select("row", F.explode("rare").alias("word"))
        .join(word_scores.filter("NOT common"), "word")
        .groupBy("row")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest")
        )
    )
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {
            name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
            for name in _SUM_COLUMNS
        }
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words, doc_offsets = _tokenize(batch)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_codes = len(encoded.dictionary)
        held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), np.diff(doc_offsets)
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "count": np.bincount(codes, minlength=n_codes),
                "trained": np.bincount(codes[~held_out], minlength=n_codes),
            }
        )


def _sum_common_words(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's common words and collect the remaining words in ``rare``."""
    for batch in iter_text_slices(batches):
        words, doc_offsets = _tokenize(batch)
        lookup_indices = pc.index_in(words, common.value["word"])
        is_common = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        doc_indices, scores = segment_ids(np.diff(doc_offsets))[
            is_common
        ], common.value.take(lookup_indices.drop_null())
        sums = {
            name: np.bincount(doc_indices, scores[name].to_numpy(), len(batch)).astype(
                float
            )
            for name in _SUM_COLUMNS
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(doc_offsets),
                "rare": pa.ListArray.from_arrays(
                    offsets(~is_common)[doc_offsets], words.filter(~is_common)
                ),
                **sums,
            }
        )
