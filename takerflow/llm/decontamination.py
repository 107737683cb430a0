"""Benchmark decontamination of training documents by BM25 retrieval and n-gram overlap.

Test items are indexed, and every passage of every document is used as a query. Passages overlap by
half, and long items are indexed in parts of at most half a passage, so a copied part always falls
within a single passage. Scores are normalized by the part's score against itself, so one threshold
works for all items. Retrieval ignores word order; candidates are then verified with word n-grams.

The index is broadcast, so documents are never shuffled. A benchmark too large for one broadcast is
split into shards, each of which requires a pass over the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from takerflow.llm.batches import (
    run_start_mask,
    offsets,
    segment_ids,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import (
    DOC_KEY,
    pack_with_doc_key,
    stored,
    ship_library_to_workers,
    unpack_rows,
)
from takerflow.llm.wand import BlockMaxIndex
from takerflow.operators.joins import lookup_join
from takerflow.sources.tables import union_all

# Standard BM25 parameters: term frequency saturation and length normalization.
BM25_K1 = 1.2
B = 0.75

MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", *DOC_KEY, "item_id"], pa.int64())
    | dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64())
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a test item.

    Attributes:
        part_words: Maximum number of words in an indexed part. Passages are twice as long.
        min_score: Minimum BM25 score for a passage to retrieve a part, as a fraction of the part's
            score against itself.
        ngram: N-gram size. An item's word overlaps if it is in an n-gram that also occurs in a
            passage that retrieved the item. A shorter question or answer must match in full.
        min_overlap: Minimum fraction of overlapping words in both the question and the answer.
        enough_words: Number of overlapping words, anywhere in the item, that counts as a match
            regardless of ``min_overlap``.
    """

    part_words: int = 32
    min_score: float = 0.4
    ngram: int = 5
    min_overlap: float = 0.5
    enough_words: int = 13

    def __post_init__(self) -> None:
        if min(self.part_words, self.ngram) < 1 or not 0 < self.min_score <= 1:
            raise ValueError(
                "part_words and ngram must be positive, and min_score in (0, 1]"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row for each pair of a document and a test item it contains.

    Words are case-insensitive runs of letters and digits. Null or empty texts and items without
    words never match. Texts and items are never truncated. Duplicate rows on either side produce
    one result, ids may be null, and other columns are ignored. If either input is empty, so is the
    result.

    Args:
        docs: Documents to search.
        items: Test items, with ``item_id`` and either ``question`` and ``answer``, or ``text``, in
            which case the last third is treated as the answer.
        criteria: Thresholds for a match.
        shard_bytes: Approximate maximum bytes of item text per broadcast. Does not affect results.

    Returns:
        ``doc_id``, ``item_id``, the best passage's ``score``, and ``question_overlap`` and
        ``answer_overlap`` as fractions of each field's words, or null if the field has none.
    """
    return _find_matches(pack_with_doc_key(docs), items, criteria, shard_bytes).drop(
        *DOC_KEY
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    packed_docs = pack_with_doc_key(docs)
    contaminated = stored(
        _find_matches(packed_docs, items, criteria, shard_bytes).select(*DOC_KEY)
    )
    return unpack_rows(packed_docs.join(contaminated, DOC_KEY, "left_anti"))


@dataclass(frozen=True)
class _Shard:
    """An index of one shard's item parts, with lookups from its ids to terms and items."""

    index: BlockMaxIndex
    terms: pa.Array
    items: pa.Table
    item_of_entry: np.ndarray


def _find_matches(
    packed_docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria,
    shard_bytes: int,
) -> DataFrame:
    spark = packed_docs.sparkSession
    ship_library_to_workers(spark)
    items = _assign_shards(_tokenize_items(items), shard_bytes)
    postings = stored(_postings(items, criteria.part_words))
    texts = packed_docs.select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        *DOC_KEY,
        or_empty("row.text").alias("text"),
    )
    matches = [spark.createDataFrame(MATCHES_SCHEMA.empty_table())]
    for (shard_id,) in items.select("shard").distinct().collect():
        in_shard = F.col("shard") == shard_id
        shard = _build_shard(
            items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            criteria,
        )
        shard_broadcast = spark.sparkContext.broadcast(shard)
        search = partial(_search, shard_broadcast, criteria)
        matches.append(
            stored(texts.mapInArrow(search, from_arrow_schema(MATCHES_SCHEMA)))
        )
        shard_broadcast.destroy()
    return union_all(matches).distinct()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return the distinct non-empty items, with ``question`` and ``answer`` as word arrays."""

    @F.arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        words, bounds = _tokenize(texts)
        return pa.ListArray.from_arrays(bounds, words)

    if {"question", "answer"} <= set(items.columns):
        question = tokenize_udf(or_empty("question"))
        answer = tokenize_udf(or_empty("answer"))
    else:
        items = items.select("item_id", tokenize_udf(or_empty("text")).alias("words"))
        split_at = F.ceil(F.size("words") * 2 / 3).cast("int")
        question = F.slice("words", 1, split_at)
        answer = F.slice("words", split_at + 1, F.size("words"))
    tokenized = items.select(
        F.col("item_id").cast("bigint"),
        question.alias("question"),
        answer.alias("answer"),
    )
    return tokenized.distinct().where(F.size(_all_words()) > 0)


def _all_words() -> Column:
    return F.concat("question", "answer")


def _assign_shards(items: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each item a unique ``item`` id and a ``shard`` based on its cumulative byte offset."""
    items = stored(
        items.withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "task": F.spark_partition_id(),
                "size": F.octet_length(F.array_join(_all_words(), " ")),
            }
        )
    )
    partition_sizes = items.groupBy("task").agg(F.sum("size").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("task")) - F.col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy("task").orderBy("item")
    ) - F.col("size")
    joined = lookup_join(
        items,
        partition_sizes.select("task", partition_offset.alias("before")),
        ["task"],
    )
    shard = F.floor((F.col("before") + local_offset) / shard_bytes)
    return stored(
        joined.select("item", "item_id", "question", "answer", shard.alias("shard"))
    )


def _postings(items: DataFrame, part_words: int) -> DataFrame:
    """Compute the BM25 ``weight`` per item, ``part`` and ``term``, using counts over all shards."""
    n_parts = F.ceil(F.col("n_words") / part_words)
    entry_key = ["shard", "item", "part"]
    term_freqs = stored(
        items.select(
            "*", F.size(_all_words()).alias("n_words"), F.posexplode(_all_words())
        )
        .withColumn("part", F.floor(F.col("pos") * n_parts / F.col("n_words")))
        .groupBy(*entry_key, F.col("col").alias("term"))
        .agg(F.count("*").alias("frequency"))
        .withColumn("length", F.sum("frequency").over(Window.partitionBy(*entry_key)))
    )
    n_entries, n_words = term_freqs.agg(
        F.count_distinct(*entry_key), F.sum("frequency")
    ).first()
    doc_freqs = stored(term_freqs.groupBy("term").agg(F.count("*").alias("holders")))
    idf = F.log1p((n_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = BM25_K1 * (1 - B + B * F.col("length") * n_entries / F.lit(n_words))
    weight = (
        idf * F.col("frequency") * (BM25_K1 + 1) / (F.col("frequency") + length_norm)
    )
    return term_freqs.join(doc_freqs, "term").select(
        *entry_key, "term", weight.alias("weight")
    )


def _build_shard(
    items: pa.Table, postings: pa.Table, criteria: ContaminationCriteria
) -> _Shard:
    postings = postings.sort_by(
        [(name, "ascending") for name in ("item", "part", "term")]
    )
    is_entry_start = run_start_mask(postings["item"].to_numpy()) | run_start_mask(
        postings["part"].to_numpy()
    )
    entry_ids = np.cumsum(is_entry_start) - 1
    weights = postings["weight"].to_numpy()
    normalized_weights = weights / np.bincount(entry_ids, weights)[entry_ids]
    terms = postings["term"].combine_chunks().dictionary_encode()
    return _Shard(
        BlockMaxIndex(
            terms.indices.to_numpy(), entry_ids, normalized_weights, criteria.min_score
        ),
        terms.dictionary,
        items.combine_chunks(),
        pc.index_in(postings["item"].filter(is_entry_start), items["item"]).to_numpy(),
    )


def _search(
    shared: Broadcast,
    criteria: ContaminationCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard: _Shard = shared.value
    for batch in iter_text_slices(batches):
        words, bounds = _tokenize(batch["text"])
        row_indices, starts, ends = _split_passages(bounds, criteria.part_words)
        candidates = defaultdict(dict)
        queries = _build_queries(words, starts, ends, shard.terms)
        for passage_id, entry_id, score in shard.index.search(*queries):
            scores = candidates[row_indices[passage_id], shard.item_of_entry[entry_id]]
            scores[passage_id] = max(score, scores.get(passage_id, 0.0))

        matches, keys = [], batch.drop_columns("text")
        for (row_index, item_index), scores in candidates.items():
            (item,) = shard.items.slice(item_index, 1).to_pylist()
            passages = [
                words[starts[passage_id] : ends[passage_id]] for passage_id in scores
            ]
            if overlaps := _verify_overlap(item, passages, criteria):
                best_match = {
                    "item_id": item["item_id"],
                    "score": round(max(scores.values()), 6),
                }
                matches.append(
                    keys.slice(row_index, 1).to_pylist()[0] | best_match | overlaps
                )
        yield pa.RecordBatch.from_pylist(matches, MATCHES_SCHEMA)


def _split_passages(
    bounds: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's row index and start and end offsets, given per-row word offsets."""
    counts = np.maximum((np.diff(bounds) - 1) // stride, 1)
    row_indices = segment_ids(counts)
    starts = bounds[row_indices] + concat_ranges(0, counts) * stride
    return row_indices, starts, np.minimum(starts + 2 * stride, bounds[row_indices + 1])


def _build_queries(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct indexed term ids, flattened, and the per-passage offsets."""
    term_ids = pc.index_in(words, terms)
    term_offsets = offsets(term_ids.is_valid().to_numpy(zero_copy_only=False))
    sizes = term_offsets[ends] - term_offsets[starts]
    query_terms = term_ids.drop_null().to_numpy()[
        concat_ranges(term_offsets[starts], sizes)
    ]
    pairs = np.sort(segment_ids(sizes) * len(terms) + query_terms)
    passage_ids, query_terms = np.divmod(pairs[run_start_mask(pairs)], len(terms))
    return query_terms, offsets(np.bincount(passage_ids, minlength=len(starts)))


def _verify_overlap(
    item: dict, passages: list[pa.Array], criteria: ContaminationCriteria
) -> dict[str, float]:
    """Return the question and answer overlap ratios, or an empty dict if below the thresholds."""
    overlaps, total_covered = {}, 0
    for field in ("question", "answer"):
        if words := item[field]:
            covered = _count_covered_words(
                words, passages, min(criteria.ngram, len(words))
            )
            overlaps[f"{field}_overlap"] = covered / len(words)
            total_covered += covered
    is_match = (
        min(overlaps.values()) >= criteria.min_overlap
        or total_covered >= criteria.enough_words
    )
    return overlaps if is_match else {}


def _count_covered_words(words: list[str], passages: list[pa.Array], n: int) -> int:
    """Count the words covered by an n-gram that also occurs in one of the passages."""
    item_ngrams = list(_ngrams(words, n))
    missing = set(item_ngrams).difference(
        *(_ngrams(passage.to_pylist(), n) for passage in passages)
    )
    return len(
        {
            i + k
            for i, gram in enumerate(item_ngrams)
            if gram not in missing
            for k in range(n)
        }
    )


def _ngrams(words: list[str], n: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(n)))
