"""Padding-free training sequences built by splitting documents into power-of-two lengths.

A document of 4,400 tokens becomes sequences of 2,048, 2,048, 256, 32 and 16. Sequences are bucketed
by length and each batch is drawn from a single bucket, so no padding is needed and no sequence
crosses a document boundary (Pouransari et al., "Dataset Decomposition", 2024).

Token data is never shuffled: sequences are indexed within each partition, and only per-partition
counts are exchanged to convert those local indices into positions within each bucket.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerflow.llm.batches import offsets, segment_ids, iter_text_slices
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import stored, ship_library_to_workers
from takerflow.llm.token_ids import Encoder
from takerflow.operators.joins import lookup_join

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, nth bigint"


def split_into_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 16,
) -> DataFrame:
    """Split each document's token ids into sequences, longest first, and assign ids by bucket.

    Every row is packed without truncation, including duplicate rows and rows with a null id. A null
    or empty text yields only ``end_id``. Other columns are ignored. Empty input returns no rows.

    Args:
        docs: Input documents.
        tokenizer_file: Path to a ``tokenizers`` library file on the driver.
        end_id: End-of-sequence token id appended to each document.
        max_length: Maximum sequence length. Must be a power of two.
        batch_tokens: Number of tokens in a full batch. Must be a multiple of ``max_length``.

    Returns:
        One row per sequence: ``doc_id``, ``doc_tokens``, ``start`` (token offset in the document),
        ``length`` and ``ids`` (little-endian 32-bit integers). ``sequence_id`` is a zero-based
        global index ordered by bucket, longest first, then by input order. ``batch_no`` is the
        batch index within the bucket.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    spark = docs.sparkSession
    ship_library_to_workers(spark)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sequences = stored(
        docs.select(F.col("doc_id").cast("bigint"), or_empty("text").alias("text"))
        .mapInArrow(
            partial(_chunk_documents, tokenizer, end_id, max_length), _PIECES_SCHEMA
        )
        .withColumn("task", F.spark_partition_id())
    )
    index_in_bucket = F.col("before_task") + F.col("nth")
    return lookup_join(
        sequences, _compute_sequence_offsets(sequences), ["length", "task"]
    ).select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        (F.col("before_bucket") + index_in_bucket).alias("sequence_id"),
        F.floor(index_in_bucket * F.col("length") / batch_tokens).alias("batch_no"),
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write the output of ``split_into_sequences`` as Parquet, partitioned by ``length``."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(output_dir, compression="zstd")


def _compute_sequence_offsets(sequences: DataFrame) -> DataFrame:
    """Compute the sequence id offsets for each bucket and partition.

    ``before_bucket`` counts sequences in buckets of greater length, and ``before_task`` counts
    sequences in the same bucket from earlier partitions.
    """
    counts = sequences.groupBy("length", "task").count()
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    bucket_offset = F.sum("count").over(Window.orderBy(F.desc("length"))) - F.col(
        "count"
    )
    buckets = counts.groupBy("length").agg(F.sum("count").alias("count"))
    buckets = buckets.select("length", bucket_offset.alias("before_bucket"))
    partitions = counts.select("length", "task", partition_offset.alias("before_task"))
    return partitions.join(F.broadcast(buckets), "length")


def _chunk_documents(
    tokenizer: Broadcast,
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    bucket_counts = np.zeros_like(bucket_lengths)
    for batch in iter_text_slices(batches):
        encoder = encoder or Encoder(tokenizer.value)
        encoded = encoder.encode(batch["text"])
        encoded_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(encoded_lengths), end_id
        ).astype(ID_TYPE)
        doc_tokens = encoded_lengths + 1

        # Sequence counts per document and bucket. Only the longest length can occur more than once.
        sequence_counts = doc_tokens[:, None] // bucket_lengths
        sequence_counts[:, 1:] &= 1
        doc_indices, buckets = np.divmod(
            segment_ids(sequence_counts.ravel()), len(bucket_lengths)
        )
        token_offsets = offsets(bucket_lengths[buckets])
        local_indices = np.empty_like(buckets)
        for bucket, count in enumerate(sequence_counts.sum(axis=0)):
            local_indices[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
            bucket_counts[bucket] += count

        byte_offsets = (token_offsets * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": token_offsets[:-1] - offsets(doc_tokens)[doc_indices],
                "length": bucket_lengths[buckets],
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                "nth": local_indices,
            }
        )
