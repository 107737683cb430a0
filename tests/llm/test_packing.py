"""Tests that sequence packing preserves the token IDs produced by the tokenizer."""

import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from takerflow.llm import token_ids
from takerflow.llm.packing import split_into_sequences, write_buckets
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,!'<1ªµßÿÉİΣ́",
    "The",
    "'s",
    "'RE",
    "<|endoftext|>",
    "</w>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return tokenizer_dir / "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoders(word_file):
    return token_ids.Encoder(word_file.read_text()), Tokenizer.from_file(str(word_file))


def split_into_chunks(
    doc_id: int | None, ids: list[int], max_length: int
) -> list[tuple]:
    chunks, start = [], 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        packed = struct.pack(f"<{length}I", *ids[start : start + length])
        chunks.append((doc_id, len(ids), start, length, packed))
        start += length
    return chunks


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.by_words and encoder.encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(token_ids, "MOST_REMEMBERED", 50)
    for text in (generate_text(seed, 40) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splits_edge_case_docs_losslessly_into_power_of_two_chunks(
    tiny_batches, tokenizer_dir, name
):
    docs = [
        *make_edge_case_docs(),
        *((n, "a " * n) for n in (1, 2046, 2047, 2048, 4095)),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = [
        chunk
        for doc_id, text in docs
        for chunk in split_into_chunks(
            doc_id, [*tokenizer.encode(text or "").ids, 1], 2048
        )
    ]
    docs_df = with_conflicting_columns(create_documents_df(tiny_batches, docs))
    chunks_df = split_into_sequences(docs_df, tokenizer_dir / name, end_id=1).drop(
        "sequence_id", "batch_no"
    )
    assert sort_rows(chunks_df.collect()) == sort_rows(expected)


def test_buckets_have_contiguous_sequence_ids_and_fill_batches(
    tiny_batches, word_file, tmp_path
):
    docs_df = create_documents_df(
        tiny_batches, ((i, generate_text(i, i)) for i in range(120))
    )
    sequences_df = split_into_sequences(
        docs_df, word_file, end_id=1, max_length=32, batch_tokens=64
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    rows = (
        tiny_batches.read.parquet(str(tmp_path / "buckets"))
        .orderBy("sequence_id")
        .collect()
    )
    assert len(list(tmp_path.glob("buckets/length=*"))) == 6
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )
    for length in (1, 2, 4, 8, 16, 32):
        *full_batch_sizes, last_batch_size = Counter(
            row.batch_no for row in rows if row.length == length
        ).values()
        assert (
            all(n * length == 64 for n in full_batch_sizes)
            and last_batch_size * length <= 64
        )


def test_empty_input_returns_no_rows(spark, word_file):
    assert (
        split_into_sequences(
            create_documents_df(spark, []), word_file, end_id=1
        ).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark, word_file):
    with pytest.raises(ValueError, match="power of two"):
        split_into_sequences(
            create_documents_df(spark, []), word_file, end_id=1, max_length=1000
        )
