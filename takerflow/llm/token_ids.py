"""Batch encoding of texts to token ids using a ``tokenizers`` file.

If a tokenizer discards whitespace, a word's ids are independent of its context, so each distinct
word only needs to be encoded once. This is many times faster than encoding full texts.
"""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from takerflow.llm.batches import offsets, split_words

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
MOST_REMEMBERED = 1_000_000
ENCODE_BATCH_SIZE = 200
WORD_END = "</w>"

# A plain word is Latin letters with optional trailing punctuation. Normalisation only changes case.
_LETTERS = "".join(
    char for char in map(chr, range(0x100)) if char.isalpha() and char not in "ªµº"
)
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = f" It's {_LETTERS}  a\n\nWord, {' '.join(f'Éa{mark}' for mark in _PUNCTUATION)} x{_PUNCTUATION}\t12 "


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode`` without added special tokens, for any tokenizer.

    The per-word fast path is used only if it reproduces the tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Reuse the vocabulary and merges for input that is already normalised and split.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(WORD_END)]
        ] = True
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.by_words = self._ends_word.any() and self._by_words(probe) == self._whole(
            probe
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._by_words(texts) if self.by_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts.to_pylist(), ENCODE_BATCH_SIZE)
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded_batches)],
            TOKEN_IDS_TYPE,
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = split_words(texts)
        dict_encoded = words.dictionary_encode()
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._plain_words(dict_encoded.dictionary.filter(is_plain)),
                self._whole(dict_encoded.dictionary.filter(~is_plain)),
            ]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return _concat_lists(
            ids.take(positions[dict_encoded.indices.to_numpy()]), bounds
        )

    def _plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode letters and punctuation separately so "The", "the" and "the," share a cache entry."""
        letters = pc.utf8_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        parts, bounds = split_words(
            pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " ")
        )
        if len(self._known) > MOST_REMEMBERED:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, parts]).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._parts(self._known[n_cached:])]
        )
        return _concat_lists(
            self._known_ids.take(dict_encoded.indices[n_cached:]), bounds
        )

    def _parts(self, parts: pa.Array) -> pa.ListArray:
        lines = [
            " ".join(batch) for batch in batched(parts.to_pylist(), ENCODE_BATCH_SIZE)
        ]
        encodings = (self._bare.encode_batch_fast([line])[0] for line in lines)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    starts = offsets(lists.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(starts[bounds], lists.flatten())
