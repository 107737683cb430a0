"""A unigram model of subword pieces, marginalized over all segmentations of a word.

Words are encoded as UTF-8 with a leading space as the word-start marker. Every single byte is a
piece, so every word has a nonzero probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from takerflow.llm.batches import iter_bounded_slices, offsets

WORD_START = "▁"
LATTICE_BYTES = 1 << 17
# The trie root represents no piece and has probability 0.
NO_PIECE = 0
# This byte never occurs in UTF-8. It separates words so that pieces cannot span word boundaries.
_SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces. ``edges[i]`` encodes the edge to node ``i + 1`` as ``256 * parent + byte``.

    ``log_probs`` holds each node's natural log probability, or ``-inf`` if no piece ends there.
    ``log_end`` is the end-of-text log probability.
    """

    edges: np.ndarray
    log_probs: np.ndarray
    log_end: float

    def weighted(self, weights: np.ndarray, end_weight: float) -> "Vocabulary":
        """Return a vocabulary of the same pieces with probabilities proportional to the weights."""
        total = weights.sum() + end_weight
        with np.errstate(divide="ignore"):
            return Vocabulary(
                self.edges, np.log(weights / total), math.log(end_weight / total)
            )


def load_vocabulary(model_file: str | Path) -> Vocabulary:
    """Load a vocabulary from the pieces and scores of a SentencePiece model.

    Unigram model scores are log probabilities and are used as such. BPE model scores are only
    ranks, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    are_ranks = np.array_equal(scores, scores.round())
    weights = 1 / (1 + np.minimum(-scores, len(ids))) if are_ranks else np.exp(scores)
    pieces = (model.id_to_piece(i).replace(WORD_START, " ").encode() for i in ids)
    return build_vocabulary(dict(zip(pieces, weights)))


def build_vocabulary(weights: dict[bytes, float]) -> Vocabulary:
    """Build a vocabulary from piece weights. Missing bytes and end-of-text get the lowest weight."""
    min_weight = min(weights.values())
    weights = {bytes([byte]): min_weight for byte in range(_SEPARATOR_BYTE)} | weights
    prefixes = {piece[:length] for piece in weights for length in range(len(piece) + 1)}
    sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    nodes = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
    edges = np.array(
        [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes[1:]]
    )
    node_weights = np.array([weights.get(prefix, 0.0) for prefix in sorted_prefixes])
    return Vocabulary(edges, node_weights, 0.0).weighted(node_weights, min_weight)


def log_marginals(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    """Return each word's natural log probability, marginalized over its segmentations."""
    log_probs = np.empty(len(words))
    for row_slice, lattice in _iter_lattices(vocabulary, words):
        log_probs[row_slice] = lattice.forward()[lattice.ends]
    return log_probs


def expected_counts(
    vocabulary: Vocabulary, words: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Return the expected count of each node's piece, given words and their frequencies."""
    expected = np.zeros_like(vocabulary.log_probs)
    for row_slice, lattice in _iter_lattices(vocabulary, words):
        alpha = lattice.forward()
        beta = lattice.backward()
        alpha += np.repeat(
            np.log(counts[row_slice]) - alpha[lattice.ends], lattice.lengths + 1
        )
        for length, pieces in enumerate(lattice.pieces, start=1):
            pos = np.flatnonzero(pieces)
            edge_counts = np.exp(
                alpha[pos] + vocabulary.log_probs[pieces[pos]] + beta[pos + length]
            )
            expected += np.bincount(pieces[pos], edge_counts, len(expected))
    return expected


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, "_Lattice"]]:
    for row_slice in iter_bounded_slices(
        pc.binary_length(words).to_numpy(), LATTICE_BYTES
    ):
        yield row_slice, _Lattice(
            vocabulary, words[row_slice].cast(pa.binary()).to_pylist()
        )


class _Lattice:
    """A segmentation lattice over concatenated words. Each step is vectorized across words."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self.log_probs = vocabulary.log_probs
        self.lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.starts = offsets(self.lengths + 1)[:-1]
        self.ends = self.starts + self.lengths
        separator = bytes([_SEPARATOR_BYTE])
        text = np.frombuffer(
            b" " + (separator + b" ").join(words) + separator, np.uint8
        )

        layers = []
        pos = np.arange(len(text))
        nodes = np.full(len(text), NO_PIECE)
        while len(pos):
            edges = nodes * 256 + text[pos + len(layers)]
            edge_indices = np.searchsorted(vocabulary.edges, edges) % len(
                vocabulary.edges
            )
            matched = vocabulary.edges[edge_indices] == edges
            pos = pos[matched]
            nodes = edge_indices[matched] + 1
            layers.append(np.full(len(text), NO_PIECE, np.int32))
            layers[-1][pos] = nodes
        # pieces[length - 1, pos] is the trie node for the ``length`` bytes starting at ``pos``.
        self.pieces = np.array(layers[:-1])

    def forward(self) -> np.ndarray:
        """Return the log probability of the word prefix before each position."""
        alpha = np.zeros(self.pieces.shape[1])
        for step, active_words, lengths in self._steps():
            pos = self.starts[active_words] + step
            pieces = self.pieces[lengths - 1, pos - lengths]
            alpha[pos] = _logsumexp(alpha[pos - lengths] + self.log_probs[pieces])
        return alpha

    def backward(self) -> np.ndarray:
        """Return the log probability of the word suffix starting at each position."""
        beta = np.zeros(self.pieces.shape[1])
        for step, active_words, lengths in self._steps():
            pos = self.ends[active_words] - step
            pieces = self.pieces[lengths - 1, pos]
            beta[pos] = _logsumexp(beta[pos + lengths] + self.log_probs[pieces])
        return beta

    def _steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each byte count, indices of words at least that long, and piece lengths that fit."""
        active_words = np.arange(len(self.lengths))
        lengths = np.arange(1, len(self.pieces) + 1)[:, None]
        for step in range(1, self.lengths.max() + 1):
            active_words = active_words[self.lengths[active_words] >= step]
            yield step, active_words, lengths[:step]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each column without underflow."""
    column_max = terms.max(axis=0)
    return column_max + np.log(np.exp(terms - column_max).sum(axis=0))
