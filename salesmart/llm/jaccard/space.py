"""Word shingling and Jaccard distance between texts."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.support.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from salesmart.llm.support.words import rolling_hashes, split_words

_LENGTH_BITS = 6
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSpace:
    """Jaccard space with shingle size ``words`` and inclusive link threshold ``similarity``."""

    words: int
    similarity: Fraction

    @property
    def radius(self) -> float:
        """The maximum distance between linked sets, plus a floating-point tolerance."""
        return float(1 - self.similarity) + 1e-9

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any linked set."""
        return -(-size * self.similarity.numerator // self.similarity.denominator)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing A-Z.

        A text with too few words yields one shingle, and one with no words yields none. The top
        bits of a hash encode the shingle's length, so long shingles, usually rare, sort first.
        """
        words = split_words(pc.ascii_lower(texts))
        padded_counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.words), 0
        )
        text_offsets = lengths_to_offsets(padded_counts)
        positions = concat_ranges(text_offsets[:-1], words.counts)
        hashes = np.zeros(text_offsets[-1], np.uint64)
        lengths = np.zeros(text_offsets[-1], np.int64)
        hashes[positions], lengths[positions] = (
            words.hashes(),
            pc.binary_length(words.flat).to_numpy(),
        )

        counts = np.maximum(padded_counts - self.words + 1, 0)
        starts = concat_ranges(text_offsets[:-1], counts)
        byte_offsets = lengths_to_offsets(lengths)
        length_keys = np.maximum(
            2**_LENGTH_BITS
            - (byte_offsets[starts + self.words] - byte_offsets[starts]),
            0,
        )
        shingles = rolling_hashes(hashes, self.words)[starts] >> np.uint64(_LENGTH_BITS)
        shingles |= length_keys.astype(np.uint64) << np.uint64(64 - _LENGTH_BITS)
        return _sorted_distinct(shingles, lengths_to_offsets(counts))

    def distances(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return the element-wise Jaccard distances. Every text must contain at least one word."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.sets(encoded.dictionary)
        distances = []
        for i, j in encoded.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            distances.append(1 - overlap / (len(sets[i]) + len(sets[j]) - overlap))
        return pa.array(distances, pa.float64())

    def linked(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs that meet the threshold, using integer arithmetic."""
        overlap = _intersection_sizes(left, right)
        union = np.add.outer([len(s) for s in left], [len(s) for s in right]) - overlap
        return (
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        )


def _sorted_distinct(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct = values[is_first[:-1]]
    new_offsets = lengths_to_offsets(segment_sums(is_first[:-1], offsets))
    return [distinct[start:end] for start, end in pairwise(new_offsets.tolist())]


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of shared shingles."""
    sets = [*left, *right]
    shingles = np.concatenate(sets)
    rows = parent_indices([len(s) for s in sets])
    distinct, inverse = np.unique(shingles, return_inverse=True)
    presence = np.zeros((2, len(distinct)), bool)
    presence[(rows >= len(left)).astype(int), inverse] = True
    is_shared = presence.all(axis=0)
    rows = rows[is_shared[inverse]]
    columns = lengths_to_offsets(is_shared)[inverse[is_shared[inverse]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_shared = np.count_nonzero(is_shared)
    block_size = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, n_shared, block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        matrix = np.zeros((len(sets), min(block_size, n_shared - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return overlaps
