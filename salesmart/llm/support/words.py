"""Word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# The golden ratio as a 64-bit fraction, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words from a batch of texts. The words of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = self.flat.dictionary_encode()
        return string_hashes(encoded.dictionary)[encoded.indices.to_numpy()]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each given span of ``flat`` as a string of words joined by single spaces."""
        span_words = self.flat.take(concat_ranges(starts, lengths))
        return pc.binary_join(
            to_list_array(span_words, lengths_to_offsets(lengths)), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace without normalising the text. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    flat = word_lists.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return Words(
        flat.filter(is_word), lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix_hashes(left) + right
    )


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window, doubling the span on each pass up to ``window_size``."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
