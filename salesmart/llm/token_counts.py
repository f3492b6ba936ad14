"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the full
text's tokens. However, a sequence of pieces is a valid BPE encoding if and only if each adjacent
pair is the encoding of its own text (Berglund and van der Merwe, 2023). Every prefix therefore
extends exactly one shorter prefix by one token, which is compatible with that prefix's last piece.

Once the counts are stored, truncation and token budget checks are array lookups in Spark SQL.
"""

from __future__ import annotations

import sys
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    reverse,
    size,
    transform,
    when,
)

from salesmart.llm.support.columns import batched_udf
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from salesmart.llm.support.words import code_points

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UTF8_LIMITS = np.array([0x80, 0x800, 0x10000])
_PAIR_CACHE_SIZE = 4_194_301
_SELF_TEST_TEXT = (
    "  Tokenizers  differ:\n\tﬁve Ａ1234 naïve \U000e0100\U000e0101 misunderstandings "
)


def with_prefix_counts(
    docs_df: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``n`` is the token count of the first ``n`` characters.

    Requires a SentencePiece BPE model with byte fallback and no text normalisation; other models
    raise ``ValueError``. No special tokens are added. Null or empty text produces ``[0]``. Rows are
    processed independently, without a shuffle.
    """
    model = Path(model_path).read_bytes()
    counter = PrefixCounter(model)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [
        len(tokenizer.encode(_SELF_TEST_TEXT[:end]))
        for end in range(len(_SELF_TEST_TEXT) + 1)
    ]
    if counter.prefix_counts(pa.array([_SELF_TEST_TEXT])).to_pylist() != [expected]:
        raise ValueError(
            f"{model_path} is not an unnormalised BPE model with byte fallback"
        )
    prefix_counts_udf = batched_udf(counter.prefix_counts, "array<int>")
    return docs_df.withColumn("prefix_tokens", prefix_counts_udf(text_col))


def total_tokens(prefix_tokens: Column | str) -> Column:
    return element_at(prefix_tokens, -1)


def max_prefix_length(prefix_tokens: Column | str, max_tokens: int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens.

    Counts can decrease when a longer piece is completed, so the search starts from the end.
    """
    within_limit = reverse(
        transform(prefix_tokens, lambda num_tokens: num_tokens <= max_tokens)
    )
    position_from_end = when(total_tokens(prefix_tokens) <= max_tokens, 1)
    return size(prefix_tokens) - position_from_end.otherwise(
        array_position(within_limit, True)
    )


def truncate(
    text: Column | str, prefix_tokens: Column | str, max_tokens: int
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``max_tokens`` tokens."""
    return F.left(text, max_prefix_length(prefix_tokens, max_tokens).cast("int"))


class PrefixCounter:
    """Count prefix tokens by dynamic programming over a trie of the model's vocabulary."""

    def __init__(self, model: bytes):
        self._pairs = _PairCompatibilityCache(model)
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(self._pairs.pieces)
            if piece
        }
        alphabet = {
            char: n for n, char in enumerate(sorted(set("".join(vocab))), start=1)
        }
        self._width = len(alphabet) + 1
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[code_points(alphabet)] = list(alphabet.values())
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARK)]
        self._piece_lengths = np.array([len(piece) for piece in self._pairs.pieces])

        bigrams = {pair for piece in vocab for pair in pairwise(piece)}
        self._bigrams = [
            alphabet[left] * self._width + alphabet[right] for left, right in bigrams
        ]

        # Trie node n represents prefixes[n]; its incoming edge has index n - 1.
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[s[:-1]] * self._width + alphabet[s[-1]] for s in prefixes[1:]]
        )
        paths = [
            [vocab[s[:n]] for n in range(len(s) + 1) if s[:n] in vocab]
            for s in prefixes
        ]
        self._path_bounds = lengths_to_offsets([len(path) for path in paths])
        self._path_pieces = np.array([piece_id for path in paths for piece_id in path])

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_joinable"
        }

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Boolean lookup table of the symbol bigrams that occur in any piece."""
        joinable = np.zeros(self._width**2, bool)
        joinable[self._bigrams] = True
        return joinable

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every prefix of each text, from empty to full length.

        No token can span a character bigram that is absent from the vocabulary. Texts are split at
        these boundaries into independent segments, and each distinct segment is computed once.
        """
        # The model prepends a space to each text. That position later represents the empty prefix.
        padded_texts = [f" {text or ''}" for text in texts.to_pylist()]
        codes = code_points(padded_texts)
        text_offsets = lengths_to_offsets([len(text) for text in padded_texts])
        symbols = self._symbols.take(codes)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            symbols[:-1] * np.int64(self._width) + symbols[1:]
        )
        is_boundary[text_offsets] = True
        buffers = [
            None,
            pa.py_buffer(4 * np.flatnonzero(is_boundary)),
            pa.py_buffer(codes),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), np.count_nonzero(is_boundary) - 1, buffers
        )
        encoded = segments.dictionary_encode()

        _, byte_offsets, data = encoded.dictionary.buffers()
        segment_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1) // 4
        )
        segment_counts = self._solve(
            np.frombuffer(data, np.uint32, segment_offsets[-1]), segment_offsets
        )
        deltas = np.diff(segment_counts, prepend=np.int32(0))
        deltas[segment_offsets[:-1]] = segment_counts[segment_offsets[:-1]]

        all_deltas = (
            to_list_array(deltas, segment_offsets)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
        )
        counts = np.cumsum(all_deltas, dtype=np.int32)
        counts -= np.repeat(
            counts[text_offsets[:-1]] - all_deltas[text_offsets[:-1]],
            np.diff(text_offsets),
        )
        counts[text_offsets[:-1]] = 0
        return to_list_array(counts, text_offsets)

    def _solve(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each character, the token count of the segment prefix ending there.

        Iteration ``n`` extends all prefixes with ``n - 1`` tokens. An out-of-vocabulary character
        forms its own segment, with one token per UTF-8 byte.
        """
        counts = (np.searchsorted(_UTF8_LIMITS, codes, side="right") + 1).astype(
            np.int32
        )
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[offsets] = True
        deepest = self._deepest_nodes(self._symbols.take(codes), is_boundary)
        positions = offsets[:-1]
        last_ids = np.full(len(offsets) - 1, self._pairs.start)
        for num_tokens in count(1):
            if not len(positions):
                return counts
            path_starts = self._path_bounds[deepest[positions]]
            num_candidates = self._path_bounds[deepest[positions] + 1] - path_starts
            candidate_ids = self._path_pieces[
                concat_ranges(path_starts, num_candidates)
            ]
            is_compatible = self._pairs.may_follow(
                np.repeat(last_ids, num_candidates), candidate_ids
            )
            last_ids = candidate_ids[is_compatible]
            positions = (
                np.repeat(positions, num_candidates)[is_compatible]
                + self._piece_lengths[last_ids]
            )
            counts[positions - 1] = num_tokens
            is_active = ~is_boundary[positions]
            positions = positions[is_active]
            last_ids = last_ids[is_active]

    def _deepest_nodes(
        self, symbols: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the deepest trie node matched from each position within its segment."""
        deepest = np.zeros(len(symbols), np.int64)
        starts = positions = np.arange(len(symbols))
        while len(positions):
            edge_ids = self._edges.get_indexer(
                deepest[starts] * self._width + symbols[positions]
            )
            has_edge = edge_ids >= 0
            deepest[starts[has_edge]] = edge_ids[has_edge] + 1
            is_active = has_edge & ~is_boundary[positions + 1]
            starts = starts[is_active]
            positions = positions[is_active] + 1
        return deepest


class _PairCompatibilityCache:
    """Cache whether a pair of pieces re-encodes to itself, to avoid repeated tokenizer calls."""

    def __init__(self, model: bytes):
        self._model = model
        self._library = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_ids = list(range(tokenizer.get_piece_size()))
        predicates = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
        )
        is_special = np.any([predicate(piece_ids) for predicate in predicates], axis=0)
        self.pieces = np.where(
            is_special, "", np.array(tokenizer.id_to_piece(piece_ids), object)
        )
        # An out-of-vocabulary sentinel separates a pair from the leading space and marks the start.
        vocab_chars = set("".join(self.pieces))
        self._shield = next(
            chr(code) for code in count(1) if chr(code) not in vocab_chars
        )
        self.start = tokenizer.encode(f"a{self._shield}")[-1]
        self._known = np.zeros(_PAIR_CACHE_SIZE, np.int64)

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check pair compatibility. Each cache slot holds a pair key, negated if incompatible."""
        pair_keys = left_ids * len(self.pieces) + right_ids + 1
        cached = self._known[pair_keys % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(np.abs(cached) != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries = np.where(
                self._ask(*np.divmod(new_keys - 1, len(self.pieces))),
                new_keys,
                -new_keys,
            )
            self._known[new_keys % _PAIR_CACHE_SIZE] = entries
            cached[misses] = entries[inverse]
        return cached > 0

    def _ask(self, left_ids: np.ndarray, right_ids: np.ndarray) -> list[bool]:
        texts = self._shield + self.pieces[left_ids] + self.pieces[right_ids]
        encoded = self._library.encode(texts.tolist(), num_threads=1)
        pairs = np.column_stack([left_ids, right_ids]).tolist()
        return [ids[-2:] == pair for ids, pair in zip(encoded, pairs)]
