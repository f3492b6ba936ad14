"""BPE encoding via a lookup table of distinct words, and decoding via a table of subword pieces.

A corpus has far fewer distinct words than word occurrences. Spark splits the texts and counts the
words, the tokenizer encodes each distinct word once, and the token ids are joined back by position.
Frequent words would be hot keys in that join, so they use a map-side join against a size-limited
broadcast table. Only occurrences of the remaining words are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from salesmart.llm.support.columns import (
    ROW_KEY,
    join_by_row_key,
    map_batches,
    row_key,
    batched_udf,
    iter_batch_slices,
    unique_column_name,
)
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    segment_sums,
)
from salesmart.llm.support.sampling import top_n_cutoff
from salesmart.llm.support.steps import materialize
from salesmart.llm.support.varints import encode_varints, decode_varints
from salesmart.llm.support.words import split_words, string_hashes

# Number of token ids or words processed per batch.
ID_BATCH_SIZE = 1 << 18

_MAX_BROADCAST_WORD_BYTES = 32
_RARE_WORD_INDEX = -1
_SELF_TEST_TEXT = " It's  a\ttest,\nof 2 lines. "


class WordTokenizer:
    """Wrapper for a ``tokenizers`` BPE file, which must have an end-of-word suffix and no decoder.

    Truncation, padding and special token insertion are disabled. The underlying tokenizer is loaded
    lazily, only inside tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        config = json.loads(self._definition)
        if config["decoder"] or not config["model"].get("end_of_word_suffix"):
            raise ValueError(f"{path} does not encode and decode word by word")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encodings = tokenizer.encode_batch(
            [_SELF_TEST_TEXT, *_SELF_TEST_TEXT.split()], add_special_tokens=False
        )
        if encodings[0].ids != [
            token_id for encoding in encodings[1:] for token_id in encoding.ids
        ]:
            raise ValueError("the tokenizer does not encode word by word")
        return tokenizer

    def encode(self, words: pa.Array) -> pa.Array:
        encodings = self._library.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def piece_table(self) -> PieceTable:
        config = json.loads(self._definition)
        id_to_piece = {
            token_id: piece for piece, token_id in config["model"]["vocab"].items()
        }
        id_to_piece |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        return PieceTable(
            pa.array(
                [id_to_piece.get(token_id) for token_id in range(max(id_to_piece) + 2)]
            )
        )


@dataclass(frozen=True)
class PieceTable:
    """Subword pieces indexed by token id, with a trailing null sentinel."""

    pieces: pa.Array

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids to space-separated pieces, including special tokens.

        Null and unknown ids are skipped. A null array decodes to an empty string.
        """
        return batched_udf(self.join, "string", ID_BATCH_SIZE)(token_ids)

    def join(self, id_lists: pa.Array) -> pa.Array:
        """Look up and concatenate pieces within a task, preserving order without a shuffle."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        pieces = self.pieces.take(np.minimum(ids, len(self.pieces) - 1))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        valid_counts = segment_sums(
            pieces.is_valid().to_numpy(zero_copy_only=False), offsets
        )
        return pc.binary_join(
            to_list_array(pieces.drop_null(), lengths_to_offsets(valid_counts)), " "
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    text_column: str = "text",
    id_column: str = "doc_id",
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Replace the text column with ``token_ids``, equivalent to tokenizing each full text.

    At most ``broadcast_words`` words of up to 32 bytes are broadcast; this limit does not affect
    the result. Null or blank text produces no tokens. Document ids may be null or duplicated;
    every input row is returned.
    """
    words_df = materialize(build_word_table(docs, tokenizer, text_column), "word-table")
    is_short = octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    cutoff = top_n_cutoff(words_df.filter(is_short), "count", broadcast_words)
    is_frequent = is_short & (col("count") > cutoff)
    frequent_words = (
        words_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    word_index = _WordIndex(frequent_words["word"].combine_chunks())
    frequent_ids = frequent_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))

    join_key = row_key(id_column, text_column)
    rare_words = batched_udf(word_index.rare_words, "array<string>")(text_column)
    rare_words_df = docs.select(join_key.alias(ROW_KEY), rare_words.alias("words"))
    rare_ids_df = materialize(
        _lookup_rare_words(rare_words_df, words_df.filter(~is_frequent)),
        "rare-word-ids",
    )

    key_column = unique_column_name(docs, "_row")
    layout_column = unique_column_name(docs, "_layout")
    temp_columns = {
        key_column: join_key,
        layout_column: batched_udf(word_index.layouts, "binary")(text_column),
    }
    joined_df, lookup_column = join_by_row_key(
        docs.withColumns(temp_columns).drop(text_column), col(key_column), rare_ids_df
    )

    def assemble_token_ids(
        layouts: pa.Array, rare_ids: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        ids_by_word = to_list_array(
            rare_ids.flatten(), lengths_to_offsets(lengths.flatten().to_numpy())
        )
        return _merge_token_ids(layouts, frequent_ids, ids_by_word)

    assemble_udf = batched_udf(assemble_token_ids, "array<int>", ID_BATCH_SIZE)
    ids = assemble_udf(
        layout_column, col(lookup_column)["ids"], col(lookup_column)["lengths"]
    )
    return joined_df.withColumn("token_ids", ids).drop(
        key_column, layout_column, lookup_column
    )


def build_word_table(
    docs: DataFrame, tokenizer: WordTokenizer, text_column: str = "text"
) -> DataFrame:
    """Split on ASCII whitespace and return each distinct ``word`` with its ``count`` and ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = split_words(batch[0]).flat.value_counts().flatten()
            yield pa.record_batch([words, counts], ["word", "count"])

    partial_counts_df = map_batches(
        docs.select(text_column), count_words, "word string, count long"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    return counts_df.withColumn(
        "ids", batched_udf(tokenizer.encode, "array<int>", 1 << 15)("word")
    )


class _WordIndex:
    """Hash-based word index that verifies matches by string comparison to guard against collisions."""

    def __init__(self, words: pa.Array):
        hash_batches = [
            string_hashes(words[batch_slice])
            for batch_slice in iter_batch_slices(words)
        ]
        hashes = np.concatenate([np.empty(0, np.uint64), *hash_batches])
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]
        self._words = words

    def layouts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as varint word indices. The most frequent words take one byte."""
        words = split_words(texts)
        return encode_varints(
            self._numbers(words.flat) - _RARE_WORD_INDEX, words.bounds
        )

    def rare_words(self, texts: pa.Array) -> pa.Array:
        """Return the words in each text that are not in the index, in their original order."""
        words = split_words(texts)
        is_rare = self._numbers(words.flat) == _RARE_WORD_INDEX
        return to_list_array(
            words.flat.filter(is_rare),
            lengths_to_offsets(segment_sums(is_rare, words.bounds)),
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        if not len(self._words):
            return np.full(len(words), _RARE_WORD_INDEX, np.int32)
        encoded = words.dictionary_encode()
        positions = np.searchsorted(self._hashes, string_hashes(encoded.dictionary))
        word_indices = self._order.take(positions, mode="clip")
        is_match = pc.equal(self._words.take(word_indices), encoded.dictionary)
        return np.where(is_match, word_indices, np.int32(_RARE_WORD_INDEX))[
            encoded.indices.to_numpy()
        ]


def _lookup_rare_words(rare_words_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return each row's rare-word token ``ids`` in order, with per-word token counts as ``lengths``."""
    occurrences_df = rare_words_df.select(
        ROW_KEY, posexplode_outer("words").alias("position", "word")
    )
    encoded_df = occurrences_df.join(lookup_df.select("word", "ids"), "word")
    sorted_entries = sort_array(collect_set(struct("position", "ids")))
    grouped_df = encoded_df.groupBy(ROW_KEY).agg(sorted_entries["ids"].alias("ids"))
    return grouped_df.withColumns(
        {"ids": flatten("ids"), "lengths": transform("ids", size)}
    )


def _merge_token_ids(
    layouts: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Merge the token ids of frequent and rare words in the original word order."""
    word_indices, offsets = decode_varints(layouts)
    word_indices += _RARE_WORD_INDEX
    is_rare = word_indices == _RARE_WORD_INDEX
    combined_ids = pa.concat_arrays(
        [rare_ids, frequent_ids.take(word_indices[~is_rare])]
    )
    positions = (
        np.where(is_rare, np.cumsum(is_rare), len(rare_ids) + np.cumsum(~is_rare)) - 1
    )
    ids, lengths = from_list_array(combined_ids.take(positions))
    return to_list_array(ids, lengths_to_offsets(lengths)[offsets])
