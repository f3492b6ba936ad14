"""Remove passages duplicated from an earlier document, using Aho-Corasick matching.

1. Assign each sliding window of words an *anchor* (minimizer): the minimum hash of the shorter
   n-grams inside it. Identical windows have identical anchors. Consecutive windows that share an
   anchor are merged into one span, called a *stretch*.
2. Compare spans whose anchor occurs in multiple documents, window by window. Merge the confirmed
   duplicate windows into *passages*, each tagged with the first document that contains it.
3. Partition the passages into shards by anchor, and build one automaton per shard.
4. Scan the documents, routing each span to the only shard that can match it, so the work does not
   grow with the number of shards. Matching compares the exact text.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    inline_outer,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    split,
    struct,
    xxhash64,
)

from salesmart.llm.support.columns import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    batched_udf,
    with_struct_fields,
)
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from salesmart.llm.support.steps import materialize, materialize_with_cleanup
from salesmart.llm.support.tiles import compare_in_tiles
from salesmart.llm.support.words import (
    Words,
    rolling_hashes,
    mix_hashes,
    sliding_reduce,
    split_words,
)
from salesmart.operators.frames import union_all
from salesmart.operators.joins import join_dimensions

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class _Spans(NamedTuple):
    """The anchor, hash, start position and word count of each span, in text order."""

    anchors: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    text: str = "text",
    id_column: str = "doc_id",
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by single spaces) and
    ``repeats``. Each entry in ``repeats`` is a removed occurrence, given as word positions
    ``start`` to ``end`` (exclusive) and the ``first_id`` that contains the passage.
    ``shard_bytes`` is the approximate limit on the size of the passages in one automaton.

    Windows are matched against the original input. Duplicates within one document, or across rows
    that share an id, are retained. A null text has zero words. Rows with a null id are excluded
    from matching, so they neither lose words nor cause removals from other rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    key = row_key(id_column, text)
    texts = docs.select(key, col(id_column).cast("long"), text).toDF(
        ROW_KEY, "id", "text"
    )

    def find_repeats() -> DataFrame:
        spans = materialize(_find_candidate_spans(texts.dropna(), window), "stretches")
        passages = materialize_with_cleanup(
            docs.sparkSession, "passages", lambda: _confirm_passages(spans, window)
        )
        matches = _find_repeated_occurrences(spans, passages, shard_bytes)
        repeats = sort_array(collect_set(struct("start", "end", "first_id")))
        return matches.groupBy(ROW_KEY).agg(repeats.alias("repeats"))

    joined, result_column = join_by_row_key(
        docs, key, materialize_with_cleanup(docs.sparkSession, "repeats", find_repeats)
    )
    repeats = coalesce(col(result_column)["repeats"], array())
    remove_spans_udf = batched_udf(
        _cut_out, "struct<n_words: long, n_removed: long, kept_text: string>"
    )
    deduplicated = with_struct_fields(
        joined, remove_spans_udf(text, repeats["start"], repeats["end"])
    )
    return deduplicated.withColumn("repeats", repeats).drop(result_column)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs in multiple documents.

    Only these spans can contain a duplicate window. Each ``phrase`` is emitted once per document,
    with all its ``starts``. A text that repeats a single word has a span at every position, and
    would otherwise grow by a factor of the window length.
    """

    def extract_anchors(batch: pa.Array) -> pa.Array:
        words = split_words(batch)
        spans = _extract_spans(words, window)
        return to_list_array(spans.anchors, np.searchsorted(spans.starts, words.bounds))

    def extract_candidates(batch: pa.Array, candidate_anchors: pa.Array) -> pa.Array:
        words = split_words(batch)
        spans = _extract_spans(words, window)
        is_candidate = pc.is_in(spans.anchors, candidate_anchors.flatten()).to_numpy(
            zero_copy_only=False
        )
        candidates = _Spans(*(values[is_candidate] for values in spans))
        doc_indices = np.searchsorted(words.bounds, candidates.starts, side="right") - 1
        order = np.lexsort([candidates.hashes, doc_indices])
        is_group_start = np.diff(doc_indices, prepend=-1) > 0
        is_group_start[1:] |= np.diff(candidates.hashes[order]) != 0
        first_indices = order[is_group_start]
        group_offsets = np.append(np.flatnonzero(is_group_start), len(order))
        distinct_spans = to_struct_array(
            anchor=candidates.anchors[first_indices],
            starts=to_list_array(
                candidates.starts[order] - words.bounds[doc_indices], group_offsets
            ),
            phrase=words.phrases(
                candidates.starts[first_indices], candidates.lengths[first_indices]
            ),
        )
        return to_list_array(
            distinct_spans,
            np.searchsorted(doc_indices[is_group_start], np.arange(len(batch) + 1)),
        )

    doc_anchors = texts.select(
        "id", batched_udf(extract_anchors, "array<long>")("text").alias("anchors")
    )
    anchor_rows = materialize(doc_anchors, "anchors").select(
        "id", explode("anchors").alias("anchor")
    )
    anchor_stats = anchor_rows.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("is_shared")
    )
    shared_anchors = materialize(
        anchor_stats.filter("is_shared").select("anchor"), "shared-anchors"
    )
    candidate_rows = join_dimensions(
        anchor_rows, {"anchor": shared_anchors}, ["id"], "left_semi"
    )
    candidate_docs = materialize(
        candidate_rows.groupBy("id").agg(collect_set("anchor").alias("wanted")),
        "suspects",
    )
    candidates_udf = batched_udf(
        extract_candidates,
        "array<struct<anchor: long, starts: array<long>, phrase: string>>",
    )
    doc_spans = texts.join(candidate_docs, "id").withColumn(
        "stretches", candidates_udf("text", "wanted")
    )
    return doc_spans.select(ROW_KEY, "id", inline_outer("stretches")).dropna(
        subset="anchor"
    )


def _confirm_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return the ``anchor``, ``phrase`` and first ``id`` of passages covering all duplicate windows.

    Windows contained in exactly the same set of distinct spans always co-occur, so they are merged
    into one passage, sliced from one of those spans from the first window to the last. Windows in
    between may also occur in other spans. However, all windows overlap at the anchor, so any span
    that contains the first and last also contains those in between.
    """

    def hash_windows(phrases: pa.Array) -> pa.Array:
        words = split_words(phrases)
        window_counts = words.counts - window + 1
        hashes = rolling_hashes(words.hashes(), window)[
            concat_ranges(words.bounds[:-1], window_counts)
        ]
        return to_list_array(hashes.view(np.int64), lengths_to_offsets(window_counts))

    id_ranges = stretches.groupBy("anchor", "phrase").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    distinct_spans = materialize(
        id_ranges.withColumn("stretch", xxhash64("phrase")), "distinct-stretches"
    )
    hashed = distinct_spans.withColumn(
        "windows", batched_udf(hash_windows, "array<long>")("phrase")
    )
    windows = hashed.select("*", posexplode_outer("windows").alias("offset", "window"))
    window_stats = windows.groupBy("anchor", "window").agg(
        F.min("first").alias("id"),
        F.max("last").alias("last"),
        bit_xor("stretch").alias("holders"),
        F.min("stretch").alias("stretch"),
        min_by("offset", "stretch").alias("offset"),
    )
    duplicate_groups = window_stats.filter("id < last").groupBy(
        "anchor", "stretch", "holders", "id"
    )
    n_windows = F.max("offset") - F.min("offset") + 1
    extents = duplicate_groups.agg(
        F.min("offset").alias("offset"), n_windows.alias("windows")
    )
    passage_words = F.slice(
        split("phrase", " "), col("offset") + 1, col("windows") + window - 1
    )
    source_spans = distinct_spans.select("anchor", "stretch", "phrase")
    joined = materialize(extents, "extents").join(source_spans, ["anchor", "stretch"])
    return joined.select("anchor", "id", array_join(passage_words, " ").alias("phrase"))


def _find_repeated_occurrences(
    stretches: DataFrame, passages: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return every occurrence of a passage outside the first document that contains it."""
    phrase_bytes = octet_length("phrase")
    # Target an eighth of each shard's capacity, since every passage is matched by several spans.
    n_shards = (
        8 * (passages.agg(F.sum(phrase_bytes)).first()[0] or 0) // shard_bytes + 1
    )
    tile_columns = {
        "group": pmod("anchor", lit(n_shards)),
        "weight": phrase_bytes,
        "is_left": col("starts").isNull(),
        "is_right": col("starts").isNotNull(),
    }
    combined = union_all([stretches, passages]).withColumns(tile_columns).drop("anchor")
    key_type = stretches.schema[ROW_KEY].dataType.simpleString()
    schema = f"{ROW_KEY} {key_type}, start long, end long, first_id long"
    return compare_in_tiles(
        combined, _match_passages, schema, shard_bytes, ["id", "phrase"]
    )


def _match_passages(
    tile: pa.Table, passages: np.ndarray, stretches: np.ndarray
) -> pa.Table:
    """Build an automaton from a shard's passages and search the shard's spans with it."""
    # Pad each phrase with spaces so that matches align with word boundaries.
    phrases = [f" {phrase} " for phrase in tile["phrase"].to_pylist()]
    ids = tile["id"].to_pylist()
    starts = tile["starts"].to_pylist()
    automaton = ahocorasick.Automaton()
    for row in passages:
        automaton.add_word(phrases[row], (ids[row], phrases[row].count(" ") - 1))
    automaton.make_automaton()
    matches = []
    for row in stretches:
        for last_char_index, (first_id, length) in automaton.iter(phrases[row]):
            if first_id < ids[row]:
                end = phrases[row].count(" ", 0, last_char_index)
                matches += [
                    (row, offset + end - length, offset + end, first_id)
                    for offset in starts[row]
                ]
    row_indices, start, end, first_ids = np.array(matches, np.int64).reshape(-1, 4).T
    keys = tile[ROW_KEY].take(row_indices)
    return pa.table({ROW_KEY: keys, "start": start, "end": end, "first_id": first_ids})


def _extract_spans(words: Words, window: int) -> _Spans:
    anchor_length = window // 3 + 1
    ngram_hashes = rolling_hashes(words.hashes(), anchor_length)
    # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
    keys = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    min_keys = sliding_reduce(keys, window - anchor_length + 1, np.minimum)[
        window_starts
    ]
    anchor_positions = (min_keys & _POSITION_MASK).view(np.int64)
    first_indices = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = window_starts[first_indices]
    lengths = np.diff(first_indices, append=len(window_starts)) + window - 1
    hashes = lengths.astype(np.uint64)
    for offset in range(0, 2 * window, anchor_length):
        hashes = (
            mix_hashes(hashes)
            + ngram_hashes[starts + np.minimum(offset, lengths - anchor_length)]
        )
    return _Spans(
        ngram_hashes[anchor_positions[first_indices]].view(np.int64),
        hashes,
        starts,
        lengths,
    )


def _cut_out(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = split_words(texts)
    coverage_deltas = np.zeros(len(words.flat) + 1, np.int64)
    for boundaries, delta in ((starts, 1), (ends, -1)):
        positions, counts = from_list_array(boundaries)
        np.add.at(
            coverage_deltas, positions + np.repeat(words.bounds[:-1], counts), delta
        )
    is_kept = np.cumsum(coverage_deltas[:-1]) == 0
    kept_counts = segment_sums(is_kept, words.bounds)
    kept_text = pc.binary_join(
        to_list_array(words.flat.filter(is_kept), lengths_to_offsets(kept_counts)), " "
    )
    return to_struct_array(
        n_words=words.counts, n_removed=words.counts - kept_counts, kept_text=kept_text
    )
