"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored with one bit per language in every slot, so the AND of an n-gram's slots is a bitmask
of the languages that contain it. The predicted language is the one that matches the most n-grams
in the text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    shiftleft,
    shiftright,
)

from salesmart.functions.lookups import nested_literal
from salesmart.llm.support.columns import (
    map_batches,
    batched_udf,
    iter_batch_slices,
    with_struct_fields,
)
from salesmart.llm.support.ragged import (
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
)
from salesmart.llm.support.steps import materialize
from salesmart.llm.support.words import code_points, rolling_hashes, mix_hashes
from salesmart.runtime.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A filter's three hash functions are three bit fields of the n-gram's 64-bit hash.
_MAX_SLOT_BITS = 21
_HASH_SHIFTS = (0, 21, 42)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. ``languages[n]`` uses bit ``n % 8`` of ``planes[n // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        indices = range(len(self.languages))
        bits_set = [
            np.count_nonzero(self.planes[n // 8] & (1 << n % 8)) for n in indices
        ]
        return (np.array(bits_set) / self.planes.shape[1]) ** len(_HASH_SHIFTS)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives.

        A text that is null or has no letters gets ``und`` and score 0, as does every text if no
        languages were fitted. Ties are broken alphabetically.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> pa.Array:
            hits, ngram_counts = self._popcounts(texts)
            hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
            scores = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            undetermined_score = np.where(ngram_counts > 0, -1.0, 2.0)
            best_index = np.column_stack([scores, undetermined_score]).argmax(axis=1)
            return to_struct_array(
                lang_pred=labels.take(best_index), score=scores.max(axis=1, initial=0)
            )

        predict_udf = batched_udf(
            predict, "struct<lang_pred: string, score: double>", 1 << 17
        )
        return with_struct_fields(docs, predict_udf(text))

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hits per language and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        slot_mask = self.planes.shape[1] - 1
        for hashes, offsets in _hash_ngrams(texts, self.orders):
            masks = np.full((len(self.planes), len(hashes)), 0xFF, np.uint8)
            for shift in _HASH_SHIFTS:
                masks &= self.planes.take((hashes >> shift) & slot_mask, axis=1)
            for n in range(len(self.languages)):
                hits[:, n] += segment_sums((masks[n // 8] >> n % 8) & 1, offsets)
            ngram_counts += np.diff(offsets)
        return hits, ngram_counts


def fit_language_filters(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    orders: Sequence[int] = (3, 5),
    slot_bits: int = _MAX_SLOT_BITS,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit per-language Bloom filters on the n-grams of rows with non-null text and language.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency``, which bounds the filter's load, and at least ``min_ratio`` times that in any
    other language, which excludes quotations and boilerplate. A filter has ``2 ** slot_bits`` bits.
    """
    if not 0 < slot_bits <= _MAX_SLOT_BITS or min(orders) not in (2, 3):
        raise ValueError(
            f"slot_bits must be 1 to {_MAX_SLOT_BITS}, and the least order 2 or 3"
        )
    examples = (
        docs.select(col(language).cast("string"), text)
        .toDF("language", "text")
        .dropna()
    )
    with scratch_scope(docs.sparkSession):
        counts = materialize(_count_ngrams(examples, orders), "ngram-counts")
        totals_df = (
            counts.groupBy("language").agg(F.sum("count")).limit(MAX_LANGUAGES + 1)
        )
        totals = dict(sorted(totals_df.collect()))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        frequency = (
            col("count") / nested_literal(totals, "map<string,bigint>")[col("language")]
        )
        frequent = counts.withColumn("frequency", frequency).filter(
            frequency >= min_frequency
        )
        ratio = col("frequency") / F.max("frequency").over(Window.partitionBy("gram"))
        selected_ngrams = frequent.withColumn("ratio", ratio).filter(
            col("ratio") >= min_ratio
        )
        planes = _build_bit_planes(selected_ngrams, list(totals), slot_bits)
    return LanguageFilters(tuple(totals), tuple(orders), planes)


def _count_ngrams(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for rows in iter_batch_slices(texts):
                    hashes = np.concatenate(
                        [h for h, _ in _hash_ngrams(texts[rows], orders)]
                    )
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["language", "gram", "count"])

    partial_counts = map_batches(
        examples, count_partition, "language string, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _build_bit_planes(
    ngrams: DataFrame, languages: list[str], slot_bits: int
) -> np.ndarray:
    """Build the bit planes in Spark, so only the filters are collected to the driver."""
    lang_index = (
        array_position(nested_literal(languages, "array<string>"), col("language")) - 1
    )
    slots = [
        shiftright("gram", shift).bitwiseAND((1 << slot_bits) - 1)
        for shift in _HASH_SHIFTS
    ]
    bits = ngrams.select(
        lang_index.alias("number"), explode(array(*slots)).alias("slot")
    )
    base_address = (shiftleft(shiftright("number", 3), slot_bits) + col("slot")) * 8
    bit_addresses = bits.select((base_address + col("number") % 8).alias("address"))
    words = bit_addresses.groupBy(shiftright("address", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits")
    )
    nonzero_words = words.toArrow()
    n_bytes = -(-len(languages) // 8) << slot_bits
    buffer = np.zeros(n_bytes // 8 + 1, "<i8")
    buffer[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return buffer.view(np.uint8)[:n_bytes].reshape(-1, 1 << slot_bits)


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text offsets for each n-gram order."""
    letters, offsets = _extract_letters(texts)
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(letters))
    for order in orders:
        hashes = mix_hashes(rolling_hashes(letters, order)).view(np.int64)
        within_text = remaining[: len(hashes)] >= order
        yield hashes[within_text], lengths_to_offsets(
            np.maximum(lengths - order + 1, 0)
        )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and per-text offsets.

    A single 0 is placed before, between and after the words of each text.
    """
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    codes = code_points(padded)
    letter_codes = np.zeros(int(codes.max()) + 1, np.uint64)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        letter_codes[code] = code * chr(code).isalpha()
    letters = letter_codes.take(codes)
    is_letter = letters > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
