"""Detect and redact credentials, using only built-in Spark SQL functions.

Regular expressions match secrets with a known format. In addition, any long token is reported if
the tests in :mod:`salesmart.llm.randomness` cannot distinguish it from a random one. Texts are
scanned twice, to fit the corpus-wide cutoffs and to extract the spans, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from salesmart.functions.binding import let
from salesmart.llm import randomness
from salesmart.llm.support.expressions import prefix_scan

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for known secret formats. In an assignment, the secret is the second capture group.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"

# Candidates for the randomness tests: maximal runs of 16 or more characters that mix at least two
# of digits, uppercase and lowercase, either purely alphanumeric or containing Base64 punctuation.
_PLAIN, _SIGNED = "[A-Za-z0-9]", "[A-Za-z0-9+/_-]"
_LONG_RUN = "(?<!{0})(?={0}{{16}})"
_MIXED = "(?:(?={0}*?[0-9])(?={0}*?[A-Za-z])|(?={0}*?[A-Z])(?={0}*?[a-z]))"
_WHOLE_RUN = _LONG_RUN + _MIXED + "{1}{0}+"
_CANDIDATES = (
    _WHOLE_RUN.format(_PLAIN, ""),
    _WHOLE_RUN.format(_SIGNED, f"(?={_PLAIN}*[+/_-])"),
)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and ``end`` (exclusive).

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order, and may overlap.
    A higher ``false_discovery_rate`` rejects more tokens as non-random, so fewer identifiers are
    reported but more keys are missed. A null or empty text has no spans, and duplicate texts do
    not affect the tests.

    An ``assign`` span covers the assigned value; with ``whole_matches`` it starts at the keyword.
    """
    spans = _secret_spans(docs, text, false_discovery_rate, whole_matches)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    placeholder: str = "<SECRET>",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each group of overlapping secrets with ``placeholder``; null texts stay null."""
    content = col(text)

    def redact_spans(spans: Column) -> Column:
        def join_segments(previous_ends: Column) -> Column:
            def extract_preceding_text(span: Column, i: Column) -> Column:
                gap = span["start"] - previous_ends[i]
                return when(gap >= 0, substring(content, previous_ends[i] + 1, gap))

            suffix = substr(content, element_at(previous_ends, -1) + 1)
            return concat_ws(
                placeholder, transform(spans, extract_preceding_text), suffix
            )

        running_max_ends = prefix_scan(
            spans["end"], lambda acc, end: greatest(acc, end)
        )
        redacted = let(array_prepend(running_max_ends, 0), join_segments)
        return when(size(spans) > 0, redacted).otherwise(content)

    return docs.withColumn(
        text, let(_secret_spans(docs, text, false_discovery_rate), redact_spans)
    )


def _secret_spans(
    docs: DataFrame, text: str, false_discovery_rate: float, whole_matches: bool = False
) -> Column:
    # Every candidate lies in a long run, so one prefilter lets most prose skip the candidate regexes.
    prefiltered_text = when(col(text).rlike(_LONG_RUN.format(_SIGNED)), col(text))

    def extract_candidates(content: Column) -> Column:
        return concat(
            *[regexp_extract_all(content, lit(pattern), 0) for pattern in _CANDIDATES]
        )

    tokens = docs.select(
        explode(let(prefiltered_text, extract_candidates)).alias("token")
    )
    cutoffs = randomness.fit_cutoffs(tokens, false_discovery_rate)
    spans = concat(
        _pattern_spans(
            col(text),
            "assign",
            _ASSIGNMENT,
            partial(_assigned_length, whole=whole_matches),
        ),
        _pattern_spans(col(text), "access", _ACCESS_KEY, F.length),
        _pattern_spans(col(text), "hex", _HEX, F.length),
        let(prefiltered_text, lambda content: _random_spans(content, cutoffs)),
    )

    def decode_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(sort_array(spans), decode_kind)


def _assigned_length(match: Column, whole: bool) -> Column:
    value_length = F.length(regexp_extract(match, _ASSIGNMENT, 2))
    if whole:
        return when(value_length >= _MIN_ASSIGNED_LENGTH, F.length(match))
    return let(
        value_length, lambda length: when(length >= _MIN_ASSIGNED_LENGTH, length)
    )


def _random_spans(text: Column, cutoffs: Mapping[int, int]) -> Column:
    def length_if_random(token: Column) -> Column:
        return when(randomness.looks_random(token, cutoffs), F.length(token))

    matches = concat(*[_find_matches(text, pattern) for pattern in _CANDIDATES])
    return _matches_to_spans(matches, "random", length_if_random)


def _pattern_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    return _matches_to_spans(_find_matches(text, pattern), kind, length_fn)


def _matches_to_spans(
    matches: Column, kind: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return a span over each match's suffix, sized by ``length_fn``. Null drops the match."""

    def to_span(match: Column) -> Column:
        start = match["end"] - length_fn(match["text"])
        kind_index = lit(KINDS.index(kind))
        return struct(
            start.alias("start"), kind_index.alias("kind"), match["end"].alias("end")
        )

    return F.filter(transform(matches, to_span), lambda span: span["start"].isNotNull())


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text`` and ``end``, the cumulative sum of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(segment_lengths, lambda acc, length: acc + length)
        matches_with_ends = zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        return when(size(matches) > 0, matches_with_ends).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
