"""Statistical randomness tests for tokens, using only built-in Spark SQL functions.

The characters of a generated key are independent and uniform over the alphabet of its encoding;
those of names, paths and dates are not. Three tests detect deviations from that distribution, and
Fisher's method combines their p-values. Words and names rarely contain digits, so a fourth test,
of letter frequency, is applied to tokens without a digit.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    btrim,
    cbrt,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    octet_length,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from salesmart.functions.binding import let
from salesmart.functions.lookups import nested_literal

# Ordered from the smallest alphabet to the largest. URL-safe Base64 is treated as standard Base64.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "letters and signs": "+/" + ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}

# These account for over half of all letter occurrences in most Latin-script languages.
_COMMON_LETTERS = "aehilnorstu"

# P-values are binned into integer scores: a score of s means p <= exp(-s / _SCORE_BINS_PER_NAT).
_SCORE_BINS_PER_NAT = 32
_MIN_P_VALUE = 1e-30

_LENGTH_CLASSES = 32


def p_value(token: Column) -> Column:
    """Return the combined p-value under the null hypothesis that the token is random.

    This is the probability that a random token of the same length and encoding is at least as
    patterned. The token must consist of three or more characters from the Base64 alphabets. Its
    encoding is inferred as the smallest of ``ALPHABETS`` that contains all its characters.
    """
    encodings = nested_literal(
        [_alphabet_stats(alphabet) for alphabet in ALPHABETS.values()],
        "array<struct<alphabet: string, pairs: double, triples: double>>",
    )

    def run_tests(normalized: Column) -> Column:
        def sum_negative_log_p(encoding: Column) -> Column:
            letter_log_p = _log_upper_tail(
                _letter_frequency_z_score(normalized, encoding["alphabet"])
            )
            return -(
                _log_upper_tail(_uniformity_z_score(normalized, encoding["alphabet"]))
                + _log_two_sided_tail(
                    _runs_z_score(normalized, encoding["pairs"], encoding["triples"])
                )
                + _log_two_sided_tail(
                    _serial_correlation_z_score(normalized, encoding["alphabet"])
                )
                + when(_lacks_digit(normalized), letter_log_p).otherwise(0.0)
            )

        matching_encodings = F.filter(
            encodings, lambda encoding: btrim(normalized, encoding["alphabet"]) == ""
        )
        return let(matching_encodings[0], sum_negative_log_p)

    def fisher_p_value(x: Column) -> Column:
        fourth_term = when(_lacks_digit(token), x * x * x / 6).otherwise(0.0)
        return least(exp(-x) * (1 + x + x * x / 2 + fourth_term), lit(1.0))

    return let(let(translate(token, "-_", "+/"), run_tests), fisher_p_value)


def fit_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> dict[int, int]:
    """Return, per token family, the minimum score at which a ``token`` is rejected as non-random.

    Applies the Benjamini-Hochberg procedure to all distinct tokens: the expected fraction of
    rejected tokens that are actually random is at most ``false_discovery_rate``. Long tokens give
    far smaller p-values than short ones, so each power-of-two length bucket is its own family.
    Tokens without a digit have separate families: they are mostly words, and rejecting them in a
    shared family would increase the fraction of real keys rejected among the other tokens.
    """
    token = col("token")
    scored = tokens.select(xxhash64(token), _token_family(token), _pattern_score(token))
    histogram = (
        scored.toDF("token", "family", "grade")
        .distinct()
        .groupBy("family", "grade")
        .count()
    )
    counts_by_family: dict[int, Counter] = defaultdict(Counter)
    for family, score, count in histogram.collect():
        counts_by_family[family][score] = count
    cutoffs = {}
    for family, score_counts in counts_by_family.items():
        n_rejected, n_tested = 0, score_counts.total()
        for score in sorted(score_counts, reverse=True):
            n_rejected += score_counts[score]
            if (
                math.exp(-score / _SCORE_BINS_PER_NAT)
                <= false_discovery_rate * n_rejected / n_tested
            ):
                cutoffs[family] = score
    return cutoffs


def looks_random(token: Column, cutoffs: Mapping[int, int]) -> Column:
    """Return whether the tests fail to reject the hypothesis that the token is random."""
    cutoff_lookup = nested_literal(
        [cutoffs.get(family) for family in range(2 * _LENGTH_CLASSES)], "array<int>"
    )
    return coalesce(
        _pattern_score(token) < cutoff_lookup[_token_family(token)], lit(True)
    )


def _token_family(token: Column) -> Column:
    length_class = F.length(F.bin(F.length(token))) - 1
    return length_class + when(_lacks_digit(token), _LENGTH_CLASSES).otherwise(0)


def _lacks_digit(token: Column) -> Column:
    return ~token.rlike("[0-9]")


def _pattern_score(token: Column) -> Column:
    return floor(-_SCORE_BINS_PER_NAT * ln(greatest(p_value(token), lit(_MIN_P_VALUE))))


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet as a Wilson-Hilferty z-score."""
    length = octet_length(token)
    alphabet_size = F.length(alphabet)

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - octet_length(replace(token, symbol)), 2)

    sum_of_squares = aggregate(split(alphabet, ""), lit(0.0), add_squared_count)
    variance = 2 / (9 * (alphabet_size - 1))
    cube_root = cbrt(
        (sum_of_squares * alphabet_size / length - length) / (alphabet_size - 1)
    )
    return (cube_root - 1 + variance) / sqrt(variance)


def _runs_z_score(token: Column, pair_prob: Column, triple_prob: Column) -> Column:
    """Return the z-score of the number of runs of digits, uppercase, lowercase or punctuation."""
    n_runs = regexp_count(token, lit("[0-9]+|[A-Z]+|[a-z]+|[+/]+"))
    n_pairs = octet_length(token) - 1
    variance = n_pairs * pair_prob * (1 - pair_prob) + 2 * (n_pairs - 1) * (
        triple_prob - pair_prob * pair_prob
    )
    return (n_runs - 1 - n_pairs * (1 - pair_prob)) / sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet positions."""
    alphabet_size = F.length(alphabet)
    n_pairs = octet_length(token) - 1
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )

    def sum_lagged_products(positions: Column) -> Column:
        previous = F.slice(positions, 1, n_pairs)
        current = F.slice(positions, 2, n_pairs)
        products = zip_with(previous, current, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return (
        let(centred, sum_lagged_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / sqrt(n_pairs)
    )


def _letter_frequency_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the excess of common letters, using Anscombe's arcsine transform."""

    def count_common_letters(symbols: Column) -> Column:
        return regexp_count(symbols, lit(f"[{_COMMON_LETTERS}]"))

    length = octet_length(token)
    observed = (count_common_letters(token) + 3 / 8) / (length + 3 / 4)
    expected = count_common_letters(alphabet) / F.length(alphabet)
    return sqrt(4 * length + 2) * (asin(sqrt(observed)) - asin(sqrt(expected)))


def _log_upper_tail(z_score: Column) -> Column:
    def log_survival(z: Column) -> Column:
        return when(z >= 0, _log_normal_tail_approx(z)).otherwise(
            log1p(-exp(_log_normal_tail_approx(-z)))
        )

    return let(z_score, log_survival)


def _log_two_sided_tail(z_score: Column) -> Column:
    return least(let(F.abs(z_score), _log_normal_tail_approx) + math.log(2), lit(0.0))


def _log_normal_tail_approx(z: Column) -> Column:
    """Approximate the log of the standard normal upper-tail probability for z >= 0.

    The probability is accurate to within 0.3% (Borjesson and Sundberg, 1979).
    """
    return -z * z / 2 - ln(
        math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * sqrt(z * z + 5.51))
    )


def _alphabet_stats(alphabet: str) -> dict:
    """Return the alphabet and the probabilities that two and three random symbols share a class."""
    class_counts = Counter(
        (symbol.isdigit(), symbol.isupper(), symbol.islower()) for symbol in alphabet
    )
    class_probs = [count / len(alphabet) for count in class_counts.values()]
    pair_prob, triple_prob = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    return {"alphabet": alphabet, "pairs": pair_prob, "triples": triple_prob}
