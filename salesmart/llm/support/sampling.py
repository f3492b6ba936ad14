"""Size-limited subsets of a DataFrame for model fitting or broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_RESOLUTION = 1 << 53


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*keys), _RESOLUTION) / float(_RESOLUTION)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows``, selected and ordered by a hash of ``key``.

    Rows are prefiltered so that only about twice the sample size needs to be sorted.
    """
    sample_score = deterministic_uniform(key, lit("sample"))
    return (
        df.filter(sample_score < 2 * max_rows / max(total_rows, 1))
        .orderBy(sample_score)
        .limit(max_rows)
    )


def top_n_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the lowest threshold that ``count_col`` exceeds in at most ``max_rows`` rows.

    Counts summing to ``n`` have under ``sqrt(2 * n)`` distinct values, so the histogram is small.
    """
    cumulative_rows = 0
    for value, frequency in sorted(
        map(tuple, df.groupBy(count_col).count().collect()), reverse=True
    ):
        cumulative_rows += frequency
        if cumulative_rows > max_rows:
            return value
    return 0
