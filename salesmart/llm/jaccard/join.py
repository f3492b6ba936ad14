"""Group near-duplicate documents with an exact Jaccard similarity join.

Jaccard distance is a metric. Pivot documents partition the corpus into Voronoi regions, and the
triangle inequality determines which boundary documents must be replicated to other regions. Large
regions are split recursively, and each region is then joined exactly (based on Jacox and Samet,
"Metric space similarity joins", 2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, when

from salesmart.llm.jaccard import probes, regions
from salesmart.llm.jaccard.space import ShingleSpace
from salesmart.llm.support.columns import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    flatten_struct,
    unique_column_name,
)
from salesmart.llm.support.links import (
    LINK_SUMMARY_SCHEMA,
    merge_exact_duplicates,
    resolve_links,
    summarize_links,
)
from salesmart.llm.support.steps import materialize, materialize_with_cleanup
from salesmart.llm.support.tiles import compare_in_tiles
from salesmart.operators.joins import join_dimensions

# When sizing tiles, a document counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 512


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    text: str = "text",
    id_column: str = "doc_id",
    region_rows: int = 512,
) -> DataFrame:
    """Link documents whose word shingle sets meet the Jaccard ``similarity`` threshold.

    Adds ``n_shingles``, ``n_links`` (the number of other rows linked directly) and
    ``component_id`` (the smallest id in the connected component). There are no false negatives.
    Each task compares about ``region_rows`` by ``region_rows`` documents at a time.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words yields one shingle. A null or blank text has no shingles and no links. Duplicate rows link
    to each other, and rows that share an id are in the same component unless they are blank. A row
    with a null id has no links and no component.
    """
    groups = _materialize_groups(
        docs, shingle_words, similarity, text, id_column, region_rows
    )
    return flatten_struct(*join_by_row_key(docs, row_key(id_column, text), groups))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    text: str = "text",
    id_column: str = "doc_id",
    region_rows: int = 512,
) -> DataFrame:
    """Keep the document with the smallest id from each of the :func:`jaccard_groups`.

    Rows with a null id or no words are kept. Rows with the same id and text are deduplicated.
    """
    groups = _materialize_groups(
        docs, shingle_words, similarity, text, id_column, region_rows
    )
    key = unique_column_name(docs, "_key")
    canonical = groups.filter(col("component_id").eqNullSafe(col(ROW_KEY)["id"]))
    # Duplicate rows are combined before the shuffle, and the join reuses that shuffle.
    distinct = docs.withColumn(key, row_key(id_column, text)).dropDuplicates([key])
    return distinct.join(
        canonical.select(col(ROW_KEY).alias(key)), key, "left_semi"
    ).drop(key)


def _materialize_groups(
    docs: DataFrame,
    n_words: int,
    similarity: float,
    text: str,
    id_column: str,
    region_rows: int,
) -> DataFrame:
    if n_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    space = ShingleSpace(n_words, Fraction(similarity).limit_denominator(1_000_000))
    columns = [row_key(id_column, text), col(id_column).cast("long"), text]
    keyed_docs = docs.select(*columns).toDF(ROW_KEY, "id", "text")
    return materialize_with_cleanup(
        docs.sparkSession,
        "groups",
        lambda: _compute_groups(keyed_docs, space, region_rows),
    )


def _compute_groups(
    docs: DataFrame, space: ShingleSpace, region_rows: int
) -> DataFrame:
    signatures = materialize(probes.compute_set_signatures(docs, space), "sets")
    can_link = col("id").isNotNull() & (col("size") > 0)
    merged = merge_exact_duplicates(
        signatures.filter(can_link), ROW_KEY, "size", "probes", "spare"
    )
    nodes = materialize(merged, "set-nodes")
    neighbours = materialize(probes.find_shared_probes(nodes), "neighbours")

    # From here on, text is only shuffled for pivots and candidate near-duplicates.
    node_metadata = nodes.select("node", ROW_KEY, "id", "copies", "size")
    required_nodes = neighbours.select("node").union(
        regions.select_candidate_pivots(neighbours)
    )
    candidates = node_metadata.join(required_nodes, "node", "left_semi")
    candidate_docs = candidates.join(docs.drop("id"), ROW_KEY).dropDuplicates([ROW_KEY])
    texts = materialize(candidate_docs.drop(ROW_KEY), "texts")
    members = regions.build_initial_regions(neighbours, texts, space)
    members = regions.refine_regions(members, texts, space, region_rows)
    components = resolve_links(nodes, _join_regions(members, texts, space, region_rows))

    keys = signatures.withColumn("fingerprint", when(can_link, col("fingerprint")))
    grouped = join_dimensions(
        keys, {"fingerprint": components}, [ROW_KEY], "left"
    ).select(
        ROW_KEY,
        col("size").alias("n_shingles"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    return grouped.distinct()


def _join_regions(
    members: DataFrame, texts: DataFrame, space: ShingleSpace, region_rows: int
) -> DataFrame:
    """Compare each region's home nodes against all members of that region."""

    def compare_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        sets = space.sets(tile["text"].combine_chunks())
        is_linked = space.linked(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        i, j = np.nonzero(is_linked & (left[:, None] != right))
        return summarize_links(tile, left[i], right[j])

    tile_input = members.join(texts, "node").select(
        "node",
        "id",
        "copies",
        "text",
        col("region").alias("group"),
        ceil(col("size") / _SHINGLES_PER_ROW).alias("weight"),
        col("is_home").alias("is_left"),
        lit(True).alias("is_right"),
    )
    return compare_in_tiles(
        tile_input, compare_tile, LINK_SUMMARY_SCHEMA, region_rows, ["node"]
    )
