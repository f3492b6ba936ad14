"""Near-duplicate embeddings by p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets a
vector by several quantised Gaussian projections, so similar vectors are likely to collide in at
least one table and dissimilar ones rarely do. Exact cosine similarity is only checked for
candidate pairs that share a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from salesmart.llm.support.columns import ROW_KEY, join_by_row_key, batched_udf
from salesmart.llm.support.links import (
    LINK_SUMMARY_SCHEMA,
    merge_exact_duplicates,
    resolve_links,
    summarize_links,
)
from salesmart.llm.support.ragged import to_list_array
from salesmart.llm.support.steps import materialize, materialize_with_cleanup
from salesmart.llm.support.tiles import compare_in_tiles
from salesmart.llm.support.vectors import (
    VECTOR_BATCH_SIZE,
    as_matrix,
    is_finite,
    normalize_rows,
)
from salesmart.llm.support.words import mix_hashes
from salesmart.operators.joins import join_dimensions

# Quantisation bin width of each projection, as a multiple of the search radius.
_WIDTH_IN_RADII = 4.0


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash functions, each using ``projections`` with bin size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int
    _drawn: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def tuned(
        cls, cosine: float, recall: float, projections: int, seed: int
    ) -> PStableLSH:
        """Create an LSH with enough tables to reach ``recall`` for pairs at exactly ``cosine``."""
        ratio = _WIDTH_IN_RADII
        boundary_prob = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_prob
        tables = math.ceil(
            math.log(1 - recall) / math.log(1 - collision_prob**projections)
        )
        return cls(tables, projections, ratio * math.sqrt(2 - 2 * cosine), seed)

    def buckets(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Buckets are distinct across scopes and tables."""
        offsets, directions = self._draw(unit_vectors.shape[1])
        bins = (
            np.floor(unit_vectors @ directions + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        buckets = scopes.view(np.uint64)[:, None] + np.arange(
            self.tables, dtype=np.uint64
        )
        for projection in np.split(bins, self.projections, axis=1):
            buckets = mix_hashes(buckets) + projection
        return mix_hashes(buckets).view(np.int64)

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample and cache the random offsets and projection directions.

        Extra dimensions only append rows to the directions, so zero padding preserves buckets.
        """
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            count = self.tables * self.projections
            offsets = rng.random(count)
            self._drawn[dimensions] = offsets, rng.normal(
                0, 1 / self.width, (dimensions, count)
            )
        return self._drawn[dimensions]


def find_near_duplicate_vectors(
    df: DataFrame,
    cosine: float = 0.98,
    vector: str = "embedding",
    id_column: str = "vec_id",
    within: str | None = None,
    recall: float = 0.999,
    projections: int = 10,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``cosine`` and the same ``within`` value.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether that is the row's own id). Pairs below the
    threshold are never linked. Pairs at the threshold are found with probability ``recall``, and
    closer pairs with higher probability. Raising ``projections`` reduces false collisions, which is
    necessary for billions of vectors, but requires more tables.

    Exact copies and duplicate rows are always linked. A row has no links if its id or ``within``
    value is null, or if its vector is null, empty, zero or has a null or non-finite element.
    Shorter vectors are treated as zero-padded. A row with a null id has no component and is kept.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1")
    lsh = PStableLSH.tuned(cosine, recall, projections, seed)
    row_id = col(id_column).cast("long")
    values = col(vector)
    scope = col(within) if within else lit(0)
    fingerprint = array(*[xxhash64(lit(salt), scope, values) for salt in range(2)])
    is_valid = is_finite(values) & exists(values, lambda x: x != 0)
    is_valid &= row_id.isNotNull() & scope.isNotNull()
    key = struct(
        row_id.alias("id"), fingerprint.alias("fingerprint"), is_valid.alias("usable")
    )
    vectors = (
        df.filter(is_valid)
        .select(
            key.alias(ROW_KEY), xxhash64(scope).alias("scope"), values.alias("vector")
        )
        .select("*", f"{ROW_KEY}.id", f"{ROW_KEY}.fingerprint")
    )

    def compute_groups() -> DataFrame:
        nodes = _build_bucketed_nodes(vectors, lsh)
        components = resolve_links(
            nodes, _link_within_buckets(nodes, lsh, cosine, tile_rows)
        )
        keys = vectors.select(ROW_KEY, "fingerprint").distinct()
        return join_dimensions(keys, {"fingerprint": components}, [ROW_KEY]).drop(
            "fingerprint"
        )

    joined, result_column = join_by_row_key(
        df,
        key,
        materialize_with_cleanup(df.sparkSession, "vector-groups", compute_groups),
    )
    component_id = coalesce(col(result_column)["component_id"], row_id)
    output_columns = {
        "n_links": coalesce(col(result_column)["n_links"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(row_id),
    }
    return joined.withColumns(output_columns).drop(result_column)


def _build_bucketed_nodes(vectors: DataFrame, lsh: PStableLSH) -> DataFrame:
    def compute_buckets(values: pa.Array, scopes: pa.Array) -> pa.Array:
        buckets = lsh.buckets(normalize_rows(as_matrix(values)), scopes.to_numpy())
        return to_list_array(buckets.ravel(), np.arange(len(values) + 1) * lsh.tables)

    bucket_ids = batched_udf(compute_buckets, "array<long>", VECTOR_BATCH_SIZE)(
        "vector", "scope"
    )
    nodes = merge_exact_duplicates(vectors, "scope", "vector")
    return materialize(nodes.withColumn("buckets", bucket_ids), "vector-nodes")


def _link_within_buckets(
    nodes: DataFrame, lsh: PStableLSH, cosine: float, tile_rows: int
) -> DataFrame:
    """Link similar vectors per bucket, skipping singleton buckets. Small buckets share tiles."""
    entries = nodes.select("node", posexplode("buckets").alias("table", "bucket"))
    shared = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    n_tiles = 2 * (shared.agg(F.sum("count")).first()[0] or 0) // tile_rows + 1
    collisions = join_dimensions(
        entries, {"bucket": shared.drop("count")}, ["node"], "left_semi"
    )
    bucket_key = struct("table", "bucket")
    node_buckets = collisions.groupBy("node").agg(
        collect_list(bucket_key).alias("visits")
    )
    candidates = materialize(
        nodes.drop("buckets").join(node_buckets, "node"), "bucket-visits"
    )
    members = candidates.select("*", inline("visits")).drop("visits")
    tile_columns = {
        "group": pmod("bucket", lit(n_tiles)),
        "weight": lit(1),
        "is_left": lit(True),
        "is_right": lit(True),
    }

    def compare_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        unit_vectors = normalize_rows(as_matrix(tile["vector"]))
        bucket = tile["bucket"].to_numpy()
        is_candidate = (bucket[left, None] == bucket[right]) & (left[:, None] != right)
        i, j = np.nonzero(
            is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= cosine)
        )
        all_buckets = lsh.buckets(unit_vectors, tile["scope"].to_numpy())
        pairs = _deduplicate_candidate_pairs(
            left[i], right[j], all_buckets, tile["table"].to_numpy()
        )
        return summarize_links(tile, *pairs)

    tile_input = members.withColumns(tile_columns)
    return compare_in_tiles(
        tile_input, compare_tile, LINK_SUMMARY_SCHEMA, tile_rows, ["node"]
    )


def _deduplicate_candidate_pairs(
    left: np.ndarray, right: np.ndarray, buckets: np.ndarray, tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first hash table where it collides, so it is counted once."""
    for table, bucket in enumerate(buckets.T[: tables.max()]):
        is_new = (bucket[left] != bucket[right]) | (tables[left] <= table)
        left, right = left[is_new], right[is_new]
    return left, right
