"""Exact top-k maximum inner product search over a pivot-distance index (based on iDistance).

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is the same
as minimizing the distance. Each vector is keyed by its nearest pivot and its distance to that
pivot, and the keys are range-partitioned into annuli. A query sorts the annuli by their
triangle-inequality lower bound on distance, scans them in growing batches, and stops when the
remaining annuli cannot improve on its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    size,
    transform,
    when,
)

from salesmart.llm.support.columns import row_key, batched_udf, with_struct_fields
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    to_struct_array,
)
from salesmart.llm.support.sampling import bounded_sample
from salesmart.llm.support.steps import materialize, materialize_with_cleanup
from salesmart.llm.support.tiles import compare_in_tiles
from salesmart.llm.support.vectors import as_matrix, is_finite, normalize_rows
from salesmart.operators.frames import literal_table, union_all
from salesmart.operators.groups import top_n_per_group

_HITS_SCHEMA = "query struct<id: long, content: long>, id long, score long"
_MIN_SCORE = np.iinfo(np.int64).min

# Unit-sphere distances are at most 2, so pivot * _PIVOT_KEY_STRIDE + distance sorts by both.
_PIVOT_KEY_STRIDE = 4.0
_ROUNDING_MARGIN = 1e-6
_ANNULI_PER_PIVOT = 4
_SAMPLED_PER_ANNULUS = 4
_FIRST_REACH, _GROWTH = 2, 32
_BATCH_SIZE = 1 << 15


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = col(vector) if isinstance(vector, str) else vector
    quantized = transform(values, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(values), quantized)


@dataclass(frozen=True)
class _Sphere:
    """Unit ``pivots`` for vectors with norm at most ``radius``. The extra coordinate is first."""

    radius: float
    pivots: np.ndarray

    def lift(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = as_matrix(vectors) / self.radius
        return np.column_stack(
            [np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)), scaled]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        n_dims = min(points.shape[1], self.pivots.shape[1])
        return np.sqrt(
            np.maximum(2 - 2 * points[:, :n_dims] @ self.pivots[:, :n_dims].T, 0)
        )

    def keys(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        distances = self.distances(self.lift(vectors))
        return distances.argmin(axis=1) * _PIVOT_KEY_STRIDE + distances.min(axis=1)


@dataclass(frozen=True)
class _AnnulusDirectory:
    """The id, minimum key and maximum key of each non-empty annulus."""

    sphere: _Sphere
    annuli: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def open_annuli(
        self, vectors: pa.Array, thresholds: pa.Array, visited: pa.Array, n_probes: int
    ) -> pa.Array:
        """Return each query's ``n_probes`` nearest unvisited annuli, pruned by score threshold."""
        queries = as_matrix(vectors)
        pivot_distances = self.sphere.distances(
            np.pad(normalize_rows(queries), ((0, 0), (1, 0)))
        )
        pivot_ids, inner_radii = np.divmod(self.least, _PIVOT_KEY_STRIDE)
        centre_distances = pivot_distances[:, pivot_ids.astype(int)]
        annulus_bounds = np.maximum(
            inner_radii - centre_distances,
            centre_distances - self.greatest % _PIVOT_KEY_STRIDE,
        )
        voronoi_bounds = (
            centre_distances - pivot_distances.min(axis=1, keepdims=True)
        ) / 2
        min_distances = np.maximum(annulus_bounds, voronoi_bounds)
        visited_ids, counts = from_list_array(visited)
        min_distances[
            parent_indices(counts), np.searchsorted(self.annuli, visited_ids)
        ] = np.nan
        nearest = np.argsort(min_distances, axis=1)[:, :n_probes]
        max_cosines = (
            1
            - np.take_along_axis(min_distances, nearest, axis=1) ** 2 / 2
            + _ROUNDING_MARGIN
        )
        max_scores = (
            max_cosines
            * self.sphere.radius
            * np.linalg.norm(queries, axis=1, keepdims=True)
        )
        should_probe = max_scores >= thresholds.to_numpy()[:, None]
        return to_list_array(
            self.annuli[nearest[should_probe]],
            lengths_to_offsets(should_probe.sum(axis=1)),
        )


@dataclass(frozen=True)
class PivotIndex:
    """A table of ``id``, ``vector``, ``key`` and ``annulus`` in key order, and its directory."""

    entries: DataFrame
    directory: _AnnulusDirectory
    tile_rows: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        vector: str = "embedding",
        id_column: str = "vec_id",
    ) -> DataFrame:
        """Return the top ``k`` matches by inner product for each query.

        The output columns are ``query_id``, ``rank``, ``id`` and ``score``. Ties are broken by the
        smaller id, and rows with the query's own id are excluded. Queries go through the same
        validity filter as indexed rows and are deduplicated.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries = _select_valid_vectors(queries, vector, id_column).distinct()
        keyed_queries = valid_queries.select(
            row_key("id", "vector").alias("query"), "id", "vector"
        )
        top_hits = materialize_with_cleanup(
            queries.sparkSession, "hits", lambda: self._expand(keyed_queries, k)
        )
        query_id = col("query.id").alias("query_id")
        return top_hits.select(query_id, col("rank_no").alias("rank"), "id", "score")

    def _expand(self, queries: DataFrame, k: int) -> DataFrame:
        """Probe more annuli each round, using the current k-th best score as the threshold."""
        top_hits = literal_table(
            queries.sparkSession, [], f"{_HITS_SCHEMA}, rank_no int"
        )
        queries = queries.withColumn("visited", array().cast("array<long>"))
        n_probes = _FIRST_REACH
        n_unvisited = len(self.directory.annuli)
        while n_unvisited > 0:
            thresholds = top_hits.filter(col("rank_no") == k).selectExpr(
                "query", "score AS floor"
            )
            pending = queries.join(thresholds, "query", "left")
            with_thresholds = pending.withColumn(
                "floor", coalesce("floor", lit(_MIN_SCORE))
            )
            routed = materialize(
                with_thresholds.withColumn(
                    "annuli", _route_to_annuli(self.directory, n_probes)
                ),
                "routes",
            )
            probes = routed.withColumn("annulus", explode("annuli")).drop(
                "annuli", "visited"
            )
            annulus_ids = [
                row.annulus for row in probes.select("annulus").distinct().collect()
            ]
            if not annulus_ids:
                break
            hits = self._scan(probes, annulus_ids, k).unionByName(
                top_hits.drop("rank_no")
            )
            top_hits = materialize(
                top_n_per_group(hits, [desc("score"), "id"], k, by=["query"]), "best"
            )
            # A query that pruned an annulus is finished: it would prune all farther ones too.
            active_queries = routed.filter(size("annuli") == n_probes)
            visited = concat("visited", "annuli").alias("visited")
            queries = active_queries.select("query", "id", "vector", visited)
            n_probes, n_unvisited = n_probes * _GROWTH, n_unvisited - n_probes
        return top_hits

    def _scan(self, probes: DataFrame, annulus_ids: list[int], k: int) -> DataFrame:
        """Return each query's top ``k`` hits per tile of the annuli it probes."""
        entries = self.entries.filter(col("annulus").isin(annulus_ids)).drop("key")
        tile_columns = {
            "weight": lit(1),
            "is_left": col("floor").isNotNull(),
            "is_right": col("floor").isNull(),
        }
        combined = union_all([probes, entries]).withColumns(tile_columns)
        return compare_in_tiles(
            combined.withColumnRenamed("annulus", "group"),
            lambda tile, left, right: _top_k_in_tile(tile, left, right, k),
            _HITS_SCHEMA,
            self.tile_rows,
            ["id", "vector"],
        )


def build_pivot_index(
    df: DataFrame,
    vector: str = "embedding",
    id_column: str = "vec_id",
    annulus_rows: int = 512,
    sample_rows: int = 8192,
) -> PivotIndex:
    """Index all valid integer vectors, in annuli of about ``annulus_rows`` rows.

    Pivots and annulus bounds are fitted on a hash sample of at most ``sample_rows`` rows, which
    also limits the directory size. They affect only performance: the search is exact. A row is
    skipped if its id, its vector or a component is null, or if the vector's norm is so large that
    a score could overflow 64 bits. Vectors with fewer dimensions are treated as zero-padded.
    Duplicate rows are all indexed.
    """
    points = _select_valid_vectors(df, vector, id_column)
    n_rows, max_squared_norm = points.agg(
        count("*"), F.max(_squared_length("vector"))
    ).first()
    sample = bounded_sample(points, "id", sample_rows, n_rows).toArrow()["vector"]
    n_annuli = max(min(n_rows // annulus_rows, len(sample) // _SAMPLED_PER_ANNULUS), 1)
    sphere = _fit_sphere(
        sample, float(np.sqrt(max_squared_norm or 1)), -(-n_annuli // _ANNULI_PER_PIVOT)
    )
    edges = _annulus_edges(sphere, sample, n_annuli)

    def assign_annuli(vectors: pa.Array) -> pa.Array:
        keys = sphere.keys(vectors)
        return to_struct_array(
            key=keys, annulus=np.searchsorted(edges, keys, side="right")
        )

    assignment = batched_udf(
        assign_annuli, "struct<key: double, annulus: long>", _BATCH_SIZE
    )("vector")
    clustered = (
        with_struct_fields(points, assignment)
        .hint("rebalance", "annulus")
        .sortWithinPartitions("key")
    )
    entries = materialize(clustered, "pivot-index")
    key_ranges = entries.groupBy("annulus").agg(F.min("key"), F.max("key")).toArrow()
    directory = _AnnulusDirectory(
        sphere, *[column.to_numpy() for column in key_ranges.sort_by("annulus")]
    )
    return PivotIndex(entries, directory, 2 * annulus_rows)


def _select_valid_vectors(df: DataFrame, vector: str, id_column: str) -> DataFrame:
    typed = df.select(col(id_column).cast("long"), col(vector).cast("array<long>"))
    return (
        typed.toDF("id", "vector")
        .dropna()
        .filter(_squared_length("vector") < 0.999 * 2.0**63)
    )


def _squared_length(vector: str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _fit_sphere(sample: pa.ChunkedArray, radius: float, n_pivots: int) -> _Sphere:
    """Fit pivots with a few spherical k-means iterations, seeded with the first sampled vectors."""
    default_sphere = _Sphere(radius, np.ones((1, 1)))
    if not len(sample):
        return default_sphere
    points = default_sphere.lift(sample)
    centroids = points[:n_pivots]
    for _ in range(5):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(
            np.where(cluster_sums.any(axis=1, keepdims=True), cluster_sums, centroids)
        )
    return _Sphere(radius, centroids)


def _annulus_edges(
    sphere: _Sphere, sample: pa.ChunkedArray, n_annuli: int
) -> np.ndarray:
    """Return the annulus boundaries: quantiles of the sampled keys, plus each pivot's start key."""
    step = len(sample) // n_annuli + 1
    quantiles = np.sort(sphere.keys(sample))[step::step]
    return np.union1d(quantiles, np.arange(len(sphere.pivots)) * _PIVOT_KEY_STRIDE)


def _route_to_annuli(directory: _AnnulusDirectory, n_probes: int) -> Column:
    def route(vectors: pa.Array, thresholds: pa.Array, visited: pa.Array) -> pa.Array:
        return directory.open_annuli(vectors, thresholds, visited, n_probes)

    return batched_udf(route, "array<long>", _BATCH_SIZE)("vector", "floor", "visited")


def _top_k_in_tile(
    tile: pa.Table, query_rows: np.ndarray, entry_rows: np.ndarray, k: int
) -> pa.Table:
    ids = tile["id"].to_numpy()
    vectors = as_matrix(tile["vector"])
    entry_rows = entry_rows[np.argsort(ids[entry_rows], kind="stable")]
    # Matrix multiplication is far faster on doubles than integers, and exact for sums below 2 ** 53.
    if (vectors**2).sum(axis=1).max() >= 2.0**53:
        vectors = as_matrix(tile["vector"], np.int64)
    scores = (vectors[query_rows] @ vectors[entry_rows].T).astype(np.int64)
    scores[ids[query_rows, None] == ids[entry_rows]] = _MIN_SCORE
    thresholds = np.maximum(tile["floor"].take(query_rows).to_numpy(), _MIN_SCORE + 1)
    query_indices = np.arange(len(query_rows))
    hits = []
    for _ in range(min(k, len(entry_rows))):
        best_indices = scores.argmax(axis=1)
        candidates = np.stack(
            [
                query_rows,
                ids[entry_rows[best_indices]],
                scores[query_indices, best_indices],
            ]
        )
        hits.append(candidates[:, candidates[2] >= thresholds])
        scores[query_indices, best_indices] = _MIN_SCORE
    hit_query_rows, hit_ids, hit_scores = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "query": tile["query"].take(hit_query_rows),
            "id": hit_ids,
            "score": hit_scores,
        }
    )
