import numpy as np
import pyarrow as pa

from salesmart.llm.search import build_pivot_index, quantize
from tests.llm import brute_force
from tests.support.frames import rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def test_search_matches_brute_force_and_prunes_distant_annuli(table):
    rng = np.random.default_rng(12)
    centroids = rng.integers(-90, 90, (8, 6))
    points = centroids[rng.integers(0, 8, 600)] + rng.integers(-3, 4, (600, 6))
    vectors = [*points.tolist(), *[points[0].tolist()] * 300, [0] * 6, [], [50, 50]]
    valid_rows = [
        (int(vec_id), vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    invalid_rows = [(None, [999] * 6), (-1, None), (-2, [999, None]), (-3, [2**62] * 6)]
    index = build_pivot_index(
        table([*valid_rows, valid_rows[1], *invalid_rows], VECTOR_SCHEMA),
        annulus_rows=16,
    )

    queries = [*valid_rows[:600:20], *valid_rows[-3:]]
    hits_df = index.search(
        table([*queries, queries[0], *invalid_rows], VECTOR_SCHEMA), k=5
    )
    assert rows(hits_df) == brute_force.top_k_dot_products(
        [*valid_rows, valid_rows[1]], queries, 5
    )

    kth_score = brute_force.top_k_dot_products(valid_rows, queries[:1], 5)[-1][-1]
    empty_annuli = pa.array([[]], pa.list_(pa.int64()))
    candidate_annuli = index.directory.open_annuli(
        pa.array([vectors[0]]), pa.array([kth_score]), empty_annuli, 999
    )
    assert len(candidate_annuli[0]) < len(index.directory.annuli) / 2


def test_search_handles_fewer_than_k_rows_and_scores_beyond_double_precision(table):
    records = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    vectors_df = table(records, VECTOR_SCHEMA)
    hits_df = build_pivot_index(vectors_df).search(vectors_df, k=5)
    assert rows(hits_df) == brute_force.top_k_dot_products(records, records, 5)


def test_empty_index_returns_no_hits(table):
    assert (
        rows(
            build_pivot_index(table([], VECTOR_SCHEMA)).search(
                table([(1, [1])], VECTOR_SCHEMA), 5
            )
        )
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(table):
    vectors = [[0.5, -0.001], [1.0, float("nan")], [float("-inf")], [None], None]
    vectors_df = table(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert rows(vectors_df.select("vec_id", quantize("embedding", 256))) == [
        (0, [128, -1]),
        *[(vec_id, None) for vec_id in range(1, 5)],
    ]
