import numpy as np

from salesmart.llm.embedding_dedup import PStableLSH, find_near_duplicate_vectors
from salesmart.llm.support.vectors import normalize_rows
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(1)
    lsh = PStableLSH.tuned(0.98, 0.95, 10, seed=0)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )

    def compute_collision_rate(unit_vectors):
        scopes = np.zeros(len(base), np.int64)
        return (
            (lsh.buckets(base, scopes) == lsh.buckets(unit_vectors, scopes))
            .any(axis=1)
            .mean()
        )

    assert (
        compute_collision_rate(0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal) > 0.93
    )
    assert compute_collision_rate(orthogonal) < 0.002


def test_degrees_and_components_match_brute_force(table, collect):
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.normal(size=(60, 16)))
    clustered = centroids[[*range(60), *range(30), *[0] * 70]] + rng.normal(
        0, 0.035, (160, 16)
    )
    arc = [[np.cos(0.15 * n), np.sin(0.15 * n), *[0] * 14] for n in range(12)]
    labelled = [(vector, 0) for vector in [*clustered.tolist(), *arc, *[arc[5]] * 80]]
    labelled += [
        (arc[0], 1),
        (arc[0], None),
        (arc[0], None),
        ([1e-30 * x for x in arc[0]], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *arc[0]],
        [np.nan] * 16,
        [np.inf] * 16,
    ]
    labelled += [(vector, 0) for vector in invalid_vectors * 2]
    records = [
        (int(n), *row) for n, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    edge_cases = [
        (-1, arc[1], 7),
        (-1, arc[1], 7),
        (-2, arc[1][:2], 7),
        (None, arc[1], 7),
    ]

    vectors = table(records + edge_cases, VECTOR_SCHEMA)
    rows = collect(
        find_near_duplicate_vectors(
            vectors, within="label", recall=0.99999, tile_rows=40
        )
    )
    pairs = brute_force.cosine_pairs(records, 0.98)
    expected = brute_force.degrees_and_components(range(len(records)), pairs)
    expected |= {-1: (2, -2), -2: (2, -2), None: (0, None)}
    assert {
        row["vec_id"]: (row["n_links"], row["component_id"]) for row in rows
    } == expected
    assert len(rows) == len(records) + len(edge_cases)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_empty_input(table, collect):
    assert collect(find_near_duplicate_vectors(table([], VECTOR_SCHEMA))) == []
