import random
from itertools import pairwise

import numpy as np
import pyarrow as pa

from salesmart.llm.support.links import connected_components
from salesmart.llm.support.tiles import compare_in_tiles
from salesmart.llm.support.varints import encode_varints, decode_varints
from salesmart.operators.frames import literal_table
from tests.llm import brute_force
from tests.support.frames import rows


def test_skewed_group_pairs_are_compared_once_in_bounded_tiles(spark):
    members_df = spark.range(200).selectExpr(
        "id",
        "least(id div 10, 5) AS group",
        "1 AS weight",
        "id % 2 = 0 AS is_left",
        "id % 3 > 0 AS is_right",
    )

    def cross_join_tile(tile, left, right):
        left_ids, right_ids = np.meshgrid(tile["id"].take(left), tile["id"].take(right))
        tile_sizes = [len(tile)] * left_ids.size
        return pa.table(
            {"one": left_ids.ravel(), "other": right_ids.ravel(), "tile": tile_sizes}
        )

    pairs = rows(
        compare_in_tiles(
            members_df, cross_join_tile, "one long, other long, tile long", 20, ["id"]
        )
    )
    assert [row[:2] for row in pairs] == [
        (left_id, right_id)
        for left_id in range(0, 200, 2)
        for right_id in range(200)
        if right_id % 3 and min(left_id // 10, 5) == min(right_id // 10, 5)
    ]
    assert max(row[2] for row in pairs) < 60


def test_connected_components_on_long_path_and_star_graphs(spark):
    node_ids = random.Random(14).sample(range(1000), 100)
    edges = [
        *pairwise(node_ids[:40]),
        *[(node_ids[40], node) for node in node_ids[40:90]],
        (node_ids[1], node_ids[0]),
    ]
    actual = dict(
        connected_components(
            literal_table(spark, edges, "id long, root long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in brute_force.components(node_ids, edges).items()
        if node != root
    }


def test_varint_round_trip():
    values = np.array([0, 127, 128, 0, 16_383, 16_384, 2**21, 2**31 - 1], np.int32)
    for offsets in ([0, 0, 3, 3, 8, 8], [0, 1], [0, 0]):
        decoded = decode_varints(
            encode_varints(values[: offsets[-1]], np.array(offsets))
        )
        assert [array.tolist() for array in decoded] == [
            values[: offsets[-1]].tolist(),
            offsets,
        ]
