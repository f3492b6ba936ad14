import random
from fractions import Fraction

import pytest

from salesmart.llm.jaccard.join import drop_near_duplicates, jaccard_groups
from salesmart.llm.jaccard.regions import build_initial_regions, refine_regions
from salesmart.llm.jaccard.space import ShingleSpace
from salesmart.operators.frames import literal_table
from tests.llm import brute_force
from tests.llm.texts import apply_random_edits, generate_words
from tests.support.frames import get_query_plan


def generate_corpus(rng):
    boilerplate = generate_words(rng, 40)
    base = generate_words(rng, 150)
    long_doc = generate_words(rng, 20_000)
    word_lists = [
        boilerplate + generate_words(rng, rng.randrange(30)) for _ in range(40)
    ]
    word_lists += [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        generate_words(rng, 100),
    ]
    for _ in range(15):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    for length in range(5, 90, 4):
        original = generate_words(rng, length, "south")
        word_lists += [original, original[1:], apply_random_edits(rng, original, 1)]
    # With 10 and 9 shingles, the first two are exactly at the threshold; the third is below it.
    word_lists += [list("abcdefghijkl"), list("abcdefghijk"), list("cdefghijkl")]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        "",
        " ",
        " ",
        "One",
        "oNE\n",
        "one two",
        "É",
        "é",
        *[texts[0].upper()] * 90,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_degrees_and_components_match_brute_force(table, collect):
    texts = generate_corpus(random.Random(10))
    edge_cases = [(None, "one"), (-1, "said twice"), (-1, "said twice")]
    rows = collect(
        jaccard_groups(table([*texts.items(), *edge_cases]), 3, 0.9, region_rows=16)
    )
    expected = brute_force.jaccard_groups(texts, 3, "0.9") | {
        None: (1, 0, None),
        -1: (1, 1, -1),
    }
    actual = {
        r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in rows
    }
    assert actual == expected
    assert len(rows) == len(texts) + len(edge_cases)


def test_finds_near_duplicate_pair_when_long_document_overlaps_both(table, collect):
    # Long words sort first, so the quote yields probes that the long document leads but then drops.
    quote = [f"uncommonword{i:02d}" for i in range(30)]
    long_doc = [*quote, *[f"w{i}" for i in range(1970)]]
    texts = {1: " ".join(long_doc), 2: " ".join(quote), 3: " ".join([*quote, "a"])}
    first, second, third = (table([record]) for record in texts.items())
    docs = first.union(second).union(third)
    rows = collect(jaccard_groups(docs, 3, 0.9))
    actual = {
        r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in rows
    }
    assert actual == {1: (1998, 0, 1), 2: (28, 1, 2), 3: (29, 1, 2)}
    assert sorted(row["doc_id"] for row in collect(drop_near_duplicates(docs))) == [
        1,
        2,
    ]


def test_raises_when_node_has_no_home_region(spark):
    texts = literal_table(spark, [(2, "one two three")], "node long, text string")
    shared_probes_expr = (
        "array(named_struct('crowd', 2L, 'probe', 7L, 'leader', 1L)) AS shared"
    )
    with pytest.raises(RuntimeError, match="no home region"):
        build_initial_regions(
            texts.selectExpr("node", shared_probes_expr),
            texts,
            ShingleSpace(3, Fraction(9, 10)),
        )


def test_region_split_colocates_nodes_with_their_neighbours(spark):
    words = generate_words(random.Random(11), 500)
    nodes = range(80)
    sliding_windows = [
        (node, " ".join(words[3 * node : 3 * node + 100])) for node in nodes
    ]
    texts = literal_table(spark, sliding_windows, "node long, text string")
    members = texts.selectExpr("node", "0L AS region", "true AS is_home")
    refined = refine_regions(
        members, texts, ShingleSpace(3, Fraction(9, 10)), 50
    ).collect()
    home_regions = {row.node: row.region for row in refined if row.is_home}
    assert sum(row.is_home for row in refined) == len(home_regions) == len(nodes)
    assert len(set(home_regions.values())) > 3
    neighbours = {
        (home_regions[a], b) for a in nodes for b in (a - 1, a + 1) if b in nodes
    }
    assert neighbours <= {(row.region, row.node) for row in refined}


def test_deduplicates_rows_before_join(table, collect, as_if_large):
    deduplicated = drop_near_duplicates(
        table([(1, "said often"), (2, "said often"), (None, None)] * 30)
    )
    plan = get_query_plan(deduplicated)
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted((row["doc_id"] for row in collect(deduplicated)), key=str) == [
        1,
        None,
    ]


def test_empty_input(table, collect):
    assert collect(drop_near_duplicates(table([]))) == []
