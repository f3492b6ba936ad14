import random

import numpy as np
from pytest import approx

from salesmart.llm.domains import fit_domain_classifier
from salesmart.llm.mixing import mix_to_weights
from tests.llm.texts import SYLLABLES, generate_words

PROFILE_SCHEMA = "doc_id long, tokens long, posteriors array<double>, rate string"
LABELLED_SCHEMA = "doc_id long, text string, domain string"


def test_sampling_rates_meet_targets_with_soft_membership(table, collect):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([1, 0.4, 0.3], 2000).tolist()
    records = [
        (n, int(rng.integers(1, 500)), posteriors[n], "old") for n in range(2000)
    ]
    edge_cases = [
        (None, 5, posteriors[0], ""),
        records[0],
        (-1, 0, posteriors[1], ""),
        (-2, None, None, ""),
    ]
    weights = {"a": 2, "b": 1, "c": 1, "absent": 5}
    mixture = mix_to_weights(
        table(records + edge_cases, PROFILE_SCHEMA), "abc", weights, 200_000, max_rate=3
    )
    assert mixture.target_tokens == {"a": 100_000, "b": 50_000, "c": 50_000}
    assert mixture.expected_tokens == approx(mixture.target_tokens, rel=0.005)

    rows = collect(mixture.documents)
    assert [(row["rate"], row["copies"]) for row in rows if not row["tokens"]] == [
        (0, 0)
    ] * 2
    assert all(
        0 <= row["rate"] <= 3 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    totals = sum(
        r["rate"] * r["tokens"] * np.array(r["posteriors"]) for r in rows if r["tokens"]
    )
    assert totals == approx(list(mixture.expected_tokens.values()))
    assert mixture.sample().count() == sum(row["copies"] for row in rows)


def test_infeasible_target_is_capped_by_max_rate(table):
    profiles = table(
        [(1, 100, [1.0, 0.0], ""), (2, 10, [0.0, 1.0], "")], PROFILE_SCHEMA
    )
    mixture = mix_to_weights(profiles, "ab", {"a": 1, "b": 1}, budget=100, max_rate=2)
    assert mixture.expected_tokens == approx({"a": 50, "b": 20})


def test_keep_whole_treats_other_domain_weights_as_upper_bounds(table):
    records = [
        (n, tokens, np.eye(3)[n].tolist(), "") for n, tokens in enumerate([950, 300, 2])
    ]
    weights = {"a": 0.95, "b": 0.04, "c": 0.01}
    mixture = mix_to_weights(
        table(records, PROFILE_SCHEMA), "abc", weights, keep_whole="a"
    )
    assert mixture.expected_tokens == approx({"a": 950, "b": 40, "c": 2})


def test_posteriors_are_correct_on_held_out_texts_and_near_uniform_on_null_text(
    table, collect
):
    rng = random.Random(2)
    domains = [*SYLLABLES] * 100
    texts = [
        (n, " ".join(generate_words(rng, 40, name)), name)
        for n, name in enumerate(domains)
    ]
    edge_cases = [(None, None, "north"), (-1, "", None), (-2, "ka " * 200_000, None)]
    classifier = fit_domain_classifier(
        table(texts[:240] + edge_cases, LABELLED_SCHEMA), max_rows=150
    )
    annotated = classifier.annotate(table(texts[240:] + edge_cases, LABELLED_SCHEMA))
    rows = {row["doc_id"]: row for row in collect(annotated)}
    for doc_id, _, domain in texts[240:]:
        assert classifier.domains[np.argmax(rows[doc_id]["posteriors"])] == domain
    assert [rows[doc_id]["tokens"] for doc_id in (None, -1, -2)] == [0, 0, 200_000]
    assert rows[None]["posteriors"] == approx([1 / 3] * 3, abs=0.15)


def test_empty_training_data_and_empty_input(table, collect):
    classifier = fit_domain_classifier(table([], LABELLED_SCHEMA))
    for records, expected_copies in (([], []), ([(1, "text")], [1])):
        mixture = mix_to_weights(
            classifier.annotate(table(records)), classifier.domains, {"a": 1}
        )
        assert [row["copies"] for row in collect(mixture.documents)] == expected_copies
