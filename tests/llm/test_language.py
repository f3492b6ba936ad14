import random
from string import ascii_lowercase

import pytest

from salesmart.llm.language import fit_language_filters
from tests.llm.texts import SYLLABLES, generate_words

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [
        (n, " ".join(generate_words(rng, 30, lang)), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]


@pytest.mark.parametrize("slot_bits", [21, 11])
def test_identifies_held_out_texts_even_with_saturated_filters(
    table, collect, texts, slot_bits
):
    training_edge_cases = [
        (None, None, "north"),
        (-1, "kaki", None),
        (-2, "", "none"),
        texts[0],
    ]
    filters = fit_language_filters(
        table(texts[:150] + training_edge_cases, LABELLED_SCHEMA), slot_bits=slot_bits
    )
    assert filters.languages == ("east", "north", "south")
    assert (filters.false_positive_rates().max() > 0.1) == (slot_bits == 11)

    edge_cases = [(None, text, "und") for text in (None, "", "12 ? ٣\n", "12 ? ٣\n")]
    edge_cases += [(-3, "STENVIK!", "north"), (-4, "дома " * 100_000, "east")]
    noise = (-5, "".join(random.Random(4).choices(ascii_lowercase, k=3000)), None)
    for row in collect(
        filters.identify(table([*texts[150:], *edge_cases, noise], LABELLED_SCHEMA))
    ):
        if row["lang"] is None:
            assert 0 <= row["score"] < 0.1
        else:
            assert row["lang_pred"] == row["lang"]
            assert (
                row["score"] == 0 if row["lang"] == "und" else 0.9 < row["score"] <= 1
            )


def test_handles_more_than_eight_languages_and_tied_scores(table, collect):
    labelled = [
        (n, letter * 9, letter) for n, letter in enumerate(ascii_lowercase[:20])
    ]
    filters = fit_language_filters(
        table([*labelled, (99, "a" * 9, "twin of a")], LABELLED_SCHEMA)
    )
    rows = collect(filters.identify(table(labelled, LABELLED_SCHEMA)))
    assert [row["lang_pred"] for row in rows] == [lang for *_, lang in labelled]


def test_predicts_undetermined_without_training_data(table, collect):
    filters = fit_language_filters(table([], LABELLED_SCHEMA))
    assert collect(filters.identify(table([]))) == []
    assert collect(filters.identify(table([(1, "text")]))) == [
        {"doc_id": 1, "text": "text", "lang_pred": "und", "score": 0}
    ]
