import random

import pytest

from salesmart.llm.passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.texts import apply_random_edits, generate_words


def generate_corpus(rng):
    boilerplate = generate_words(rng, 90)
    long_doc = generate_words(rng, 20_000)
    word_lists = [
        long_doc,
        apply_random_edits(rng, long_doc[:3000], 25),
        ["la"] * 9000,
        ["la"] * 60,
    ]
    word_lists += [["a", "b"] * 40, ["b", "a"] * 90, boilerplate * 3]
    word_lists += [
        generate_words(rng, 60, "east") * 2,
        boilerplate[:49],
        boilerplate[:50],
    ]
    word_lists += [[*boilerplate[1:50], "x" + boilerplate[50]]]
    for _ in range(60):
        start = rng.randrange(30)
        excerpt = boilerplate[start : start + rng.randint(45, 70)]
        word_lists.append(
            generate_words(rng, rng.randrange(40))
            + excerpt
            + generate_words(rng, rng.randrange(40))
        )
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    texts += [None, "", " \n", " ".join(boilerplate), *[texts[-1]] * 30]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("window", [50, 4])
def test_passage_removal_matches_brute_force(table, collect, window):
    texts = generate_corpus(random.Random(window))
    same_id_text = " ".join(generate_words(random.Random(0), 80, "south"))
    edge_cases = [
        (None, max(filter(None, texts.values()), key=len)),
        (-1, same_id_text),
        (-1, same_id_text),
    ]
    docs = table([*texts.items(), *edge_cases])
    rows = collect(remove_repeated_passages(docs, window, shard_bytes=12_000))

    expected = brute_force.without_repeats(texts, window)
    expected |= {
        None: (20_000, 0, " ".join(edge_cases[0][1].split())),
        -1: (80, 0, same_id_text),
    }
    assert {
        r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows
    } == expected
    assert len(rows) == len(texts) + len(edge_cases)
    normalized_texts = {
        doc_id: f" {' '.join(brute_force.words(text))} "
        for doc_id, text in texts.items()
    }
    for row in rows:
        words = brute_force.words(row["text"])
        for start, end, first_id in (repeat.values() for repeat in row["repeats"]):
            assert first_id < row["doc_id"]
            assert f" {' '.join(words[start:end])} " in normalized_texts[first_id]


def test_removes_entire_passage_when_its_middle_also_appears_elsewhere(table, collect):
    # Generate many passages, since only some have windows that all share the same anchor.
    rng, texts = random.Random(16), []
    for i in range(30):
        passage = generate_words(rng, 70)
        word_lists = [passage, passage]
        word_lists.insert(i % 3, passage[7:62])
        texts += [" ".join(words) for words in word_lists]
    rows = collect(remove_repeated_passages(table(list(enumerate(texts)))))
    expected = brute_force.without_repeats(dict(enumerate(texts)), 50)
    assert {
        r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows
    } == expected


def test_empty_input(table, collect):
    assert collect(remove_repeated_passages(table([]))) == []
