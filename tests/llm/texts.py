"""Synthetic text generators for tests."""

from __future__ import annotations

import random

SYLLABLES = {
    "north": "ka ki ku tor sten vik gar holm".split(),
    "south": "la lo mia bel zio ran ço dé".split(),
    "east": "до ма ри ко ва зе ни ст".split(),
}


def generate_words(
    rng: random.Random, n_words: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return edited


def generate_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    """Generate random text that exercises tokenizer edge cases."""
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x0b",
        "\x1f",
        "\xa0",
        "\u3000",
        "\u2581",
        "\u0301",
    ]
    fragments += (
        "a the ing under stand É İ ß Σ 's ' 1 42 . == <s> <|endoftext|>".split()
    )
    fragments += ["日本", "語", "😀", "\U000e0100"]
    return "".join(rng.choices(fragments, k=n_fragments))
