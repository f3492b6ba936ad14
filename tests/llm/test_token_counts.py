import random

import pytest
import sentencepiece

from salesmart.llm.inputs import PIECE_MODEL, resolve_tokenizer_path
from salesmart.llm.token_counts import total_tokens, truncate, with_prefix_counts
from tests.llm.texts import generate_edge_case_text, generate_words


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


def test_prefix_counts_match_reference_tokenizer(table, collect, library):
    rng = random.Random(8)
    texts = [generate_edge_case_text(rng, rng.randrange(30)) for _ in range(300)]
    texts += [None, "", " " * 70, "=" * 90, "unbelievable misunderstandings", texts[0]]
    docs_df = table([(None, text) for text in texts])
    counts_df = with_prefix_counts(docs_df, resolve_tokenizer_path(PIECE_MODEL))
    rows = collect(counts_df.withColumn("cut", truncate("text", "prefix_tokens", 5)))
    assert [row["text"] for row in rows] == texts
    for row in rows:
        prefixes = [
            (row["text"] or "")[:end] for end in range(len(row["text"] or "") + 1)
        ]
        expected_counts = [len(ids) for ids in library.encode(prefixes, num_threads=1)]
        assert row["prefix_tokens"] == expected_counts
        assert (row["cut"] or "") == max(
            p for p, count in zip(prefixes, expected_counts) if count <= 5
        )
    assert any(row["prefix_tokens"] != sorted(row["prefix_tokens"]) for row in rows)


def test_total_tokens_for_very_long_texts_and_words(table, library):
    texts = [
        " ".join(generate_words(random.Random(9), 200_000, "south")),
        "a" * 20_001,
        "short",
    ]
    counts_df = with_prefix_counts(
        table(list(enumerate(texts))), resolve_tokenizer_path(PIECE_MODEL)
    )
    totals = [
        total for (total,) in counts_df.select(total_tokens("prefix_tokens")).collect()
    ]
    assert totals == [len(library.encode(text)) for text in texts]


def test_prefix_counts_handle_empty_input(table, collect):
    assert (
        collect(with_prefix_counts(table([]), resolve_tokenizer_path(PIECE_MODEL)))
        == []
    )
