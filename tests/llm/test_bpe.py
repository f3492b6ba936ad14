import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from salesmart.llm.bpe import WordTokenizer, encode_documents
from salesmart.llm.inputs import WORD_MODEL, resolve_tokenizer_path
from tests.llm.texts import generate_edge_case_text, generate_words


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(resolve_tokenizer_path(WORD_MODEL))


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_encode_and_decode_match_reference_tokenizer(
    table, collect, tokenizer, broadcast_words
):
    rng = random.Random(13)
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_MODEL))
    texts = [generate_edge_case_text(rng, rng.randrange(40)) for _ in range(300)]
    texts += [
        None,
        "",
        " \n",
        " ".join(generate_words(rng, 20_000)),
        "long" * 999,
        texts[1],
        texts[1],
    ]
    records = [(i % 2 or None, text, text) for i, text in enumerate(texts)]
    docs = table(records, "doc_id long, text string, original string")
    encoded = encode_documents(docs, tokenizer, broadcast_words=broadcast_words)
    rows = collect(
        encoded.withColumn("decoded", tokenizer.piece_table().decode("token_ids"))
    )
    assert Counter(row["original"] for row in rows) == Counter(texts)
    for row in rows:
        expected_ids = reference.encode(
            row["original"] or "", add_special_tokens=False
        ).ids
        assert row["token_ids"] == expected_ids
        assert row["decoded"] == reference.decode(
            expected_ids, skip_special_tokens=False
        )


def test_unknown_ids_are_skipped(table, tokenizer):
    df = table(
        [(1, [320, 10**6, None, -1, 49407]), (2, None)], "doc_id long, ids array<int>"
    )
    decoded = df.select(tokenizer.piece_table().decode("ids")).collect()
    assert [text for (text,) in decoded] == ["a</w> <|endoftext|>", ""]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input(table, collect, tokenizer):
    assert collect(encode_documents(table([]), tokenizer)) == []
