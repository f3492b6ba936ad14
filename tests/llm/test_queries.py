"""Compare corpus queries on the sample tables with single-machine reference implementations."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pytest import approx
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.inputs import PIECE_MODEL, WORD_MODEL, resolve_tokenizer_path
from tests.llm import brute_force
from tests.support.frames import rows


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def texts(documents):
    return {row["doc_id"]: row["text"] or "" for row in documents}


@pytest.fixture(scope="module")
def embeddings(sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    return [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]


@pytest.fixture
def by_id(spark, sample_dir):
    return lambda query, *columns: {
        r[0]: r[1:] for r in rows(query(spark, sample_dir), *columns)
    }


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_ring_shards(by_id, texts):
    actual = by_id(queries.ring_shards, "doc_id", "size", "text_crc32", "shard")
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shard_counts = Counter(shard for *_, shard in actual.values())
    assert (
        sorted(shard_counts) == list(range(40))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )


def test_soft_mixture(spark, sample_dir, texts):
    actual = queries.soft_mixture(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    domain_tokens = sum(
        row.rate * row.tokens * np.array(row.posteriors) for row in actual
    )
    proportions = dict(zip(actual[0].domains, domain_tokens / domain_tokens.sum()))
    assert proportions == approx(queries.DOMAIN_WEIGHTS, abs=0.01)


def test_predicted_languages(by_id, documents):
    actual = by_id(queries.predicted_languages)
    held_out = [row for row in documents if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1]
    assert [row["doc_id"] for row in held_out] == [
        doc_id for doc_id in actual if actual[doc_id][0]
    ]
    assert np.mean([actual[row["doc_id"]][1] == row["lang"] for row in held_out]) > 0.97


def test_embedding_duplicates(by_id, embeddings):
    pairs = brute_force.cosine_pairs(embeddings, 0.98)
    expected = brute_force.degrees_and_components([row[0] for row in embeddings], pairs)
    assert (
        by_id(queries.embedding_duplicates, "vec_id", "n_links", "component_id")
        == expected
    )


def test_repeated_passages(by_id, texts):
    deduplicated = brute_force.without_repeats(texts, 50).items()
    expected = {doc_id: (*row[:2], sha256(row[2])) for doc_id, row in deduplicated}
    assert by_id(queries.repeated_passages) == expected


def test_secret_spans(by_id, texts):
    for doc_id, (*counts, digest, actual_spans) in by_id(queries.secret_spans).items():
        spans = brute_force.find_pattern_spans(texts[doc_id], whole_matches=True)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in brute_force.SECRET_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(actual_spans.split(",")) and bool(
            actual_spans
        ) == bool(expected_spans)


def test_assignment_span_starts_at_keyword(spark, table, tmp_path):
    # These are fake test credentials.
    text = f"😀 Token = '{'0' * 32}' passwd=1234567 api_key:AKIA{'A' * 12}"
    table([(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.secret_spans(spark, str(tmp_path)).first()
    expected = "assign:2:43,hex:11:43,assign:60:84,access:68:84"
    assert tuple(row) == (1, 2, 1, 1, sha256(expected), expected)


def test_prefix_token_counts(by_id, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    for doc_id, (n_bytes, n_tokens, exceeds_limit, prefix_length) in by_id(
        queries.prefix_token_counts
    ).items():
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), len(tokenizer.encode(text)))
        assert exceeds_limit == (n_tokens > 4096)
        assert len(tokenizer.encode(text[:prefix_length])) == min(n_tokens, 4096)


def test_shingle_duplicates(by_id, texts):
    actual = by_id(
        queries.shingle_duplicates, "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert actual == brute_force.jaccard_groups(texts, 3, "0.9")


def test_top_inner_products(spark, sample_dir, embeddings):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector, _ in embeddings
    ]
    expected = brute_force.top_k_dot_products(
        vectors, [row for row in vectors if row[0] % 50 == 0], 5
    )
    assert rows(queries.top_inner_products(spark, sample_dir)) == expected


def test_bpe_round_trip(by_id, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_MODEL))
    expected = {}
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[doc_id] = (
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(decoded),
        )
    assert by_id(queries.bpe_round_trip) == expected
