"""Tests for the corpus pipeline on synthetic data. The credential in the data is fake."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm.inputs import WORD_MODEL, resolve_tokenizer_path
from salesmart.operators.frames import literal_table
from tests.llm.texts import apply_random_edits, generate_words

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
CLEAN, TOXIC = range(60), range(100, 140)


def write_corpus(spark, table, corpus_dir, documents):
    records = [
        (doc_id, text, lang, None, None, "own") for doc_id, text, lang in documents
    ]
    table(records, DOCUMENT_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC)) for doc_id in [*CLEAN[::2], *TOXIC[::2]]
    ]
    labels_df = literal_table(
        spark, [*labels, (1, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, table, collect, tmp_path):
    rng = random.Random(15)
    words = {
        doc_id: generate_words(rng, 20_000 if doc_id == 3 else 120) for doc_id in CLEAN
    }
    words |= {
        doc_id: [*generate_words(rng, 120), "vile", "foul", "nasty"] for doc_id in TOXIC
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    texts[1] += " token=madeup12345"
    rejected = [
        None,
        "",
        "12 34",
        "qzx wqj xqz",
        " ".join(apply_random_edits(rng, words[0], 1)),
        texts[2],
    ]
    records = [(doc_id, text, "north") for doc_id, text in texts.items()]
    records += [records[4], *[(200 + n, text, None) for n, text in enumerate(rejected)]]

    rows = collect(
        corpus_pipeline.run(spark, write_corpus(spark, table, tmp_path, records))
    )
    retained_ids = sorted(row["doc_id"] for row in rows)
    assert [doc_id for doc_id in retained_ids if doc_id not in TOXIC] == list(CLEAN)
    assert len(retained_ids) - len(CLEAN) < len(TOXIC) / 4

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_MODEL))
    for row in rows:
        redacted = texts[row["doc_id"]].replace("madeup12345", "<SECRET>")
        assert (
            row["token_ids"] == tokenizer.encode(redacted, add_special_tokens=False).ids
        )
        assert (row["n_chars"], row["score"]) == (len(redacted), "own")


def test_mixing_retains_all_clean_documents_when_toxic_text_is_rare(
    spark, table, collect, tmp_path
):
    rng = random.Random(17)
    words = {
        doc_id: generate_words(rng, 2000) + [f"fine{n}" for n in range(40)]
        for doc_id in CLEAN
    }
    words |= {doc_id: ["vile", "foul", "nasty"] for doc_id in TOXIC}
    records = [
        (doc_id, " ".join(doc_words), "north") for doc_id, doc_words in words.items()
    ]
    corpus_dir = write_corpus(spark, table, tmp_path, records)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    retained_ids = {
        row["doc_id"]
        for row in collect(corpus_pipeline.mix_grades(spark, docs_df, corpus_dir))
    }
    assert len(retained_ids & set(CLEAN)) == len(CLEAN)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, table, tmp_path, name, stage):
    docs_df = table([], DOCUMENT_SCHEMA)
    result_df = stage(spark, docs_df, write_corpus(spark, table, tmp_path, []))
    assert result_df.count() == 0
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
