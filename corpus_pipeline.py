"""Convert raw documents to token ids: language filtering, dedup, redaction, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct

from salesmart.llm import bpe
from salesmart.llm.domains import fit_domain_classifier
from salesmart.llm.inputs import (
    WORD_MODEL,
    label_documents,
    read_table,
    resolve_tokenizer_path,
)
from salesmart.llm.jaccard.join import drop_near_duplicates
from salesmart.llm.language import fit_language_filters
from salesmart.llm.mixing import mix_to_weights
from salesmart.llm.secret_scan import redact_secrets
from salesmart.llm.support.steps import materialize_with_cleanup
from salesmart.runtime.session import start_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Monolingual prose scores near 1, bilingual text around 0.5, and random letters near 0.
MIN_LANGUAGE_SCORE = 0.25

# Share of the token budget per quality grade. These are upper bounds for all grades except clean.
GRADE_WEIGHTS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    The filters are fitted on rows with a ``lang`` label. If there are none, all rows are kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs
    scored_df = filters.identify(_with_row_struct(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the first per group. Blank texts are kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_grades(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample toxic and low-quality text to at most its ``GRADE_WEIGHTS``, without replacement.

    Clean text determines the token budget, so it is never dropped because another grade is scarce.
    The grade classifier is trained on the ``labels`` table. Documents with no words are always
    dropped; if there are no labels, all other documents are kept.
    """
    labelled_df = label_documents(
        docs, read_table(spark, sf_dir, "labels"), lit("clean")
    )
    classifier = fit_domain_classifier(labelled_df)
    annotated_df = classifier.annotate(_with_row_struct(docs)).drop("text")
    mixture = mix_to_weights(
        annotated_df, classifier.domains, GRADE_WEIGHTS, keep_whole="clean"
    )
    return mixture.sample().select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a SHA-256 digest of the decoded ids.

    Null text produces no tokens.
    """
    tokenizer = bpe.WordTokenizer(resolve_tokenizer_path(WORD_MODEL))
    validation_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2(tokenizer.piece_table().decode("token_ids"), 256),
    }
    return bpe.encode_documents(docs, tokenizer).withColumns(validation_columns)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact),
    ("mixing", mix_grades),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.tables).write.parquet(args.output)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct so that output columns cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
