"""Input tables and tokenizer paths for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def label_documents(
    docs: DataFrame, labels: DataFrame, clean_domain: Column
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``domain`` for documents that have a row in ``labels``.

    The domain is ``toxic``, ``low_quality``, or otherwise the value of ``clean_domain``. It is null
    when a missing label leaves it undetermined.
    """
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("toxic") == 0) & (col("quality") == 1), col("clean"))
    )
    labelled = docs.select("doc_id", "text", clean_domain.alias("clean")).join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return labelled.select("doc_id", "text", domain.alias("domain"))
