"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``.

Texts and token ids are reduced to digests, so that two runs are easy to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from salesmart.llm import bpe, search, secret_scan, token_counts
from salesmart.llm.domains import fit_domain_classifier
from salesmart.llm.embedding_dedup import find_near_duplicate_vectors
from salesmart.llm.inputs import (
    PIECE_MODEL,
    WORD_MODEL,
    label_documents,
    read_table,
    resolve_tokenizer_path,
)
from salesmart.llm.jaccard.join import jaccard_groups
from salesmart.llm.language import fit_language_filters
from salesmart.llm.mixing import mix_to_weights
from salesmart.llm.passages import remove_repeated_passages
from salesmart.llm.sharding import assign_shards
from salesmart.llm.support.columns import batched_udf, with_struct_fields
from salesmart.llm.support.ragged import to_struct_array

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 4096

# Target token share for clean text in each language, and for low-quality and toxic text.
DOMAIN_WEIGHTS = {
    "en": 0.4,
    "de": 0.18,
    "es": 0.18,
    "fr": 0.18,
    "low_quality": 0.04,
    "toxic": 0.02,
}


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    text = col("text")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_byte_count(text) + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, SHARDS).select(
        *doc_sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def soft_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate, capped at four, to match ``DOMAIN_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    labelled = label_documents(docs, read_table(spark, data_dir, "labels"), col("lang"))
    classifier = fit_domain_classifier(labelled)
    annotated = classifier.annotate(docs.select("doc_id", "source", "text")).drop(
        "text"
    )
    mixture = mix_to_weights(annotated, classifier.domains, DOMAIN_WEIGHTS, max_rate=4)
    target_tokens = lit(list(mixture.target_tokens.values())).cast("array<double>")
    return mixture.documents.select(
        "doc_id",
        "source",
        "tokens",
        "rate",
        "copies",
        lit(list(classifier.domains)).cast("array<string>").alias("domains"),
        "posteriors",
        target_tokens.alias("target_tokens"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return filters.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    vectors = read_table(spark, data_dir, "embeddings")
    grouped = find_near_duplicate_vectors(vectors, cosine=0.98, within="label")
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences found in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("kept_text", 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(docs, window=50)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def prefix_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit in the context window."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_counts = token_counts.with_prefix_counts(
        docs, resolve_tokenizer_path(PIECE_MODEL)
    )
    n_tokens = token_counts.total_tokens("prefix_tokens").cast("long")
    return docs_with_counts.select(
        "doc_id",
        _byte_count(col("text")).alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length("prefix_tokens", CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    grouped = jaccard_groups(docs, shingle_words=3, similarity=0.9)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by integer inner product."""
    quantized = search.quantize("embedding", 256).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    hits = search.build_pivot_index(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )
    return hits.withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.WordTokenizer(resolve_tokenizer_path(WORD_MODEL))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    piece_table = tokenizer.piece_table()

    def summarize_tokens(token_ids: pa.Array) -> pa.Array:
        return to_struct_array(
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            ids_sha256=_sha256(
                ids.values.to_numpy().astype("<u4") for ids in token_ids
            ),
            decoded_sha256=_sha256(
                text.as_buffer() for text in piece_table.join(token_ids)
            ),
        )

    schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    summary = batched_udf(summarize_tokens, schema, bpe.ID_BATCH_SIZE)("token_ids")
    return with_struct_fields(bpe.encode_documents(docs, tokenizer), summary).drop(
        "token_ids"
    )


def _byte_count(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("long")


def _sha256(buffers: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
