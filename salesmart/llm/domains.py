"""Text classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sqrt,
)

from salesmart.functions.lookups import nested_literal
from salesmart.llm.support.columns import batched_udf, with_struct_fields
from salesmart.llm.support.ragged import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    to_struct_array,
)
from salesmart.llm.support.sampling import bounded_sample
from salesmart.llm.support.steps import materialize
from salesmart.llm.support.words import Words, split_words
from salesmart.operators.groups import top_n_per_group
from salesmart.runtime.scratch import scratch_scope

# A word is discriminative if its document frequency in a domain exceeds the expected value by more
# than this many standard deviations.
_MIN_EXCESS = 2

_EPOCHS = 150
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on binary bag-of-words features from a small discriminative vocabulary."""

    domains: tuple[str, ...]
    vocabulary: pa.Array
    weights: np.ndarray

    def annotate(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``tokens`` (word count) and ``posteriors`` (probabilities in ``domains`` order).

        Null text is treated as empty: it has zero tokens and the same posteriors as a text with
        no vocabulary words.
        """

        def predict_posteriors(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            probs = _softmax(_build_features(words, self.vocabulary) @ self.weights)
            offsets = np.arange(len(texts) + 1) * len(self.domains)
            return to_struct_array(
                tokens=words.counts, posteriors=to_list_array(probs.ravel(), offsets)
            )

        predict_udf = batched_udf(
            predict_posteriors, "struct<tokens: long, posteriors: array<double>>"
        )
        return with_struct_fields(docs, predict_udf(text_column))


def fit_domain_classifier(
    labelled_df: DataFrame,
    domain_column: str = "domain",
    text_column: str = "text",
    id_column: str = "doc_id",
    max_rows: int = 6000,
    words_per_domain: int = 96,
) -> DomainClassifier:
    """Train on a hash-based sample of at most ``max_rows`` rows with non-null text and domain.

    Spark selects up to ``words_per_domain`` of the most discriminative words for each domain, and
    only their presence in each sampled row is collected to the driver. If there are no training
    rows, the classifier has no domains.
    """
    examples_df = labelled_df.select(
        col(id_column).alias("id"),
        col(text_column).alias("text"),
        col(domain_column).cast("string").alias("domain"),
    ).dropna(subset="domain")
    sample_df = bounded_sample(examples_df, "id", max_rows, examples_df.count()).dropna(
        subset="text"
    )
    with scratch_scope(labelled_df.sparkSession):
        train_df = materialize(sample_df.repartition("id"), "labelled-sample")
        domain_counts = dict(sorted(train_df.groupBy("domain").count().collect()))
        if not domain_counts:
            return DomainClassifier((), pa.array([], pa.string()), np.zeros((1, 0)))
        vocabulary = _select_discriminative_words(
            train_df, domain_counts, words_per_domain
        )

        def extract_feature_indices(texts: pa.Array) -> pa.Array:
            features = _build_features(split_words(texts), vocabulary)
            return to_list_array(
                features.nonzero()[1],
                lengths_to_offsets(np.count_nonzero(features, axis=1)),
            )

        columns = [
            "id",
            "domain",
            batched_udf(extract_feature_indices, "array<long>")("text").alias(
                "present"
            ),
        ]
        table = train_df.select(*columns).toArrow().sort_by("id")
    feature_indices, counts = from_list_array(table["present"])
    features = np.zeros((len(table), len(vocabulary) + 1), np.float32)
    features[parent_indices(counts), feature_indices] = 1
    labels = table["domain"].to_numpy()[:, None] == np.array(
        list(domain_counts), object
    )
    return DomainClassifier(
        tuple(domain_counts), vocabulary, _fit_weights(features, labels)
    )


def _select_discriminative_words(
    train_df: DataFrame, domain_counts: Mapping[str, int], words_per_domain: int
) -> pa.Array:
    """Select the top words per domain whose document frequency is significantly above chance."""
    words = array_distinct(regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0))
    grouped = train_df.select("domain", explode(words).alias("word")).groupBy(
        "word", "domain"
    )
    total = sum(domain_counts.values())
    prior = nested_literal(
        {name: count / total for name, count in domain_counts.items()},
        "map<string,double>",
    )
    expected = F.sum("count").over(Window.partitionBy("word")) * prior[col("domain")]
    scored_df = grouped.count().withColumn(
        "excess", (col("count") - expected) / sqrt(expected + 1)
    )
    candidates_df = scored_df.filter(col("excess") > _MIN_EXCESS)
    top_words_df = top_n_per_group(
        candidates_df, [desc("excess"), "word"], words_per_domain, by=["domain"]
    )
    return pa.array(
        sorted({row.word for row in top_words_df.select("word").collect()}), pa.string()
    )


def _build_features(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Build a binary bag-of-words matrix with one row per text and a trailing bias column."""
    features = np.zeros((len(words.counts), len(vocabulary) + 1), np.float32)
    feature_indices = (
        pc.index_in(words.flat, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    features[parent_indices(words.counts), feature_indices] = features[:, -1] = 1
    return features


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize cross-entropy with AdaGrad and L2 regularization (a standard normal prior)."""
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    for _ in range(_EPOCHS):
        gradient = features.T @ (_softmax(features @ weights) - labels) + weights
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights.astype(np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
