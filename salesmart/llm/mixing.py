"""Resample a corpus to target domain weights, given soft domain assignments.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, is expected to contribute
``r * t * p[d]`` tokens to domain ``d``. Sampling rates are fitted so that these totals match the
targets, using least squares with projected gradient descent.

Each gradient step updates a document's rate by the dot product of its posteriors and a small step
vector. Spark aggregates the totals at each step, and rates are recomputed from the step vectors, so
per-document rates are never stored or collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from salesmart.functions.lookups import nested_literal
from salesmart.llm.support.sampling import deterministic_uniform
from salesmart.llm.support.steps import materialize


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling ``rate`` and ``copies``, plus per-domain token totals."""

    documents: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def sample(self) -> DataFrame:
        """Return one row per sampled copy of each document, with a 1-based ``copy`` index."""
        sampled = self.documents.filter(col("copies") > 0)
        return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def mix_to_weights(
    docs: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 1.0,
    id_column: str = "doc_id",
    seed: int = 0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
    keep_whole: str | None = None,
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` so each domain gets its weighted share of ``budget``.

    ``docs`` must have ``tokens`` and ``posteriors`` over ``domains``, as added by a domain
    classifier. The budget defaults to the largest that the scarcest domain allows, capped at the
    corpus size. Fitting stops once no total changes by more than ``tolerance`` times the budget.
    Infeasible targets are approximated as closely as possible; see ``expected_tokens``.

    If the corpus contains the ``keep_whole`` domain, the default budget is instead sized to include
    all of it. The other weights are then upper bounds: a smaller domain contributes what it has.

    Missing weights default to 0. Weights of domains absent from the corpus are redistributed among
    the others; if none remain, all documents get the same rate. A document without tokens or
    posteriors has rate 0. ``copies`` is the rate stochastically rounded using a hash of the id, so
    rows that share an id, including null, use the same random value.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive and no weight negative")
    profiles = materialize(docs, "profiles")
    is_valid = (col("tokens") > 0) & col("posteriors").isNotNull()

    def sum_domain_tokens(rate: Column) -> np.ndarray:
        weighted = profiles.filter(is_valid).select(
            (rate * col("tokens")).alias("taken"), "posteriors"
        )
        sums = [F.sum(col("taken") * col("posteriors")[d]) for d in range(len(domains))]
        return np.nan_to_num(
            np.array(weighted.agg(*sums).first() if sums else [], float)
        )

    available = sum_domain_tokens(lit(1.0))
    domain_weights = np.array([weights.get(name, 0.0) for name in domains])
    keep_whole_mask = np.array([name == keep_whole for name in domains], bool)
    target = _compute_token_targets(
        available, domain_weights, budget, max_rate, keep_whole_mask
    )
    initial_rate = min(
        target.sum() / available.sum() if available.any() else 1.0, max_rate
    )
    steps = []
    expected = initial_rate * available
    max_delta = np.inf
    while len(steps) < max_steps and max_delta > tolerance * target.sum():
        # Weighting each squared error by 1 / available bounds the curvature by 1, so a step
        # size of 1 never overshoots.
        steps.append(
            ((target - expected) / np.where(available > 0, available, 1)).tolist()
        )
        previous = expected
        expected = sum_domain_tokens(
            _apply_gradient_steps(initial_rate, steps, max_rate)
        )
        max_delta = np.abs(expected - previous).max(initial=0)

    rate = when(
        is_valid, _apply_gradient_steps(initial_rate, steps, max_rate)
    ).otherwise(0.0)
    copies = floor(col("rate") + deterministic_uniform(id_column, lit(seed))).cast(
        "int"
    )
    return Mixture(
        profiles.withColumn("rate", rate).withColumn("copies", copies),
        dict(zip(domains, target.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def _compute_token_targets(
    available: np.ndarray,
    weights: np.ndarray,
    budget: float | None,
    max_rate: float,
    keep_whole_mask: np.ndarray,
) -> np.ndarray:
    if not available.any():
        return available
    active_weights = weights * (available > 0)
    shares = (
        active_weights / active_weights.sum()
        if active_weights.any()
        else available / available.sum()
    )
    if (is_kept_whole := keep_whole_mask & (active_weights > 0)).any():
        if budget is None:
            budget = (
                min(max_rate, 1.0)
                * (available[is_kept_whole] / shares[is_kept_whole]).item()
            )
        return np.minimum(shares * budget, max_rate * available)
    if budget is None:
        feasible_budget = (available[shares > 0] / shares[shares > 0]).min()
        budget = min(max_rate * feasible_budget, available.sum())
    return shares * budget


def _apply_gradient_steps(
    initial_rate: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Return a document's rate after the gradient steps, clipped to ``[0, max_rate]`` at each."""
    n_domains = len(steps[0]) if steps else 0

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = sum(
            (col("posteriors")[d] * step[d] for d in range(n_domains)), rate
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        nested_literal(steps, "array<array<double>>"),
        lit(float(initial_rate)),
        apply_step,
    )
