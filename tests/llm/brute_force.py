"""Brute-force, single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Secret type -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def degrees_and_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return the degree and connected component of each node ID."""
    degree = Counter(node for edge in edges for node in edge)
    return {node: (degree[node], root) for node, root in components(ids, edges).items()}


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return {tuple(tokens[start : start + length]) for start in starts}


def jaccard_groups(
    texts: Mapping[int, str | None], length: int, similarity: str
) -> dict[int, tuple[int, int, int]]:
    """Return the shingle count, degree and connected component of each document ID."""
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    threshold = Fraction(similarity)
    sizes = {doc_id: len(doc_shingles) for doc_id, doc_shingles in shingle_sets.items()}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * (sizes[a] + sizes[b] - n)
    ]
    return {
        doc_id: (sizes[doc_id], *rest)
        for doc_id, rest in degrees_and_components(shingle_sets, edges).items()
    }


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_pairs(rows: list[tuple], threshold: float) -> list[tuple[int, int]]:
    """Return same-label ID pairs that meet the cosine threshold, given (id, vector, label) rows."""
    valid_rows = [
        row for row in rows if is_finite(row[1]) and any(row[1]) and row[2] is not None
    ]
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for _, vector, _ in valid_rows]
    )
    similar_pairs = zip(
        *np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    )
    return [
        (valid_rows[a][0], valid_rows[b][0])
        for a, b in similar_pairs
        if valid_rows[a][2] == valid_rows[b][2]
    ]


def top_k_dot_products(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return the top k (query id, rank, id, score) per query, given (id, integer vector) rows."""
    results = []
    for query_id, query in sorted(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            results.append((query_id, rank, vec_id, -neg_score))
    return results


def without_repeats(texts: Mapping[int, str | None], window: int) -> dict[int, tuple]:
    """Return the word count, removed word count and deduplicated text of each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [
            " ".join(tokens[pos : pos + window])
            for pos in range(len(tokens) - window + 1)
        ]
        removed = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        remaining_words = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        results[doc_id] = (len(tokens), len(removed), " ".join(remaining_words))
    return results


def find_pattern_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span(0 if whole_matches else group))
        for secret_type, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
