"""Exact Jaccard similarity join over the word shingles of documents.

See :mod:`salesmart.llm.jaccard.join` for the entry points.
"""
