"""Operators that prepare a text corpus for training a language model.

Every operator takes DataFrames and the names of the columns it needs. Other columns pass through
unchanged, except that an output column overwrites an input column of the same name. Empty input
produces an empty DataFrame with the usual output schema.
"""
