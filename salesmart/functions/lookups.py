"""Small lookup tables as literal expressions, avoiding joins and broadcasts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, from_json, lit, try_element_at


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal, constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def translate_code(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``code`` in ``mapping``, returning null for unmapped codes."""
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return try_element_at(lookup_map, code)
