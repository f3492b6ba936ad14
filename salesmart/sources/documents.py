"""Read and write single-document JSON files for dashboards."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from salesmart.runtime import files


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a column to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def write_json(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as indented JSON, overwriting any existing file."""
    rows = df.select(to_json_with_nulls(struct("*"))).take(2)
    if len(rows) != 1:
        raise ValueError("a document is a table of exactly one row")
    text = json.dumps(json.loads(rows[0][0]), indent=2, ensure_ascii=False)
    files.write_text(df.sparkSession, path, text + "\n", overwrite=True)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON document as a single row, failing if it does not match ``schema``."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
