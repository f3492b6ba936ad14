"""A versioned Parquet store with atomic multi-table commits.

Every write goes to a new folder under ``data/``. It becomes visible when a manifest under
``versions/`` lists it, so readers never see a partial load and a failed job leaves the previous
version intact. Data is never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, shiftright
from pyspark.sql.types import StructType

from salesmart.operators.frames import literal_table
from salesmart.runtime import files
from salesmart.runtime.parallel import run_concurrently
from salesmart.schemas import FACT_SALES

_log = logging.getLogger(__name__)

# Tables with row-level updates are partitioned by key range. Range IDs wrap around, so the
# number of partitions is bounded regardless of the key values.
RANGE_BITS = 24
_MAX_RANGES = 4096
_KEY_RANGE_COLUMN = "key_range"

_FOLDERS_PER_MERGE = 8


def key_range(key: str) -> Column:
    return pmod(shiftright(coalesce(key, lit(0)), RANGE_BITS), _MAX_RANGES)


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version after this transaction began."""


@dataclass(frozen=True)
class StoredTable:
    """A table's JSON schema and its data paths relative to the store's root."""

    schema: dict
    paths: list[str]

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.paths:
            return literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *[f"{root}/{path}" for path in self.paths]
        )


@dataclass
class Snapshot:
    """One version of a store, isolated from later commits.

    ``label`` identifies the transaction that created this version. ``progress`` holds the last
    batch committed by each stream and is carried over between versions.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    label: str | None = None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise LookupError(f"{self.root} has no table {name!r}")
        return self.tables[name].read(self.spark, self.root)


class Transaction(Snapshot):
    """The next, uncommitted version of a store. It reads its own writes."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.tables[name] = StoredTable(schema.toNullable().jsonValue(), [])

    def drop(self, name: str) -> None:
        """Drop the table from this version, if it exists."""
        self.tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, ranged_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the written rows."""
        self.tables[name] = self._write(name, df, ranged_by)
        if self.label:
            draft_json = json.dumps(asdict(self.tables[name]))
            files.write_text(
                self.spark, self._draft_note(name), draft_json, overwrite=True
            )
        return self.read(name)

    def recover(self, name: str) -> bool:
        """Reuse the table if an interrupted transaction with this label finished replacing it."""
        if not self.label or not files.exists(self.spark, self._draft_note(name)):
            return False
        draft_json = files.read_text(self.spark, self._draft_note(name))
        self.tables[name] = StoredTable(**json.loads(draft_json))
        _log.info("%s: keeping %s from an earlier attempt", self.root, name)
        return True

    def append(
        self, name: str, df: DataFrame, ranged_by: str | None = None
    ) -> DataFrame:
        """Append rows by column name without rewriting existing data, and return the new rows."""
        if name not in self.tables:
            self.create(name, df.schema)
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ValueError(f"{name} has no columns {unknown_columns}")
        appended = self._write(name, df.to(schema), ranged_by)
        self.tables[name] = StoredTable(table.schema, table.paths + appended.paths)
        return appended.read(self.spark, self.root)

    def take_ranges(self, name: str, range_ids: set[int]) -> DataFrame:
        """Detach the folders that may contain these key ranges and return their rows to rewrite."""

        def may_contain_ranges(path: str) -> bool:
            _, is_partitioned, range_id = path.partition(f"/{_KEY_RANGE_COLUMN}=")
            return not is_partitioned or int(range_id) in range_ids

        return self._take(
            name, set(filter(may_contain_ranges, self.tables[name].paths))
        )

    def merge_small_appends(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the most recent folders once the oldest is at most half the size of the rest.

        Older, larger folders are not rewritten. This keeps both the folder count and write
        amplification logarithmic in the table's size.
        """
        paths = self.tables[name].paths
        if len(paths) < _FOLDERS_PER_MERGE:
            return
        sizes = [files.size(self.spark, f"{self.root}/{path}") for path in paths]
        for start in range(len(paths) - _FOLDERS_PER_MERGE + 1):
            if 2 * sizes[start] <= sum(sizes[start + 1 :]):
                df = self._take(name, set(paths[start:]))
                self.append(name, merge_fn(df) if merge_fn else df.hint("rebalance"))
                return

    def _take(self, name: str, paths: set[str]) -> DataFrame:
        table = self.tables[name]
        self.tables[name] = StoredTable(
            table.schema, [p for p in table.paths if p not in paths]
        )
        return StoredTable(table.schema, sorted(paths)).read(self.spark, self.root)

    def _write(self, name: str, df: DataFrame, ranged_by: str | None) -> StoredTable:
        path = f"data/{name}/{uuid.uuid4().hex}"
        schema = df.schema.toNullable().jsonValue()
        folder = f"{self.root}/{path}"
        if ranged_by is None:
            df.write.parquet(folder)
            return StoredTable(schema, [path])
        df.withColumn(_KEY_RANGE_COLUMN, key_range(ranged_by)).write.partitionBy(
            _KEY_RANGE_COLUMN
        ).parquet(folder)
        return StoredTable(
            schema,
            [
                f"{path}/{subfolder}"
                for subfolder in files.list_subfolders(self.spark, folder)
            ],
        )

    def _draft_note(self, name: str) -> str:
        return f"{self.root}/drafts/{self.version}-{self.label}-{name}.json"


@dataclass(frozen=True)
class ParquetStore:
    """A set of tables under ``root``, with one writer at a time and any number of readers."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        latest = self._latest_version()
        if not latest:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(files.read_text(self.spark, self._manifest(latest)))
        tables = {
            name: StoredTable(**table) for name, table in manifest.pop("tables").items()
        }
        return Snapshot(self.spark, self.root, tables=tables, **manifest)

    @contextmanager
    def change(self, label: str | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit it as one version if the block exits without an error.

        ``label`` identifies the input, so a retry can reuse tables with :meth:`Transaction.recover`.
        """
        base = self.snapshot()
        txn = Transaction(
            self.spark, self.root, base.version + 1, base.tables, base.progress, label
        )
        yield txn
        self._publish(txn)

    def mark(self, label: str) -> None:
        """Commit the same tables under a new label, which applies until the next commit."""
        with self.change(label):
            pass

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        with self.change() as txn:
            self._write_each(txn.replace, tables)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        with self.change() as txn:
            self._write_each(txn.append, tables)

    def _write_each(
        self, write_fn: Callable[..., DataFrame], tables: Mapping[str, DataFrame]
    ) -> None:
        """Write the fact table last, so dimension errors surface before the longest write starts."""
        non_fact_tables = [name for name in tables if name != FACT_SALES.name]
        run_concurrently(
            self.spark,
            *[partial(write_fn, name, tables[name]) for name in non_fact_tables],
        )
        if FACT_SALES.name in tables:
            write_fn(FACT_SALES.name, tables[FACT_SALES.name], ranged_by=FACT_SALES.key)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Use exponential search to avoid a directory listing. Version numbers have no gaps."""
        latest, step = 0, 1
        while files.exists(self.spark, self._manifest(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if files.exists(self.spark, self._manifest(latest + step)):
                latest += step
        return latest

    def _publish(self, txn: Transaction) -> None:
        manifest = {
            "version": txn.version,
            "label": txn.label,
            "progress": txn.progress,
            "tables": {name: asdict(table) for name, table in txn.tables.items()},
        }
        try:
            files.write_text(
                self.spark, self._manifest(txn.version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has version {txn.version}"
            ) from error
        _log.info("%s: published version %d", self.root, txn.version)
