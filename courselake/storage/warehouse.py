"""Named Parquet tables with atomic multi-table commits.

Plain Parquet has no multi-table transactions, so every write goes to a new directory and a small
numbered manifest under ``_commits`` then lists each table's paths. Readers use the latest
manifest. A job that fails before writing it leaves the tables unchanged and needs no rollback.

A warehouse supports one writer at a time: if two transactions overlap, the later commit fails.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.operators.frames import create_empty_df, require_columns
from courselake.storage.catalog import publish_view, view_query
from courselake.storage.files import FileSystem
from courselake.storage.scratch import new_scratch_path


class Snapshot:
    """All tables as of one commit. ``marks`` holds small metadata values committed with them."""

    def __init__(self, warehouse: Warehouse, tables: dict, marks: dict) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.marks = marks
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def notes(self, name: str) -> dict:
        """Return the table properties set by jobs; replacing or clearing the table resets them."""
        return self._table(name).setdefault("notes", {})

    def paths(self, name: str) -> list[str]:
        """Return the table's directories, or individual files for partly replaced directories."""
        return [
            f"{self.warehouse.root}/{path}" for path in self._table(name)["folders"]
        ]

    def data_files(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each of the table's data files, keyed by path."""
        listings = map(self.warehouse.files.data_files, self.paths(name))
        return {file: size for listing in listings for file, size in listing.items()}

    def files_named(self, name: str, file_names: Iterable[str]) -> list[str]:
        """Resolve ``file_name`` values from :meth:`read_located` to the table's file paths."""
        basenames = set(file_names)
        return [
            file
            for file in self.data_files(name)
            if file.rpartition("/")[2] in basenames
        ]

    def is_partitioned(self, name: str) -> bool:
        return self.notes(name).get("is_partitioned", False)

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given directories and files."""
        paths = self.paths(name) if paths is None else paths
        if not paths:
            return create_empty_df(self.spark, self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def read_located(self, name: str) -> DataFrame:
        """Read a table with each row's source file in a ``file_name`` column."""
        file_name_expr = "_metadata.file_name" if self.paths(name) else "string(NULL)"
        return self.read(name).selectExpr("*", f"{file_name_expr} AS file_name")

    def read_partitions(self, name: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions, as written by :meth:`Transaction.replace_partitions`."""
        partitions = {f"part={value}" for value in values}
        return self.read(
            name, [p for p in self.paths(name) if p.rpartition("/")[2] in partitions]
        )

    def version(self, name: str) -> str:
        """Return a version token that changes whenever the table's data changes."""
        return _compute_version(self._table(name)["folders"])

    def appended_since(self, name: str, version: str) -> DataFrame | None:
        """Return the rows appended since ``version``, or None after any non-append change."""
        path_count = int(version.partition(":")[0])
        if _compute_version(self._table(name)["folders"][:path_count]) != version:
            return None
        return self.read(name, self.paths(name)[path_count:])

    def view_query(self, name: str) -> str:
        """Build the table's view SQL, excluding the internal columns added by jobs."""
        added_columns = self.notes(name).get("added_columns", [])
        columns = [
            column for column in self.schema(name) if column.name not in added_columns
        ]
        return view_query(
            self.warehouse.location, self._table(name)["folders"], columns
        )

    def to_json(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.warehouse.root} has no table {name}")
        return self._tables[name]


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Threads may write to different tables."""

    def ensure(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for name, schema in schemas.items():
            if name not in self:
                self.clear(name, schema)

    def clear(self, name: str, schema: StructType) -> None:
        """Create or truncate the table and set its schema."""
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "folders": [],
            "notes": {},
        }

    def add_columns(self, name: str, columns: StructType) -> None:
        """Add any missing columns to the table schema; they are null for existing rows."""
        schema = self.schema(name)
        new_fields = [field for field in columns if field.name not in schema.names]
        self._table(name)["schema"] = StructType([*schema, *new_fields]).jsonValue()
        self.notes(name).setdefault("added_columns", []).extend(
            field.name for field in new_fields
        )

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite the table's data and schema with ``rows`` and return the row count."""
        output_dir, stats = self._write(name, rows)
        self.clear(name, rows.schema)
        self._table(name)["folders"].append(output_dir)
        return stats["rows"]

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> dict:
        """Append rows to a table. Returns the row count as ``rows``, plus any requested metrics."""
        output_dir, stats = self._write(name, self._conformed(name, rows), **metrics)
        if stats["rows"]:
            self._table(name)["folders"].append(output_dir)
        return stats

    def append_where(
        self, name: str, rows: DataFrame, condition: Column, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Append the rows matching ``condition``; write the rest to an untracked sibling directory.

        Returns all input rows and columns, read back from storage, and the metrics over them.
        A single pass can therefore feed both a table and its audit trail without caching.
        """
        required_fields = {(field.name, field.dataType) for field in self.schema(name)}
        if not required_fields <= {
            (field.name, field.dataType) for field in rows.schema
        }:
            raise ValueError(
                f"Rows for {name} must include {self.schema(name).simpleString()}"
            )
        tagged = rows.withColumn("part", F.when(condition, "added").otherwise("aside"))
        output_dir, stats = self._write(name, tagged, "part", **metrics)
        path = f"{self.warehouse.root}/{output_dir}"
        if self.warehouse.files.exists(f"{path}/part=added"):
            self._table(name)["folders"].append(f"{output_dir}/part=added")
        return (
            self.spark.read.schema(rows.schema).parquet(path, recursiveFileLookup=True),
            stats,
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        to_clear: Iterable[int] = (),
    ) -> int:
        """Overwrite only the partitions whose ``partition_expr`` value occurs in ``rows``.

        Partitions in ``to_clear`` are cleared even if they receive no new rows. All writes to the
        table must use this method with the same partition expression.
        """
        tagged = self._conformed(name, rows).withColumn("part", partition_expr)
        output_dir, stats = self._write(name, tagged.hint("rebalance", "part"), "part")
        new_partitions = self.warehouse.files.subfolders(
            f"{self.warehouse.root}/{output_dir}"
        )
        replaced = {*new_partitions, *(f"part={value}" for value in to_clear)}
        table = self._table(name)
        retained = [
            path for path in table["folders"] if path.rpartition("/")[2] not in replaced
        ]
        table["folders"] = retained + [
            f"{output_dir}/{partition}" for partition in new_partitions
        ]
        self.notes(name)["is_partitioned"] = True
        return stats["rows"]

    def replace_files(self, name: str, files: Iterable[str], rows: DataFrame) -> int:
        """Replace the given data files with ``rows``, keeping the table's other files."""
        if self.is_partitioned(name):
            raise ValueError(f"{name} can only be replaced in whole partitions")
        replaced = set(files)
        affected_dirs = {file.rpartition("/")[0] for file in replaced}
        paths = []
        for path in self.paths(name):
            paths += (
                self.warehouse.files.data_files(path)
                if path in affected_dirs
                else [path]
            )
        self._table(name)["folders"] = [
            path.removeprefix(f"{self.warehouse.root}/")
            for path in paths
            if path not in replaced
        ]
        return self.append(name, rows)["rows"]

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        schema = self.schema(name)
        require_columns(rows, schema.names, name)
        return rows.to(schema)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> tuple[str, dict]:
        if not all(part.isidentifier() for part in name.split(".")):
            raise ValueError(f"Not a table name: {name!r}")
        output_dir = f"{name.replace('.', '/')}/{uuid4().hex}"
        observation = Observation()
        metric_exprs = [metric.alias(alias) for alias, metric in metrics.items()]
        observed = rows.observe(observation, F.count("*").alias("rows"), *metric_exprs)
        observed.write.parquet(
            f"{self.warehouse.root}/{output_dir}", partitionBy=partition_by
        )
        return output_dir, observation.get


class Warehouse:
    """A collection of tables under one root directory, named ``layer.table``.

    With ``in_catalog``, every commit also updates views with those names, so any session that
    shares the Spark catalog can query the tables in SQL. A catalog can hold the views of only
    one warehouse.
    """

    def __init__(
        self, spark: SparkSession, root: str, in_catalog: bool = False
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.location = self.files.qualified(self.root)
        self.in_catalog = in_catalog
        self._views: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use one snapshot for consistent reads across tables."""
        return Snapshot(self, **self._load(self._latest_version()))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block atomically, or none if the block raises."""
        version = self._latest_version()
        transaction = Transaction(self, **self._load(version))
        initial_manifest = transaction.to_json()
        yield transaction
        if transaction.to_json() != initial_manifest:
            self.files.create_text(
                self._commit_path(version + 1), transaction.to_json()
            )
        if self.in_catalog:
            self.publish_names()

    def publish_names(self) -> None:
        """Create or update each table's catalog view to match the latest snapshot."""
        snapshot = self.snapshot()
        for name in snapshot.names():
            query = snapshot.view_query(name)
            if self._views.get(name) != query:
                publish_view(self.spark, self.location, name, query)
                self._views[name] = query

    def retired_paths(self) -> list[str]:
        """List paths orphaned by overwrites or failed runs, for a retention job to delete.

        Call only while no job is writing: an open transaction's directories are also listed.
        """
        snapshot = self.snapshot()
        orphaned = []
        for name in snapshot.names():
            live_paths = set(snapshot.paths(name))
            live_ancestors = {
                path.rsplit("/", depth)[0] for path in live_paths for depth in (1, 2)
            }
            table_dir = f"{self.root}/{name.replace('.', '/')}"
            pending = [table_dir] if self.files.exists(table_dir) else []
            while pending:
                parent = pending.pop()
                children = {
                    f"{parent}/{child}" for child in self.files.subfolders(parent)
                }
                for path in children.union(self.files.data_files(parent)) - live_paths:
                    (pending if path in live_ancestors else orphaned).append(path)
        return sorted(orphaned)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Binary-search for the latest commit to avoid a listing; versions are gapless from 1."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(self.files.read_text(self._commit_path(version)))


def _compute_version(paths: Sequence[str]) -> str:
    return f"{len(paths)}:{hashlib.sha256(json.dumps(paths).encode()).hexdigest()[:32]}"
