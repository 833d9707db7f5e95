"""State stores: sets of Parquet tables that are updated atomically.

A job writes its output to new directories and then commits one small JSON manifest, which lists
the directories that make up each table. Readers follow the latest manifest, so they see the old
state until the commit completes, and never the partial output of a failed run. Committed files are
never modified or deleted, which also lets a job safely overwrite a table that it is reading.

Writes are incremental. A job can append rows, upsert by key with ``update``, or ``rewrite``
selected partitions of a table that was written with ``PARTITION_COLUMN``.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, regexp_extract, when
from pyspark.sql.types import StructType

from tallyhouse.errors import TableNotFoundError, PublishConflictError
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.tables import (
    conform_to_schema,
    validate_columns,
    create_small_df,
)

WriteMode = Literal["CREATE", "APPEND", "REPLACE"]

# Partition values become directory names, so they must be path-safe strings, such as 2026-05.
PARTITION_COLUMN = "_partition"
MOST_FOLDERS = 32

_UNPARTITIONED = "any"
_WRITE_ORDER_COLUMN = "_turn"


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one table. Relative ``parts`` are inside the store; absolute ones are external.

    Rows in ``changes`` supersede those with the same ``keys`` in ``parts`` and in earlier changes.
    """

    schema: dict
    parts: list[str]
    rows: int | None
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    def parts_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the parts that may contain rows of ``partitions``, or all parts if it is None."""
        if partitions is None:
            return self.parts
        selected = {*partitions, _UNPARTITIONED, ""}
        return [
            part
            for part in self.parts
            if part.partition(f"/{PARTITION_COLUMN}=")[2] in selected
        ]


class Snapshot:
    """The tables and job metadata (``notes``) of a state store at one version."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables: dict[str, ManifestEntry] = dict(tables)
        self.notes: dict = dict(notes)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self,
        name: str,
        default_schema: StructType | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Other rows may still be included.

        A missing table reads as empty if ``default_schema`` is given.
        """
        if name not in self:
            if default_schema is None:
                raise TableNotFoundError(f"{self.root} has no table {name}")
            return create_small_df(self.spark, [], default_schema)
        table = self.tables[name]
        base_df = self._scan(self.schema(name), table.parts_of(partitions))
        if not table.changes:
            return base_df
        changes_df = self._scan(
            self.schema(name).add(_WRITE_ORDER_COLUMN, "integer"), table.changes
        )
        is_latest = col(_WRITE_ORDER_COLUMN) == F.max(_WRITE_ORDER_COLUMN).over(
            Window.partitionBy(*table.keys)
        )
        latest_df = (
            changes_df.withColumn(_WRITE_ORDER_COLUMN, is_latest)
            .filter(_WRITE_ORDER_COLUMN)
            .drop(_WRITE_ORDER_COLUMN)
        )
        return latest_df.unionByName(base_df.join(changes_df, table.keys, "left_anti"))

    def schema(self, name: str) -> StructType:
        """Return the schema used to read all of the table's files."""
        return StructType.fromJson(self.tables[name].schema)

    def row_count(self, name: str) -> int:
        """Return the table's row count, from the manifest if available."""
        stored_count = self.tables[name].rows if name in self else 0
        return self.read(name).count() if stored_count is None else stored_count

    def _scan(self, schema: StructType, parts: list[str]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], schema)
        paths = [part if ":" in part else f"{self.root}/{part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """The next, uncommitted version. Its writes are visible only to itself until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.root, base.version + 1, base.tables, base.notes
        )
        self.folder = f"data/{self.version:08d}-{uuid.uuid4().hex}"
        self._last_parts: dict[str, list[str]] = {}

    def last_written(self, name: str) -> DataFrame:
        """Read back only the rows from this transaction's latest write to the table."""
        return self._scan(self.schema(name), self._last_parts[name])

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a new table without copying. They must not move."""
        self._require_new(name)
        location = FileSystem(self.spark, path).qualify(path)
        self.tables[name] = ManifestEntry(schema.jsonValue(), [location], None)

    def create(self, name: str, rows: DataFrame) -> int:
        """Create a table, failing if it exists. Return the number of rows written."""
        self._require_new(name)
        return self.replace(name, rows)

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``. Return the number of rows written."""
        parts, written_count = self._write_parts(name, rows)
        self.tables[name] = ManifestEntry(
            rows.drop(PARTITION_COLUMN).schema.jsonValue(), parts, written_count
        )
        return written_count

    def append(self, name: str, rows: DataFrame) -> int:
        """Append ``rows``, creating the table if needed. Return the number of rows written."""
        if name not in self:
            return self.replace(name, rows)
        incoming_schema = rows.drop(PARTITION_COLUMN).schema
        table_schema = self.schema(name)
        validate_columns(incoming_schema, table_schema, f"rows appended to {name}")
        validate_columns(table_schema, incoming_schema, f"table {name}")
        self._merge_small_writes(name)
        parts, written_count = self._write_parts(name, rows)
        if written_count:
            self._swap_parts(name, [], parts, written_count)
        return written_count

    def update(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        max_folders: int = MOST_FOLDERS,
    ) -> int:
        """Upsert ``rows`` by ``keys``. Return the number of rows written.

        Only these rows are written. After ``max_folders`` writes, the table is compacted.
        """
        if name not in self:
            return self.replace(name, rows)
        if 1 + len(self.tables[name].changes) >= max_folders:
            self.replace(name, self.read(name))
        table = self.tables[name]
        changes_df = conform_to_schema(rows, self.schema(name)).withColumn(
            _WRITE_ORDER_COLUMN, lit(len(table.changes))
        )
        parts, written_count = self._write_parts(name, changes_df)
        if written_count:
            change_parts = [*table.changes, *parts]
            self.tables[name] = replace(
                table, rows=None, keys=list(keys), changes=change_parts
            )
        return written_count

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> int:
        """Apply ``transform`` to the table or some partitions. Return the drop in row count."""
        if self.tables[name].changes:
            return self.row_count(name) - self.replace(name, transform(self.read(name)))
        return self._rewrite_parts(
            name, self.tables[name].parts_of(partitions), transform
        )

    def write(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, int]:
        """Write distinct tables in parallel. Return the number of rows written to each."""
        writes = {
            name: partial(method, name, df)
            for method, tables in ((self.append, append), (self.replace, replace))
            for name, df in (tables or {}).items()
        }
        return dict(
            zip(writes, run_in_parallel(self.spark, writes.values()), strict=True)
        )

    def _require_new(self, name: str) -> None:
        if name in self:
            raise PublishConflictError(f"{self.root} has a table {name} already")

    def _merge_small_writes(self, name: str) -> None:
        """Run tiered compaction, merging a level once it has ``MOST_FOLDERS`` directories.

        This keeps the directory count and the write amplification logarithmic in the number of
        appends.
        """
        for level in count():
            parts = self.tables[name].parts
            folder_by_part = {
                part: part.partition(f"/{PARTITION_COLUMN}=")[0] for part in parts
            }
            level_parts = [
                part
                for part, folder in folder_by_part.items()
                if folder.endswith(f"-m{level}")
            ]
            if len({folder_by_part[part] for part in level_parts}) < MOST_FOLDERS:
                return
            self._rewrite_parts(name, level_parts, lambda rows: rows, level + 1)

    def _rewrite_parts(
        self, name: str, old_parts: list[str], transform: Callable, level: int = 0
    ) -> int:
        df = self._scan(self.schema(name), old_parts)
        if any(f"/{PARTITION_COLUMN}=" in part for part in old_parts):
            partition_value = regexp_extract(
                "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
            )
            df = df.withColumn(
                PARTITION_COLUMN,
                when(partition_value != "", partition_value).otherwise(_UNPARTITIONED),
            )
        new_parts, written_count = self._write_parts(name, transform(df), level)
        removed_count = df.count() - written_count
        self._swap_parts(name, old_parts, new_parts, -removed_count)
        return removed_count

    def _swap_parts(
        self, name: str, old_parts: list[str], new_parts: list[str], row_delta: int
    ) -> None:
        table = self.tables[name]
        removed_parts = set(old_parts)
        parts = [part for part in table.parts if part not in removed_parts] + new_parts
        row_count = None if table.rows is None else table.rows + row_delta
        self.tables[name] = replace(table, parts=parts, rows=row_count)

    def _write_parts(
        self, name: str, rows: DataFrame, level: int = 0
    ) -> tuple[list[str], int]:
        folder = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}-m{level}"
        partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in rows.columns else []
        observation = Observation()
        metrics = [
            F.count("*").alias("rows"),
            *(collect_set(c).alias(c) for c in partition_cols),
        ]
        rows.observe(observation, *metrics).write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_cols or None
        )
        partition_values = (
            sorted(observation.get[PARTITION_COLUMN]) if partition_cols else []
        )
        parts = (
            [f"{folder}/{PARTITION_COLUMN}={value}" for value in partition_values]
            if partition_cols
            else [folder]
        )
        self._last_parts[name] = parts
        return parts, observation.get["rows"]


class Store:
    """A versioned, single-writer table store on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        # Versions are contiguous, so exponential search avoids a potentially large listing.
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            self.at(version) if version else Snapshot(self.spark, self.root, 0, {}, {})
        )

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        tables = {
            name: ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str, default_schema: StructType | None = None) -> DataFrame:
        """Read a table at the latest version. Use ``latest`` for consistent multi-table reads."""
        return self.latest().read(name, default_schema)

    def write_table(
        self, name: str, rows: DataFrame, mode: WriteMode = "CREATE"
    ) -> int:
        """Commit a single write to one table. Return the number of rows written."""
        with self.publish() as txn:
            writers = {
                "CREATE": txn.create,
                "APPEND": txn.append,
                "REPLACE": txn.replace,
            }
            return writers[mode](name, rows)

    def compact(self, name: str, sort_key: str) -> None:
        """Compact a fragmented table, sorted so that range filters on ``sort_key`` skip data."""

        def sort_rows(rows: DataFrame) -> DataFrame:
            return rows.orderBy(
                [PARTITION_COLUMN, sort_key]
                if PARTITION_COLUMN in rows.columns
                else sort_key
            )

        with self.publish() as txn:
            txn.rewrite(name, sort_rows)

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it as the next version if the block succeeds."""
        txn = Transaction(self.latest())
        try:
            yield txn
        except Exception:
            self._files.remove(f"{self.root}/{txn.folder}")
            raise
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": txn.notes})
        if not self._files.put_if_absent(self._manifest_path(txn.version), manifest):
            raise PublishConflictError(
                f"another job published version {txn.version} of {self.root}"
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"
