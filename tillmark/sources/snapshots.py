"""Atomic multi-table commits in a plain directory.

A writer stages new files in its own directory, then creates a small manifest that lists the directories
of every table. Readers use the latest manifest, so they always see a complete version and never the
partial output of an interrupted writer. Nothing is overwritten or deleted::

    root/_versions/00000002.json
    root/v00000001-5c1f09ab/shop_orders/part-*.parquet
    root/v00000002-e07d41c3/shop_orders/part-*.parquet

One writer at a time is assumed.
"""

import dataclasses
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.functions.arithmetic import position
from tillmark.sources.files import FileSystem

# Tables consist largely of IDs, which compress poorly with Snappy, Spark's default codec.
TABLE_CODEC = "zstd"

DELETED = "_deleted"
_VERSION = "_version"
_MAX_CHANGE_FOLDERS = 16
_DRAFT_FOLDER = re.compile(r"v(?P<version>\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry, with paths relative to the root. Rows in ``changes`` supersede older rows by key."""

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """One version of the tables under ``root``. ``progress`` holds metadata saved by the writer for the next run."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    @staticmethod
    def current(spark: SparkSession, root: str) -> "Snapshot":
        """Return the latest published snapshot, or an empty version 0 if none exists."""
        fs = FileSystem(spark, root)
        manifest_path = fs.last_match(f"{root}/_versions/*.json")
        if manifest_path is None:
            return Snapshot(spark, root)
        manifest = json.loads(fs.read(manifest_path))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(spark, root, manifest["version"], tables, manifest["progress"])

    def draft(self) -> "Draft":
        """Create a draft of the next version, initialized with this version's tables."""
        return Draft(
            self.spark,
            self.root,
            self.version + 1,
            dict(self.tables),
            dict(self.progress),
        )

    def path(self, name: str) -> str:
        """Return the path of a table stored in a single directory."""
        (folder,) = self._table(name).folders
        return f"{self.root}/{folder}"

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a Parquet table with its changes merged in, optionally filtered to the given ``keys``."""
        table = self._table(name)
        base_df = self._scan(StructType.fromJson(table.schema), table.folders, keys)
        if not table.changes:
            return base_df
        changes_df = self._latest_changes(table, keys)
        unchanged_df = base_df.join(changes_df, table.key, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(
            changes_df.filter(f"NOT {DELETED}").select(*base_df.columns)
        )

    def superseded_paths(self) -> list[str]:
        """List directories this version does not reference: replaced tables and orphans from interrupted writes.

        They can be expired once no reader of an older version is running. Drafts of later versions are not
        listed, as they may still be published.
        """
        referenced_dirs = {
            tuple(folder.split("/")[:2])
            for table in self.tables.values()
            for folder in table.folders + table.changes
        }
        all_dirs = (
            tuple(path.split("/")[-2:])
            for path in FileSystem(self.spark, self.root).matches(f"{self.root}/v*-*/*")
        )
        return [
            f"{self.root}/{draft_dir}/{name}"
            for draft_dir, name in all_dirs
            if (match := _DRAFT_FOLDER.fullmatch(draft_dir))
            and int(match["version"]) <= self.version
            and (draft_dir, name) not in referenced_dirs
        ]

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise FileNotFoundError(f"{self.root}/{name} has not been published")
        return self.tables[name]

    def _scan(
        self, schema: StructType, folders: Sequence[str], keys: DataFrame | None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )
        return (
            df
            if keys is None
            else df.join(keys, keys.columns, "left_semi").select(*df.columns)
        )

    def _latest_changes(
        self, table: StoredTable, keys: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add(DELETED, "boolean")
            .add(_VERSION, "integer")
        )
        changes_df = self._scan(schema, table.changes, keys)
        if len(table.changes) == 1:
            return changes_df
        # Each key has at most one row per change directory, which bounds the window partition size.
        version_rank = position(f"{_VERSION} DESC", by=table.key)
        return (
            changes_df.selectExpr("*", f"{version_rank} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )


@dataclass
class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to others until :meth:`publish`.

    Each table can be written once per draft. Different tables can be written from different threads.
    """

    token: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    def new_path(self, name: str) -> str:
        """Return this draft's output path for ``name``."""
        return f"{self.root}/v{self.version:08d}-{self.token}/{name}"

    def attach(self, name: str, schema: StructType, paths: Iterable[str]) -> None:
        """Register directories that the caller wrote under the root as a table's full contents."""
        folders = [path.removeprefix(f"{self.root}/") for path in paths]
        self.tables[name] = StoredTable(schema.jsonValue(), folders)

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table with the contents of ``df``."""
        df.write.parquet(self.new_path(name), compression=TABLE_CODEC)
        self.attach(name, df.schema, [self.new_path(name)])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Their keys must be new."""
        table = self._table(name)
        self.tables[name] = dataclasses.replace(
            table, folders=[*table.folders, self._write_changes(name, df)]
        )

    def replace_or_resume(self, name: str, df: DataFrame, fingerprint: str) -> None:
        """Like :meth:`replace`, but reuse the table if an interrupted run completed it from the same input."""
        fs = FileSystem(self.spark, self.root)
        marker = f"_FINISHED-{fingerprint}"
        marker_path = fs.last_match(
            f"{self.root}/v{self.version:08d}-*/{name}/{marker}"
        )
        if marker_path:
            self.attach(
                name, df.schema, [f"{self.root}/{marker_path.split('/')[-3]}/{name}"]
            )
        else:
            self.replace(name, df)
            fs.create(f"{self.new_path(name)}/{marker}")

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Iterable[object]
    ) -> None:
        """Replace the partitions for ``values`` of a date or numeric column with ``df``, retaining all others."""
        path = self.new_path(name)
        fs = FileSystem(self.spark, self.root)
        df.selectExpr("*", f"{column} AS part").write.partitionBy("part").parquet(
            path, compression=TABLE_CODEC
        )
        partitions = {f"part={value}" for value in values}
        existing_dirs = self.tables[name].folders if name in self.tables else []
        retained_dirs = [
            folder
            for folder in existing_dirs
            if folder.rpartition("/")[2] not in partitions
        ]
        written_dirs = filter(
            fs.exists, (f"{path}/{partition}" for partition in sorted(partitions))
        )
        self.attach(name, df.schema, [*retained_dirs, *written_dirs])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df``, which must have one row per non-null ``key``. Rows with ``_deleted`` true delete their key.

        Only ``df`` is written, so the cost scales with the size of the change rather than the table.
        """
        changes_df = (
            df if DELETED in df.columns else df.selectExpr("*", f"false AS {DELETED}")
        )
        table = self.tables.get(name)
        if not (table and table.folders + table.changes):
            self.replace(name, changes_df.filter(f"NOT {DELETED}").drop(DELETED))
            return
        folder = self._write_changes(
            name, changes_df.selectExpr("*", f"{self.version} AS {_VERSION}")
        )
        self.tables[name] = dataclasses.replace(
            table, key=list(key), changes=[*table.changes, folder]
        )
        if len(table.changes) >= _MAX_CHANGE_FOLDERS:
            self._compact(name)

    def publish(self, **progress: object) -> Snapshot:
        """Atomically commit this draft together with its ``progress`` metadata."""
        snapshot = Snapshot(
            self.spark,
            self.root,
            self.version,
            dict(self.tables),
            self.progress | progress,
        )
        manifest = {
            "version": snapshot.version,
            "progress": snapshot.progress,
            "tables": {
                name: dataclasses.asdict(table)
                for name, table in snapshot.tables.items()
            },
        }
        manifest_path = f"{self.root}/_versions/{self.version:08d}.json"
        FileSystem(self.spark, self.root).create(
            manifest_path, json.dumps(manifest).encode()
        )
        return snapshot

    def _write_changes(self, name: str, changes_df: DataFrame) -> str:
        changes_df.write.parquet(self.new_path(name), compression=TABLE_CODEC)
        return self.new_path(name).removeprefix(f"{self.root}/")

    def _compact(self, name: str) -> None:
        """Compact the change directories into one, or into the base table once they reach 10% of its row count."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if (
            10 * self._scan(schema, table.changes, None).count()
            < self._scan(schema, table.folders, None).count()
        ):
            compacted_dir = self._write_changes(
                f"{name}-compacted", self._latest_changes(table)
            )
            self.tables[name] = dataclasses.replace(table, changes=[compacted_dir])
        else:
            self.read(name).write.parquet(
                self.new_path(f"{name}-compacted"), compression=TABLE_CODEC
            )
            self.attach(name, schema, [self.new_path(f"{name}-compacted")])
