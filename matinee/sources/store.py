"""A directory-based table store with atomic multi-table commits.

The jobs need row-level merges and safe table replacement, and plain Parquet supports neither. Data files are
therefore immutable: each change is written to a new folder, and a small manifest, written last, lists the
folders that make up each table. A job that fails midway leaves the previous table versions readable, and an
upsert writes only the changed rows. Commits do no maintenance; ``compact`` runs as a separate job.
"""

import json
from functools import partial
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.concurrency import run_concurrently
from matinee.operators.joins import join_skewed
from matinee.sources.files import Location
from matinee.sources.layout import apply_layout, write_options
from matinee.sources.scratch import new_scratch_path
from matinee.tables import Table

# Serializes manifest access within an application. Separate applications rely on the file system's atomic rename.
_manifest_lock = RLock()


class ConflictError(RuntimeError):
    """A concurrent writer modified the same tables first. Nothing was committed, so the job can be retried."""


class Change(NamedTuple):
    """A pending write to one table, created by ``replace``, ``append``, ``upsert`` or ``delete``."""

    table: Table
    kind: str
    rows: DataFrame
    clustered: bool = False


def _conform(table: Table, rows: DataFrame) -> DataFrame:
    """Cast rows to the table's schema. Casting rebuilds every array element, so it is skipped if the schemas match."""
    schema = StructType.fromDDL(table.schema)
    return rows if rows.schema == schema else rows.to(schema)


def replace(table: Table, rows: DataFrame, clustered: bool = False) -> Change:
    """Overwrite the whole table. Set ``clustered`` to skip the shuffle if the rows are already clustered by key."""
    return Change(table, "full", _conform(table, rows), clustered)


def append(table: Table, rows: DataFrame) -> Change:
    """Append rows to the table."""
    return Change(table, "append", _conform(table, rows))


def delete(table: Table, keys: DataFrame) -> Change:
    """Delete all rows that match the given keys."""
    return Change(
        table,
        "patch",
        keys.select(*table.key).distinct().withColumn("_deleted", F.lit(True)),
    )


def upsert(table: Table, rows: DataFrame, clearing: DataFrame | None = None) -> Change:
    """Upsert ``rows``, replacing all stored rows with the same keys. Keys found only in ``clearing`` are deleted."""
    patch_df = _conform(table, rows)
    if clearing is not None:
        patch_df = patch_df.unionByName(
            delete(table, clearing).rows, allowMissingColumns=True
        )
    return Change(table, "patch", patch_df)


class Store:
    """A collection of tables under one root directory.

    A table with no commits is read from ``<root>/<name>.parquet``, so any directory of Parquet tables is a
    valid store. A DataFrame returned by ``read`` is a snapshot of the table at the time of the call.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._location, self._commits = Location(spark, self.root), Location(
            spark, f"{self.root}/_commits"
        )
        latest_commit_file = self._commits.last_name("*.json")
        self._number = (
            int(latest_commit_file.removesuffix(".json")) - 1
            if latest_commit_file
            else 0
        )
        self._manifest = {"tables": {}, "versions": {}, "progress": {}}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch storage."""
        return cls(spark, new_scratch_path(spark))

    def plain_path(self, table: Table) -> str:
        """Return the table's path for writes that bypass commits, such as exports and feeds."""
        return f"{self.root}/{table.name}.{table.format}"

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's current data folders, oldest first."""
        return [f"{self.root}/{folder}" for folder in self._folders(table)]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this store."""
        return bool(self._folders(table))

    def is_current(self, derived: Table, *sources: Table) -> bool:
        """Return whether ``derived`` exists and none of its source tables has a newer version in this store."""
        return self.has(derived) and all(
            self._version(source) <= self._version(derived) for source in sources
        )

    def progress(self, job_name: str) -> int | str | None:
        """Return the last progress marker committed by the job."""
        return self._current()["progress"].get(job_name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot using its declared schema."""
        folders = self._folders(table)
        if not folders:
            raise FileNotFoundError(f"There is no table '{table.name}' in {self.root}.")
        return self._rows(table, folders)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else _conform(table, self.spark.range(0).select()).limit(0)
        )

    def view(self, table: Table) -> DataFrame:
        """Read the table and register it as a temporary view with the same name."""
        df = self.read(table)
        df.createOrReplaceTempView(table.name)
        return df

    def commit(
        self, *changes: Change, progress: dict[str, int | str] | None = None
    ) -> None:
        """Write the changes, then publish them atomically together with the jobs' ``progress`` markers.

        Changes to a table are also applied to its replica (``twin``), if that exists.
        """
        implicit_replicas = {change.table.twin for change in changes} - {
            None,
            *(change.table for change in changes),
        }
        replicas = set(filter(self.has, implicit_replicas))
        changes += tuple(
            change._replace(table=change.table.twin)
            for change in changes
            if change.table.twin in replicas
        )
        base_versions = {
            change.table: self._version(change.table) for change in changes
        }
        layers = enumerate(changes, self._number + 1 << 16)
        new_folders = run_concurrently(
            self.spark,
            *(partial(self._write, change, layer) for layer, change in layers),
        )
        with _manifest_lock:
            while True:
                manifest, commit_id = self._current(), self._number + 1
                if any(
                    self._version(table) != version
                    for table, version in base_versions.items()
                ):
                    raise ConflictError(
                        f"Another writer changed the same tables in {self.root} first."
                    )
                table_folders = {
                    table.name: self._folders(table) for table in base_versions
                }
                for (table, kind, *_), folder in zip(changes, new_folders):
                    table_folders[table.name] = (
                        [folder]
                        if kind == "full"
                        else [*table_folders[table.name], folder]
                    )
                versions = dict.fromkeys(table_folders, commit_id)
                if self._publish(
                    commit_id,
                    manifest,
                    tables=table_folders,
                    versions=versions,
                    progress=progress or {},
                ):
                    return

    def adopt(self, source: "Store", *tables: Table) -> None:
        """Copy the given tables from ``source`` if they are missing from this store, applying their lookup layout."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            self.commit(
                *(replace(table, source.read(table)) for table in missing_tables)
            )

    def compact(self, table: Table) -> None:
        """Compact the table into one folder. Its rows are unchanged, so other jobs can write to it concurrently."""
        old_folders = self._folders(table)
        if len(old_folders) > 1:
            compacted_folder = self._write(
                replace(table, self._rows(table, old_folders)), 0
            )
            with _manifest_lock:
                while True:
                    manifest, commit_id, current_folders = (
                        self._current(),
                        self._number + 1,
                        self._folders(table),
                    )
                    table_folders = {
                        table.name: [
                            compacted_folder,
                            *current_folders[len(old_folders) :],
                        ]
                    }
                    if current_folders[
                        : len(old_folders)
                    ] != old_folders or self._publish(
                        commit_id, manifest, tables=table_folders
                    ):
                        return

    def unused_paths(self, table: Table) -> list[str]:
        """Return the table's unreferenced folders, including those from failed or in-progress writes.

        The store never deletes them itself, because it cannot tell whether a reader is still using them.
        """
        folder_names = Location(self.spark, f"{self.root}/{table.name}").names("*")
        return sorted(
            {f"{self.root}/{table.name}/{name}" for name in folder_names}
            - set(self.paths(table))
        )

    def _current(self) -> dict:
        with _manifest_lock:
            while self._commits.contains(file_name := f"{self._number + 1:012d}.json"):
                self._manifest, self._number = (
                    json.loads(self._commits.read_text(file_name)),
                    self._number + 1,
                )
            return self._manifest

    def _publish(self, commit_id: int, manifest: dict, **updates: dict) -> bool:
        new_manifest = {
            section: entries | updates.get(section, {})
            for section, entries in manifest.items()
        }
        return self._commits.create_text(
            f"{commit_id:012d}.json", json.dumps(new_manifest)
        )

    def _version(self, table: Table) -> int:
        return self._current()["versions"].get(table.name, 0)

    def _folders(self, table: Table) -> list[str]:
        plain_folder = f"{table.name}.{table.format}"
        return self._current()["tables"].get(table.name) or (
            [plain_folder] if self._location.contains(plain_folder) else []
        )

    def _write(self, change: Change, layer: int) -> str:
        table, kind, df, clustered = change
        df = df if clustered else apply_layout(table, df, whole=kind == "full")
        df = (
            df
            if kind == "full"
            else df.withColumn("_layer", F.lit(layer).cast("bigint"))
        )
        folder = f"{table.name}/{uuid4().hex}.{kind}"
        df.write.format(table.format).options(**write_options(table)).save(
            f"{self.root}/{folder}"
        )
        return folder

    def _rows(self, table: Table, folders: list[str]) -> DataFrame:
        """Merge the folders on read, dropping tombstones and rows superseded by a later patch of the same key."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        patch_paths = [path for path in paths[1:] if path.endswith(".patch")]
        scan = partial(
            self.spark.read.load, format=table.format, recursiveFileLookup=True
        )
        if not any(path.endswith(".patch") for path in paths):
            return scan(paths, schema=table.schema)
        schema = f"{table.schema}, _layer bigint, _deleted boolean"
        df = scan(paths, schema=schema).filter("_deleted IS NULL")
        if patch_paths:
            latest_layers_df = (
                scan(patch_paths, schema=schema)
                .groupBy(*table.key)
                .agg(F.max("_layer").alias("_latest"))
            )
            df = join_skewed(df, latest_layers_df, table.key, "left").filter(
                "_latest IS NULL OR _layer >= _latest"
            )
        return _conform(table, df)
