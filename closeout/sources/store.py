"""Publish multiple Parquet tables atomically as numbered versions.

A version is a small JSON manifest that lists the files of each table. A job writes new files to
a `Draft`, validates them, and then creates the next manifest. Readers only use manifests, so they
see all of a job's changes or none of them. Data files are immutable and are never deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from itertools import count
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from closeout.errors import CloseoutError
from closeout.operators.edits import TableEdit, delete_rows
from closeout.operators.frames import conform_to_schema
from closeout.operators.joins import matching
from closeout.schema import CORE_TABLES, Table
from closeout.sources.files import HadoopFileSystem
from closeout.sources.scratch import WriteResult, new_output_path, write_table
from closeout.sources.snapshot import (
    FILE_COLUMN,
    SCHEMAS,
    Snapshot,
    file_name,
    read_paths,
)

# Maximum number of attempts for a job that keeps conflicting with concurrent writers.
MAX_CONFLICT_ATTEMPTS = 5

# Edits that match more rows than this are assumed to shuffle, which loses the files' sort order.
LARGE_ROW_COUNT = 1_000_000

# Property holding the latest version whose tables were replaced rather than derived from the previous version.
REPLACED_AT = "replaced_at"

Result = TypeVar("Result")


class UnknownVersionError(CloseoutError):
    """The requested version does not exist in the store."""


class VersionConflictError(CloseoutError):
    """A concurrent writer published first, so this draft's base version is stale."""


class Store:
    """A directory of published versions, with the drafts, logs and backups of the jobs run on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)

    @classmethod
    def create(cls, spark: SparkSession, root: str, data_dir: str) -> Store:
        """Create a store whose first version references the tables in `data_dir` without copying them."""
        store = cls(spark, root)
        source = open_snapshot(spark, data_dir)
        schemas = {
            table.name: table.schema.jsonValue()
            for table in source.check_schemas(CORE_TABLES)
        }
        properties = {
            **source.properties,
            SCHEMAS: {**source.properties.get(SCHEMAS, {}), **schemas},
        }
        locations = {
            **source.locations,
            **{table.name: source.paths(table) for table in CORE_TABLES},
        }
        store.publish(
            replace(source, locations=locations, properties=properties, version=1),
            "create",
        )
        return store

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> Store:
        """Create a scratch store in the shared checkpoint directory, either empty or initialized from `data_dir`."""
        root = new_output_path(spark, "store")
        return (
            cls(spark, root) if data_dir is None else cls.create(spark, root, data_dir)
        )

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there is none. Versions are contiguous, allowing binary search."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has(version),
        )

    def current(self) -> Snapshot:
        latest = self.latest_version()
        return self.version(latest) if latest else Snapshot(self.spark)

    def version(self, version: int) -> Snapshot:
        manifest = self._manifest(version)
        return Snapshot(
            self.spark,
            manifest["data_dir"],
            manifest["tables"],
            manifest["properties"],
            version,
        )

    def history(self) -> list[tuple[int, str]]:
        """Return each version number with the action that published it."""
        return [
            (version, self._manifest(version)["action"])
            for version in range(1, self.latest_version() + 1)
        ]

    def publish(self, snapshot: Snapshot, action: str) -> Snapshot:
        """Commit `snapshot` as the current version. Raises `VersionConflictError` if that version already exists."""
        manifest = {
            "action": action,
            "data_dir": snapshot.data_dir,
            "properties": snapshot.properties,
            "tables": snapshot.locations,
        }
        if not self.files.claim(
            self._manifest_path(snapshot.version), json.dumps(manifest, indent=1)
        ):
            raise VersionConflictError(
                f"Version {snapshot.version} of {self.root} has already been published"
            )
        return snapshot

    def draft(self, action: str, resume_key: str | None = None) -> Draft:
        """Open a draft of the next version.

        A job may pass `resume_key` if its output depends only on that key and the current version.
        After a restart, it then reuses the tables it had finished writing.
        """
        base = self.current()
        draft_id = (
            uuid.uuid4().hex
            if resume_key is None
            else hashlib.sha256(resume_key.encode()).hexdigest()[:32]
        )
        candidate_dirs = (
            f"{self.root}/drafts/{base.version + 1:08d}-{action}-{draft_id}-{attempt}"
            for attempt in count(1)
        )
        draft_dir = next(
            path
            for path in candidate_dirs
            if not self.files.exists(f"{path}/_discarded")
        )
        return Draft(self, base, action, draft_dir)

    def _has(self, version: int) -> bool:
        return self.files.exists(self._manifest_path(version))

    def _manifest(self, version: int) -> dict[str, Any]:
        if not self._has(version):
            raise UnknownVersionError(f"{self.root} has no version {version}")
        return json.loads(self.files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}/manifest.json"


class Draft:
    """An uncommitted store version. Each table is written at most once; readers see no changes until `publish`."""

    def __init__(self, store: Store, base: Snapshot, action: str, draft_dir: str):
        self.store = store
        self.base = base
        self._action = action
        self._folder = draft_dir
        self._locations = dict(base.locations)
        self._schemas = dict(base.properties.get(SCHEMAS, {}))

    def stage(self, name: str, rows: DataFrame, **measures: Column) -> WriteResult:
        """Write an intermediate table, such as the job's plan, to the draft directory."""

        def write(path: str) -> dict[str, Any]:
            return {
                "path": path,
                "measures": write_table(rows, path, **measures).measures,
            }

        step_result = self._once(name, write)
        return WriteResult(
            self.store.spark.read.schema(rows.schema).parquet(step_result["path"]),
            **step_result,
        )

    def put(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite `table` with `rows`, replacing its stored schema with `table.schema`."""
        staged = self.stage(table.name, conform_to_schema(rows, table.schema))
        self._locations[table.name], self._schemas[table.name] = [
            staged.path
        ], table.schema.jsonValue()
        return staged

    def clear(self, table: Table) -> None:
        """Truncate `table`."""
        self._locate(table, [])

    def append(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Append `rows` to `table` as new files."""
        staged = self.stage(
            f"{table.name}-new", conform_to_schema(rows, table.schema), **measures
        )
        if staged.count:
            self._locate(table, [*self._locations.get(table.name, []), staged.path])
        return staged

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        within: Column | None = None,
    ) -> WriteResult:
        """Upsert `rows`, replacing existing rows with the same key, or those matching `replacing` if given.

        `within` is an optional predicate that prunes the scan. Every row to be replaced must satisfy it.
        """
        staged = self.stage(f"{table.name}-new", conform_to_schema(rows, table.schema))
        if self.base.keeps(table):
            self.apply(
                delete_rows(
                    table,
                    staged.rows.select(*table.key) if replacing is None else replacing,
                    within,
                )
            )
        self._locate(table, [*self._locations.get(table.name, []), staged.path])
        return staged

    def apply(self, edit: TableEdit) -> None:
        """Apply `edit` copy-on-write: rewrite files with affected rows and share the rest with the base version."""
        self._locate(
            edit.table,
            self._once(edit.table.name, lambda path: self._rewrite(edit, path)),
        )

    def written(self, **properties: Any) -> Snapshot:
        """Return a snapshot of the draft's tables on disk, with `properties` merged over the base version's."""
        properties = {
            **self.base.properties,
            SCHEMAS: dict(self._schemas),
            **properties,
        }
        return replace(
            self.base,
            locations=dict(self._locations),
            properties=properties,
            version=self.base.version + 1,
        )

    def publish(self, **properties: Any) -> Snapshot:
        """Commit the snapshot returned by `written` as the current version."""
        return self.store.publish(self.written(**properties), self._action)

    def discard(self) -> None:
        """Mark the draft as discarded so no later run resumes from it. Its files are retained for inspection."""
        self.store.files.claim(f"{self._folder}/_discarded/_claimed")

    def _locate(self, table: Table, paths: list[str]) -> None:
        self._locations[table.name] = paths
        self._schemas.setdefault(table.name, table.schema.jsonValue())

    def _once(self, step: str, write: Callable[[str], Any]) -> Any:
        """Call `write` with a unique path and record its result, or reuse the result of an earlier attempt."""
        fs = self.store.files
        marker_path = f"{self._folder}/{step}/written.json"
        if not fs.exists(marker_path):
            fs.claim(
                marker_path,
                json.dumps(write(f"{self._folder}/{step}-{uuid.uuid4().hex}")),
            )
        return json.loads(fs.read_text(marker_path))

    def _rewrite(self, edit: TableEdit, path: str) -> list[str]:
        """Rewrite the files affected by `edit` to `path` and return all locations of the updated table."""
        table = (
            self.base.whole(edit.table) if self.base.keeps(edit.table) else edit.table
        )
        affected_paths = []
        unaffected_paths = self.base.locations.get(table.name, [])
        match_counts = {}
        if edit.keys is not None and unaffected_paths:
            match_counts = _count_matches_per_file(
                self.base.read_located(edit.table), edit
            )
            affected_paths, unaffected_paths = self.base.split(edit.table, match_counts)
        edited_df = conform_to_schema(
            edit.apply(read_paths(self.store.spark, table, affected_paths)),
            table.schema,
        )
        if sum(match_counts.values()) > LARGE_ROW_COUNT:
            # IDs increase over time, so range partitioning by key clusters cold rows in files that later edits skip.
            edited_df = edited_df.orderBy(*table.key)
        edited_df.write.parquet(path)
        return [*unaffected_paths, path]


def _count_matches_per_file(stored_df: DataFrame, edit: TableEdit) -> dict[str, int]:
    """Count the rows matching the edit's keys in each file that has any. Only the key columns are read."""
    candidates_df = stored_df if edit.within is None else stored_df.filter(edit.within)
    file_keys_df = candidates_df.select(*edit.keys.columns, FILE_COLUMN)
    counts_df = (
        matching(file_keys_df, edit.keys, edit.keys.columns)
        .groupBy(FILE_COLUMN)
        .count()
    )
    return {file_name(uri): match_count for uri, match_count in counts_df.collect()}


def retry_on_conflict(
    job: Callable[[], Result], max_attempts: int = MAX_CONFLICT_ATTEMPTS
) -> Result:
    """Call `job`, retrying on version conflicts. `job` must open its own draft on each attempt."""
    for _ in range(max_attempts - 1):
        with suppress(VersionConflictError):
            return job()
    return job()


def open_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open `data_dir` as a store's current version, or as a directory with one `NAME.parquet` per table."""
    store = Store(spark, data_dir)
    latest = store.latest_version()
    return store.version(latest) if latest else Snapshot(spark, store.root)
