"""A consistent snapshot of the tables, read with their declared schemas."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closeout.errors import CloseoutError
from closeout.operators.frames import create_empty_df, quoted, union_by_name
from closeout.schema import Table
from closeout.session import run_concurrently
from closeout.sources.files import HadoopFileSystem
from closeout.sources.source import Source

# Property holding the full schema of each table in a store, including columns that no job declares.
SCHEMAS = "schemas"

# Column added by `read_located` with the URI of each row's source file.
FILE_COLUMN = "_file"

_EXTENSION = ".parquet"
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"
_FILE_NAME_SQL = f"url_decode(replace(regexp_replace({FILE_COLUMN}, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"


def file_name(address: str) -> str:
    """Normalize a file URI to a decoded path without scheme or host, since Spark's URI formats vary."""
    return unquote(re.sub(_SCHEME_AND_HOST, "", address))


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of `table` in `data_dir`: a single Parquet file or an optionally partitioned directory."""
    return f"{data_dir.rstrip('/')}/{table.name}{_EXTENSION}"


def read_paths(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read `table` from `paths`, which may be empty. Raises `FileNotFoundError` if a path is missing."""
    return _union_scans(spark, table, _build_scans(spark, table, paths))


def _build_scans(
    spark: SparkSession, table: Table, paths: Sequence[str]
) -> list[DataFrame]:
    """List the files in `paths` and group them into as few scans as possible.

    Paths inside a data directory's table use the table root as `basePath` to preserve partition
    columns. Paths written by a store are unpartitioned and share one scan.
    """
    paths_by_root: dict[str | None, list[str]] = defaultdict(list)
    for path in paths:
        root_match = re.match(
            rf"(?s).*{re.escape(table_path('', table))}(?=/|\Z)", path
        )
        paths_by_root[root_match and root_match[0]].append(path)

    def build_scan(root: str | None, scan_paths: list[str]) -> DataFrame:
        reader = spark.read.schema(table.schema)
        if root and scan_paths != [root]:
            reader = reader.option("basePath", root)
        with _translate_path_not_found(table):
            return reader.parquet(
                *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in scan_paths)
            )

    return [build_scan(root, scan_paths) for root, scan_paths in paths_by_root.items()]


def _union_scans(
    spark: SparkSession, table: Table, scans: Sequence[DataFrame], *extra_exprs: str
) -> DataFrame:
    projected_dfs = [
        scan.selectExpr(*map(quoted, table.columns), *extra_exprs) for scan in scans
    ]
    return (
        union_by_name(projected_dfs)
        if projected_dfs
        else create_empty_df(spark, table.schema)
    )


@dataclass(frozen=True, eq=False)
class Snapshot(Source):
    """The tables in a data directory or in one version of a store.

    `locations` maps each store-managed table to its files or directories. All other tables,
    such as the feeds, are read from `data_dir`.
    """

    spark: SparkSession
    data_dir: str | None = None
    locations: Mapping[str, Sequence[str]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    _listed: dict[Table, list[DataFrame]] = field(
        default_factory=dict, init=False, repr=False
    )
    _frames: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )
    _files: dict[str, dict[str, str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def paths(self, table: Table) -> Sequence[str]:
        if self.keeps(table):
            return self.locations[table.name]
        if self.data_dir is None:
            raise FileNotFoundError(
                f"Version {self.version} has no table {table.name} and no data folder"
            )
        default_path = table_path(self.data_dir, table)
        return [
            (
                default_path
                if table.key
                else self._found_beside.get(table.name, default_path)
            )
        ]

    def keeps(self, table: Table) -> bool:
        return table.name in self.locations

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the store or the data directory."""
        if self.keeps(table) or self.data_dir is None:
            return self.keeps(table)
        return HadoopFileSystem(self.spark, self.data_dir).exists(self.paths(table)[0])

    def table_names(self) -> list[str]:
        return sorted({*self.locations, *self._found_beside})

    def whole(self, table: Table) -> Table:
        if schema_json := self.properties.get(SCHEMAS, {}).get(table.name):
            return table.stored_as(StructType.fromJson(schema_json))
        path = self.paths(table)[0]
        with _translate_path_not_found(table):
            stored_schema = self.spark.read.parquet(path).schema
        # Partition directories record neither a column's type nor its position, so use the declared ones.
        partition_columns = HadoopFileSystem(self.spark, path).partition_columns(path)
        fields = {
            field.name: field
            for field in table.stored_as(
                stored_schema, retyped=partition_columns
            ).schema
        }
        declared_partition_columns = [
            name for name in table.columns if name in map(str.lower, partition_columns)
        ]
        column_names = [
            name for name in fields if name not in declared_partition_columns
        ]
        for name in declared_partition_columns:
            column_names.insert(table.columns.index(name), name)
        return Table(
            table.name, StructType([fields[name] for name in column_names]), table.key
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table. The file listing is cached, so all reads of a snapshot are consistent."""
        if table not in self._frames:
            self._frames[table] = _union_scans(self.spark, table, self._scans_of(table))
        return self._frames[table]

    def read_located(self, table: Table) -> DataFrame:
        """Read a table that has at least one file, adding each row's source file URI as `FILE_COLUMN`.

        Spark attributes part of the file size to metadata, so its size estimate for data columns is lower than in `read`.
        """
        return _union_scans(
            self.spark,
            table,
            self._scans_of(table),
            f"_metadata.file_path AS {FILE_COLUMN}",
        )

    def read_kept(self, table: Table) -> DataFrame:
        """Read a store-managed table, or return an empty DataFrame if it has not been published yet."""
        return (
            self.read(table)
            if self.keeps(table)
            else create_empty_df(self.spark, table.schema)
        )

    def read_named(self, name: str) -> DataFrame:
        """Read a store-managed table by name, with all of its columns."""
        if not self.locations.get(name):
            raise CloseoutError(
                f"No rows under the name {name}; the store has {', '.join(sorted(self.locations))}"
            )
        return self.read_as_stored(Table(name, StructType(), ()))

    def read_as_stored(self, table: Table) -> DataFrame:
        return self.read(self.whole(table))

    def files(self, table: Table) -> Mapping[str, str]:
        """Map each of the table's files, normalized by `file_name`, to the entry in `paths` that contains it."""
        if table.name not in self._files:
            location_by_path = {
                re.sub(_SCHEME_AND_HOST, "", path): path for path in self.paths(table)
            }
            files = map(file_name, self.read(table).inputFiles())
            self._files[table.name] = {
                file: location_by_path[_find_enclosing_path(location_by_path, file)]
                for file in files
            }
        return self._files[table.name]

    def split(
        self, table: Table, files: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split the table's paths into `files` and the rest, expanding only directories that contain one of `files`."""
        location_by_file = self.files(table)
        affected_locations = {location_by_file[file] for file in files}
        paths = {
            file: location + file.removeprefix(re.sub(_SCHEME_AND_HOST, "", location))
            for file, location in location_by_file.items()
            if location in affected_locations
        }
        remaining = (set(location_by_file.values()) - affected_locations).union(
            path for file, path in paths.items() if file not in files
        )
        return sorted(paths[file] for file in files), sorted(remaining)

    def read_unshared(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the rows in files that `other` does not reference. Files are immutable, so no other rows can differ.

        Reads use this version's own paths, whereas edits read individual files, so validation cannot
        inherit a bug from the edit's read path. Spark prunes the remaining files by name.
        """
        location_by_file = self.files(table)
        unshared_files = location_by_file.keys() - other.files(table).keys()
        paths = {location_by_file[file] for file in unshared_files}
        if all(
            file in unshared_files
            for file, location in location_by_file.items()
            if location in paths
        ):
            return (
                self.read(table)
                if paths == set(self.paths(table))
                else read_paths(self.spark, table, sorted(paths))
            )
        digests = ", ".join(
            f"'{sha256(file.encode()).hexdigest()}'" for file in unshared_files
        )
        return (
            self.read_located(table)
            .filter(f"sha2({_FILE_NAME_SQL}, 256) IN ({digests})")
            .drop(FILE_COLUMN)
        )

    def check_schemas(self, tables: Sequence[Table]) -> list[Table]:
        """Raise on missing columns or type mismatches, which reading with a declared schema would not reveal.

        Returns the tables with their full stored schemas (see `whole`).
        """
        stored_tables = run_concurrently(
            self.spark, [partial(self.whole, table) for table in tables]
        )
        for table, stored_table in zip(tables, stored_tables):
            table.check(stored_table.schema)
        return stored_tables

    def _scans_of(self, table: Table) -> list[DataFrame]:
        if table not in self._listed:
            self._listed[table] = _build_scans(self.spark, table, self.paths(table))
        return self._listed[table]

    @cached_property
    def _found_beside(self) -> dict[str, str]:
        """Paths of the Parquet tables in the data directory, by name. Undeclared tables may omit the extension."""
        if self.data_dir is None:
            return {}
        fs = HadoopFileSystem(self.spark, self.data_dir)
        paths = {name: f"{self.data_dir}/{name}" for name in fs.names_in(self.data_dir)}
        return {
            re.sub(rf"(?i)\{_EXTENSION}\Z", "", name): path
            for name, path in paths.items()
            if any(
                file.lower().endswith(_EXTENSION)
                for file in (name, fs.first_file(path))
            )
        }


def _find_enclosing_path(paths: Collection[str], file: str) -> str:
    """Return `file` if it is in `paths`, otherwise its nearest ancestor directory in `paths`."""
    while file and file not in paths:
        file = file.rpartition("/")[0]
    return file


@contextmanager
def _translate_path_not_found(table: Table) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"No table {table.name} at {error.getMessageParameters()['path']}"
            ) from error
        raise
