"""Helpers for writing test tables and collecting results for comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from closeout.schema import (
    BACKUP_DUMP,
    CORE_TABLES,
    DATABASE_TABLES,
    RUN_LOG_LINES,
    Table,
)
from closeout.sources.run_log import RunLog
from closeout.sources.snapshot import Snapshot

ALL_TABLES = (*DATABASE_TABLES, RUN_LOG_LINES, BACKUP_DUMP)

Rows = Sequence[tuple]


def to_arrow(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table. Omitted trailing columns become null, and decimals may be numbers or strings."""
    records = [
        {
            field.name: (
                Decimal(str(value))
                if isinstance(field.dataType, DecimalType) and value is not None
                else value
            )
            for field, value in zip_longest(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write every table to `data_dir`, leaving those missing from `tables` empty."""
    for table in ALL_TABLES:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_file(data_dir: Path | str, table: Table, rows: Rows) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet file."""
    path = Path(data_dir, f"{table.name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table.schema, rows),
        path / f"part-{len(list(path.iterdir())):05d}.parquet",
    )


def append_partitioned(
    data_dir: Path | str,
    name: str,
    rows: pa.Table,
    column: str,
    rows_per_file: int = 1000,
) -> None:
    """Append `rows` to a table partitioned by `column`."""
    write_options = {
        "max_rows_per_file": rows_per_file,
        "row_group_size": rows_per_file,
    }
    pq.write_to_dataset(
        rows, Path(data_dir, f"{name}.parquet"), [column], **write_options
    )


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        table.column_names == expected.column_names
    ), f"{table.column_names} != {expected.column_names}"
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema.types} != {expected.schema.types}"
    got = Counter(to_tuples(table))
    want = Counter(to_tuples(expected))
    assert (
        got == want
    ), f"unexpected: {list(got - want)[:5]}, missing: {list(want - got)[:5]}"


def values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in to_tuples(df.select(column)))


def to_keyed_dict(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = to_tuples(df.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def collect_tables(snapshot: Snapshot) -> dict[str, Counter]:
    """Collect the rows of each core table as a multiset."""
    return {
        table.name: Counter(to_tuples(snapshot.read(table))) for table in CORE_TABLES
    }


def collect_tables_with_all_columns(snapshot: Snapshot) -> dict[str, Counter]:
    """Collect core table rows, including undeclared columns, as strings that capture column names and order."""
    rows_by_table = {
        table.name: snapshot.read_as_stored(table).toArrow().to_pylist()
        for table in CORE_TABLES
    }
    return {name: Counter(map(repr, rows)) for name, rows in rows_by_table.items()}


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def read_log_lines(log: RunLog) -> list[str]:
    """Read the lines of a run log without Spark, in file name order."""
    files = sorted(to_local_path(log.path).rglob("[!_.]*.txt"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_log_messages(log: RunLog) -> list[str]:
    return [line.partition("]")[2].strip() for line in read_log_lines(log)]
