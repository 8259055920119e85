"""JDBC access to the application's relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from closeout.errors import CloseoutError
from closeout.operators.frames import conform_to_schema
from closeout.schema import HIGHEST_ITEM_ID, USED_ITEM_IDS, SchemaError, Table
from closeout.sources.source import Source

SETTINGS_PREFIX = "spark.closeout.jdbc."

# Maximum number of connections per read or write, unless overridden by `numPartitions`.
NUM_CONNECTIONS = 8

# java.sql.Connection.TRANSACTION_SERIALIZABLE
_SERIALIZABLE = 8


class Connection:
    """A JDBC connection wrapper for statements that must share a session or transaction."""

    def __init__(self, jdbc_connection: Any):
        self._jdbc = jdbc_connection
        self._statement = jdbc_connection.createStatement()

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        self._statement.execute(sql)
        return self._statement.getLargeUpdateCount()

    def number(self, sql: str) -> int:
        """Execute a scalar query and return its integer result, or 0 if it is null."""
        result_set = self._statement.executeQuery(sql)
        try:
            result_set.next()
            return result_set.getLong(1)
        finally:
            result_set.close()

    def has_table(self, table_name: str) -> bool:
        metadata = self._jdbc.getMetaData()
        name = self._stored_name(table_name)
        return bool(
            _fetch_column(
                metadata.getTables(self._jdbc.getCatalog(), None, name, None),
                "TABLE_NAME",
            )
        )

    def table_names(self) -> list[str]:
        metadata = self._jdbc.getMetaData()
        columns = ("TABLE_NAME", "TABLE_TYPE")
        relations = zip(
            *(
                _fetch_column(
                    metadata.getTables(self._jdbc.getCatalog(), None, "%", None), name
                )
                for name in columns
            )
        )
        tables = [name for name, table_type in relations if table_type == "TABLE"]
        return (
            [name.lower() for name in tables]
            if metadata.storesUpperCaseIdentifiers()
            else tables
        )

    def primary_key(self, table_name: str) -> tuple[str, ...]:
        """Return a table's primary key columns in lowercase, or an empty tuple if it has no primary key."""
        metadata = self._jdbc.getMetaData()
        name = self._stored_name(table_name)
        columns = _fetch_column(
            metadata.getPrimaryKeys(self._jdbc.getCatalog(), None, name), "COLUMN_NAME"
        )
        return tuple(column.lower() for column in columns)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a serializable transaction, holding read locks until it commits or rolls back on error."""
        self._jdbc.setTransactionIsolation(_SERIALIZABLE)
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)

    def _stored_name(self, name: str) -> str:
        return (
            name.upper()
            if self._jdbc.getMetaData().storesUpperCaseIdentifiers()
            else name
        )


class Database(Source):
    """A database source configured with Spark JDBC options such as `url`, `user` and `password`."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        # By default, the MySQL driver reads TINYINT(1) flags as booleans, which would turn a 2 into a 1.
        self._options = {
            "numPartitions": str(NUM_CONNECTIONS),
            "fetchsize": "10000",
            "tinyInt1isBit": "false",
            **options,
        }

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the session's `spark.closeout.jdbc.*` settings."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise CloseoutError(
                f"Set {SETTINGS_PREFIX}url to the JDBC address of the database"
            )
        return cls(spark, options)

    @property
    def properties(self) -> dict[str, int]:
        with self.connect() as connection:
            if not connection.has_table(USED_ITEM_IDS.name):
                return {}
            return {
                HIGHEST_ITEM_ID: connection.number(
                    f"SELECT MAX({HIGHEST_ITEM_ID}) FROM {USED_ITEM_IDS.name}"
                )
            }

    def has(self, table: Table) -> bool:
        with self.connect() as connection:
            return connection.has_table(table.name)

    def table_names(self) -> list[str]:
        with self.connect() as connection:
            return sorted(connection.table_names())

    def whole(self, table: Table) -> Table:
        df = self._with_every_column(table)
        return table.stored_as(df.schema, retyped=df.columns)

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared schema. Raises `SchemaError` if the table or a declared column is missing."""
        return conform_to_schema(self._with_every_column(table), table.schema)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read `table` as stored, range-partitioned by its id column if one is declared. Filters are pushed down."""
        with self.connect() as connection:
            if not connection.has_table(table.name):
                raise SchemaError(f"The database has no table {table.name}")
            if not table.key:
                return self.relation(table.name)
            min_id = connection.number(
                f"SELECT MIN({table.id_column}) FROM {table.name}"
            )
            max_id = connection.number(
                f"SELECT MAX({table.id_column}) FROM {table.name}"
            )
        return (
            self._reader(table.name)
            .options(
                partitionColumn=table.id_column, lowerBound=min_id, upperBound=max_id
            )
            .load()
        )

    def relation(self, name: str) -> DataFrame:
        """Read a table, view or subquery over a single connection."""
        return self._reader(name).load()

    def append(self, table_name: str, df: DataFrame) -> None:
        """Append `df` to an existing table in parallel. Task retries can insert duplicate rows."""
        df.write.format("jdbc").options(**self._options, dbtable=table_name).mode(
            "append"
        ).save()

    @contextmanager
    def connect(self) -> Iterator[Connection]:
        jvm = self.spark._jvm
        if driver_class := self._options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            yield Connection(connection)
        finally:
            connection.close()

    def _with_every_column(self, table: Table) -> DataFrame:
        df = self.read_as_stored(table)
        if missing := [
            name
            for name in table.columns
            if name.lower() not in map(str.lower, df.columns)
        ]:
            raise SchemaError(
                f"{table.name}: the database lacks the columns {', '.join(missing)}"
            )
        return df

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options, dbtable=name)


def _fetch_column(result_set: Any, column: str) -> list[str]:
    """Fetch all values of one column from a JDBC metadata result set, then close the result set."""
    values = []
    try:
        while result_set.next():
            values.append(result_set.getString(column))
    finally:
        result_set.close()
    return values
