"""The data source interface that reports and plans use to read tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closeout.schema import INVENTORY, LINES, ORDERS, Table
from closeout.session import run_concurrently


class Source(ABC):
    """A data directory, a store version or the live database. `properties` holds metadata recorded by jobs."""

    spark: SparkSession
    properties: Mapping[str, Any]

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINES)

    @property
    def inventory(self) -> DataFrame:
        return self.read(INVENTORY)

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table can be read from this source."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with its stored schema instead of the declared one."""

    @abstractmethod
    def whole(self, table: Table) -> Table:
        """Return `table` with its full schema in stored column order, for jobs that need complete rows."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the names of all tables in this source, including those that no job declares."""

    def read_all_as_stored(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Call `read_as_stored` for each table, resolving the schemas concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    [partial(self.read_as_stored, table) for table in tables],
                ),
            )
        )
