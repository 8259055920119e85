"""Compute exact column statistics for multiple tables at once.

Columns are unpivoted and their values counted, so each column is read in a single pass and map-side
aggregation reduces a skewed value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from closeout.operators.frames import union_by_name
from closeout.schema import BIGINT, QUANTITY_TOTAL

_COUNT_METRICS = (
    "row_count",
    "null_count",
    "distinct_count",
    "repeated_values",
    "max_rows_per_value",
)


class ColumnSet:
    """The columns to profile: all columns of `tables` except the grouping columns in `by`.

    Each column is identified by a compact `column_no` during shuffles; `named` restores its table and column names.
    """

    def __init__(self, tables: Mapping[str, DataFrame], by: Sequence[str] = ()):
        self._frames = tables
        self._by = list(by)
        self._fields = [
            (name, field)
            for name, df in tables.items()
            for field in df.schema
            if field.name.lower() not in by
        ]

    def value_counts(self) -> dict[DataType, DataFrame]:
        """Count `rows` per `column_no` and `value`, returning one DataFrame per type. Integers are widened to BIGINT."""
        stack_args: dict[DataType, dict[str, list[str]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for column_no, (table, field) in enumerate(self._fields):
            data_type = (
                BIGINT if isinstance(field.dataType, IntegralType) else field.dataType
            )
            stack_args[data_type][table].append(
                f"{column_no}, CAST(`{field.name}` AS {data_type.simpleString()})"
            )
        return {
            data_type: union_by_name(
                self._stacked(table, table_args)
                for table, table_args in args_by_table.items()
            )
            .groupBy(*self._by, "column_no", "value")
            .agg(F.count("*").alias("rows"))
            for data_type, args_by_table in stack_args.items()
        }

    def statistics(self) -> DataFrame:
        """Return row, null and value counts, plus the numeric minimum and maximum, per column and group."""
        summaries = union_by_name(
            self._summarize(data_type, counts)
            for data_type, counts in self.value_counts().items()
        )
        return self.named(summaries).fillna(0, list(_COUNT_METRICS))

    def named(self, column_stats: DataFrame) -> DataFrame:
        """Replace `column_no` with `table_name` and `column_name`. When ungrouped, every column gets a row."""
        names = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name.lower()).alias("column_name"),
            )
            for table, field in self._fields
        ]
        name_lookup = column_stats.sparkSession.range(1).select(
            F.posexplode(F.array(*names)).alias("column_no", "names")
        )
        joined = name_lookup.select("column_no", "names.*").join(
            column_stats, "column_no", "inner" if self._by else "left"
        )
        return joined.drop("column_no")

    def _stacked(self, table: str, stack_args: list[str]) -> DataFrame:
        stack_sql = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        return self._frames[table].selectExpr(*self._by, stack_sql)

    def _summarize(self, data_type: DataType, counts: DataFrame) -> DataFrame:
        non_null_count = F.when(F.isnotnull("value"), F.col("rows"))
        numeric_value = (
            F.col("value")
            if isinstance(data_type, NumericType)
            else F.lit(None).cast(BIGINT)
        )
        return counts.groupBy(*self._by, "column_no").agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.count_if(non_null_count > 1).alias("repeated_values"),
            F.max(non_null_count).alias("max_rows_per_value"),
            F.min(numeric_value).cast(QUANTITY_TOTAL).alias("min_value"),
            F.max(numeric_value).cast(QUANTITY_TOTAL).alias("max_value"),
        )
