"""Add global aggregates to every row without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from closeout.sources.scratch import materialize


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row. `df` is materialized first so its joins run only once."""
    materialized = materialize(df).rows
    return materialized.withColumns(
        {
            name: global_aggregate(materialized, aggregate)
            for name, aggregate in aggregates.items()
        }
    )
