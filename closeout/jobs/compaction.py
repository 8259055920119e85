"""Compact the small files that streaming jobs or repeated small runs leave in a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from closeout.operators.frames import to_comparable_sql
from closeout.schema import Table
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import Store


def compact(store: Store, table_name: str) -> Snapshot:
    """Rewrite a table into files range-partitioned by its first column, and publish it as a new version."""
    draft = store.draft(f"compact-{table_name}")
    df = draft.base.read_named(table_name)
    table = Table(table_name, df.schema, (df.columns[0],))
    # The remaining columns are tiebreakers, so a skewed value in the first column is still split across files.
    draft.put(
        table, df.orderBy(*[F.expr(to_comparable_sql(field)) for field in df.schema])
    )
    return draft.publish()
