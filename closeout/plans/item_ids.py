"""High-water mark tracking that prevents inventory id reuse.

The ledger and the inventory links still reference a row after it is deleted, so its id must never be
reused. Every change that deletes or allocates ids records the highest one with its version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.operators.frames import union_by_name
from closeout.schema import HIGHEST_ITEM_ID, ITEM_ID, LINKED_ITEM_ID
from closeout.sources.source import Source


def get_recorded_item_id(source: Source) -> int:
    return source.properties.get(HIGHEST_ITEM_ID, 0)


def build_item_id_properties(source: Source, item_id: int | None) -> dict[str, int]:
    """Build the properties that record `item_id` as used in the version after `source`."""
    return {HIGHEST_ITEM_ID: max(get_recorded_item_id(source), item_id or 0)}


def get_highest_item_id(source: Source, *other_tables: DataFrame) -> int:
    """Return the highest id across the high-water mark, inventory, line links and the `itemid` of `other_tables`."""
    dfs = [
        source.inventory,
        source.lines.withColumnRenamed(LINKED_ITEM_ID, ITEM_ID),
        *other_tables,
    ]
    (max_used_id,) = (
        union_by_name(df.select(ITEM_ID) for df in dfs).agg(F.max(ITEM_ID)).first()
    )
    return max(get_recorded_item_id(source), max_used_id or 0)
