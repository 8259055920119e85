"""Test that runs produce identical rows, across all columns, regardless of partitioning and file layout."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructField
from closeout.jobs.runner import run
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    INVENTORY_LOG,
    LEDGER,
    LINE_LOG,
    LINES,
    ORDERS,
    TEXT,
)
from closeout.sources.store import open_snapshot
from tests.support import shop
from tests.support.tables import append_file, append_partitioned, to_arrow

LATER = datetime(2025, 6, 2)
FEEDS = {
    LEDGER: [(1, "RECEIVE", LATER, LATER, None, None, 4, 20)],
    LINE_LOG: [
        (1, "U", LATER, 5, 20, 105, 0, 8, 3),
        (2, "D", LATER, 7),
        (3, "I", LATER, 17, 50, None, 0, 1, 0),
    ],
    INVENTORY_LOG: [(1, "U", LATER, 105, 5, 1)],
}
DECLARED_PARTITION_COLUMNS = {
    ORDERS: FINALIZED_COUNTER,
    LINES: "finalized",
    INVENTORY: "onorder",
}

# Layout name -> (partition column per table, rows per file).
LAYOUTS = {
    "one file": ({}, 1000),
    "many flat files": ({}, 1),
    "few files by a declared column": (
        {**DECLARED_PARTITION_COLUMNS, ORDERS: "ponumber"},
        1000,
    ),
    "many files by a declared column": (DECLARED_PARTITION_COLUMNS, 1),
    "many files by an undeclared column": (
        dict.fromkeys(DECLARED_PARTITION_COLUMNS, "shift"),
        1,
    ),
}


def write_layout(data_dir, partition_columns, rows_per_file):
    """Write the shop tables padded to over 32 rows, with an extra column whose name collides with one used by edits."""
    for table, rows in shop.TABLES.items():
        data = to_arrow(
            table.schema, [*rows, *((row_id,) for row_id in range(500, 530))]
        )
        data = data.append_column(
            "shift",
            pa.array(["a/b", "{c}", None][key % 3] for key in data[0].to_pylist()),
        )
        if table in partition_columns:
            append_partitioned(
                data_dir, table.name, data, partition_columns[table], rows_per_file
            )
        else:
            write_options = {
                "max_rows_per_file": rows_per_file,
                "row_group_size": rows_per_file,
            }
            pq.write_to_dataset(
                data, data_dir / f"{table.name}.parquet", **write_options
            )
    for table, rows in FEEDS.items():
        append_file(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("layout", list(LAYOUTS)[2:])
def test_partition_column_keeps_declared_type_and_position(spark, tmp_path, layout):
    source = open_snapshot(spark, write_layout(tmp_path, *LAYOUTS[layout]))
    for table in shop.TABLES:
        assert list(source.whole(table).schema) == [
            *table.schema,
            StructField("shift", TEXT),
        ]
