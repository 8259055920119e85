"""Corpus table reader and DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name`, stored as a single Parquet file or a Parquet directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_sort_key(doc_id: Column | str = "doc_id") -> Column:
    """Return a numeric sort key that orders documents by id, with nulls last."""
    return F.coalesce(doc_id, F.lit(MAX_ID))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, the minimum number of groups needed for full parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON, so it is sent to Spark in one call regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def training_sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows into one partition, selected and ordered by hash regardless of input partitioning."""
    sample_key = F.pmod(F.xxhash64(*labelled_df.columns), F.lit(1 << 53)) / (1 << 53)
    # Downsample first so the final limit task does not receive `max_rows` rows from every partition.
    fraction = 2 * max_rows / max(labelled_df.count(), 1)
    return labelled_df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
