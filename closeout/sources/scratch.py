"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and lets it survive executor loss, so jobs do so
whenever a result is read several times or must not be recomputed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class WriteResult:
    """A table read back from `path`, with the metrics observed during the write."""

    rows: DataFrame
    path: str
    measures: Mapping[str, Any]

    @property
    def count(self) -> int:
        return self.measures["count"]


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise CloseoutError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closeout-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for output that is retained for inspection."""
    return f"{shared_folder(spark)}/closeout/{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **measures: Column
) -> WriteResult:
    """Write `rows` to a new Parquet directory, collecting the row count and `measures` in the same pass."""
    observation = Observation()
    metrics = [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **measures}.items()
    ]
    rows.observe(observation, *metrics).write.partitionBy(*partition_by).parquet(path)
    return WriteResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path, observation.get
    )


def materialize(rows: DataFrame, *partition_by: str, **measures: Column) -> WriteResult:
    """Write `rows` to a temporary table that is deleted when the application exits."""
    spark = rows.sparkSession
    working_dir = _get_working_folder(spark, shared_folder(spark))
    return write_table(
        rows, f"{working_dir}/{uuid.uuid4().hex}", *partition_by, **measures
    )


@lru_cache(maxsize=8)
def _get_working_folder(spark: SparkSession, shared: str) -> str:
    return HadoopFileSystem(spark, shared).temporary_folder(
        f"{shared}/closeout/working"
    )
