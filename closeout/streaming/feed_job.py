"""Base class for streaming jobs that consume one feed and maintain tables in a store.

Feed rows can be duplicated or arrive weeks late, and each must be counted exactly once. No watermark
could safely evict this state, so it is not held on the executors. Structured Streaming tracks which
files have been read, and each micro-batch is merged into state tables in the store, which are
published atomically with the job's result. See `streaming.state`.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closeout.schema import Table
from closeout.sources.files import HadoopFileSystem
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import REPLACED_AT, Store, open_snapshot, retry_on_conflict


@dataclass(frozen=True)
class FeedJob(ABC):
    """A streaming job that consumes `feed` from `data_dir` and persists its tables and checkpoint in `store`."""

    name: ClassVar[str]
    feed: ClassVar[Table]

    store: Store
    data_dir: str

    @abstractmethod
    def select(self, feed_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the stream."""

    @abstractmethod
    def commit(self, batch_df: DataFrame) -> None:
        """Publish one micro-batch. Must be idempotent, because Spark may replay a batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest published version of the job's output table."""

    def source(self) -> Snapshot:
        """Return a current snapshot of the tables in the feed's data directory."""
        return open_snapshot(self.store.spark, self.data_dir)

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` if given; otherwise process available data and stop."""
        (path,) = self.source().paths(self.feed)
        reader = self.store.spark.readStream.schema(self.feed.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.select(
                reader.parquet(
                    path
                    if HadoopFileSystem(self.store.spark, path).is_folder(path)
                    else _to_literal_glob(path)
                )
            )
            .writeStream.foreachBatch(
                lambda batch_df, _: retry_on_conflict(lambda: self.commit(batch_df))
            )
            .option("checkpointLocation", self._checkpoint())
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, max_files: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(max_files=max_files).awaitTermination()
        return self.result()

    def _checkpoint(self) -> str:
        """Return the checkpoint path. A restore rolls back the job's tables, so the path changes to replay the feed."""
        return f"{self.store.root}/checkpoints/{self.name}/{self.store.current().properties.get(REPLACED_AT, 0)}"


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only `path`. The file source needs one for a single file, but then skips partitions."""
    return re.sub(r"(\w)$", r"[\1]", path)
