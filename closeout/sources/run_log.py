"""Write human-readable run logs and read them back as a table.

Each log is stored in `logs/YYYY-MM-DD_runN/NAME_HHMMSS/` as numbered sections. Short sections are
single files. Sections with per-item messages are written by Spark as directories of sorted part
files. Concatenating the files in name order gives the full log.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions.messages import TIMESTAMP_FORMAT
from closeout.schema import RUN_LOG_LINES
from closeout.sources.files import HadoopFileSystem
from closeout.sources.text_files import read_lines

logger = logging.getLogger(__name__)

SECTION_SUFFIX = r"(\A|/)section-\d+(\.txt|/[^/]+)\z"


class RunLog:
    """Writer for a new log in the day's first available run directory."""

    def __init__(self, spark: SparkSession, logs_dir: str, name: str):
        started_at = datetime.now()
        self._files = HadoopFileSystem(spark, logs_dir)
        self.run_date = started_at.date()
        self.run_no = self._files.claim_numbered_folder(
            f"{logs_dir}/{self.run_date}_run"
        )
        self.path = (
            f"{logs_dir}/{self.run_date}_run{self.run_no}/{name}_{started_at:%H%M%S}"
        )
        self._section_paths = (
            f"{self.path}/section-{number:03d}" for number in count(1)
        )

    def write(self, *messages: str) -> None:
        """Append a short section with one timestamped line per message."""
        lines = [
            re.sub(r"[\r\n]", " ", f"{_current_timestamp()} {message}") + "\n"
            for message in messages
        ]
        self._files.write_text(f"{next(self._section_paths)}.txt", "".join(lines))
        for message in messages:
            logger.info(message)

    def reserve(self, section_df: DataFrame) -> Callable[[], None]:
        """Reserve the next section for the output of `format_log_section` and return a callable that writes it."""
        lines_df = section_df.select(
            F.concat(F.lit(f"{_current_timestamp()} "), "message")
        )
        return partial(lines_df.write.text, next(self._section_paths))


def format_log_section(
    df: DataFrame, order: Sequence[str], heading: Column, *details: Column
) -> DataFrame:
    """Sort by `order` and format each row as a heading followed by its indented, non-null details."""
    messages = [
        F.concat(F.lit("  "), heading),
        *[F.concat(F.lit("    "), detail) for detail in details],
    ]
    return (
        df.orderBy(*order)
        .select(F.explode(F.array(*messages)).alias("message"))
        .dropna()
    )


def read_run_logs(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Read all sectioned and single-file logs under `logs_dir` with the `runloglines` schema."""
    return read_lines(spark, logs_dir, SECTION_SUFFIX).toDF(*RUN_LOG_LINES.columns)


def _current_timestamp() -> str:
    return datetime.now().strftime(TIMESTAMP_FORMAT)
