"""Read text files as numbered lines, splitting large files across tasks."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.sources.files import HadoopFileSystem
from closeout.sources.scratch import materialize


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` recursively, returning each line's `text`, file `uri` and `split` start offset."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def read_lines(
    spark: SparkSession,
    path: str,
    part_suffix: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the file at `path`, or all files under it, as `file` (relative path), `lineno` and `text`.

    Files whose names differ only in a suffix matching the `part_suffix` regex are treated as parts of
    one file. `preprocess` may filter lines or rewrite `text` before numbering, but must not shuffle.
    Each split is read sequentially by one task, so numbering only needs a running total of split line counts.
    """
    fs = HadoopFileSystem(spark, path)
    raw_df = scan_lines(spark, path)
    preprocessed_df = (
        raw_df if preprocess is None else preprocess(raw_df).select(*raw_df.columns)
    )
    indexed_df = materialize(
        preprocessed_df.withColumn("serial", F.monotonically_increasing_id())
    ).rows

    part_path = _relative_path("uri", urlparse(fs.absolute(path)).path + "/")
    # Sort shorter names first so that part-99999 comes before part-100000.
    sort_keys = [
        F.regexp_replace("uri", r"/part-[^/]*\z", ""),
        F.length("uri"),
        "uri",
        "split",
    ]
    offsets_df = (
        indexed_df.groupBy("uri", "split")
        .agg(F.max("serial").alias("last"), F.count("*").alias("size"))
        .withColumn(
            "file",
            (
                part_path
                if part_suffix is None
                else F.regexp_replace(part_path, part_suffix, "")
            ),
        )
        .withColumn(
            "shift",
            F.sum("size").over(Window.partitionBy("file").orderBy(*sort_keys))
            - F.col("last"),
        )
    )
    # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the text.
    joined_df = indexed_df.join(materialize(offsets_df).rows, ["uri", "split"])
    return joined_df.selectExpr("file", "serial + shift AS lineno", "text")


def _relative_path(uri_column: str, base_dir: str) -> Column:
    """Return the path relative to `base_dir`, or just the file name if it is outside that directory."""
    path = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.instr(path, base_dir) + len(base_dir))
    return F.when(path.contains(base_dir), relative_path).otherwise(
        F.substring_index(path, "/", -1)
    )
