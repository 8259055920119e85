"""Temporarily override Spark session settings in a test."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use Spark's default size estimates, with a threshold that the test tables' ids fit under on disk but not in memory.
# Any broadcast raises an error.
LOW_BROADCAST_THRESHOLD_SETTINGS = {
    "spark.sql.sources.fileCompressionFactor": "1",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxBroadcastTableSize": "1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
