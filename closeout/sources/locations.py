"""Resolve a location string to a data source."""

from __future__ import annotations

from pyspark.sql import SparkSession

from closeout.sources.database import Database
from closeout.sources.source import Source
from closeout.sources.store import open_snapshot

# Sentinel location for the database configured in the session's settings.
LIVE_DATABASE = "jdbc:"


def open_source(spark: SparkSession, location: str) -> Source:
    """Open a data folder, the current version of a store, or the `LIVE_DATABASE`."""
    return (
        Database.from_settings(spark)
        if location == LIVE_DATABASE
        else open_snapshot(spark, location)
    )
