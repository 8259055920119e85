"""Test the database jobs against an in-memory Derby database in the Spark session's JVM."""

import uuid
from datetime import date

import pytest

from closeout import reports
from closeout.errors import CloseoutError
from closeout.jobs.runner import run
from closeout.schema import CORE_TABLES
from closeout.sources.database import SETTINGS_PREFIX, Database
from closeout.sources.locations import LIVE_DATABASE
from closeout.sources.store import open_snapshot
from tests.support.settings import settings
from tests.support.tables import assert_same_table, values


@pytest.fixture
def empty_database(spark):
    with settings(
        spark,
        {f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
    ):
        yield Database.from_settings(spark)


@pytest.fixture
def database(spark, empty_database, shop_dir):
    return populate_database(empty_database, open_snapshot(spark, shop_dir))


def populate_database(database, source):
    for table in CORE_TABLES:
        columns = ", ".join(
            f"{name} {dtype}" for name, dtype in source.read(table).dtypes
        ).replace(" string", " CLOB")
        execute(
            database,
            f"CREATE TABLE {table.name} ({columns}, PRIMARY KEY ({table.id_column}))",
        )
        database.append(table.name, source.read(table))
    return database


def execute(database, sql):
    with database.connect() as connection:
        connection.execute(sql)


def test_jdbc_url_is_required(spark):
    with pytest.raises(CloseoutError, match=SETTINGS_PREFIX):
        Database.from_settings(spark)


@pytest.mark.parametrize(
    "name", ["finalize_candidates", "verify_orders", "finalized_column_contrast"]
)
def test_reports_match_across_database_and_parquet_sources(
    spark, database, shop_dir, name
):
    report = getattr(reports, name)
    assert_same_table(report(spark, LIVE_DATABASE), report(spark, shop_dir).toArrow())
