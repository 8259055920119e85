"""Test that the approximate reports match the exact results within their error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from closeout import reports
from closeout.schema import DATABASE_TABLES, LINES
from tests.support.tables import run_duckdb, to_tuples


@pytest.fixture(params=["awkward", "empty", "large"])
def data_dir(request, awkward_dir, empty_dir, data_root):
    return {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "large": str(data_root / "sf0.1"),
    }[request.param]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact else estimate == 0


def test_column_cardinality(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(reports.approx_column_cardinality(spark, data_dir))
    }
    queries = [
        f"SELECT '{table.name}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {table.name}"
        for table in DATABASE_TABLES
        for name in table.columns
    ]
    assert len(estimates) == len(queries)
    for table, column, n_rows, n_nulls, n_distinct in to_tuples(
        run_duckdb(data_dir, " UNION ALL ".join(queries))
    ):
        assert estimates[table, column][:2] == (n_rows, n_nulls)
        assert is_close(estimates[table, column][2], n_distinct), (table, column)


def test_reference_overlap(spark, data_dir):
    ids = {
        f"{table.name}.{name}": set(
            to_tuples(run_duckdb(data_dir, f"SELECT DISTINCT {name} FROM {table.name}"))
        )
        - {(None,)}
        for table in DATABASE_TABLES
        for name in table.columns
        if name.endswith("itemid")
    }
    actual = sorted(to_tuples(reports.approx_reference_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(ids), 2))
    for left, right, left_estimate, right_estimate, overlap_estimate in actual:
        assert is_close(left_estimate, len(ids[left])) and is_close(
            right_estimate, len(ids[right])
        )
        assert abs(overlap_estimate - len(ids[left] & ids[right])) <= 2 + 0.05 * len(
            ids[left] | ids[right]
        )


def test_finalization_lag(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', closed)::DATE, (epoch_us(closed) - epoch_us(received)) // 1000000 AS lag
        FROM (SELECT min(changedat) FILTER (quantityreceived > 0 AND quantityreceived >= quantity) AS received,
                     min(changedat) FILTER (finalized = 1) AS closed
              FROM purchaseorderitemslog WHERE changetype IN ('I', 'U') GROUP BY purchaseorderitemid)
        WHERE closed >= received ORDER BY lag"""
    lags = defaultdict(list)
    for month, lag in to_tuples(run_duckdb(data_dir, exact_sql)):
        lags[month].append(lag)

    actual = to_tuples(reports.approx_finalization_lag(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (month, len(lags[month])) for month in lags
    )
    for month, count, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(lags[month], value) + 1,
                bisect_right(lags[month], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_busiest_orders(spark, data_dir):
    exact_sql = "SELECT purchaseorderid, count(DISTINCT logid) FROM purchaseorderitemslog GROUP BY purchaseorderid"
    exact = {
        order_id: count
        for order_id, count in to_tuples(run_duckdb(data_dir, exact_sql))
        if order_id is not None
    }
    total = sum(exact.values())

    actual = dict(to_tuples(reports.approx_busiest_orders(spark, data_dir)))
    assert {
        order_id for order_id in exact if exact[order_id] >= 0.002 * total
    } <= actual.keys()
    assert all(
        exact[order_id] >= 0.001 * total and actual[order_id] == exact[order_id]
        for order_id in actual
    )


def test_table_samples_return_first_rows_with_all_columns(spark, shop_dir):
    samples = [
        row
        for row in sorted(to_tuples(reports.table_samples(spark, shop_dir, size=3)))
        if row[0] == LINES.name
    ]
    assert [row[1:3] for row in samples] == [(1, 1), (2, 2), (3, 3)]
    assert list(json.loads(samples[0][3]).values()) == [
        1,
        10,
        101,
        None,
        10,
        10,
        None,
        None,
        None,
        None,
        None,
    ]
