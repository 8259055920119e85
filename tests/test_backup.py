"""Tests for SQL backups. The malformed statements are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from closeout.operators.copies import BLOOM_FILTER_WORDS, deduplicate_with_counts
from closeout.schema import (
    BACKUP_DUMP,
)
from tests.support.tables import create_df, to_tuples, values

ORDER_INSERT = "INSERT INTO `purchaseorders` VALUES "


def create_dump_df(spark, *lines):
    return create_df(
        spark,
        BACKUP_DUMP.schema,
        [("dump.sql", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


@pytest.mark.parametrize("filter_words", [1, BLOOM_FILTER_WORDS])
def test_duplicate_counts_are_exact_for_any_bloom_filter_size(spark, filter_words):
    rows = [(i % 300, "a") for i in range(340)] + [
        (7, "b"),
        (8, None),
        (8, None),
        (None, "a"),
        (None, "a"),
    ]
    actual = to_tuples(
        deduplicate_with_counts(
            create_df(spark, "id bigint, text string", rows), "id", filter_words
        )
    )
    assert Counter(actual) == Counter(
        (*row, count) for row, count in Counter(rows).items()
    )
