"""Test histogram-sort sharding against an in-memory global sort."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closeout.llm.corpus import read_table
from closeout.llm.queries import shard_assignment
from closeout.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.background import cases_together
from tests.support.tables import create_df, to_tuples


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("tolerance", [0, 0.02])
@cases_together
def test_shard_boundaries_are_within_tolerance_for_clustered_keys(spark, tolerance):
    rng = Random(0)
    keys = {
        -(2**63),
        2**63 - 1,
        *range(700),
        *(10**15 + rng.randrange(9000) for _ in range(700)),
    }
    rows = [(key, rng.randint(1, 60)) for key in keys]
    input_df = create_df(spark, "id long, size long", rows).repartition(5)
    sharded_rows = sorted(
        to_tuples(
            assign_shards(
                input_df, 7, F.array("id"), F.col("size"), tolerance, part_bytes=1500
            )
        )
    )

    assignments = [(shard, slot) for *_, shard, slot in sharded_rows]
    assert [row[:2] for row in sharded_rows] == sorted(rows) and assignments == sorted(
        assignments
    )
    assert_contiguous_slots(assignments)
    offsets = list(accumulate((size for _, size, *_ in sharded_rows), initial=0))
    for shard in range(1, 7):
        target, boundary = (
            offsets[-1] * shard // 7,
            offsets[assignments.index((shard, 0))],
        )
        assert abs(boundary - target) <= max(
            tolerance * offsets[-1] / 7, min(abs(offset - target) for offset in offsets)
        )


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    rng = Random(0)
    texts = [generate_text(rng, 10) for _ in range(2000)] * 2 + [
        generate_text(rng, 10)
    ] * 2000
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, shard in to_tuples(
        assign_shards(create_documents_df(spark, list(enumerate(texts))), 8).select(
            "text", "shard"
        )
    ):
        shard_sizes[shard] += len(text) + 1
        shards_by_text[text].add(shard)
    assert all(
        abs(size * 8 / shard_sizes.total() - 1) <= 2 * TOLERANCE
        for size in shard_sizes.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [], [(None, None)] * 3],
    ids=["odd", "empty", "one key"],
)
@cases_together
def test_preserves_rows_and_columns_of_edge_case_inputs(spark, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = assign_shards(docs_df, 16)
    assert sharded_df.columns == docs_df.columns
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assignments = to_tuples(sharded_df.select("shard", "slot"))
    assert_contiguous_slots(assignments)
    assert {shard for shard, _ in assignments} <= set(range(16))


def test_shard_files_are_ordered_by_slot(spark, tmp_path):
    rng = Random(0)
    write_shards(
        create_documents_df(
            spark, [(doc_id, generate_text(rng, 9)) for doc_id in range(300)]
        ),
        str(tmp_path / "shards"),
        2,
    )
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    files_by_shard = [sorted(shard_dir.glob("*.parquet")) for shard_dir in shard_dirs]
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert [len(files) for files in files_by_shard] == [4, 4] and sum(
        map(len, slots_by_shard)
    ) == 300
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_report_balances_bytes_across_shards(spark, generated_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text, *_ in to_tuples(read_table(spark, generated_dir, "documents"))
    }
    rows = to_tuples(shard_assignment(spark, generated_dir))
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_slots([row[4:6] for row in rows])
    for _, size, _, _, shard, *_ in rows:
        shard_sizes[shard] += size
    assert len(shard_sizes) == 16
    assert all(
        abs(size - shard_sizes.total() / 16) <= max(map(len, texts.values()))
        for size in shard_sizes.values()
    )
