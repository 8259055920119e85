"""Test suffix array construction and passage deduplication against brute-force references."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closeout.llm.corpus import MAX_ID, read_table
from closeout.llm.queries import repeated_passage_report
from closeout.llm.repeated_passages import (
    _SEGMENTS_PER_BLOCK,
    _assign_blocks,
    _compute_family_keys,
    _split_into_segments,
    remove_repeated_passages,
)
from closeout.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.background import cases_together
from tests.support.tables import create_df, to_tuples


def brute_force(rows, window=50):
    docs = [
        (doc_id, MAX_ID if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: -doc[1]):
        min_rank_by_window.update(
            dict.fromkeys(
                (
                    data[offset : offset + window]
                    for offset in range(len(data) - window + 1)
                ),
                rank,
            )
        )
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if min_rank_by_window[data[offset : offset + window]] < rank:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    ("alphabet", "dtype"),
    [(1, np.uint8), (2, np.uint8), (256, np.uint8), (3, np.uint32)],
)
@pytest.mark.parametrize("batch", [1, 16, 4096])
def test_suffixes_are_sorted_to_requested_depth(alphabet, dtype, batch):
    rng = np.random.default_rng(alphabet)
    pattern = rng.integers(0, alphabet, 90) * (1 if dtype == np.uint8 else 70_000)
    symbols = np.concatenate([pattern, pattern[:70], pattern[5:], [0, 0]]).astype(dtype)
    symbol_list = symbols.tolist()
    assert build_suffix_array(symbols, len(symbol_list), batch).tolist() == sorted(
        range(len(symbol_list)), key=lambda offset: symbol_list[offset:]
    )
    prefixes = [
        symbol_list[offset : offset + 20]
        for offset in build_suffix_array(symbols, 20, batch)
    ]
    assert prefixes == sorted(
        symbol_list[offset : offset + 20] for offset in range(len(symbol_list))
    )


def test_keeps_passage_only_in_document_with_smallest_id(spark):
    passage = "abcdefghij" * 2 + "0123456789" * 3
    rows = [
        (9, f"<{passage}>"),
        (2, f"{passage}|{passage}"),
        (4, passage[:49] + "!"),
        (5, passage + passage),
    ]
    assert sorted(
        to_tuples(remove_repeated_passages(create_documents_df(spark, rows)))
    ) == [
        (2, 101, [], f"{passage}|{passage}".encode()),
        (4, 50, [], f"{passage[:49]}!".encode()),
        (5, 100, [{"start": 0, "end": 100}], b""),
        (9, 52, [{"start": 1, "end": 51}], b"<>"),
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 2048), (50, 1 << 20), (9, 8192), (23, 4096)]
)
@cases_together
def test_heavily_duplicated_and_periodic_text_matches_brute_force_across_block_sizes(
    spark, window, block_bytes
):
    rng = Random(window)
    passages = [generate_text(rng, rng.randint(3, 25), "de") for _ in range(12)] + [
        "ab" * 70,
        "x" * 120,
        "é" * 40,
    ]
    rows = []
    for _ in range(150):
        parts = [
            rng.choice(
                [rng.choice(passages)[rng.randrange(9) :], generate_text(rng, 4)]
            )
            for _ in range(4)
        ]
        rows.append(
            (
                rng.randrange(-20, 400),
                "".join([passages[0], *parts][rng.randrange(2) :]),
            )
        )
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes
    )
    assert to_multiset(deduplicated_df) == to_multiset(list(brute_force(rows, window)))


def test_texts_longer_than_a_block_match_brute_force(spark):
    rng, segment_bytes = Random(5), 1024
    long_text = generate_text(rng, 1500, "de")
    other_text = generate_text(rng, 900)
    # Repeated passages that end at, span or start at a segment boundary.
    boundary_rows = [
        (20 + offset, str(offset % 10) * offset + long_text[300:350] + "#" * 60)
        for offset in (974, 975, 1000, 1023, 1024)
    ]
    split_threshold_rows = [
        (10 + extra, other_text[: segment_bytes + 49 + extra]) for extra in (0, 1, 2)
    ]
    rows = [
        (3, long_text),
        (5, long_text),
        (5, long_text),
        (5, other_text + long_text[2000:5000]),
        (None, long_text[::-1] + long_text),
        (None, other_text),
    ]
    rows += [
        (1, long_text[1000:1100]),
        (7, "x" * 9000),
        (8, "x" * 5000 + "y"),
        *boundary_rows,
        *split_threshold_rows,
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows),
        block_bytes=segment_bytes * _SEGMENTS_PER_BLOCK,
    )
    assert to_multiset(deduplicated_df) == to_multiset(list(brute_force(rows)))
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ArrowEvalPython") == 1


def test_segments_overlap_by_window_size_minus_one(spark):
    segments_df = _split_into_segments(
        create_df(spark, "doc_id long, text binary", [(1, b"x" * 2500), (2, b"")]),
        50,
        1000,
    )
    actual_df = segments_df.selectExpr("doc_id", "segment.start", "length(text)")
    assert to_multiset(actual_df) == to_multiset(
        [(1, 0, 1049), (1, 1000, 1049), (1, 2000, 500), (2, None, 0)]
    )


def test_family_key_is_independent_of_other_texts_in_batch():
    texts = [(text or "").encode() for _, text, *_ in make_edge_case_rows()] + [
        b"x" * 15,
        b"x" * 16,
        b"",
    ]
    unbatched_keys = [
        _compute_family_keys(pa.array([text]))[0].as_py() for text in texts
    ]
    assert _compute_family_keys(pa.array(texts)).to_pylist() == unbatched_keys
    assert (
        _compute_family_keys(pa.array(texts[::-1])).to_pylist() == unbatched_keys[::-1]
    )


def test_block_assignment_colocates_small_duplicate_groups_and_splits_hot_keys(spark):
    rng, block_bytes = Random(3), 16_384
    texts = [generate_text(rng, 30).encode() for _ in range(500)] * 2 + [
        generate_text(rng, 30).encode()
    ] * 500
    sizes = zip(_compute_family_keys(pa.array(texts)).to_pylist(), map(len, texts))
    assigned_df = _assign_blocks(
        create_df(spark, "doc_id long, text binary", list(enumerate(texts))),
        create_df(spark, "family long, size long", list(sizes)),
        sum(map(len, texts)) // block_bytes + 1,
        block_bytes,
    )
    block_by_doc_id = dict(to_tuples(assigned_df.select("doc_id", "block")))
    block_sizes = Counter()
    for doc_id, text in enumerate(texts):
        block_sizes[block_by_doc_id[doc_id]] += len(text)
    assert (
        sum(
            block_by_doc_id[doc_id] == block_by_doc_id[doc_id + 500]
            for doc_id in range(500)
        )
        > 400
    )
    assert max(block_sizes.values()) < 2 * block_bytes


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
@cases_together
def test_handles_empty_and_edge_case_inputs(spark, rows):
    assert to_multiset(
        remove_repeated_passages(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    ) == to_multiset(list(brute_force(rows)))


def test_report_matches_brute_force_and_scans_input_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, size, spans, deduplicated_text in brute_force(
            to_tuples(read_table(spark, data_dir, "documents"))
        )
    ]
    report_df = repeated_passage_report(spark, data_dir)
    assert to_multiset(report_df) == to_multiset(expected)
    final_plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
