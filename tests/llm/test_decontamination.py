"""Tests for benchmark overlap detection against a brute-force comparison of all document and item positions."""

import re
from itertools import takewhile
from random import Random

import duckdb
import pytest

from closeout.llm import decontamination
from closeout.llm.decontamination import benchmark_overlap, drop_contaminated
from closeout.llm.queries import contamination_report
from closeout.plain_sql import get_query_sql
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.background import cases_together
from tests.support.tables import assert_same_table, create_df, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, min_words=10):
    for doc_id, text, *_ in rows:
        doc_words, matched_positions, matches = tokenize_words(text), set(), []
        for item_id, item_text in set(items):
            item_words, spans = tokenize_words(item_text), []
            for start, offset in (
                (i, j)
                for i, word in enumerate(doc_words)
                if word in item_words
                for j in range(len(item_words))
            ):
                pairs = zip(
                    doc_words[start : start + len(item_words)], item_words[offset:]
                )
                length = len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
                if length >= min(min_words, len(item_words)):
                    spans.append((-length, start))
                    matched_positions.update(range(start, start + length))
            if spans:
                matches.append(
                    (
                        None if item_id is None else str(item_id),
                        min(spans)[1],
                        -min(spans)[0],
                    )
                )
        yield doc_id, len(doc_words), sorted(matched_positions), sorted(
            matches, key=repr
        )


def found(overlap):
    return [
        (*row, sorted((tuple(match.values()) for match in matches), key=repr))
        for *row, matches in to_tuples(overlap)
    ]


def test_overlap_ignores_ascii_case_and_punctuation(spark):
    items = create_df(
        spark, ITEMS_SCHEMA, [(7, "a b c d e f g h i j k l"), (8, "Größe zwei")]
    )
    rows = [
        (1, "x B, c-d_e f\ng h i j K. l y"),
        (2, "a b c d e f g h i"),
        (3, "j k l größe ZWEI"),
        (4, "GRÖßE zwei"),
    ]
    assert sorted(
        found(benchmark_overlap(create_documents_df(spark, rows), items))
    ) == [
        (1, 13, list(range(1, 12)), [("7", 1, 11)]),
        (2, 9, [], []),
        (3, 5, [3, 4], [("8", 3, 2)]),
        (4, 2, [], []),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 500, "pass_bytes": 150}],
    ids=["one shard", "many passes"],
)
@cases_together
def test_repetitive_text_matches_brute_force(spark, options):
    rng = Random(0)

    def make_text(max_words, alphabet):
        return " ".join(rng.choices(alphabet, k=rng.randint(0, max_words)))

    items = [
        (rng.choice([i, i, None, 1]), make_text(16, "aabç")) for i in range(20)
    ] + [(50, "a " * 12)] * 2
    rows = [(i, make_text(60, "aaaaabbçz")) for i in range(60)] + [(70, "a " * 40)]
    overlap = benchmark_overlap(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        min_words=5,
        **options,
    )
    assert to_multiset(found(overlap)) == to_multiset(
        list(brute_force(rows, items, min_words=5))
    )


@pytest.mark.parametrize("store", ["file", "viewfs"])
def test_multi_block_overlap_does_not_collect_items_or_rewrite_corpus(
    spark, tmp_path, monkeypatch, store
):
    rng = Random(1)
    items = [(i, generate_text(rng, 15)) for i in range(30)]
    rows = [
        (i, f"{text} {generate_text(rng, 5)} {items[i - 7][1]}") for i, text in items
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.blocks.link./shared", tmp_path.as_uri()
    )
    shared_dir = {
        "file": str(tmp_path / "shared 100%"),
        "viewfs": "viewfs://blocks/shared",
    }[store]
    with monkeypatch.context() as patch:
        patch.setattr(
            decontamination, "shared_folder", lambda _: shared_dir, raising=False
        )
        patch.setattr(
            type(benchmark),
            "toLocalIterator",
            lambda *_: pytest.fail("The items left the executors"),
        )
        overlap = benchmark_overlap(docs, benchmark, pass_bytes=500)
    assert sorted(overlap.inputFiles()) == sorted(docs.inputFiles())
    assert to_multiset(found(overlap)) == to_multiset(list(brute_force(rows, items)))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
@pytest.mark.parametrize(
    "items",
    [[(None, make_edge_case_rows()[0][1]), (1, None), (2, "?!")], []],
    ids=["odd items", "no items"],
)
@cases_together
def test_handles_edge_case_inputs(spark, rows, items):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    expected = list(brute_force(rows, items))
    assert to_multiset(found(benchmark_overlap(docs, benchmark))) == to_multiset(
        expected
    )
    clean_rows = [row for row, (*_, matches) in zip(rows, expected) if not matches]
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        with_conflicting_columns(create_documents_df(spark, clean_rows))
    )


def test_report_matches_reference_sql(spark, generated_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{generated_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_query_sql(contamination_report)).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(contamination_report(spark, generated_dir), expected)
