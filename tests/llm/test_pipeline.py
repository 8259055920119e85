"""Integration tests for the five-stage corpus pipeline. The credential in the test corpus is fake."""

from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from closeout.llm.bpe import decode
from closeout.sources.scratch import materialize
from tests.llm.samples import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import create_df, to_keyed_dict, to_tuples

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

QUESTION = generate_text(Random(5), 25)


def write_corpus(spark, data_dir, rows):
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(
        spark, "item_id long, text string", [(1, QUESTION), (None, None)]
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_each_stage_cleans_edge_case_corpus_despite_task_failures(
    spark, tmp_path, vocabulary
):
    rng = Random(0)
    long_text = generate_text(rng, 3000)
    prefix = generate_text(rng, 60)
    injected_rows = [
        (20, long_text, "en"),
        (21, f"{long_text} theer", "en"),
        (22, f"{generate_text(rng, 60)} {QUESTION.upper()}", "en"),
        (23, f'{prefix} token = "9f3c71be04a85d26c9e1b7403fa6d85e21c07b94"', "en"),
        (24, generate_text(rng, 60, "ru"), None),
    ]
    data_dir = write_corpus(spark, tmp_path, [])
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [row for row in make_edge_case_rows() if row[0] != -7] + injected_rows,
        )
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(
                stage(spark, fail_first_task_attempt(stage_dfs[-1]), data_dir)
            ).rows
        )

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert [
        sorted(doc_id or 0 for doc_id, *_ in to_tuples(df)) for df in stage_dfs[1:]
    ] == [
        [0, 1, 1, 5, 5, 8, 20, 21, 22, 23],
        [1, 5, 5, 8, 20, 22, 23],
        *[[1, 5, 5, 8, 20, 23]] * 3,
    ]
    redacted_text = f'{prefix} token = "[SECRET]"'
    tokens_df = stage_dfs[-1]
    assert to_tuples(stage_dfs[-2].filter("doc_id = 23").select("text", "n_chars")) == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        tokens_df.filter("doc_id = 23")
        .select(decode("token_ids", vocabulary))
        .first()[0]
        == redacted_text
    )
    assert (
        tokens_df.filter("decodes_to_text AND n_tokens = size(token_ids)").count() == 6
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_unfiltered_null_rows(spark, tmp_path, stage):
    (row,) = to_tuples(
        stage(
            spark,
            create_documents_df(spark, [(None, None)]),
            write_corpus(spark, tmp_path, []),
        )
    )
    assert row == (
        (None, [], 0, True) if stage is corpus_pipeline.tokenize else (None,) * 5
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        to_keyed_dict(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])),
            "doc_id",
            "n_tokens",
        )
        == {}
    )
