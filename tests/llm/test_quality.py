"""Test the quality classifier on held-out data and its site priors against hand-computed values."""

from random import Random

import numpy as np
import pytest

from closeout.llm.corpus import read_table, training_sample
from closeout.llm.quality import score_quality, add_site_priors
from tests.llm.samples import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.background import cases_together
from tests.support.tables import create_df, to_keyed_dict, to_tuples

LABELS_SCHEMA = "doc_id long, quality int"
OBSERVATIONS_SCHEMA = "host long, path long, observed double"


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    observations = {
        (1, 10): [1] * 6,
        (1, 11): [0, 0, 0, 1],
        (2, 20): [0] * 8,
        (3, 30): [1],
    }
    rows = [
        (*site, float(value))
        for site, values in observations.items()
        for value in values
    ]
    priors = {
        row[1:3]: row[3:]
        for row in to_tuples(
            add_site_priors(create_df(spark, OBSERVATIONS_SCHEMA, rows))
        )
    }

    global_prior = 9 / 21
    within_host_var = 2.1 / 16
    within_path_var = 0.75 / 15
    host_strength = max(
        1,
        within_host_var / ((4.9 + 1 - 64 / 19 - 2 * within_host_var) / (19 - 165 / 19)),
    )
    path_strength = max(
        1, within_path_var / ((6 + 0.25 - 4.9 - within_path_var) / (10 - 52 / 10))
    )
    host_prior = (7 + host_strength * global_prior) / (9 + host_strength)
    assert priors[11, 0] == pytest.approx(
        (host_prior, (1 + path_strength * host_prior) / (3 + path_strength))
    )
    assert priors[30, 1] == pytest.approx((global_prior, global_prior))
    assert priors[20, 0][1] < priors[11, 0][1] < host_prior < priors[10, 1][1]


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    outcomes = rng.random((1500, 20)) < rng.beta(6, 4, (1500, 1))
    rows = [
        (host, host, float(value))
        for host, values in enumerate(outcomes)
        for value in values
    ]
    priors_df = add_site_priors(create_df(spark, OBSERVATIONS_SCHEMA, rows)).filter(
        "host = 0"
    )
    prior_by_outcome = dict(
        to_tuples(priors_df.select("observed", "host_prior").distinct())
    )
    assert 1 / (prior_by_outcome[0] - prior_by_outcome[1]) - 19 == pytest.approx(
        6 + 4, rel=0.15
    )


def test_site_priors_determine_prediction_when_text_is_uninformative(spark):
    rng = Random(0)
    positive_rates = {
        ("a", "/news"): 0.97,
        ("a", "/tags"): 0.1,
        ("a", "/blog"): 0.97,
        ("b", "/x"): 0.03,
        ("b", "/y"): 0.03,
    }
    sites = list(positive_rates) * 100 + [("a", "/new"), ("b", "/new")]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(rng, 50), path, host)
            for doc_id, (host, path) in enumerate(sites)
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(rng.random() < positive_rates[sites[doc_id]]))
            for doc_id in range(450)
        ],
    )
    scores = to_keyed_dict(
        score_quality(docs_df, labels_df, "source", "lang"),
        "doc_id",
        "keep",
        "path_prior",
    )
    assert (
        np.mean(
            [
                scores[doc_id][0] == (positive_rates[sites[doc_id]] > 0.5)
                for doc_id in range(450, 500)
            ]
        )
        > 0.9
    )
    assert scores[501][1] < 0.2 and scores[500][1] > 0.6


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        (
            make_edge_case_rows(),
            [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (5, 1), (99, 0)],
        ),
        (make_edge_case_rows(), [(1, 1)]),
        ([], []),
    ],
    ids=["odd", "one kind of label", "empty"],
)
@cases_together
def test_handles_empty_and_edge_case_inputs(spark, rows, labels):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = to_tuples(
        score_quality(
            docs_df,
            with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
            "source",
            "lang",
        )
    )
    assert sorted((row[0] for row in scored_rows), key=str) == sorted(
        (row[0] for row in rows), key=str
    )
    assert all(0 <= value <= 1 for row in scored_rows for value in row[1:])
    assert len({row for row in scored_rows if row[0] == 1}) <= 1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_tuples(training_sample(spark.range(0, 5000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100


def test_held_out_accuracy(spark, generated_dir):
    docs_df, labels_df = (
        read_table(spark, generated_dir, name) for name in ("documents", "labels")
    )
    predictions = to_keyed_dict(
        score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"), "source", "lang"),
        "doc_id",
        "keep",
    )
    held_out_labels = to_keyed_dict(
        labels_df.filter("doc_id % 2 = 1"), "doc_id", "quality"
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id, label in held_out_labels.items() if label]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                not predictions[doc_id]
                for doc_id, label in held_out_labels.items()
                if not label
            ]
        )
        > 0.9
    )
