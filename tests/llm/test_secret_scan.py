"""Test secret detection and redaction. All credentials in this module are fake."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.llm.corpus import read_table
from closeout.llm.forest import load_forest
from closeout.llm.secret_scan import redact_secrets, scan_secrets, train_scanner
from closeout.llm.starter_labels import generate_labelled_findings
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import create_df, to_keyed_dict, to_tuples

FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
HEX = "9f3c71be04a85d26c9e1b7403fa6d85e21c07b94"
MIXED = "q7Lx0VbN2kTz9RmW4cYh8PdJ3sGf6AeU1oKi"

REDACTION_CASES = {
    f'größer token = "{HEX}" ok': 'größer token = "[SECRET]" ok',
    f"use ghp_{MIXED} and API_KEY={MIXED}": "use [SECRET] and API_KEY=[SECRET]",
    "password: Walrus8841!\nnext": "password: [SECRET]\nnext",
    "redis://app:k8Hq2zLp0Xv@cache.example.com/0": "redis://app:[SECRET]@cache.example.com/0",
    f"a\n-----BEGIN PRIVATE KEY-----\n{MIXED}{MIXED[::-1]}\nAb==\n-----END PRIVATE KEY-----\nb": "a\n[SECRET]\nb",
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX} last week",
    f'sha256 = "{HEX}"',
    "request 3f2b8c1e-7a4d-4e9b-b6c0-5d1f8a2e9c73 failed",
    "see AbstractSessionFactoryBuilder and Donaudampfschifffahrtsgesellschaft",
    'api_key = "your_api_key_here"',
    "token = ${ACCESS_TOKEN}",
    "-" * 60,
]


def test_redacts_secrets_and_preserves_non_secret_candidates(spark, scanner):
    docs_df = create_documents_df(
        spark, list(enumerate([*REDACTION_CASES, *NON_SECRET_TEXTS]))
    )
    assert to_keyed_dict(redact_secrets(docs_df, scanner), "doc_id", "text") == dict(
        enumerate([*REDACTION_CASES.values(), *NON_SECRET_TEXTS])
    )
    counts = to_keyed_dict(
        scan_secrets(docs_df, scanner), "doc_id", "n_candidates", "n_secrets"
    )
    assert all(num_candidates for num_candidates, _ in counts.values())
    assert [counts[doc_id][1] for doc_id in sorted(counts)] == [1, 2, 1, 1, 1] + [
        0
    ] * len(NON_SECRET_TEXTS)


@pytest.mark.parametrize(
    "pad", [" " * 9, "\t" * 12, " " * 5000], ids=["blanks", "tabs", "very wide"]
)
def test_assignment_padding_does_not_affect_detection(spark, scanner, pad):
    # Fake password, used only for testing.
    templates = [
        f"password{pad}= %s",
        f"password:{pad}%s",
        f'db_password{pad}={pad}"%s"',
    ]
    non_secret_texts = [template % "${DB_PASSWORD}" for template in templates]
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(
                [template % "Walrus8841!" for template in templates] + non_secret_texts
            )
        ),
    )
    expected = [template % "[SECRET]" for template in templates] + non_secret_texts
    assert to_keyed_dict(redact_secrets(docs_df, scanner), "doc_id", "text") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "lead", ["", "tls: |\n\t", "key = ", f"private_key ={' ' * 20}"]
)
def test_indented_private_keys_are_fully_redacted(spark, scanner, lead):
    # Fake private key, used only for testing.
    lines = [
        "-----BEGIN PRIVATE KEY-----",
        MIXED + MIXED[::-1],
        MIXED,
        "Zk3Qw9Lp0Ab=",
        "-----END PRIVATE KEY-----",
    ]
    separators = ["\n\t", "\n" + " " * 8, "\n" + " " * 9, "\r\n" + " " * 500, r"\r\n\t"]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{lead}{separator.join(lines)}\nb")
            for doc_id, separator in enumerate(separators)
        ],
    )
    expected = dict.fromkeys(range(len(separators)), f"{lead}[SECRET]\nb")
    assert to_keyed_dict(redact_secrets(docs_df, scanner), "doc_id", "text") == expected


def test_reports_byte_offsets_of_secret_at_end_of_long_text(spark, scanner):
    text = f"{generate_text(Random(0), 60_000, 'ru')} {'x' * 30_000} secret={HEX}"
    findings = (
        scan_secrets(create_documents_df(spark, [(1, text)]), scanner).first().findings
    )
    assert [
        text.encode()[finding.start : finding.end]
        for finding in findings
        if finding.is_secret
    ] == [HEX.encode()]


def test_held_out_accuracy(spark, scanner):
    findings_df = generate_labelled_findings(spark, 1500, seed=99)
    docs_df = findings_df.selectExpr(
        "is_secret AS doc_id", "concat(before, candidate, after) AS text", "path"
    )
    rows = to_tuples(
        scan_secrets(docs_df, scanner, "path").select("doc_id", "n_secrets")
    )
    assert np.mean([count > 0 for is_secret, count in rows if is_secret]) > 0.95
    assert np.mean([count == 0 for is_secret, count in rows if not is_secret]) > 0.97


def test_scanner_learns_non_secret_paths_from_custom_findings(spark):
    rng = Random(0)
    rows = [
        (path, "key=", f"{rng.getrandbits(128):x}", None, path == "live")
        for path in ["live", "mock"] * 40
    ]
    custom_scanner = train_scanner(
        create_df(
            spark,
            FINDINGS_SCHEMA,
            [*rows, (None, None, None, None, True), ("a", "", "b", "", None)],
        )
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"key={HEX}", None, "app/live.ini"),
            (2, f"key={HEX}", None, "app/mock.ini"),
        ],
    )
    assert to_keyed_dict(
        scan_secrets(docs_df, custom_scanner), "doc_id", "n_secrets"
    ) == {1: 1, 2: 0}
    with pytest.raises(CloseoutError, match="Training needs"):
        train_scanner(create_df(spark, FINDINGS_SCHEMA, []))


def test_loaded_forest_matches_spark_model_probabilities(spark, tmp_path):
    features = np.random.default_rng(0).random((200, 4))
    labelled_rows = [
        (row.tolist(), float(row[0] + row[1] * row[2] > 0.7)) for row in features
    ]
    training_df = create_df(
        spark, "features array<double>, label double", labelled_rows
    )
    training_df = training_df.withColumn("features", array_to_vector("features"))
    RandomForestClassifier(numTrees=5, maxDepth=3).fit(training_df).save(
        str(tmp_path / "forest")
    )
    spark_model = RandomForestClassificationModel.load(str(tmp_path / "forest"))
    expected = [
        probability
        for (probability,) in to_tuples(
            spark_model.transform(training_df).select(vector_to_array("probability")[1])
        )
    ]
    assert load_forest(spark, str(tmp_path / "forest")).probabilities(
        features
    ) == pytest.approx(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_empty_and_edge_case_inputs_are_unchanged(spark, scanner, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert to_multiset(redact_secrets(docs_df, scanner)) == to_multiset(docs_df)
    assert to_multiset(scan_secrets(docs_df, scanner)) == to_multiset(
        [(doc_id, 0, 0, []) for doc_id, *_ in rows]
    )


def test_secret_counts_match_embedded_token_counts(spark, scanner, generated_dir):
    docs_df = read_table(spark, generated_dir, "documents")
    expected = to_keyed_dict(
        docs_df.withColumn("n", F.regexp_count("text", F.lit('"[0-9a-fA-F]{40}"'))),
        "doc_id",
        "n",
    )
    assert any(expected.values())
    assert (
        to_keyed_dict(scan_secrets(docs_df, scanner), "doc_id", "n_secrets") == expected
    )
