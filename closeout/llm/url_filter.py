"""Allow or block pages by URL using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it can
detect a topic within an unseen name. Everything runs in the JVM, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.llm.corpus import training_sample
from closeout.sources.scratch import materialize, new_output_path

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16
THRESHOLD = 0.5

# Maximum number of labelled URLs used to fit the model.
MAX_TRAINING_ROWS = 100_000


class Rule(NamedTuple):
    """An allow or block rule for a lowercase `host` and its subdomains, limited to paths starting with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty for null or no `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and `?` or `#`; empty for null or no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def train_url_model(
    labelled_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> LogisticRegressionModel:
    """Fit the model on `url` and the boolean label `blocked`. Rows with a null in either are ignored."""
    examples_df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample = materialize(
        training_sample(examples_df, max_training_rows),
        blocked=F.count_if(F.col("label") == 1),
    )
    if sample.measures["blocked"] in (0, sample.count):
        raise CloseoutError(
            "Training needs addresses that are blocked and addresses that are not"
        )
    # Standardization would give an n-gram seen only once as much weight as a common one.
    classifier = LogisticRegression(
        regParam=1 / sample.count, standardization=False, maxIter=40
    )
    model_path = new_output_path(labelled_df.sparkSession, "url-model")
    # Save and reload to drop the training summary, which would be serialized into every task along with the session.
    classifier.fit(_with_features(sample.rows.coalesce(1))).save(model_path)
    return LogisticRegressionModel.load(model_path)


def classify_urls(
    pages_df: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[Rule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule`, `verdict` and `block_score` for each page.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If
    none matches, `rule` is null and the page is blocked when the model's `block_score` is at least
    `threshold`. Null or malformed URLs are scored with an empty host and path. URLs are not
    truncated, and each row is classified independently, regardless of its id or other columns.
    """
    scored_df = model.transform(_with_features(pages_df.select("page_id", "url")))
    score = vector_to_array("probability")[1]
    rule = _best_matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(score >= threshold, "block").otherwise("allow")
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        score.alias("block_score"),
    )


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    return F.coalesce(
        *map(match_rule, rules_by_priority[::-1]),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    ngrams_df = parsed_df.withColumn(
        "ngrams", F.concat(*(_ngrams(col_name) for col_name in ("host", "path")))
    )
    return HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(ngrams_df)


def _ngrams(col_name: str) -> Column:
    """Extract host or path n-grams. Separators become spaces, so a word yields the same n-grams in both."""
    text = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(col_name), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return F.concat(
        *(
            F.regexp_extract_all(text, F.lit(f"(?=(.{{{length}}}))"))
            for length in NGRAM_LENGTHS
        )
    )
