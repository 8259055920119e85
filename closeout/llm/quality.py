"""Document quality scoring from text features and site priors, using hierarchical empirical Bayes.

A logistic regression on surface text features gives each document's *evidence*, a log likelihood
ratio. Its prior comes from the other documents on its site, at three levels: the corpus, the host
and the path within the host. Each level's mean is shrunk towards its parent's, more strongly for
smaller groups. The shrinkage strength is estimated from the variance between hosts and between paths by
the method of moments (Bühlmann and Straub, 1970). This requires only grouped sums.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.llm.corpus import training_sample
from closeout.llm.texts import blockwise_udf, to_list_array, utf8
from closeout.operators.joins import lookup, require
from closeout.sources.scratch import materialize

# The classifier is fitted on at most this many labelled documents. Site statistics cover all documents.
MAX_TRAINING_ROWS = 50_000

THRESHOLD = 0.5

# Prior strength is a document pseudo-count between 1 and this cap. The cap applies when sites do not differ.
MAX_PRIOR_STRENGTH = 1e9

# Byte classes whose relative frequencies are features: uppercase, digits, punctuation, symbols, newlines.
_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    set(string.punctuation) - set(_PUNCTUATION),
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.float64,
)


@dataclass(frozen=True)
class _Classifier:
    """A linear model of the log odds of good quality, with the base log odds of its training set."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every row of `docs`, given `labels` (`doc_id`, `quality` of 0 or 1) for a subset.

    `host` and `path` identify a document's site and section. Returns `doc_id`, the classifier-only
    `text_score`, the `host_prior` and `path_prior` estimated from the site's other documents, the
    posterior probability `quality` and a `keep` flag. A document's own label affects its score
    only through the fitted model.

    A null text, host or path is treated as an empty string. Label rows containing a null are ignored.
    Multiple labels for one id are resolved by majority vote, with ties counted as positive. Duplicate
    rows are counted separately. Text contributes no evidence unless the labels include both classes.
    """
    site_cols = {
        name: F.coalesce(F.concat(column), F.lit(""))
        for name, column in {"host": host, "path": path}.items()
    }
    features_df = docs.select(
        "doc_id",
        F.xxhash64(site_cols["host"]).alias("host"),
        F.xxhash64(site_cols["host"], site_cols["path"]).alias("path"),
        blockwise_udf(_extract_block_features, "array<float>")(utf8("text")).alias(
            "features"
        ),
    )
    majority_labels = labels.groupBy("doc_id").agg(
        F.round(F.avg((F.col("quality") > 0).cast("int"))).alias("label")
    )
    with_labels = materialize(
        lookup(
            features_df.select("features", "doc_id", "host", "path"),
            majority_labels,
            "doc_id",
        )
    ).rows

    classifier = _fit_classifier(
        with_labels.filter(F.isnotnull("label")).select("doc_id", "features", "label"),
        max_training_rows,
    )
    log_odds = classifier.log_odds(F.col("features"))
    with_text_scores = with_labels.withColumns(
        {
            "text_score": _logistic(log_odds),
            "evidence": log_odds - classifier.base_log_odds,
        }
    )
    with_priors = add_site_priors(
        with_text_scores.withColumn("observed", F.coalesce("label", "text_score")).drop(
            "features"
        )
    )
    quality = _logistic(
        F.col("evidence") + F.log("path_prior") - F.log1p(-F.col("path_prior"))
    )
    scored = with_priors.select(
        "doc_id", "text_score", "host_prior", "path_prior", quality.alias("quality")
    )
    return scored.withColumn("keep", F.col("quality") >= threshold)


def add_site_priors(df: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`, the leave-one-out posterior means of `observed`.

    `observed` must be in [0, 1], `host` and `path` must be non-null, and each `path` must belong to one host.
    """
    agg_exprs = (
        F.count("*").alias("n"),
        F.sum("observed").alias("total"),
        F.sum(F.col("observed") ** 2).alias("squares"),
    )
    path_stats = materialize(
        df.groupBy("host", "path").agg(*agg_exprs), n=F.sum("n"), total=F.sum("total")
    )
    host_stats = path_stats.rows.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )
    global_mean = ((path_stats.measures["total"] or 0) + 1) / (
        (path_stats.measures["n"] or 0) + 2
    )
    host_strength = _prior_strength(host_stats, F.lit("corpus"))
    path_strength = _prior_strength(path_stats.rows, F.col("host"))

    def shrink_mean(
        total: Column, n: Column, prior: Column | float, strength: float
    ) -> Column:
        return F.greatest(
            F.lit(1e-9),
            F.least(F.lit(1 - 1e-9), (total + strength * prior) / (n + strength)),
        )

    site_stats = require(
        path_stats.rows,
        host_stats.selectExpr("host", "n AS host_n", "total AS host_total"),
        "host",
    )
    joined = require(
        df, site_stats.select("path", "n", "total", "host_n", "host_total"), "path"
    )
    host_prior = shrink_mean(
        F.col("host_total") - F.col("observed"),
        F.col("host_n") - 1,
        global_mean,
        host_strength,
    )
    path_prior = shrink_mean(
        F.col("total") - F.col("observed"), F.col("n") - 1, host_prior, path_strength
    )
    return joined.select(
        *df.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def _prior_strength(group_stats: DataFrame, parent: Column) -> float:
    """Estimate the parent mean's pseudo-count as the ratio of within-group to between-group variance."""
    n, total = F.col("n"), F.col("total")
    parent_stats = group_stats.groupBy(parent.alias("parent")).agg(
        F.sum(F.col("squares") - total**2 / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(total**2 / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
    )
    ss_within, dof_within, ss_between, dof_between, weight = (
        parent_stats.drop("parent").groupBy().sum().first()
    )
    if not dof_within or not dof_between:
        return MAX_PRIOR_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, 1.0), MAX_PRIOR_STRENGTH)
        if var_between > 0
        else MAX_PRIOR_STRENGTH
    )


def _fit_classifier(labelled: DataFrame, max_rows: int) -> _Classifier:
    sample = materialize(
        training_sample(labelled, max_rows), good=F.count_if(F.col("label") == 1)
    )
    n_positive = sample.measures["good"]
    n_negative = sample.count - sample.measures["good"]
    base_log_odds = math.log((n_positive + 1) / (n_negative + 1))
    if not n_positive or not n_negative:
        return _Classifier((), base_log_odds, base_log_odds)
    train_df = sample.rows.select(
        array_to_vector("features").alias("features"), "label"
    ).coalesce(1)
    model = LogisticRegression(regParam=1 / sample.count, maxIter=40).fit(train_df)
    return _Classifier(
        tuple(model.coefficients.toArray().tolist()), model.intercept, base_log_odds
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _extract_block_features(texts: pa.Array) -> pa.Array:
    features = np.array(
        [_extract_text_features(text) for text in texts.to_pylist()], np.float32
    )
    return to_list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def _extract_text_features(text: bytes) -> list[float]:
    """Extract features that distinguish prose from low-quality text in any whitespace-delimited language."""
    word_counts = Counter(text.split())
    lines = [line for line in text.splitlines() if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(word_counts.total(), 1)
    counts = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    byte_class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return [
        math.log(n_words),
        n_words**-0.5,
        math.log1p(counts @ lengths / n_words),
        counts[(lengths > 1) & (lengths < 4)].sum() / n_words,
        len(word_counts) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(line.rstrip().endswith((b".", b"?", b"!")) for line in lines)
        / max(len(lines), 1),
        *byte_class_ratios,
        *np.sqrt(byte_class_ratios),
    ]
