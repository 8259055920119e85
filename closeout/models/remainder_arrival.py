"""Predict whether the remainder of a partially received line will arrive, to decide whether to close the line."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, require
from closeout.operators.ordering import first_per_key
from closeout.operators.totals import global_aggregate
from closeout.schema import LINE_ID, LINE_LOG
from closeout.sources.locations import open_source
from closeout.sources.scratch import materialize, new_output_path

PREDICTION_HORIZON = timedelta(days=60)
TRAINING_END = datetime(2025, 1, 1)

CATEGORICAL_FEATURES = ("shapeid", "gradeid", "sizeid", "jobnumber")
NUMERIC_FEATURES = ("missing_tenths", "log_quantity", "log_days_open")
NUM_HASHED_FEATURES = 2**12

# L2 regularization, as pseudo-observations of 0 for each weight. Rare categories stay near 0, while
# common ones and the missing fraction, which is scaled to tenths for this reason, are barely shrunk.
PRIOR_STRENGTH = 8.0


def predict_remainder_arrival(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on the partial receipts before `training_end`, save the model, and score the later ones.

    `arrived` is the observed outcome, or null if the log does not yet cover the 60-day prediction horizon.
    """
    source = open_source(spark, data_dir)
    examples_df = materialize(
        build_partial_receipt_examples(source.read(LINE_LOG), source.lines)
    ).rows
    is_training = F.col("partial_at") < feeds.timestamp_literal(training_end)
    model_dir = model_dir or new_output_path(spark, "remainder-model")
    train(examples_df.filter(is_training), model_dir)
    return score(examples_df.filter(~is_training), model_dir)


def score_open_remainders(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score open, partially received lines with the model saved in `model_dir`."""
    source = open_source(spark, data_dir)
    pending_df = source.lines.filter(line.is_open() & line.is_partly_received())
    return score(
        join(
            build_partial_receipt_examples(source.read(LINE_LOG), pending_df),
            pending_df,
            LINE_ID,
            "left_semi",
        ),
        model_dir,
    )


def build_partial_receipt_examples(
    line_log_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return each line's first partial receipt with its point-in-time features and the `arrived` label."""
    upserts_df = line_log_df.filter(feeds.is_upsert()).select(
        LINE_ID, *feeds.CHANGE_ORDER_COLUMNS, "quantity", "quantityreceived"
    )
    first_partials_df = first_per_key(
        upserts_df.filter(line.is_partly_received()),
        [LINE_ID],
        feeds.CHANGE_ORDER_COLUMNS,
    ).selectExpr(
        LINE_ID,
        "changedat AS partial_at",
        "logid AS partial_logid",
        "10 * (1 - double(quantityreceived) / double(quantity)) AS missing_tenths",
        "log1p(quantity) AS log_quantity",
    )
    deadline = F.col("partial_at") + F.lit(PREDICTION_HORIZON)
    is_after_partial = F.expr(
        "changedat > partial_at OR changedat = partial_at AND logid > partial_logid"
    )
    is_completion = line.null_as_false(
        is_after_partial & (F.col("changedat") <= deadline) & line.is_covered()
    )
    outcomes_df = (
        require(upserts_df, first_partials_df, LINE_ID)
        .groupBy(*first_partials_df.columns)
        .agg(
            F.bool_or(is_completion).alias("completed"),
            F.min("changedat").alias("opened_at"),
        )
    )
    days_open = (
        feeds.seconds_between(F.col("opened_at"), F.col("partial_at"))
        / timedelta(days=1).total_seconds()
    )
    examples_df = outcomes_df.withColumns(
        {
            "arrived": F.when(
                deadline <= global_aggregate(line_log_df, F.max("changedat")),
                F.col("completed"),
            ),
            "log_days_open": F.log1p(days_open),
        }
    )
    return join(examples_df, lines_df, LINE_ID, "left").select(
        LINE_ID, "partial_at", "arrived", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def train(examples_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression on the labelled examples and save it to the new directory `model_dir`.

    Categorical values are hashed into a fixed number of features, so the model does not grow with the data.
    """
    # Add one featureless example per class so the fit is defined on small or single-class training data.
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS arrived"
    )
    training_df = union_by_name(
        [examples_df.filter("arrived IS NOT NULL"), prior_df]
    ).withColumn("label", F.expr("double(arrived)"))
    hasher = FeatureHasher(
        inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    reg_param = PRIOR_STRENGTH / training_df.count()
    classifier = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    PipelineModel([hasher, classifier.fit(hasher.transform(training_df))]).save(
        model_dir
    )


def score(examples_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict the arrival probability for rows from `build_partial_receipt_examples` using a saved model.

    A freshly fitted model cannot be used: its training summary holds the session, which cannot be serialized to tasks.
    """
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return (
        PipelineModel.load(model_dir)
        .transform(examples_df)
        .select(LINE_ID, "partial_at", "arrived", probability)
    )
