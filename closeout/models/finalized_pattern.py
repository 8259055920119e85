"""Train a classifier to detect lines whose finalized flag is inconsistent with the rest of their state."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.joins import lookup
from closeout.plans.selection import TableState, select_placeholder_columns
from closeout.schema import LINE_ID, LINKED_ITEM_ID, ORDER_ID
from closeout.session import run_concurrently
from closeout.sources.locations import open_source
from closeout.sources.scratch import materialize, new_output_path

logger = logging.getLogger(__name__)

NUM_FOLDS = 3
TREE_DEPTH = 5
MIN_LINES_PER_LEAF = 20


@dataclass(frozen=True)
class FinalizedPattern:
    """The scored lines and the feature importances, highest importance first."""

    scores: DataFrame
    importances: dict[str, float]


def learn_finalized_pattern(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return each open or finalized line's probability of being finalized, marked `suspect` if its flag disagrees.

    Feature importances are logged and written as a table to the new directory `report_dir`.
    """
    result = learn(open_source(spark, data_dir))
    report_dir = report_dir or new_output_path(spark, "finalized-pattern")
    importance_structs = [
        F.struct(F.lit(name), F.lit(importance))
        for name, importance in result.importances.items()
    ]
    spark.range(1).select(
        F.inline(F.array(*importance_structs)).alias("input", "importance")
    ).write.parquet(report_dir)
    logger.info(
        "Inputs that carry the pattern, also in %s: %s", report_dir, result.importances
    )
    return result.scores


def learn(state: TableState) -> FinalizedPattern:
    """Fit one decision tree per fold and compute an out-of-fold prediction for each line.

    All features are binary, so the lines aggregate to at most 2 ** 12 patterns per fold. The trees
    are trained on those patterns, weighted by line count, and the scores are broadcast-joined to the lines.
    """
    feature_names = [*_line_features(), *_placeholder_features()]
    lines_df = materialize(_encode_line_features(state)).rows
    pattern_counts = materialize(
        lines_df.groupBy("fold", "pattern", "is_finalized").count(),
        lines=F.sum("count"),
    )
    features = array_to_vector(
        F.array(*[F.getbit("pattern", F.lit(bit)) for bit in range(len(feature_names))])
    )

    # Add one example per class outside all folds so a tree can be fitted however few lines there are.
    prior_df = lines_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "-1 AS fold", "0 AS pattern", "id = 1 AS is_finalized", "1 AS count"
    )
    examples_df = union_by_name([pattern_counts.rows, prior_df]).withColumns(
        {"features": features, "label": F.expr("double(is_finalized)")}
    )
    min_leaf_fraction = min(
        0.25, MIN_LINES_PER_LEAF / (pattern_counts.measures["lines"] or 1)
    )
    classifier = DecisionTreeClassifier(
        maxDepth=TREE_DEPTH,
        weightCol="count",
        minWeightFractionPerNode=min_leaf_fraction,
        seed=0,
    )
    fit_tasks = [
        partial(classifier.copy().fit, examples_df.filter(F.col("fold") != fold))
        for fold in range(NUM_FOLDS)
    ]
    trees = run_concurrently(lines_df.sparkSession, fit_tasks)

    predictions_df = union_by_name(
        tree.transform(examples_df.filter(F.col("fold") == fold))
        for fold, tree in enumerate(trees)
    )
    join_keys = ["fold", "pattern", "is_finalized"]
    probabilities_df = predictions_df.select(
        *join_keys, vector_to_array(F.col("probability"))[1].alias("probability")
    )
    scores_df = lines_df.join(F.broadcast(probabilities_df), join_keys).selectExpr(
        LINE_ID,
        "is_finalized",
        "probability",
        "(probability >= 0.5) != is_finalized AS suspect",
    )
    mean_importances = [
        fmean(per_tree)
        for per_tree in zip(*[tree.featureImportances.toArray() for tree in trees])
    ]
    return FinalizedPattern(
        scores_df,
        dict(sorted(zip(feature_names, mean_importances), key=lambda item: -item[1])),
    )


def _encode_line_features(state: TableState) -> DataFrame:
    """Assign each line a `fold` and encode its features as the bitmask `pattern`. Bits are packed before the join."""
    line_features = _line_features()
    placeholder_features = _placeholder_features()
    lines_df = state.lines.filter(line.is_open() | line.is_finalized()).select(
        LINE_ID,
        LINKED_ITEM_ID,
        line.null_as_false(line.is_finalized()).alias("is_finalized"),
        _pack_bits(line_features, 0).alias("own_bits"),
    )
    inventory_df = select_placeholder_columns(state.inventory).select(
        LINKED_ITEM_ID,
        _pack_bits(placeholder_features, len(line_features)).alias("linked_bits"),
    )
    return lookup(lines_df, inventory_df, LINKED_ITEM_ID).selectExpr(
        LINE_ID,
        "is_finalized",
        f"pmod(xxhash64({LINE_ID}), {NUM_FOLDS}) AS fold",
        "own_bits + coalesce(linked_bits, 0) AS pattern",
    )


def _pack_bits(features: dict[str, Column], first_bit: int) -> Column:
    return sum(
        F.when(feature, 2**bit).otherwise(0)
        for bit, feature in enumerate(features.values(), start=first_bit)
    )


def _line_features() -> dict[str, Column]:
    return {
        "is_linked": line.is_linked(),
        "has_receipt": line.has_receipt(),
        "fully_received": line.is_covered(),
        "over_received": F.expr("quantityreceived > quantity"),
        "orders_something": F.expr("quantity > 0"),
        "names_order": F.isnotnull(ORDER_ID),
        "names_job": F.isnotnull("jobnumber"),
        "names_material": F.expr(
            "shapeid IS NOT NULL AND gradeid IS NOT NULL AND sizeid IS NOT NULL"
        ),
    }


def _placeholder_features() -> dict[str, Column]:
    return {
        "placeholder_exists": F.lit(True),
        "placeholder_at_zero": F.expr("inventory_quantity = 0"),
        "placeholder_holds_quantity": F.expr("inventory_quantity > 0"),
        "placeholder_on_order": F.expr("onorder = 1"),
    }
