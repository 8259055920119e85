"""Detect anomalous lines that no rule covers by scoring rare and contradictory feature combinations."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.joins import join, lookup
from closeout.operators.ordering import add_row_number
from closeout.plans import selection
from closeout.schema import LINE_ID, LINE_LOG, LINKED_ITEM_ID, ORDER_ID, SNAPSHOT_TIME
from closeout.sources.locations import open_source
from closeout.sources.scratch import materialize
from closeout.sources.source import Source

_LOGGED_COLUMNS = (
    ORDER_ID,
    LINKED_ITEM_ID,
    "finalized",
    "quantity",
    "quantityreceived",
)


def discover_unusual_line_states(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all lines with their features and a rank (`place`), most anomalous first.

    `rarity` is the information content, in bits, of a line's feature combination. `surprise` is how
    many bits rarer its `oddest_pair` of features is than if the two were independent. `score` is their
    sum, so contradictory features rank above an accumulation of independent defects. `is_candidate`
    flags the lines that the next run would finalize, which should be reviewed first.
    """
    feature_names = list(_feature_expressions())
    features = materialize(build_line_features(open_source(spark, data_dir), as_of))
    states = _add_anomaly_scores(
        features.rows.groupBy(*feature_names).agg(F.count("*").alias("lines_alike")),
        feature_names,
    )
    rarity = F.log2(features.count / F.col("lines_alike"))
    state_hash = F.xxhash64(*feature_names).alias("state")
    scored = states.select(
        state_hash,
        "*",
        rarity.alias("rarity"),
        (rarity + F.col("surprise")).alias("score"),
    )

    # Safe to broadcast: there are only about 30,000 possible feature combinations, regardless of line count.
    state_scores = F.broadcast(materialize(scored).rows)
    lines = features.rows.select(LINE_ID, "is_candidate", state_hash).join(
        state_scores.select("state", "score"), "state"
    )
    ranked = (
        add_row_number(lines, [F.desc("score"), LINE_ID], "place")
        .drop("score")
        .join(state_scores, "state")
    )
    score_columns = ["score", "rarity", "surprise", "oddest_pair", "lines_alike"]
    return ranked.select(
        "place", LINE_ID, "is_candidate", *score_columns, *feature_names
    )


def build_line_features(source: Source, as_of: datetime) -> DataFrame:
    """Build non-null, low-cardinality categorical features for each line."""
    shared_links = (
        source.lines.groupBy(LINKED_ITEM_ID)
        .count()
        .filter("count > 1")
        .selectExpr(LINKED_ITEM_ID, "true AS shares_link")
    )
    placeholders = selection.select_placeholder_columns(source.inventory).withColumn(
        "has_placeholder", F.lit(True)
    )
    lines = lookup(
        selection.add_order_flag(source.lines, source.orders),
        placeholders.join(shared_links, LINKED_ITEM_ID, "full"),
        LINKED_ITEM_ID,
    )
    lines = join(lines, _aggregate_line_history(source, as_of), LINE_ID, "left")
    is_candidate = line.null_as_false(
        line.is_open() & F.expr("has_order AND inventory_quantity = 0")
    ).alias("is_candidate")
    return lines.select(
        LINE_ID,
        is_candidate,
        *[feature.alias(name) for name, feature in _feature_expressions().items()],
    )


def _aggregate_line_history(source: Source, as_of: datetime) -> DataFrame:
    entries = source.read(LINE_LOG).filter(
        feeds.is_change() & (F.col("changedat") < feeds.timestamp_literal(as_of))
    )
    changed_at = F.col("changedat")
    state_hash = F.when(feeds.is_upsert(), _logged_state_hash()).alias("state")
    return entries.groupBy(LINE_ID).agg(
        F.bool_or(F.expr("changetype = 'I'")).alias("was_inserted"),
        (F.min(ORDER_ID) != F.max(ORDER_ID)).alias("was_moved"),
        (
            F.min(F.when(line.is_finalized(), changed_at))
            < F.max(F.when(line.is_open(), changed_at))
        ).alias("was_reopened"),
        F.max(F.struct(*feeds.CHANGE_ORDER_COLUMNS, state_hash))["state"].alias(
            "last_logged"
        ),
    )


def _logged_state_hash() -> Column:
    """Hash the columns common to a line and its change log entries."""
    return F.xxhash64(*_LOGGED_COLUMNS, *map(F.isnull, _LOGGED_COLUMNS))


def _feature_expressions() -> dict[str, Column]:
    return {
        "flag": _first_matching_label(
            "other",
            null=F.isnull("finalized"),
            open=line.is_open(),
            finalized=line.is_finalized(),
        ),
        "order_state": _first_matching_label(
            "missing", exists=F.col("has_order"), null=F.isnull(ORDER_ID)
        ),
        "ordered": _first_matching_label(
            "null",
            positive=F.expr("quantity > 0"),
            zero=F.expr("quantity = 0"),
            negative=F.expr("quantity < 0"),
        ),
        "received": _first_matching_label(
            "full",
            negative=F.expr("quantityreceived < 0"),
            nothing=~line.null_as_false(line.has_receipt()),
            unmeasurable=F.isnull("quantity"),
            part=line.remaining_quantity() > 0,
            over=line.remaining_quantity() < 0,
        ),
        "placeholder": _first_matching_label(
            "other_quantity",
            unlinked=~line.is_linked(),
            missing=F.isnull("has_placeholder"),
            not_on_order=F.expr("NOT onorder <=> 1"),
            invalid_quantity=F.expr(
                "inventory_quantity IS NULL OR inventory_quantity < 0"
            ),
            zero=F.expr("inventory_quantity = 0"),
            holds_remainder=F.col("inventory_quantity") == line.outstanding_quantity(),
        ),
        "sharing": _first_matching_label("alone", shared=F.col("shares_link")),
        "history": _first_matching_label(
            "agrees",
            unlogged=F.isnull("was_inserted"),
            deleted=F.isnull("last_logged"),
            reopened=F.col("was_reopened"),
            moved=F.col("was_moved"),
            never_inserted=~F.col("was_inserted"),
            differs=F.col("last_logged") != _logged_state_hash(),
        ),
    }


def _first_matching_label(default: str, **conditions: Column) -> Column:
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default),
    )


def _add_anomaly_scores(states: DataFrame, feature_names: list[str]) -> DataFrame:
    """Add `surprise` and `oddest_pair`. The windows run over aggregated states rather than individual lines."""
    pairs = [
        f"named_struct('pair', {index}, 'a', '{a}=' || {a}, 'b', '{b}=' || {b})"
        for index, (a, b) in enumerate(combinations(feature_names, 2))
    ]

    def count_lines_by(*columns: str) -> Column:
        return (
            F.sum("lines_alike")
            .over(Window.partitionBy("pair", *columns))
            .cast("double")
        )

    expected_count = count_lines_by("a") * count_lines_by("b") / count_lines_by()
    surprise = F.greatest(F.log2(expected_count / count_lines_by("a", "b")), F.lit(0.0))
    scored_pair = F.struct(
        surprise.alias("surprise"), F.concat_ws(" & ", "a", "b").alias("oddest_pair")
    )
    return (
        states.selectExpr("*", f"inline(array({', '.join(pairs)}))")
        .withColumn("oddest", scored_pair)
        .groupBy(*states.columns)
        .agg(F.max("oddest").alias("oddest"))
        .select(*states.columns, "oddest.*")
    )
