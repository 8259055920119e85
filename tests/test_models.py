"""Evaluate the models on held-out order lines."""

from datetime import datetime

import pandas as pd
import pytest

from closeout import models
from closeout.models import remainder_arrival
from closeout.plans.selection import find_candidates
from closeout.schema import INVENTORY, LINE_ID, LINE_LOG, LINES, ORDERS
from closeout.sources.store import open_snapshot
from tests.support.tables import (
    assert_same_table,
    run_duckdb,
    to_keyed_dict,
    to_tuples,
    values,
    write_tables,
)

LABELLED_LINES = """
    SELECT purchaseorderitemid, coalesce(finalized, 0) = 1 AS is_finalized
    FROM purchaseorderitems WHERE coalesce(finalized, 0) IN (0, 1)"""

RECENT_PARTIAL_RECEIPTS = """
    WITH entry AS (FROM purchaseorderitemslog WHERE changetype IN ('I', 'U')),
    first AS (
        SELECT *, changedat + INTERVAL 60 DAY AS deadline FROM entry
        WHERE quantityreceived > 0 AND quantityreceived < quantity
        QUALIFY row_number() OVER (PARTITION BY purchaseorderitemid ORDER BY changedat, logid) = 1)
    SELECT purchaseorderitemid, changedat AS partial_at,
           CASE WHEN deadline <= (SELECT max(changedat) FROM purchaseorderitemslog) THEN EXISTS (
               FROM entry e WHERE e.purchaseorderitemid = f.purchaseorderitemid AND e.changedat <= deadline
               AND (e.changedat, e.logid) > (f.changedat, f.logid) AND e.quantityreceived >= e.quantity) END AS arrived,
           1 - quantityreceived / quantity AS missing_share
    FROM first f WHERE changedat >= TIMESTAMP '2025-01-01'"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_finalized_pattern_matches_link_baseline_and_ranks_link_feature_first(
    spark, generated_dir, tmp_path
):
    scores = (
        models.learn_finalized_pattern(spark, generated_dir, str(tmp_path / "report"))
        .toArrow()
        .to_pandas()
    )
    error_sql = "SELECT avg((is_finalized <> (onorderinventoryitemid IS NULL))::INT)"
    ((baseline_error,),) = to_tuples(
        run_duckdb(
            generated_dir,
            f"{error_sql} FROM ({LABELLED_LINES}) NATURAL JOIN purchaseorderitems",
        )
    )

    assert (
        scores.suspect == ((scores.probability >= 0.5) != scores.is_finalized)
    ).all()
    assert scores.suspect.mean() <= baseline_error + 0.005
    importances = to_keyed_dict(
        spark.read.parquet(str(tmp_path / "report")), "input", "importance"
    )
    assert max(importances, key=importances.get) == "is_linked"


def test_remainder_model_beats_missing_share_baseline_and_can_be_reloaded(
    spark, generated_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores_df = models.predict_remainder_arrival(spark, generated_dir, model_dir)
    probabilities = to_keyed_dict(scores_df, LINE_ID, "probability")

    holdout = run_duckdb(generated_dir, RECENT_PARTIAL_RECEIPTS).to_pandas().dropna()
    labels = holdout.arrived.astype(bool)
    assert area_under_curve(
        holdout[LINE_ID].map(probabilities), labels
    ) > area_under_curve(holdout.missing_share, labels)

    source = open_snapshot(spark, generated_dir)
    truncated_log_df = source.read(LINE_LOG).where("changedat < '2025-03-01'")
    examples_df = remainder_arrival.build_partial_receipt_examples(
        truncated_log_df, source.lines
    ).where("partial_at >= '2025-01-01'")
    point_in_time_scores = to_keyed_dict(
        remainder_arrival.score(examples_df, model_dir), LINE_ID, "probability"
    )
    assert (
        point_in_time_scores and point_in_time_scores.items() <= probabilities.items()
    )

    open_scores = to_keyed_dict(
        models.score_open_remainders(spark, generated_dir, model_dir),
        LINE_ID,
        "probability",
    )
    common_ids = open_scores.keys() & probabilities.keys()
    assert common_ids and all(
        open_scores[line_id] == probabilities[line_id] for line_id in common_ids
    )
    assert open_scores.keys().isdisjoint(
        values(source.lines.where("finalized = 1"), LINE_ID)
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_score_every_eligible_line(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    receipts_sql = f"SELECT * EXCLUDE (missing_share) FROM ({RECENT_PARTIAL_RECEIPTS})"
    sql_by_model = {
        models.learn_finalized_pattern: LABELLED_LINES,
        models.predict_remainder_arrival: receipts_sql,
    }
    for model, sql in sql_by_model.items():
        scores_df = model(spark, data_dir)
        assert_same_table(
            scores_df.drop("probability", "suspect"), run_duckdb(data_dir, sql)
        )
        assert all(
            0 <= probability <= 1 for probability in values(scores_df, "probability")
        )

    ranked_df = models.discover_unusual_line_states(spark, data_dir)
    assert values(ranked_df, "place") == list(
        range(1, run_duckdb(data_dir, "FROM purchaseorderitems").num_rows + 1)
    )
    assert values(ranked_df.where("is_candidate"), LINE_ID) == values(
        find_candidates(open_snapshot(spark, data_dir)), LINE_ID
    )


def test_conflicting_common_feature_values_rank_above_rare_value(spark, tmp_path):
    finalized_lines = [(line_id, 1, None, 1, 5, 5) for line_id in range(100)]
    open_lines = [(line_id, 1, line_id, 0, 5, 0) for line_id in range(100, 200)]
    finalized_unreceived_line = (200, 1, 200, 1, 5, 0)
    orphan_line = (201, None, None, 1, 5, 5)
    lines = [*finalized_lines, *open_lines, finalized_unreceived_line, orphan_line]
    tables = {
        ORDERS: [(1, "1", 0)],
        LINES: lines,
        INVENTORY: [(item_id, 5, 1) for item_id in range(100, 201)],
        LINE_LOG: [(line[0], "I", datetime(2025, 1, 1), *line) for line in lines],
    }
    ranked_rows = (
        models.discover_unusual_line_states(spark, write_tables(tmp_path, tables))
        .orderBy("place")
        .collect()
    )

    assert [(row[LINE_ID], row.lines_alike) for row in ranked_rows[:2]] == [
        (200, 1),
        (201, 1),
    ]
    assert ranked_rows[0].oddest_pair.startswith("flag=finalized & ")
    assert {row.history for row in ranked_rows} == {"agrees"}
