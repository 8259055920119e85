"""Test the text log readers and their downstream jobs. The log lines here are synthetic."""

from datetime import datetime

import pytest

from closeout import reports
from closeout.jobs.backfill import backfill
from closeout.jobs.log_ingest import ingest_logs
from closeout.jobs.runner import run
from closeout.plans.finalization import AnyReceiptRule, PlaceholderRule
from closeout.schema import ITEM_ID, LINE_ID, LINE_LOG, RUN_LOG_LINES
from closeout.sources.run_log import read_run_logs
from closeout.sources.store import Store, open_snapshot
from closeout.sources.text_files import read_lines
from tests.support import shop
from tests.support.settings import settings
from tests.support.tables import (
    append_file,
    create_df,
    to_keyed_dict,
    to_tuples,
    values,
    write_tables,
)


@pytest.mark.parametrize("path", ["", "ws 1+2/big.txt"])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, path):
    input_lines = [
        f"line {line_number} №" if line_number % 7 else ""
        for line_number in range(3000)
    ]
    (tmp_path / "ws 1+2").mkdir()
    (tmp_path / "ws 1+2" / "big.txt").write_text(
        "\r\n".join(input_lines), encoding="utf-8", newline=""
    )
    file_name = "big.txt" if path else "ws 1+2/big.txt"
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = sorted(to_tuples(read_lines(spark, str(tmp_path / path))))
    assert actual == [
        (file_name, line_number, text)
        for line_number, text in enumerate(input_lines, start=1)
    ]


def test_log_reports_parse_generated_run_logs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", shop.TABLES)
    store = Store.create(spark, str(tmp_path / "store"), data_dir)
    for rule in (
        PlaceholderRule(dry_run=True),
        AnyReceiptRule(),
        PlaceholderRule(),
        PlaceholderRule(),
    ):
        run(store, rule)
    append_file(
        data_dir, RUN_LOG_LINES, to_tuples(read_run_logs(spark, f"{store.root}/logs"))
    )

    history_df = reports.run_history(spark, store.root).orderBy("logfile")
    assert to_tuples(
        history_df.select("found_count", "processed_count", "skipped_count", "outcome")
    ) == [
        (8, 0, 0, "dry_run"),
        (9, 6, 3, "committed"),
        (3, 3, 0, "committed"),
        (0, 0, 0, "empty"),
    ]
    assert to_keyed_dict(
        reports.logged_nonzero_deletions(spark, store.root), ITEM_ID, "lost_quantity"
    ) == {104: 26, 115: 2}
    assert (
        values(reports.verify_logged_runs(spark, store.root), "verdict") == ["OK"] * 9
    )
    assert to_tuples(
        reports.preview_versus_live(spark, store.root).drop("logfile")
    ) == [(8, 7, 0, 1, 0)]


def test_full_plan_is_recoverable_from_scratch_run_log(spark, tmp_path):
    data_dir = write_tables(tmp_path, shop.TABLES)
    store = Store.scratch(spark, data_dir)
    run(store, PlaceholderRule())
    append_file(
        data_dir, RUN_LOG_LINES, to_tuples(read_run_logs(spark, f"{store.root}/logs"))
    )
    history_df = reports.run_history(spark, data_dir)
    assert to_keyed_dict(history_df, "outcome", "found_count", "processed_count") == {
        "committed": (8, 8)
    }
    deletion_counts = to_keyed_dict(
        reports.deleted_ids_from_logs(spark, data_dir), ITEM_ID, "deletion_count"
    )
    assert deletion_counts == {
        **dict.fromkeys([101, 102, 103, 106, 113, 114], 1),
        111: 2,
    }


def test_ingest_deduplicates_and_late_line_updates_subsequent_timestamps(spark):
    def ingest(*lines):
        ingested_df = ingest_logs(store, create_df(spark, RUN_LOG_LINES.schema, lines))
        return sorted(to_tuples(ingested_df.select("logfile", "lineno", "logged_at")))

    store = Store.scratch(spark)
    ten_am = datetime(2025, 1, 1, 10)
    eleven_am = datetime(2025, 1, 1, 11)
    initial_lines = [
        ("a", 1, f"[{ten_am}] start"),
        ("a", 3, "goes on"),
        ("b", 1, "no time"),
    ]
    assert (
        ingest(*initial_lines)
        == ingest(*initial_lines)
        == [("a", 1, ten_am), ("a", 3, ten_am), ("b", 1, None)]
    )
    assert store.latest_version() == 1

    late_line = ("a", 2, f"[{eleven_am}] late")
    assert ingest(late_line, late_line, initial_lines[0]) == [
        ("a", 1, ten_am),
        ("a", 2, eleven_am),
        ("a", 3, eleven_am),
        ("b", 1, None),
    ]


def test_backfill_appends_to_copy_and_is_idempotent(spark, awkward_dir):
    source = open_snapshot(spark, awkward_dir)
    store = Store.scratch(spark)
    first_result, second_result = (
        backfill(store, source.read(LINE_LOG), source.read(RUN_LOG_LINES))
        for _ in range(2)
    )

    new_ids = to_keyed_dict(first_result.rows, "logid", LINE_ID)
    assert min(new_ids) > max(values(source.read(LINE_LOG), "logid"))
    assert (second_result.count, store.latest_version()) == (0, 1)
    assert store.current().read(LINE_LOG).count() == source.read(
        LINE_LOG
    ).count() + len(new_ids)
