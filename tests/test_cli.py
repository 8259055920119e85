"""End-to-end CLI tests, from initializing a store to restoring an earlier version."""

import re
from io import StringIO
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from closeout.cli import main
from closeout.schema import FINALIZED_COUNTER, LINE_ID, ORDER_ID
from tests.support import shop
from tests.support.tables import collect_tables, to_keyed_dict, to_tuples, values


@pytest.fixture
def closeout(spark, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its output."""

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_dry_run_plan_can_be_approved_and_reverted(closeout, shop_dir, tmp_path):
    closeout("init", tmp_path, shop_dir)
    preview = closeout("finalize", tmp_path, "--dry-run", "--limit", 3)
    assert "Total items found: 3" in preview and "Published version: none" in preview
    assert "PO# 0000010: 3 items" in preview

    assert "Verified: 3" in closeout(
        "finalize-approved", tmp_path, "--plan", re.search("Plan: (.*)", preview)[1]
    )
    assert re.search(
        r"finalized_lines *\|3 *\|6 *\|3", closeout("diff", tmp_path, 1, 2)
    )
    assert "has no version 9" in closeout("restore-version", tmp_path, 9, status=1)
    closeout("restore-version", tmp_path, 1)
    assert (
        closeout("versions", tmp_path)
        == "1 create\n2 finalization\n3 restore-version-1\n"
    )
    assert {"dry_run", "committed"} <= set(
        re.findall(r"\w+", closeout("runs", tmp_path))
    )


@pytest.mark.parametrize(("answer", "version"), [("yes", 1), ("YES", 2)])
def test_live_run_requires_confirmation(closeout, store, monkeypatch, answer, version):
    monkeypatch.setattr("builtins.input", lambda prompt: answer)
    closeout("remediate", store.root, "--line", 10)
    assert store.latest_version() == version


def test_non_interactive_run_requires_no_confirm_flag(closeout, store, monkeypatch):
    monkeypatch.setattr("sys.stdin", StringIO())
    assert "--no-confirm" in closeout("recount", store.root, status=1)
    assert store.latest_version() == 1


def test_receipt_rule_options(closeout, store):
    assert "goes with" in closeout(
        "finalize", store.root, "--include-partial", status=1
    )
    closeout(
        "finalize",
        store.root,
        "--rule",
        "full-receipt",
        "--include-partial",
        "--order",
        40,
        "--no-confirm",
    )
    assert to_keyed_dict(store.current().orders, ORDER_ID, FINALIZED_COUNTER) == {
        10: 0,
        20: None,
        30: 5,
        40: 2,
        50: 0,
    }


def test_backup_and_restore(closeout, store, tmp_path):
    backup_path = closeout("backup", store.root, "--to", tmp_path / "backups").strip()
    closeout("recount", store.root, "--no-confirm", "--audit")
    assert "No such file" in closeout(
        "restore", store.root, "--backup", tmp_path / "none.sql", status=1
    )
    preview = closeout("restore", store.root, "--backup", backup_path, "--dry-run")
    assert "purchaseorderitems: 16 rows" in preview and re.search(
        r"purchaseorders\|updated\| +2", preview
    )
    assert store.latest_version() == 2
    closeout("restore", store.root, "--backup", backup_path, "--no-confirm")
    assert collect_tables(store.current()) == collect_tables(store.version(1))


def test_run_requires_store(closeout, shop_dir):
    paths_before = set(Path(shop_dir).iterdir())
    assert "is not a store" in closeout("finalize", shop_dir, "--no-confirm", status=1)
    assert set(Path(shop_dir).iterdir()) == paths_before


def test_missing_table_error_includes_table_name(closeout, tmp_path):
    assert "No table purchaseorderitems" in closeout(
        "report", tmp_path, "dangling_links", status=1
    )


def test_reports_accept_arguments_and_write_full_results(
    spark, closeout, shop_dir, tmp_path
):
    assert "'width'" in closeout(
        "report", shop_dir, "top_orders_affected", "--set", "width=1", status=1
    )
    closeout(
        "report",
        shop_dir,
        "top_orders_affected",
        "--set",
        "size=1",
        "--out",
        tmp_path / "top",
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, 20, "0000020", None, 3)
    ]
    closeout(
        "report",
        shop_dir,
        "finalize_candidates",
        "--rows",
        1,
        "--out",
        tmp_path / "all",
    )
    assert values(spark.read.parquet(str(tmp_path / "all")), LINE_ID) == shop.CANDIDATES


def test_verify_filters_by_line_and_order(closeout, shop_dir):
    assert closeout("verify", shop_dir, "--line", 7).count("DELETED") == 1
    output = closeout("verify", shop_dir, "--order", 30)
    assert output.count("FINALIZED") == 5 and "COUNT MISMATCH" in output


def test_table_command_shows_stream_output(closeout, awkward_dir, tmp_path):
    closeout("stream", tmp_path, awkward_dir, "--job", "premature-finalization-alerts")
    assert "remaining" in closeout("table", tmp_path, "premature_finalizations")
    assert "premature_finalizations" in closeout("table", tmp_path, "alerts", status=1)


def test_sql_binds_parameters_and_reads_any_version(spark, closeout, store, tmp_path):
    def run_query(output_name, sql, *options):
        closeout("sql", store.root, sql, "--out", tmp_path / output_name, *options)
        return to_tuples(spark.read.parquet(str(tmp_path / output_name)))

    closeout("recount", store.root, "--no-confirm")
    query = "SELECT sum(numberoffinalizeditems) AS n, '{x}' AS text FROM purchaseorders WHERE ponumber = :number;"
    assert run_query("now", query, "--set", "number='0000030'") == [(3, "{x}")]
    assert run_query("then", query, "--set", "number='0000030'", "--version", 1) == [
        (5, "{x}")
    ]
    assert run_query("hostile", query, "--set", "number=x' OR 'a' = 'a") == [
        (None, "{x}")
    ]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "sql",
    ["DROP TABLE purchaseorders", "SELECT 1); DELETE FROM inventoryitems; (SELECT 1"],
)
def test_sql_rejects_non_query_statements(closeout, shop_dir, sql):
    with pytest.raises(ParseException):
        closeout("sql", shop_dir, sql)
