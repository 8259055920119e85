"""Test store versioning, drafts and table validation on load."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from closeout import rehearsals
from closeout.errors import CloseoutError
from closeout.jobs.compaction import compact
from closeout.jobs.runner import run
from closeout.schema import BIGINT, LINES, ORDERS, TEXT, SchemaError, declare_table
from closeout.sources.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from closeout.sources.store import Store, VersionConflictError, open_snapshot
from tests.support import shop
from tests.support.tables import (
    create_df,
    to_local_path,
    to_keyed_dict,
    to_arrow,
    to_tuples,
    values,
    write_tables,
)

NOTES_TABLE = declare_table("notes", id=BIGINT, note=TEXT)


def test_draft_is_not_visible_until_published(spark, store):
    draft = store.draft("empty-orders")
    draft.put(ORDERS, draft.base.orders.limit(0))
    assert open_snapshot(spark, store.root).orders.count() == 5
    draft.publish()
    assert open_snapshot(spark, store.root).orders.count() == 0


def test_publishing_stale_draft_raises_version_conflict(store):
    first_draft = store.draft("first")
    second_draft = store.draft("second")
    first_draft.publish()
    with pytest.raises(VersionConflictError):
        second_draft.publish()
    assert store.history() == [(1, "create"), (2, "first")]


def test_exactly_one_concurrent_writer_claims_path(store):
    num_writers = 8
    barrier = Barrier(num_writers)

    def claim_paths(writer_id):
        claimed = []
        for trial in range(10):
            barrier.wait()
            claimed.append(
                store.files.claim(f"{store.root}/races/{trial}/winner", str(writer_id))
            )
        return claimed

    with ThreadPoolExecutor(num_writers) as pool:
        trial_results = list(zip(*pool.map(claim_paths, range(num_writers))))
    for trial, claimed in enumerate(trial_results):
        assert claimed.count(True) == 1
        assert store.files.read_text(f"{store.root}/races/{trial}/winner") == str(
            claimed.index(True)
        )
    assert not list(to_local_path(store.root).rglob("_pending-*"))


def test_create_fails_if_store_exists(spark, store, shop_dir):
    with pytest.raises(VersionConflictError):
        Store.create(spark, store.root, shop_dir)


def test_latest_version_increments_on_each_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in range(18):
        assert store.latest_version() == version
        store.draft("step").publish()


def test_upsert_replaces_rows_by_key(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], [], [(2, None), (4, "d")]):
        draft = store.draft("note")
        draft.upsert(NOTES_TABLE, create_df(spark, NOTES_TABLE.schema, rows))
        draft.publish()
    assert to_keyed_dict(store.current().read(NOTES_TABLE), "id", "note") == {
        1: "a",
        2: None,
        3: "c",
        4: "d",
    }


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in ([(3, "c")], [(1, None), (1, None)], [(2, "b")]):
        draft = store.draft("note")
        draft.append(NOTES_TABLE, create_df(spark, NOTES_TABLE.schema, rows))
        draft.publish()
    compacted_df = compact(store, NOTES_TABLE.name).read(NOTES_TABLE)
    assert to_tuples(compacted_df) == [(1, None), (1, None), (2, "b"), (3, "c")]
    assert (
        len(compacted_df.inputFiles())
        == 1
        < len(store.version(3).read(NOTES_TABLE).inputFiles())
    )


@pytest.mark.parametrize(
    ("alter", "complaint"),
    [
        (
            lambda lines: lines.drop_columns("finalized"),
            "finalized should be int but is missing",
        ),
        (
            lambda lines: lines.set_column(
                4, "quantity", lines["quantity"].cast("double")
            ),
            "but is double",
        ),
    ],
)
def test_schema_mismatch_is_rejected(spark, tmp_path, alter, complaint):
    data_dir = write_tables(tmp_path, shop.TABLES)
    (file,) = (tmp_path / f"{LINES.name}.parquet").iterdir()
    pq.write_table(alter(to_arrow(LINES.schema, shop.TABLES[LINES])), file)
    for job in (rehearsals.load_and_validate_snapshot, rehearsals.finalize_run):
        with pytest.raises(SchemaError, match=complaint):
            job(spark, data_dir)


@pytest.mark.parametrize("key", [None, 10])
def test_validation_rejects_null_or_duplicate_primary_key(spark, tmp_path, key):
    data_dir = write_tables(
        tmp_path, {**shop.TABLES, ORDERS: [*shop.TABLES[ORDERS], (key, "x", 0)]}
    )
    with pytest.raises(SchemaError, match=ORDERS.name):
        rehearsals.load_and_validate_snapshot(spark, data_dir)


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(5))
    assert materialized.count == 5
    assert materialized.path.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_setting_on_cluster():
    def make_fake_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        shared_folder(make_fake_session({CHECKPOINT_SETTING: "hdfs:///checkpoints/"}))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(CloseoutError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_session({}))
