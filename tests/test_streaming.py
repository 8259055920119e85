"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from closeout import streaming
from closeout.plain_sql import get_query_sql
from closeout.schema import CORE_TABLES, INVENTORY_LOG, LEDGER, LINE_LOG, RUN_LOG_LINES
from closeout.sources.store import Store
from closeout.streaming.inventory_feed import (
    ContinuousFinalizationJob,
    OverduePlaceholdersJob,
)
from closeout.streaming.ledger_feed import ReceiptStatusJob, ReceivingSessionsJob
from closeout.streaming.line_feed import (
    OrderCountersJob,
    PrematureFinalizationAlertsJob,
)
from closeout.streaming.run_log_feed import RunActivityJob
from tests.support import awkward, shop
from tests.support.background import cases_together
from tests.support.tables import (
    assert_same_table,
    append_file,
    append_partitioned,
    run_duckdb,
    to_local_path,
    to_arrow,
    to_tuples,
    write_tables,
)

STREAMING_JOBS = {
    ContinuousFinalizationJob: streaming.stream_finalize_placeholders,
    OrderCountersJob: streaming.stream_order_counters,
    OverduePlaceholdersJob: streaming.stream_overdue_placeholders,
    PrematureFinalizationAlertsJob: streaming.stream_premature_finalization_alerts,
    ReceiptStatusJob: streaming.stream_receipt_status,
    ReceivingSessionsJob: streaming.stream_receiving_sessions,
    RunActivityJob: streaming.stream_run_activity,
}
START_TIME = datetime(2025, 6, 2, 8)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.name)
@cases_together
def test_partitioned_stream_matches_batch_result_after_failure_and_replay(
    spark, tmp_path_factory, job
):
    class FailBeforeCheckpointJob(job):
        def commit(self, batch):
            super().commit(batch)
            raise ConnectionError("the cluster went away")

    def append_chunk(chunk_index):
        arrow_table = to_arrow(job.feed.schema, tables[job.feed][chunk_index::3])
        partition_column = next(
            (
                name
                for name in ("changetype", "transactiontype")
                if name in job.feed.columns
            ),
            "part",
        )
        append_partitioned(
            data_dir,
            job.feed.name,
            arrow_table.append_column("part", [[chunk_index] * len(arrow_table)]),
            partition_column,
        )

    tmp_path = tmp_path_factory.mktemp(job.name)
    tables = awkward.tables(seed=11)
    data_dir = str(tmp_path / "data")
    for table in CORE_TABLES:
        append_file(data_dir, table, tables[table])
    store = Store.create(spark, str(tmp_path / "store"), data_dir)
    append_chunk(0)
    job(store, data_dir).catch_up()

    append_chunk(1)
    with pytest.raises(StreamingQueryException, match="went away"):
        FailBeforeCheckpointJob(store, data_dir).catch_up()

    append_chunk(2)
    unpartitioned_dir = write_tables(tmp_path / "flat", tables)
    assert_same_table(
        job(store, data_dir).catch_up(),
        run_duckdb(unpartitioned_dir, get_query_sql(STREAMING_JOBS[job])),
    )


@contextmanager
def unreadable(files):
    """Temporarily zero out the row data in Parquet files, keeping the footers and their min/max column statistics."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, data in original_contents.items():
        footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(data[:4] + bytes(footer_offset - 4) + data[footer_offset:])
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


def make_feed_row(feed, index):
    """Build a synthetic feed row whose IDs and timestamps increase with `index`."""
    event_time = START_TIME + timedelta(days=index)
    return {
        LEDGER: (index, "RECEIVE", event_time, event_time, None, index, index, 2),
        LINE_LOG: (index, "U", event_time, index, index, None, 1, 5, 2),
        INVENTORY_LOG: (index, "U", event_time, index, 0 if index % 100 < 30 else 5, 1),
        RUN_LOG_LINES: (
            f"ws/logs/{event_time:%Y-%m-%d}.txt",
            1,
            f"[{event_time}] SUCCESS: Finalized PO Item {index}",
        ),
    }[feed]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.name)
@cases_together
def test_small_batch_skips_unaffected_state_files(spark, tmp_path_factory, job):
    tmp_path = tmp_path_factory.mktemp(job.name)
    historical_rows, new_rows = (
        [make_feed_row(job.feed, index) for index in indices]
        for indices in (range(1, 500), (900, 950))
    )
    data_dir = write_tables(
        tmp_path / "data", {**shop.TABLES, job.feed: historical_rows}
    )
    store = Store.create(spark, str(tmp_path / "store"), data_dir)
    job(store, data_dir).catch_up()

    append_file(data_dir, job.feed, new_rows)
    with unreadable(to_local_path(store.root).glob("drafts/*/*/part-*.parquet")):
        result_df = job(store, data_dir).catch_up()
    assert_same_table(
        result_df, run_duckdb(data_dir, get_query_sql(STREAMING_JOBS[job]))
    )


def run_streaming_job(spark, tmp_path, job, *batches):
    """Run the job after appending each input batch and return the sorted result of each run."""
    results = []
    for rows in batches:
        append_file(tmp_path / "data", job.feed, rows)
        results.append(
            sorted(
                to_tuples(
                    job(
                        Store(spark, str(tmp_path / "store")), str(tmp_path / "data")
                    ).catch_up()
                )
            )
        )
    return results


def test_late_receipt_merges_two_sessions(spark, tmp_path):
    def at_minute(minutes):
        return START_TIME + timedelta(minutes=minutes)

    def make_receipt(minutes):
        return (minutes, "RECEIVE", at_minute(minutes), at_minute(0), None, 1, 7, 2)

    separate_sessions, merged_sessions = run_streaming_job(
        spark,
        tmp_path,
        ReceivingSessionsJob,
        list(map(make_receipt, (5, 65, 90, 121))),
        [make_receipt(35)],
    )
    assert separate_sessions == [
        (1, at_minute(5), at_minute(5), 1, 1, 2),
        (1, at_minute(65), at_minute(90), 2, 1, 4),
        (1, at_minute(121), at_minute(121), 1, 1, 2),
    ]
    assert merged_sessions == [
        (1, at_minute(5), at_minute(90), 4, 1, 8),
        (1, at_minute(121), at_minute(121), 1, 1, 2),
    ]


def test_placeholder_becomes_overdue_by_event_time_and_late_delete_retracts_it(
    spark, tmp_path
):
    deadline = START_TIME + timedelta(days=7)
    results = run_streaming_job(
        spark,
        tmp_path,
        OverduePlaceholdersJob,
        [(1, "U", START_TIME, 50, 0, 1), (2, "I", deadline, 60, 5, 0)],
        [(3, "U", deadline + timedelta(microseconds=10), 60, 4, 0)],
        [(4, "D", deadline, 50, 0, 1)],
    )
    assert results == [[], [(50, START_TIME, None)], []]


def test_order_counters_track_reassigned_line_and_ignore_stale_update(spark, tmp_path):
    def make_log_entry(log_id, hours, order_id):
        return (
            log_id,
            "U",
            START_TIME + timedelta(hours=hours),
            7,
            order_id,
            None,
            0,
            5,
            5,
        )

    results = run_streaming_job(
        spark,
        tmp_path,
        OrderCountersJob,
        [make_log_entry(1, 0, 1)],
        [make_log_entry(2, 2, 2)],
        [make_log_entry(3, 1, 1)],
    )
    assert results == [[(1, 1, 0, 1)], [(2, 1, 0, 1)], [(2, 1, 0, 1)]]


def test_concurrent_streams_share_store(spark, awkward_dir):
    store = Store.scratch(spark)
    jobs = [
        job(store, awkward_dir)
        for job in (OrderCountersJob, PrematureFinalizationAlertsJob)
    ]
    for query in [job.start() for job in jobs]:
        query.awaitTermination()
    for job in jobs:
        assert_same_table(
            job.result(),
            run_duckdb(awkward_dir, get_query_sql(STREAMING_JOBS[type(job)])),
        )
