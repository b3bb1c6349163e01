"""Tests for streaming jobs, covering restarts, out-of-order data and batch retries."""

import time
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from closebook import schemas
from closebook.jobs.load import LINES_TABLE
from closebook.plans.streams import stream_extract_upsert
from closebook.sources.store import TableStore
from closebook.streaming import feeds
from closebook.streaming.commentary import DRAFT_VERDICTS
from closebook.streaming.corrections import RESTATED_PNL, LEDGER_ROW_COUNTS
from closebook.streaming.ledger import DAILY_QUALITY, RUNNING_VARIANCE
from closebook.streaming.overruns import OVERRUN_ALERTS
from closebook.streaming.runner import (
    process_available_batches,
    read_parquet_stream,
    replay_table,
    start,
)
from tests.support import small_books
from tests.support.tables import (
    sort_rows,
    collect_sorted_rows,
    run_sql,
    unreadable,
    write_table,
)


class CrashAfterCommitStore(TableStore):
    """Simulate a crash after the store commits but before Spark checkpoints the batch as complete."""

    def _commit(self, series):
        super()._commit(series)
        raise RuntimeError("stopped")


class CrashBeforeCommitStore(TableStore):
    """Simulate a crash after a batch's files are written but before they are committed."""

    def _commit(self, series):
        raise RuntimeError("stopped")


@pytest.fixture
def deliver(tmp_path):
    file_counter = count()
    return lambda table, rows: write_table(
        tmp_path / "inbox" / table / f"{next(file_counter)}.parquet", table, rows
    )


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Provide a runner that starts a job as a new process would, processes available data and returns its store."""

    def run_job(feed, store_class=TableStore):
        def read_stream(table, schema):
            return read_parquet_stream(spark, str(tmp_path / "inbox" / table), schema)

        store = store_class(spark, str(tmp_path / "store"))
        process_available_batches(*feed(read_stream, small_dir, store), store)
        return store

    return run_job


@pytest.mark.parametrize(
    "failing_store", [CrashBeforeCommitStore, CrashAfterCommitStore]
)
def test_batch_is_applied_exactly_once_after_crash(deliver, run, failing_store):
    deliver("gl_raw", small_books.LEDGER[::2])
    with pytest.raises(StreamingQueryException, match="stopped"):
        run(feeds.quality, failing_store)
    deliver("gl_raw", small_books.LEDGER[1::2])
    store = run(feeds.quality)
    assert collect_sorted_rows(store.read(DAILY_QUALITY)) == [
        (small_books.ENTERED_AT.date(), 11, 2, 0, 0, 1, 1, 0)
    ]
    assert store.read(LINES_TABLE).count() == 9


@pytest.mark.parametrize(
    "failing_store", [CrashBeforeCommitStore, CrashAfterCommitStore]
)
def test_variance_restart_is_idempotent_and_skips_unaffected_months(
    deliver, run, failing_store
):
    deliver("gl_raw", small_books.LEDGER[::2])
    store = run(feeds.variance)
    deliver("gl_raw", small_books.LEDGER[1::2])
    with unreadable(store.read(RUNNING_VARIANCE, ["2026-08"])), unreadable(
        store.read(LINES_TABLE, ["2026-08"])
    ):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run(feeds.variance, failing_store)
        store = run(feeds.variance)
    assert collect_sorted_rows(
        store.read(RUNNING_VARIANCE).filter("cost_center = 'ST-01'"),
        "period",
        "lines",
        "ebit_var",
    ) == [
        ("2026-08", 1, 1_550_000_000),
        ("2026-09", 4, -650_000_000),
    ]


@pytest.mark.parametrize(
    "failing_store", [CrashBeforeCommitStore, CrashAfterCommitStore]
)
def test_correction_restart_is_idempotent_and_skips_unaffected_partitions(
    deliver, run, failing_store
):
    def deliver_csv(file_id, *rows):
        content = "\n".join(
            ",".join(map(str, row)) for row in [schemas.RAW_LEDGER, *rows]
        )
        deliver(
            "csv_files",
            [(file_id, "name", "ledger", datetime(2026, 10, file_id), content)],
        )

    high_id = 5_000_000
    october_fields = ("D", "2026-10-01", "HQ", "Rent", 7, "memo", datetime(2026, 10, 2))
    deliver_csv(1, (high_id, *october_fields), (2, *october_fields))
    store = run(feeds.corrections)
    deliver_csv(2, (high_id, *october_fields[:4], 20, *october_fields[5:]))
    with unreadable(store.read("ledger", [0])), unreadable(
        store.read(LEDGER_ROW_COUNTS, ["2026-09"])
    ):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run(feeds.corrections, failing_store)
        store = run(feeds.corrections)
    changed_df = store.read(RESTATED_PNL).filter(
        "restatement != 0 OR rows_after != rows_before"
    )
    assert collect_sorted_rows(changed_df) == [
        ("2026-10", "Store Opex", 0, 2, 0, 27, 27)
    ]


def test_late_arriving_lines_backdate_and_retract_alert(deliver, run):
    def post_and_get_alerts(day, amount_millions):
        line = (
            day,
            "D",
            "2026-09-01",
            "ST-01",
            "Rent",
            f"{amount_millions}000000",
            None,
            datetime(2026, 9, day),
        )
        deliver("gl_raw", [line])
        return collect_sorted_rows(
            run(feeds.overruns).read(OVERRUN_ALERTS),
            "first_over_at",
            "spend_then",
            "still_over",
        )

    assert post_and_get_alerts(20, 501) == [(datetime(2026, 9, 20), 501_000_000, True)]
    assert post_and_get_alerts(10, 600) == [(datetime(2026, 9, 10), 600_000_000, True)]
    assert post_and_get_alerts(25, -700) == [
        (datetime(2026, 9, 10), 600_000_000, False)
    ]
    assert post_and_get_alerts(6, -100) == [
        (datetime(2026, 9, 20), 1_001_000_000, False)
    ]
    assert post_and_get_alerts(5, -501) == []


def test_draft_waits_for_payload_and_existing_verdicts_are_not_reread(
    spark, tmp_path, deliver, run
):
    written_at = datetime(2026, 10, 1)
    received_at = datetime(2027, 3, 1)
    deliver("payload_files", [])
    deliver(
        "commentaries",
        [
            (1, 7, written_at, "đạt 72"),
            (2, 7, written_at, "đạt 73"),
            (3, None, written_at, "đạt 72"),
        ],
    )
    assert (
        collect_sorted_rows(run(feeds.verdicts).read(DRAFT_VERDICTS), "status")
        == [("waiting",)] * 3
    )
    deliver("payload_files", [(7, "unit", received_at, '{"var_m": -72}')])
    verdicts = collect_sorted_rows(
        run(feeds.verdicts).read(DRAFT_VERDICTS), "doc_id", "status", "decided_at"
    )
    assert verdicts == [
        (1, "passed", received_at),
        (2, "rejected", received_at),
        (3, "waiting", None),
    ]

    deliver("commentaries", [(4, 7, written_at, "đạt 72")])
    with unreadable(TableStore(spark, str(tmp_path / "store")).read(DRAFT_VERDICTS)):
        store = run(feeds.verdicts)
    assert collect_sorted_rows(
        store.read(DRAFT_VERDICTS), "doc_id", "status", "decided_at"
    ) == [*verdicts, (4, "passed", received_at)]


def test_replay_emits_each_row_once_across_batches(spark, small_dir, tmp_path):
    batches = []
    stream = replay_table(
        spark, f"{small_dir}/gl_raw.parquet", schemas.RAW_LEDGER, batches=3
    )
    process_available_batches(
        stream,
        lambda batch_df: batches.append(collect_sorted_rows(batch_df)),
        TableStore(spark, str(tmp_path)),
    )
    assert len(batches) == 3
    assert sort_rows(row for batch in batches for row in batch) == small_books.LEDGER


def test_running_stream_processes_new_files(spark, deliver, tmp_path):
    batch_sizes = []
    deliver("gl_raw", small_books.LEDGER[:4])
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox" / "gl_raw"), schemas.RAW_LEDGER
    )
    store = TableStore(spark, str(tmp_path / "store"))
    query = start(
        stream,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        store,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "later.parquet", "gl_raw", small_books.LEDGER[4:])
        (tmp_path / "later.parquet").rename(
            tmp_path / "inbox" / "gl_raw" / "later.parquet"
        )
        deadline = time.monotonic() + 60
        while len(batch_sizes) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [4, 7]


def test_empty_input_directory_produces_empty_tables(run, tmp_path):
    (tmp_path / "inbox" / "gl_raw").mkdir(parents=True)
    assert run(feeds.overruns).read(OVERRUN_ALERTS).isEmpty()


def test_restated_pnl_matches_full_reload_of_corrected_ledger(spark, messy_dir):
    def compute_pnl(**table_overrides):
        pnl_lines = run_sql("fact_incremental_load", messy_dir, **table_overrides)
        return {
            row[:2]: row[2:]
            for row in collect_sorted_rows(
                pnl_lines, "period", "pnl_group", "rows_after", "amount_after"
            )
        }

    before = compute_pnl()
    after = compute_pnl(
        gl_raw=run_sql("ledger_upsert", messy_dir).select(list(schemas.RAW_LEDGER))
    )
    expected = []
    for key in {*before, *after}:
        (old_count, old_amount), (new_count, new_amount) = before.get(
            key, (0, 0)
        ), after.get(key, (0, 0))
        expected.append(
            (
                *key,
                old_count,
                new_count,
                old_amount,
                new_amount,
                new_amount - old_amount,
            )
        )
    assert before != after
    assert collect_sorted_rows(stream_extract_upsert(spark, messy_dir)) == sort_rows(
        expected
    )
