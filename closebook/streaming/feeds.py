"""Streaming job definitions, each pairing a source stream with a batch handler.

Each takes a function that opens a table as a stream, the directory of static input tables, and the output
store. It returns the stream and the handler to pass to `start` or `process_available_batches`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from closebook.operators.cleaning import parse_budget_cells
from closebook.operators.facts import build_budget_fact
from closebook.schemas import COMMENTARIES, CSV_FILES, PAYLOAD_FILES, RAW_LEDGER, Schema
from closebook.sources.inputs import read_input, read_inputs
from closebook.sources.store import TableStore
from closebook.streaming.commentary import (
    make_draft_verifier,
    union_drafts_and_payloads,
)
from closebook.streaming.corrections import make_correction_applier
from closebook.streaming.ledger import (
    make_fact_loader,
    make_quality_monitor,
    make_variance_tracker,
)
from closebook.streaming.overruns import make_overrun_monitor
from closebook.streaming.runner import BatchHandler

StreamOpener = Callable[[str, Schema], DataFrame]
Feed = tuple[DataFrame, BatchHandler]


def _load_budget_and_chart(
    input_dir: str, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    budget, chart = read_inputs(
        store.spark, input_dir, "budget_wide", "chart_of_accounts"
    )
    return build_budget_fact(parse_budget_cells(budget), chart), chart


def fact(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that loads ledger rows into the Actual fact table."""
    return arriving("gl_raw", RAW_LEDGER), make_fact_loader(
        read_input(store.spark, input_dir, "chart_of_accounts"), store
    )


def variance(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that aggregates ledger rows into running revenue and EBIT against budget."""
    return arriving("gl_raw", RAW_LEDGER), make_variance_tracker(
        *_load_budget_and_chart(input_dir, store), store
    )


def quality(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that counts data quality issues in ledger rows per day."""
    chart = read_input(store.spark, input_dir, "chart_of_accounts")
    return arriving("gl_raw", RAW_LEDGER), make_quality_monitor(chart, store)


def overruns(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that generates budget overrun alerts from ledger rows."""
    return arriving("gl_raw", RAW_LEDGER), make_overrun_monitor(
        *_load_budget_and_chart(input_dir, store), store
    )


def corrections(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that applies CSV correction files to the stored ledger and restates the P&L."""
    ledger, chart = read_inputs(store.spark, input_dir, "gl_raw", "chart_of_accounts")
    return arriving("csv_files", CSV_FILES), make_correction_applier(
        ledger, chart, store
    )


def verdicts(arriving: StreamOpener, input_dir: str, store: TableStore) -> Feed:
    """Build the feed that verifies drafts against their payloads. No static table is needed."""
    stream = union_drafts_and_payloads(
        arriving("commentaries", COMMENTARIES), arriving("payload_files", PAYLOAD_FILES)
    )
    return stream, make_draft_verifier(store)


FEEDS = {
    feed.__name__: feed
    for feed in (fact, variance, quality, overruns, corrections, verdicts)
}
