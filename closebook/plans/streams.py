"""Plans that backfill the streaming jobs by replaying the input tables. Each returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs.load import LINES_TABLE
from closebook.schemas import FACT
from closebook.sources.inputs import input_path
from closebook.sources.store import TableStore, open_store
from closebook.streaming import feeds
from closebook.streaming.commentary import DRAFT_VERDICTS
from closebook.streaming.corrections import RESTATED_PNL
from closebook.streaming.ledger import DAILY_QUALITY, RUNNING_VARIANCE
from closebook.streaming.overruns import OVERRUN_ALERTS
from closebook.streaming.runner import process_available_batches, replay_table


def _backfill(
    spark: SparkSession, data_dir: str, feed: Callable[..., feeds.Feed]
) -> TableStore:
    store = open_store(spark)
    stream, handler = feed(
        lambda table, schema: replay_table(spark, input_path(data_dir, table), schema),
        data_dir,
        store,
    )
    process_available_batches(stream, handler, store)
    return store


def stream_ledger_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load actuals into the fact table in micro-batches, deduplicating across batches."""
    return (
        _backfill(spark, data_dir, feeds.fact)
        .read(LINES_TABLE)
        .select(*FACT, "document_no", "entered_at")
    )


def stream_running_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cost center's monthly revenue and EBIT variance to budget as ledger lines arrive."""
    return _backfill(spark, data_dir, feeds.variance).read(RUNNING_VARIANCE)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the counts of duplicate and invalid lines per entry date as ledger lines arrive."""
    return _backfill(spark, data_dir, feeds.quality).read(DAILY_QUALITY)


def stream_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for cost centers whose spending in a cost group exceeds the monthly budget."""
    return _backfill(spark, data_dir, feeds.overruns).read(OVERRUN_ALERTS)


def stream_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the P&L for each micro-batch of ledger correction files and return original and restated amounts."""
    return _backfill(spark, data_dir, feeds.corrections).read(RESTATED_PNL)


def stream_commentary_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each draft as soon as both the draft and its payload have arrived."""
    return (
        _backfill(spark, data_dir, feeds.verdicts)
        .read(DRAFT_VERDICTS)
        .drop("written_at", "figures")
    )
