"""Batch handler that verifies drafts against their payloads, regardless of arrival order or delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, size, when

from closebook.operators.commentary import (
    verify_figures,
    with_allowed_values,
    with_figures,
)
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize
from closebook.sources.partitions import by_id_range
from closebook.sources.store import TableStore, list_partitions
from closebook.streaming.runner import BatchHandler

DRAFT_VERDICTS = "draft_verdicts"

_PAYLOAD_NUMBERS = "payload_numbers"
_DRAFT_COLUMNS = ("doc_id", "payload_id", "written_at", "figures")


def union_drafts_and_payloads(drafts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Union the two streams so that they share a single checkpoint. Only drafts have a `doc_id`."""
    return drafts.unionByName(payloads, allowMissingColumns=True)


def _compute_verdicts(drafts: DataFrame, payloads: DataFrame) -> DataFrame:
    has_payload = col("allowed").isNotNull()
    referenced_payloads = payloads.join(
        drafts.select("payload_id").distinct(), "payload_id", "left_semi"
    )
    return verify_figures(
        lookup_join(drafts, referenced_payloads, ["payload_id"])
    ).select(
        *_DRAFT_COLUMNS,
        when(~has_payload, "waiting")
        .when(col("passed"), "passed")
        .otherwise("rejected")
        .alias("status"),
        "numbers_found",
        when(has_payload, size("suspects")).cast("bigint").alias("suspect_count"),
        when(has_payload, greatest("written_at", "received_at")).alias("decided_at"),
    )


def _payload_partition() -> Column:
    return by_id_range("payload_id", ids_per_range=2**16)


def _verdict_partition() -> Column:
    """Partition waiting drafts by payload ID range. All others go to the null partition, which is never reread."""
    return when(col("status") == "waiting", _payload_partition())


def _pop_waiting_drafts(new_payloads: DataFrame, store: TableStore) -> DataFrame:
    """Remove the drafts waiting on `new_payloads` from the verdicts table and return them."""
    candidates = store.read(
        DRAFT_VERDICTS,
        list_partitions(new_payloads.dropna(subset="payload_id"), _payload_partition()),
    )
    matched = lookup_join(candidates, new_payloads, ["payload_id"], "left_semi")
    if partitions := list_partitions(matched, _payload_partition()):
        still_waiting = lookup_join(
            store.read(DRAFT_VERDICTS, partitions),
            new_payloads,
            ["payload_id"],
            "left_anti",
        )
        store.replace_partitions(
            DRAFT_VERDICTS, still_waiting, _verdict_partition(), partitions
        )
    return matched.select(*_DRAFT_COLUMNS)


def make_draft_verifier(store: TableStore) -> BatchHandler:
    """Return a batch handler that maintains one verdict per draft.

    A draft is stored as waiting, with its figures, until its payload arrives. Assumes exactly-once delivery of
    drafts and payloads.
    """

    def process_batch(batch: DataFrame) -> None:
        is_draft = col("doc_id").isNotNull()
        payloads = with_allowed_values(
            batch.filter(~is_draft).select("payload_id", "received_at", "content")
        )
        new_payloads = store.append(_PAYLOAD_NUMBERS, payloads, _payload_partition())
        drafts = with_figures(batch.filter(is_draft)).select(*_DRAFT_COLUMNS)
        if DRAFT_VERDICTS in store:
            drafts = drafts.union(_pop_waiting_drafts(new_payloads, store))
        drafts = materialize(drafts)
        stored_payloads = store.read(
            _PAYLOAD_NUMBERS, list_partitions(drafts, _payload_partition())
        )
        store.append(
            DRAFT_VERDICTS,
            _compute_verdicts(drafts, stored_payloads),
            _verdict_partition(),
        )

    return process_batch
