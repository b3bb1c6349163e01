"""The month-end close: load, check, analyse, export and verify. Each stage can also be run on its own."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from closebook.functions.periods import year_of
from closebook.jobs.load import CHECKPOINT_TABLE, WAREHOUSE_INPUTS, load_warehouse
from closebook.operators.bridge import sales_bridge
from closebook.operators.commentary import verify_commentaries
from closebook.operators.facts import drop_null_periods, filter_fact
from closebook.operators.payloads import build_payloads, flatten_payloads
from closebook.operators.quality import run_warehouse_checks
from closebook.operators.report import build_variance_report
from closebook.scaling.frames import combine_single_rows
from closebook.schemas import Schema, conform_to_schema
from closebook.sources.inputs import input_versions, read_inputs
from closebook.sources.payloads import PAYLOADS, write_payloads
from closebook.sources.store import TableStore
from closebook.sources.warehouse import FACT_TABLE

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
VARIANCE_REPORT = "variance_report"
VERDICTS = "commentary_verdicts"

SALES_INPUTS = ("actual_drivers", "budget_drivers")
COMMENTARY_INPUTS = ("commentaries", "payload_files")

CLOSE_SUMMARY: Schema = {
    "period": "string",
    "actual_rows": "bigint",
    "duplicates_removed": "bigint",
    "checks_failed": "int",
    "report_rows": "bigint",
    "revenue_actual_m": "bigint",
    "revenue_var_m": "bigint",
    "ebit_actual_m": "bigint",
    "ebit_var_m": "bigint",
    "volume_effect_m": "bigint",
    "price_effect_m": "bigint",
    "worst_store": "string",
    "commentaries_checked": "bigint",
    "commentaries_rejected": "bigint",
    "released": "boolean",
}


def check_warehouse(
    input_dir: str,
    store: TableStore,
    close_period: str,
    control_total: int | None = None,
) -> DataFrame:
    """Run all six quality checks on the fact table, then write and return the report.

    Pass the report to `enforce_checks` to raise on failures. Without the sender's `control_total`, the
    expected row count is recomputed from the ledger.
    """
    ledger, sales = read_inputs(store.spark, input_dir, "gl_raw", "actual_drivers")
    control = ledger if control_total is None else control_total
    with store.transaction():
        store.write(
            QUALITY_REPORT,
            run_warehouse_checks(
                store.read(FACT_TABLE), control, sales, year_of(close_period)
            ),
        )
    return store.read(QUALITY_REPORT)


def publish_if_checks_pass(store: TableStore, period: str) -> None:
    """Publish the store if every check in its quality report passed; otherwise log the failed checks."""
    failed_checks = [
        row.check_name
        for row in store.read(QUALITY_REPORT).filter("NOT passed").collect()
    ]
    if failed_checks:
        log.warning(
            "close %s is not published; failed checks: %s",
            period,
            ", ".join(failed_checks),
        )
    else:
        store.publish()


def analyse_period(input_dir: str, store: TableStore, period: str) -> DataFrame:
    """Write the variance report for one warehouse period. The price/volume bridge uses the sales inputs."""
    actual, budget = read_inputs(store.spark, input_dir, *SALES_INPUTS)
    with store.transaction():
        report = build_variance_report(
            store.read(FACT_TABLE), store.read("dim_costcenter"), actual, budget, period
        )
        store.write(VARIANCE_REPORT, report)
    return store.read(VARIANCE_REPORT)


def export_payloads(input_dir: str, store: TableStore) -> DataFrame:
    """Write one JSON payload per warehouse period and return the stored payloads."""
    effects = sales_bridge(*read_inputs(store.spark, input_dir, *SALES_INPUTS))
    with store.transaction():
        write_payloads(
            build_payloads(drop_null_periods(store.read(FACT_TABLE)), effects), store
        )
    return store.read(PAYLOADS)


def verify_drafts(
    commentaries: DataFrame, payloads: DataFrame, store: TableStore
) -> DataFrame:
    """Validate each commentary against its payload and write the results."""
    return store.write(
        VERDICTS, verify_commentaries(commentaries, payloads).drop("text", "written_at")
    )


def _build_close_summary(store: TableStore, period: str) -> DataFrame:
    summary = combine_single_rows(
        store.read(CHECKPOINT_TABLE).select("actual_rows", "duplicates_removed"),
        store.read(QUALITY_REPORT).selectExpr(
            "count_if(NOT passed) AS checks_failed", "every(passed) AS released"
        ),
        store.read(VARIANCE_REPORT).selectExpr("count(*) AS report_rows"),
        flatten_payloads(filter_fact(store.read(PAYLOADS), period)),
        store.read(VERDICTS).selectExpr(
            "count(*) AS commentaries_checked",
            "count_if(NOT passed) AS commentaries_rejected",
        ),
    )
    return conform_to_schema(
        summary.withColumn("worst_store", get("top_store_misses", 0)["store"]),
        CLOSE_SUMMARY,
    )


def run_close(input_dir: str, store: TableStore, period: str) -> DataFrame:
    """Run all pending stages, publish if all checks pass, and return a one-row summary.

    Each stage is committed with the period and the versions of the tables it reads and writes. Reruns
    skip the stage if those are unchanged, so an interrupted close resumes and corrections are picked up.
    If a check fails, the outputs remain drafts and the previously published close is unchanged. If the
    load is rejected, `QualityCheckError` is raised and no later stage runs.
    """
    report_inputs = WAREHOUSE_INPUTS + SALES_INPUTS
    versions = input_versions(
        store.spark, input_dir, *report_inputs, *COMMENTARY_INPUTS
    )

    def run_stage(
        name: str,
        inputs: tuple[str, ...],
        tables: tuple[str, ...],
        stage_fn: Callable[[], object],
    ) -> None:
        def get_signature() -> str:
            table_versions = [
                store.versions(table) for table in tables if table in store
            ]
            return repr((period, [versions[table] for table in inputs], table_versions))

        if store.notes.get(name) == get_signature():
            log.info("%s: already finished", name)
            return
        with store.draft():
            stage_fn()
            store.notes[name] = get_signature()
        log.info("%s: finished", name)

    def verify() -> None:
        verify_drafts(*read_inputs(store.spark, input_dir, *COMMENTARY_INPUTS), store)

    run_stage(
        "load",
        WAREHOUSE_INPUTS,
        (FACT_TABLE,),
        lambda: load_warehouse(input_dir, store, period),
    )
    run_stage(
        "check",
        report_inputs,
        (FACT_TABLE, QUALITY_REPORT),
        lambda: check_warehouse(input_dir, store, period),
    )
    run_stage(
        "analyse",
        report_inputs,
        (FACT_TABLE, VARIANCE_REPORT),
        lambda: analyse_period(input_dir, store, period),
    )
    run_stage(
        "export",
        report_inputs,
        (FACT_TABLE, PAYLOADS),
        lambda: export_payloads(input_dir, store),
    )
    run_stage("verify", COMMENTARY_INPUTS, (VERDICTS,), verify)

    publish_if_checks_pass(store, period)
    return _build_close_summary(store, period)
