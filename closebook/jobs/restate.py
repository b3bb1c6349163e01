"""Restate a close with all delivered corrections, and report the impact of each correction type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, element_at, explode, lag, lit

from closebook.functions.money import coalesce_zero
from closebook.functions.periods import year_of
from closebook.jobs import merge
from closebook.jobs.close import QUALITY_REPORT, SALES_INPUTS, publish_if_checks_pass
from closebook.jobs.ingest import ingest_workbooks
from closebook.jobs.load import WAREHOUSE_INPUTS
from closebook.operators.bridge import bridge_summary, sales_bridge
from closebook.operators.cleaning import parse_budget_cells
from closebook.operators.facts import (
    aggregate_balances,
    build_fact,
    drop_null_periods,
    remap_fact,
    filter_fact,
)
from closebook.operators.payloads import build_payloads
from closebook.operators.quality import run_warehouse_checks
from closebook.operators.statements import headline_totals
from closebook.rules import ACTUAL, BUDGET
from closebook.scaling.frames import run_concurrently, union_all
from closebook.scaling.scratch import materialize
from closebook.schemas import ACTUAL_DRIVERS, BUDGET_DRIVERS, RAW_LEDGER
from closebook.sources import workbooks
from closebook.sources.inputs import read_inputs
from closebook.sources.payloads import write_payloads
from closebook.sources.store import TableStore
from closebook.sources.warehouse import FACT_TABLE, write_warehouse

STAGES = ("reported", "ledger", "budget", "chart", "drivers")

_STAGE_KEYS = ["period", "stage_no"]
_HEADLINE_COLUMNS = (
    "revenue_actual",
    "revenue_budget",
    "ebit_actual",
    "ebit_budget",
    "ebit_var",
)
_EFFECT_COLUMNS = ("volume_effect", "price_effect")


def _account_balances(fact: DataFrame) -> DataFrame:
    return materialize(
        aggregate_balances(drop_null_periods(fact), ["period", "account"])
    )


def restatement_walk(
    reported: DataFrame,
    restated: DataFrame,
    old_chart: DataFrame,
    old_effects: DataFrame,
    new_effects: DataFrame,
) -> DataFrame:
    """Compute per-period headline metrics at each of the `STAGES` from reported to restated account balances.

    Intermediate stages need no separate ledger: they use the restated balances remapped to the old chart of accounts.
    """

    def explode_stages(df: DataFrame, *stages: int) -> DataFrame:
        return df.withColumn("stage_no", explode(lit(list(stages))))

    remapped = remap_fact(restated, old_chart)
    facts = union_all(
        explode_stages(filter_fact(reported, scenario=ACTUAL), 1),
        explode_stages(filter_fact(reported, scenario=BUDGET), 1, 2),
        explode_stages(filter_fact(remapped, scenario=ACTUAL), 2, 3),
        explode_stages(filter_fact(remapped, scenario=BUDGET), 3),
        explode_stages(restated, 4, 5),
    )
    bridges = union_all(
        explode_stages(bridge_summary(old_effects), 1, 2, 3, 4),
        explode_stages(bridge_summary(new_effects), 5),
    )
    period_stages = explode_stages(
        union_all(reported, restated).select("period").distinct(), 1, 2, 3, 4, 5
    )
    metrics = period_stages.join(
        headline_totals(facts, _STAGE_KEYS), _STAGE_KEYS, "left"
    ).join(bridges, _STAGE_KEYS, "left")
    walk = metrics.select(
        *_STAGE_KEYS,
        element_at(lit(list(STAGES)), col("stage_no")).alias("stage"),
        *(
            coalesce_zero(name).alias(name)
            for name in (*_HEADLINE_COLUMNS, *_EFFECT_COLUMNS)
        ),
    )
    previous_ebit_var = lag("ebit_var").over(
        Window.partitionBy("period").orderBy("stage_no")
    )
    return walk.withColumn(
        "ebit_var_change", coalesce_zero(col("ebit_var") - previous_ebit_var)
    )


def restate_close(input_dir: str, store: TableStore, close_period: str) -> DataFrame:
    """Merge all delivered files into the reported inputs, rerun the close, and return the `restatement_walk`.

    The merged tables, quarantine tables, restated warehouse, quality report and payloads are written to the store
    in one commit. They are published only if all checks pass. The input tables are not modified.
    """
    (
        ledger,
        budget,
        chart,
        stores,
        actual_sales,
        planned_sales,
        csv_files,
        workbook_files,
    ) = read_inputs(
        store.spark,
        input_dir,
        *WAREHOUSE_INPUTS,
        *SALES_INPUTS,
        "csv_files",
        "workbook_files",
    )
    budget_cells = parse_budget_cells(budget)

    def apply_workbooks() -> tuple[DataFrame, ...]:
        # Run sequentially, because these steps share the table of unreadable workbooks.
        return (
            merge.merge_budget(budget_cells, workbook_files, store),
            workbooks.get_latest_chart(
                ingest_workbooks(workbook_files, store, [workbooks.CHART_SHEET])
            )
            or chart,
            merge.update_store_history(stores, workbook_files, store).filter(
                "is_current"
            ),
            merge.merge_planned_sales(planned_sales, workbook_files, store).select(
                *BUDGET_DRIVERS
            ),
        )

    with store.draft():
        (
            reported,
            new_ledger,
            new_actual_sales,
            (new_budget_cells, new_chart, new_stores, new_planned_sales),
        ) = run_concurrently(
            store.spark,
            lambda: _account_balances(build_fact(ledger, budget_cells, chart)),
            lambda: merge.merge_ledger(ledger, csv_files, store).select(*RAW_LEDGER),
            lambda: merge.merge_actual_sales(actual_sales, csv_files, store).select(
                *ACTUAL_DRIVERS
            ),
            apply_workbooks,
        )
        fact = write_warehouse(
            build_fact(new_ledger, new_budget_cells, new_chart),
            new_chart,
            new_stores,
            store,
        ).fact_pnl
        effects = sales_bridge(new_actual_sales, new_planned_sales)
        run_concurrently(
            store.spark,
            lambda: store.write(
                QUALITY_REPORT,
                run_warehouse_checks(
                    fact, new_ledger, new_actual_sales, year_of(close_period)
                ),
            ),
            lambda: write_payloads(
                build_payloads(drop_null_periods(fact), effects), store
            ),
        )
    publish_if_checks_pass(store, close_period)
    restated = _account_balances(store.read(FACT_TABLE))
    return restatement_walk(
        reported, restated, chart, sales_bridge(actual_sales, planned_sales), effects
    )
