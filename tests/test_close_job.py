"""Tests for the close job: publishing, failed quality checks, rejected loads, and resuming."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebook import schemas
from closebook.jobs import close, load
from closebook.jobs.release import HELD_FACT, PUBLISHED_FACT, release_periods
from closebook.operators.dimensions import Warehouse
from closebook.operators.facts import filter_fact
from closebook.plans.analysis import month_end_close
from closebook.plans.controls import period_release
from closebook.plans.warehouse import fact_incremental_load, warehouse_build
from closebook.sources.store import TableStore
from tests.support import small_books
from tests.support.tables import (
    create_df,
    collect_sorted_rows,
    write_inputs,
    write_table,
)

PERIOD = "2026-09"
EXPECTED_SUMMARY = (
    PERIOD,
    9,
    2,
    0,
    46,
    3100,
    -200,
    750,
    -400,
    -500,
    300,
    "ST-01",
    2,
    1,
    True,
)


@pytest.fixture
def input_dir(tmp_path):
    return write_inputs(tmp_path / "input", small_books.TABLES)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


def test_interrupted_close_resumes_and_failed_checks_block_publishing(
    spark, input_dir, output_dir, monkeypatch, caplog
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def run_close():
        caplog.clear()
        summary = month_end_close(spark, input_dir, output_dir).first()
        return summary, [
            message.split(":")[0]
            for message in caplog.messages
            if "already finished" in message
        ]

    caplog.set_level(logging.INFO, "closebook")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(close, "analyse_period", interrupt)
        run_close()
    assert "fact_pnl" not in TableStore(spark, output_dir, published=True)

    assert run_close() == (EXPECTED_SUMMARY, ["load", "check"])
    published_paths = TableStore(spark, output_dir, published=True).paths("payloads")

    write_table(
        Path(input_dir) / "actual_drivers.parquet",
        "actual_drivers",
        small_books.ACTUAL_SALES[:2],
    )
    blocked_summary, skipped_stages = run_close()
    assert (
        blocked_summary.checks_failed,
        blocked_summary.released,
        blocked_summary.price_effect_m,
    ) == (1, False, 200)
    assert skipped_stages == ["load", "verify"]
    assert (
        TableStore(spark, output_dir, published=True).paths("payloads")
        == published_paths
    )
    assert (
        spark.read.json(published_paths)
        .filter(f"period = '{PERIOD}'")
        .first()
        .revenue_bridge.price_effect_m
        == 300
    )


def test_repeated_interrupted_or_rejected_loads_do_not_affect_parquet_readers(
    spark, input_dir, output_dir, plan_of, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def read_tables():
        return [
            collect_sorted_rows(pq.read_table(f"{output_dir}/{table}"))
            for table in Warehouse._fields
        ]

    checkpoint = collect_sorted_rows(warehouse_build(spark, input_dir, output_dir))
    initial_tables = read_tables()
    assert (
        collect_sorted_rows(warehouse_build(spark, input_dir, output_dir)),
        read_tables(),
    ) == (checkpoint, initial_tables)
    assert len(initial_tables[0]) == 57

    write_table(Path(input_dir) / "gl_raw.parquet", "gl_raw", small_books.LEDGER[:4])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(load, "_checkpoint", interrupt)
        warehouse_build(spark, input_dir, output_dir)
    paths_before = set(Path(output_dir).rglob("*"))
    with pytest.raises(
        load.LoadRejectedError, match="wrong_total: the extract has 3 lines, expected 9"
    ):
        load.load_warehouse(
            input_dir, TableStore(spark, output_dir), PERIOD, control_total=9
        )
    write_table(Path(input_dir) / "gl_raw.parquet", "gl_raw", small_books.LEDGER[-1:])
    assert month_end_close(spark, input_dir, output_dir).isEmpty()
    store = TableStore(spark, output_dir)
    assert (read_tables(), set(Path(output_dir).rglob("*"))) == (
        initial_tables,
        paths_before,
    )
    assert close.QUALITY_REPORT not in store

    plan = plan_of(filter_fact(store.read("fact_pnl"), PERIOD, scenario="Actual"))
    assert PERIOD in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(scenario,Actual)" in plan


def test_missing_columns_error_names_table_and_columns(spark, tmp_path, output_dir):
    data_dir = write_inputs(tmp_path / "input", small_books.TABLES)
    write_table(Path(data_dir) / "chart_of_accounts.parquet", "budget_wide", [])
    with pytest.raises(
        ValueError,
        match="chart_of_accounts .* lacks the columns pnl_group, sub_group, pnl_order",
    ):
        warehouse_build(spark, data_dir, output_dir)


def test_exported_json_preserves_nulls_and_accents(spark, input_dir, output_dir):
    store = TableStore(spark, output_dir)
    store.write(
        "fact_pnl",
        create_df(
            spark,
            schemas.FACT,
            [("2026-01", "Đảo", "Sales", "Revenue", 2_500_000, "Actual")],
        ),
    )
    close.export_payloads(input_dir, store)
    (line,) = [row.value for row in spark.read.text(store.paths("payloads")).collect()]
    assert "Đảo" in line
    assert json.loads(line)["revenue"] == {
        "actual_m": 2,
        "budget_m": 0,
        "var_m": 2,
        "var_pct": None,
    }


def test_incremental_load_is_idempotent_and_append_only(spark, output_dir):
    def load_rows(rows):
        chart_df = create_df(spark, schemas.CHART_OF_ACCOUNTS, small_books.CHART)
        return load.load_increment(
            create_df(spark, schemas.RAW_LEDGER, rows),
            chart_df,
            TableStore(spark, output_dir),
        )

    initial_df = load_rows([small_books.LEDGER[0], small_books.LEDGER[-1]])
    appended_df = load_rows(small_books.LEDGER[1:-1])
    assert (
        appended_df.count(),
        load_rows(small_books.LEDGER).count(),
        load_rows([]).count(),
    ) == (7, 0, 0)
    assert all(f"period={PERIOD}" in file for file in appended_df.inputFiles())
    stored_df = TableStore(spark, output_dir).read(load.LINES_TABLE)
    assert set(stored_df.inputFiles()) == {
        *initial_df.inputFiles(),
        *appended_df.inputFiles(),
    }


def test_entire_period_moves_from_held_to_published_once_it_ties_out(spark, output_dir):
    rows = [
        (PERIOD, "ST-01", "Sales", "Revenue", 5, scenario)
        for scenario in ("Actual", "Budget")
    ]
    fact_df = create_df(spark, schemas.FACT, [*rows, ("2026-10", *rows[1][1:])])
    row_counts = []
    for revenue in (4, 5, 5):
        sales_df = create_df(
            spark,
            schemas.ACTUAL_DRIVERS,
            [("ST-01", PERIOD, "Tea", 1, revenue, revenue)],
        )
        release_periods(fact_df, sales_df, TableStore(spark, output_dir))
        row_counts.append(
            [
                TableStore(spark, output_dir).read(table).count()
                for table in (PUBLISHED_FACT, HELD_FACT)
            ]
        )
    assert row_counts == [[0, 2], [2, 0], [2, 0]]


def test_releasing_october_keeps_september_published(
    spark, input_dir, output_dir, tmp_path
):
    october_tables = {
        "gl_raw": [
            (
                12,
                "D9",
                "2026-10-01",
                "ST-01",
                "Sales Food",
                "-5",
                None,
                small_books.ENTERED_AT,
            )
        ],
        "actual_drivers": [("ST-01", "2026-10", "Food", 1, 5, 5)],
    }
    period_release(spark, input_dir, output_dir)
    report_df = period_release(
        spark,
        write_inputs(tmp_path / "october", {**small_books.TABLES, **october_tables}),
        output_dir,
    )
    assert collect_sorted_rows(report_df) == [("2026-10", True, None, 5, 0)]
    published_df, held_df = (
        TableStore(spark, output_dir).read(table)
        for table in (PUBLISHED_FACT, HELD_FACT)
    )
    assert collect_sorted_rows(published_df.groupBy("period").count()) == [
        (PERIOD, 12),
        ("2026-10", 5),
    ]
    assert collect_sorted_rows(held_df.groupBy("period").count()) == [("2026-08", 5)]


def test_rerunning_incremental_load_returns_same_report(
    spark, supplied_dir, output_dir
):
    first, second = (
        collect_sorted_rows(fact_incremental_load(spark, supplied_dir, output_dir))
        for _ in range(2)
    )
    assert first == second
    assert {row[-1] for row in first} == {True, False}
