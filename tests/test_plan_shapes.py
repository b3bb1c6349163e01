"""Test the physical plan properties that the design relies on at scale."""

import re

import pytest

from closebook.plans.catalog import PLANS
from tests.support.small_books import ENTERED_AT, LEDGER
from tests.support.tables import collect_sorted_rows, write_inputs

LAZY_PLANS = [
    *(
        "ledger_clean",
        "pnl_fact",
        "pnl_statement",
        "headline_kpis",
        "measures_rollup",
        "ytd_and_outlook",
    ),
    *(
        "ebit_walk",
        "bridge_summary",
        "store_tie_out",
        "double_postings",
        "commentary_verify",
        "payload_json_ingest",
    ),
    *(
        "budget_long",
        "dim_costcenter",
        "dim_date",
        "account_variance",
        "account_drilldown",
        "gross_profit_bridge",
    ),
    *(
        "account_flux",
        "store_headline_pack",
        "miss_streaks",
        "bridge_effects",
        "bridge_with_mix",
        "revenue_tie_out",
    ),
    *(
        "budget_tie_out",
        "duplicate_audit",
        "unmapped_accounts",
        "budget_completeness",
        "swapped_date_suspects",
    ),
    *("late_posting_impact", "commentary_numbers", "payload_allowed_numbers"),
]
PACK_REPORTS = [
    *(
        "pnl_statement",
        "account_variance",
        "store_variance_ranking",
        "account_drilldown",
        "headline_kpis",
    ),
    *("measures_rollup", "ytd_and_outlook", "warehouse_slice"),
]


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_plan_avoids_forced_broadcast_cross_join_single_partition_and_python_udf(
    spark, small_dir, as_on_a_cluster, plan_of, name
):
    plan = plan_of(PLANS[name](spark, small_dir))
    assert not re.findall(
        r"Broadcast\w*|CartesianProduct|SinglePartition|EvalPython", plan
    )


def test_ledger_is_scanned_shuffled_and_parsed_once(spark, small_dir, plan_of):
    plan = plan_of(PLANS["pnl_statement"](spark, small_dir))
    assert len(re.findall(r"ReadSchema: .*amount_vnd", plan)) == 1
    assert len(re.findall(r"hashpartitioning\(.*amount_vnd", plan)) == 1
    assert not re.findall(r"Condition : .*RLIKE", plan)


def test_dim_date_reads_only_posting_date_from_ledger(spark, small_dir, plan_of):
    assert "ReadSchema: struct<posting_date:string>" in plan_of(
        PLANS["dim_date"](spark, small_dir)
    )


def test_top_stores_are_limited_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        PLANS["top_misses_and_beats"](spark, small_dir)
    )


def test_fact_hashes_long_memos_before_shuffle_and_keeps_distinct_rows(
    spark, tmp_path, plan_of
):
    lines = [
        (line_id, *LEDGER[0][1:6], "long " * 999 + suffix, ENTERED_AT)
        for line_id, suffix in enumerate("aab")
    ]
    fact = PLANS["pnl_fact"](spark, write_inputs(tmp_path, {"gl_raw": lines}))
    assert re.search(
        r"sha2\(cast\(memo.*?hashpartitioning\(document_no", plan_of(fact), re.DOTALL
    )
    assert fact.count() == 2


def test_count_checks_share_scan_and_can_skip_raw_ledger(
    spark, small_dir, small_warehouse, plan_of
):
    plan = plan_of(
        PLANS["quality_gate"](
            spark, small_dir, control_total=9, warehouse_dir=small_warehouse
        )
    )
    assert len(re.findall(r"Location: .*fact_pnl", plan)) == 3
    assert "gl_raw" not in plan


def test_warehouse_report_prunes_period_partitions(spark, small_warehouse, plan_of):
    plan = plan_of(
        PLANS["account_flux"](spark, "no inputs", warehouse_dir=small_warehouse)
    )
    assert re.search(r"PartitionFilters: .*2026-09,2026-08,2025-09", plan)


def test_report_pack_and_warehouse_reports_match_reports_from_inputs(
    spark, small_dir, small_warehouse, tmp_path
):
    PLANS["report_pack"](
        spark, "no inputs", str(tmp_path), warehouse_dir=small_warehouse
    )
    for name in PACK_REPORTS:
        from_inputs = PLANS[name](spark, small_dir)
        expected = from_inputs.dtypes, collect_sorted_rows(from_inputs)
        from_warehouse = PLANS[name](spark, "no inputs", warehouse_dir=small_warehouse)
        for report in (from_warehouse, spark.read.parquet(str(tmp_path / name))):
            assert (report.dtypes, collect_sorted_rows(report)) == expected
