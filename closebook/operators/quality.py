"""Fact table quality checks. Each returns one row of `check_name`, `observed`, `expected` and `passed`."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from closebook.functions.measures import is_actual
from closebook.functions.money import total
from closebook.functions.periods import month_bit
from closebook.functions.text import position_in
from closebook.operators.cleaning import dedup_ledger_hashing_memos
from closebook.operators.facts import filter_fact
from closebook.operators.tie_out import revenue_tie_out
from closebook.rules import BUDGET, TIE_OUT_TOLERANCE
from closebook.scaling.frames import combine_single_rows, union_all
from closebook.schemas import MONEY_TOTAL, Schema, conform_to_schema

WAREHOUSE_CHECKS = (
    "revenue_tie_out",
    "actual_row_count",
    "period_not_null",
    "group_not_null",
    "budget_complete",
    "cost_center_not_null",
)

# An aggregate expression and its expected value, given as an int or as a DataFrame to count.
CountCheck = tuple[Column, DataFrame | int]

_COUNT_RESULT_TYPE = "struct<check_name:string,observed:bigint,expected:bigint>"
_CHECK_RESULT_SCHEMA: Schema = {
    "check_name": "string",
    "observed": MONEY_TOTAL,
    "expected": MONEY_TOTAL,
    "passed": "boolean",
}


class QualityCheckError(Exception):
    """Raised when a quality check fails, to block downstream use of the data."""


def _build_check_result(
    metrics: DataFrame, name: str, passed: str = "observed = expected"
) -> DataFrame:
    result = metrics.withColumns({"check_name": lit(name), "expected": lit(0)})
    return conform_to_schema(
        result.withColumn("passed", expr(passed)), _CHECK_RESULT_SCHEMA
    )


def check_tie_out(
    fact: DataFrame, sales: DataFrame, tolerance: float = TIE_OUT_TOLERANCE
) -> DataFrame:
    """Check that the absolute monthly gaps between ledger and point-of-sale revenue total less than `tolerance`.

    Periods present in only one source are not compared; `revenue_tie_out` lists them.
    """
    total_gap = revenue_tie_out(fact, sales).agg(total(F.abs("gap")).alias("observed"))
    return _build_check_result(
        total_gap, "revenue_tie_out", passed=f"observed < {tolerance}"
    )


def _row_count(
    expected: DataFrame | int, condition: Column | None = None
) -> CountCheck:
    return count("*") if condition is None else count_if(condition), expected


def _null_count(columns: Sequence[str], condition: Column | None = None) -> CountCheck:
    has_null = reduce(or_, (isnull(column) for column in columns))
    return count_if(has_null if condition is None else has_null & condition), 0


def check_counts(df: DataFrame, counts: Mapping[str, CountCheck]) -> DataFrame:
    """Evaluate the named count checks in a single scan of `df`, returning one row per check."""
    metrics = [
        df.agg(*(observed.alias(name) for name, (observed, _) in counts.items()))
    ]
    rows = []
    for name, (_, expected) in counts.items():
        if not isinstance(expected, int):
            metrics.append(expected.agg(count("*").alias(f"{name}_control")))
            expected = col(f"{name}_control")
        rows.append(struct(lit(name), name, lit(expected)).cast(_COUNT_RESULT_TYPE))
    checks = combine_single_rows(*metrics).select(inline(array(*rows)))
    return conform_to_schema(
        checks.withColumn("passed", expr("observed = expected")), _CHECK_RESULT_SCHEMA
    )


def check_row_count(
    df: DataFrame, expected: DataFrame | int, name: str = "actual_row_count"
) -> DataFrame:
    """Check that the row count equals a control total or the row count of another DataFrame."""
    return check_counts(df, {name: _row_count(expected)})


def check_not_null(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Check that the given columns contain no nulls."""
    return check_counts(df, {name: _null_count(columns)})


def check_budget_complete(fact: DataFrame, year: int, months: int = 12) -> DataFrame:
    """Check that each budgeted cost center and account has every month of the year. Null amounts are allowed."""
    cells = filter_fact(fact, year=year, scenario=BUDGET).dropna(
        subset=["cost_center", "account"]
    )
    coverage = cells.groupBy("cost_center", "account").agg(
        bit_or(month_bit("period")).alias("present")
    )
    incomplete_count = coverage.agg(
        count_if(bit_count("present") != months).alias("observed")
    )
    return _build_check_result(incomplete_count, "budget_complete")


def check_latest_period(df: DataFrame, expected: str) -> DataFrame:
    """Check that the latest period is the close period. A later one usually means day and month were swapped."""
    return df.agg(F.max("period").alias("observed")).select(
        lit("latest_period").alias("check_name"),
        "observed",
        lit(expected).alias("expected"),
        col("observed").eqNullSafe(expected).alias("passed"),
    )


def quality_report(names: Sequence[str], *checks: DataFrame) -> DataFrame:
    """Union the check results, adding `check_no` (position in `names`) and `gate_open` (true if all passed)."""
    results = union_all(*checks).select(
        position_in(col("check_name"), names).alias("check_no"), "*"
    )
    summary = results.agg(
        collect_list(struct("*")).alias("checks"), bool_and("passed").alias("gate_open")
    )
    return summary.select(inline(sort_array("checks")), "gate_open")


def run_warehouse_checks(
    fact: DataFrame, control: DataFrame | int, sales: DataFrame, year: int
) -> DataFrame:
    """Run the six checks that the fact table must pass before it is published.

    `control` is the expected Actual row count from the source, or the raw ledger to recompute it from.
    """
    counts = {
        "actual_row_count": _row_count(
            (
                control
                if isinstance(control, int)
                else dedup_ledger_hashing_memos(control)
            ),
            is_actual(),
        ),
        "period_not_null": _null_count(["period"], is_actual()),
        "group_not_null": _null_count(["pnl_group"]),
        "cost_center_not_null": _null_count(["cost_center"]),
    }
    checks = (
        check_tie_out(fact, sales),
        check_counts(fact, counts),
        check_budget_complete(fact, year),
    )
    return quality_report(WAREHOUSE_CHECKS, *checks)


def enforce_checks(report: DataFrame) -> None:
    """Raise `QualityCheckError` listing every failed check, if any."""
    failed = report.filter(~col("passed")).collect()
    if failed:
        details = (
            f"{row.check_name} is {row.observed}, expected {row.expected}"
            for row in failed
        )
        raise QualityCheckError("; ".join(details))
