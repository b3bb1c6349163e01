"""Tests for approximation error bounds, model invariants, and holdout accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from closebook import schemas
from closebook.models.elasticity import price_elasticity
from closebook.models.forecast import forecast_revenue
from closebook.models.group_suggestion import suggest_groups
from closebook.models.peers import COST_RATIOS, assign_peer_groups
from closebook.models.sales_index import comparable_sales_index
from closebook.operators.profiling import estimate_size_quantiles
from closebook.plans import estimates
from closebook.sources.inputs import read_input
from closebook.sources.store import TableStore
from tests.support.tables import create_df, collect_sorted_rows, run_sql

parametrize_books = pytest.mark.parametrize(
    "books", ["messy_dir", "supplied_dir"], indirect=True
)


@pytest.fixture
def books(request):
    return request.getfixturevalue(request.param)


def create_sales_df(spark, revenues):
    rows = [
        (store, period, "Tea", 1, revenue, 1) for store, period, revenue in revenues
    ]
    return create_df(spark, schemas.ACTUAL_DRIVERS, rows)


@parametrize_books
def test_distinct_counts_are_within_five_percent(spark, books):
    rows_by_span = defaultdict(list)
    for period, *row in collect_sorted_rows(
        run_sql("converted_rows", books),
        "period",
        "document_no",
        "cost_center",
        "account",
    ):
        for span in ("all", period, period[:4]) if period else ("all",):
            rows_by_span[span].append(
                (*row, None if row[2] is None else tuple(row[1:]))
            )
    profile = collect_sorted_rows(estimates.approx_load_profile(spark, books))
    assert [row[:2] for row in profile] == sorted(
        (span, len(rows)) for span, rows in rows_by_span.items()
    )
    for span, _, *approx_counts in profile:
        exact_counts = [
            len(set(column) - {None}) for column in zip(*rows_by_span[span])
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@parametrize_books
def test_quantiles_are_observed_values_within_rank_tolerance(spark, books):
    abs_amounts = defaultdict(list)
    for period, group, amount in collect_sorted_rows(
        run_sql("mapped_lines", books), "period", "pnl_group", "amount"
    ):
        if period is not None and amount is not None:
            abs_amounts[period, group].append(abs(amount))
    result = collect_sorted_rows(estimates.approx_amount_quantiles(spark, books))
    assert [row[:2] for row in result] == sorted(abs_amounts)
    for period, group, line_count, *quantiles, max_amount in result:
        sorted_amounts = sorted(abs_amounts[period, group])
        tolerance = 0.005 * line_count + 1
        assert (line_count, max_amount) == (len(sorted_amounts), sorted_amounts[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in sorted_amounts
            assert (
                bisect_left(sorted_amounts, quantile) + 1 - tolerance
                <= probability * line_count
                <= bisect_right(sorted_amounts, quantile) + tolerance
            )


def test_quantiles_stay_exact_beyond_double_precision(spark):
    amount = Decimal("999999999999999999.99")
    actuals_df = create_df(
        spark, schemas.FACT, [("2026-09", "HQ", "Rent", "G&A", -amount, "Actual")]
    )
    assert collect_sorted_rows(estimate_size_quantiles(actuals_df)) == [
        ("2026-09", "G&A", 1, amount, amount, amount, amount)
    ]


@parametrize_books
def test_sales_index_fitted_totals_match_observed_totals(spark, books):
    result = collect_sorted_rows(estimates.comparable_sales_index(spark, books))
    index = {(category, period): value for category, period, _, _, value in result}
    series = defaultdict(dict)
    observed = defaultdict(list)
    fitted = defaultdict(float)
    for store, period, category, _, revenue, _ in collect_sorted_rows(
        read_input(spark, books, "actual_drivers")
    ):
        if revenue and revenue > 0:
            series[store, category][category, period] = float(revenue)
            observed[category, period].append(revenue)
    for monthly_revenue in series.values():
        level = sum(monthly_revenue.values()) / sum(
            index[key] for key in monthly_revenue
        )
        for key in monthly_revenue:
            fitted[key] += level * index[key]
    assert [row[:4] for row in result] == sorted(
        (*key, len(revenues), sum(revenues)) for key, revenues in observed.items()
    )
    assert fitted == pytest.approx(
        {key: float(sum(revenues)) for key, revenues in observed.items()}, rel=1e-9
    )


def test_sales_index_converges_with_sparse_overlap_and_isolates_disconnected_periods(
    spark,
):
    revenues = [("alone", "2020-01", 7)]
    for month in range(1, 12):
        scale = 1000 ** (month % 3)
        revenues += [
            (f"s{month}", f"2026-{month:02d}", 10 * scale),
            (f"s{month}", f"2026-{month + 1:02d}", 20 * scale),
        ]
    expected_indices = [
        2**month / fmean(2**exponent for exponent in range(12)) for month in range(12)
    ]
    result = collect_sorted_rows(
        comparable_sales_index(create_sales_df(spark, revenues)),
        "period",
        "sales_index",
    )
    assert [index for _, index in result] == pytest.approx(
        [1, *expected_indices], rel=1e-7
    )


def test_elasticity_handles_constant_price_or_units(spark):
    points_by_category = {
        "exact": [(400, 1), (100, 2)],
        "same price": [(3, "0.1"), (7, "0.1")],
        "same units": [(3, 1), (3, 7)],
    }
    rows = [
        ("ST-01", f"2026-0{month}", category, units, None, price)
        for category, points in points_by_category.items()
        for month, (units, price) in enumerate(points, 1)
    ]
    elasticity_df = price_elasticity(create_df(spark, schemas.ACTUAL_DRIVERS, rows))
    assert collect_sorted_rows(
        elasticity_df, "category", "elasticity", "r_squared"
    ) == [
        ("exact", pytest.approx(-2), pytest.approx(1)),
        ("same price", None, None),
        ("same units", 0, None),
    ]


def test_forecast_outperforms_naive_baseline(spark, supplied_dir, tmp_path):
    forecasts_df = estimates.revenue_forecast(spark, supplied_dir, str(tmp_path))
    backtest_rows = collect_sorted_rows(
        forecasts_df.dropna(), "actual_revenue", "forecast", "last_revenue"
    )
    forecast_wape, naive_wape = (
        sum(abs(float(row[0]) - float(row[col_index])) for row in backtest_rows)
        / float(sum(row[0] for row in backtest_rows))
        for col_index in (1, 2)
    )
    assert forecast_wape < min(0.2, naive_wape)
    reported = collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("backtest_error")
    )
    assert reported == [
        (
            "2026-06",
            len(backtest_rows),
            pytest.approx(forecast_wape),
            pytest.approx(naive_wape),
        )
    ]


def test_forecast_is_finite_and_non_negative_without_data_leakage(spark, messy_dir):
    sales_df = read_input(spark, messy_dir, "actual_drivers")
    with_future_data, without_future_data = (
        collect_sorted_rows(
            forecast_revenue(df, ["2026-06"]), "store", "category", "period", "forecast"
        )
        for df in (sales_df, sales_df.filter("period <= '2026-06'"))
    )
    assert (
        len(with_future_data)
        == 3 * sales_df.filter("period = '2026-06' AND revenue IS NOT NULL").count()
    )
    assert [row[3] for row in with_future_data] == pytest.approx(
        [row[3] for row in without_future_data]
    )
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in with_future_data)


def test_group_suggestions_meet_holdout_accuracy_threshold(
    spark, supplied_dir, tmp_path
):
    suggestions_df = estimates.pnl_group_suggestion(spark, supplied_dir, str(tmp_path))
    assert collect_sorted_rows(suggestions_df, "line_id", "role") == [
        (line_id, "unmapped" if group == "UNMAPPED" else "holdout")
        for line_id, group, period in collect_sorted_rows(
            run_sql("mapped_lines", supplied_dir), "line_id", "pnl_group", "period"
        )
        if group == "UNMAPPED" or (period or "") >= "2026-07"
    ]
    holdout_rows = collect_sorted_rows(
        suggestions_df.filter("role = 'holdout'"), "pnl_group", "suggested_group"
    )
    accuracy = fmean(group == suggested for group, suggested in holdout_rows)
    assert accuracy >= 0.75
    assert TableStore(spark, str(tmp_path)).read(
        "holdout_accuracy"
    ).first().accuracy == pytest.approx(accuracy)
    assert all(
        0 <= confidence <= 1
        for (confidence,) in collect_sorted_rows(suggestions_df, "confidence")
    )


def test_only_groups_seen_in_training_are_suggested(spark):
    lines_df = create_df(
        spark,
        {"line_id": "bigint", **schemas.FACT, "memo": "string"},
        [
            (1, "2026-01", "HQ", "Rent", "G&A", 5, "Actual", "lease"),
            (2, "2026-08", "HQ", "Sales", "Revenue", None, "Actual", None),
            (3, None, "HQ", "Other", "UNMAPPED", 0, "Actual", ""),
            (4, None, "HQ", "Goods", "COGS", 5, "Actual", "undated"),
        ],
    )
    columns = ("line_id", "suggested_group", "confidence")
    assert collect_sorted_rows(suggest_groups(lines_df, "2026-07"), *columns) == [
        (2, "G&A", 1.0),
        (3, "G&A", 1.0),
    ]
    untrained_df = suggest_groups(lines_df.filter(col("line_id") > 1), "2026-07")
    assert collect_sorted_rows(untrained_df, *columns) == [
        (2, None, None),
        (3, None, None),
    ]


def test_peer_groups_have_low_variance_and_stores_use_nearest_centroid(
    spark, supplied_dir
):
    stores = [
        (row[1:4], *row[4:])
        for row in collect_sorted_rows(estimates.store_peer_groups(spark, supplied_dir))
    ]

    def compute_centroid(groups):
        return [
            fmean(axis)
            for axis in zip(*(point for point, group, _ in stores if group in groups))
        ]

    centroids = {group: compute_centroid({group}) for group in (1, 2, 3, 4)}
    for point, group, distance in stores:
        assert distance == pytest.approx(math.dist(point, centroids[group]))
        assert group == min(
            centroids, key=lambda candidate: math.dist(point, centroids[candidate])
        )
    global_centroid = compute_centroid(centroids)
    assert sum(row[2] ** 2 for row in stores) <= 0.45 * sum(
        math.dist(row[0], global_centroid) ** 2 for row in stores
    )


@pytest.mark.parametrize(
    "ratios", [[], [0.5] * 3, [0.5, 0.5, 0.7], [0.5] * 200 + [0.5001, 3, 1e9]]
)
def test_creates_four_peer_groups_unless_fewer_distinct_points(spark, ratios):
    rows = [
        (f"ST-{index}", float(ratio), 0.2, 0.0) for index, ratio in enumerate(ratios)
    ]
    peer_groups_df = assign_peer_groups(
        create_df(
            spark,
            {"cost_center": "string", **dict.fromkeys(COST_RATIOS, "double")},
            rows,
        )
    )
    assert sorted(set(collect_sorted_rows(peer_groups_df, "peer_group"))) == [
        (group + 1,) for group in range(len(set(ratios)))
    ]
