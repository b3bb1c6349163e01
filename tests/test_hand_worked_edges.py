"""Test reports against hand-calculated results on small synthetic datasets.

Each case covers the boundary conditions of a report's rules and specifies the expected column types.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from closebook.plans.catalog import PLANS
from closebook.schemas import MONEY, MONEY_TOTAL
from tests.support import small_books
from tests.support.tables import sort_rows, collect_sorted_rows, write_inputs

NOW = small_books.ENTERED_AT
SALES = "Sales Food"
WINTER_PERIODS = ("2025-12", "2026-01", "2026-02", "2026-03")
TYPE_NAMES = {"money": MONEY, "total": MONEY_TOTAL, "time": "timestamp_ntz"}


class Case(NamedTuple):
    tables: dict
    types: str
    expected: list


def make_ledger_line(
    posting_date, amount, account="Rent", center="ST-01", document=None, entered=NOW
):
    return document, posting_date, center, account, str(amount), entered


def sale(period, revenue, center="ST-01", **others):
    return make_ledger_line(f"{period}-01", -revenue, SALES, center, **others)


def make_ledger_inputs(*lines, **tables):
    """Build inputs with the small chart of accounts and a ledger with line IDs starting at 1 and unique memos."""
    ledger = [
        (line_id, *fields, f"memo {line_id}", entered)
        for line_id, (*fields, entered) in enumerate(lines, 1)
    ]
    return {"gl_raw": ledger, "chart_of_accounts": small_books.CHART, **tables}


def make_commentary_inputs(*drafts):
    payloads = [
        (payload_id, "unit", NOW, '{"a": 72, "b": 30}') for payload_id in (1, 2, 3)
    ]
    commentaries = [
        (doc_id, payload_id, datetime(2026, 10, day), text)
        for doc_id, (payload_id, day, text) in enumerate(drafts, 1)
    ]
    return {"payload_files": payloads, "commentaries": commentaries}


CASES = {
    # A seven-day gap is a double posting; an eight-day gap, opposite signs and zero amounts are not.
    "double_postings": Case(
        make_ledger_inputs(
            *(
                make_ledger_line(f"2026-09-{day}", 5, document="D")
                for day in ("01", "08")
            ),
            *(make_ledger_line("2026-09-16", amount) for amount in (5, 5, -5, 0, 0)),
        ),
        "bigint bigint string string money date int boolean",
        [
            (2, 1, "ST-01", "Rent", 5, date(2026, 9, 8), 7, True),
            (4, 3, "ST-01", "Rent", 5, date(2026, 9, 16), 0, False),
        ],
    ),
    # A reversal matches after 60 days but not 61. Ties between same-day originals go to the higher ID.
    "reversal_matching": Case(
        make_ledger_inputs(
            *[make_ledger_line("2026-07-01", 5)] * 2,
            make_ledger_line("2026-08-30", -5),
            make_ledger_line("2026-08-31", -5),
            sale("2026-08", 5),
        ),
        "bigint string string money string bigint string int boolean",
        [
            (3, "ST-01", "Rent", -5, "2026-08", 2, "2026-07", 60, True),
            (4, "ST-01", "Rent", -5, "2026-08", *[None] * 4),
        ],
    ),
    # Rent was posted for three consecutive months and interest for only two; the second store has closed.
    "missing_accruals": Case(
        make_ledger_inputs(
            *(
                make_ledger_line(day, amount)
                for day, amount in (
                    ("2025-11-01", 9),
                    ("2025-12-01", 1),
                    ("2026-01-01", 4),
                )
            ),
            *(
                make_ledger_line(day, 1, "Interest")
                for day in ("2025-12-01", "2026-01-01")
            ),
            *(
                make_ledger_line(day, 1, center="ST-02")
                for day in ("2025-11-01", "2025-12-01", "2026-01-01")
            ),
            sale("2026-02", 1),
        ),
        "string string string string total",
        [("ST-01", "Rent", "2026-02", "Store Opex", 4)],
    ),
    # The August period locks at 00:00:00 on 6 September.
    "late_posting_impact": Case(
        make_ledger_inputs(
            make_ledger_line("2026-08-31", 1, entered=datetime(2026, 9, 5, 23, 59, 59)),
            make_ledger_line("2026-08-31", 20, entered=datetime(2026, 9, 6)),
            make_ledger_line("2026-08-01", 300, entered=datetime(2026, 9, 8, 23)),
            make_ledger_line("2026-09-01", 7),
        ),
        "string string bigint bigint total total total int",
        [
            ("2026-08", "Store Opex", 3, 2, 1, 320, 321, 2),
            ("2026-09", "Store Opex", 1, 0, 7, 0, 7, None),
        ],
    ),
    # The median is 5 and the median absolute deviation is 2, so 35 is not an outlier.
    # The second store's nine lines are below the minimum group size.
    "posting_outliers": Case(
        make_ledger_inputs(
            *(
                make_ledger_line("2026-09-01", amount)
                for amount in (*range(1, 9), 35, -36)
            ),
            *(
                make_ledger_line("2026-09-01", amount, center="ST-02")
                for amount in (*range(1, 9), 999)
            ),
        ),
        "bigint string string money money money bigint",
        [(10, "ST-01", "Rent", -36, 5, 2, 10)],
    ),
    # Absolute amounts total 200, so the sampling points are 1, 3, 5 and so on. None selects the second line.
    "audit_sample": Case(
        make_ledger_inputs(
            *(
                make_ledger_line("2026-09-01", amount)
                for amount in (1, "1.99", "-0.01", 0, 197)
            )
        ),
        "bigint string string string string money total int",
        [
            (1, "2026-09", None, "ST-01", "Rent", 1, 1, 1),
            (3, "2026-09", None, "ST-01", "Rent", Decimal("-0.01"), 3, 1),
            (5, "2026-09", None, "ST-01", "Rent", 197, 200, 98),
        ],
    ),
    # Swapping day and month gives 3 September, seven days before the first entry and eight before the second.
    "swapped_date_suspects": Case(
        make_ledger_inputs(
            *(
                make_ledger_line("09/03/2026", 5, entered=datetime(2026, 9, day))
                for day in (10, 11, 2)
            ),
            make_ledger_line("2026-03-09", 5, entered=datetime(2026, 9, 10)),
        ),
        "bigint date date string string time money",
        [
            (
                1,
                date(2026, 3, 9),
                date(2026, 9, 3),
                "2026-03",
                "2026-09",
                datetime(2026, 9, 10),
                5,
            )
        ],
    ),
    "unassigned_trace": Case(
        make_ledger_inputs(
            *(
                make_ledger_line("2026-09-01", 5, center=" ", document=document)
                for document in ("A", "B", None)
            ),
            *(
                make_ledger_line("2026-08-01", 5, center=center, document="A")
                for center in ("ST-7", "ST-07")
            ),
            *(
                make_ledger_line("2026-09-01", 5, center=center, document="B")
                for center in ("ST-01", "HQ")
            ),
            make_ledger_line("2026-09-01", 5),
        ),
        "bigint string string string money bigint string string",
        [
            (1, "A", "2026-09", "Rent", 5, 1, "traced", "ST-07"),
            (2, "B", "2026-09", "Rent", 5, 2, "ambiguous", None),
            (3, None, "2026-09", "Rent", 5, 0, "untraced", None),
        ],
    ),
    # Two misses, a month on budget, two misses, a beat, and three misses of which the first two tie as worst.
    "miss_streaks": Case(
        make_ledger_inputs(
            *(
                sale(f"2026-0{month}", revenue)
                for month, revenue in enumerate((9, 9, 10, 9, 9, 11, 7, 7, 9), 1)
            ),
            budget_wide=[("ST-01", SALES, *[-10] * 12)],
        ),
        "string string string int total string boolean",
        [("ST-01", "2026-07", "2026-09", 3, -7, "2026-07", True)],
    ),
    # The second store is new, and the third is missing from the store master.
    "like_for_like_growth": Case(
        make_ledger_inputs(
            *(
                sale("2025-09", 100),
                sale("2026-09", 110),
                sale("2026-09", 40, "ST-02"),
                sale("2026-09", 9, "ST-03"),
            ),
            sale("2026-08", 1),
            store_master=[
                (code, "Name", "North", "Mall", None) for code in ("ST-01", "ST-02")
            ],
        ),
        "string string total total bigint total total double double",
        [("2026-09", "North", 150, 100, 1, 110, 100, 50.0, 10.0)],
    ),
    # Volume adds one unit at the budgeted average price of 50 / 3, offset by a mix shift to the cheaper product.
    "bridge_with_mix": Case(
        {
            "actual_drivers": [
                ("ST-01", "2026-09", "Tea", 3, 33, 11),
                ("ST-01", "2026-09", "Food", 1, 20, 20),
            ],
            "budget_drivers": [
                ("ST-01", "2026-09", "Tea", 1, 10, 10),
                ("ST-01", "2026-09", "Food", 2, 20, 40),
            ],
        },
        "string string bigint bigint total total total total",
        [("ST-01", "2026-09", 4, 3, 0, Decimal("16.67"), Decimal("-16.67"), 3)],
    ),
    # A difference of 1 is reported and 0.99 is not. Only one that reverses the next month is a timing difference.
    "store_tie_out": Case(
        make_ledger_inputs(
            *map(sale, WINTER_PERIODS, (11, 9, Decimal("10.99"), 11)),
            actual_drivers=[
                ("ST-01", period, "Tea", 1, 10, 10) for period in WINTER_PERIODS
            ],
        ),
        "string string total total total boolean",
        [
            ("ST-01", "2025-12", 11, 10, 1, True),
            ("ST-01", "2026-01", 9, 10, -1, True),
            ("ST-01", "2026-03", 11, 10, 1, False),
        ],
    ),
    # 51 is equidistant from both payload values. 60 uses the same value twice, so it does not count as derived.
    "unsupported_numbers": Case(
        make_commentary_inputs((1, 1, "72,1 -72 102 42 51 60"), (9, 1, "72")),
        "bigint int bigint string double double string",
        [
            (1, 2, 1, "-72", -72, 30, "wrong_sign"),
            (1, 3, 1, "102", 102, 72, "derived"),
            (1, 4, 1, "42", 42, 30, "derived"),
            (1, 5, 1, "51", 51, 30, "unexplained"),
            (1, 6, 1, "60", 60, 72, "unexplained"),
            (2, 1, 9, "72", 72, None, "no_payload"),
        ],
    ),
    # Two valid drafts share a timestamp, followed by an invalid draft and one with no numbers.
    "commentary_release": Case(
        make_commentary_inputs(
            (1, 1, "72"), (1, 1, "30"), (1, 2, "99"), (1, 3, "ổn"), (2, 1, "ổn")
        ),
        "bigint string bigint bigint bigint string string",
        [
            (1, "unit", 4, 1, 2, "30", "released"),
            (2, "unit", 1, 0, None, None, "blocked"),
            (3, "unit", 0, 0, None, None, "no_draft"),
        ],
    ),
    # Interest is below EBIT, an unmapped fee counts as a cost, and a line with an invalid date has no period.
    "stream_running_variance": Case(
        make_ledger_inputs(
            sale("2026-09", 100, entered=datetime(2026, 12, 1)),
            *(
                make_ledger_line("2026-09-01", amount, account)
                for amount, account in ((30, "Rent"), (7, "Interest"), (5, "Fees"))
            ),
            make_ledger_line("soon", 1),
            budget_wide=[("ST-01", SALES, *[-120] * 12), ("ST-01", "Rent", *[20] * 12)],
        ),
        "string string bigint total total total total total total time",
        [("2026-09", "ST-01", 4, 100, 120, -20, 65, 100, -35, datetime(2026, 12, 1))],
    ),
    "budget_tie_out": Case(
        make_ledger_inputs(
            budget_wide=[
                ("ST-01", SALES, -10, -10, *[None] * 10),
                ("ST-01", "Rent", *[5] * 12),
            ],
            budget_drivers=[
                ("ST-01", period, "Tea", 1, 1, revenue)
                for period, revenue in zip(WINTER_PERIODS[1:], (9, 9.01, 4))
            ],
        ),
        "string string total total total",
        [("ST-01", "2026-01", 10, 9, 1), ("ST-01", "2026-03", 0, 4, -4)],
    ),
    # A duplicate account mapped to the same group is not a conflict.
    "chart_conflicts": Case(
        make_ledger_inputs(
            make_ledger_line("2026-09-01", 5),
            budget_wide=[("HQ", "rent", *[1] * 12)],
            chart_of_accounts=[
                *small_books.CHART,
                (" RENT", "G&A", None, 9),
                ("interest", "Below EBIT", None, 9),
            ],
        ),
        "string string string total total",
        [("Rent", "Store Opex", "G&A", 5, 12)],
    ),
    # Of the 7 in unassigned revenue, 3 is traced to the store by document number.
    "traced_store_variance": Case(
        make_ledger_inputs(
            sale("2025-09", 10, document="A"),
            sale("2025-09", 3, None, document="A"),
            sale("2025-09", 4, None),
        ),
        "string string total total total total total",
        [
            ("2025-09", "ST-01", 10, 0, 10, 3, 13),
            ("2025-09", "UNASSIGNED", 7, 0, 7, -3, 4),
        ],
    ),
    # At the budgeted 40% margin, a sales shortfall of 20 reduces gross profit by 8; a lower margin explains the other 2.
    "gross_profit_bridge": Case(
        make_ledger_inputs(
            *(
                sale("2026-01", 80),
                make_ledger_line("2026-01-01", 50, "COGS-Food"),
                make_ledger_line("2026-01-01", 9),
            ),
            budget_wide=[
                ("ST-01", SALES, -100, *[None] * 11),
                ("ST-01", "COGS-Food", 60, *[None] * 11),
            ],
        ),
        "string string total total total total",
        [
            ("2026-01", "ST-01", 40, -8, -2, 30),
            *((f"2026-{month:02}", "ST-01", 0, 0, 0, 0) for month in range(2, 13)),
        ],
    ),
    # Moving from a credit of 10 to a cost of 30 is an increase. July is not a comparison period.
    "account_flux": Case(
        make_ledger_inputs(
            make_ledger_line("2026-09-01", 30),
            make_ledger_line("2026-08-01", -10),
            make_ledger_line("2026-07-01", 9),
            sale("2025-09", 8),
        ),
        "string string total total total double double",
        [
            ("Rent", "Store Opex", 30, -10, 0, 400.0, None),
            (SALES, "Revenue", 0, 0, 8, None, -100.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future of each selected case's types and rows. Cases run concurrently, as each mostly waits on tiny jobs."""

    def run_case(name, data_dir):
        report = PLANS[name](spark, write_inputs(data_dir, CASES[name].tables))
        return [dtype for _, dtype in report.dtypes], collect_sorted_rows(report)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows_and_types(results, name):
    types, rows = results[name].result()
    assert rows == sort_rows(CASES[name].expected)
    assert types == [
        TYPE_NAMES.get(dtype, dtype) for dtype in CASES[name].types.split()
    ]
