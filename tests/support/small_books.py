"""Synthetic month-end close data for two stores, small enough to verify by hand."""

from datetime import date, datetime

ENTERED_AT = datetime(2026, 9, 30, 12)

LEDGER = [
    (1, "D1", "2026-09-03", "ST-01", "Sales Food", "-1000000000", "a", ENTERED_AT),
    (2, "D1", "2026-09-03", "ST-01", "Sales Food", "-1000000000", "a", ENTERED_AT),
    (3, "D2", "04/09/2026", "ST-2", " sales FOOD ", "-2,000,000,000", "b", ENTERED_AT),
    (4, "D3", "05-Sep-2026", None, "Sales Food", "-100000000", None, ENTERED_AT),
    (5, "D3", "05-Sep-2026", None, "Sales Food", "-100000000", None, ENTERED_AT),
    (6, "D4", "2026-09-06", " ST-01 ", "cogs-food", "1,700,000,000", "c", ENTERED_AT),
    (7, "D5", "2026-09-07", "ST-01", "Rent", "300000000", "d", ENTERED_AT),
    (8, "D5", "2026-09-07", "ST-01", "RENT", "300000000", "d", ENTERED_AT),
    (9, "D6", "2026-09-08", "HQ", "Card Fees", "50000000", "e", ENTERED_AT),
    (10, "D7", "2026-09-09", "HQ", "Interest", "70000000", "f", ENTERED_AT),
    (11, "D8", "09/08/2026", "ST-01", "Sales Food", "-900000000", "g", ENTERED_AT),
]
CHART = [
    ("Sales Food", "Revenue", "Sales", 1),
    ("COGS-Food", "COGS", "Goods", 2),
    ("Rent", "Store Opex", "Occupancy", 3),
    ("Interest", "Below EBIT", "Finance", 4),
]
BUDGET = [
    ("ST-01", "Sales Food", *[-1_500_000_000] * 12),
    ("ST-02", "Sales Food", *[-1_800_000_000] * 12),
    ("ST-01", "COGS-Food", *[1_650_000_000] * 12),
    ("ST-01", "Rent", *[500_000_000] * 12),
]
STORES = [
    ("ST-01", "First", "North", "Mall", date(2020, 1, 1)),
    ("ST-02", "Second", "Đảo Gió", "Street", date(2021, 6, 1)),
]
ACTUAL_SALES = [
    ("ST-01", "2026-09", "Food", 100, 1_000_000_000, 10_000_000),
    ("ST-02", "2026-09", "Food", 100, 2_000_000_000, 20_000_000),
    ("ST-03", "2026-09", "Food", 10, 100_000_000, 10_000_000),
]
PLANNED_SALES = [
    ("ST-01", "2026-09", "Food", 120, 10_000_000, 1_200_000_000),
    ("ST-01", "2026-09", "Beverage", 60, 5_000_000, 300_000_000),
    ("ST-02", "2026-09", "Food", 100, 18_000_000, 1_800_000_000),
]

TABLES = {
    "gl_raw": LEDGER,
    "chart_of_accounts": CHART,
    "budget_wide": BUDGET,
    "store_master": STORES,
    "actual_drivers": ACTUAL_SALES,
    "budget_drivers": PLANNED_SALES,
    "payload_files": [(1, "unit", ENTERED_AT, '{"revenue": {"actual_m": 3100}}')],
    "commentaries": [
        (1, 1, ENTERED_AT, "Doanh thu đạt 3.100 triệu."),
        (2, 1, ENTERED_AT, "Doanh thu đạt 999 triệu."),
    ],
}
