"""Test restating the close of the small dataset with one synthetic correction of each type."""

from closebook import schemas
from closebook.plans.analysis import restated_close
from closebook.sources.store import TableStore
from tests.support import small_books
from tests.support.tables import collect_sorted_rows, write_inputs
from tests.support.xlsx import build_workbook

NOW = small_books.ENTERED_AT
MILLION = 1_000_000

# Update the card fees to 80 million and change the second rent line's spelling so that it duplicates the first.
LEDGER_FILE = f"""header
9,D6,2026-09-08,HQ,Card Fees,80000000,e,{NOW}
8,D5,2026-09-07,ST-01,Rent,300000000,d,{NOW}
a broken record
"""
SALES_FILE = "header\nST-01,2026-09,Food,125,1000000000,8000000\n"
REVISION = {
    "Budget_by_Month": [
        [*schemas.BUDGET_IDS, "Sep-26"],
        ["ST-01", "Rent", 400 * MILLION],
    ],
    "Chart_of_Accounts": [
        list(schemas.CHART_OF_ACCOUNTS),
        *small_books.CHART,
        ("Card Fees", "Below EBIT", "Bank", 5),
    ],
    "Store_Master": [
        list(schemas.STORE_MASTER),
        ["ST-01", "Renamed", "North", "Mall", 43831],
    ],
}
EXPECTED_ROW_COUNTS = {
    "fact_pnl": 56,
    "ledger_rejects": 1,
    "unreadable_workbooks": 1,
    "payloads": 12,
    "quality_report": 6,
}


def test_restatement_attributes_corrections_to_stages_and_is_idempotent(
    spark, tmp_path
):
    correction_files = {
        "csv_files": [
            (1, "a.csv", "ledger", NOW, LEDGER_FILE),
            (2, "b.csv", "drivers", NOW, SALES_FILE),
        ],
        "workbook_files": [
            (3, "c.xlsx", NOW, build_workbook(REVISION)),
            (4, "d.xlsx", NOW, b"no workbook"),
        ],
    }
    data_dir = write_inputs(tmp_path / "in", {**small_books.TABLES, **correction_files})
    for _ in range(2):
        stage_rows = collect_sorted_rows(
            restated_close(spark, data_dir, str(tmp_path / "out"))
        )
        assert len(stage_rows) == 12 * 5
        assert [
            (row[2], *(amount / MILLION for amount in row[3:]))
            for row in stage_rows
            if row[0] == "2026-09"
        ] == [
            ("reported", 3100, 3300, 750, 1150, -400, -500, 300, 0),
            ("ledger", 3100, 3300, 1020, 1150, -130, -500, 300, 270),
            ("budget", 3100, 3300, 1020, 1250, -230, -500, 300, -100),
            ("chart", 3100, 3300, 1100, 1250, -150, -500, 300, 80),
            ("drivers", 3100, 3300, 1100, 1250, -150, -250, 50, 0),
        ]
        store = TableStore(spark, str(tmp_path / "out/restated"), published=True)
        assert {
            table: store.read(table).count() for table in EXPECTED_ROW_COUNTS
        } == EXPECTED_ROW_COUNTS
    assert ("ST-01", "Renamed") in collect_sorted_rows(
        store.read("dim_costcenter"), "cost_center", "store_name"
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["restated"]
