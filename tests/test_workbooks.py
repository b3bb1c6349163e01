"""Test the workbook plans against results computed in plain Python from the workbooks' source rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest

from closebook import schemas
from closebook.plans import deliveries, warehouse
from closebook.sources import xlsx
from closebook.sources.partitions import by_hash
from closebook.sources.store import TableStore, list_partitions
from closebook.sources.workbooks import read_workbook_sheets
from tests.support import messy_books, small_books
from tests.support.tables import (
    create_arrow_table,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    unreadable,
    write_inputs,
)
from tests.support.xlsx import RawCell, build_workbook

MONTHS = {"Sep-26": "2026-09", "Oct-26": "2026-10", "Jan-27": "2027-01"}
NUMBERS = [None, "tbc", 0, 7, -1500000, 2.5, 0.125, 0.135]

# Synthetic cell values to sample from, by sheet and column.
CELLS = {
    "Budget_by_Month": {
        "cost_center": [None, "ST-01", " ST-01", "HQ"],
        "account_name": [None, "Rent", " RENT", "sales tea"],
        **dict.fromkeys(MONTHS, NUMBERS),
        "Remark": [None, 1],
    },
    "Budget_Drivers": {
        "store": [None, "ST-01", "ST-01", "ST-55"],
        "period": ["2026-09", "2026-01"],
        "category": [None, "Tea", "Tea", "tea"],
        **dict.fromkeys(["budget_units", "budget_price", "budget_revenue"], NUMBERS),
    },
    "Store_Master": {
        "store_code": [None, "ST-01", "ST-01", "ST-55"],
        "store_name": ["One"],
        "region": ["North", "North", None],
        "format": ["Mall"],
        "open_date": [43831, 43831, 43831.75, "soon"],
    },
    "Chart_of_Accounts": {
        "account_name": [None, "Rent", "SALES TEA", "Interest", "x"],
        "pnl_group": [None, "Revenue", "G&A", "Below EBIT"],
        "sub_group": [None, "A & <B>"],
        "pnl_order": [None, 1, 2],
    },
}
DAMAGED_FILES = [
    (900, "not a workbook.xlsx", datetime(2026, 12, 1), b"plain text"),
    (
        901,
        "cut off.xlsx",
        datetime(2026, 12, 1),
        build_workbook({"Chart_of_Accounts": [["account_name"]]})[:-40],
    ),
]


@pytest.fixture(scope="module")
def submitted():
    """Return the generated workbook files and their source rows by sheet, with rows sorted oldest first."""
    rng = Random(4)
    files = []
    rows_by_sheet = defaultdict(list)
    for file_id in range(30):
        received_at = datetime(2026, 3, rng.randint(1, 6), rng.choice([8, 9]))
        sheets = {}
        for sheet_name in rng.sample(list(CELLS), 3):
            header = rng.sample(list(CELLS[sheet_name]), len(CELLS[sheet_name]))
            sheets[sheet_name] = [header]
            for row_number in range(2, 8):
                row = (
                    {column: rng.choice(CELLS[sheet_name][column]) for column in header}
                    if row_number != 4
                    else {}
                )
                sheets[sheet_name].append(list(row.values()))
                if any(value is not None for value in row.values()):
                    rows_by_sheet[sheet_name].append(
                        {"at": received_at, "file": file_id, "row": row_number, **row}
                    )
        files.append(
            (
                file_id,
                "book.xlsx",
                received_at,
                build_workbook(sheets, shared_strings=file_id % 2 == 0),
            )
        )
    for rows in rows_by_sheet.values():
        rows.sort(key=lambda row: (row["at"], row["file"], row["row"]))
    return files + DAMAGED_FILES, rows_by_sheet


@pytest.fixture(scope="module")
def sheets(submitted):
    return submitted[1]


@pytest.fixture(scope="module")
def books(submitted, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("books"),
        {**messy_books.tables(), "workbook_files": submitted[0]},
    )


def cell_to_decimal(cell, step="0.01"):
    return (
        Decimal(str(cell)).quantize(Decimal(step), ROUND_HALF_EVEN)
        if isinstance(cell, (int, float))
        else None
    )


def expected_budget_cells(sheets):
    for row in sheets["Budget_by_Month"]:
        account = row["account_name"] and row["account_name"].strip().title()
        for label, period in MONTHS.items():
            yield row["file"], row["row"], period, row[
                "cost_center"
            ], account, cell_to_decimal(row[label])


def group_revisions_by_key(sheets):
    """Sum revision amounts by budget key and file, ordering each key's files oldest first."""
    revisions = defaultdict(lambda: defaultdict(Decimal))
    for file_id, _, period, cost_center, account, amount in expected_budget_cells(
        sheets
    ):
        if amount is not None:
            revisions[cost_center, account, period][file_id] += amount
    return revisions


def get_store_attributes(row):
    open_date = (
        None
        if row["open_date"] == "soon"
        else date(1899, 12, 30) + timedelta(int(row["open_date"]))
    )
    return row["store_name"], row["region"], row["format"], open_date


def expected_latest_chart(sheets):
    rows = sheets["Chart_of_Accounts"]
    latest_rows = [
        [row[column] for column in schemas.CHART_OF_ACCOUNTS]
        for row in rows
        if row["file"] == rows[-1]["file"]
    ]
    return create_arrow_table(schemas.CHART_OF_ACCOUNTS, latest_rows)


def count_and_sum_by_key(rows):
    """Return the row count and the sum of the last column, grouped by all preceding columns."""
    totals = defaultdict(lambda: (0, 0))
    for *key, amount in rows:
        count, total_amount = totals[tuple(key)]
        totals[tuple(key)] = (count + 1, total_amount + (amount or 0))
    return totals


def test_budget_ingest_matches_source_cells(spark, books, sheets, tmp_path):
    assert collect_sorted_rows(
        deliveries.budget_workbook_ingest(spark, books, str(tmp_path))
    ) == sort_rows(expected_budget_cells(sheets))
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("unreadable_workbooks"), "file_id"
    ) == [(900,), (901,)]


def test_parses_formula_error_empty_and_escaped_cells(spark, tmp_path):
    cells = [
        RawCell("n", "<f>1000+500</f><v>1.5E+3</v>"),
        RawCell("str", '<f>"1"&amp;"2"</f><v>12</v>'),
        RawCell("e", "<v>#REF!</v>"),
        RawCell("n", ""),
        "line_x000D_break",
    ]
    rows = [["text", "amount"], *([cell, cell] for cell in cells)]
    (tmp_path / "special.xlsx").write_bytes(build_workbook({"Sheet": rows}))
    sheet_df = read_workbook_sheets(
        spark, str(tmp_path), "Sheet", {"text": "string", "amount": schemas.MONEY}
    )
    expected = [
        (2, "1.5E+3", 1500),
        (3, "12", None),
        (4, "#REF!", None),
        (6, "line\rbreak", None),
    ]
    assert collect_sorted_rows(sheet_df, "sheet_row", "text", "amount") == expected


def test_decoder_handles_corrupt_files_without_raising():
    rng = Random(0)
    valid_workbook = build_workbook({"Sheet": [["text", "amount"], ["a", 1]]})
    files = []
    for file_id in range(20_000):
        # Corrupt a valid workbook by overwriting a few random bytes.
        content = bytearray(valid_workbook)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.choice([0, 1, 8, 12, 14, 255])
        files.append((file_id, "damaged.xlsx", small_books.ENTERED_AT, bytes(content)))
    batches = create_arrow_table(schemas.WORKBOOK_FILES, files).to_batches()
    errors = [
        error
        for batch in xlsx.decode(batches, ["Sheet"])
        for error in batch["problem"].to_pylist()
    ]
    assert any(errors) and not all(errors)


def test_budget_merge_keeps_latest_revision_and_is_idempotent(
    spark, books, sheets, tmp_path
):
    base_amounts = defaultdict(list)
    for *key, amount in collect_sorted_rows(run_sql("budget_long", books)):
        base_amounts[tuple(key)] += [] if amount is None else [amount]
    revisions = group_revisions_by_key(sheets)
    expected = []
    for key in {*base_amounts, *revisions}:
        base_total = sum(base_amounts[key]) if base_amounts[key] else None
        file_id, amount = [(None, base_total), *revisions[key].items()][-1]
        expected.append((*key, base_total, amount, file_id, len(revisions[key])))
    for _ in range(2):
        assert collect_sorted_rows(
            deliveries.budget_revision_merge(spark, books, str(tmp_path))
        ) == sort_rows(expected)


def test_budget_driver_merge_upserts_rows_and_rejects_null_keys(
    spark, books, sheets, tmp_path
):
    base_drivers = create_arrow_table(
        schemas.BUDGET_DRIVERS, messy_books.tables()["budget_drivers"]
    )
    merged = {row[:3]: (*row[3:], None) for row in collect_sorted_rows(base_drivers)}
    base_revenue = {key: values[2] or 0 for key, values in merged.items()}
    rejected_count = 0
    for row in sheets["Budget_Drivers"]:
        key = row["store"], row["period"], row["category"]
        measures = (
            cell_to_decimal(row["budget_units"], "1"),
            cell_to_decimal(row["budget_price"]),
            cell_to_decimal(row["budget_revenue"]),
        )
        if None in key:
            rejected_count += 1
        else:
            merged[key] = (*measures, row["file"])
    expected = [
        (*key, *values, (values[2] or 0) - base_revenue.get(key, 0))
        for key, values in merged.items()
    ]
    assert collect_sorted_rows(
        deliveries.budget_driver_merge(spark, books, str(tmp_path))
    ) == sort_rows(expected)
    assert (
        TableStore(spark, str(tmp_path)).read("budget_drivers_rejects").count()
        == rejected_count
    )


def test_store_history_adds_version_only_when_attributes_change(
    spark, books, sheets, tmp_path
):
    versions = defaultdict(
        list,
        {code: [(tuple(attributes), None)] for code, *attributes in messy_books.STORES},
    )
    deduplicated_rows = {
        (row["at"], row["store_code"]): row
        for row in sheets["Store_Master"]
        if row["store_code"]
    }
    for (received_at, code), row in deduplicated_rows.items():
        if not versions[code] or versions[code][-1][0] != get_store_attributes(row):
            versions[code].append((get_store_attributes(row), received_at))
    expected = []
    for code, history in versions.items():
        end_times = [valid_from for _, valid_from in history[1:]] + [None]
        for version, ((attributes, valid_from), valid_to) in enumerate(
            zip(history, end_times), 1
        ):
            expected.append(
                (code, version, *attributes, valid_from, valid_to, valid_to is None)
            )
    for _ in range(2):
        assert collect_sorted_rows(
            deliveries.store_master_history(spark, books, str(tmp_path))
        ) == sort_rows(expected)


def test_restatement_matches_full_fact_rebuild(spark, books, sheets, tmp_path):
    old_fact = run_sql("pnl_fact", books)
    new_fact = run_sql(
        "pnl_fact", books, chart_of_accounts=expected_latest_chart(sheets)
    )
    columns = ("period", "scenario", "account", "pnl_group", "amount")
    old_totals = count_and_sum_by_key(collect_sorted_rows(old_fact, *columns))
    new_totals = count_and_sum_by_key(collect_sorted_rows(new_fact, *columns))
    reclassified = {
        key[:3]: (key[3], amount)
        for key, (_, amount) in new_totals.items()
        if key not in old_totals
    }
    ebit_weights = defaultdict(
        lambda: -1, {"Revenue": 1, "Below EBIT": 0, "Intercompany": 0}
    )
    expected = []
    for (*key, old_group), (count, old_amount) in old_totals.items():
        if tuple(key) in reclassified:
            new_group, new_amount = reclassified[tuple(key)]
            ebit_change = (
                new_amount * ebit_weights[new_group]
                - old_amount * ebit_weights[old_group]
            )
            expected.append(
                (*key, old_group, new_group, count, old_amount, new_amount, ebit_change)
            )
    assert collect_sorted_rows(
        warehouse.chart_restatement(spark, books, str(tmp_path))
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("fact_pnl")
    ) == collect_sorted_rows(new_fact)


def test_restatement_is_empty_without_new_chart(spark, small_dir):
    assert warehouse.chart_restatement(spark, small_dir).isEmpty()


def test_warehouse_build_from_files_matches_build_from_tables(spark, books, sheets):
    accepted_by_file = dict(
        collect_sorted_rows(run_sql("extract_acceptance", books), "file_id", "accepted")
    )
    ledger = [
        record[3:]
        for record in collect_sorted_rows(run_sql("ledger_csv_ingest", books))
        if accepted_by_file[record[0]]
    ]
    tables = {
        "gl_raw": create_arrow_table(
            schemas.RAW_LEDGER,
            [(row_id, *row[1:]) for row_id, row in enumerate(ledger)],
        )
    }
    tables["chart_of_accounts"] = expected_latest_chart(sheets)
    facts = [
        row
        for row in collect_sorted_rows(run_sql("pnl_fact", books, **tables))
        if row[-1] == "Actual"
    ]
    assert facts
    group_by_account = dict(
        collect_sorted_rows(
            run_sql("chart_rows", books, **tables), "account", "pnl_group"
        )
    )
    for (cost_center, account, period), amount_by_file in group_revisions_by_key(
        sheets
    ).items():
        group, amount = (
            group_by_account.get(account) or "UNMAPPED",
            list(amount_by_file.values())[-1],
        )
        facts.append(
            (
                period,
                cost_center,
                account,
                group,
                -amount if group == "Revenue" else amount,
                "Budget",
            )
        )
    regions = {
        row["store_code"]: row["region"]
        for row in sheets["Store_Master"]
        if row["store_code"]
    }
    regions.update(HQ="HQ", UNASSIGNED="Unknown")
    totals = count_and_sum_by_key(
        (scenario, period, group, regions.get(code), amount)
        for period, code, _, group, amount, scenario in facts
    )
    summary_df = warehouse.warehouse_build_from_files(spark, books)
    assert collect_sorted_rows(summary_df) == sort_rows(
        key + measures for key, measures in totals.items()
    )


def test_all_lines_are_unmapped_without_workbooks(spark, tmp_path):
    csv_content = "header\n1,D1,2026-09-03,ST-1,Sales,-5,,2026-09-03 10:00:00\n"
    files = [
        (file_id, "sent twice.csv", "ledger", small_books.ENTERED_AT, csv_content)
        for file_id in (1, 2)
    ]
    summary_df = warehouse.warehouse_build_from_files(
        spark, write_inputs(tmp_path, {"csv_files": files})
    )
    assert collect_sorted_rows(summary_df) == [
        ("Actual", "2026-09", "UNMAPPED", None, 1, -5)
    ]


def test_single_store_revision_neither_reads_nor_rewrites_other_partitions(
    spark, tmp_path
):
    budget = [
        (f"ST-{store_number:02}", "Rent", *[1] * 12) for store_number in range(200)
    ]
    revision = build_workbook(
        {
            "Budget_by_Month": [
                [*schemas.BUDGET_IDS, "Sep-26", "Oct-26"],
                ["ST-07", "Rent", 5, 6],
            ]
        }
    )

    def run_merge(*files):
        input_dir = write_inputs(
            tmp_path / f"in-{len(files)}",
            {"budget_wide": budget, "workbook_files": files},
        )
        return deliveries.budget_revision_merge(spark, input_dir, str(tmp_path / "out"))

    affected_partitions = list_partitions(
        run_merge().filter("cost_center = 'ST-07'"), by_hash("cost_center")
    )
    with unreadable(
        TableStore(spark, str(tmp_path / "out")).read(
            "budget", set(range(32)) - set(affected_partitions)
        )
    ) as untouched_files:
        merged_df = run_merge((1, "revision.xlsx", small_books.ENTERED_AT, revision))
    assert collect_sorted_rows(
        merged_df.filter("revisions > 0"), "cost_center", "amount"
    ) == [("ST-07", 5), ("ST-07", 6)]
    assert (
        merged_df.count(),
        len(untouched_files),
        len(set(merged_df.inputFiles()) - untouched_files),
    ) == (2400, 31, 1)
