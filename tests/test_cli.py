"""CLI tests, from ingesting four manually maintained source files to verifying commentary."""

import csv

import pytest

from closebook import schemas
from closebook.cli import main
from closebook.functions.periods import MONTH_NAMES
from closebook.sources.store import TableStore
from tests.support import small_books
from tests.support.tables import collect_sorted_rows, write_table
from tests.support.xlsx import build_workbook


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def source_files(tmp_path):
    def write_csv(name, header, rows):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([header, *(row[: len(header)] for row in rows)])

    write_csv("ledger.csv", list(schemas.RAW_LEDGER), small_books.LEDGER)
    write_csv(
        "untimed.csv",
        list(schemas.RAW_LEDGER)[:-1],
        [(f"GL-{row[0]}", *row[1:]) for row in small_books.LEDGER],
    )
    write_csv("sales.csv", list(schemas.ACTUAL_DRIVERS), small_books.ACTUAL_SALES)
    budget_sheets = {
        "Budget_by_Month": [
            [*schemas.BUDGET_IDS, *(f"{name}-26" for name in MONTH_NAMES)],
            *small_books.BUDGET,
        ],
        "Budget_Drivers": [list(schemas.BUDGET_DRIVERS), *small_books.PLANNED_SALES],
    }
    master_sheets = {
        "Chart_of_Accounts": [list(schemas.CHART_OF_ACCOUNTS), *small_books.CHART],
        "Store_Master": [
            list(schemas.STORE_MASTER),
            *([*store[:4], 43831] for store in small_books.STORES),
        ],
    }
    (tmp_path / "budget.xlsx").write_bytes(build_workbook(budget_sheets))
    (tmp_path / "master.xlsx").write_bytes(build_workbook(master_sheets))


def test_end_to_end_from_source_files_to_verified_commentary(
    run, source_files, tmp_path, capsys
):
    source_args = "--ledger @untimed.csv --budget @budget.xlsx --master @master.xlsx --sales @sales.csv"
    assert run(f"land {source_args} --input @in --renumber --single-line") == 0
    assert run("close --input @in --output @out --period 2026-09") == 0
    assert run("check --input @in --output @out --period 2026-09") == 0
    assert (
        run("check --input @in --output @out --period 2026-09 --control-total 10") == 1
    )
    assert run("paths fact_pnl --output @out --published") == 0
    stdout = capsys.readouterr().out
    assert "6 of 6 checks passed" in stdout
    assert f"{tmp_path}/out/fact_pnl\n" in stdout

    # Synthetic drafts: the first is accurate; the second cites a figure that is not in the payload.
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts/2026-09.txt").write_text(
        "Tháng 9/2026:\ndoanh thu 3.100 triệu (−6,1%).", encoding="utf-8"
    )
    assert run("verify --texts @texts --output @out") == 0
    (tmp_path / "texts/2026-09.txt").write_text(
        "Biên gộp thấp hơn 4,8 điểm.", encoding="utf-8"
    )
    assert run("verify --texts @texts --output @out") == 1
    assert "[4.8]" in capsys.readouterr().out


def test_verify_checks_texts_against_payload_directory(run, tmp_path):
    (tmp_path / "north.json").write_text('{"var_m": -72}')
    (tmp_path / "broken.json").write_text('{"var_m": -72')
    (tmp_path / "north.txt").write_text("72")
    assert run("verify --texts @ --payloads @") == 0
    (tmp_path / "broken.txt").write_text("72")
    assert run("verify --texts @ --payloads @") == 1


def test_verify_reports_every_rejected_text(run, tmp_path, capsys):
    for number in range(150):
        (tmp_path / f"text-{number}.txt").write_text(str(number))
    assert run("verify --texts @ --payloads @") == 1
    stdout = capsys.readouterr().out
    assert all(
        f"text-{number}.txt,False,1,[{number}.0]" in stdout for number in range(150)
    )


def test_land_fails_on_non_numeric_line_id(run, source_files, spark, tmp_path, caplog):
    land_command = "land --ledger @ledger.csv --budget @budget.xlsx --master @master.xlsx --sales @sales.csv --input @in"
    valid_csv = (tmp_path / "ledger.csv").read_text()
    (tmp_path / "ledger.csv").write_text(valid_csv.replace("\n3,", "\nx3,"))
    assert run(land_command) == 1
    assert "line_id is no whole number: 1" in caplog.text
    rejected_df = spark.read.parquet(f"{tmp_path}/in/refused_lines")
    assert collect_sorted_rows(rejected_df, "line_id", "reject_reason") == [
        ("x3", "line_id")
    ]
    (tmp_path / "ledger.csv").write_text(valid_csv)
    assert run(land_command) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/in/gl_raw.parquet"))
        == small_books.LEDGER
    )


def test_report_and_pack_require_only_stored_warehouse(
    run, small_warehouse, spark, tmp_path, capsys
):
    assert (
        run(
            f"--rows 1 report warehouse_slice --warehouse {small_warehouse} --scenario Budget --groups COGS"
        )
        == 0
    )
    assert capsys.readouterr().out.count("COGS,1650000000.00,Budget") == 12
    assert (
        run(
            f"pack --warehouse {small_warehouse} --output @pack --period 2026-09 --slice-period 2026-08"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "headline_kpis,2026-09,1,750000000.00,1150000000.00" in stdout
    assert "warehouse_slice,2026-08,5,900000000.00,5450000000.00" in stdout
    assert spark.read.parquet(f"{tmp_path}/pack/warehouse_slice").count() == 5


def test_warehouse_loaded_from_files_fails_check_against_different_input(
    run, source_files, messy_dir, spark, tmp_path
):
    assert (
        run(
            "load-files --extracts @ledger.csv --workbooks @ --output @out --period 2026-09"
        )
        == 0
    )
    assert TableStore(spark, str(tmp_path / "out")).read("fact_pnl").count() == 57
    assert run(f"check --input {messy_dir} --output @out --period 2026-09") == 1


def test_stages_run_individually(run, small_dir, spark, tmp_path, capsys):
    dir_args = f"--input {small_dir} --output @out"
    assert run(f"load {dir_args} --period 2026-09 --control-total 9") == 0
    (initial_version,) = TableStore(spark, str(tmp_path / "out")).versions("fact_pnl")
    assert run("compact fact_pnl --output @out") == 0
    assert run(f"analyse {dir_args} --period 2026-09") == 0
    assert run(f"export {dir_args}") == 0
    assert run("paths fact_pnl --output @out --unused") == 0
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout
        for expected in ("3100.0", f"{tmp_path}/out/payloads\n", initial_version)
    )


def test_rejected_load_returns_nonzero_exit_code(run, small_dir, caplog):
    assert run(f"load --input {small_dir} --output @out --period 2026-10") == 1
    assert "latest_period is 2026-09, expected 2026-10" in caplog.text


def test_report_writes_all_rows_regardless_of_display_limit(
    run, small_dir, spark, tmp_path
):
    assert run(f"--rows 1 report dim_costcenter --input {small_dir} --output @out") == 0
    assert (
        TableStore(spark, str(tmp_path / "out")).read("dim_costcenter_report").count()
        == 4
    )


def test_stream_processes_pending_inbox_files(run, small_dir, spark, tmp_path):
    write_table(
        tmp_path / "inbox/gl_raw/first.parquet", "gl_raw", small_books.LEDGER[:2]
    )
    assert run(f"stream fact --inbox @inbox --input {small_dir} --output @out") == 0
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path / "out")).read("actual_lines"), "amount"
    ) == [(1_000_000_000,)]
