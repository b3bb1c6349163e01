"""Tests for directory ingestion, skipped-file logging, and commentary-to-payload matching. All files are synthetic."""

import pytest

from closebook.plans.commentary import commentary_verify
from closebook.plans.deliveries import (
    budget_workbook_ingest,
    extract_acceptance,
    payload_json_ingest,
)
from closebook.sources.folders import read_commentaries
from closebook.sources.store import TableStore
from tests.support.tables import collect_sorted_rows


@pytest.fixture
def deliver(tmp_path):
    """Write files into an input directory whose name needs escaping in a URI."""
    data_dir = tmp_path / "100% delivered"

    def write_files(table, files):
        for name, content in files.items():
            (data_dir / table / name).parent.mkdir(parents=True, exist_ok=True)
            (data_dir / table / name).write_text(content, encoding="utf-8")
        return str(data_dir)

    return write_files


def test_commentary_matches_payload_by_directory_and_full_file_stem(spark, deliver):
    figures = {
        "north/2026-09.json": 1,
        "south/2026-09.json": 2,
        "u1.2026-08.json": 3,
        "u1.2026-09.JSON": 4,
    }
    payloads = {
        name: f'{{"ebit": {{"actual_m": {figure}}}}}'
        for name, figure in figures.items()
    }
    deliver(
        "payload_files",
        {
            **payloads,
            "u1.2026-09.reissue.json": '{"ebit": {"actual_m": 5}}',
            "a+b c.json": "",
        },
    )
    texts = {
        "north/2026-09.txt": "1 2",
        "south/2026-09.TXT": "2",
        "u1.2026-08.txt": "4",
        "u1.2026-09.txt": "4",
    }
    data_dir = deliver("commentaries", {**texts, "a+b c.txt": "", "u1.txt": "3"})

    assert collect_sorted_rows(
        payload_json_ingest(spark, data_dir), "unit_code", "readable", "ebit_actual_m"
    ) == [
        ("a+b c", False, None),
        ("north/2026-09", True, 1),
        ("south/2026-09", True, 2),
        ("u1.2026-08", True, 3),
        ("u1.2026-09", True, 4),
        ("u1.2026-09.reissue", True, 5),
    ]
    verdicts_df = commentary_verify(spark, data_dir).join(
        read_commentaries(spark, f"{data_dir}/commentaries"), "doc_id"
    )
    assert collect_sorted_rows(
        verdicts_df.select("file_name", "payload_found", "suspects")
    ) == [
        ("a+b c.txt", True, []),
        ("north/2026-09.txt", True, [2]),
        ("south/2026-09.TXT", True, []),
        ("u1.2026-08.txt", True, [4]),
        ("u1.2026-09.txt", True, []),
        ("u1.txt", False, [3]),
    ]


def test_accepts_nested_uppercase_and_empty_extracts_and_logs_skipped_files(
    spark, deliver, caplog
):
    names = (
        "ledger/a.csv",
        "ledger/B.CSV",
        "ledger/2026/d.csv",
        "ledger/f.tsv",
        "legder/g.csv",
    )
    record = "7,,2026-09-03,,,,,2026-09-03 10:00:00\n"
    files = {
        name: "header\n" + record * record_count
        for record_count, name in enumerate(names, 1)
    }
    data_dir = deliver("csv_files", {**files, "ledger/e.csv": ""})
    assert collect_sorted_rows(
        extract_acceptance(spark, data_dir), "records", "accepted"
    ) == [(count, True) for count in range(4)]
    assert "ledger/f.tsv is not loaded: it is no .csv file" in caplog.text
    assert (
        "legder/g.csv is not loaded: it lies neither in ledger/ nor in drivers/"
        in caplog.text
    )


def test_hidden_files_and_directories_are_skipped_and_logged(spark, deliver, caplog):
    names = ("a.txt", "_draft.txt", "north/.b.txt", "_old/c.txt", "_unit=7/d.txt")
    commentaries_df = read_commentaries(
        spark, f"{deliver('commentaries', dict.fromkeys(names, '1'))}/commentaries"
    )
    assert collect_sorted_rows(commentaries_df, "file_name") == [
        ("_unit=7/d.txt",),
        ("a.txt",),
    ]
    assert sorted(
        message for message in caplog.messages if "not loaded" in message
    ) == [
        f"{path} is not loaded: its name marks it as hidden"
        for path in ("_draft.txt", "_old", "north/.b.txt")
    ]


def test_empty_workbook_is_listed_as_unreadable(spark, deliver, tmp_path):
    assert budget_workbook_ingest(
        spark, deliver("workbook_files", {"q3/E.XLSX": ""}), str(tmp_path / "out")
    ).isEmpty()
    assert (
        TableStore(spark, str(tmp_path / "out")).read("unreadable_workbooks").count()
        == 1
    )
