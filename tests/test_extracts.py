"""Tests for CSV extracts and JSON payloads: lossless round trips and order-independent merges."""

import csv
import io
from datetime import datetime
from random import Random

import pytest

from closebook import schemas
from closebook.jobs.merge import merge_ledger
from closebook.operators.payloads import flatten_payloads
from closebook.plans.deliveries import ledger_csv_ingest
from closebook.sources.extracts import read_csv_source, split_records
from closebook.sources.folders import read_csv_files
from closebook.sources.inputs import read_inputs
from closebook.sources.payloads import read_payloads
from closebook.sources.store import TableStore
from tests.support.tables import (
    assert_same_table,
    create_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)

COLUMNS = {"a": "string", "b": "string", "c": "string"}


def as_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([list(COLUMNS), *records])
    return buffer.getvalue()


@pytest.mark.parametrize(
    "dialect",
    [{"lineterminator": "\r\n"}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}],
)
def test_csv_round_trip_preserves_arbitrary_fields(spark, tmp_path, dialect):
    rng, fragments = Random(0), ["x", "đ", " ", ",", '"', "\\", "\n", "\r\n", "#"]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) or None for _ in COLUMNS]
        for _ in range(800)
    ]
    records.append(['long ","\n' * 20_000, None, "end"])
    (tmp_path / "any.csv").write_bytes(as_csv(records, **dialect).encode("utf-8-sig"))
    records_df = split_records(
        read_csv_files(spark, str(tmp_path), "feed"), "feed", COLUMNS
    )
    expected = [(record_no, 3, *record) for record_no, record in enumerate(records, 1)]
    assert (
        collect_sorted_rows(records_df, "record_no", "field_count", *COLUMNS)
        == expected
    )


def test_unmatched_quote_does_not_corrupt_other_records(spark):
    content = 'a,b,c\n\n1,5" pipe,x\n\r\n2,y,z\n \n'
    files_df = create_df(
        spark, schemas.CSV_FILES, [(1, "name", "feed", datetime(2026, 10, 1), content)]
    )
    expected = [(1, 3, '5" pipe'), (2, 3, "y"), (3, 1, None)]
    assert (
        collect_sorted_rows(
            split_records(files_df, "feed", COLUMNS), "record_no", "field_count", "b"
        )
        == expected
    )


def test_csv_ingest_accepts_directory_in_place_of_table(spark, tmp_path):
    for feed in ("ledger", "drivers"):
        (tmp_path / "csv_files" / feed).mkdir(parents=True)
        (tmp_path / "csv_files" / feed / "day.csv").write_text(
            "header\n7,,,,,,,2026-09-03 10:00:00\nTOTAL,5\n"
        )
    records_df = ledger_csv_ingest(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "record_no", "line_id", "reject_reason") == [
        (1, 7, None),
        (2, None, "field_count"),
    ]


def test_csv_source_columns_are_read_as_strings(spark, tmp_path):
    records = [("007", 'say "hi",\nthen \\', None), ("1,250", " padded ", "đ")]
    (tmp_path / "source.csv").write_bytes(as_csv(records, lineterminator="\n").encode())
    assert collect_sorted_rows(read_csv_source(spark, str(tmp_path))) == sort_rows(
        records
    )


def test_payload_fields_are_parsed_independently(spark, tmp_path):
    # Synthetic documents with wrongly typed values, plus one truncated document.
    (tmp_path / "north.json").write_text(
        '{"top_store_misses": [{"store": "A"}, "none"], "gross_margin_pct": "soon", "ebit": {"var_pct": "NaN"},\n'
        ' "revenue": {"actual_m": 5, "budget_m": "pending", "var_m": [1], "var_pct": 2}, "period": "2026-09"}'
    )
    (tmp_path / "south.json").write_text('{"period": "2026-09", "revenue": {')
    (tmp_path / "west.json").write_text(
        '{"period": 202609, "revenue": {"actual_m": 12.0, "budget_m": 1e3, "var_m": 1.5, "var_pct": true},'
        ' "top_store_misses": [{"store": 7, "var_m": -3}, {"store": "B", "var_m": "4"}, null], "top_store_beats": []}'
    )
    payloads_df = flatten_payloads(read_payloads(spark, str(tmp_path)))
    columns = (
        "readable",
        "period",
        "revenue_actual_m",
        "revenue_budget_m",
        "revenue_var_pct",
        "ebit_var_pct",
    )
    assert collect_sorted_rows(payloads_df, "unit_code", *columns) == [
        ("north", True, "2026-09", 5, None, 2.0, None),
        ("south", False, None, None, None, None, None),
        ("west", True, None, 12, 1000, None, None),
    ]
    assert collect_sorted_rows(
        payloads_df, "unit_code", "revenue_var_m", "top_store_misses", "top_store_beats"
    ) == [
        ("north", None, [("A", None), None], None),
        ("south", None, None, None),
        ("west", None, [(None, -3), ("B", None), None], []),
    ]


def test_ledger_merge_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    ledger_df, files_df = read_inputs(spark, messy_dir, "gl_raw", "csv_files")
    for batch_filter in (
        "received_at >= '2026-10-03'",
        "received_at != '2026-10-02'",
        "true",
    ):
        merged_df = merge_ledger(
            ledger_df, files_df.filter(batch_filter), TableStore(spark, str(tmp_path))
        )
    assert_same_table(merged_df.toArrow(), run_sql("ledger_upsert", messy_dir))
    records = collect_sorted_rows(
        run_sql("ledger_csv_ingest", messy_dir), "file_id", "record_no", "reject_reason"
    )
    quarantine_df = (
        TableStore(spark, str(tmp_path)).read("ledger_rejects").drop("rejected_text")
    )
    assert collect_sorted_rows(quarantine_df) == [
        record for record in records if record[2]
    ]
