"""Tests for commentary drafting and claim validation. All texts and payloads defined here are synthetic."""

import json
import re
import unicodedata
from datetime import datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.glossary import VIETNAMESE
from closebook.plans import commentary
from tests.support.tables import collect_sorted_rows, run_sql, write_inputs, write_table

NOW = datetime(2026, 10, 1)
PAYLOAD = {
    "period": "2026-09",
    "revenue": {"actual_m": 12340, "budget_m": 12900, "var_m": -560, "var_pct": -4.3},
    "gross_margin_pct": {"actual": 41.0, "budget": 44.5},
    "ebit": {"actual_m": 2026, "budget_m": 150, "var_m": 1876, "var_pct": 1250.7},
    "revenue_bridge": {"volume_effect_m": -610, "price_effect_m": 52},
    "top_store_misses": [
        {"store": "ST-04", "var_m": -301},
        {"store": "ST-1042", "var_m": -95},
    ],
    "top_store_beats": [{"store": "UNASSIGNED", "var_m": 66}],
}
CLAIMS = {
    "Kỳ 9/2026 doanh số thiếu 560 (−4,3%); mục tiêu là 12.900, thực tế chỉ 12.340.": [
        "confirmed"
    ]
    * 4,
    "Doanh thu thấp hơn ngân sách 560 triệu.": ["confirmed"],
    "Khoảng cách với kế hoạch là 560 triệu.": ["confirmed"],
    "Sổ 09/2026 khép lại với 2.026 triệu lãi hoạt động. Khoảng cách với kế hoạch là 1876 triệu.": [
        "confirmed"
    ]
    * 2,
    "EBIT đạt 2026 triệu. Lãi gộp 41,0%, mục tiêu 44,5%. Cần ghé thăm: ST-1042 (-95 triệu).": [
        "confirmed"
    ]
    * 4,
    "Doanh thu đạt 12.900 triệu; kế hoạch đặt ra 12.340 triệu.": ["wrong_metric"] * 2,
    unicodedata.normalize("NFD", "Tháng 9: hiệu ứng lượng 52, hiệu ứng giá 52."): [
        "wrong_metric",
        "confirmed",
    ],
    "ST-04 (−95 triệu), ST-77 (+66 triệu).": ["wrong_store"] * 2,
    "Doanh thu tăng 560 triệu. EBIT chênh −1.876 triệu.": ["wrong_direction"] * 2,
    "Điểm sáng kỳ này: ST-04 (301 triệu).": ["wrong_direction"],
    "Doanh thu đạt 12,340 triệu, giảm 4.3%.": ["wrong_notation"] * 2,
    "EBIT đạt 999 triệu, chênh 1.2.3. Mưa lấy đi 52 triệu.": [
        "unsupported",
        "unsupported",
        "unattributed",
    ],
    "Doanh thu cao hơn ngân sách 560 triệu.": ["wrong_direction"],
    "EBIT thấp hơn ngân sách 1.876 triệu.": ["wrong_direction"],
    "Biên lợi nhuận gộp thực tế đạt 41,0%, cao hơn ngân sách 44,5%.": [
        "confirmed",
        "wrong_direction",
    ],
    "ST-04 (301 triệu) vượt ngân sách.": ["wrong_direction"],
    "Chi phí thuê đạt 12.340 triệu.": ["unattributed"],
    "Doanh thu giảm còn 12.340 triệu.": ["confirmed"],
    "Doanh thu đạt 12.340, còn chi phí thuê ghi 12.900. Tiền điện đạt 12.340.": [
        "confirmed",
        *["unattributed"] * 2,
    ],
    "DOANH THU ĐẠT 12.340, CÒN VỚI 2.026 TRIỆU, EBIT VƯỢT DỰ TOÁN": ["confirmed"] * 2,
    "Ngân sách giao 150 triệu; EBIT ghi 2.026 triệu, nhưng doanh thu giảm.": [
        "confirmed"
    ]
    * 2,
}


def write_commentary_inputs(data_dir, texts, payloads=(PAYLOAD,)):
    payload_rows = [
        (payload_id, "unit", NOW, json.dumps(payload))
        for payload_id, payload in enumerate(payloads, 1)
    ]
    commentary_rows = [
        (doc_id, payload_id, NOW, text)
        for doc_id, (payload_id, text) in enumerate(texts)
    ]
    return write_inputs(
        data_dir,
        {
            "payload_files": [*payload_rows, (99, "unit", NOW, "{")],
            "commentaries": commentary_rows,
        },
    )


def test_guardrail_flags_only_figures_missing_from_payload(spark, tmp_path):
    suspects_by_text = {
        "ST-04 tháng 9/2026: 12.340": [],
        "giảm 560 (−4,3%)": [],
        "-66": [-66],
        "44,5% trừ 41,0% là 3,5 điểm": [3.5],
        "999 và 999": [999],
        "41,1 và 41,2": [41.2],
        "12340": [40, 123],
        "Không có số.": [],
    }
    verdicts_df = commentary.commentary_verify(
        spark,
        write_commentary_inputs(tmp_path, [(1, text) for text in suspects_by_text]),
    )
    expected = [
        (doc_id, suspects, not suspects)
        for doc_id, suspects in enumerate(suspects_by_text.values())
    ]
    assert collect_sorted_rows(verdicts_df, "doc_id", "suspects", "passed") == expected


def test_claim_verdicts_depend_on_surrounding_text(spark, tmp_path):
    edge_cases = [
        (99, "EBIT đạt 5"),
        (None, "EBIT đạt 5"),
        (1, None),
        (1, "Không có số."),
    ]
    verdicts_df = commentary.commentary_claim_check(
        spark,
        write_commentary_inputs(tmp_path, [(1, text) for text in CLAIMS] + edge_cases),
    )
    expected = enumerate([*CLAIMS.values(), ["no_payload"], ["no_payload"]])
    assert collect_sorted_rows(verdicts_df, "doc_id", "figure_no", "verdict") == [
        (doc_id, figure_no, verdict)
        for doc_id, verdicts in expected
        for figure_no, verdict in enumerate(verdicts, 1)
    ]


def test_direction_terms_are_checked_for_both_signs_before_and_after_figure(
    spark, tmp_path
):
    cases, direction_terms = [], [
        term for term in VIETNAMESE.terms.items() if term[1].direction
    ]
    metrics = {"Doanh thu": PAYLOAD["revenue"], "EBIT": PAYLOAD["ebit"]}
    for (phrase, meaning), (name, section) in product(direction_terms, metrics.items()):
        verdict = (
            "confirmed"
            if meaning.direction * section["var_m"] > 0
            else "wrong_direction"
        )
        cases += [
            (f"{name} {phrase} {section[f'{measure}_m']:,} triệu", verdict)
            for measure in meaning.measures
        ]
        cases.append((f"{name} đạt {section['actual_m']:,} triệu; {phrase}", verdict))
    texts = [(1, text.replace(",", ".").replace("-", "")) for text, _ in cases]
    verdicts = collect_sorted_rows(
        commentary.commentary_claim_check(
            spark, write_commentary_inputs(tmp_path, texts)
        ),
        "doc_id",
        "verdict",
    )
    assert [(cases[doc_id][0], verdict) for doc_id, verdict in verdicts] == cases


def test_claim_check_supports_custom_glossary_terms(spark, tmp_path):
    data_dir = write_commentary_inputs(
        tmp_path,
        [
            (
                1,
                "Top line (net) fell short by 560. Payroll 560. EBIT fell short by 1.876.",
            )
        ],
    )
    terms = {
        "phrase": ["Top line (net)", "fell short by", "payroll"],
        "subject": ["revenue", None, "wages"],
        "measures": [[], ["var"], None],
        "direction": [None, -1, None],
    }
    pq.write_table(pa.table(terms), tmp_path / "claim_terms.parquet")
    verdicts = collect_sorted_rows(
        commentary.commentary_claim_check(spark, data_dir), "figure_no", "verdict"
    )
    assert verdicts == [(1, "confirmed"), (2, "unattributed"), (3, "wrong_direction")]


def test_review_notes_are_mostly_confirmed_and_include_each_attribution_error(
    spark, supplied_dir
):
    counts = dict(
        collect_sorted_rows(
            commentary.review_note_claim_check(spark, supplied_dir)
            .groupBy("verdict")
            .count()
        )
    )
    for verdict in ("wrong_metric", "wrong_store", "wrong_direction", "unattributed"):
        assert 0 < counts[verdict] < 0.15 * counts["confirmed"]


def test_nearly_all_valid_figures_in_supplied_drafts_are_attributed(
    spark, supplied_dir
):
    counts = dict(
        collect_sorted_rows(
            commentary.commentary_claim_check(spark, supplied_dir)
            .groupBy("verdict")
            .count()
        )
    )
    mismatch_count = sum(
        count for verdict, count in counts.items() if verdict.startswith("wrong")
    )
    assert counts.get("unattributed", 0) < 0.01 * counts["confirmed"]
    assert 0 < mismatch_count < 0.05 * counts["confirmed"]


def test_template_commentary_figures_match_payload(spark, messy_dir):
    figure_cols = [
        "revenue_actual_m",
        "revenue_budget_m",
        "revenue_var_m",
        "revenue_var_pct",
        "margin_actual_pct",
    ]
    figure_cols += ["ebit_actual_m", "ebit_var_m", "volume_effect_m", "price_effect_m"]
    drafts = commentary.commentary_from_close(spark, messy_dir).toArrow()
    assert collect_sorted_rows(drafts, "period", "region", "figures", "passed") == [
        (period, region, [figure for figure in figures if figure is not None], True)
        for period, region, *figures in collect_sorted_rows(
            run_sql("regional_payloads", messy_dir), "period", "region", *figure_cols
        )
    ]
    assert all(
        f" {int(period[5:])}/{period[:4]}" in text
        for period, text in collect_sorted_rows(drafts, "period", "text")
    )


def test_template_commentary_passes_claim_check(spark, tmp_path):
    drafts_df = commentary.commentary_prompts_and_templates(
        spark, write_commentary_inputs(tmp_path / "before", [])
    )
    ((text,),) = collect_sorted_rows(drafts_df, "text")
    verdicts_df = commentary.commentary_claim_check(
        spark, write_commentary_inputs(tmp_path / "after", [(1, text)])
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("confirmed",)] * 9


@pytest.mark.parametrize(
    "poor_draft", ["Doanh thu đạt 777 triệu.", "Tháng này ổn.", None]
)
def test_invalid_model_draft_falls_back_to_template(spark, tmp_path, poor_draft):
    def fake_model(prompts):
        return [
            (
                "Doanh thu đạt 12.340 triệu."
                if '"actual_m":12340' in prompt
                else poor_draft
            )
            for prompt in prompts
        ]

    data_dir = write_commentary_inputs(
        tmp_path, [], [PAYLOAD, {"ebit": {"actual_m": -5}}]
    )
    drafts_df = commentary.commentary_prompts_and_templates(spark, data_dir, fake_model)
    expected = [(1, "model", [12340], True), (2, "template", [-5], True)]
    assert (
        collect_sorted_rows(drafts_df, "payload_id", "drafted_by", "figures", "passed")
        == expected
    )


def get_text_shuffle_sizes(spark, base_dir, plan_of, claim_check, table, size_mb):
    """Return the partition count of each doc_id shuffle in the claim check's plan for `size_mb` MB of text."""
    rows = [(doc_id, 1, NOW, "EBIT 52;" * 2**17) for doc_id in range(size_mb)]
    data_dir = write_inputs(base_dir / str(size_mb), {})
    write_table(base_dir / str(size_mb) / f"{table}.parquet", "commentaries", rows)
    plan = plan_of(claim_check(spark, data_dir))
    return [
        int(num_partitions)
        for num_partitions in re.findall(r"hashpartitioning\(doc_id#\w+, (\d+)\)", plan)
    ]


def test_commentary_partition_count_scales_with_input_size(spark, tmp_path, plan_of):
    claim_check = commentary.commentary_claim_check
    (small_count,), (large_count,) = (
        get_text_shuffle_sizes(
            spark, tmp_path, plan_of, claim_check, "commentaries", size_mb
        )
        for size_mb in (11, 35)
    )
    assert large_count == 3 * small_count


def test_review_note_partition_count_scales_with_input_size(spark, tmp_path, plan_of):
    claim_check = commentary.review_note_claim_check
    (small_count,), (large_count,) = (
        get_text_shuffle_sizes(
            spark, tmp_path, plan_of, claim_check, "review_notes", size_mb
        )
        for size_mb in (11, 35)
    )
    assert large_count == 3 * small_count
