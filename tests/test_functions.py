"""Tests for column expressions, using worked examples and Python reference implementations on random text."""

import json
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from closebook.functions import figures, json_text, money, periods, text
from closebook.schemas import MONEY_TOTAL
from tests.support.tables import create_df


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each value, or to each tuple of values."""

    def apply(function, values, data_type="string"):
        rows = [
            (index, *(value if isinstance(value, tuple) else (value,)))
            for index, value in enumerate(values)
        ]
        arg_cols = [f"argument_{index}" for index in range(len(rows[0]) - 1)]
        df = create_df(
            spark, {"index": "int", **dict.fromkeys(arg_cols, data_type)}, rows
        ).repartition(1)
        return [
            result
            for _, result in sorted(
                df.select("index", function(*map(col, arg_cols))).collect()
            )
        ]

    return apply


def random_texts(fragments, count=3000, longest=7):
    rng = Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_account_key_examples(evaluate):
    cases = {
        "r&d kitchen": "R&D Kitchen",
        "\tcogs-TEA\xa0": "COGS-Tea",
        "Cogs-Tea": "COGS-Tea",
        "manager's 3rd": "Manager'S 3Rd",
        "PHÍ VỆ SINH": "Phí Vệ Sinh",
        "  ": "",
        None: None,
    }
    assert evaluate(text.account_key, cases) == list(cases.values())


def test_account_key_matches_python(evaluate):
    names = random_texts(
        [
            "Ab",
            "A",
            "b",
            "COGS",
            "Cogs",
            "đ",
            "Ệ",
            " ",
            " ",
            "-",
            "|",
            "&",
            "1",
            "\t",
            "$",
            "\\",
        ]
    )
    assert evaluate(text.account_key, names) == [
        name.strip().title().replace("Cogs", "COGS") for name in names
    ]


def test_account_key_accepts_custom_acronyms(evaluate):
    keys = evaluate(
        lambda name: text.account_key(name, ["VAT"]), ["vat due", "Vat Due", "COGS"]
    )
    assert keys == ["VAT Due", "VAT Due", "Cogs"]


def test_cost_center_key(evaluate):
    cases = {
        "ST-7": "ST-07",
        " ST-7\t": "ST-07",
        "ST-123": "ST-123",
        "st-7": "st-7",
        "HQ-7": "HQ-7",
        "HQ\n": "HQ",
    }
    assert evaluate(text.cost_center_key, [*cases, None, "", "\xa0"]) == [
        *cases.values(),
        *["UNASSIGNED"] * 3,
    ]


def test_fingerprints_match_only_for_duplicate_rows(evaluate):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a|1:b", None),
        ("a", "b"),
        ("ab", ""),
        ("A", "b"),
    ]
    fingerprints = evaluate(
        lambda *_: text.fingerprint(["argument_0", "argument_1"]), pairs + pairs
    )
    assert len({bytes(value) for value in fingerprints}) == len(pairs)


def test_parse_amount_matches_python(evaluate):
    def parse_in_python(raw):
        digits = raw.strip().replace(",", "")
        return (
            Decimal(digits)
            if re.fullmatch(r"[+-]?[0-9]{1,18}(\.[0-9]{1,2})?", digits)
            else None
        )

    amounts = random_texts(
        ["1", "0", "25", "999999999", ",", ".", "-", "+", " ", "\n", "e"], longest=5
    )
    assert evaluate(money.parse_amount, amounts) == [
        parse_in_python(raw) for raw in amounts
    ]


def test_parse_date(evaluate):
    valid_dates = [
        "2026-09-03",
        " 2026-9-3 ",
        "03/09/2026",
        "3/9/2026\xa0",
        "03-Sep-2026",
        "3-SEP-2026",
    ]
    invalid_dates = [
        None,
        "",
        "31/02/2026",
        "09/23/2026",
        "29/2/2025",
        "3/9/26",
        "3-Set-2026",
        "2026-09",
        "0000-1-1",
    ]
    assert (
        evaluate(periods.parse_date, valid_dates + invalid_dates)
        == [date(2026, 9, 3)] * 6 + [None] * 9
    )


def test_parse_date_accepts_custom_formats(evaluate):
    dates = evaluate(
        lambda raw: periods.parse_date(raw, ["M.d.yyyy", "d-MMM-yy"]),
        ["9.3.2026", "3-Sep-69", "3/9/2026"],
    )
    assert dates == [date(2026, 9, 3), date(1969, 9, 3), None]
    with pytest.raises(ValueError, match="a day, a month and a year"):
        periods.parse_date(lit(""), ["yyyy-MM"])


def test_period_labels(evaluate):
    cases = {
        "Oct-26": "2026-10",
        "jan_26": "2026-01",
        "Mar-68": "2068-03",
        "Mar-69": "1969-03",
    }
    invalid_labels = ["Remark", "Oct-2026", "Okt-26", None]
    assert evaluate(periods.period_from_label, [*cases, *invalid_labels]) == [
        *cases.values(),
        *[None] * 4,
    ]


def test_periods_shift_across_years(evaluate):
    shifted = evaluate(
        lambda period: periods.shift_period(period, 3),
        ["2026-09", "2026-10", "2026-13", "Sep-26"],
    )
    assert shifted == ["2026-12", "2027-01", None, None]
    assert periods.subtract_months("2026-02", 3) == "2025-11"


def test_whole_millions_rounds_half_to_even(evaluate):
    amounts = [
        "500000",
        "1500000",
        "2500000",
        "2500000.01",
        "-2500000",
        "-3500000",
        "3499999.99",
    ]
    assert evaluate(money.whole_millions, amounts, MONEY_TOTAL) == [
        0,
        2,
        2,
        3,
        -2,
        -4,
        3,
    ]


def test_division_is_exact_near_rounding_ties(evaluate):
    rng = Random(0)
    pairs = [
        (Decimal(rng.randint(-99, 99)), Decimal(rng.choice([-40, -8, 3, 4, 20])))
        for _ in range(300)
    ]
    pairs += [
        (Decimal(25 * 10**18) + Decimal(offset), Decimal(10**20))
        for offset in ("-0.01", "0", "0.01")
    ]
    quotients = evaluate(
        lambda dividend, divisor: money.divide_half_even(dividend, divisor, 1),
        [*pairs, (1, 0)],
        MONEY_TOTAL,
    )
    assert quotients == [
        round(Fraction(dividend) / Fraction(divisor), 1) for dividend, divisor in pairs
    ] + [None]


def test_prorate_is_exact_when_product_exceeds_decimal_precision(evaluate):
    cases = [
        (100, 1, 3),
        (-100, 2, 3),
        (10**22 + 7, 10**21 + 3, 3 * 10**21 + 1),
        (-(10**22) - 7, 5, 7),
    ]
    shares = evaluate(
        lambda *columns: array(*money.prorate(*columns)), cases, MONEY_TOTAL
    )
    quotients = [int(Fraction(units * weight, total)) for units, weight, total in cases]
    assert shares == [
        [quotient, units * weight - quotient * total]
        for quotient, (units, weight, total) in zip(quotients, cases)
    ]


def test_formatted_figures_keep_sign_of_unrounded_value(evaluate):
    amounts = evaluate(
        lambda amount: money.format_millions(amount, True),
        [-300_000, 0, 12_340_400_000],
        MONEY_TOTAL,
    )
    assert amounts == ["-0", "+0", "+12,340"]
    assert evaluate(
        money.format_percent, [(-1, 10_000), (25, 2), (1, 0)], MONEY_TOTAL
    ) == ["-0.0%", "1250.0%", None]


def test_quoted_figures(evaluate):
    cases = {
        "ST-01 tháng 9/2026: 12.340": [12340],
        "72 (−3,8%) -5 -0": [72, 3.8, -5, 0],
        "12340 và 43.9": [123, 40, 43, 9],
        "ST-1042": [-104, 2],
        "THÁNG\xa09: 2050 triệu": [],
        None: [],
    }
    assert evaluate(figures.quoted_figures, cases) == list(cases.values())


def test_formatted_figures_round_trip(evaluate):
    values = [0.0, -0.1, 1999.0, 2026.5, -1234567.8]
    parsed = evaluate(
        lambda value: figures.quoted_figures(figures.format_figure(value, 1)),
        values,
        "double",
    )
    assert parsed == [[value] for value in values]


def test_is_json_matches_python(evaluate):
    def is_valid_json(document):
        try:
            json.loads(document, parse_constant=int)
        except ValueError:
            return False
        return True

    # Synthetic fragments; most combinations are malformed JSON.
    fragments = [
        '{"a":1}',
        '{"a":1,"a":[2]}',
        "[",
        "]",
        "{",
        "}",
        '"k":',
        ",",
        "1",
        "0",
        "NaN",
        "'s'",
        " ",
        "null",
    ]
    documents = random_texts(fragments, longest=4)
    assert evaluate(json_text.is_json, [*documents, None]) == [
        *map(is_valid_json, documents),
        False,
    ]


def test_json_numbers_skip_keys_and_strings(evaluate):
    document = (
        json.dumps(
            {"k1": 'a "2" \\', "n": [[-3, None], {"deep": True}], "s": "true 4"}
        )[:-1]
        + ', "e": 5e2}'
    )
    assert evaluate(json_text.json_numbers, [document, document[:-1], None]) == [
        [-3, 1, 500],
        [],
        [],
    ]
