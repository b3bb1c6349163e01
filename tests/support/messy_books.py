"""Synthetic accounting data sampled from small pools of edge cases to produce many nulls, ties and duplicates.

The malformed amounts, dates, CSV records and JSON documents below are intentional.
"""

import csv
import io
import json
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

CHART = [
    ("Sales Tea", "Revenue", "Sales", 1),
    ("SALES TEA", "G&A", "Sales", 90),
    ("cogs-tea", "COGS", "Goods", 2),
    ("Rent ", "Store Opex", None, 3),
    ("Rent", "Store Opex", "Premises", 3),
    ("Rant", "G&A", "Premises", None),
    ("r&d", "G&A", "Development", 5),
    ("Điện thoại", "D&A", "Services", 6),
    ("Interest", "Below EBIT", "Finance", 7),
    ("Recharges", "Intercompany", None, 8),
    ("Suspense", None, None, 9),
    ("Parked", "UNMAPPED", "Other", 10),
]
STORES = [
    ("ST-01", "One", "North", "Mall", date(2020, 1, 1)),
    ("ST-02", "Two", "North", None, None),
    ("ST-03", None, None, "Street", date(2027, 1, 1)),
    ("ST-04", "Four", "Unknown", "Street", date(2021, 1, 1)),
    ("ST-1042", "Long code", "Zone 7", "Mall", date(2022, 1, 1)),
    ("HQ", "Listed head office", "North", "Office", None),
]
ACCOUNTS = (
    ["Sales Tea"] * 8
    + ["Rent"] * 8
    + ["COGS-Tea", "Cogs-Tea", "\tsales tea\xa0", "R&D", "ĐIỆN THOẠI"] * 2
    + [
        *(
            "Interest",
            "Recharges",
            "Suspense",
            "Parked",
            "Rents",
            "Tents",
            "Sale Tea",
            "a| b",
            "x",
            "Y",
            "",
            " ",
            None,
        ),
        *(
            "cogsworth's 3rd",
            "\U0001f375 tea",
            "ｔea",
            unicodedata.normalize("NFD", "Điện thoại"),
        ),
    ]
)
COST_CENTERS = (
    ["ST-01"] * 6
    + ["HQ"] * 4
    + ["ST-02", "ST-03", "ST-04", "ST-1042"] * 2
    + [
        *("ST-1", " ST-2\t", "st-01", "ST-99", "UNASSIGNED", "", "\N{EM SPACE}", None),
    ]
)
AMOUNTS = [
    "500000",
    "1,500,000",
    "2500000",
    "2500000.01",
    "100",
    "0.01",
    "33.3",
    "0",
    "700000",
    "900000000000",
]
BAD_AMOUNTS = [
    None,
    "",
    "n/a",
    "(1,250)",
    "1.480.000",
    "1e3",
    ".5",
    "5.",
    "1.234",
    "1" * 19,
    "١٢",
    "1\n,",
]
BAD_DATES = [
    None,
    "",
    "TBD",
    "31/02/2026",
    "2026-13-01",
    "3/9/26",
    "1-Sept-2026",
    "0000-01-01",
    "2026-09-03 10:00",
]
PERIODS = [
    "2025-07",
    "2025-09",
    "2025-12",
    *(f"2026-{month:02d}" for month in (1, 2, 3, 4, 6, 7, 8, 9)),
]
SALES_KEYS = list(
    product(
        ["ST-01", "ST-02", "ST-03", "ST-77", "st-01"],
        [*PERIODS, "2026-11"],
        ["Tea", "tea", ""],
    )
)


def _generate_ledger_row(rng: Random, line_id: int) -> tuple:
    day = date.fromisoformat(
        f"{rng.choice(PERIODS)}-{rng.choice([1, 2, 5, 8, 9, 28]):02d}"
    )
    date_strings = [
        day.isoformat(),
        f"{day:%d/%m/%Y}",
        f"{day.day}-{day:%b}-{day.year}".upper(),
        f" {day:%Y-%m-%d}\xa0",
    ]
    month_first_dates = [f"{day.month}/{day.day}/{day.year}"] if day.day <= 9 else []
    account = rng.choice(ACCOUNTS)
    signs = "---+" if account and "sales" in account.lower() else "-+  "
    memos = [
        None,
        "",
        "plain",
        'says "hi", then\r\nmore \\',
        f"ref:JV{rng.randrange(70)} ref:JV1",
        "REF:JV2",
    ]
    return (
        line_id,
        rng.choice([None, "", *[f"JV{rng.randrange(60)}"] * 4, f"JV{line_id}"]),
        rng.choice(
            BAD_DATES if rng.random() < 0.05 else date_strings + month_first_dates
        ),
        rng.choice(COST_CENTERS),
        account,
        (
            rng.choice(BAD_AMOUNTS)
            if rng.random() < 0.08
            else rng.choice(signs) + rng.choice(AMOUNTS)
        ),
        rng.choices(memos, [20, 5, 20, 5, 3, 2])[0],
        datetime(day.year, day.month, day.day)
        + timedelta(rng.choice([-1, 0, 0, 7, 8, 9, 30, 35.25, 1e-9])),
    )


def _generate_ledger(rng: Random) -> list[tuple]:
    line_ids = rng.sample(range(1, 3000), 1300) + [
        rng.getrandbits(bits) for bits in range(30, 60) for _ in range(5)
    ]
    rng.shuffle(line_ids)
    rows = []
    for line_id in line_ids:
        is_duplicate = rows and rng.random() < 0.1
        rows.append(
            (line_id, *rng.choice(rows[:60])[1:])
            if is_duplicate
            else _generate_ledger_row(rng, line_id)
        )
    return rows


def _generate_budget(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(60):
        account = rng.choice(ACCOUNTS)
        sign = -1 if account and "sales" in account.lower() else 1
        amounts = rng.choice(
            [[None], [None, 0, sign * 500_000], [sign * 1_000_000, sign * 4_500_000]]
        )
        rows.append((rng.choice(COST_CENTERS), account, *rng.choices(amounts, k=12)))
    return rows + rows[:3]


def _generate_sales(rng: Random) -> list[tuple]:
    amounts = [None, 0, 250_000, 500_000, "0.01", "12.35", 1_500_000, -40]
    units = [None, 0, 1, 2, 3, 7, -1]
    return [
        (*key, rng.choice(units), *rng.choices(amounts, k=2))
        for key in SALES_KEYS
        if rng.random() < 0.7
    ]


def _generate_csv_file(rng: Random, file_id: int, ledger: list[tuple]) -> tuple:
    feed = rng.choice(["ledger", "ledger", "ledger", "drivers", "drivers", "Ledger"])
    records = [["header"]]
    for _ in range(rng.choice([0, 1, 2, 6, 12])):
        if feed == "drivers":
            record = [
                *rng.choice(SALES_KEYS[:20]),
                *rng.choices(["5", "-3", "", "7", "2.50"], k=3),
            ]
        else:
            existing_row = rng.choice(ledger[:25])
            new_row = _generate_ledger_row(rng, rng.randrange(5000, 5010))
            record = list(
                rng.choice(
                    [
                        existing_row,
                        new_row,
                        (existing_row[0], *new_row[1:]),
                        (new_row[0], *existing_row[1:]),
                    ]
                )
            )
        if rng.random() < 0.15:
            record[rng.randrange(len(record))] = rng.choice(
                ["", " 1", "9" * 20, "2026-02-30 00:00:00", "x"]
            )
        records.append(
            rng.choices([record, record[:3], [*record, ""], []], [20, 1, 1, 1])[0]
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(records)
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
    content = prefix + buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return (
        file_id,
        "same name.csv",
        feed,
        datetime(2026, 10, rng.randint(1, 3)),
        content,
    )


def _generate_payload(rng: Random, payload_id: int) -> tuple:
    values = [7, 7.0, -72, 135, 10506, 1.2, 43.9, 45.2, -0.0, 8.7e22, True, None]
    document = {
        "period": "2026-09",
        "revenue": {
            "actual_m": 10506,
            "budget_m": rng.choice([5, "pending", None]),
            "var_pct": -3.8,
        },
        "top_store_misses": rng.choice(
            [[], None, [{"store": "ST-09", "var_m": "n/a"}, {"var_m": -80}]]
        ),
        'note "99"': ["12", "ends in \\", rng.sample(values, 4)],
    }
    text = json.dumps(document, indent=rng.choice([None, 2]))
    content = rng.choice(
        [text] * 8 + [text[:-9], text + " x", text + text, "", None, "{}", "[4, 5]"]
    )
    return (
        payload_id,
        f"unit {payload_id % 3}",
        datetime(2026, 10, rng.randint(1, 3)),
        content,
    )


def _generate_commentary(rng: Random, doc_id: int) -> tuple:
    safe_tokens = [
        "10.506",
        "−3,8%",
        "ST-01",
        "THÁNG\xa09",
        "tháng 9/2026",
        "09/2026",
        "năm 2025",
        "đạt",
        "3,95",
    ]
    edge_case_tokens = [
        "72",
        "-135",
        "1,35",
        "1,3",
        "44,0",
        "142",
        "-0",
        "10506",
        "43.9",
        "ST-1042",
        "đ2026",
        "4",
        "10.578",
    ]
    tokens = rng.choices(
        safe_tokens + edge_case_tokens * rng.randrange(2), k=rng.randrange(5)
    )
    text = None if rng.random() < 0.05 else " ".join(tokens)
    return (
        doc_id,
        rng.choice([None, 999, *range(25)]),
        datetime(2026, 10, rng.randint(1, 3)),
        text,
    )


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    ledger = _generate_ledger(rng)
    return {
        "gl_raw": ledger,
        "chart_of_accounts": CHART,
        "budget_wide": _generate_budget(rng),
        "store_master": STORES,
        "actual_drivers": _generate_sales(rng),
        "budget_drivers": _generate_sales(rng),
        "csv_files": [
            _generate_csv_file(rng, file_id, ledger) for file_id in range(60)
        ],
        "payload_files": [
            _generate_payload(rng, payload_id) for payload_id in range(40)
        ],
        "commentaries": [_generate_commentary(rng, doc_id) for doc_id in range(300)],
    }
