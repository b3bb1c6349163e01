"""Parse the ledger extract and the budget sheet into clean, typed rows.

Only exact duplicates are dropped. A value that cannot be parsed becomes null, which the
quality checks and the exception worklist then report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, octet_length, sha2, when

from closebook.functions.money import parse_amount
from closebook.functions.periods import parse_date, period_from_label, date_to_period
from closebook.functions.text import account_key, cost_center_key
from closebook.rules import ACCOUNT_ACRONYMS, POSTING_DATE_FORMATS
from closebook.scaling.frames import with_pushdown_barrier, is_large, union_all
from closebook.scaling.screens import get_hashable_keys, split_duplicate_candidates
from closebook.schemas import BUDGET_IDS, MONEY, conform_to_schema


def parse_amounts(df: DataFrame, column: str = "amount_vnd") -> DataFrame:
    """Add `amount`, parsed from text that may use commas as thousands separators."""
    return df.withColumn("amount", parse_amount(col(column).cast("string")))


def normalize_accounts(
    df: DataFrame,
    column: str = "account_name",
    acronyms: Sequence[str] = ACCOUNT_ACRONYMS,
) -> DataFrame:
    """Add `account`, the account name with normalized case and whitespace."""
    return df.withColumn("account", account_key(col(column), acronyms))


def normalize_cost_centers(df: DataFrame, column: str = "cost_center") -> DataFrame:
    """Set `cost_center` to the normalized code, which is never null."""
    return df.withColumn("cost_center", cost_center_key(col(column)))


def parse_posting_dates(
    df: DataFrame,
    column: str = "posting_date",
    formats: Sequence[str] = POSTING_DATE_FORMATS,
) -> DataFrame:
    """Add `posting_day` and its `period`, parsed from text in any of the given formats."""
    parsed = df.withColumn("posting_day", parse_date(col(column), formats))
    return parsed.withColumn("period", date_to_period(col("posting_day")))


def parse_period_labels(df: DataFrame, column: str = "period_label") -> DataFrame:
    """Add `period`, parsed from a month label such as `Jan-26`."""
    return df.withColumn("period", period_from_label(col(column)))


def get_dedup_columns(ledger: DataFrame, id_column: str = "line_id") -> list[str]:
    """Return the deduplication key: every ledger column except `id_column`."""
    return [name for name in ledger.columns if name != id_column]


def count_duplicates(
    ledger: DataFrame, id_column: str = "line_id", screened: bool | None = None
) -> DataFrame:
    """Return each distinct row with its lowest id and its number of occurrences as `copies`.

    Most rows are unique. If `screened` (the default for a large ledger), a hash prefilter identifies them, and only
    duplicate candidates are shuffled and compared, with the task count scaled to their number. This scans the
    ledger three or four times, so disable it if the input is expensive to recompute.
    """
    dedup_columns = get_dedup_columns(ledger, id_column)

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_columns).agg(
            F.min(id_column).alias(id_column), count("*").alias("copies")
        )

    if not (is_large(ledger) if screened is None else screened):
        return aggregate_duplicates(ledger)
    candidates, unique_rows = split_duplicate_candidates(
        ledger, get_hashable_keys(ledger, dedup_columns)
    )
    return union_all(
        unique_rows.select(*dedup_columns, id_column, lit(1).alias("copies")),
        *map(aggregate_duplicates, candidates)
    )


def dedup_ledger(
    ledger: DataFrame, id_column: str = "line_id", screened: bool | None = None
) -> DataFrame:
    """Deduplicate rows on every column except `id_column`, keeping the lowest id.

    Raw values are compared, so lines that differ only in case or whitespace are both kept. An aggregation is used
    instead of a window so that heavily duplicated lines are combined map-side, before the shuffle.
    """
    return count_duplicates(ledger, id_column, screened).drop("copies")


def dedup_ledger_hashing_memos(
    ledger: DataFrame, screened: bool | None = None
) -> DataFrame:
    """Run `dedup_ledger` with long memos replaced by their SHA-256, for callers that do not need the memo.

    This reduces shuffle size. A prefixed digest is longer than any unhashed memo, so the two cannot collide.
    """
    if "memo" in ledger.columns:
        memo = col("memo").cast("string")
        digest = concat(lit("#"), sha2(memo, 256))
        ledger = ledger.withColumn(
            "memo", when(octet_length(memo) > 64, digest).otherwise(memo)
        )
    return dedup_ledger(ledger, screened=screened)


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """Add `posting_day`, `period`, `cost_center`, `account` and `amount` to every raw row.

    All raw values are preserved, the cost center as `raw_cost_center`. Parsing and deduplication can therefore
    run in either order, and a report can filter between the two steps to shuffle only the lines it needs.
    """
    lines = normalize_cost_centers(
        ledger.withColumn("raw_cost_center", col("cost_center"))
    )
    lines = parse_posting_dates(normalize_accounts(parse_amounts(lines)))
    return with_pushdown_barrier(
        lines, ["posting_day", "period", "cost_center", "account", "amount"]
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate and parse the ledger. Amounts keep the source sign."""
    return parse_ledger(dedup_ledger(ledger))


def unpivot_budget(
    wide_budget: DataFrame, id_columns: Sequence[str] = tuple(BUDGET_IDS)
) -> DataFrame:
    """Unpivot all non-id columns into `period_label` and `amount`, keeping empty cells."""
    typed = conform_to_schema(
        wide_budget,
        {
            name: "string" if name in id_columns else MONEY
            for name in wide_budget.columns
        },
    )
    return typed.unpivot(list(id_columns), None, "period_label", "amount")


def parse_budget_cells(wide_budget: DataFrame) -> DataFrame:
    """Parse the budget sheet into `cost_center`, `account`, `period` and `amount`. Cost centers are not normalized."""
    normalized = with_pushdown_barrier(
        normalize_accounts(wide_budget).drop("account_name"), ["account"]
    )
    cells = parse_period_labels(unpivot_budget(normalized, ["cost_center", "account"]))
    return with_pushdown_barrier(cells, ["period"]).select(
        "cost_center", "account", "period", "amount"
    )
