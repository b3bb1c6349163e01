"""Last-write-wins upserts that give the same result regardless of the order in which changes are applied.

To support this, a tracked row has three metadata columns in addition to its keys and values:

- `delivery`: the arrival time and source of its values (`received_at`, `file_id`, `position`), which
  also define the order of precedence; null if the row is unchanged since the initial load;
- `original`: its values from the initial load, set once they have been overwritten;
- `changes`: the number of changes received for its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from closebook.scaling.ordering import with_row_number, with_previous
from closebook.schemas import MONEY_TOTAL, STORE_ATTRIBUTES

BUDGET_KEY = ("cost_center", "account", "period")

_TRACKING_COLUMNS = ("delivery", "original", "changes")
_DELIVERY_TYPE = "struct<received_at:timestamp_ntz,file_id:bigint,position:int>"


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, *_TRACKING_COLUMNS)]


def _build_tracking_columns(
    value_cols: Sequence[str], delivery: Column, change_count: int
) -> list[Column]:
    null_original = when(lit(False), struct(*value_cols))
    columns = (
        delivery.cast(_DELIVERY_TYPE),
        null_original,
        lit(change_count).cast("bigint"),
    )
    return [column.alias(name) for name, column in zip(_TRACKING_COLUMNS, columns)]


def track_base(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the initial tracking columns to base rows, which must be unique on `keys`."""
    return df.select(
        "*", *_build_tracking_columns(_value_columns(df, keys), lit(None), 0)
    )


def track_changes(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str], position: Column
) -> DataFrame:
    """Select `columns` from change records and add tracking columns. `position` orders records within a file."""
    delivery = struct("received_at", "file_id", position)
    return records.select(
        *columns,
        *_build_tracking_columns(
            [name for name in columns if name not in keys], delivery, 1
        ),
    )


def last_change_wins(tracked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge tracked rows into one per key. The latest change overwrites all values, even with nulls."""
    value_cols = _value_columns(tracked, keys)
    original = when(col("delivery").isNull(), struct(*value_cols)).otherwise(
        col("original")
    )
    merged = tracked.groupBy(*keys).agg(
        F.max(struct("delivery", *value_cols)).alias("winner"),
        F.max(original).alias("original"),
        F.sum("changes").alias("changes"),
    )
    original_if_changed = when(col("changes") > 0, col("original")).alias("original")
    return merged.select(*keys, "winner.*", original_if_changed, "changes").select(
        *tracked.columns
    )


def is_inserted() -> Column:
    """Return whether the tracked row was inserted by a change."""
    return col("delivery").isNotNull() & col("original").isNull()


def original_value(name: str) -> Column:
    """Return the value of column `name` from the initial load, or null if the row was inserted by a change."""
    return when(col("delivery").isNull(), col(name)).otherwise(col("original")[name])


def merge_action(value_cols: Sequence[str]) -> Column:
    """Return the net effect of all changes on the tracked row: `inserted`, `updated` or `unchanged`."""
    is_updated = col("original") != struct(*value_cols)
    return (
        when(is_inserted(), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )


def sum_budget_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum budget cells per `by` group and budget key. The sum is null if all of its amounts are null."""
    return cells.groupBy(*by, *BUDGET_KEY).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("amount")
    )


def budget_revisions(workbook_cells: DataFrame) -> DataFrame:
    """Build one tracked change per workbook and budget key, summing duplicate keys and ignoring null amounts."""
    file_totals = sum_budget_cells(
        workbook_cells.dropna(subset="amount"), ["received_at", "file_id"]
    )
    return track_changes(file_totals, BUDGET_KEY, [*BUDGET_KEY, "amount"], lit(0))


def get_latest_store_rows(updates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest attributes per store and `by` group, from its last sheet row in the most recent workbook."""
    latest = max_by(
        struct(*STORE_ATTRIBUTES), struct("received_at", "file_id", "sheet_row")
    )
    return (
        updates.groupBy("store_code", *by)
        .agg(latest.alias("state"))
        .select("store_code", *by, "state.*")
    )


def build_store_history(stores: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 store history: numbered versions, each valid until the next. No-op updates are skipped."""
    states = (
        stores.select("store_code", *STORE_ATTRIBUTES)
        .unionByName(
            get_latest_store_rows(updates, ["received_at"]), allowMissingColumns=True
        )
        .withColumnRenamed("received_at", "valid_from")
    )
    day = col("valid_from").cast("date")
    lagged = with_previous(
        states, ["store_code"], ["valid_from"], [day], list(STORE_ATTRIBUTES)
    )
    changed = lagged.filter(
        ~col("previous").eqNullSafe(struct(*STORE_ATTRIBUTES))
    ).drop("previous")
    versions = with_row_number(changed, ["store_code"], ["valid_from"], "version")
    next_versions = versions.selectExpr(
        "store_code", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["store_code", "version"], "left").select(
        "store_code",
        col("version").cast("int").alias("version"),
        *STORE_ATTRIBUTES,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
