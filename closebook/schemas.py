"""Schemas of the input and warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Monetary amounts use decimals so that totals do not depend on how the rows are partitioned.
MONEY = "decimal(20,2)"
MONEY_TOTAL = "decimal(38,2)"

RAW_LEDGER: Schema = {
    "line_id": "bigint",
    "document_no": "string",
    "posting_date": "string",
    "cost_center": "string",
    "account_name": "string",
    "amount_vnd": "string",
    "memo": "string",
    "entered_at": "timestamp_ntz",
}
CHART_OF_ACCOUNTS: Schema = {
    "account_name": "string",
    "pnl_group": "string",
    "sub_group": "string",
    "pnl_order": "int",
}
BUDGET_IDS: Schema = {"cost_center": "string", "account_name": "string"}
STORE_ATTRIBUTES: Schema = {
    "store_name": "string",
    "region": "string",
    "format": "string",
    "open_date": "date",
}
STORE_MASTER: Schema = {"store_code": "string", **STORE_ATTRIBUTES}

SALES_KEY: Schema = {"store": "string", "period": "string", "category": "string"}
ACTUAL_DRIVERS: Schema = {
    **SALES_KEY,
    "units": "bigint",
    "revenue": MONEY,
    "avg_price": MONEY,
}
BUDGET_DRIVERS: Schema = {
    **SALES_KEY,
    "budget_units": "bigint",
    "budget_price": MONEY,
    "budget_revenue": MONEY,
}

CSV_FILES: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "feed": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}
WORKBOOK_FILES: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "binary",
}
PAYLOAD_FILES: Schema = {
    "payload_id": "bigint",
    "unit_code": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}
COMMENTARIES: Schema = {
    "doc_id": "bigint",
    "payload_id": "bigint",
    "written_at": "timestamp_ntz",
    "text": "string",
}
CLAIM_TERMS: Schema = {
    "phrase": "string",
    "subject": "string",
    "measures": "array<string>",
    "direction": "int",
}

FACT: Schema = {
    "period": "string",
    "cost_center": "string",
    "account": "string",
    "pnl_group": "string",
    "amount": MONEY,
    "scenario": "string",
}
DIM_ACCOUNT: Schema = {
    "account": "string",
    "pnl_group": "string",
    "sub_group": "string",
    "pnl_order": "int",
    "group_order": "int",
}
DIM_COSTCENTER: Schema = {"cost_center": "string", **STORE_ATTRIBUTES}
DIM_DATE: Schema = {
    "period": "string",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "string",
}

_BUDGET_VARIANCE_TYPE = (
    "struct<actual_m:bigint,budget_m:bigint,var_m:bigint,var_pct:double>"
)
STORE_LIST_TYPE = "array<struct<store:string,var_m:bigint>>"
PAYLOAD: Schema = {
    "period": "string",
    "revenue": _BUDGET_VARIANCE_TYPE,
    "gross_margin_pct": "struct<actual:double,budget:double>",
    "ebit": _BUDGET_VARIANCE_TYPE,
    "revenue_bridge": "struct<volume_effect_m:bigint,price_effect_m:bigint>",
    "top_store_misses": STORE_LIST_TYPE,
    "top_store_beats": STORE_LIST_TYPE,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
