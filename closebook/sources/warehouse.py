"""Read and write the star schema. The fact table is partitioned by period, so a monthly close reads one partition."""

from pyspark.sql import DataFrame

from closebook.operators.dimensions import (
    Warehouse,
    build_dim_account,
    build_dim_costcenter,
    build_dim_date,
)
from closebook.scaling.frames import is_large, run_concurrently
from closebook.schemas import FACT, conform_to_schema
from closebook.sources.store import TableStore

FACT_TABLE = "fact_pnl"


def write_fact(fact: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the fact table and return it as read from storage. Large inputs skip the rebalance shuffle."""
    return store.write(
        FACT_TABLE,
        conform_to_schema(fact, FACT),
        "period",
        rebalance=not is_large(fact),
    )


def write_dimensions(
    chart: DataFrame, store_master: DataFrame, store: TableStore
) -> Warehouse:
    """Overwrite the dimension tables, using the stored fact table so that the ledger is cleaned only once."""
    with store.transaction():
        fact = store.read(FACT_TABLE)
        run_concurrently(
            store.spark,
            lambda: store.write("dim_account", build_dim_account(chart, fact)),
            lambda: store.write("dim_costcenter", build_dim_costcenter(store_master)),
            lambda: store.write("dim_date", build_dim_date(fact)),
        )
    return read_warehouse(store)


def write_warehouse(
    fact: DataFrame, chart: DataFrame, store_master: DataFrame, store: TableStore
) -> Warehouse:
    """Atomically overwrite all four tables and return them as read from `<store>/<table>`."""
    with store.transaction():
        write_fact(fact, store)
        write_dimensions(chart, store_master, store)
    return read_warehouse(store)


def read_warehouse(store: TableStore) -> Warehouse:
    """Read the fact table and the three dimension tables."""
    return Warehouse(*(store.read(table) for table in Warehouse._fields))
