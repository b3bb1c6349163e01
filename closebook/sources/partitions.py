"""Table partitioning strategies that colocate rows updated together in a small number of partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from closebook.functions.periods import month_number, date_to_period

ROWS_PER_RANGE = 2**20


def by_period() -> Column:
    """Partition by `period`, placing all invalid periods in a single partition."""
    return month_number(col("period"))


def by_month(column: str) -> Column:
    """Partition by the month of a date or timestamp column."""
    return date_to_period(col(column))


def by_id_range(
    column: str, ids_per_range: int = ROWS_PER_RANGE, num_partitions: int = 4096
) -> Column:
    """Partition by ranges of an id that increases over time. Ranges wrap around after `num_partitions`."""
    return pmod(
        call_function("div", col(column), lit(ids_per_range)), lit(num_partitions)
    )


def id_range_width(df: DataFrame, column: str) -> int:
    """Compute `ids_per_range` for a sparse unique id so that no range exceeds `ROWS_PER_RANGE` rows."""
    range_counts = df.groupBy(
        call_function("div", col(column), lit(ROWS_PER_RANGE))
    ).count()
    (max_count,) = range_counts.agg(F.max("count")).first()
    return ROWS_PER_RANGE * max(ROWS_PER_RANGE // (max_count or ROWS_PER_RANGE), 1)


def max_partitions_per_task(df: DataFrame, partition_by: Column) -> int:
    """Return the maximum number of distinct partition values read by a single task."""
    task_partitions = df.select(
        spark_partition_id().alias("task"), partition_by
    ).distinct()
    return task_partitions.groupBy("task").count().agg(F.max("count")).first()[0] or 0


def by_hash(column: str, num_partitions: int = 32) -> Column:
    """Partition by the hash of a column, such as a store code."""
    return pmod(xxhash64(column), lit(num_partitions))
