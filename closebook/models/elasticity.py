"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, log, try_divide, var_pop, when


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Regress log units on log price within stores and return the slope and R-squared for each category.

    Store fixed effects prevent large or high-priced stores from biasing the slope. Each store's centred sums of
    squares and cross-products are aggregated directly, and are exactly 0 where its price or units are constant.
    """
    log_price = log("avg_price")
    log_units = log("units")
    count = F.count("*")
    price_varies, units_vary = (
        F.min(name) < F.max(name) for name in ("avg_price", "units")
    )
    store_stats = (
        sales.filter((col("units") > 0) & (col("avg_price") > 0))
        .groupBy("category", "store")
        .agg(
            count.alias("observations"),
            when(price_varies, var_pop(log_price) * count).otherwise(0).alias("xx"),
            when(units_vary, var_pop(log_units) * count).otherwise(0).alias("yy"),
            when(price_varies & units_vary, covar_pop(log_price, log_units) * count)
            .otherwise(0)
            .alias("xy"),
        )
    )
    sum_xx = F.sum("xx")
    sum_yy = F.sum("yy")
    sum_xy = F.sum("xy")
    return store_stats.groupBy("category").agg(
        F.sum("observations").alias("observations"),
        count.alias("stores"),
        try_divide(sum_xy, sum_xx).alias("elasticity"),
        try_divide(sum_xy * sum_xy, sum_xx * sum_yy).alias("r_squared"),
    )
