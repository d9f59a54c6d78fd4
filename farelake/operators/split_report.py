"""Per-split summary statistics for measuring drift from the training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, when

from farelake.functions.money import to_cents
from farelake.functions.numeric import percent, total
from farelake.operators.enrichment import ROUTE_KEY
from farelake.operators.splitting import TRAIN


def summarise_splits(purchases_df: DataFrame) -> DataFrame:
    """Summarise each split's size, date range, sales, holiday exposure, and customers and routes unseen in training.

    A single scan aggregates each split by customer and by route. That leaves at most one row per split
    and key, so the window that checks whether a key appears in the train split is not skewed.
    """
    keys = ("customer", *ROUTE_KEY)
    totals_df = purchases_df.groupingSets(
        [["split", "customer"], ["split", *ROUTE_KEY]], "split", *keys
    ).agg(
        count("*").alias("rows"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
        F.sum(to_cents("gmv")).alias("gmv_cents"),
        F.sum("near_holiday").alias("holiday_rows"),
    )
    is_unseen = ~bool_or(col("split") == TRAIN).over(Window.partitionBy(*keys))
    is_customer_row = isnotnull("customer")

    def sum_over_routes(value: Column) -> Column:
        return total(when(~is_customer_row, value))

    row_count = sum_over_routes(col("rows"))
    return (
        totals_df.withColumn("unseen", is_unseen)
        .groupBy("split")
        .agg(
            row_count.alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (sum_over_routes(col("gmv_cents")) / 100).alias("gmv_total"),
            percent(sum_over_routes(col("holiday_rows")), row_count).alias(
                "near_holiday_pct"
            ),
            count_if(is_customer_row).alias("customer_count"),
            count_if(is_customer_row & col("unseen")).alias("new_customer_count"),
            sum_over_routes(when(col("unseen"), col("rows"))).alias(
                "unseen_route_rows"
            ),
        )
    )
