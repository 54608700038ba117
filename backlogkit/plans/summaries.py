"""Monthly summaries of the backlog that answer for any run of months.

A summary holds a sketch of the month's distinct order ids. Sketches merge without counting an id twice, so the
orders of a quarter or a year follow from the summaries of its months, and the orders are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogkit.params import ReportPeriod

#: Registers of a sketch, as a power of two: a standard error of 0.2% and 256 KB a month at most.
SKETCH_BITS = 18


def monthly_summaries(backlog: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row per opening month with a mergeable sketch of its distinct order ids."""
    return backlog.groupBy(F.col("opened_month").alias("month")).agg(
        F.hll_sketch_agg("order_id", sketch_bits).alias("order_ids"))


def period_totals(summaries: DataFrame, period: ReportPeriod) -> DataFrame:
    """Estimated distinct orders for every run of months within ``period``; 0 where nothing opened."""
    first = F.lit(period.first_month)
    months = summaries.sparkSession.range(period.month_count).select(F.add_months(first, F.col("id").cast("int")).alias("month"))
    runs = months.select(F.col("month").alias("from_month"), F.explode(F.sequence(
        "month", F.add_months(first, period.month_count - 1), F.expr("interval 1 month"))).alias("to_month"))
    covered = runs.withColumn("month", F.explode(F.sequence("from_month", "to_month", F.expr("interval 1 month"))))
    merged = covered.join(summaries, "month", "left").groupBy("from_month", "to_month").agg(
        F.hll_union_agg("order_ids").alias("order_ids"))
    return merged.select("from_month", "to_month", F.coalesce(F.hll_sketch_estimate("order_ids"), F.lit(0)).cast("double")
                         .alias("orders_estimate"))
