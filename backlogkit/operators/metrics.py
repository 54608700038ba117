"""Headline backlog figures: total, overdue, mean age and mean monthly intake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backlogkit.params import ReportPeriod

_MICROS_PER_DAY = 86_400_000_000.0


def _month_start_ts(as_of: Column) -> Column:
    return F.trunc(F.to_date(as_of), "month").cast("timestamp_ntz")


def kpis(backlog: DataFrame, period: ReportPeriod, by: Sequence[str] = (),
         as_of: Column | None = None, rounded: bool = True) -> DataFrame:
    """One row (per ``by`` group) of total, overdue, mean_age_days and monthly_mean.

    * total: distinct order ids (an id under two clients counts once);
    * overdue: distinct ids opened before the first day of as_of's month;
    * mean_age_days: mean over rows of (as_of - opened_at) in days, negative
      for openings after as_of; the sum is exact (decimal microseconds) and
      divided once, so partitioning cannot move the result;
    * monthly_mean: distinct (month, id) pairs over the months the period
      touches, empty months included, 0 when start is after end.

    ``as_of`` defaults to the period's clock; pass a column for a per-group clock.
    Empty input gives zeros.
    """
    clock = as_of if as_of is not None else period.as_of_ts
    age = F.timestamp_diff("MICROSECOND", F.col("opened_at"), clock).cast("decimal(38,0)")
    overdue_id = F.when(F.col("opened_at") < _month_start_ts(clock), F.col("order_id"))
    agg = backlog.groupBy(*by).agg(
        F.count_distinct("order_id").alias("total"),
        F.count_distinct(overdue_id).alias("overdue"),
        F.sum(age).alias("_age_sum"),
        F.count("*").alias("_rows"),
        F.count_distinct("opened_month", "order_id").alias("_month_ids"),
    )
    months = period.month_count
    mean_age = F.coalesce(F.try_divide(F.col("_age_sum").cast("double"), F.col("_rows")) / _MICROS_PER_DAY,
                          F.lit(0.0))
    monthly = (F.col("_month_ids") / F.lit(float(months))) if months > 0 else F.lit(0.0)
    if rounded:
        mean_age = F.bround(mean_age, 1)
        monthly = F.bround(monthly, 1)
    return agg.select(*by, F.col("total").cast("bigint"), F.col("overdue").cast("bigint"),
                      mean_age.cast("double").alias("mean_age_days"),
                      monthly.cast("double").alias("monthly_mean"))


def kpi_total(backlog: DataFrame) -> DataFrame:
    return backlog.agg(F.count_distinct("order_id").cast("bigint").alias("total"))


def kpi_overdue(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    overdue_id = F.when(F.col("opened_at") < _month_start_ts(period.as_of_ts), F.col("order_id"))
    return backlog.agg(F.count_distinct(overdue_id).cast("bigint").alias("overdue"))


def kpi_mean_age(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    return kpis(backlog, period, rounded=False).select("mean_age_days")


def kpi_monthly_mean(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    return kpis(backlog, period, rounded=False).select("monthly_mean")


def approx_total(backlog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct order ids (relative standard error ``rsd``)."""
    return backlog.agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("total_estimate"))


def approx_by_client(backlog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-client HyperLogLog++ estimate of distinct order ids; clients are exact."""
    return backlog.groupBy("client").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"))


#: What the figures of :func:`backlog_cube` can be broken down by.
CUBE_DIMENSIONS = ("client", "maint_type", "hold_tag", "opened_month")


def backlog_cube(backlog: DataFrame, period: ReportPeriod, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Orders, overdue orders and mean age for every combination of the dimensions and every subtotal.

    A dimension is null where a subtotal runs over all its values. An order id under several clients counts once in
    each subtotal. Such ids are few: all other orders are summed up per cell first, so that only cells and shared
    ids are multiplied by the number of subtotals.
    """
    clients = F.count("*").over(Window.partitionBy("order_id"))
    age = F.timestamp_diff("MICROSECOND", F.col("opened_at"), period.as_of_ts).cast("decimal(38,0)")
    rows = backlog.select(*dimensions, F.when(clients > 1, F.col("order_id")).alias("shared_id"), age.alias("age"),
                          (F.col("opened_at") < _month_start_ts(period.as_of_ts)).cast("int").alias("late"))
    cells = rows.groupBy(*dimensions, "shared_id").agg(
        F.count("*").alias("rows"), F.sum("late").alias("late"), F.sum("age").alias("age"))
    single = F.col("shared_id").isNull()

    def ids(single_orders: Column, shared_id: Column) -> Column:
        return F.coalesce(F.sum(F.when(single, single_orders)), F.lit(0)) + F.count_distinct(shared_id)

    figures = cells.cube(*dimensions).agg(
        ids(F.col("rows"), F.col("shared_id")).cast("bigint").alias("orders"),
        ids(F.col("late"), F.when(F.col("late") > 0, F.col("shared_id"))).cast("bigint").alias("overdue"),
        (F.sum("age").cast("double") / F.sum("rows") / _MICROS_PER_DAY).alias("mean_age_days"))
    return figures.select(*dimensions, "orders", "overdue", "mean_age_days")


def age_spread(lengths: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of order age and hold length per client, and overall with a null client.

    ``lengths`` has client, age_days and hold_days. Percentiles come from sketches that merge across tasks; their
    rank is off by one in ``accuracy`` at most.
    """
    def spread(column: str) -> Column:
        return F.percentile_approx(column, [0.5, 0.9], accuracy)

    groups = lengths.rollup("client").agg(
        F.count("*").alias("orders"), F.count("hold_days").alias("held"), spread("age_days").alias("age"),
        spread("hold_days").alias("hold"))
    return groups.select("client", "orders", "held", F.col("age")[0].alias("age_median"), F.col("age")[1].alias("age_p90"),
                         F.col("hold")[0].alias("hold_median"), F.col("hold")[1].alias("hold_p90"))
