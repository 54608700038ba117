"""Ranked breakdowns of the backlog: counts, shares, months, holds and durations.

Group counts are distinct order ids per group. Shares divide by the sum of
all group counts, taken before any cut, through a scalar subquery (one value
broadcast to every task), so no report needs a single-partition window over
its groups. Top-N cuts use a bounded top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backlogkit.config import EQUIPMENT_NOT_GIVEN
from backlogkit.functions import br_month, trim_ws
from backlogkit.operators.ordering import ordered_rank, top_rows
from backlogkit.params import ReportPeriod

_MICROS_PER_DAY = 86_400_000_000.0


def group_orders(backlog: DataFrame, dim: str, value: Column | None = None) -> DataFrame:
    """Distinct order ids per group of ``dim`` (or of ``value``, named ``dim``)."""
    rows = backlog.select((value if value is not None else F.col(dim)).alias(dim), "order_id")
    return rows.groupBy(dim).agg(F.count_distinct("order_id").cast("bigint").alias("orders"))


def with_share(groups: DataFrame, measure: str = "orders") -> DataFrame:
    """share = 100 × measure / (sum of measure over all groups); 0 when that sum is 0."""
    total = groups.agg(F.sum(measure).cast("double")).scalar()
    share = F.coalesce(F.try_divide(F.col(measure) * F.lit(100.0), total), F.lit(0.0))
    return groups.withColumn("share", share.cast("double"))


def equipment_value() -> Column:
    """Equipment with blank read as the placeholder."""
    return F.when(trim_ws(F.col("equipment")) == "", F.lit(EQUIPMENT_NOT_GIVEN)).otherwise(F.col("equipment"))


def held(backlog: DataFrame) -> DataFrame:
    """Backlog rows with a named hold."""
    return backlog.where(F.col("hold_reason") != "")


def held_or_all(backlog: DataFrame) -> DataFrame:
    """Backlog rows with a named hold, or every row when none has one."""
    any_held = held(backlog).agg(F.count("*") > 0).scalar()
    return backlog.where((F.col("hold_reason") != "") | ~any_held)


def ranked_breakdown(groups: DataFrame, dim: str, n: int, ascending: bool = False,
                     with_share_col: bool = True) -> DataFrame:
    """Sort groups by orders (then ``dim`` ascending) and keep ``n`` with their rank."""
    if with_share_col:
        groups = with_share(groups)
    measure = F.col("orders").asc() if ascending else F.col("orders").desc()
    ranked = top_rows(groups, [measure, F.col(dim).asc()], n)
    cols = ["rank", dim, "orders"] + (["share"] if with_share_col else [])
    return ranked.select(*cols)


def backlog_by(backlog: DataFrame, dim: str, n: int, ascending: bool = False) -> DataFrame:
    """Orders and share per ``dim``, top ``n``."""
    return ranked_breakdown(group_orders(backlog, dim), dim, n, ascending)


def backlog_by_equipment(backlog: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    return ranked_breakdown(group_orders(backlog, "equipment", equipment_value()), "equipment", n, ascending)


def backlog_by_hold(backlog: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    return ranked_breakdown(group_orders(held(backlog), "hold_reason"), "hold_reason", n, ascending)


def month_counts(backlog: DataFrame) -> DataFrame:
    """Every month from the first to the last opening month, with distinct ids (0 for gaps).

    The spine is generated from the two bounds; months are bounded by the
    calendar, not by the data volume.
    """
    counts = backlog.groupBy(F.col("opened_month").alias("month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    bounds = backlog.agg(F.min("opened_month").alias("lo"), F.max("opened_month").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return (spine.join(counts, "month", "left")
            .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def backlog_by_month(backlog: DataFrame) -> DataFrame:
    """Monthly report: rank (chronological), month, label 'MM/yyyy', orders, share."""
    months = with_share(month_counts(backlog))
    # One row per calendar month of the observed range: a small, bounded window.
    rank = F.row_number().over(Window.orderBy("month")).cast("int")
    return months.select(rank.alias("rank"), "month", br_month(F.col("month")).alias("label"),
                         "orders", "share")


def order_months(backlog: DataFrame, by: str = "orders", ascending: bool = False) -> DataFrame:
    """Months of the monthly report ranked by their ``orders`` (busiest first) or by ``month``, ties by month."""
    months = month_counts(backlog)
    measure = F.col(by).asc() if ascending else F.col(by).desc()
    rank = F.row_number().over(Window.orderBy(measure, F.col("month").asc())).cast("int")
    return months.select(rank.alias("rank"), "month", "orders")


def fill_month_gaps(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    """Distinct ids opened per month over every month of the requested period."""
    spark = backlog.sparkSession
    first = F.lit(period.first_month)
    spine = spark.range(period.month_count).select(
        F.add_months(first, F.col("id").cast("int")).alias("month"))
    counts = backlog.groupBy(F.col("opened_month").alias("month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    return (spine.join(counts, "month", "left")
            .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def hold_days(as_of: Column) -> Column:
    """Hold length in microseconds: start to end (or to as_of while open), floored at 0."""
    micros = F.timestamp_diff("MICROSECOND", F.col("hold_start"), F.coalesce(F.col("hold_end"), as_of))
    return F.when(F.col("hold_start").isNotNull(), F.greatest(micros, F.lit(0)))


def hold_stats(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per hold reason: orders, started rows and mean hold days (rounded half to even)."""
    micros = hold_days(period.as_of_ts).cast("decimal(38,0)")
    stats = held(backlog).groupBy("hold_reason").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count("hold_start").cast("bigint").alias("started"),
        F.sum(micros).alias("_micros"),
    )
    mean = F.try_divide(F.col("_micros").cast("double"), F.col("started")) / _MICROS_PER_DAY
    return stats.withColumn("mean_days", F.bround(mean, 1).cast("double")).drop("_micros")


def hold_duration(backlog: DataFrame, period: ReportPeriod, n: int, ascending: bool = False) -> DataFrame:
    """Mean hold days per reason, longest first, top ``n``."""
    stats = hold_stats(backlog, period).where(F.col("started") > 0)
    measure = F.col("mean_days").asc() if ascending else F.col("mean_days").desc()
    ranked = top_rows(stats, [measure, F.col("hold_reason").asc()], n)
    return ranked.select("rank", "hold_reason", "mean_days")


def hold_breakdown(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per hold reason, uncut: orders, share, started and mean hold days.

    The figures are stored before their total is taken, so the backlog is worked out once.
    """
    stats = with_share(hold_stats(backlog, period).checkpoint())
    return stats.select("hold_reason", "orders", "share", "started", "mean_days")


def category_shares(backlog: DataFrame) -> DataFrame:
    """Open / on-hold split with each category's share."""
    return with_share(group_orders(backlog, "category")).select("category", "orders", "share")


def dashboard_rows(backlog: DataFrame, period: ReportPeriod) -> DataFrame:
    """Every report of the dashboard, uncut, as (report, label, rank, orders, share, mean_days).

    Months rank chronologically; other reports by their measure descending,
    then label. Ranking is distributed (range partitioning), never one task.
    """
    def shaped(report: str, df: DataFrame, label: Column, sort_key: Column,
               orders: Column, share: Column, mean_days: Column) -> DataFrame:
        return df.select(F.lit(report).alias("report"), label.cast("string").alias("label"),
                         orders.cast("bigint").alias("orders"), share.cast("double").alias("share"),
                         mean_days.cast("double").alias("mean_days"),
                         sort_key.cast("double").alias("_key"))

    none = F.lit(None)
    parts = []
    for report, dim, groups in (
        ("client", "client", group_orders(backlog, "client")),
        ("type", "maint_type", group_orders(backlog, "maint_type")),
        ("equipment", "equipment", group_orders(backlog, "equipment", equipment_value())),
        ("hold", "hold_reason", group_orders(held(backlog), "hold_reason")),
    ):
        g = with_share(groups)
        parts.append(shaped(report, g, F.col(dim), -F.col("orders"), F.col("orders"), F.col("share"), none))
    months = with_share(month_counts(backlog))
    parts.append(shaped("month", months, br_month(F.col("month")), F.unix_date(F.col("month")),
                        F.col("orders"), F.col("share"), none))
    durations = hold_stats(backlog, period).where(F.col("started") > 0)
    parts.append(shaped("hold_duration", durations, F.col("hold_reason"), -F.col("mean_days"),
                        none, none, F.col("mean_days")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ranked = ordered_rank(rows, [F.col("_key").asc(), F.col("label").asc()], within=["report"])
    return ranked.select("report", "label", "rank", "orders", "share", "mean_days")
