"""How repairs go: how long orders take to close, and which equipment soon fails again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backlogkit.config import EQUIPMENT_NOT_GIVEN
from backlogkit.functions import days_between
from backlogkit.functions.status import CLOSED
from backlogkit.operators.clients import with_office_key
from backlogkit.params import ReportPeriod, ntz_literal

#: The maintenance type of repairs.
CORRECTIVE = "CORRETIVA"


def time_to_close(period_orders: DataFrame, period: ReportPeriod) -> DataFrame:
    """The share of orders still open after so many days, per maintenance type, as the Kaplan-Meier estimate.

    An order that is still open counts for as long as it has been so, instead of being left out. The orders are summed
    up per day of length first, so a type has as many rows as the period has days at most.
    """
    closed = F.coalesce((F.col("status") == CLOSED) & (F.col("closed_at") <= period.as_of_ts), F.lit(False))
    known = period_orders.where((F.col("opened_at") <= period.as_of_ts)
                                & ((F.col("status") != CLOSED) | F.col("closed_at").isNotNull()))
    end = F.when(closed, F.col("closed_at")).otherwise(period.as_of_ts)
    days = F.greatest(F.floor(days_between(F.col("opened_at"), end)), F.lit(0)).cast("bigint")
    lengths = known.groupBy("maint_type", days.alias("days")).agg(
        F.count("*").alias("orders"), F.count_if(closed).alias("closed"))
    by_length = Window.partitionBy("maint_type").orderBy("days")
    at_risk = F.sum("orders").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    so_far = by_length.rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("at_risk", at_risk).withColumn(
        "still_open", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far))
    return curve.where("closed > 0").select("maint_type", "days", "at_risk", "closed", "still_open")


def repeat_failures(client_orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Corrective orders opened within ``within_days`` of the last repair of the same equipment in the same office.

    Orders and repairs meet in slices of time as long as ``within_days``: a repair is sent to its own slice and the next,
    which covers all openings that can follow from it. So equipment with a long history is spread over many tasks.
    """
    orders = with_office_key(client_orders.where(
        (F.col("maint_type") == CORRECTIVE) & (F.col("equipment") != EQUIPMENT_NOT_GIVEN))) \
        .select("client", "order_id", "office_key", "equipment", "opened_at", "closed_at", "status")
    own = F.struct("client", "order_id")

    def time_slice(time: str) -> Column:
        return F.floor(days_between(ntz_literal(dt.datetime(1970, 1, 1)), F.col(time)) / within_days)

    openings = orders.where("opened_at is not null").select(
        "office_key", "equipment", time_slice("opened_at").alias("slice"), F.col("opened_at").alias("time"), own.alias("order"),
        F.lit(True).alias("opens"))
    first = time_slice("closed_at")
    repairs = orders.where((F.col("status") == CLOSED) & F.col("closed_at").isNotNull()).select(
        "office_key", "equipment", F.explode(F.array(first, first + 1)).alias("slice"), F.col("closed_at").alias("time"),
        own.alias("order"), F.lit(False).alias("opens"))
    # Of repairs at one time that with the smallest order id comes last, and so is the last repair.
    in_time = Window.partitionBy("office_key", "equipment", "slice").orderBy("time", "opens", F.col("order.order_id").desc())
    repair = F.when(~F.col("opens"), F.struct("order", "time"))
    before = F.last(repair, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    events = openings.unionByName(repairs).withColumn("before", before)
    # An order can have closed before it opened. Its own repair doesn't count then, but the one before that does.
    pair = F.when(~F.col("opens"), F.struct("order", "before"))
    last_pair = F.last(pair, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    last = F.when(F.col("before.order") == F.col("order"), F.col("last_pair.before")).otherwise(F.col("before"))
    found = events.withColumn("last_pair", last_pair).where("opens").withColumn("last", last)
    days = days_between(F.col("last.time"), F.col("time"))
    return found.where(days <= within_days).select(
        "order.client", "order.order_id", "office_key", "equipment", F.col("time").alias("opened_at"),
        F.col("last.order.order_id").alias("repair_order_id"), F.col("last.time").alias("repaired_at"), days.alias("days"))
