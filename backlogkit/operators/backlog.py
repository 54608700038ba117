"""From client orders to the backlog: period, closed orders out, open/on-hold split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.config import NO_HOLD_TAG
from backlogkit.functions.status import CLOSED, OPEN, ON_HOLD
from backlogkit.params import ReportPeriod

BACKLOG_COLUMNS = [
    "client", "order_id", "office", "opened_at", "closed_at", "status", "category", "hold_tag",
    "maint_type", "equipment", "has_requisition", "hold_reason", "hold_start", "hold_end",
    "sources", "opened_month",
]


def in_period(period: ReportPeriod) -> Column:
    """Opened at or after start 00:00 and before the day after end; null openings fail."""
    return (F.col("opened_at") >= period.start_ts) & (F.col("opened_at") < period.end_exclusive_ts)


def filter_period(client_orders: DataFrame, period: ReportPeriod) -> DataFrame:
    """Client orders opened within the period; applied after both de-duplications."""
    return client_orders.where(in_period(period))


def exclude_closed(df: DataFrame) -> DataFrame:
    """Drop closed orders; every other status stays."""
    return df.where(F.col("status") != CLOSED)


def category_of(hold_reason: Column) -> Column:
    """ABERTA when there is no hold reason (or it reads exactly 'ABERTA'), else PENDENTE."""
    return F.when((hold_reason == "") | (hold_reason == OPEN), F.lit(OPEN)).otherwise(F.lit(ON_HOLD))


def hold_tag_of(hold_reason: Column) -> Column:
    """The hold reason, or the no-hold tag when empty."""
    return F.when(hold_reason == "", F.lit(NO_HOLD_TAG)).otherwise(hold_reason)


def with_category(df: DataFrame) -> DataFrame:
    return df.withColumns({"category": category_of(F.col("hold_reason")),
                           "hold_tag": hold_tag_of(F.col("hold_reason"))})
