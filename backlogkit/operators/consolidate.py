"""One record per (office text, order id) across all feeds.

Each output column is an aggregate over the order's lines, so the whole
consolidation is a single ``groupBy`` with partial (map-side) aggregation:
an office holding a large share of lines still spreads over many order keys,
and repeated lines are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.config import EQUIPMENT_NOT_GIVEN
from backlogkit.functions import month_start, status_from_rank, status_rank
from backlogkit.functions.status import CLOSED

ORDER_KEY = ["office", "order_id"]


def _mode(col: Column) -> Column:
    # Ties go to the smallest value; strings compare by code point.
    return F.mode(col, deterministic=True)


def order_aggregates(among: Column | None = None) -> dict[str, Column]:
    """Order column → aggregate over its lines, or over those for which ``among`` is true."""
    def line(name: str) -> Column:
        return F.col(name) if among is None else F.when(among, F.col(name))

    return {
        "opened_at": F.min(line("opened_at")),
        "closed_at": F.max(line("closed_at")),
        "status": status_from_rank(F.min(status_rank(line("status")))),
        "maint_type": _mode(line("maint_type")),
        "equipment": F.coalesce(_mode(F.nullif(line("equipment"), F.lit(""))), F.lit(EQUIPMENT_NOT_GIVEN)),
        "has_requisition": F.coalesce(F.bool_or(line("requisition") != ""), F.lit(False)),
        "hold_reason": F.coalesce(_mode(F.nullif(line("hold_reason"), F.lit(""))), F.lit("")),
        "sources": F.array_join(F.array_sort(F.collect_set(line("source"))), ", "),
        "hold_start": F.min(line("hold_start")),
        "hold_end": F.max(line("hold_end")),
    }


ORDER_COLUMNS = [
    "office", "order_id", "opened_at", "closed_at", "status", "maint_type", "equipment",
    "has_requisition", "hold_reason", "sources", "hold_start", "hold_end",
    "opened_month", "closed_month", "closed_same_month",
]


def aggregate_orders(lines: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Group lines per (``by``, office, order_id) computing only ``columns``."""
    aggs = order_aggregates()
    return (lines.groupBy(*by, *ORDER_KEY)
            .agg(*[aggs[c].alias(c) for c in columns]))


def with_closure_months(orders: DataFrame) -> DataFrame:
    """Opening and closing months, and whether the order closed in its opening month."""
    opened = month_start(F.col("opened_at"))
    closed = month_start(F.col("closed_at"))
    same = (F.col("status") == CLOSED) & F.col("closed_at").isNotNull() & (opened == closed)
    return orders.withColumns({
        "opened_month": opened,
        "closed_month": closed,
        "closed_same_month": F.coalesce(same, F.lit(False)),
    })


def consolidate_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The work-order table: every aggregate plus closure months."""
    orders = aggregate_orders(lines, list(order_aggregates()), by)
    return with_closure_months(orders).select(*by, *ORDER_COLUMNS)
