"""Detail rows behind the reports, their display order, drill-through and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogkit.functions import br_number, br_percent
from backlogkit.operators.ordering import ordered_rank

DETAIL_COLUMNS = [
    "client", "office", "order_id", "opened_at", "status", "maint_type", "equipment",
    "hold_reason", "hold_start", "hold_end", "sources",
]

def display_order() -> list:
    """Detail rows sort by client, then opening time, then order id."""
    return [F.col("client").asc(), F.col("opened_at").asc(), F.col("order_id").asc()]


def detail_rows(backlog: DataFrame) -> DataFrame:
    """Identifying and descriptive columns of each backlog row; hold_end always present."""
    return backlog.select(*DETAIL_COLUMNS)


def order_details(backlog: DataFrame) -> DataFrame:
    """Display rank by client, opening time (as a time, not text) and order id."""
    return ordered_rank(backlog.select("client", "order_id", "opened_at"), display_order()) \
        .select("rank", "client", "order_id", "opened_at")


def drill_through(backlog: DataFrame, shown: DataFrame, dim: str) -> DataFrame:
    """Backlog rows whose ``dim`` is among the groups a ranked report shows.

    ``shown`` is a top-N result, at most N rows, so it is broadcast.
    """
    return backlog.join(F.broadcast(shown.select(dim)), dim, "left_semi")


def drill_month_range(backlog: DataFrame, months: DataFrame) -> DataFrame:
    """Backlog rows opened between the first and last month a monthly report shows."""
    shown = months.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    return backlog.where(F.col("opened_month").between(shown["first"], shown["last"]))


def highlight(ranked: DataFrame, dim: str, chosen: str, only: bool) -> DataFrame:
    """Tag the chosen group 'Selecionado' and the others 'Outros', or keep only the chosen one."""
    tagged = ranked.withColumn(
        "tag", F.when(F.col(dim) == chosen, F.lit("Selecionado")).otherwise(F.lit("Outros")))
    return tagged.where(F.col(dim) == chosen) if only else tagged


def localize(ranked: DataFrame, dim: str) -> DataFrame:
    """pt-BR labels: '1.234' for orders and '12,3%' for shares."""
    return ranked.select("rank", dim, br_number(F.col("orders"), 0).alias("orders_label"),
                         br_percent(F.col("share"), 1).alias("share_label"))


def ranked_details(backlog: DataFrame) -> DataFrame:
    """Detail rows with their rank in display order."""
    return ordered_rank(detail_rows(backlog), display_order()).select("rank", *DETAIL_COLUMNS)


def drill_details(backlog: DataFrame, shown: DataFrame, dim: str) -> DataFrame:
    """Detail rows behind the shown groups, ranked in display order."""
    return ranked_details(drill_through(backlog, shown, dim))
