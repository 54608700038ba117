"""Raw feed lines → clean lines → work orders → client orders → backlog.

``backlog_stages`` returns the stages as lazy DataFrames. ``build_backlog``
writes each stage as a Parquet table and continues from the written table,
which cuts lineage (a lost executor recomputes from the last table, not from
the raw feed) and lets every report of a refresh reuse one backlog.

Shuffles: consolidation (one hash exchange on office and order id, with
partial aggregation) and the earliest-per-client pick (one hash exchange on
client and order id, with the per-key limit applied before it). The allowlist
and client map are small tables whose joins Spark picks by size.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame

from backlogkit.operators.backlog import BACKLOG_COLUMNS, exclude_closed, filter_period, with_category
from backlogkit.operators.clean import clean_lines
from backlogkit.operators.clients import allowlisted_lines, attach_client, earliest_per_client
from backlogkit.operators.consolidate import ORDER_COLUMNS, consolidate_orders
from backlogkit.params import ReportPeriod
from backlogkit.session import stored
from backlogkit.sources.dimensions import allowlist_keys, client_entries, first_mapping_wins


@dataclasses.dataclass(frozen=True)
class BacklogStages:
    clean: DataFrame
    allowlisted: DataFrame
    orders: DataFrame
    attached: DataFrame
    client_orders: DataFrame
    period_orders: DataFrame
    backlog: DataFrame


def client_order_columns(by: Sequence[str]) -> list[str]:
    return [*by, "client", *ORDER_COLUMNS]


def backlog_from_client_orders(client_orders: DataFrame, period: ReportPeriod,
                               by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(period orders, backlog) from client orders."""
    period_orders = filter_period(client_orders, period)
    backlog = with_category(exclude_closed(period_orders)).select(*by, *BACKLOG_COLUMNS)
    return period_orders, backlog


def backlog_stages(lines: DataFrame, allowlist: DataFrame, client_map: DataFrame,
                   period: ReportPeriod, by: Sequence[str] = ()) -> BacklogStages:
    """Every stage as a lazy DataFrame. ``by`` (e.g. batch_id) keeps independent
    snapshots apart through every grouping."""
    allow = allowlist_keys(allowlist)
    first_map = first_mapping_wins(client_entries(client_map))
    clean = clean_lines(lines, keep=by)
    allowlisted = allowlisted_lines(clean, allow)
    orders = consolidate_orders(allowlisted, by)
    attached = attach_client(orders, first_map)
    client_orders = earliest_per_client(attached, by).select(*client_order_columns(by))
    period_orders, backlog = backlog_from_client_orders(client_orders, period, by)
    return BacklogStages(clean, allowlisted, orders, attached, client_orders, period_orders, backlog)


@dataclasses.dataclass(frozen=True)
class BacklogTables:
    """Locations of the written stage tables and the DataFrames read back from them."""

    folder: str
    clean: DataFrame
    orders: DataFrame
    client_orders: DataFrame
    backlog: DataFrame


def build_backlog(lines: DataFrame, allowlist: DataFrame, client_map: DataFrame,
                  period: ReportPeriod, folder: str) -> BacklogTables:
    """Write the cleaned lines, work orders, client orders and backlog under ``folder``.

    Each stage reads the previous stage's table. An unreadable allowlist or
    client map fails before anything is written.
    """
    allow = allowlist_keys(allowlist)
    first_map = first_mapping_wins(client_entries(client_map))
    clean = stored(clean_lines(lines), f"{folder}/clean_lines")
    orders = stored(consolidate_orders(allowlisted_lines(clean, allow)), f"{folder}/work_orders")
    client_orders = stored(
        earliest_per_client(attach_client(orders, first_map)).select(*client_order_columns(())),
        f"{folder}/client_orders")
    _, backlog = backlog_from_client_orders(client_orders, period)
    backlog = stored(backlog, f"{folder}/backlog")
    return BacklogTables(folder, clean, orders, client_orders, backlog)
