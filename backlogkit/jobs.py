"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the deployment's tables (``order_lines``, ``feed_payloads``,
``expected_feeds``, ``office_allowlist``, ``client_map``) from ``tables_dir``
and returns a DataFrame. Jobs that must leave durable tables behind write them
under the session's ``spark.checkpoint.dir``. Report jobs use the standard
period below unless given another one.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogkit.config import TOP_CLIENTS, TOP_EQUIPMENT, TOP_HOLDS, TOP_TYPES
from backlogkit.functions import (
    classify_status,
    clean_equipment as clean_equipment_expr,
    days_between,
    office_key,
)
from backlogkit.operators import clean as cl
from backlogkit.operators import details as dt_ops
from backlogkit.operators import diagnostics as dg
from backlogkit.operators import filters as fl
from backlogkit.operators import metrics as mt
from backlogkit.operators import offices as of
from backlogkit.operators import quarantine as qu
from backlogkit.operators import repairs as rs
from backlogkit.operators import reports as rp
from backlogkit.operators import tracing as tr
from backlogkit.operators.backlog import in_period
from backlogkit.operators.clients import earliest_per_client as earliest
from backlogkit.operators.consolidate import aggregate_orders, with_closure_months
from backlogkit.params import FacetFilters, ReportPeriod
from backlogkit.plans import backlog_build as bb
from backlogkit.plans import dashboard as db
from backlogkit.plans import snapshots as sn
from backlogkit.plans import summaries as sm
from backlogkit.session import new_run_dir, stored
from backlogkit.sources import payloads as pl
from backlogkit.sources.dimensions import allowlist_keys, client_entries, first_mapping_wins
from backlogkit.sources.tables import read_table, spread_if_small

#: Standard reporting period and clock of the packaged jobs.
STANDARD_PERIOD = ReportPeriod.of("2025-01-01", "2026-06-30", "2026-06-20T12:00:00")
#: Extraction window of the scan job.
EXTRACT_WINDOW = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))
#: Standard dashboard filter settings.
STANDARD_FILTERS = FacetFilters(
    hold_tags=("(Sem pendência)", "Orçamento", "Aguardando peça"),
    maint_types=("CORRETIVA", "PREVENTIVA", "REFORMA"),
    category="PENDENTE",
    only_requisition=True,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _lines_to_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning is bound by CPU, so a small table is dealt out to all cores first."""
    return spread_if_small(_lines(spark, tables_dir), "row_key")


def _stages(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> bb.BacklogStages:
    return bb.backlog_stages(_lines_to_clean(spark, tables_dir), read_table(spark, tables_dir, "office_allowlist"),
                             read_table(spark, tables_dir, "client_map"), period)


def _backlog(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    return _stages(spark, tables_dir, period).backlog


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads")


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table of this run."""
    return stored(df, f"{new_run_dir(df.sparkSession, name)}/{name}")


# ---------------------------------------------------------------- whole jobs

def build_backlog(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Write cleaned lines, work orders, client orders and backlog; return the backlog."""
    tables = bb.build_backlog(_lines_to_clean(spark, tables_dir), read_table(spark, tables_dir, "office_allowlist"),
                              read_table(spark, tables_dir, "client_map"), period,
                              new_run_dir(spark, "backlog"))
    return tables.backlog


def publish_dashboard(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Build the backlog once, then publish the KPI record and every report together."""
    backlog = build_backlog(spark, tables_dir, period)
    return db.publish(backlog, period, new_run_dir(spark, "dashboard")).rows


def backlog_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kpis(_backlog(spark, tables_dir), STANDARD_PERIOD)


def filtered_dashboard(spark: SparkSession, tables_dir: str, filters: FacetFilters = STANDARD_FILTERS) -> DataFrame:
    """Publish every report and the KPI record over the backlog rows that pass the dashboard filters."""
    backlog = stored(fl.apply_filters(_backlog(spark, tables_dir), filters),
                     f"{new_run_dir(spark, 'filtered')}/backlog")
    return db.publish(backlog, STANDARD_PERIOD, new_run_dir(spark, "filtered-dashboard")).rows


def refresh_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Lines of the snapshot on view. Refreshes that share a ``store`` folder keep an earlier snapshot on view."""
    return sn.refresh_snapshot(_payloads(spark, tables_dir), read_table(spark, tables_dir, "expected_feeds"),
                               store or new_run_dir(spark, "refresh")).lines


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.kpi_history(_payloads(spark, tables_dir), read_table(spark, tables_dir, "expected_feeds"),
                          read_table(spark, tables_dir, "office_allowlist"),
                          read_table(spark, tables_dir, "client_map"), STANDARD_PERIOD,
                          new_run_dir(spark, "history"))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_changes(_payloads(spark, tables_dir), read_table(spark, tables_dir, "expected_feeds"),
                               read_table(spark, tables_dir, "office_allowlist"),
                               read_table(spark, tables_dir, "client_map"), STANDARD_PERIOD,
                               new_run_dir(spark, "changes"))


# ---------------------------------------------------------------- feed responses

def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.records(_payloads(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.audited(_payloads(spark, tables_dir), new_run_dir(spark, "audit"))[1]


def complete_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Which refreshes are complete, and whose snapshot is on view after each.

    The latest complete snapshot is written to ``store``, see :func:`refresh_snapshot`; without one the earlier stays.
    """
    feeds = read_table(spark, tables_dir, "expected_feeds")
    refresh = sn.refresh_snapshot(_payloads(spark, tables_dir), feeds, store or new_run_dir(spark, "refresh"))
    return _kept(sn.complete_snapshot(refresh.audit, feeds), "complete_snapshot")


def column_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.column_census(pl.records(_payloads(spark, tables_dir))).select("source", "column", "records")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    census = pl.column_census(pl.records(_payloads(spark, tables_dir)))
    return pl.normalized_headers(census).select("source", "header", "normalized")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the served batch with each feed's headers bound to the eleven roles."""
    recs = sn.served_records(_payloads(spark, tables_dir),
                             read_table(spark, tables_dir, "expected_feeds"), new_run_dir(spark, "conform"))
    return sn.snapshot_lines(recs.drop("row_key"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = sn.served_records(_payloads(spark, tables_dir),
                             read_table(spark, tables_dir, "expected_feeds"), new_run_dir(spark, "union"))
    return sn.union_sources(recs)


def feed_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    attempts = pl.classify_attempts(_payloads(spark, tables_dir))
    return dg.feed_reliability(attempts, pl.load_audit(attempts))


# ---------------------------------------------------------------- configuration

def office_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allowlist_keys(read_table(spark, tables_dir, "office_allowlist"))


def client_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_entries(read_table(spark, tables_dir, "client_map"))


def first_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_mapping_wins(client_entries(read_table(spark, tables_dir, "client_map"))) \
        .select("office_key", "client", "position")


# ---------------------------------------------------------------- line cleaning

def scan_extract_window(spark: SparkSession, tables_dir: str,
                        window: tuple[dt.date, dt.date] = EXTRACT_WINDOW) -> DataFrame:
    """Lines opened within the window's whole days with status code open or on hold.

    The status-code test is pushed into the Parquet scan; a null code passes.
    """
    start, end = window
    period = ReportPeriod(start, end, dt.datetime.combine(end, dt.time()))
    lines = _lines(spark, tables_dir).where(
        F.col("codigo_situacao").isNull() | F.col("codigo_situacao").isin(1, 2))
    typed = cl.with_parsed_times(lines.select("row_key", "source", "codigo_situacao", "abertura"),
                                 {"opened_at": "abertura"})
    return typed.where(in_period(period)).select("row_key", "source", "codigo_situacao")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(cl.clean_lines(_lines_to_clean(spark, tables_dir)), "clean_lines")


def classify_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("situacao").distinct() \
        .select("situacao", classify_status(F.col("situacao")).alias("status"))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.normalize_timestamps(_lines_to_clean(spark, tables_dir))


def scrub_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.scrub_hold_dates(_lines(spark, tables_dir))


def office_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).where(F.col("oficina").isNotNull()).select("oficina").distinct() \
        .select("oficina", office_key("oficina").alias("office_key"))


def clean_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).where(F.col("equipamento").isNotNull()).select("equipamento").distinct() \
        .select("equipamento", clean_equipment_expr("equipamento").alias("equipment"))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fill_defaults(_lines(spark, tables_dir))


def fill_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fill_order_id(_lines(spark, tables_dir))


def drop_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_cancelled(_lines(spark, tables_dir))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.date_parse_failures(_lines_to_clean(spark, tables_dir))


def office_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.office_variants(_lines(spark, tables_dir))


def unmatched_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.unmatched_offices(cl.clean_lines(_lines_to_clean(spark, tables_dir)),
                                allowlist_keys(read_table(spark, tables_dir, "office_allowlist")),
                                client_entries(read_table(spark, tables_dir, "client_map")))


def suggest_offices(spark: SparkSession, tables_dir: str, distance: int = 3, suggestions: int = 3) -> DataFrame:
    """The nearest listed offices for each office that a list lacks."""
    return of.suggest_offices(_kept(unmatched_offices(spark, tables_dir), "unmatched_offices"), office_allowlist(spark, tables_dir),
                              client_map(spark, tables_dir), distance, suggestions)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write faulty lines, with their faults, and sound ones to tables of their own; return the faults."""
    lines = qu.with_faults(_lines_to_clean(spark, tables_dir))
    checked = stored(lines.withColumn("faulty", F.col("faults") != ""), f"{new_run_dir(spark, 'checked-lines')}/lines", ["faulty"])
    return checked.where("faulty").select("row_key", "source", "faults")


# ---------------------------------------------------------------- consolidation

def allowlisted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).allowlisted.select("row_key", "office", "office_key")


def consolidate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(_stages(spark, tables_dir).orders, "work_orders")


def _order_columns(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return aggregate_orders(_stages(spark, tables_dir).allowlisted, columns)


def closure_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _order_columns(spark, tables_dir, ["opened_at", "closed_at", "status"])
    return with_closure_months(orders).select("office", "order_id", "opened_month", "closed_month",
                                              "closed_same_month")


def date_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["opened_at", "closed_at", "hold_start", "hold_end"])


def status_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["status"])


def modal_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["maint_type"])


def modal_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["equipment", "hold_reason"])


def any_requisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["has_requisition"])


def source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_columns(spark, tables_dir, ["sources"])


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.source_overlap(_stages(spark, tables_dir).orders)


# ---------------------------------------------------------------- clients and backlog

def attach_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).attached.select("office", "order_id", "client")


def earliest_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(_stages(spark, tables_dir).client_orders, "client_orders") \
        .select("client", "order_id", "office", "opened_at", "status")


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).period_orders.select("client", "order_id", "opened_at")


def exclude_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backlog(spark, tables_dir).select("client", "order_id", "status")


def backlog_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backlog(spark, tables_dir).select("client", "order_id", "category", "hold_tag")


def kpi_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kpi_total(_backlog(spark, tables_dir))


def kpi_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kpi_overdue(_backlog(spark, tables_dir), STANDARD_PERIOD)


def kpi_mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kpi_mean_age(_backlog(spark, tables_dir), STANDARD_PERIOD)


def kpi_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kpi_monthly_mean(_backlog(spark, tables_dir), STANDARD_PERIOD)


def approx_backlog_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.approx_total(_backlog(spark, tables_dir))


def approx_backlog_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.approx_by_client(_backlog(spark, tables_dir))


def elapsed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = STANDARD_PERIOD.as_of_ts
    return _backlog(spark, tables_dir).select(
        "client", "order_id", days_between(F.col("opened_at"), as_of).alias("age_days"),
        (rp.hold_days(as_of) / F.lit(86_400_000_000.0)).alias("hold_days"))


def held_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog rows with a named hold; every row when none has one."""
    return rp.held_or_all(_kept(_backlog(spark, tables_dir), "backlog")).select(
        "client", "order_id", "hold_reason", "hold_start",
        F.col("hold_start").isNotNull().alias("has_start"))


def hold_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail rows behind the hold reports, ranked in display order."""
    return dt_ops.ranked_details(rp.held_or_all(_kept(_backlog(spark, tables_dir), "backlog")))


def equipment_choices(spark: SparkSession, tables_dir: str, filters: FacetFilters = STANDARD_FILTERS) -> DataFrame:
    """The equipment values selectable inside the equipment report: those left after all dashboard filters."""
    return fl.equipment_choices(fl.apply_filters(_backlog(spark, tables_dir), filters))


def backlog_cube(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """The backlog figures for every combination of its dimensions, with all subtotals, as a written table."""
    return _kept(mt.backlog_cube(_backlog(spark, tables_dir, period), period), "backlog_cube")


def age_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and long ages and hold lengths, per client and overall."""
    return mt.age_spread(elapsed_days(spark, tables_dir))


def period_totals(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """The orders of any run of months, from the monthly summaries that this job writes."""
    return sm.period_totals(_kept(sm.monthly_summaries(_backlog(spark, tables_dir, period)), "monthly_summaries"), period)


def time_to_close(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """The share of orders still open after so many days, per maintenance type."""
    return rs.time_to_close(_stages(spark, tables_dir, period).period_orders, period)


def repeat_failures(spark: SparkSession, tables_dir: str, within_days: int = 30) -> DataFrame:
    """Corrective orders opened soon after the last repair of the same equipment."""
    return rs.repeat_failures(_kept(_stages(spark, tables_dir).client_orders, "client_orders"), within_days)


def multi_client_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.multi_client_orders(_backlog(spark, tables_dir))


# ---------------------------------------------------------------- tracing

def trace_lines(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Whether each feed line reached the backlog, or which rule removed it."""
    stages = _stages(spark, tables_dir, period)
    attached = _kept(stages.attached, "attached_orders")
    return tr.trace_lines(_lines(spark, tables_dir), allowlist_keys(read_table(spark, tables_dir, "office_allowlist")),
                          attached, earliest(attached), period)


def backlog_flow(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Orders opened, closed and left open per client and month."""
    return tr.backlog_flow(_kept(_stages(spark, tables_dir, period).client_orders, "client_orders"), period)


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' versions of each order they share."""
    return tr.reconcile_feeds(_stages(spark, tables_dir).allowlisted)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each client order appeared, changed status, left or came back, over all complete refreshes."""
    client_orders, batches = sn.client_orders_by_batch(
        _payloads(spark, tables_dir), read_table(spark, tables_dir, "expected_feeds"),
        read_table(spark, tables_dir, "office_allowlist"), read_table(spark, tables_dir, "client_map"), STANDARD_PERIOD,
        new_run_dir(spark, "order-history"))
    return _kept(tr.order_history(client_orders, batches), "order_history")


# ---------------------------------------------------------------- filters

def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.facet_values(_stages(spark, tables_dir).period_orders)


def _period_orders_and_backlog(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both from one written table, so that the lines are read once."""
    return bb.backlog_from_client_orders(_kept(_stages(spark, tables_dir).period_orders, "period_orders"), STANDARD_PERIOD)


def filter_summary(spark: SparkSession, tables_dir: str, filters: FacetFilters = STANDARD_FILTERS) -> DataFrame:
    period_orders, backlog = _period_orders_and_backlog(spark, tables_dir)
    return fl.filter_summary(backlog, fl.facet_values(period_orders), filters)


def facet_counts(spark: SparkSession, tables_dir: str, filters: FacetFilters = STANDARD_FILTERS) -> DataFrame:
    """How many backlog orders each filter value would give under all other filters."""
    period_orders, backlog = _period_orders_and_backlog(spark, tables_dir)
    return fl.facet_counts(backlog, fl.facet_values(period_orders), filters)


def filter_facets(spark: SparkSession, tables_dir: str, filters: FacetFilters = STANDARD_FILTERS) -> DataFrame:
    return fl.filter_facets(_backlog(spark, tables_dir), filters) \
        .select("client", "order_id", "maint_type", "hold_tag")


def filter_category(spark: SparkSession, tables_dir: str, category: str = STANDARD_FILTERS.category) -> DataFrame:
    return fl.filter_category(_backlog(spark, tables_dir), category) \
        .select("client", "order_id", "category")


def filter_requisition(spark: SparkSession, tables_dir: str, only: bool = STANDARD_FILTERS.only_requisition) -> DataFrame:
    return fl.filter_requisition(_backlog(spark, tables_dir), only) \
        .select("client", "order_id")


def search_facets(spark: SparkSession, tables_dir: str,
                  searches: Sequence[tuple[str, str]] = (("equipment", "monit"), ("client", "REDE"))) -> DataFrame:
    """The values that contain a text, for each (facet, text) in ``searches``."""
    facets = fl.facet_values(_stages(spark, tables_dir).period_orders)
    return functools.reduce(DataFrame.unionByName, [fl.search_facets(facets, facet, q) for facet, q in searches])


def facet_selection(spark: SparkSession, tables_dir: str, facet: str = "maint_type",
                    selection: Sequence[str] = STANDARD_FILTERS.maint_types) -> DataFrame:
    """The values of ``facet``, with whether a saved selection holds them."""
    return fl.facet_selection(fl.facet_values(_stages(spark, tables_dir).period_orders), facet, list(selection))


# ---------------------------------------------------------------- reports

# Ranked reports show the largest groups first, or the smallest if ``ascending``.

def backlog_by_client(spark: SparkSession, tables_dir: str, n: int = TOP_CLIENTS[0], ascending: bool = False) -> DataFrame:
    return rp.backlog_by(_backlog(spark, tables_dir), "client", min(n, TOP_CLIENTS[1]), ascending)


def backlog_by_type(spark: SparkSession, tables_dir: str, n: int = TOP_TYPES[0], ascending: bool = False) -> DataFrame:
    return rp.backlog_by(_backlog(spark, tables_dir), "maint_type", min(n, TOP_TYPES[1]), ascending)


def backlog_by_equipment(spark: SparkSession, tables_dir: str, n: int = TOP_EQUIPMENT[0], ascending: bool = False) -> DataFrame:
    return rp.backlog_by_equipment(_backlog(spark, tables_dir), min(n, TOP_EQUIPMENT[1]), ascending)


def backlog_by_hold(spark: SparkSession, tables_dir: str, n: int = TOP_HOLDS[0], ascending: bool = False) -> DataFrame:
    return rp.backlog_by_hold(_backlog(spark, tables_dir), min(n, TOP_HOLDS[1]), ascending)


def backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.backlog_by_month(_backlog(spark, tables_dir))


def hold_duration(spark: SparkSession, tables_dir: str, n: int = TOP_HOLDS[0], ascending: bool = False) -> DataFrame:
    return rp.hold_duration(_backlog(spark, tables_dir), STANDARD_PERIOD, min(n, TOP_HOLDS[1]), ascending)


def hold_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.hold_breakdown(_backlog(spark, tables_dir), STANDARD_PERIOD)


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_shares(_backlog(spark, tables_dir))


def least_equipment(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` equipment groups with the fewest backlog orders."""
    groups = rp.group_orders(_backlog(spark, tables_dir), "equipment", rp.equipment_value())
    return rp.ranked_breakdown(groups, "equipment", n, ascending=True, with_share_col=False)


def order_months(spark: SparkSession, tables_dir: str, by: str = "orders", ascending: bool = False) -> DataFrame:
    """The months of the monthly report, ordered by their ``orders`` or by ``month``."""
    return rp.order_months(_backlog(spark, tables_dir), by, ascending)


def fill_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fill_month_gaps(_backlog(spark, tables_dir), STANDARD_PERIOD)


# ---------------------------------------------------------------- details

def detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt_ops.detail_rows(_backlog(spark, tables_dir))


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt_ops.order_details(_backlog(spark, tables_dir))


def drill_through(spark: SparkSession, tables_dir: str, n: int = TOP_TYPES[0]) -> DataFrame:
    backlog = _backlog(spark, tables_dir)
    shown = rp.backlog_by(backlog, "maint_type", min(n, TOP_TYPES[1]))
    return dt_ops.drill_through(backlog, shown, "maint_type").select("client", "order_id", "maint_type")


def drill_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    backlog = _backlog(spark, tables_dir)
    return dt_ops.drill_month_range(backlog, rp.backlog_by_month(backlog)) \
        .select("client", "order_id", "opened_month")


def highlight_equipment(spark: SparkSession, tables_dir: str, chosen: str = "MONITOR MULTIPARAMETRICO",
                        only: bool = False) -> DataFrame:
    ranked = rp.backlog_by_equipment(_backlog(spark, tables_dir), TOP_EQUIPMENT[0])
    return dt_ops.highlight(ranked.select("rank", "equipment", "orders"), "equipment", chosen, only)


def localize_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dt_ops.localize(rp.backlog_by(_backlog(spark, tables_dir), "client", TOP_CLIENTS[0]), "client")


def client_drill_details(spark: SparkSession, tables_dir: str, n: int = TOP_CLIENTS[0]) -> DataFrame:
    """Detail rows behind the client report. The backlog is stored before it is counted, so it is worked out once."""
    backlog = _kept(dt_ops.detail_rows(_backlog(spark, tables_dir)), "backlog_details")
    return dt_ops.drill_details(backlog, rp.backlog_by(backlog, "client", min(n, TOP_CLIENTS[1])), "client")


# ---------------------------------------------------------------- streams

def store_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed responses through the streaming sink and return the stored table."""
    from backlogkit.streaming import refresh as st

    folder = new_run_dir(spark, "landing")
    stream = st.payload_stream(spark, f"{tables_dir}/feed_payloads.parquet")
    st.store_payloads(stream, f"{folder}/payloads", f"{folder}/checkpoint", available_now=True) \
        .awaitTermination()
    return spark.read.parquet(f"{folder}/payloads").select(*st.PAYLOAD_COLUMNS)


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the watch over late responses on the landed ones, and return its figures."""
    from backlogkit.streaming import lateness as la
    from backlogkit.streaming import refresh as st

    folder = new_run_dir(spark, "lateness")
    la.watch_lateness(st.payload_stream(spark, f"{tables_dir}/feed_payloads.parquet"), folder, available_now=True).awaitTermination()
    return la.lateness(spark, folder)


def refresh_backlog(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Run the refresh stream over the landed responses and return the published figures."""
    from backlogkit.streaming import refresh as st

    folder = new_run_dir(spark, "refresh-stream")
    stream = st.payload_stream(spark, f"{tables_dir}/feed_payloads.parquet")
    st.refresh_backlog(stream, folder, read_table(spark, tables_dir, "expected_feeds"),
                       read_table(spark, tables_dir, "office_allowlist"),
                       read_table(spark, tables_dir, "client_map"), period, available_now=True) \
        .awaitTermination()
    return st.published_figures(spark, folder)


def sync_backlog(spark: SparkSession, tables_dir: str, period: ReportPeriod = STANDARD_PERIOD) -> DataFrame:
    """Run the stored backlog through all landed responses, and return its rows."""
    from backlogkit.streaming import refresh as st
    from backlogkit.streaming import sync as sy

    folder = new_run_dir(spark, "synced-backlog")
    dimensions = [read_table(spark, tables_dir, name) for name in ("expected_feeds", "office_allowlist", "client_map")]
    sy.sync_backlog(st.payload_stream(spark, f"{tables_dir}/feed_payloads.parquet"), folder, *dimensions, period,
                    available_now=True).awaitTermination()
    return sy.synced_backlog(spark, folder)
