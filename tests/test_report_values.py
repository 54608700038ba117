"""Filters, details, monthly reports and data-quality reports against plain computations on the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from backlogkit import jobs
from tests import plain_model as plain
from tests import plain_payloads

PERIOD, FILTERS = jobs.STANDARD_PERIOD, jobs.STANDARD_FILTERS
NO_HOLD = "(Sem pendência)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def backlog(tables):
    rows = plain.backlog(tables, PERIOD.start, PERIOD.end)
    return [dict(r, hold_tag=r["hold_reason"] or NO_HOLD, month=r["opened_at"].date().replace(day=1)) for r in rows]


@pytest.fixture(scope="module")
def in_period(spark, tables):
    return jobs._stages(spark, tables).period_orders.collect()


@pytest.fixture(scope="module")
def facets(in_period):
    values = {(facet, r[facet]) for r in in_period for facet in ("client", "maint_type", "equipment")}
    return values | {("hold_tag", r["hold_reason"] or NO_HOLD) for r in in_period}


def table(df):
    """All rows as sorted tuples, so that repeated or missing rows show."""
    return sorted(map(tuple, df.collect()), key=repr)


def picked(rows, *columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def orders_by(backlog, column):
    groups = defaultdict(set)
    for r in backlog:
        groups[r[column]].add(r["order_id"])
    return {value: len(ids) for value, ids in groups.items()}


def month_range(first, last):
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]


def test_facet_values_and_searches(spark, tables, facets):
    assert table(jobs.facet_values(spark, tables)) == sorted(facets, key=repr)
    asked = [("equipment", "monit"), ("client", "REDE")]
    want = [(facet, q, value) for facet, q in asked for f, value in facets if f == facet and q.lower() in value.lower()]
    assert table(jobs.search_facets(spark, tables)) == sorted(want, key=repr)
    types = [value for facet, value in facets if facet == "maint_type"]
    assert table(jobs.facet_selection(spark, tables)) == sorted(
        ((v, v in FILTERS.maint_types, v not in FILTERS.maint_types) for v in types), key=repr)


def test_filters(spark, tables, backlog, facets):
    listed = [r for r in backlog if r["hold_tag"] in FILTERS.hold_tags and r["maint_type"] in FILTERS.maint_types]
    assert table(jobs.filter_facets(spark, tables)) == picked(listed, "client", "order_id", "maint_type", "hold_tag")
    held = [r for r in backlog if r["category"] == "PENDENTE"]
    assert table(jobs.filter_category(spark, tables)) == picked(held, "client", "order_id", "category")
    requested = [r for r in backlog if r["has_requisition"]]
    assert table(jobs.filter_requisition(spark, tables)) == picked(requested, "client", "order_id")
    sizes = Counter(facet for facet, _ in facets)
    passing = [r for r in listed if r["category"] == "PENDENTE" and r["has_requisition"]]
    assert table(jobs.filter_summary(spark, tables)) == [(
        sizes["client"], sum(("maint_type", v) in facets for v in FILTERS.maint_types), sizes["equipment"],
        sum(("hold_tag", v) in facets for v in FILTERS.hold_tags), len(passing))]


def test_details_and_drill_downs(spark, tables, backlog):
    columns = ("client office order_id opened_at status maint_type equipment hold_reason hold_start hold_end sources").split()
    assert table(jobs.detail_rows(spark, tables)) == picked(backlog, *columns)
    ordered = sorted(backlog, key=lambda r: (r["client"], r["opened_at"], r["order_id"]))
    assert [tuple(r) for r in jobs.order_details(spark, tables).orderBy("rank").collect()] == \
        [(i, r["client"], r["order_id"], r["opened_at"]) for i, r in enumerate(ordered, 1)]
    clients = orders_by(backlog, "client")
    shown = sorted(clients, key=lambda c: (-clients[c], c))[:30]
    behind = [r for r in ordered if r["client"] in shown]
    assert [tuple(r) for r in jobs.client_drill_details(spark, tables).orderBy("rank").collect()] == \
        [(i, *(r[c] for c in columns)) for i, r in enumerate(behind, 1)]
    types = orders_by(backlog, "maint_type")
    shown = sorted(types, key=lambda t: (-types[t], t))[:3]
    assert table(jobs.drill_through(spark, tables, 3)) == \
        picked([r for r in backlog if r["maint_type"] in shown], "client", "order_id", "maint_type")
    assert table(jobs.drill_month_range(spark, tables)) == picked(backlog, "client", "order_id", "month")


def test_months(spark, tables, backlog):
    opened = orders_by(backlog, "month")
    every = [(m, opened.get(m, 0)) for m in month_range(PERIOD.start, PERIOD.end)]
    assert table(jobs.fill_month_gaps(spark, tables)) == sorted(every, key=repr)
    seen = [(m, opened.get(m, 0)) for m in month_range(min(opened), max(opened))]
    busiest = sorted(seen, key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in jobs.order_months(spark, tables).orderBy("rank").collect()] == \
        [(i, *r) for i, r in enumerate(busiest, 1)]


def test_equipment_in_both_directions(spark, tables, backlog):
    counts = orders_by(backlog, "equipment")
    fewest = sorted(counts, key=lambda e: (counts[e], e))[:10]
    assert [tuple(r) for r in jobs.least_equipment(spark, tables).orderBy("rank").collect()] == \
        [(i, e, counts[e]) for i, e in enumerate(fewest, 1)]
    most = sorted(counts, key=lambda e: (-counts[e], e))[:30]
    chosen = most[1]
    marked = [(i, e, counts[e], "Selecionado" if e == chosen else "Outros") for i, e in enumerate(most, 1)]
    assert [tuple(r) for r in jobs.highlight_equipment(spark, tables, chosen).orderBy("rank").collect()] == marked
    assert table(jobs.highlight_equipment(spark, tables, chosen, only=True))[0][:3] == marked[1][:3]
    assert jobs.highlight_equipment(spark, tables, "not listed", only=True).count() == 0


def test_ages_and_holds(spark, tables, backlog):
    day = dt.timedelta(days=1)
    found = {(r["client"], r["order_id"]): r for r in jobs.elapsed_days(spark, tables).collect()}
    assert len(found) == len(backlog)
    for r in backlog:
        got = found[r["client"], r["order_id"]]
        assert got["age_days"] == pytest.approx((PERIOD.as_of - r["opened_at"]) / day)
        if r["hold_start"] is None:
            assert got["hold_days"] is None
        else:
            assert got["hold_days"] == pytest.approx(max(((r["hold_end"] or PERIOD.as_of) - r["hold_start"]) / day, 0))


def test_orders_under_several_clients_and_estimates(spark, tables, backlog):
    clients = defaultdict(set)
    for r in backlog:
        clients[r["order_id"]].add(r["client"])
    assert table(jobs.multi_client_orders(spark, tables)) == sorted(
        ((o, len(c), ", ".join(sorted(c))) for o, c in clients.items() if len(c) > 1), key=repr)
    assert jobs.approx_backlog_total(spark, tables).first()[0] == pytest.approx(len(clients), rel=0.05)
    estimates = {r["client"]: r["orders_estimate"] for r in jobs.approx_backlog_by_client(spark, tables).collect()}
    exact = orders_by(backlog, "client")
    assert estimates.keys() == exact.keys()
    assert sum(abs(estimates[c] - n) <= 0.05 * n for c, n in exact.items()) >= 0.9 * len(exact)


def test_consolidated_orders_by_feed_and_closing_month(spark, tables):
    allowed = {plain.office_key(r["office"]) for r in plain.read(tables, "office_allowlist") if not plain.blank(r["office"])}
    orders = plain.consolidate(plain.clean_lines(plain.read(tables, "order_lines")), allowed).values()
    assert table(jobs.source_overlap(spark, tables)) == sorted(Counter(o["sources"] for o in orders).items(), key=repr)

    def month(time):
        return time and time.date().replace(day=1)

    want = [(o["office"], o["order_id"], month(o["opened_at"]), month(o["closed_at"]),
             o["status"] == "FECHADA" and o["closed_at"] is not None and month(o["opened_at"]) == month(o["closed_at"]))
            for o in orders]
    assert table(jobs.closure_months(spark, tables)) == sorted(want, key=repr)


def test_reports_on_raw_lines(spark, tables):
    lines = plain.read(tables, "order_lines")
    start, end = (dt.datetime.combine(d, dt.time()) for d in jobs.EXTRACT_WINDOW)
    wanted = [r for r in lines if r["codigo_situacao"] in (None, 1, 2)
              and start <= (plain.parse_time(r["abertura"]) or dt.datetime.min) < end + dt.timedelta(days=1)]
    assert table(jobs.scan_extract_window(spark, tables)) == picked(wanted, "row_key", "source", "codigo_situacao")

    spellings = defaultdict(Counter)
    for r in lines:
        if r["oficina"] is not None:
            spellings[plain.office_key(r["oficina"])][r["oficina"]] += 1
    assert table(jobs.office_variants(spark, tables)) == sorted(
        ((k, len(c), sum(c.values()), min(c, key=lambda s: (-c[s], s))) for k, c in spellings.items()), key=repr)

    failures = {(source, column): [0, 0] for source in {r["source"] for r in lines}
                for column in ("abertura", "fechamento", "inicio_pendencia", "fim_pendencia")}
    for r in lines:
        for column in ("abertura", "fechamento", "inicio_pendencia", "fim_pendencia"):
            if not plain.blank(r[column]) and r[column].strip() not in plain.NULL_TOKENS:
                failures[r["source"], column][0] += 1
                failures[r["source"], column][1] += plain.parse_time(r[column]) is None
    assert table(jobs.date_parse_failures(spark, tables)) == sorted(((*k, *v) for k, v in failures.items()), key=repr)


def test_offices_that_no_list_matches(spark, tables):
    allowed = {plain.office_key(r["office"]) for r in plain.read(tables, "office_allowlist") if not plain.blank(r["office"])}
    mapped = {plain.office_key(r["office"]) for r in plain.read(tables, "client_map")
              if r["office"] is not None and r["client"] is not None}
    lines = Counter(plain.office_key(r["office"]) for r in plain.clean_lines(plain.read(tables, "order_lines")))
    assert table(jobs.unmatched_offices(spark, tables)) == sorted(
        ((k, n, k in allowed, k in mapped) for k, n in lines.items() if k not in allowed or k not in mapped), key=repr)


def test_column_census(spark, tables):
    carried = Counter()
    for (_, source, _), attempt in plain_payloads.attempts(tables).items():
        if attempt["outcome"] == "ok":
            carried.update((source, key) for record in attempt["elements"] if isinstance(record, dict) for key in record)
    assert table(jobs.column_census(spark, tables)) == sorted(((*k, n) for k, n in carried.items()), key=repr)
