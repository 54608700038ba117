"""Lines, orders and refreshes followed through the backlog, against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from backlogkit import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_traced_lines_end_where_the_stages_put_them(spark, tables):
    rows = jobs.trace_lines(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/order_lines.parquet").count()
    by_outcome = defaultdict(set)
    for r in rows:
        by_outcome[r["outcome"]].add((r["client"], r["order_id"]))
        assert (r["client"] is None) == (r["outcome"] in ("cancelled", "office_inactive", "office_unmapped"))
    backlog = {(r["client"], r["order_id"]) for r in jobs.build_backlog(spark, tables).collect()}
    assert by_outcome["backlog"] == backlog
    in_period = {(r["client"], r["order_id"]) for r in jobs.filter_period(spark, tables).collect()}
    assert by_outcome["closed"] == in_period - backlog
    allowed = {r["row_key"] for r in jobs.allowlisted_lines(spark, tables).collect()}
    assert {r["row_key"] for r in rows if r["outcome"] not in ("cancelled", "office_inactive")} == allowed


def test_monthly_flow(spark, tables):
    stages = jobs._stages(spark, tables)
    orders = stages.client_orders.collect()
    flow = {(r["client"], r["month"]): tuple(r)[2:] for r in jobs.backlog_flow(spark, tables).collect()}
    months = [dt.date(2025 + i // 12, i % 12 + 1, 1) for i in range(19)]
    clients = {r["client"] for r in orders}
    assert len(flow) == len(clients) * 18
    want = defaultdict(Counter)
    for r in orders:
        closed = r["status"] == "FECHADA"
        for month, following in zip(months, months[1:]):
            begins, ends = (dt.datetime.combine(m, dt.time()) for m in (month, following))
            counts = want[r["client"], month]
            here = r["closed_at"] is not None and begins <= r["closed_at"] < ends and closed
            counts["opened"] += r["opened_at"] is not None and begins <= r["opened_at"] < ends
            counts["closed"] += here
            counts["same"] += here and r["closed_same_month"]
            counts["open"] += r["opened_at"] is not None and r["opened_at"] < ends and (
                not closed or r["closed_at"] is not None and r["closed_at"] >= ends)
    assert flow == {k: (c["opened"], c["closed"], c["same"], c["open"]) for k, c in want.items()}


def test_feeds_side_by_side(spark, tables):
    lines = jobs._stages(spark, tables).allowlisted.collect()
    orders = defaultdict(lambda: defaultdict(list))
    for r in lines:
        orders[r["office_key"], r["order_id"]][r["source"]].append(r)
    shared = {k: v for k, v in orders.items() if set(v) >= {"A", "B"}}
    found = {(r["office_key"], r["order_id"]): r for r in jobs.reconcile_feeds(spark, tables).collect()}
    assert set(found) == set(shared)
    for key, sides in shared.items():
        r = found[key]
        assert r["spellings"] == len({x["office"] for side in sides.values() for x in side})
        for source in "AB":
            statuses = {x["status"] for x in sides[source]}
            assert r[f"status_{source.lower()}"] == next(s for s in ("FECHADA", "ABERTA", "PENDENTE", "OUTROS") if s in statuses)
            assert r[f"opened_{source.lower()}"] == min((x["opened_at"] for x in sides[source] if x["opened_at"]), default=None)
            holds = Counter(x["hold_reason"] for x in sides[source] if x["hold_reason"])
            assert r[f"hold_{source.lower()}"] == min(holds, key=lambda h: (-holds[h], h), default="")


def test_current_history_is_the_latest_refresh(spark, data_root):
    tables = f"{data_root}/sf0.001"
    current = jobs.order_history(spark, tables).where("is_current").collect()
    served = jobs.refresh_snapshot(spark, tables).first()["batch_id"]
    assert current and {r["to_batch"] for r in current} == {served}
