"""The Spark backlog equals the plain single-process model on the real tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from backlogkit import jobs
from backlogkit.operators import metrics, reports
from tests import plain_model

PERIOD = jobs.STANDARD_PERIOD
COMPARED = ["client", "order_id", "office", "opened_at", "closed_at", "status", "category", "maint_type",
            "equipment", "has_requisition", "hold_reason", "hold_start", "hold_end", "sources"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    return plain_model.backlog(folder, PERIOD.start, PERIOD.end)


@pytest.fixture(scope="module")
def spark_backlog(spark, folder):
    return jobs._backlog(spark, folder)


def test_backlog_rows_match(spark_backlog, expected):
    got = sorted(tuple(r[c] for c in COMPARED) for r in spark_backlog.select(COMPARED).collect())
    want = sorted(tuple(o[c] for c in COMPARED) for o in expected)
    assert len(got) == len(want)
    assert got == want


def test_kpis_match(spark_backlog, expected):
    k = metrics.kpis(spark_backlog, PERIOD, rounded=False).first()
    ids = {o["order_id"] for o in expected}
    cutoff = dt.datetime(PERIOD.as_of.year, PERIOD.as_of.month, 1)
    overdue = {o["order_id"] for o in expected if o["opened_at"] < cutoff}
    ages = [(PERIOD.as_of - o["opened_at"]) / dt.timedelta(days=1) for o in expected]
    months = {(o["opened_at"].year, o["opened_at"].month, o["order_id"]) for o in expected}
    assert k["total"] == len(ids)
    assert k["overdue"] == len(overdue)
    assert k["mean_age_days"] == pytest.approx(sum(ages) / len(ages), abs=1e-9)
    assert k["monthly_mean"] == pytest.approx(len(months) / PERIOD.month_count, abs=1e-12)


def test_client_report_matches(spark_backlog, expected):
    per_client = collections.defaultdict(set)
    for o in expected:
        per_client[o["client"]].add(o["order_id"])
    total = sum(len(v) for v in per_client.values())
    want = sorted(((c, len(v)) for c, v in per_client.items()), key=lambda x: (-x[1], x[0]))[:30]
    got = reports.backlog_by(spark_backlog, "client", 30).orderBy("rank").collect()
    assert [(r["client"], r["orders"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    for r in got:
        assert r["share"] == pytest.approx(100.0 * r["orders"] / total)


def test_hold_durations_match(spark_backlog, expected):
    sums = collections.defaultdict(list)
    for o in expected:
        if o["hold_reason"] and o["hold_start"] is not None:
            end = o["hold_end"] or PERIOD.as_of
            sums[o["hold_reason"]].append(max((end - o["hold_start"]) / dt.timedelta(days=1), 0.0))
    got = {r["hold_reason"]: r for r in reports.hold_breakdown(spark_backlog, PERIOD).collect()}
    for reason, days in sums.items():
        assert got[reason]["started"] == len(days)
        assert got[reason]["mean_days"] == pytest.approx(round(sum(days) / len(days), 1), abs=0.05 + 1e-9)


def test_hold_breakdown_reads_the_backlog_once(spark_backlog):
    assert spark_backlog.inputFiles() and not reports.hold_breakdown(spark_backlog, PERIOD).inputFiles()
