"""Feed responses, refresh completeness and the served snapshot against a plain model."""

from __future__ import annotations

import datetime as dt

import pytest

from backlogkit import jobs
from backlogkit.config import FEED_COLUMNS
from backlogkit.functions import normalize_header
from backlogkit.sources.tables import read_table
from tests import plain_payloads


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_load_audit(spark, folder):
    want = {k: (v["attempts"], v["failed"], v["ok_attempt"]) for k, v in plain_payloads.audit(folder).items()}
    got = {(r["batch_id"], r["source"]): (r["attempts"], r["failed"], r["ok_attempt"])
           for r in jobs.load_audit(spark, folder).collect()}
    assert got == want


def test_complete_snapshot(spark, folder):
    done = plain_payloads.complete_batches(folder)
    rows = {r["batch_id"]: r for r in jobs.complete_snapshot(spark, folder).collect()}
    assert {b for b, r in rows.items() if r["complete"]} == set(done)
    for b, r in rows.items():
        served = max((d for d in done if d <= b), default=None)
        assert r["served_batch_id"] == served


def test_refresh_snapshot_lines(spark, folder):
    want = {r["row_key"]: r for r in plain_payloads.served_lines(folder)}
    got = {r["row_key"]: r.asDict() for r in jobs.refresh_snapshot(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == row, key


def test_feed_reliability_sums(spark, folder):
    for r in jobs.feed_reliability(spark, folder).collect():
        assert r["ok"] + r["empty"] + r["http_error"] + r["exception"] == r["attempts"]
        assert r["loaded"] <= r["batches"]


def test_records_of_both_feeds_by_column(spark, folder):
    records = plain_payloads.served_records(folder)
    written = spark.createDataFrame([(h,) for h in {h for r in records.values() for h in r}], "header string")
    names = {r["header"]: r["name"] for r in written.select("header", normalize_header("header").alias("name")).collect()}
    want = {key: {c: None for c in FEED_COLUMNS} | {names[h]: plain_payloads.text(v) for h, v in record.items()}
            for key, record in records.items()}
    found = {r["row_key"]: {c: r[c] for c in r.asDict() if c not in ("batch_id", "source", "row_key")}
             for r in jobs.union_sources(spark, folder).collect()}
    assert found == want and want
