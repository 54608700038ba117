"""Reports on repairs, spreads, subtotals and faults against plain computations on the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from backlogkit import jobs
from backlogkit.config import ROLE_COLUMNS
from backlogkit.operators import offices, quarantine
from backlogkit.params import FacetFilters
from tests import plain_model as plain
from tests import plain_payloads

PERIOD = jobs.STANDARD_PERIOD
DAY = dt.timedelta(days=1)
NO_HOLD = "(Sem pendência)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def backlog(tables):
    rows = plain.backlog(tables, PERIOD.start, PERIOD.end)
    return [dict(r, hold_tag=r["hold_reason"] or NO_HOLD, opened_month=r["opened_at"].date().replace(day=1)) for r in rows]


def table(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("filters", [jobs.STANDARD_FILTERS, FacetFilters(), FacetFilters(
    clients=(), equipment=("MONITOR MULTIPARAMETRICO", "no such value"), category="ABERTA")])
def test_counts_beside_filter_values(spark, tables, backlog, filters):
    lists = {**filters.lists(), "category": None if filters.category == "all" else [filters.category]}
    offered = {tuple(r) for r in jobs.facet_values(spark, tables).collect()} | {("category", "ABERTA"), ("category", "PENDENTE")}
    want = []
    for facet, value in offered:
        orders = {r["order_id"] for r in backlog if r[facet] == value and (r["has_requisition"] or not filters.only_requisition)
                  and all(chosen is None or f == facet or r[f] in chosen for f, chosen in lists.items())}
        want.append((facet, value, len(orders), lists[facet] is None or value in lists[facet]))
    assert table(jobs.facet_counts(spark, tables, filters)) == sorted(want, key=repr)


def test_cube(spark, tables, backlog):
    names = ("client", "maint_type", "hold_tag", "opened_month")
    groups = defaultdict(list)
    for r in backlog:
        for count in range(5):
            for kept in combinations(names, count):
                groups[tuple(r[n] if n in kept else None for n in names)].append(r)
    month = dt.datetime.combine(PERIOD.as_of.date().replace(day=1), dt.time())
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.backlog_cube(spark, tables).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        late = {r["order_id"] for r in rows if r["opened_at"] < month}
        mean = sum((PERIOD.as_of - r["opened_at"]) / DAY for r in rows) / len(rows)
        assert found[key] == (len({r["order_id"] for r in rows}), len(late), pytest.approx(mean))


def test_spread_of_ages(spark, tables, backlog):
    ages, holds = defaultdict(list), defaultdict(list)
    for r in backlog:
        for client in (r["client"], None):
            ages[client].append((PERIOD.as_of - r["opened_at"]) / DAY)
            if r["hold_start"]:
                holds[client].append(max(((r["hold_end"] or PERIOD.as_of) - r["hold_start"]) / DAY, 0))
    found = {r["client"]: r for r in jobs.age_spread(spark, tables).collect()}
    assert found.keys() == ages.keys()
    for client, r in found.items():
        assert (r["orders"], r["held"]) == (len(ages[client]), len(holds[client]))
        for values, column in ((ages[client], "age"), (holds[client], "hold")):
            for percent, name in ((50, "median"), (90, "p90")):
                value = r[f"{column}_{name}"]
                if not values:
                    assert value is None
                    continue
                near = 1e-9 * max(1, abs(value))
                assert min(abs(v - value) for v in values) <= near
                assert 100 * sum(v < value - near for v in values) <= (percent + 1) * len(values)
                assert 100 * sum(v <= value + near for v in values) >= (percent - 1) * len(values)


def test_totals_of_any_run_of_months(spark, tables, backlog):
    found = jobs.period_totals(spark, tables).collect()
    assert len({(r["from_month"], r["to_month"]) for r in found}) == len(found) == 171
    for r in found:
        ids = {o["order_id"] for o in backlog if r["from_month"] <= o["opened_month"] <= r["to_month"]}
        assert r["orders_estimate"] == pytest.approx(len(ids), rel=0.01, abs=0)


def test_time_to_close(spark, tables):
    types = defaultdict(list)
    for r in jobs._stages(spark, tables).period_orders.collect():
        closed = r["status"] == "FECHADA" and r["closed_at"] is not None and r["closed_at"] <= PERIOD.as_of
        if r["opened_at"] <= PERIOD.as_of and (r["status"] != "FECHADA" or r["closed_at"]):
            end = r["closed_at"] if closed else PERIOD.as_of
            types[r["maint_type"]].append((max((end - r["opened_at"]) // DAY, 0), closed))
    want = {}
    for name, orders in types.items():
        share = 1.0
        for days in sorted({d for d, closed in orders if closed}):
            at_risk, closed = sum(d >= days for d, _ in orders), sum(d == days and c for d, c in orders)
            share *= 1 - closed / at_risk
            want[name, days] = (at_risk, closed, pytest.approx(share))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.time_to_close(spark, tables).collect()} == want and want


def plain_repeats(orders, within):
    for o in orders:
        repairs = [r for r in orders if r is not o and r["status"] == "FECHADA" and r["closed_at"] and o["opened_at"]
                   and r["closed_at"] <= o["opened_at"] and (r["key"], r["equipment"]) == (o["key"], o["equipment"])]
        if repairs:
            last = min(repairs, key=lambda r: (-(r["closed_at"] - dt.datetime.min).total_seconds(), r["order_id"]))
            if o["opened_at"] - last["closed_at"] <= within * DAY:
                yield (o["client"], o["order_id"], o["key"], o["equipment"], o["opened_at"], last["order_id"], last["closed_at"],
                       pytest.approx((o["opened_at"] - last["closed_at"]) / DAY))


@pytest.mark.parametrize("within", [30, 3])
def test_equipment_that_fails_again(spark, tables, within):
    groups = defaultdict(list)
    for r in jobs._stages(spark, tables).client_orders.collect():
        if r["maint_type"] == "CORRETIVA" and r["equipment"] != "NÃO INFORMADO":
            order = dict(r.asDict(), key=plain.office_key(r["office"]))
            groups[order["key"], order["equipment"]].append(order)
    want = [row for orders in groups.values() for row in plain_repeats(orders, within)]
    found = sorted(map(tuple, jobs.repeat_failures(spark, tables, within).collect()), key=lambda r: r[:2])
    assert found == sorted(want, key=lambda r: r[:2]) and want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggested_offices(spark, tables):
    lists = {"allowlist": {r[0] for r in jobs.office_allowlist(spark, tables).collect()},
             "client_map": {r["office_key"] for r in jobs.client_map(spark, tables).collect()}}
    want = []
    for r in jobs.unmatched_offices(spark, tables).collect():
        for name, keys in lists.items():
            if r["office_key"] not in ("", "NAO INFORMADA", *keys):
                near = sorted((edits(r["office_key"], k), k) for k in keys - {""})
                want += [(r["office_key"], name, i, k, d, r["lines"]) for i, (d, k) in enumerate(near[:3], 1) if d <= 3]
    assert table(jobs.suggest_offices(spark, tables)) == sorted(want, key=repr)


def test_near_keys_miss_no_pair(spark):
    words = ["A", "AB", "ABC", "", "HOSPITAL SUL", "HOSPITAL DO SUL", "OSPITAL SU", "HOSPITALSULL", "XHOSPITAL SL", "LUS LATIPSOH", "BCA", "AAAAAAA", "AAAA"]
    keys, listed = (spark.createDataFrame([(w,) for w in words], f"{c} string") for c in ("office_key", "suggestion"))
    want = [(a, b, edits(a, b)) for a in words for b in words if edits(a, b) <= 3]
    assert table(offices.near_keys(keys, listed, 3)) == sorted(want, key=repr)


def test_faulty_lines_are_set_apart(spark, tables):
    codes = {1: "ABERTA", 2: "PENDENTE", 3: "FECHADA", 4: "CANCELADA", 5: "OUTROS"}
    seen, want = set(), []
    for r in sorted(plain.read(tables, "order_lines"), key=lambda r: r["row_key"]):
        texts = [r[c] for c in ("abertura", "fechamento", "inicio_pendencia", "fim_pendencia")]
        opened, closed, start, end = times = list(map(plain.parse_time, texts))
        content = tuple(v for k, v in r.items() if k != "row_key")
        faults = {"closed_before_opened": opened and closed and closed < opened, "hold_reversed": start and end and end < start,
                  "no_office": plain.blank(r["oficina"]), "no_order_id": plain.blank(r["os"]), "no_opening": opened is None,
                  "repeated": content in seen, "status_conflict": r["codigo_situacao"] in codes
                  and codes[r["codigo_situacao"]] != plain.classify(r["situacao"]),
                  "unreadable_time": any(t is None and not plain.blank(x) and x.strip() not in plain.NULL_TOKENS for t, x in zip(times, texts))}
        seen.add(content)
        if any(faults.values()):
            want.append((r["row_key"], r["source"], ", ".join(sorted(f for f, found in faults.items() if found))))
    assert table(jobs.quarantine_lines(spark, tables)) == sorted(want, key=repr)


LINE_COLUMNS = ("row_key", "source", *ROLE_COLUMNS)


def made_up_line(row_key, **values):
    return tuple({"row_key": row_key, "source": "A", **values}.get(c) for c in LINE_COLUMNS)


def repeated_keys(spark, lines):
    rows = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in LINE_COLUMNS)).withColumn("codigo_situacao", F.lit(None).cast("int"))
    found = quarantine.with_faults(rows).collect()
    assert len(found) == len(lines)
    return sorted(r["row_key"] for r in found if "repeated" in r["faults"])


def test_only_equal_lines_are_repeated(spark, monkeypatch):
    lines = [made_up_line("1", os="7"), made_up_line("2", requisicao="7"), made_up_line("3", os="7", requisicao=""),  # alike, not equal
             made_up_line("6", os="8"), made_up_line("5", os="8"), made_up_line("4", os="8"), made_up_line("4", os="8"),
             made_up_line("8"), made_up_line("9"), made_up_line("7", os="9")]
    assert repeated_keys(spark, lines) == ["5", "6", "9"]
    monkeypatch.setattr(quarantine, "HASH_PLACES", 1)  # every line shares its place with a repeated one
    assert repeated_keys(spark, lines) == ["5", "6", "9"]


def test_lines_without_an_equal_stay_where_they_are_read(spark):
    ids = spark.range(0, 4000, 1, 4)
    lines = ids.select(F.col("id").cast("string").alias("row_key"), F.lit("A").alias("source"), F.lit(1).alias("codigo_situacao"), *[
        (F.greatest("id", F.lit(1)).cast("string") if c == "os" else F.lit("")).alias(c) for c in ROLE_COLUMNS])  # the first two are equal
    checked = quarantine.with_faults(lines).select(F.spark_partition_id().alias("task"), F.expr("int(row_key) div 1000").alias("read_by"), "faults")
    assert checked.where("faults like '%repeated%'").count() == 1
    tasks = checked.groupBy("task", "read_by").count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and sum(r["count"] > 900 for r in tasks) == 4


def test_late_responses(spark, tables):
    hours = defaultdict(list)
    for (_, source, _), r in plain_payloads.attempts(tables).items():
        if r["http_status"] is not None:
            hours[source, r["fetched_at"].replace(minute=0, second=0, microsecond=0)].append((r["landed_at"] - r["fetched_at"]).total_seconds())
    want = {k: (len(d), sum(x > 60 for x in d), pytest.approx(max(d))) for k, d in hours.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.late_responses(spark, tables).collect()} == want


def test_shares_and_labels(spark, tables, backlog):
    split, clients = defaultdict(set), defaultdict(set)
    for r in backlog:
        split[r["category"]].add(r["order_id"])
        clients[r["client"]].add(r["order_id"])
    total = sum(map(len, split.values()))
    assert table(jobs.share_of_total(spark, tables)) == sorted(
        ((c, len(ids), pytest.approx(100 * len(ids) / total)) for c, ids in split.items()), key=lambda r: r[0])
    counts = Counter({c: len(ids) for c, ids in clients.items()})
    shown = sorted(counts, key=lambda c: (-counts[c], c))[:30]
    brazilian = str.maketrans(",.", ".,")
    assert [tuple(r) for r in jobs.localize_report(spark, tables).orderBy("rank").collect()] == [
        (i, c, f"{counts[c]:,}".translate(brazilian), f"{100 * counts[c] / counts.total():,.1f}%".translate(brazilian))
        for i, c in enumerate(shown, 1)]
    fewest = sorted(counts, key=lambda c: (counts[c], c))[:5]
    assert [r["client"] for r in jobs.backlog_by_client(spark, tables, 5, ascending=True).orderBy("rank").collect()] == fewest
