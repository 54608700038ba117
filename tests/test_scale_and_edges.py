"""What small regular tables don't show: many rows, large bodies, folder tables, empty results, repeated refreshes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backlogkit import jobs
from backlogkit.operators.clean import clean_lines
from backlogkit.operators.consolidate import consolidate_orders
from backlogkit.operators.ordering import ordered_rank, running_max_before_or_at
from backlogkit.params import FacetFilters
from backlogkit.session import existing_table
from backlogkit.sources.tables import read_table

TABLES = ("order_lines", "feed_payloads", "expected_feeds", "office_allowlist", "client_map")
NOW = dt.datetime(2026, 6, 1)


def test_ranking_keeps_every_row_of_a_large_wide_table(spark, tmp_path):
    rows = spark.range(2_000_000).select(
        F.xxhash64("id").alias("key"), "id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    ordered_rank(rows, [F.col("key").asc(), F.col("id").asc()]).write.parquet(f"{tmp_path}/ranked")
    ranked = spark.read.parquet(f"{tmp_path}/ranked")
    assert ranked.agg(F.count("*"), F.count_distinct("id"), F.count_distinct("rank"), F.min("rank"), F.max("rank")) \
        .first()[:] == (2_000_000, 2_000_000, 2_000_000, 1, 2_000_000)
    steps = ranked.select((F.col("rank") - 1).alias("rank"), F.col("key").alias("next_key")).join(ranked, "rank")
    assert steps.where("next_key < key").isEmpty()


def test_running_maximum_over_partitions(spark):
    rows = spark.range(5000).withColumn("extra", F.sha1(F.col("id").cast("string")))
    out = running_max_before_or_at(rows, "id", F.when(F.col("id") % 7 == 0, F.col("id")), "seen")
    assert out.count() == 5000 and out.where("seen != id - id % 7").isEmpty()


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.store_payloads, jobs.refresh_backlog])
def test_streams_read_folder_tables_like_files(spark, data_root, as_folders, job):
    one_file = job(spark, f"{data_root}/sf0.001")
    assert one_file.count() > 0
    assert sorted(map(str, one_file.collect())) == sorted(map(str, job(spark, as_folders).collect()))


@pytest.fixture(scope="module")
def without_results(data_root, tmp_path_factory):
    """Tables in which no office is listed and no refresh is complete."""
    folder = tmp_path_factory.mktemp("nothing")
    for name in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        if name == "office_allowlist":
            table = table.slice(0, 0)
        if name == "feed_payloads":
            table = table.set_column(table.schema.get_field_index("http_status"), "http_status",
                                     pa.array([500] * table.num_rows, pa.int32()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["refresh_snapshot", "union_sources", "conform_schema", "kpi_history", "snapshot_changes",
                                  "publish_dashboard", "filtered_dashboard", "refresh_backlog", "hold_details",
                                  "equipment_choices", "build_backlog"])
def test_empty_results_keep_their_schema(spark, data_root, without_results, name):
    empty = getattr(jobs, name)(spark, without_results)
    assert empty.count() == 0
    assert empty.dtypes == getattr(jobs, name)(spark, f"{data_root}/sf0.001").dtypes


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert existing_table(spark, f"{tmp_path}/none", "a int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        existing_table(spark, f"{tmp_path}/broken", "a int").collect()


def test_filters_change_every_report(spark, data_root):
    tables = f"{data_root}/sf0.01"
    published = {tuple(r) for r in jobs.publish_dashboard(spark, tables).collect()}
    assert {tuple(r) for r in jobs.filtered_dashboard(spark, tables, FacetFilters()).collect()} == published
    filtered = jobs.filtered_dashboard(spark, tables).collect()
    kept = [r for r in jobs.build_backlog(spark, tables).collect()
            if r["hold_tag"] in jobs.STANDARD_FILTERS.hold_tags and r["maint_type"] in jobs.STANDARD_FILTERS.maint_types
            and r["category"] == jobs.STANDARD_FILTERS.category and r["has_requisition"]]
    orders: dict[str, set] = {}
    for r in kept:
        orders.setdefault(r["client"], set()).add(r["order_id"])
    assert {r["label"]: r["orders"] for r in filtered if r["report"] == "client"} == {c: len(o) for c, o in orders.items()}
    choices = jobs.equipment_choices(spark, tables).orderBy("rank").collect()
    labels = sorted(r["label"] for r in filtered if r["report"] == "equipment")
    assert [tuple(r) for r in choices] == list(enumerate(labels, 1)) and labels


def test_hold_details_list_held_orders_or_all(spark, data_root):
    tables = f"{data_root}/sf0.01"
    backlog = jobs.build_backlog(spark, tables).collect()
    held = sorted((r for r in backlog if r["hold_reason"]), key=lambda r: (r["client"], r["opened_at"], r["order_id"]))
    details = jobs.hold_details(spark, tables).orderBy("rank").collect()
    assert [(r["rank"], r["client"], r["order_id"]) for r in details] == \
        [(i, r["client"], r["order_id"]) for i, r in enumerate(held, 1)]
    assert {(r["client"], r["order_id"], r["has_start"]) for r in jobs.held_orders(spark, tables).collect()} == \
        {(r["client"], r["order_id"], r["hold_start"] is not None) for r in held}
    from backlogkit.operators.reports import held_or_all

    free = jobs.build_backlog(spark, tables).withColumn("hold_reason", F.lit(""))
    assert held_or_all(free).count() == len(backlog)


def explained(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_cleaning_moves_no_line_and_consolidation_moves_it_once(spark, data_root):
    clean = clean_lines(read_table(spark, f"{data_root}/sf0.001", "order_lines"))
    assert explained(clean).count("Exchange") == 0
    assert explained(consolidate_orders(clean)).count("Exchange") == 1


def test_jobs_read_the_lines_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert explained(jobs.reconcile_feeds(spark, tables)).count("order_lines.parquet") == 1
    for job in (jobs.held_orders, jobs.hold_details, jobs.filter_summary, jobs.facet_counts):  # from a table written once
        assert not any("order_lines" in file for file in job(spark, tables).inputFiles())


def test_ranking_does_not_move_sorted_rows_again(spark):
    rows = spark.range(1000).withColumn("wide", F.repeat(F.lit("x"), 100))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with rows too large to broadcast
    try:
        plan = explained(ordered_rank(rows, [F.col("id").desc()]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_client_drill_details_counts_and_details_share_one_stored_backlog(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs.dt_ops, "drill_details", lambda backlog, shown, dim: backlog.join(shown, dim))
    files = jobs.client_drill_details(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("backlog_details" in file for file in files)
