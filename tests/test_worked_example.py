"""A twelve-line example with results worked out by hand at every stage.

Offices, clients, orders and dates are made up for the test. Lines cover a
cancelled line, an office missing from the allowlist, one missing from the
client map, two feeds merging into one order, a closed line closing its
order, a twin order under another office spelling, an impossible date and a
hold that ends before it starts.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from backlogkit.operators import metrics, reports
from backlogkit.params import ReportPeriod
from backlogkit.plans.backlog_build import backlog_stages

COLUMNS = ("row_key source oficina os situacao abertura fechamento tipomanutencao equipamento "
           "requisicao pendencia inicio_pendencia fim_pendencia").split()

LINES = [
    ("1", "A", "Oficina São José", "100", "Aberta", "10/01/2025", "", "Corretiva", "Ventilador (SN 1)", "", "", "", ""),
    ("2", "B", "Oficina São José", "100", "Pendente", "2025-01-12T00:00:00", "", "Preventiva", "ventilador",
     "R1", "Peça", "05/04/202500:00", "null"),
    ("3", "A", "Oficina Norte", "100", "Aberta", "2025-02-01", "", "Corretiva", "Monitor", "", "", "", ""),
    ("4", "A", "Clínica Sul", "100", "Em execução", "1742083200", "", "", "", "", "", "", ""),
    ("5", "A", "Clínica Sul", "101", "Aberta", "01/03/2025", "", "Corretiva", "Monitor", "", "", "", ""),
    ("6", "B", "Clínica Sul", "101", "Concluída", "01/03/2025", "20/03/2025", "Corretiva", "Monitor", "", "", "", ""),
    ("7", "A", "Clínica Sul", "102", "Cancelada", "02/03/2025", "", "Corretiva", "Monitor", "", "", "", ""),
    ("8", "A", "Clínica Sul", "", "Pendente", "05/04/2025", "", "Corretiva", "Bomba de Infusão", "R9", "Peça",
     "10/04/2025", "08/04/2025"),
    ("9", "A", "Posto Leste", "103", "Aberta", "03/03/2025", "", "Corretiva", "Monitor", "", "", "", ""),
    ("10", "A", "Depósito", "104", "Aberta", "03/03/2025", "", "Corretiva", "Monitor", "", "", "", ""),
    ("11", "B", "Oficina Norte", "105", "Pendente", "01/04/2025", "", "Preventiva", "Monitor", "", "", "", ""),
    ("12", "B", "Oficina Norte", "106", "Aberta", "31/02/2025", "", "Corretiva", "Monitor", "", "", "", ""),
]

ALLOWLIST = ["oficina sao jose", "OFICINA-NORTE", "Clínica Sul", "Posto Leste", " "]
CLIENT_MAP = [(0, "Oficina Sao Jose", "Alfa"), (1, "Oficina Norte", "Alfa"), (2, "Clinica Sul", "Beta"),
              (3, "CLÍNICA SUL", "Gama"), (4, "Posto Leste", None)]

PERIOD = ReportPeriod.of("2025-01-01", "2025-04-30", "2025-04-15T00:00:00")


@pytest.fixture(scope="module")
def stages(spark):
    lines = spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in COLUMNS))
    allow = spark.createDataFrame([(o,) for o in ALLOWLIST], "office string")
    cmap = spark.createDataFrame(CLIENT_MAP, "position int, office string, client string")
    return backlog_stages(lines, allow, cmap, PERIOD)


def test_stage_counts(stages):
    assert stages.clean.count() == 11
    assert stages.allowlisted.count() == 10
    assert stages.orders.count() == 8
    assert stages.attached.count() == 7
    assert stages.client_orders.count() == 6
    assert stages.period_orders.count() == 5
    assert stages.backlog.count() == 4


def test_backlog_rows(stages):
    rows = {(r["client"], r["order_id"]): r for r in stages.backlog.collect()}
    assert set(rows) == {("Alfa", "100"), ("Alfa", "105"), ("Beta", "100"), ("Beta", "R9")}
    a100 = rows[("Alfa", "100")]
    assert a100["opened_at"] == dt.datetime(2025, 1, 10)
    assert (a100["status"], a100["category"], a100["maint_type"], a100["equipment"], a100["sources"]) == \
        ("ABERTA", "PENDENTE", "CORRETIVA", "VENTILADOR", "A, B")
    assert a100["has_requisition"] is True and a100["hold_reason"] == "Peça"
    a105 = rows[("Alfa", "105")]
    assert (a105["status"], a105["category"], a105["maint_type"], a105["equipment"]) == \
        ("PENDENTE", "ABERTA", "PREVENTIVA", "MONITOR")
    b100 = rows[("Beta", "100")]
    assert b100["opened_at"] == dt.datetime(2025, 3, 16)
    assert (b100["status"], b100["maint_type"], b100["equipment"], b100["hold_tag"]) == \
        ("OUTROS", "NÃO INFORMADA", "NÃO INFORMADO", "(Sem pendência)")
    r9 = rows[("Beta", "R9")]
    assert (r9["status"], r9["category"], r9["equipment"]) == ("PENDENTE", "PENDENTE", "BOMBA DE INFUSAO")


def test_kpis(stages):
    k = metrics.kpis(stages.backlog, PERIOD).first()
    assert (k["total"], k["overdue"], k["mean_age_days"], k["monthly_mean"]) == (3, 1, 37.2, 1.0)


def test_breakdowns(stages):
    backlog = stages.backlog
    by_client = [(r["client"], r["orders"], r["share"]) for r in reports.backlog_by(backlog, "client", 30).orderBy("rank").collect()]
    assert by_client == [("Alfa", 2, 50.0), ("Beta", 2, 50.0)]
    months = [(r["label"], r["orders"]) for r in reports.backlog_by_month(backlog).orderBy("rank").collect()]
    assert months == [("01/2025", 1), ("02/2025", 0), ("03/2025", 1), ("04/2025", 2)]
    types = [(r["maint_type"], r["orders"]) for r in reports.backlog_by(backlog, "maint_type", 20).orderBy("rank").collect()]
    assert types == [("CORRETIVA", 2), ("NÃO INFORMADA", 1), ("PREVENTIVA", 1)]
    equipment = reports.backlog_by_equipment(backlog, 30).collect()
    assert sorted(r["orders"] for r in equipment) == [1, 1, 1, 1]
    holds = reports.hold_duration(backlog, PERIOD, 20).collect()
    assert [(r["hold_reason"], r["mean_days"]) for r in holds] == [("Peça", 5.0)]
    held = reports.backlog_by_hold(backlog, 20).collect()
    assert [(r["hold_reason"], r["orders"]) for r in held] == [("Peça", 2)]


def test_repeated_lines_change_nothing(spark, stages):
    lines = spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in COLUMNS))
    doubled = lines.unionByName(lines.withColumn("row_key", F.concat(F.col("row_key"), F.lit("-copy"))))
    allow = spark.createDataFrame([(o,) for o in ALLOWLIST], "office string")
    cmap = spark.createDataFrame(CLIENT_MAP, "position int, office string, client string")
    again = backlog_stages(doubled, allow, cmap, PERIOD).backlog
    cols = [c for c in again.columns]
    assert sorted(again.select(cols).collect()) == sorted(stages.backlog.select(cols).collect())


def test_empty_backlog_keeps_schema_and_zero_kpis(spark, stages):
    empty = stages.backlog.where(F.lit(False))
    k = metrics.kpis(empty, PERIOD).first()
    assert (k["total"], k["overdue"], k["mean_age_days"], k["monthly_mean"]) == (0, 0, 0.0, 0.0)
    assert reports.backlog_by(empty, "client", 30).count() == 0
    assert reports.backlog_by_month(empty).count() == 0
    assert empty.columns == stages.backlog.columns
