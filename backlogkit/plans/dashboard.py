"""Publish one refresh of the dashboard: the KPI record and every report, together.

All reports are written in one pass, each to a folder of its own
(``reports/report=client``, ...), which can be read as a table by itself. A
manifest is written last, so a reader that finds the manifest finds every
report of that refresh complete, and a reader never sees half a refresh.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame

from backlogkit.operators.metrics import kpis
from backlogkit.operators.reports import dashboard_rows
from backlogkit.params import ReportPeriod
from backlogkit.session import stored

MANIFEST = "_manifest"


@dataclasses.dataclass(frozen=True)
class Published:
    folder: str
    kpis: DataFrame
    rows: DataFrame


def publish(backlog: DataFrame, period: ReportPeriod, folder: str,
            published_at: dt.datetime | None = None) -> Published:
    """Write KPIs and all report rows under ``folder``; the manifest goes last."""
    spark = backlog.sparkSession
    figures = stored(kpis(backlog, period), f"{folder}/kpis")
    rows = stored(dashboard_rows(backlog, period), f"{folder}/reports", partition_by=["report"])
    stamp = published_at or dt.datetime.now()
    spark.createDataFrame(
        [(stamp, period.start, period.end, period.as_of)],
        "published_at timestamp_ntz, period_start date, period_end date, as_of timestamp_ntz",
    ).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return Published(folder, figures, rows)
