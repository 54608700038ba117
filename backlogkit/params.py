"""Report parameters: the period, the reporting clock and the filter selections."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclasses.dataclass(frozen=True)
class ReportPeriod:
    """Whole-day period [start, end] and the clock ages and holds are measured at."""

    start: dt.date
    end: dt.date
    as_of: dt.datetime

    @staticmethod
    def of(start: str, end: str, as_of: str) -> "ReportPeriod":
        return ReportPeriod(dt.date.fromisoformat(start), dt.date.fromisoformat(end),
                            dt.datetime.fromisoformat(as_of))

    @property
    def start_ts(self) -> Column:
        return ntz_literal(dt.datetime.combine(self.start, dt.time()))

    @property
    def end_exclusive_ts(self) -> Column:
        return ntz_literal(dt.datetime.combine(self.end, dt.time()) + dt.timedelta(days=1))

    @property
    def as_of_ts(self) -> Column:
        return ntz_literal(self.as_of)

    @property
    def month_count(self) -> int:
        """Calendar months the period touches; 0 when start is after end."""
        if self.start > self.end:
            return 0
        return (self.end.year - self.start.year) * 12 + self.end.month - self.start.month + 1

    @property
    def first_month(self) -> dt.date:
        return self.start.replace(day=1)


@dataclasses.dataclass(frozen=True)
class FacetFilters:
    """Dashboard filter settings. ``None`` leaves a list filter unrestricted;
    an empty list lets no row through."""

    hold_tags: tuple[str, ...] | None = None
    clients: tuple[str, ...] | None = None
    maint_types: tuple[str, ...] | None = None
    equipment: tuple[str, ...] | None = None
    category: str = "all"
    only_requisition: bool = False

    def lists(self) -> dict[str, tuple[str, ...] | None]:
        """Facet name → selection, for the four value-list filters."""
        return {"hold_tag": self.hold_tags, "client": self.clients,
                "maint_type": self.maint_types, "equipment": self.equipment}
