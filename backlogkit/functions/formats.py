"""Brazilian Portuguese labels for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def br_number(col: Column, decimals: int = 0) -> Column:
    """'1.234,5': dots between thousands, a comma before decimals.

    ``format_number`` rounds the exact double half to even; swapping the two
    marks turns its en-US text into pt-BR.
    """
    return F.translate(F.format_number(col, decimals), ",.", ".,")


def br_percent(col: Column, decimals: int = 1) -> Column:
    """'12,3%'."""
    return F.concat(br_number(col, decimals), F.lit("%"))


def br_days(col: Column, decimals: int = 1) -> Column:
    """'4,0 dias'."""
    return F.concat(br_number(col, decimals), F.lit(" dias"))


def br_month(col: Column) -> Column:
    """'MM/yyyy' for a month."""
    return F.date_format(col, "MM/yyyy")


def br_datetime(col: Column) -> Column:
    """'dd/MM/yyyy HH:mm:ss'; a null time gives ''."""
    return F.coalesce(F.date_format(col, "dd/MM/yyyy HH:mm:ss"), F.lit(""))
