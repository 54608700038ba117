"""Status wording rules and per-order status precedence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN = "ABERTA"
ON_HOLD = "PENDENTE"
CLOSED = "FECHADA"
CANCELLED = "CANCELADA"
OTHER = "OUTROS"

#: Ordered substring rules on the upper-cased wording; the first match wins.
#: Accents are not folded, so "PENDÊNCIA" does not contain "PENDEN".
STATUS_RULES = (
    (("FECHAD", "CONCLU", "ENCERR", "FINALIZ", "RESOLV"), CLOSED),
    (("ABERT",), OPEN),
    (("PENDEN",), ON_HOLD),
    (("CANCELAD",), CANCELLED),
)

#: Order statuses by precedence: one closed line closes the order, open outranks on hold.
STATUS_PRECEDENCE = (CLOSED, OPEN, ON_HOLD, OTHER)


def classify_status(col: Column) -> Column:
    """One of ABERTA, PENDENTE, FECHADA, CANCELADA, OUTROS for free status wording."""
    u = F.upper(F.coalesce(col, F.lit("")))
    expr = None
    for needles, label in STATUS_RULES:
        cond = None
        for n in needles:
            c = u.contains(n)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER))


def status_rank(col: Column) -> Column:
    """Position of a line status in :data:`STATUS_PRECEDENCE` (1 = strongest)."""
    expr = None
    for i, label in enumerate(STATUS_PRECEDENCE, start=1):
        expr = F.when(col == label, F.lit(i)) if expr is None else expr.when(col == label, F.lit(i))
    return expr


def status_from_rank(col: Column) -> Column:
    """Inverse of :func:`status_rank`."""
    return F.element_at(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), col)
