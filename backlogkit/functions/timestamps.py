"""Mixed-format time parsing as one native expression per column.

Feeds write times as epoch numbers, ISO text or Brazilian day-first text. The
first form whose shape matches decides; a value of that shape that does not
name a real instant (31/02, hour 24, second 60) is null rather than guessed.
All results are zone-less (``timestamp_ntz``): epochs are read in UTC and ISO
offsets are dropped with the wall clock kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.functions.text import column_sql, sql_string, trim_ws, trim_ws_sql

#: Exact tokens feeds write for "no value" in hold-date columns.
NULL_TOKENS = ("None", "none", "NULL", "null", "NaN", "nan")

_TIME = r"\d{1,2}:\d{2}(?::\d{2})?"

#: Every written form of a date, each with groups for its parts. What has none of these forms matches without groups.
_FORMS = (
    # ISO; fractions count to the microsecond, and a 'Z' or offset is dropped.
    r"(?s)^(?:(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?(?:(?<=\.\d{6})\d+)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?"
    # Day first, with '/' also without a space before the time.
    rf"|(\d{{1,2}})(?:/(\d{{1,2}})/(\d{{4}}) ?|-(\d{{1,2}})-(\d{{4}})(?: |$)|\.(\d{{1,2}})\.(\d{{4}})(?: |$))({_TIME})?"
    rf"|(\d{{4}})/(\d{{1,2}})/(\d{{1,2}})(?: ({_TIME}))?)$|^.+$"
)
_AS_ISO = "$1$7$9$11$13-$2$6$8$10$14-$3$5$15 $4$12$16"
_SHORT_YEAR = r"^(\d{1,2}/\d{1,2}/)(?=\d{2}(?: |$))"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def scrub_null_token(col: Column) -> Column:
    """Trimmed text with null and the null-like tokens turned into ''."""
    t = trim_ws(col)
    return F.when(t.isNull() | t.isin(*NULL_TOKENS), F.lit("")).otherwise(t)


_TOKENS_SQL = ", ".join(sql_string(t) for t in NULL_TOKENS)


def _written_sql(c: str) -> str:
    v = trim_ws_sql(c)
    return f"CASE WHEN {v} != '' AND NOT {v} IN ({_TOKENS_SQL}) THEN {v} END"


def _parsed_sql(v: str) -> str:
    written = f"regexp_replace({v}, {sql_string(_SHORT_YEAR)}, '$120')"
    written = f"regexp_replace({written}, {sql_string(_FORMS)}, {sql_string(_AS_ISO)})"
    return (f"CASE WHEN NOT {v} RLIKE '[^0-9]' THEN CASE length({v}) "
            f"WHEN 13 THEN timestampadd(MILLISECOND, CAST({v} AS BIGINT), {_EPOCH}) "
            f"WHEN 10 THEN timestampadd(SECOND, CAST({v} AS BIGINT), {_EPOCH}) END "
            f"ELSE try_cast({written} AS TIMESTAMP_NTZ) END")


def with_parsed_times(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one ``timestamp_ntz`` column per ``{output: text column}``.

    Trim; null, empty and the null tokens give null. Then the first matching
    shape decides: 13 digits are epoch milliseconds and 10 digits epoch seconds
    (UTC); text starting yyyy-MM-dd is ISO with an optional time, fraction and
    a dropped 'Z' or offset; then d/M/yyyy with an optional time after a space
    or none; then d-M-yyyy, d.M.yyyy, d/M/yy (year 2000+yy) and yyyy/M/d with an
    optional ' H:mm[:ss]'. Dates that do not exist give null.

    All dates are rewritten in one form, which Spark then casts. That keeps the generated code of several columns
    small enough for the JVM to compile. The trimmed values have a projection of their own, so each is trimmed once.
    """
    trimmed = {out: f"__{out}_v" for out in columns}
    staged = df.withColumns({trimmed[o]: F.expr(_written_sql(column_sql(src))) for o, src in columns.items()})
    return staged.withColumns({o: F.expr(_parsed_sql(column_sql(v))) for o, v in trimmed.items()}).drop(*trimmed.values())


def parse_mixed_timestamp(name: str) -> Column:
    """Single-expression form of :func:`with_parsed_times` for the named column.

    Prefer :func:`with_parsed_times` on large tables: it evaluates each stage once.
    """
    return F.expr(_parsed_sql(f"({_written_sql(column_sql(name))})"))


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional days, from exact microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def month_start(col: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col), "month")
