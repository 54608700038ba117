"""Line cleaning: typed times, classified status, defaults, folded equipment, order ids.

All of it is one projection per line, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.config import NOT_GIVEN
from backlogkit.functions import (
    blank_to_null,
    classify_status,
    clean_equipment,
    scrub_null_token,
    trim_ws,
    with_parsed_times,
)
from backlogkit.functions.status import CANCELLED
from backlogkit.functions.text import WHITESPACE_CHARS

#: Typed time column → landed text column.
TIME_COLUMNS = {
    "opened_at": "abertura",
    "closed_at": "fechamento",
    "hold_start": "inicio_pendencia",
    "hold_end": "fim_pendencia",
}

# Equivalent DuckDB SQL (input tables as views) for the per-line rules.
_WS = "'" + WHITESPACE_CHARS.replace("'", "''") + "'"

_STATUS_CASE = """CASE WHEN contains(u, 'FECHAD') OR contains(u, 'CONCLU') OR contains(u, 'ENCERR')
                 OR contains(u, 'FINALIZ') OR contains(u, 'RESOLV') THEN 'FECHADA'
            WHEN contains(u, 'ABERT') THEN 'ABERTA'
            WHEN contains(u, 'PENDEN') THEN 'PENDENTE'
            WHEN contains(u, 'CANCELAD') THEN 'CANCELADA'
            ELSE 'OUTROS' END"""

CLASSIFY_STATUS_SQL = f"""
SELECT situacao, {_STATUS_CASE} AS status
FROM (SELECT DISTINCT situacao, upper(coalesce(situacao, '')) AS u FROM order_lines)
"""

DROP_CANCELLED_SQL = f"""
SELECT row_key, status
FROM (SELECT row_key, {_STATUS_CASE} AS status
      FROM (SELECT row_key, upper(coalesce(situacao, '')) AS u FROM order_lines))
WHERE status <> 'CANCELADA'
"""

SCRUB_NULL_TOKENS_SQL = f"""
SELECT row_key,
       CASE WHEN s IS NULL OR s IN ('None', 'none', 'NULL', 'null', 'NaN', 'nan') THEN '' ELSE s END AS hold_start_text,
       CASE WHEN e IS NULL OR e IN ('None', 'none', 'NULL', 'null', 'NaN', 'nan') THEN '' ELSE e END AS hold_end_text
FROM (SELECT row_key, trim(inicio_pendencia, {_WS}) AS s, trim(fim_pendencia, {_WS}) AS e FROM order_lines)
"""

FILL_ORDER_ID_SQL = f"""
SELECT row_key,
       coalesce(nullif(trim(os, {_WS}), ''), nullif(trim(requisicao, {_WS}), ''), 'ID_' || row_key) AS order_id
FROM order_lines
"""

FILL_DEFAULTS_SQL = f"""
SELECT row_key,
       coalesce(nullif(trim(oficina, {_WS}), ''), 'NÃO INFORMADA') AS office,
       coalesce(nullif(trim(upper(tipomanutencao), {_WS}), ''), 'NÃO INFORMADA') AS maint_type,
       coalesce(trim(requisicao, {_WS}), '') AS requisition,
       coalesce(trim(pendencia, {_WS}), '') AS hold_reason
FROM order_lines
"""

CLEAN_COLUMNS = [
    "row_key", "source", "office", "order_id", "status_raw", "status", "maint_type",
    "equipment", "requisition", "hold_reason", "opened_at", "closed_at", "hold_start", "hold_end",
]


def office_or_default(oficina: Column) -> Column:
    """Trimmed office, or the placeholder when missing or blank."""
    return F.coalesce(blank_to_null(oficina), F.lit(NOT_GIVEN))


def maint_type_or_default(tipo: Column) -> Column:
    """Trimmed, upper-cased type with accents kept, or the placeholder."""
    return F.coalesce(blank_to_null(F.upper(tipo)), F.lit(NOT_GIVEN))


def text_or_empty(col: Column) -> Column:
    """Trimmed text; null reads as ''."""
    return F.coalesce(trim_ws(col), F.lit(""))


def order_id_of(os: Column, requisicao: Column, row_key: Column) -> Column:
    """Own id, else the requisition, else 'ID_' + the line key."""
    return F.coalesce(blank_to_null(os), blank_to_null(requisicao), F.concat(F.lit("ID_"), row_key))


def fill_defaults(lines: DataFrame) -> DataFrame:
    """row_key with office, maint_type, requisition and hold_reason filled."""
    return lines.select(
        "row_key",
        office_or_default(F.col("oficina")).alias("office"),
        maint_type_or_default(F.col("tipomanutencao")).alias("maint_type"),
        text_or_empty(F.col("requisicao")).alias("requisition"),
        text_or_empty(F.col("pendencia")).alias("hold_reason"),
    )


def fill_order_id(lines: DataFrame) -> DataFrame:
    """row_key with its order id, cancelled lines included."""
    return lines.select("row_key", order_id_of(F.col("os"), F.col("requisicao"), F.col("row_key"))
                        .alias("order_id"))


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """row_key and status of every line that is not cancelled."""
    return (lines.select("row_key", classify_status(F.col("situacao")).alias("status"))
            .where(F.col("status") != CANCELLED))


def scrub_hold_dates(lines: DataFrame) -> DataFrame:
    """The two hold-date texts with null-like tokens blanked."""
    return lines.select("row_key",
                        scrub_null_token(F.col("inicio_pendencia")).alias("hold_start_text"),
                        scrub_null_token(F.col("fim_pendencia")).alias("hold_end_text"))


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """row_key with the four times read from their mixed text forms."""
    return with_parsed_times(lines.select("row_key", *TIME_COLUMNS.values()), TIME_COLUMNS) \
        .select("row_key", *TIME_COLUMNS)


def clean_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every non-cancelled line, cleaned. ``keep`` carries extra columns (e.g. batch_id)."""
    status = classify_status(F.col("situacao"))
    projected = lines.select(
        *keep,
        "row_key",
        "source",
        office_or_default(F.col("oficina")).alias("office"),
        order_id_of(F.col("os"), F.col("requisicao"), F.col("row_key")).alias("order_id"),
        F.coalesce(F.col("situacao"), F.lit("")).alias("status_raw"),
        status.alias("status"),
        maint_type_or_default(F.col("tipomanutencao")).alias("maint_type"),
        clean_equipment("equipamento").alias("equipment"),
        text_or_empty(F.col("requisicao")).alias("requisition"),
        text_or_empty(F.col("pendencia")).alias("hold_reason"),
        *TIME_COLUMNS.values(),
    ).where(F.col("status") != CANCELLED)
    typed = with_parsed_times(projected, TIME_COLUMNS)
    return typed.select(*keep, *CLEAN_COLUMNS)
