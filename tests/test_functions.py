"""Column functions: time parsing, folding, status rules, labels.

Office names, equipment texts and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from backlogkit.functions import (
    br_number,
    br_percent,
    classify_status,
    clean_equipment,
    normalize_header,
    office_key,
    parse_mixed_timestamp,
    scrub_null_token,
    with_parsed_times,
)
from backlogkit.functions.text import WHITESPACE_CHARS, clean_equipment_sql
from tests import plain_model as plain

TIMES = [
    ("1741168800000", dt.datetime(2025, 3, 5, 10, 0)),
    ("1741168800", dt.datetime(2025, 3, 5, 10, 0)),
    ("2025-03-05T10:00Z", dt.datetime(2025, 3, 5, 10, 0)),
    ("05/03/202510:00", dt.datetime(2025, 3, 5, 10, 0)),
    ("05/03/2025 10:00:01", dt.datetime(2025, 3, 5, 10, 0, 1)),
    ("31/02/2025", None),
    ("2025-03-05T10:00:00-03:00", dt.datetime(2025, 3, 5, 10, 0)),
    ("2025-03-05T10:00:00.123Z", dt.datetime(2025, 3, 5, 10, 0, 0, 123000)),
    ("5-3-2025", dt.datetime(2025, 3, 5)),
    ("05/03/25", dt.datetime(2025, 3, 5)),
    ("2025", None),
    (" 2026/6/1 10:20 ", dt.datetime(2026, 6, 1, 10, 20)),
    ("1.2.2025 3:04:05", dt.datetime(2025, 2, 1, 3, 4, 5)),
    ("05/03/2025 10:00:60", None),
    ("2025-03-05 24:00", None),
    ("\tnull ", None),
    ("NaN", None),
    ("", None),
    (None, None),
    ("2025-03-05 10:00:00.1234567+0300", dt.datetime(2025, 3, 5, 10, 0, 0, 123456)),
]


def test_mixed_timestamps(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TIMES)], "i int, v string")
    staged = {r["i"]: r["ts"] for r in with_parsed_times(df, {"ts": "v"}).collect()}
    inline = {r["i"]: r["ts"] for r in df.select("i", parse_mixed_timestamp("v").alias("ts")).collect()}
    for i, (text, expected) in enumerate(TIMES):
        assert staged[i] == expected, text
        assert inline[i] == expected, text


@pytest.mark.parametrize("text, key", [
    ("São José - Nº 2", "SAO JOSE NO 2"),
    ("Norte-Sul", "NORTE SUL"),
    ("NORTE_SUL", "NORTE SUL"),
    ("Norte–Sul", "NORTESUL"),
    ("  oficina\tsão josé ", "OFICINA SAO JOSE"),
    ("ﬁnal ½", "FINAL 12"),
    ("-", ""),
])
def test_office_key(spark, text, key):
    row = spark.createDataFrame([(text,)], "v string").select(office_key("v").alias("k")).first()
    assert row["k"] == key


@pytest.mark.parametrize("text, folded", [
    ("Bomba (A) de infusão", "BOMBA"),
    ("Raio-X  móvel", "RAIO-X MOVEL"),
    ("(SN 1)", ""),
    ("Monitor\tmultiparamétrico (x\ny) z", "MONITOR MULTIPARAMETRICO"),
    (None, ""),
])
def test_clean_equipment(spark, text, folded):
    row = spark.createDataFrame([(text,)], "v string").select(clean_equipment("v").alias("e")).first()
    assert row["e"] == folded


def test_equipment_with_any_white_space_and_accents(spark):
    chance = random.Random(7)
    characters = [*WHITESPACE_CHARS, *map(chr, range(0x80, 0x180)), *"aB1(-½Ⅷ漢\u0301\u200bßœ"]
    texts = ["".join(chance.choices(characters, k=chance.randrange(9))) for _ in range(20_000)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", clean_equipment("v").alias("e")).collect()
    assert [r for r in rows if r["e"] != plain.clean_equipment(r["v"])] == []


def test_equipment_is_searched_with_ascii_patterns_only():
    # Texts are plain ASCII by then, and Java matches a class with wider characters several times slower.
    assert "\\u2003" in WHITESPACE_CHARS.encode("ascii", "backslashreplace").decode()
    assert "u2003" not in clean_equipment_sql("v")


@pytest.mark.parametrize("text, status", [
    ("Reaberta", "ABERTA"), ("Não resolvida", "FECHADA"), ("Pendência", "OUTROS"),
    ("Aberta e cancelada", "ABERTA"), ("Cancelamento", "OUTROS"), (None, "OUTROS"),
    (" pendente ", "PENDENTE"), ("Cancelada", "CANCELADA"), ("Concluída", "FECHADA"),
])
def test_classify_status(spark, text, status):
    row = spark.createDataFrame([(text,)], "v string").select(classify_status(F.col("v")).alias("s")).first()
    assert row["s"] == status


def test_headers_and_tokens(spark):
    df = spark.createDataFrame([("Nº OS", " NULL "), ("Data de Abertura", "Null"), ("Encerramento Pendência", None)],
                               "h string, t string")
    rows = df.select(normalize_header("h").alias("n"), scrub_null_token(F.col("t")).alias("t")).collect()
    assert [r["n"] for r in rows] == ["no_os", "data_de_abertura", "encerramento_pendencia"]
    assert [r["t"] for r in rows] == ["", "Null", ""]


def test_brazilian_labels(spark):
    df = spark.createDataFrame([(1234, 12.25), (7, 1234.56), (0, 0.35)], "n long, p double")
    rows = df.select(br_number(F.col("n")).alias("n"), br_percent(F.col("p")).alias("p")).collect()
    assert [(r["n"], r["p"]) for r in rows] == [("1.234", "12,2%"), ("7", "1.234,6%"), ("0", "0,3%")]
