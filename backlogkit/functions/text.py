"""Text folding as native Spark expressions.

Spark has no Unicode normalisation function, so compatibility decomposition
(NFKD) followed by "keep only ASCII" is expressed as a lookup built once from
Python's ``unicodedata`` and applied on the JVM:

* characters whose ASCII residue is one character go through one ``translate``;
* characters whose residue is several characters (ligatures, fractions,
  enclosed numbers, squared units) are looked up in a map, character by
  character, only for values containing one of them;
* everything else that is not ASCII is dropped.

Because ASCII characters are never combining marks, the ASCII residue of the
NFKD form of a string equals the concatenation of the residues of its
characters, so the per-character table is exact.

The expressions are generated as SQL text and parsed once per use: the
tables hold about two thousand characters, and building them literal by
literal through the Python API would cost thousands of round trips.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _python_whitespace() -> str:
    """Every character Python's ``str.strip`` treats as white space."""
    return "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


#: White space as ``str.strip`` sees it: tabs, line breaks, no-break and wide spaces.
WHITESPACE_CHARS = _python_whitespace()

#: Java regex class matching one such white-space character in plain ASCII text. With others in it, it would be several times slower.
ASCII_WS_REGEX = "[" + "".join("\\u%04x" % ord(c) for c in WHITESPACE_CHARS if c.isascii()) + "]"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_sql(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


@functools.lru_cache(maxsize=1)
def ascii_fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(from_chars, to_chars, multi) describing NFKD + drop-non-ASCII per character."""
    src, dst, multi = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        residue = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 0x80)
        if not residue:
            continue
        if len(residue) == 1:
            src.append(ch)
            dst.append(residue)
        else:
            multi.append((ch, residue))
    return "".join(src), "".join(dst), tuple(multi)


@functools.lru_cache(maxsize=1)
def _fold_parts() -> tuple[str, str, str, str]:
    src, dst, multi = ascii_fold_tables()
    keys = ", ".join(sql_string(ch) for ch, _ in multi)
    values = ", ".join(sql_string(residue) for _, residue in multi)
    expansions = f"map_from_arrays(array({keys}), array({values}))"
    return sql_string(src), sql_string(dst), sql_string("".join(ch for ch, _ in multi)), expansions


@functools.lru_cache(maxsize=1)
def _common_fold() -> tuple[str, str]:
    """Latin-1 characters and combining accents, and their residues. ``translate`` deletes those without one, which come last.

    The three fractions are left out, as each has a residue of several characters.
    """
    src, dst, _ = ascii_fold_tables()
    common = [chr(cp) for cp in (*range(0x80, 0xBC), *range(0xBF, 0x100), *range(0x300, 0x370))]
    residues = {ch: residue for ch, residue in zip(src, dst) if ch in common}
    return (sql_string("".join([*residues, *(ch for ch in common if ch not in residues)])), sql_string("".join(residues.values())))


def ascii_fold_sql(value_sql: str) -> str:
    """SQL text: NFKD-decompose ``value_sql`` and keep only its ASCII characters.

    One short ``translate`` makes nearly all values plain ASCII; only others go through the whole tables.
    """
    src, dst, multi_src, expansions = _fold_parts()
    common_src, common_dst = _common_fold()
    t = f"translate({value_sql}, {src}, {dst})"
    expanded = (f"array_join(transform(regexp_extract_all({t}, '(?s)(.)', 1), "
                f"ch -> coalesce(try_element_at({expansions}, ch), ch)), '')")
    # Deleting the multi-character sources changes the length only if one is present.
    picked = f"CASE WHEN length(translate({value_sql}, {multi_src}, '')) != length({value_sql}) THEN {expanded} ELSE {t} END"
    return (f"CASE WHEN translate({value_sql}, {common_src}, {common_dst}) RLIKE '[^\\\\x00-\\\\x7F]' "
            f"THEN regexp_replace({picked}, '[^\\\\x00-\\\\x7F]', '') ELSE translate({value_sql}, {common_src}, {common_dst}) END")


def trim_ws_sql(value_sql: str) -> str:
    return f"btrim({value_sql}, {sql_string(WHITESPACE_CHARS)})"


def office_key_sql(value_sql: str) -> str:
    s = f"upper({ascii_fold_sql(value_sql)})"
    return f"btrim(regexp_replace({s}, '[^A-Z0-9]+', ' '), ' ')"


def clean_equipment_sql(value_sql: str) -> str:
    # Everything before the first '('. White space around it folds to spaces or nothing, so it is trimmed once, at the end.
    s = f"upper({ascii_fold_sql(f"substring_index(coalesce({value_sql}, ''), '(', 1)")})"
    return f"btrim(regexp_replace({s}, {sql_string(ASCII_WS_REGEX + '+')}, ' '), ' ')"


def normalize_header_sql(value_sql: str) -> str:
    s = f"lower({trim_ws_sql(ascii_fold_sql(value_sql))})"
    s = f"btrim(regexp_replace({s}, '[^a-z0-9]+', '_'), '_')"
    # Most headers have the normalised form already.
    return f"CASE WHEN {value_sql} RLIKE {sql_string(r'^[a-z0-9]++(_[a-z0-9]++)*+\z')} THEN {value_sql} ELSE {s} END"


def ascii_fold(name: str) -> Column:
    """NFKD-decompose the named column and keep only its ASCII characters."""
    return F.expr(ascii_fold_sql(column_sql(name)))


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, tabs and Unicode spaces included."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or null when it is null or empty after trimming."""
    t = trim_ws(col)
    return F.when(t != "", t)


def office_key(name: str) -> Column:
    """Canonical office match key of the named column.

    Decompose, drop non-ASCII, upper-case, turn each run of characters other
    than A-Z and 0-9 into one space, trim. Null stays null.
    """
    return F.expr(office_key_sql(column_sql(name)))


def clean_equipment(name: str) -> Column:
    """Folded equipment description of the named column; null reads as ''.

    Cut from the first '(' to the end with the white space before it, trim,
    decompose, drop non-ASCII, upper-case, collapse white space, trim.
    """
    return F.expr(clean_equipment_sql(column_sql(name)))


def normalize_header(name: str) -> Column:
    """Header as plain lower-case ASCII snake case (role binding works on this)."""
    return F.expr(normalize_header_sql(column_sql(name)))
