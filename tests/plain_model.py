"""A deliberately naive, single-process model of the backlog rules, for tests.

It re-states the rules one value at a time in plain Python (``unicodedata``,
``re``, ``datetime``) so the Spark jobs can be checked against an independent
version on the real tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import re
import unicodedata

import pyarrow.parquet as pq

NULL_TOKENS = {"None", "none", "NULL", "null", "NaN", "nan"}
EPOCH = dt.datetime(1970, 1, 1)
TIME = r"(?:([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)"


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def fold(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def office_key(text: str) -> str:
    return re.sub(r"[^A-Z0-9]+", " ", fold(text).upper()).strip(" ")


def clean_equipment(text: str | None) -> str:
    s = re.sub(r"\s*\(.*$", "", text or "", flags=re.S).strip()
    s = fold(s).upper()
    return re.sub(r"\s+", " ", s).strip()


def classify(text: str | None) -> str:
    u = (text or "").upper()
    if any(n in u for n in ("FECHAD", "CONCLU", "ENCERR", "FINALIZ", "RESOLV")):
        return "FECHADA"
    if "ABERT" in u:
        return "ABERTA"
    if "PENDEN" in u:
        return "PENDENTE"
    if "CANCELAD" in u:
        return "CANCELADA"
    return "OUTROS"


def _make(y, mo, d, h=None, mi=None, s=None, frac=None):
    try:
        micro = int((frac or "")[:6].ljust(6, "0")) if frac else 0
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


def parse_time(value: str | None):
    if value is None:
        return None
    t = value.strip()
    if t == "" or t in NULL_TOKENS:
        return None
    if re.fullmatch(r"[0-9]{13}", t):
        return EPOCH + dt.timedelta(milliseconds=int(t))
    if re.fullmatch(r"[0-9]{10}", t):
        return EPOCH + dt.timedelta(seconds=int(t))
    if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
                         r"(?::([0-9]{2})(?:\.([0-9]+))?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?", t)
        return _make(*m.groups()) if m else None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ?" + TIME + "?", t)
    if m:
        d, mo, y, h, mi, s = m.groups()
        return _make(y, mo, d, h, mi, s)
    for sep in ("-", r"\."):
        m = re.fullmatch(rf"([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}([0-9]{{4}})(?: {TIME})?", t)
        if m:
            d, mo, y, h, mi, s = m.groups()
            return _make(y, mo, d, h, mi, s)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})(?: " + TIME + ")?", t)
    if m:
        d, mo, y, h, mi, s = m.groups()
        return _make(2000 + int(y), mo, d, h, mi, s)
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?: " + TIME + ")?", t)
    if m:
        return _make(*m.groups())
    return None


def blank(v):
    return v is None or v.strip() == ""


def clean_lines(lines: list[dict]) -> list[dict]:
    out = []
    for r in lines:
        status = classify(r["situacao"])
        if status == "CANCELADA":
            continue
        tipo = (r["tipomanutencao"] or "").strip().upper()
        out.append({
            "row_key": r["row_key"], "source": r["source"],
            "office": "NÃO INFORMADA" if blank(r["oficina"]) else r["oficina"].strip(),
            "order_id": (r["os"].strip() if not blank(r["os"]) else
                         r["requisicao"].strip() if not blank(r["requisicao"]) else "ID_" + r["row_key"]),
            "status": status,
            "maint_type": tipo or "NÃO INFORMADA",
            "equipment": clean_equipment(r["equipamento"]),
            "requisition": (r["requisicao"] or "").strip(),
            "hold_reason": (r["pendencia"] or "").strip(),
            "opened_at": parse_time(r["abertura"]), "closed_at": parse_time(r["fechamento"]),
            "hold_start": parse_time(r["inicio_pendencia"]), "hold_end": parse_time(r["fim_pendencia"]),
        })
    return out


def _mode(values):
    counts = collections.Counter(values)
    if not counts:
        return None
    best = max(counts.values())
    return min(v for v, c in counts.items() if c == best)


def consolidate(clean: list[dict], allow: set[str]) -> dict:
    groups = collections.defaultdict(list)
    for r in clean:
        if office_key(r["office"]) in allow:
            groups[(r["office"], r["order_id"])].append(r)
    orders = {}
    rank = ["FECHADA", "ABERTA", "PENDENTE", "OUTROS"]
    for key, rows in groups.items():
        def lo(c):
            vals = [r[c] for r in rows if r[c] is not None]
            return min(vals) if vals else None

        def hi(c):
            vals = [r[c] for r in rows if r[c] is not None]
            return max(vals) if vals else None

        orders[key] = {
            "office": key[0], "order_id": key[1],
            "opened_at": lo("opened_at"), "closed_at": hi("closed_at"),
            "hold_start": lo("hold_start"), "hold_end": hi("hold_end"),
            "status": min((r["status"] for r in rows), key=rank.index),
            "maint_type": _mode([r["maint_type"] for r in rows]),
            "equipment": _mode([r["equipment"] for r in rows if r["equipment"] != ""]) or "NÃO INFORMADO",
            "hold_reason": _mode([r["hold_reason"] for r in rows if r["hold_reason"] != ""]) or "",
            "has_requisition": any(r["requisition"] != "" for r in rows),
            "sources": ", ".join(sorted({r["source"] for r in rows})),
        }
    return orders


def backlog(folder: str, start: dt.date, end: dt.date) -> list[dict]:
    clean = clean_lines(read(folder, "order_lines"))
    allow = {office_key(r["office"]) for r in read(folder, "office_allowlist")
             if r["office"] is not None and r["office"].strip() != ""}
    first = {}
    for r in sorted(read(folder, "client_map"), key=lambda r: r["position"]):
        if r["office"] is None or r["client"] is None:
            continue
        first.setdefault(office_key(r["office"]), r["client"])
    best = {}
    for order in consolidate(clean, allow).values():
        client = first.get(office_key(order["office"]))
        if client is None:
            continue
        key = (client, order["order_id"])
        rank = (order["opened_at"] is None, order["opened_at"] or dt.datetime.min, order["office"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, dict(order, client=client))
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
    rows = []
    for _, o in best.values():
        if o["opened_at"] is None or not (lo <= o["opened_at"] < hi) or o["status"] == "FECHADA":
            continue
        o["category"] = "ABERTA" if o["hold_reason"] in ("", "ABERTA") else "PENDENTE"
        rows.append(o)
    return rows
