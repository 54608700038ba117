"""A plain single-process model of feed responses and refresh completeness, for tests."""

from __future__ import annotations

import json

from tests.plain_model import read

DIALECT_B = {
    "Unidade Executora": "oficina", "Nº OS": "os", "Status": "situacao", "Data de Abertura": "abertura",
    "Data Conclusão": "fechamento", "Tipo de Manutenção": "tipomanutencao", "Patrimônio": "equipamento",
    "Solicitação": "requisicao", "Pendência": "pendencia", "Início da Pendência": "inicio_pendencia",
    "Encerramento Pendência": "fim_pendencia",
}
ROLES = ["oficina", "os", "situacao", "abertura", "fechamento", "tipomanutencao", "equipamento",
         "requisicao", "pendencia", "inicio_pendencia", "fim_pendencia"]


def elements(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, list):
        return value
    if isinstance(value, dict) and isinstance(value.get("rows"), list):
        return value["rows"]
    return None


def attempts(folder: str) -> dict:
    out = {}
    for r in read(folder, "feed_payloads"):
        key = (r["batch_id"], r["source"], r["attempt"])
        if key in out:
            continue
        els = elements(r["body"])
        status = r["http_status"]
        if status == 200 and els is not None and els:
            cls = "ok"
        elif status == 200 and els is not None:
            cls = "empty"
        elif status is not None and status != 200:
            cls = "http_error"
        else:
            cls = "exception"
        out[key] = dict(r, outcome=cls, elements=els)
    return out


def audit(folder: str) -> dict:
    per = {}
    for (b, s, a), r in attempts(folder).items():
        row = per.setdefault((b, s), {"attempts": 0, "failed": 0, "ok_attempt": None})
        row["attempts"] += 1
        if r["outcome"] != "ok":
            row["failed"] += 1
        elif row["ok_attempt"] is None or a < row["ok_attempt"]:
            row["ok_attempt"] = a
    return per


def complete_batches(folder: str) -> list[int]:
    enabled = {r["source"] for r in read(folder, "expected_feeds") if r["enabled"]}
    per = audit(folder)
    batches = sorted({b for b, _ in per})
    return [b for b in batches if all(per.get((b, s), {}).get("ok_attempt") is not None for s in enabled)]


def text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def served_records(folder: str) -> dict[str, dict]:
    """The records of the latest complete batch as delivered, by row key."""
    done, per, all_attempts = complete_batches(folder), audit(folder), attempts(folder)
    return {f"{s}:{b}:{info['ok_attempt']}:{pos}": record for (b, s), info in per.items()
            if done and b == done[-1] and info["ok_attempt"] is not None
            for pos, record in enumerate(all_attempts[b, s, info["ok_attempt"]]["elements"]) if isinstance(record, dict)}


def served_lines(folder: str) -> list[dict]:
    done = complete_batches(folder)
    if not done:
        return []
    batch = done[-1]
    per = audit(folder)
    rows = []
    for (b, s), info in per.items():
        if b != batch or info["ok_attempt"] is None:
            continue
        att = attempts(folder)[(b, s, info["ok_attempt"])]
        for pos, el in enumerate(att["elements"]):
            if not isinstance(el, dict):
                continue
            mapped = {DIALECT_B.get(k, k): v for k, v in el.items()} if s == "B" else el
            row = {"batch_id": b, "source": s, "row_key": f"{s}:{b}:{info['ok_attempt']}:{pos}"}
            row.update({role: text(mapped.get(role)) for role in ROLES})
            rows.append(row)
    return rows
