"""Brute-force, single-process fold of client change messages, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

FIELDS = ["code", "name", "status", "countryCode", "homeCurrency", "contactEmail", "createdAt", "updatedAt"]


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _loads(text):
    if not isinstance(text, str):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value


def envelope(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    env = _loads(text)
    if not isinstance(env, dict):
        return None
    payload = env.get("payload")
    if not isinstance(payload, dict):
        return None
    return payload


def _field(payload, name):
    value = payload.get(name)
    return value if isinstance(value, str) else (None if value is None else _text(value))


def messages(rows):
    """Distinct positions in (partition, offset) order with (doc_id, op, after, patch)."""
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    out = []
    for key in sorted(seen, key=lambda k: (k[1], k[2])):
        r = seen[key]
        payload = envelope(r["value"])
        if payload is None:
            continue
        op = payload.get("op")
        if op not in ("r", "c", "u", "d"):
            continue
        after = _loads(_field(payload, "after"))
        flt = _loads(_field(payload, "filter"))
        patch = _loads(_field(payload, "patch"))
        if op in ("r", "c"):
            doc_id = after.get("_id") if isinstance(after, dict) else None
        else:
            doc_id = flt.get("_id") if isinstance(flt, dict) else None
        if doc_id is None:
            continue
        out.append((_text(doc_id), r["partition"], r["offset"], r["timestamp"], op, after, patch))
    return out


def _set_path(doc, path, value):
    parts = path.split(".")
    node = doc
    for part in parts[:-1]:
        if not isinstance(node.get(part), dict):
            node[part] = {}
        node = node[part]
    node[parts[-1]] = value


def _unset_path(doc, path):
    parts = path.split(".")
    node = doc
    for part in parts[:-1]:
        node = node.get(part)
        if not isinstance(node, dict):
            return
    node.pop(parts[-1], None)


def fold(rows):
    """(current documents by id, history rows, last applied message by id)."""
    docs, last, history, open_rows = {}, {}, [], {}
    for doc_id, partition, offset, ts, op, after, patch in messages(rows):
        applied = False
        if op in ("r", "c"):
            if not isinstance(after, dict):
                continue
            docs[doc_id] = json.loads(json.dumps(after))
            applied = True
        elif op == "u":
            if doc_id in docs and isinstance(patch, dict):
                for path, value in (patch.get("$set") or {}).items():
                    _set_path(docs[doc_id], path, value)
                for path in (patch.get("$unset") or {}):
                    _unset_path(docs[doc_id], path)
                applied = True
            elif doc_id in docs:
                applied = True
        elif op == "d":
            docs.pop(doc_id, None)
            applied = True
        if not applied:
            continue
        last[doc_id] = (offset, op)
        if doc_id in open_rows:
            open_rows.pop(doc_id)["valid_to"] = ts
        if op != "d":
            doc = docs[doc_id]
            row = {"client_id": doc_id, "offset": offset, "op": op, "valid_from": ts, "valid_to": None,
                   "name": _text(doc.get("name")), "status": _text(doc.get("status")),
                   "contact_email": _text(doc.get("contactEmail"))}
            history.append(row)
            open_rows[doc_id] = row
    for row in history:
        row["is_current"] = row["valid_to"] is None and row["client_id"] in docs
    return docs, history, last


def as_date(value):
    if isinstance(value, dict) and "$date" in value and isinstance(value["$date"], int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value["$date"])
    return None


def current_rows(rows):
    docs, _, last = fold(rows)
    out = []
    for doc_id, doc in docs.items():
        out.append((doc_id, _text(doc.get("code")), _text(doc.get("name")), _text(doc.get("status")),
                    _text(doc.get("countryCode")), _text(doc.get("homeCurrency")),
                    _text(doc.get("contactEmail")), as_date(doc.get("createdAt")),
                    as_date(doc.get("updatedAt")), last[doc_id][0], last[doc_id][1]))
    return out
