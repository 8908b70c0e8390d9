"""Plain-Python statements of the jobs' rules, used to check the Spark plans.

Everything here runs row by row on small inputs built by the tests or read
from the small data folders; nothing here is used by the library.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _load_object(text: str):
    """The first JSON value of ``text`` (single quotes allowed, text after it ignored)."""
    dec = json.JSONDecoder()
    for candidate in (text, text.replace("'", '"')):
        try:
            value, _ = dec.raw_decode(candidate.lstrip())
            return value
        except ValueError:
            continue
    return None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _as_int(v, bounds):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def _as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def decode(payload: bytes | None) -> dict:
    """Event fields of one payload; all None when it is not a JSON object."""
    empty = {"user_id": None, "username": None, "action": None, "value": None, "timestamp": None}
    if payload is None:
        return empty
    obj = _load_object(bytes(payload).decode("utf-8", errors="replace"))
    if not isinstance(obj, dict):
        return empty
    return {"user_id": _as_int(obj.get("user_id"), INT32),
            "username": _as_text(obj.get("username")),
            "action": _as_text(obj.get("action")),
            "value": _as_double(obj.get("value")),
            "timestamp": _as_int(obj.get("timestamp"), INT64)}


def valid(ev: dict) -> bool:
    return ev["user_id"] is not None and ev["timestamp"] is not None and ev["value"] is not None


def distinct_messages(rows, topic="events"):
    """rows: dicts with topic, partition, offset, value, timestamp. One per position."""
    seen = {}
    for r in rows:
        if topic is None or r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def final_table(stored_rows, messages) -> dict:
    """(user_id, timestamp) -> (action, username, value) after applying the log."""
    table = {(r["user_id"], r["timestamp"]): (r["action"], r["username"], r["value"])
             for r in stored_rows}
    writes = []
    for m in distinct_messages(messages):
        ev = decode(m["value"])
        if valid(ev):
            writes.append(((m["timestamp"], m["partition"], m["offset"]), ev))
    for _, ev in sorted(writes, key=lambda w: w[0]):
        table[(ev["user_id"], ev["timestamp"])] = (ev["action"], ev["username"], ev["value"])
    return table


def utc_day(ms: int):
    import datetime as dt
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def nan_safe_sum(values):
    finite = [v for v in values if not math.isnan(v)]
    return sum(finite) if finite else None


def sessions(table: dict, gap: int = 1_800_000):
    """(user, start) -> (end, events, purchases, value_sum)."""
    per_user = defaultdict(list)
    for (u, ts), (action, _, value) in table.items():
        per_user[u].append((ts, action, value))
    out = {}
    for u, rows in per_user.items():
        rows.sort()
        start = None
        prev = None
        for ts, action, value in rows:
            if prev is None or ts - prev > gap:
                start = ts
                out[(u, start)] = [ts, 0, 0, []]
            s = out[(u, start)]
            s[0] = ts
            s[1] += 1
            s[2] += action == "purchase"
            s[3].append(value)
            prev = ts
    return {k: (e, n, p, nan_safe_sum(v) or 0.0) for k, (e, n, p, v) in out.items()}


def gaps(table: dict):
    per_user = defaultdict(list)
    for (u, ts) in table:
        per_user[u].append(ts)
    out = {}
    for u, ts in per_user.items():
        ts.sort()
        g = [b - a for a, b in zip(ts, ts[1:])]
        if g:
            out[u] = (len(g), sum(g) / len(g), min(g), max(g))
    return out


def transitions(table: dict):
    per_user = defaultdict(list)
    for (u, ts), (action, _, _) in table.items():
        per_user[u].append((ts, action))
    pairs = defaultdict(list)
    users = defaultdict(set)
    for u, rows in per_user.items():
        rows.sort()
        for (t1, a1), (t2, a2) in zip(rows, rows[1:]):
            pairs[(a1, a2)].append(t2 - t1)
            users[(a1, a2)].add(u)
    out = {}
    for k, g in pairs.items():
        g.sort()
        out[k] = (len(g), len(users[k]), g[math.ceil(len(g) / 2) - 1])
    return out


# -- profiles -------------------------------------------------------------

def parse_body(body):
    """A response body as an object, or None (repeated keys keep the last value)."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def first_result(doc):
    r = doc.get("results")
    if isinstance(r, list) and r:
        return r[0]
    return None
