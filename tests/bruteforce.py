"""Plain-Python versions of the feed semantics, written record by record.

They walk pages and records in loops, exactly as the rules read, so the
Spark plans (which compute the same results with joins and running maxima)
can be checked against them on small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TIME_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?")


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                     int((frac or "").ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    if t >= datetime(2262, 4, 12, tzinfo=timezone.utc):
        return None
    return t


def final_attempts(pages):
    """{(feed, poll, page): row} of the final attempt of each page."""
    out = {}
    for r in pages:
        k = (r["feed"], r["poll_id"], r["page"])
        if k not in out or (r["fetched_at"], r["fetch_id"]) > (out[k]["fetched_at"], out[k]["fetch_id"]):
            out[k] = r
    return out


def _decode(body):
    if body is None:
        return None
    try:
        o = json.loads(body)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def cutoff(pages):
    """{(feed, poll): (kind, last_page, records, ok, [(page, records list)])}."""
    finals = final_attempts(pages)
    polls = defaultdict(dict)
    for (f, p, pg), r in finals.items():
        polls[(f, p)][pg] = r
    out = {}
    for key, by_page in polls.items():
        kind = next(iter(by_page.values()))["kind"]
        page, total, ok, counted = 1, 0, True, []
        while True:
            r = by_page.get(page)
            o = _decode(r["body"]) if r is not None and r["http_status"] == 200 else None
            if o is None:
                ok = False
                break
            data = o.get("data")
            if not isinstance(data, list) or not data:
                break
            total += len(data)
            counted.append((page, data))
            meta = o.get("meta")
            if not isinstance(meta, dict) or meta.get("hasNextPage") is not True:
                break
            page += 1
        out[key] = (kind, page, total if ok else None, ok, counted if ok else [])
    return out


def records(pages):
    """[(feed, poll, page, ordinal, kind, record)] of counted pages of ok polls."""
    out = []
    for (f, p), (kind, _, _, ok, counted) in cutoff(pages).items():
        for page, data in counted:
            for i, rec in enumerate(data):
                out.append((f, p, page, i, kind, rec))
    return out


def current_cursors(pages, cursor_rows):
    feeds = {r["feed"] for r in pages}
    out = {}
    for f in feeds:
        vals = [c["last_processed_ts"] for c in cursor_rows
                if c["source_name"] == f and c["last_processed_ts"] is not None]
        out[f] = max(vals) if vals else EPOCH
    return out


def bronze_load(pages, cursor_rows, mode="filtered", bound=3000):
    """(report {(feed, poll): (inserted, cursor)}, inserted [(loc, kind, record, time)])."""
    cur = current_cursors(pages, cursor_rows)
    cut = cutoff(pages)
    recs = defaultdict(list)
    for f, p, page, i, kind, rec in records(pages):
        recs[(f, p)].append(((f, p, page, i), kind, rec))
    report, inserted = {}, []
    for f in sorted({k[0] for k in cut}):
        c = cur[f]
        for p in sorted(k[1] for k in cut if k[0] == f):
            rows = sorted(recs[(f, p)])
            if mode == "bounded":
                rows = rows[:bound]
            n, newest = 0, None
            for loc, kind, rec in rows:
                t = parse_time(rec.get("created_on")) if isinstance(rec, dict) else None
                if mode == "unfiltered" or (t is not None and t > c):
                    n += 1
                    inserted.append((loc, kind, rec, t))
                    if t is not None and (newest is None or t > newest):
                        newest = t
            if n and newest is not None and newest > c:
                c = newest
            report[(f, p)] = (n, c)
    return report, inserted


def text(v):
    """Text of a JSON value as the raw tables keep it: strings as is, others as compact JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def leaves(rec, prefix=""):
    for k, v in rec.items():
        if isinstance(v, dict):
            yield from leaves(v, prefix + k + ".")
        else:
            yield prefix + k, text(v)


def run_poll(records_of_poll, cursor):
    """One raw-load run: (inserted [(loc, kind, rec, time)], new cursor)."""
    out, newest = [], None
    for loc, kind, rec in sorted(records_of_poll):
        t = parse_time(rec.get("created_on")) if isinstance(rec, dict) else None
        if t is not None and t > cursor:
            out.append((loc, kind, rec, t))
            newest = t if newest is None or t > newest else newest
    return out, (max(cursor, newest) if newest is not None else cursor)


def cycle(pages, cursor_rows, raw, facts):
    """Rounds of raw load, fact load and summary over plain rows.

    raw: {kind: [dict]} with id, merchant_id, txn_amount (text), status, created_on (aware),
    name, category, kyc_status. facts: [dict] with the fact columns (ts naive UTC).
    Returns (summary {group: (payin, payout, count)}, losses [(loc, txn_type, time, mark)]).
    """
    cur = current_cursors(pages, cursor_rows)
    recs = defaultdict(list)
    for f, p, page, i, kind, rec in records(pages):
        recs[(f, p)].append(((f, p, page, i), kind, rec))
    polls = defaultdict(list)
    for (f, p) in cutoff(pages):
        polls[f].append(p)
    rounds = max((len(v) for v in polls.values()), default=0)
    losses = []
    for k in range(rounds):
        inserted = []
        for f, ps in polls.items():
            ps = sorted(ps)
            if k < len(ps):
                rows, cur[f] = run_poll(recs[(f, ps[k])], cur[f])
                inserted += rows
        for loc, kind, rec, t in inserted:
            row = {c: text(rec.get(c)) for c in ("id", "merchant_id", "txn_amount", "status",
                                                 "name", "category", "kyc_status")}
            row["created_on"] = t
            raw.setdefault(kind, []).append(row)
        marks = {}
        for tt in ("PAYIN", "PAYOUT"):
            ts = [f["ts"] for f in facts if f["txn_type"] == tt]
            marks[tt] = max(ts) if ts else datetime(1970, 1, 1)
        for loc, kind, rec, t in inserted:
            tt = {"payin": "PAYIN", "payout": "PAYOUT"}.get(kind)
            if tt and t.replace(tzinfo=None) <= marks[tt]:
                losses.append((loc, tt, t, marks[tt]))
        for kind, tt in (("payin", "PAYIN"), ("payout", "PAYOUT")):
            for r in raw.get(kind, []):
                wall = r["created_on"].astimezone(timezone.utc).replace(tzinfo=None)
                if wall > marks[tt]:
                    amt = None if r["txn_amount"] is None else float(r["txn_amount"].strip())
                    facts.append({"merchant_id": r["merchant_id"], "txn_amount": amt,
                                  "txn_type": tt, "ts": wall})
    by_id = defaultdict(list)
    for m in raw.get("merchant", []):
        by_id[m["id"]].append((m["name"], m["category"], m["kyc_status"]))
    summary = defaultdict(lambda: [0.0, 0.0, 0])
    for f in facts:
        for g in by_id.get(f["merchant_id"], []):
            s = summary[g]
            if f["txn_amount"] is not None:
                s[0 if f["txn_type"] == "PAYIN" else 1] += f["txn_amount"] if f["txn_type"] in ("PAYIN", "PAYOUT") else 0
            s[2] += 1
    return dict(summary), losses
