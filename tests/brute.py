"""Row-at-a-time Python versions of the jobs, used as oracles by the tests.

They follow the job descriptions literally, with the standard library doing
the parsing (``xml.etree``, ``json``, ``hashlib``, ``email.utils``), so they
share no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct_by(items: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in items:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


# ------------------------------------------------------------------ feeds

def parse_feed(snap: dict):
    """``(reason, items)`` for one snapshot; items are (title, description, pub_date)."""
    if snap["http_status"] is None or snap["body"] is None:
        return "no_response", None
    if snap["http_status"] >= 400:
        return "http_error", None
    try:
        root = ET.fromstring(snap["body"].encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    items = []
    channel = root.find("channel")
    if channel is None:
        return None, items
    for it in channel.findall("item"):
        def text(tag):
            e = it.find(tag)
            return None if e is None else (e.text or "")
        items.append((text("title"), text("description"), text("pubDate")))
    return None, items


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december"]
ZONES = {"GMT", "UT", "UTC", "EST", "EDT", "CST", "CDT", "MST", "MDT", "PST", "PDT", "AST", "ADT"}
DAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def parse_rfc2822(text):
    """Token-based reading of the accepted RFC 2822 forms; None when unreadable."""
    if text is None:
        return None
    toks = text.split()
    if not toks:
        return None
    first = toks[0].lower()
    if first.endswith(","):
        if first[:3] not in DAYS or not first[:-1].isalpha():
            return None
        toks = toks[1:]
    elif first in DAYS:
        toks = toks[1:]
    elif first[:3] in DAYS and len(toks) > 1 and toks[1] == ",":
        toks = toks[2:]
    if len(toks) not in (4, 5):
        return None
    day, mon, year, clock = toks[:4]
    if len(toks) == 5:
        z = toks[4]
        if not (re.fullmatch(r"[+-]\d{4}", z) or z.upper() in ZONES):
            return None
    if not re.fullmatch(r"\d{1,2}", day) or not re.fullmatch(r"\d{4}|\d{2}", year):
        return None
    m = mon.lower()
    if m in MONTHS:
        month = MONTHS.index(m) + 1
    elif m in FULL_MONTHS:
        month = FULL_MONTHS.index(m) + 1
    else:
        return None
    cm = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", clock)
    if not cm:
        return None
    y = int(year)
    if len(year) == 2:
        y += 2000 if y < 69 else 1900
    try:
        return dt.datetime(y, month, int(day), int(cm.group(1)), int(cm.group(2)), int(cm.group(3) or 0))
    except ValueError:
        return None


def uid(source_key: str, title: str) -> str:
    return hashlib.md5(f"{source_key}::{title.lower()}".encode("utf-8")).hexdigest()


def collect_feeds(tables_dir: str) -> list[dict]:
    snaps = distinct_by(rows(tables_dir, "feed_snapshots"), "snapshot_id")
    sources = {s["source_key"]: s for s in rows(tables_dir, "sources")}
    parsed = {s["snapshot_id"]: parse_feed(s) for s in snaps}
    best = {}
    for s in snaps:
        reason, items = parsed[s["snapshot_id"]]
        if reason is None and items:
            k = (s["source_key"], s["poll_id"])
            cand = (s["url_rank"], s["snapshot_id"])
            if k not in best or cand < best[k][0]:
                best[k] = (cand, s)
    out = []
    for (key, poll), (_, s) in best.items():
        src = sources[key]
        items = parsed[s["snapshot_id"]][1][: max(src["max_items"], 0)]
        for pos, (title, desc, pub) in enumerate(items, start=1):
            t = "Sans titre" if title is None else title.strip()
            summary = (desc or "").strip()[:500]
            when = parse_rfc2822(pub) or s["fetched_at"]
            out.append(dict(poll_id=poll, source_key=key, source_rank=src["source_rank"], item_pos=pos,
                            news_uid=uid(key, t), title=t, summary=summary, source=src["source"],
                            publication_date=when, event_date=when, verification_status=src["prior_status"],
                            confidence_score=src["prior_score"]))
    return out


# ------------------------------------------------------------------ messages

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}:\d{2})?")
DECIMAL = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*")
TEXT_KEYS = ["news_uid", "title", "summary", "source", "verification_status"]
KEYS = sorted(TEXT_KEYS + ["publication_date", "event_date", "confidence_score"])


def _reject_constant(name):
    raise ValueError(name)


def parse_iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    frac = (m.group(7) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)),
                           int(m.group(6) or 0), int(frac))
    except ValueError:
        return None


def decode(rec: dict) -> dict:
    """Decoded columns plus ``reject_reason`` for one log record."""
    out = dict(seq=rec["seq"], ingest_ts=rec["ingest_ts"], msg_key=rec["msg_key"], value=rec["value"])
    v = rec["value"]
    if v is None:
        return dict(out, reject_reason="null_value", obj=None)
    try:
        obj = json.loads(v, parse_constant=_reject_constant)
    except ValueError:
        return dict(out, reject_reason="invalid_json", obj=None)
    if not isinstance(obj, dict):
        return dict(out, reject_reason="not_object", obj=None)
    bad = []
    for k in TEXT_KEYS:
        x = obj.get(k)
        out[k] = x if (x is None or isinstance(x, str)) else json.dumps(x, separators=(",", ":"))
    s = obj.get("confidence_score")
    score = None
    if s is not None:
        if isinstance(s, (int, float)) and not isinstance(s, bool):
            score = float(s)
        elif isinstance(s, str) and DECIMAL.fullmatch(s):
            score = float(s.strip())
        else:
            bad.append("confidence_score")
    out["confidence_score"] = score
    for k in ("publication_date", "event_date"):
        x = obj.get(k)
        out[k] = parse_iso(x)
        if x is not None and out[k] is None:
            bad.append(k)
    out["bad_fields"] = sorted(bad)
    out["present_keys"] = sorted(k for k in KEYS if k in obj)
    out["summary_present"] = "summary" in obj
    out["obj"] = obj
    reason = None
    if out["title"] is None:
        reason = "null_title"
    elif out["news_uid"] is not None and len(out["news_uid"]) > 255:
        reason = "uid_too_long"
    elif out["source"] is not None and len(out["source"]) > 100:
        reason = "source_too_long"
    elif out["verification_status"] is not None and len(out["verification_status"]) > 20:
        reason = "status_too_long"
    elif "confidence_score" in bad:
        reason = "bad_score"
    elif "publication_date" in bad or "event_date" in bad:
        reason = "bad_date"
    out["reject_reason"] = reason
    return out


def decoded_log(tables_dir: str) -> list[dict]:
    recs = distinct_by(rows(tables_dir, "message_log"), "seq")
    return sorted((decode(r) for r in recs), key=lambda r: r["seq"])


ARTICLE = ["news_uid", "title", "summary", "source", "publication_date", "event_date",
           "verification_status", "confidence_score"]
NEWS = ["id"] + ARTICLE + ["first_seen", "last_seen", "processing_date"]


def upsert(news: list[dict], records: list[dict], now=None) -> list[dict]:
    """Apply accepted records one at a time in seq order (ids: base + seq + 1)."""
    base = max((r["id"] for r in news), default=0)
    table = {r["news_uid"]: dict(r) for r in news if r["news_uid"] is not None}
    loose = [dict(r) for r in news if r["news_uid"] is None]
    for rec in sorted(records, key=lambda r: r["seq"]):
        ts = now or rec["ingest_ts"]
        key = rec["news_uid"]
        if key is not None and key in table:
            row = table[key]
            row.update(verification_status=rec["verification_status"], confidence_score=rec["confidence_score"],
                       last_seen=ts, processing_date=ts)
            continue
        row = {c: rec[c] for c in ARTICLE}
        row.update(id=base + rec["seq"] + 1, first_seen=ts, last_seen=ts, processing_date=ts)
        if key is None:
            loose.append(row)
        else:
            table[key] = row
    return list(table.values()) + loose


# ------------------------------------------------------------------ text model

def tokens(text):
    return TOKEN.findall((text or "").lower())


def ngrams(text) -> dict[str, int]:
    toks = tokens(text)
    terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
    out: dict[str, int] = {}
    for t in terms:
        out[t] = out.get(t, 0) + 1
    return out


def split(corpus: list[dict]) -> dict[int, str]:
    n = len(corpus)
    t = math.ceil(0.2 * n)
    counts: dict[str, int] = {}
    for r in corpus:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    quotas = {c: ((n - t) * k) // n for c, k in counts.items()}
    left = (n - t) - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-(((n - t) * counts[c]) % n), c))[:left]:
        quotas[c] += 1
    out = {}
    for c in counts:
        members = sorted((r for r in corpus if r["label"] == c),
                         key=lambda r: hashlib.md5(f"42:{r['doc_id']}".encode()).hexdigest())
        n_test = counts[c] - quotas[c]
        for i, r in enumerate(members):
            out[r["doc_id"]] = "test" if i < n_test else "train"
    return out


def vocabulary(corpus: list[dict], splits: dict[int, str], size: int = 5000):
    train = [r for r in corpus if splits[r["doc_id"]] == "train"]
    total: dict[str, int] = {}
    df: dict[str, int] = {}
    for r in train:
        for term, tf in ngrams(r["text"]).items():
            total[term] = total.get(term, 0) + tf
            df[term] = df.get(term, 0) + 1
    top = sorted(total, key=lambda t: (-total[t], t))[:size]
    n = len(train)
    return {t: dict(rank=i + 1, total=total[t], df=df[t], idf=math.log((1 + n) / (1 + df[t])) + 1)
            for i, t in enumerate(top)}


def weights(text, vocab) -> dict[str, float]:
    raw = {t: (1 + math.log(tf)) * vocab[t]["idf"] for t, tf in ngrams(text).items() if t in vocab}
    norm = math.sqrt(sum(w * w for w in raw.values()))
    return {t: w / norm for t, w in raw.items()} if norm > 0 else {}


def stand_in(corpus, splits, vocab):
    train = [r for r in corpus if splits[r["doc_id"]] == "train"]
    V = sum(1 for r in train if r["label"] == "verified")
    Fk = sum(1 for r in train if r["label"] == "fake")
    v: dict[str, int] = {}
    f: dict[str, int] = {}
    for r in train:
        for t in ngrams(r["text"]):
            if t in vocab:
                d = v if r["label"] == "verified" else f if r["label"] == "fake" else {}
                d[t] = d.get(t, 0) + 1
    return {t: math.log((v.get(t, 0) + 1) / (V + 2)) - math.log((f.get(t, 0) + 1) / (Fk + 2)) for t in vocab}


def predict(text, vocab, coef, intercept=0.0):
    w = weights(text, vocab)
    z = intercept + sum(w[t] * coef[t] for t in w)
    p = 1 / (1 + math.exp(-z))
    label = "verified" if p > 0.5 else "fake"
    return label, round(max(p, 1 - p), 4)


def message_text(rec) -> str:
    obj = rec["obj"]
    if "summary" not in obj:
        summ = ""
    elif obj["summary"] is None:
        summ = "None"
    else:
        summ = rec["summary"]
    return f"{rec['title']} {summ}".strip()
