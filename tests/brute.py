"""Brute-force versions of the landed-response jobs, written with Python's json module.

They read the same Parquet files with pandas and follow the job definitions
literally, one response at a time, so the Spark plans can be checked against
them on small tables.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd

_WHOLE = re.compile(r"^-?[0-9]+$")


def load(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def parse(body):
    try:
        j = json.loads(body)
    except (ValueError, TypeError):
        return None
    return j if isinstance(j, dict) else None


def usable(j) -> bool:
    return j is not None and isinstance(j.get("items"), list)


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and _WHOLE.match(v):
        n = int(v)
        return n if -(2 ** 63) <= n < 2 ** 63 else None
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def member(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def responses(folder: str, table: str) -> list[dict]:
    """Landed rows with copies removed, each with its parsed body."""
    df = load(folder, table).drop_duplicates("fetch_id")
    out = []
    for r in df.to_dict("records"):
        r["json"] = parse(r["body"])
        r["usable"] = usable(r["json"])
        out.append(r)
    return out


def current(folder: str, table: str) -> dict:
    """(request_key, page) -> current response."""
    best = {}
    for r in responses(folder, table):
        if not r["usable"]:
            continue
        k = (r["request_key"], r["page"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def dedupe_page_fetches(folder, table="vacancy_pages"):
    rows = []
    for (rk, page), r in current(folder, table).items():
        pages = r["json"].get("pages")
        declared = pages if isinstance(pages, int) and not isinstance(pages, bool) else None
        rows.append((rk, page, r["fetch_id"], len(r["json"]["items"]), declared))
    return rows


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def ingest_vacancies(folder):
    rows = []
    for (rk, page), r in current(folder, "vacancy_pages").items():
        for pos, it in enumerate(r["json"]["items"]):
            sal = member(it, "salary")
            gross = member(sal, "gross")
            rows.append((r["fetch_id"], rk, page, pos, whole(member(it, "id")), member(it, "name"),
                         member(it, "alternate_url"), _num(member(sal, "from")), _num(member(sal, "to")),
                         member(sal, "currency"), gross if isinstance(gross, bool) else None,
                         member(it, "area", "name"), member(it, "address", "raw"),
                         member(it, "snippet", "requirement")))
    return rows


def ingest_employers(folder):
    rows = []
    for (rk, page), r in current(folder, "employer_pages").items():
        for pos, it in enumerate(r["json"]["items"]):
            rows.append((r["fetch_id"], rk, page, pos, whole(member(it, "id")), member(it, "name"),
                         member(it, "alternate_url")))
    return rows


def scan_json_pages(folder, table="vacancy_pages"):
    rows = []
    for r in responses(folder, table):
        if r["usable"]:
            for pos, it in enumerate(r["json"]["items"]):
                rows.append((r["fetch_id"], r["request_key"], r["page"], pos, as_text(member(it, "id"))))
    return rows


def load_summary(folder, table="vacancy_pages"):
    per = {}
    cur = current(folder, table)
    for r in responses(folder, table):
        s = per.setdefault(r["request_key"], {"responses": 0, "unusable": 0, "pages": set(), "newest": None})
        s["responses"] += 1
        if not r["usable"]:
            s["unusable"] += 1
            continue
        s["pages"].add(r["page"])
        if s["newest"] is None or (r["fetched_at"], r["fetch_id"]) > (s["newest"]["fetched_at"], s["newest"]["fetch_id"]):
            s["newest"] = r
    rows = []
    for rk, s in per.items():
        declared = s["newest"]["json"].get("pages") if s["newest"] is not None else None
        records = sum(len(c["json"]["items"]) for (k, _), c in cur.items() if k == rk)
        rows.append((rk, s["responses"], s["unusable"], len(s["pages"]), declared, records))
    return rows


def pages_to_refetch(folder):
    per = {}
    for r in responses(folder, "vacancy_pages"):
        s = per.setdefault(r["request_key"], {"ok": set(), "bad": set(), "newest": None})
        if r["usable"]:
            s["ok"].add(r["page"])
            if s["newest"] is None or (r["fetched_at"], r["fetch_id"]) > (s["newest"]["fetched_at"], s["newest"]["fetch_id"]):
                s["newest"] = r
        else:
            s["bad"].add(r["page"])
    rows = []
    for rk, s in per.items():
        if s["newest"] is None:
            rows += [(rk, p, "failed") for p in s["bad"]]
            continue
        d = s["newest"]["json"].get("pages") or 0
        for p in range(d):
            if p not in s["ok"]:
                rows.append((rk, p, "failed" if p in s["bad"] else "missing"))
    return rows


def filter_active(folder, flag="archived"):
    rows = []
    for (rk, page), r in current(folder, "vacancy_pages").items():
        for pos, it in enumerate(r["json"]["items"]):
            if member(it, flag) is not True:
                rows.append((r["fetch_id"], pos, whole(member(it, "id"))))
    return rows


def _rate(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def exchange_rate_history(folder):
    rows = []
    df = load(folder, "currency_dicts").drop_duplicates("fetch_id")
    for r in df.to_dict("records"):
        j = parse(r["body"])
        if j is None or not isinstance(j.get("currency"), list):
            continue
        last = {}
        for e in j["currency"]:
            code = member(e, "code")
            if code is not None:
                last[as_text(code)] = _rate(member(e, "rate"))
        rows += [(r["fetch_id"], code, rate) for code, rate in last.items()]
    return rows


def ingest_exchange_rates(folder):
    df = load(folder, "currency_dicts").drop_duplicates("fetch_id")
    best = None
    for r in df.to_dict("records"):
        j = parse(r["body"])
        if j is None or not isinstance(j.get("currency"), list):
            continue
        if best is None or (r["fetched_at"], r["fetch_id"]) > (best["fetched_at"], best["fetch_id"]):
            best = r
    if best is None:
        return []
    return [(code, rate, fid) for fid, code, rate in exchange_rate_history(folder) if fid == best["fetch_id"]]


LIMITS = [("vac_name", 255), ("vac_url", 255), ("area_name", 200), ("address", 255)]
FIELDS = ["vac_outid", "vac_name", "vac_url", "sal_from", "sal_to", "sal_currency", "sal_gross", "area_name",
          "address", "vac_requirements"]


def records(folder):
    cols = ["fetch_id", "request_key", "page", "pos", *FIELDS]
    cur = current(folder, "vacancy_pages")
    out = []
    for row in ingest_vacancies(folder):
        rec = dict(zip(cols, row))
        rec["fetched_at"] = cur[(rec["request_key"], rec["page"])]["fetched_at"]
        out.append(rec)
    return out


def violations(rec):
    v = []
    if rec["vac_outid"] is None:
        v.append("vac_outid_null")
    if rec["vac_name"] is None:
        v.append("vac_name_null")
    for name, limit in LIMITS:
        if rec[name] is not None and len(rec[name]) > limit:
            v.append(f"{name}_too_long")
    return v


def eligible(folder, host="jobs.example"):
    emp = load(folder, "employers")
    return [e for e in emp.to_dict("records") if isinstance(e["empl_url"], str) and host in e["empl_url"]]


def attach(folder, recs=None, employers=None):
    employers = eligible(folder) if employers is None else employers
    by_outid = {}
    for e in employers:
        by_outid.setdefault(e["employer_outid"], []).append(e["employer_id"])
    out = []
    for rec in (records(folder) if recs is None else recs):
        outid = whole(rec["request_key"])
        for eid in by_outid.get(outid, []):
            out.append({**rec, "employer_id": eid})
    return out


def quarantine(folder):
    codes = set(load(folder, "exchange_rate")["cur_code"].dropna())
    outids = {e["employer_outid"] for e in eligible(folder)}
    out = []
    for rec in records(folder):
        reasons = set(violations(rec))
        if rec["sal_currency"] is not None and rec["sal_currency"] not in codes:
            reasons.add("unknown_currency")
        if whole(rec["request_key"]) not in outids:
            reasons.add("no_employer")
        out.append((rec["fetch_id"], rec["pos"], rec["vac_outid"], not reasons, tuple(sorted(reasons))))
    return out


def load_vacancies(folder):
    """(employer_id, vac_outid) -> record fields of the loaded row, and the duplicate-url pairs."""
    good = {(f, p) for f, p, _, ok, _ in quarantine(folder) if ok}
    recs = [r for r in records(folder) if (r["fetch_id"], r["pos"]) in good]
    latest = {}
    for r in attach(folder, recs):
        k = (r["employer_id"], r["vac_outid"])
        if k not in latest or (r["fetched_at"], r["fetch_id"], r["pos"]) > \
                (latest[k]["fetched_at"], latest[k]["fetch_id"], latest[k]["pos"]):
            latest[k] = r
    holders = {}
    for k, r in latest.items():
        if r["vac_url"] is not None:
            holders.setdefault(r["vac_url"], []).append(k)
    dup = {k for ks in holders.values() if len(ks) > 1 for k in ks}
    return {k: r for k, r in latest.items() if k not in dup}, dup


def path_value(item, path):
    node = item
    for seg in path.split("|", 2):
        if not isinstance(node, dict) or seg not in node:
            return None
        node = node[seg]
    if node is None:
        return None
    if isinstance(node, bool):
        return "true" if node else "false"
    if isinstance(node, (int, float)):
        return repr(node)
    if isinstance(node, str):
        return node
    return "json"


def project_paths(folder, paths):
    rows = []
    for r in responses(folder, "vacancy_pages"):
        if r["usable"]:
            for pos, it in enumerate(r["json"]["items"]):
                rows += [(r["fetch_id"], pos, p, path_value(it, p)) for p in paths]
    return rows
