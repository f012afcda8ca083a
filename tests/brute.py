"""Plain-Python versions of the core ingest rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

UUID_RE = re.compile(
    r"([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$", re.I
)
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(s):
    return s.strip() if isinstance(s, str) else s


def parse(line):
    if line is None or not line.strip():
        return "blank_line", None
    try:
        v = json.loads(line)
    except ValueError:
        return "invalid_json", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def sub(d, k):
    x = d.get(k) if isinstance(d, dict) else None
    return x if isinstance(x, dict) else {}


def as_text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def file_key(path):
    if path is None:
        return None
    name = path.split("/")[-1].strip()
    if not name:
        return None
    m = UUID_RE.search(name)
    return f"uuid:{m.group(1).lower()}" if m else f"name:{name.lower()}"


def score_of(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        t = x.strip()
        if DEC_RE.match(t):
            return float(t)
        if t.lower().lstrip("+-") in ("nan", "inf", "infinity"):
            return float(t)
    return None


def name_key(name):
    return "name:" + re.sub(r"\s+", " ", name.strip().lower())


def order(r):
    return (r["landed_at"], r["file_path"], r["line_no"], r["line_id"])


def classify_run(r):
    reason, v = parse(r["line"])
    if reason:
        return reason, None
    eid = v.get("evaluation_id")
    if not isinstance(eid, str) or not eid.strip():
        return "missing_evaluation_id", None
    mi = v.get("model_info")
    mid = as_text(mi.get("id")) if isinstance(mi, dict) else None
    if mid is None or not mid.strip():
        return "missing_model_id", None
    return None, v


def usable_metrics(v):
    out = []
    res = v.get("evaluation_results")
    if not isinstance(res, list):
        return out
    for i, e in enumerate(res):
        if not isinstance(e, dict):
            continue
        name = as_text(e.get("evaluation_name"))
        if name is None or not name.strip():
            continue
        s = score_of(sub(e, "score_details").get("score"))
        if s is None:
            continue
        rid = as_text(e.get("evaluation_result_id"))
        nk = name_key(name)
        mc = sub(e, "metric_config")
        out.append(
            {
                "metric_index": i,
                "evaluation_name": name.strip(),
                "evaluation_result_id": rid,
                "name_join_id": nk,
                "result_join_id": rid if rid else nk,
                "join_key_source": "evaluation_result_id" if rid else "evaluation_name_fallback",
                "metric_name": as_text(mc.get("metric_name")),
                "metric_kind": as_text(mc.get("metric_kind")),
                "score": s,
            }
        )
    return out


def aggregate_tables(folder):
    lines = rows(folder, "run_lines")
    rejects, accepted = [], []
    for r in lines:
        reason, v = classify_run(r)
        if reason:
            rejects.append((r["line_id"], reason))
        else:
            accepted.append((r, v))
    best = {}
    for r, v in accepted:
        eid = v["evaluation_id"].strip()
        if eid not in best or order(r) > order(best[eid][0]):
            best[eid] = (r, v)
    runs, metrics = {}, []
    for eid, (r, v) in best.items():
        der = sub(v, "detailed_evaluation_results")
        path = as_text(der.get("file_path"))
        path = path.strip() if path is not None and path.strip() else None
        tr = der.get("total_rows")
        runs[eid] = {
            "evaluation_id": eid,
            "model_id": as_text(sub(v, "model_info").get("id")).strip(),
            "source_name": as_text(sub(v, "source_metadata").get("source_name")),
            "retrieved_timestamp": as_text(v.get("retrieved_timestamp")) or "",
            "detailed_results_file_path": path,
            "detailed_results_file_key": file_key(path),
            "detailed_results_total_rows": tr if isinstance(tr, int) and not isinstance(tr, bool) else None,
            "line_id": r["line_id"],
        }
        for m in usable_metrics(v):
            metrics.append({"evaluation_id": eid, **m})
    report = {
        "runs_ingested": len(accepted),
        "metrics_ingested": sum(len(usable_metrics(v)) for _, v in accepted),
        "lines_rejected": len(rejects),
    }
    return runs, metrics, rejects, report


def instance_tables(folder, runs):
    claims = {}
    for r in runs.values():
        k = r["detailed_results_file_key"]
        if k is not None:
            claims.setdefault(k, []).append(r["evaluation_id"])
    samples = rows(folder, "sample_lines")
    links = {}
    for s in samples:
        p = s["file_path"]
        if p in links:
            continue
        k = file_key(p)
        c = claims.get(k, []) if k else []
        status = "matched_detailed_results" if len(c) == 1 else (
            "ambiguous_detailed_results" if len(c) > 1 else "no_matching_detailed_results")
        links[p] = {"file_key": k, "claiming_runs": len(c), "status": status,
                    "expected": c[0] if len(c) == 1 else None}
    kept = []
    for s in samples:
        reason, v = parse(s["line"])
        if reason:
            continue
        own = as_text(v.get("evaluation_id"))
        own = own.strip() if own is not None and own.strip() else None
        link = links[s["file_path"]]
        if link["status"] == "matched_detailed_results":
            exp = link["expected"]
            status = "filled_from_detailed_results" if own is None else (
                "validated_from_detailed_results" if own == exp else "repaired_from_detailed_results")
            eid = exp
        else:
            status = ("payload_only_ambiguous_file_link" if link["status"] == "ambiguous_detailed_results"
                      else "payload_only_unvalidated")
            eid = own
        sid, name, mid = (strip(as_text(v.get(k))) for k in ("sample_id", "evaluation_name", "model_id"))
        if not all(x for x in (eid, sid, name, mid)):
            continue
        rid = as_text(v.get("evaluation_result_id"))
        nk = name_key(name)
        kept.append({"evaluation_id": eid, "sample_id": sid, "result_join_id": rid if rid else nk,
                     "name_join_id": nk, "original_evaluation_id": own, "status": status,
                     "file_path": s["file_path"], "order": order(s), "evaluation_result_id": rid})
    kept.sort(key=lambda x: x["order"])
    table = {}
    for row in kept:
        if row["status"] == "repaired_from_detailed_results":
            old = (row["original_evaluation_id"], row["sample_id"], row["result_join_id"])
            if old in table and table[old]["name_join_id"] == row["name_join_id"]:
                del table[old]
        table[(row["evaluation_id"], row["sample_id"], row["result_join_id"])] = row
    return links, kept, table


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))
