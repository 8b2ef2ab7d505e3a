"""Plain-Python versions of the matching rules, written from the rules rather than from the Spark code.

They load small tables whole into memory and are only meant to check the Spark jobs on test data.
"""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb


def load(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def path_text(payload, dotted: str):
    node = payload
    for part in dotted.split("."):
        if not isinstance(node, dict) or part not in node:
            return None
        node = node[part]
    return as_text(node)


def parse_payload(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def criteria_pass(criteria_text, payload) -> bool:
    if criteria_text is None:
        return True
    try:
        crit = json.loads(criteria_text)
    except ValueError:
        return False
    if not isinstance(crit, dict):
        return False
    for key, want in crit.items():
        got = path_text(payload, key)
        allowed = [as_text(x) for x in want] if isinstance(want, list) else [as_text(want)]
        if got is None or got not in allowed:
            return False
    return True


def match_pairs(log: list[dict], workspaces: list[dict]) -> list[tuple[dict, str, str, dict]]:
    active = [w for w in workspaces if w["active"]]
    by_id = {w["workspace_id"]: w for w in active}
    out = []
    for e in log:
        p = parse_payload(e["event_data"]) or {}
        addr = path_text(p, "workspace_id")
        if addr is not None:
            if addr in by_id:
                out.append((e, addr, "addressed", p))
            continue
        fw, region = path_text(p, "jurisdiction.framework"), path_text(p, "jurisdiction.region")
        if fw is None or region is None:
            continue
        for w in active:
            if fw in (w["frameworks"] or []) and w["jurisdiction"] == region:
                out.append((e, w["workspace_id"], "jurisdiction", p))
    return out


def match_subscriptions(pairs, subs):
    index = defaultdict(list)
    for s in subs:
        if s["enabled"]:
            index[(s["workspace_id"], s["event_type"], s["platform"])].append(s)
    out = set()
    for e, ws, _, p in pairs:
        for s in index[(ws, e["event_type"], e["platform"])]:
            if criteria_pass(s["filters"], p):
                out.add((e["event_id"], ws, s["id"]))
    return out


def match_rules(pairs, rules):
    index = defaultdict(list)
    for r in rules:
        if r["enabled"]:
            index[(r["workspace_id"], r["event_type"])].append(r)
    out = []
    for e, ws, _, p in pairs:
        fired = [r for r in index[(ws, e["event_type"])] if criteria_pass(r["conditions"], p)]
        fired.sort(key=lambda r: (r["priority"] is None, -(r["priority"] or 0), r["id"]))
        out.extend((e["event_id"], ws, r["id"], i + 1) for i, r in enumerate(fired))
    return out


def plan_actions(firings, rules, integrations):
    rule_by_id = {r["id"]: r for r in rules}
    enabled = {(i["workspace_id"], i["platform"]) for i in integrations if i["enabled"]}
    out = set()
    for event_id, ws, rule_id, _ in firings:
        try:
            actions = json.loads(rule_by_id[rule_id]["actions"])
        except ValueError:
            continue
        if not isinstance(actions, list):
            continue
        for idx, a in enumerate(actions):
            t = path_text(a, "type") if isinstance(a, dict) else None
            pl = path_text(a, "platform") if isinstance(a, dict) else None
            if (ws, pl) in enabled:
                out.add((event_id, ws, rule_id, idx, t, pl))
    return out


REGISTERED = {
    "RegulatoryUpdate", "LawFetched", "SpecGenerated", "SpecUpdated", "SpecRequested", "AuditStarted",
    "AuditCompleted", "ViolationFound", "ScanRequested", "DocumentUploaded", "ComplianceCheck", "GapIdentified",
    "ReviewRequested", "WorkflowStarted", "WorkflowComplete", "ValidationStatus",
}
_UUID = __import__("re").compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
_ISO = __import__("re").compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _reasons(obj: dict) -> list[str]:
    out = []
    eid = obj.get("event_id")
    if not (isinstance(eid, str) and _UUID.match(eid)):
        out.append("event_id")
    ver = obj.get("event_version")
    if not (isinstance(ver, int) and not isinstance(ver, bool)):
        out.append("event_version")
    plat = obj.get("platform")
    if not (isinstance(plat, str) and 0 < len(plat) <= 50):
        out.append("platform")
    for name in ("correlation_id", "user_id"):
        if name in obj and obj[name] is not None and not (isinstance(obj[name], str) and len(obj[name]) <= 255):
            out.append(name)
    if "timestamp" in obj:
        ts = obj["timestamp"]
        if not (isinstance(ts, str) and _ISO.match(ts)):
            out.append("timestamp")
    return out


def ingest_outcomes(messages: list[dict], log: list[dict]) -> dict[tuple[int, int], tuple[str, str | None]]:
    """(partition, offset) -> (outcome, lower-cased event_id or None)."""
    by_pos = {}
    for m in messages:
        by_pos.setdefault((m["msg_partition"], m["msg_offset"]), m)
    stored = {}
    for row in log:
        stored.setdefault(row["event_id"].lower(), parse_payload(row["event_data"]))
    out, winners = {}, {}
    for pos in sorted(by_pos):
        value = by_pos[pos]["value"]
        obj = parse_payload(value)
        eid = obj.get("event_id") if obj is not None else None
        key = eid.lower() if isinstance(eid, str) and _UUID.match(eid) else None
        if obj is None:
            out[pos] = ("malformed", None)
        elif not (isinstance(obj.get("event_type"), str) and obj["event_type"] in REGISTERED):
            out[pos] = ("unrouted", key)
        elif _reasons(obj):
            out[pos] = ("invalid", key)
        else:
            mine = dict(obj, event_id=key)
            first = stored.get(key)
            if first is not None:
                first = dict(first, event_id=key)
            elif key in winners:
                first = winners[key]
            if first is None:
                winners[key] = mine
                out[pos] = ("stored", key)
            else:
                out[pos] = ("duplicate" if first == mine else "conflict", key)
    return out


def workflow_runs(log: list[dict]) -> dict[str, tuple]:
    trails = defaultdict(list)
    for e in log:
        if e["correlation_id"] is not None:
            trails[e["correlation_id"]].append(e)
    out = {}
    for corr, events in trails.items():
        events.sort(key=lambda e: (e["timestamp"], e["event_id"]))
        starts = [i for i, e in enumerate(events) if e["event_type"] == "WorkflowStarted"]
        if not starts:
            continue
        s = starts[0]
        first_p = parse_payload(events[0]["event_data"]) or {}
        start_p = parse_payload(events[s]["event_data"]) or {}
        comp = next((i for i in range(s + 1, len(events)) if events[i]["event_type"] == "WorkflowComplete"), None)
        err = None
        if s == len(events) - 1:
            status = "started"
        elif comp is None:
            status = "in_progress"
        else:
            err = path_text(parse_payload(events[comp]["event_data"]) or {}, "error_message")
            status = "failed" if err is not None else "completed"
        steps = (comp if comp is not None else len(events) - 1) - s + 1
        out[corr] = (events[0]["event_id"], path_text(first_p, "workspace_id"), path_text(start_p, "workflow_type"),
                     status, events[s]["timestamp"], events[comp]["timestamp"] if comp is not None else None, err, steps)
    return out


def causation_roots(log: list[dict]) -> dict[str, tuple]:
    by_key = {}
    for e in log:
        by_key.setdefault(e["event_id"].lower(), e["event_id"])
    parent = {}
    for e in log:
        p = parse_payload(e["event_data"]) or {}
        c = p.get("causation_id")
        parent[e["event_id"]] = by_key.get(c.lower()) if isinstance(c, str) else None
    out = {}
    for eid in parent:
        seen, node, depth = set(), eid, 0
        while parent[node] is not None and node not in seen:
            seen.add(node)
            node, depth = parent[node], depth + 1
        out[eid] = (None, None) if parent[node] is not None else (node, depth)
    return out


def rule_loops(rules: list[dict]) -> dict[int, tuple]:
    enabled = [r for r in rules if r["enabled"]]
    out = {}
    by_ws = defaultdict(list)
    for r in enabled:
        by_ws[r["workspace_id"]].append(r)
    for ws, rs in by_ws.items():
        succ = {}
        for a in rs:
            try:
                acts = json.loads(a["actions"])
            except ValueError:
                acts = []
            types = {path_text(x, "type") for x in acts if isinstance(x, dict)} if isinstance(acts, list) else set()
            succ[a["id"]] = [b["id"] for b in rs if b["event_type"] in types]

        def reach(start):
            seen, stack = set(), list(succ[start])
            while stack:
                n = stack.pop()
                if n not in seen:
                    seen.add(n)
                    stack.extend(succ[n])
            return seen

        reachable = {r["id"]: reach(r["id"]) for r in rs}
        for r in rs:
            if r["id"] in reachable[r["id"]]:
                comp = [o for o in reachable[r["id"]] if r["id"] in reachable[o]]
                out[r["id"]] = (ws, len(comp))
    return out


def _typed_ok(value, dtype: str) -> bool:
    if value is None:
        return True
    if dtype == "string":
        return isinstance(value, str)
    if dtype == "array":
        return isinstance(value, list)
    if dtype == "boolean":
        return isinstance(value, bool)
    if dtype in ("int", "bigint"):
        return isinstance(value, int) and not isinstance(value, bool)
    if dtype == "timestamp":
        import datetime as _dt

        if not isinstance(value, str):
            return False
        try:
            _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    return True


def apply_changes(requests: list[dict], tables: dict[str, list[dict]], history: list[dict], specs) -> dict[int, str]:
    """Sequential version of ordered configuration changes: request_id -> applied / rejected."""
    seen, reqs = set(), []
    for r in requests:
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            reqs.append(r)
    reqs.sort(key=lambda r: (r["requested_at"], r["request_id"]))
    blocked = {h["workspace_id"] for h in history if h["workspace_id"] is not None}
    live = {name: {str(row["id"]): dict(row) for row in rows} for name, rows in tables.items()}
    ws_keys = {row["workspace_id"] for row in tables["workspaces"]}
    keys = {"platform_integrations": ("workspace_id", "platform"),
            "event_subscriptions": ("workspace_id", "event_type", "platform"), "automation_rules": ()}
    frozen = ("id", "workspace_id", "created_at")
    out = {}

    def static_ok(spec, data, is_insert):
        if not isinstance(data, dict):
            data = {}
        cols = {c.name: c for c in spec.columns}
        if any(k not in cols for k in data):
            return False
        if not is_insert and any(k in data for k in frozen):
            return False
        for name, c in cols.items():
            if name == "id":
                continue
            present = name in data
            if not is_insert and not present:
                continue
            value = data.get(name)
            if is_insert and not present and c.default is not None:
                continue
            dtype = "json" if c.json else c.dtype.simpleString().split("<")[0]
            if present and not _typed_ok(value, dtype):
                return False
            if c.required and value is None:
                return False
            if c.max_length and isinstance(value, str) and len(value) > c.max_length:
                return False
        return True

    for r in reqs:
        table, op = r["target_table"], r["op"]
        data = json.loads(r["row_data"]) if r["row_data"] else None
        ok = False
        if op in ("insert", "update", "delete") and table in live:
            spec = specs[table]
            if table == "workspaces":
                key = data.get("workspace_id") if (op == "insert" and isinstance(data, dict)) else r["target_key"]
                if op == "insert":
                    ok = static_ok(spec, data, True) and key not in ws_keys
                    if ok:
                        ws_keys.add(key)
                elif op == "update":
                    ok = key in ws_keys and static_ok(spec, data, False)
                else:
                    ok = key in ws_keys and key not in blocked
                    if ok:
                        ws_keys.discard(key)
                        for child in keys:
                            live[child] = {i: row for i, row in live[child].items() if row["workspace_id"] != key}
            else:
                kc = keys[table]
                if op == "insert":
                    d = data if isinstance(data, dict) else {}
                    ok = static_ok(spec, data, True) and d.get("workspace_id") in ws_keys
                    if ok and kc:
                        ok = not any(all(row.get(k) == d.get(k) for k in kc) for row in live[table].values())
                    if ok:
                        live[table][f"new-{r['request_id']}"] = dict(d)
                elif op == "update":
                    ok = r["target_key"] in live[table] and static_ok(spec, data, False)
                    if ok:
                        moved = live[table][r["target_key"]] | (data if isinstance(data, dict) else {})
                        ok = not any(
                            kc and i != r["target_key"] and all(row.get(k) == moved.get(k) for k in kc)
                            for i, row in live[table].items()
                        ) or all(live[table][r["target_key"]].get(k) == moved.get(k) for k in kc)
                    if ok:
                        live[table][r["target_key"]] = moved
                else:
                    ok = r["target_key"] in live[table]
                    if ok:
                        del live[table][r["target_key"]]
        out[r["request_id"]] = "applied" if ok else "rejected"
    return out


def decode(messages: list[dict]) -> dict[tuple[int, int], tuple]:
    """Envelope of every well-formed message: (event_id, event_version, event_type, platform, timestamp,
    correlation_id, user_id, event_data, routed, reasons)."""
    import datetime as _dt

    out = {}
    for m in messages:
        pos = (m["msg_partition"], m["msg_offset"])
        if pos in out:
            continue
        obj = parse_payload(m["value"])
        if obj is None:
            continue
        s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        ver = obj.get("event_version")
        ver = ver if isinstance(ver, int) and not isinstance(ver, bool) and -2**31 <= ver < 2**31 else None
        if "timestamp" not in obj:
            when = m["msg_timestamp"]
        elif isinstance(obj["timestamp"], str) and _ISO.match(obj["timestamp"]):
            when = _dt.datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00"))
        else:
            when = None
        et = s("event_type")
        routed = et in REGISTERED
        out[pos] = (s("event_id"), ver, et, s("platform"), when, s("correlation_id"), s("user_id"), m["value"],
                    routed, _reasons(obj) if routed else None)
    return out


def update_workspaces(requests: list[dict], workspaces: list[dict], spec) -> dict[str, dict]:
    """Workspaces after ordered updates: workspace_id -> row."""
    rows = {w["workspace_id"]: dict(w) for w in workspaces}
    seen, reqs = set(), []
    for r in requests:
        if r["request_id"] in seen or r["target_table"] != "workspaces" or r["op"] != "update":
            continue
        seen.add(r["request_id"])
        reqs.append(r)
    reqs.sort(key=lambda r: (r["requested_at"], r["request_id"]))
    cols = {c.name: c for c in spec.columns}
    for r in reqs:
        key = r["target_key"]
        data = json.loads(r["row_data"]) if r["row_data"] else {}
        if key not in rows or not isinstance(data, dict):
            continue
        if any(k not in cols or k in ("id", "workspace_id", "created_at") for k in data):
            continue
        ok = True
        for k, v in data.items():
            c = cols[k]
            dtype = "json" if c.json else c.dtype.simpleString().split("<")[0]
            if not _typed_ok(v, dtype) or (c.required and v is None) or (
                c.max_length and isinstance(v, str) and len(v) > c.max_length
            ):
                ok = False
        if not ok:
            continue
        for k, v in data.items():
            if k != "updated_at":
                rows[key][k] = json.dumps(v) if cols[k].json and v is not None else v
        rows[key]["updated_at"] = r["requested_at"]
    return rows
