"""A plain-Python model of rule compilation and first-match attribution.

Written from the rule semantics, independently of the Spark code, so tests
can compare the two on whole tables.
"""

from __future__ import annotations

import re

MACROS = {
    "<windows>": ("c:\\windows\\", None),
    "<system>": ("c:\\windows\\system32\\", None),
    "<systemx86>": ("c:\\windows\\syswow64\\", None),
    "<programfiles>": ("c:\\program files\\", None),
    "<programfilesx86>": ("c:\\program files (x86)\\", None),
    "<profile>": ("c:\\users\\%\\", "c:\\documents and settings\\%\\"),
    "<internetcache>": ("c:\\users\\%\\appdata\\local\\microsoft\\windows\\temporary internet files\\",
                        "c:\\documents and settings\\%\\local settings\\temporary internet files\\"),
    "<commonappdata>": ("c:\\programdata\\", "c:\\documents and settings\\all users\\application data\\"),
    "<localappdata>": ("c:\\users\\%\\appdata\\local\\",
                       "c:\\documents and settings\\%\\local settings\\application data\\"),
    "<appdata>": ("c:\\users\\%\\appdata\\roaming\\", "c:\\documents and settings\\%\\application data\\"),
}


def wild(s):
    return None if s is None else s.replace("*", "%").replace("?", "_")


def expand(p):
    if p is None:
        return None, None
    if p.endswith("\\"):
        p += "%"
    legacy = None
    if not p.startswith("\\\\"):
        if p.startswith("\\"):
            p = "%" + p
        low = p.lower()
        for m, (cur, leg) in MACROS.items():
            if low.startswith(m):
                rest = p[len(m):]
                if leg is not None:
                    legacy = (leg + rest).replace("\\\\", "\\")
                p = cur + rest
                break
        p = p.replace("\\\\", "\\")
    if "\\" not in p:
        p = "%" + p
    p = p.replace("%%", "%")
    return p, legacy if legacy is not None else p


def like(pattern: str, s: str) -> bool:
    """Case-insensitive LIKE with %, _ and [..] classes; an unclosed '[' never matches."""
    out, i, p = [], 0, pattern.lower()
    while i < len(p):
        c = p[i]
        if c == "%":
            out.append(".*")
        elif c == "_":
            out.append(".")
        elif c == "[":
            j = p.find("]", i + 1)
            if j < 0:
                return False
            body = p[i + 1:j]
            if body in ("", "^"):
                return False
            neg = body.startswith("^")
            inner = body[1:] if neg else body
            inner = inner.replace("\\", "\\\\").replace("[", "\\[").replace("&", "\\&")
            out.append("[" + ("^" if neg else "") + inner + "]")
            i = j
        else:
            out.append(re.escape(c))
        i += 1
    return re.fullmatch("".join(out), s.lower(), flags=re.S) is not None


def compile_rules(rules: list[dict]) -> list[dict]:
    alts, seen = [], set()
    for m in rules:
        if not (m["enabled"] == 1 and m["hidden"] == 0 and m["deleted"] == 0 and m["rule_type"] == 17
                and m["platform_id"] == 1):
            continue
        for c in rules:
            if c["master_rule_id"] != m["rule_id"]:
                continue
            if not (c["exec_action"] in ("Allow", "Allow and Promote")
                    or c["write_action"] in ("Approve", "Approve as Installer", "Ignore")):
                continue
            key = (m["rule_id"], c["rule_id"])
            if key in seen:
                continue
            seen.add(key)
            bucket = m["priority_bucket"] if m["priority_bucket"] is not None else c["priority_bucket"]
            top = c["master_rule_id"] in (0, -1)
            gp = (c["group_priority"] if top else m["group_priority"]) or 0
            mp = 0 if top else (m["priority"] or 0)
            rank = None if bucket is None else -(bucket * 100000000 + gp * 100000 + mp + (c["priority"] or 0))
            pattern = c["pattern"] if c["pattern"] is not None else m["pattern"]
            procname = c["procname"] if c["procname"] is not None else m["procname"]
            users = [None] if c["user_names"] is None else [u for u in c["user_names"].split("|") if u]
            policy = m["state_group_name"] if m["state_group_name"] is not None else "All Policies"
            for pos, user in enumerate(users, 1):
                process = procname
                if procname == "=":
                    process = "%"
                    if pos == 1:
                        user = "NT AUTHORITY\\SYSTEM"
                pc, pl = expand(wild(pattern))
                qc, ql = expand(wild(process))
                forms = [(pc, qc)] + ([(pl, ql)] if (pc, qc) != (pl, ql) else [])
                for path_p, proc_p in forms:
                    alts.append({"rule_id": m["rule_id"], "child_rule_id": c["rule_id"], "name": m["name"],
                                 "rank": rank, "policy": policy, "user": wild(user),
                                 "path": path_p, "process": proc_p})
    alts.sort(key=lambda a: (a["rank"] is not None, a["rank"] or 0, a["process"] or "", a["path"] or "",
                             a["name"], a["rule_id"], a["child_rule_id"]))
    return alts


def first_match(alts: list[dict], file: str, process: str, user: str, policy: str | None):
    for a in alts:
        if a["path"] is None or a["process"] is None:
            continue
        if a["policy"] != "All Policies" and a["policy"] != policy:
            continue
        if not like(a["path"], file) or not like(a["process"], process):
            continue
        if a["user"] is not None and not like(a["user"], user):
            continue
        return a["rule_id"], a["child_rule_id"], a["name"]
    return None, None, None
