"""Rule compilation and first-match attribution against a plain-Python model."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlens.plans import rules as RP
from fleetlens.sources.catalog import Catalog
from fleetlens.sources.schemas import CUSTOM_RULES
from tests import rule_model as M
from tests.conftest import duck

AS_OF = dt.datetime(2024, 1, 31)


def test_rank_example(spark):
    rows = [
        (1, 5, "m", None, 17, None, 1, 0, 0, 1, None, "a", "b", "u", None, None, "Allow", None, 1, 2, 3, None),
        (2, 1, "c", None, 17, None, 1, 0, 0, 1, None, None, None, "u", None, None, "Allow", None, None, None, 4,
         None),
    ]
    t = Catalog(spark, "/nonexistent").with_table("custom_rules", spark.createDataFrame(rows, CUSTOM_RULES))
    got = RP.custom_rule_rank(t).collect()
    assert [(r.rule_id, r.child_rule_id, r.rank) for r in got] == [(1, 2, -100200007)]


def test_user_lists(spark):
    base = (1, -1, "m", None, 17, None, 1, 0, 0, 1, None, "c:\\x\\", "=", None, None, None, "Allow", None,
            1, 1, 1, None)
    # Made-up rules: a system-account process with a list that has empty entries, and a NULL list.
    rows = [base,
            (2, 1, "c", None, 17, None, 1, 0, 0, 1, None, None, "=", "||CORP\\a||CORP\\b|", None, None,
             "Allow", None, 1, 1, 1, None),
            (3, 1, "c", None, 17, None, 1, 0, 0, 1, None, None, "x.exe", None, None, None, None, "Ignore",
             1, 1, 1, None),
            (4, 1, "c", None, 17, None, 1, 0, 0, 1, None, None, "x.exe", "|", None, None, None, "Ignore",
             1, 1, 1, None)]
    t = Catalog(spark, "/nonexistent").with_table("custom_rules", spark.createDataFrame(rows, CUSTOM_RULES))
    got = sorted((r.child_rule_id, r.position, r.user, r.process) for r in RP.custom_rule_users(t).collect())
    assert got == [(2, 1, "NT AUTHORITY\\SYSTEM", "%"), (2, 2, "CORP\\b", "%"), (3, 1, None, "x.exe")]


def _rules(folder):
    pdf = duck(folder).execute("SELECT * FROM custom_rules").fetchdf()
    rows = [{k: (None if (v != v) else v) for k, v in r.items()} for r in pdf.to_dict("records")]
    return [{k: (int(v) if isinstance(v, float) else v) for k, v in r.items()} for r in rows]


def test_rule_path_macros_whole_table(spark, sf001):
    t = Catalog(spark, sf001)
    got = {(r.rule_id, r.field): (r.current, r.legacy) for r in RP.rule_path_macros(t).collect()}
    for r in _rules(sf001):
        for field in ("pattern", "procname"):
            assert got[(r["rule_id"], field)] == M.expand(M.wild(r[field])), (r["rule_id"], field)


def test_custom_rule_users_whole_table(spark, sf001):
    t = Catalog(spark, sf001)
    got = sorted((r.rule_id, r.child_rule_id, r.user, r.process) for r in RP.custom_rule_users(t).collect())
    rules = _rules(sf001)
    expected = []
    for m in rules:
        if not (m["enabled"] == 1 and m["hidden"] == 0 and m["deleted"] == 0 and m["rule_type"] == 17
                and m["platform_id"] == 1):
            continue
        for c in rules:
            if c["master_rule_id"] != m["rule_id"] or not (
                    c["exec_action"] in ("Allow", "Allow and Promote")
                    or c["write_action"] in ("Approve", "Approve as Installer", "Ignore")):
                continue
            proc = c["procname"] if c["procname"] is not None else m["procname"]
            users = [None] if c["user_names"] is None else [u for u in c["user_names"].split("|") if u]
            for i, u in enumerate(users):
                if proc == "=":
                    expected.append((m["rule_id"], c["rule_id"], "NT AUTHORITY\\SYSTEM" if i == 0 else u, "%"))
                else:
                    expected.append((m["rule_id"], c["rule_id"], u, proc))
    assert sorted(got, key=str) == sorted(expected, key=str)
