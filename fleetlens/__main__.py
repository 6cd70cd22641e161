"""Command line: run the full report export or one report.

    python -m fleetlens export SOURCE OUT [--as-of "2024-01-31 00:00:00"] [--master local[8]]
    python -m fleetlens show REPORT SOURCE [--as-of ...] [--rows 20]

SOURCE is a folder of <table>.parquet datasets; OUT receives one output per
report. ``show`` prints the first rows of a report by its job name, e.g.
``host_approval_metrics``.
"""

from __future__ import annotations

import argparse

import importlib
import pkgutil

from fleetlens import plans
from fleetlens.plans.clock import AS_OF_KEY, reporting_time
from fleetlens.session import build_session
from fleetlens.sources.catalog import Catalog


def _jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"fleetlens.plans.{mod.name}")
        for name in dir(m):
            if name.endswith("_job") and callable(getattr(m, name)):
                found[name[:-4]] = getattr(m, name)
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="fleetlens")
    sub = ap.add_subparsers(dest="cmd", required=True)
    ex = sub.add_parser("export", help="write every report")
    ex.add_argument("source")
    ex.add_argument("out")
    sh = sub.add_parser("show", help="print one report")
    sh.add_argument("report")
    sh.add_argument("source")
    sh.add_argument("--rows", type=int, default=20)
    for p in (ex, sh):
        p.add_argument("--as-of", default=None)
        p.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set(AS_OF_KEY, args.as_of)
    if args.cmd == "export":
        from fleetlens.plans.exports import report_export

        t = Catalog(spark, args.source)
        status = report_export(t, reporting_time(spark), args.out)
        status.show(100, truncate=False)
        return 0 if status.filter("status = 'failed'").count() == 0 else 1
    jobs = _jobs()
    if args.report not in jobs:
        ap.error(f"unknown report {args.report}; known: {', '.join(sorted(jobs))}")
    jobs[args.report](spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())



