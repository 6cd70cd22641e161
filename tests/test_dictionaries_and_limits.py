"""Dictionary pruning, first rows by refined counts, and text tables written in parts."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import orphans
from fleetlens.sinks.fixed_width import export_fixed_width
from fleetlens.sources.catalog import Catalog

AS_OF = dt.datetime(2024, 1, 31)


def test_pruned_dictionaries_hold_what_kept_rows_refer_to(spark, sf001, tmp_path):
    t = Catalog(spark, sf001)
    found = {r.dictionary: r for r in orphans.dictionary_prune(t, AS_OF, str(tmp_path)).collect()}
    assert {r.dictionary: r for r in orphans.dictionary_prune(t, AS_OF, str(tmp_path)).collect()} == found
    assert found["pathnames"].rows_removed > orphans.orphan_pathnames(t).count()
    for name, key in (("pathnames", "pathname_id"), ("filenames", "filename_id")):
        used = set()
        for table in ("antibodies", "antibody_instances", "antibody_instances_deleted", "antibody_instance_groups", "agent_events"):
            kept = spark.read.parquet(f"{tmp_path}/{table}").where("action = 'KEEP'")
            for column in {key, f"process_{key}"} & set(kept.columns):
                used |= {r[0] for r in kept.select(column).distinct().collect()}
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert {r[key]: r.action for r in after.collect()} == {
            r[key]: "KEEP" if r[key] in used else "DELETE" for r in t.table(name).collect()}
        assert t.table(name).exceptAll(after.drop("action")).isEmpty()
        assert found[name].rows_removed == after.where("action = 'DELETE'").count()


def test_ids_in_use_of_any_size_and_sign(spark):
    used = spark.createDataFrame([(i,) for i in (0, 63, 64, -1, 2**40, None, 63)], "pathname_id long")
    t = Catalog(spark, "none").with_table("one", used)
    bits = orphans.used_entries(t, ("pathnames",), ("one",))
    entries = spark.createDataFrame([(i,) for i in (0, 1, 62, 63, 64, -1, -2, -64, 2**40, 2**40 + 1, None)], "e long")
    marked = orphans.with_use(entries, F.lit("pathnames"), "e", bits).where("in_use").collect()
    assert sorted(r.e for r in marked) == [-1, 0, 63, 64, 2**40]


def test_events_are_scanned_once_for_both_dictionaries(spark, sf001):
    plan = orphans.orphan_counts(Catalog(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "agent_events.parquet" in line]
    assert len(scans) == 1


def test_text_table_in_parts_reads_in_order(spark, tmp_path):
    export_fixed_width(spark.range(1_000_000), f"{tmp_path}/t", [F.desc("id")])
    parts = sorted(glob.glob(f"{tmp_path}/t/part-*"))
    lines = [line.rstrip() for part in parts for line in open(part).read().splitlines()]
    assert len(parts) > 1 and lines == ["id", "------", *map(str, range(999_999, -1, -1))]
