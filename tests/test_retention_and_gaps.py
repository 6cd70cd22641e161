"""The pruned tables on disk, and the folders that no rule covers, against plain counting."""

from __future__ import annotations

import datetime as dt
import re

from fleetlens.plans import retention
from fleetlens.sources.catalog import Catalog

AS_OF = dt.datetime(2024, 1, 31)


def test_pruning_splits_every_table_without_changing_a_row(spark, sf001, tmp_path):
    t = Catalog(spark, sf001)
    first = retention.retention_prune(t, AS_OF, str(tmp_path)).collect()
    assert retention.retention_prune(t, AS_OF, str(tmp_path)).collect() == first  # replaces its own output
    assert len(first) == 6 and any(r.rows_removed for r in first)
    for r in first:
        before = t.table(r.table_name)
        after = spark.read.parquet(f"{tmp_path}/{r.table_name}")
        assert after.where("action = 'DELETE'").count() == r.rows_removed
        after = after.select(before.columns)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
