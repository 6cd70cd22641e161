"""Events and file instances stored side by side, so that joining them moves neither.

Reports look up the instance of an event's file on its host, by file, host, name and path. Both tables can be kept as
Spark tables in buckets of these keys: rows that join then lie in buckets of the same number, and the join reads them
bucket by bucket without a shuffle. Spark plans this only if the buckets use all keys of the join, which also spreads files
that occur on every host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.sources.catalog import Catalog

BUCKETED = ("agent_events", "antibody_instances")
KEYS = ("antibody_id", "host_id", "filename_id", "pathname_id")


def store_in_buckets(t: Catalog, database: str, buckets: int) -> Catalog:
    """Writes the events and file instances of ``t`` as bucketed tables of ``database``; see :func:`from_buckets`.

    ``buckets`` is the number of tasks that later join the two: choose it so that a bucket of events (the table's size
    over ``buckets``) fits a task's memory, e.g. 256 MB. The database must exist; tables that are there already are an error.
    """
    for name in BUCKETED:
        # Rows are dealt to tasks by the rule that deals them to buckets, so each bucket is one file.
        t.table(name).repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).saveAsTable(f"{database}.{name}")
    return from_buckets(t, database)


def add_to_buckets(t: Catalog, database: str, name: str, rows: DataFrame) -> None:
    """Appends ``rows``, such as a day of new events, to a bucketed table; every bucket gets one more file."""
    table = f"{database}.{name}"
    buckets = next(int(r.data_type) for r in t.spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r.col_name == "Num Buckets")
    columns = t.spark.table(table).columns
    rows.select(*columns).repartition(buckets, *KEYS).write.insertInto(table)


def from_buckets(t: Catalog, database: str) -> Catalog:
    """``t`` with its events and file instances read from the bucketed tables of ``database``."""
    for name in BUCKETED:
        t = t.with_table(name, t.spark.table(f"{database}.{name}"))
    return t
