"""Keyed event tables with idempotent, restart-safe merges.

A keyed table is a folder of batch partitions (``batch=<id>``). Merging a
batch writes only the rows that are new for their key or an earlier copy
(smaller ``date_created``) than what the table holds; the table's view keeps,
per key, the earliest copy over all batches. Writing a batch overwrites only
its own partition, so re-running a batch id after a stop (or merging the same
rows again under any id) changes nothing. Finished batches are merged into
larger partitions from time to time, so a long-running stream keeps few files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH_COL = "batch"
#: Finished batches that are merged into one partition.
COMPACT_AFTER = 50


def earliest(df: DataFrame, key: str = "event_id", order: str = "date_created") -> DataFrame:
    """One row per ``key``: the one with the smallest ``order``.

    Rows equal in (key, order) are identical copies, so any of them may be
    kept. ``min_by`` over a struct aggregates map-side before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(key).agg(best.alias("_r")).select(key, *[F.col("_r." + c).alias(c) for c in cols])


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and its form there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Every N with a folder ``root/<prefix>N``."""
    fs, p = _folder(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [int(name[len(prefix):]) for name in names if name.startswith(prefix)]


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = _folder(spark, path)
    fs.delete(p, True)


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 key: str = "event_id", order: str = "date_created", compact_after: int = COMPACT_AFTER):
        self.spark, self.root, self.schema, self.key, self.order = spark, root.rstrip("/"), schema, key, order
        self.compact_after = compact_after
        self._made: list[int] = []  # batches whose folders this object made

    def _batches(self) -> list[int]:
        return _numbers(self.spark, self.root, BATCH_COL + "=")

    def _rows(self, *more: StructField) -> DataFrame:
        """All stored rows with their batch."""
        schema = StructType([*self.schema.fields, *more, StructField(BATCH_COL, LongType(), True)])
        if not self._batches():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def stored(self, exclude_batch: int | None = None) -> DataFrame:
        """All stored rows (every copy in every batch), optionally without one batch."""
        df = self._rows()
        if exclude_batch is not None:
            df = df.filter(F.col(BATCH_COL) != exclude_batch)
        return df.drop(BATCH_COL)

    def _held(self, b: DataFrame, batch_id: int) -> DataFrame:
        """Earliest stored copy time of the batch's keys.

        Only the batch's keys are looked up: the stored table is first
        filtered to the batch's key range (a literal range that reaches the
        Parquet scan, so files of other ranges are skipped; event ids grow
        with time, so batches cluster by range), then semi-joined to the keys.
        """
        bounds = b.agg(F.min(self.key).alias("lo"), F.max(self.key).alias("hi")).first()
        stored = self.stored(exclude_batch=batch_id)
        if bounds.lo is None:
            stored = stored.filter(F.lit(False))
        else:
            stored = stored.filter(F.col(self.key).between(F.lit(bounds.lo), F.lit(bounds.hi)))
        return (stored.join(b.select(self.key), self.key, "left_semi")
                .groupBy(self.key).agg(F.min(self.order).alias("_held")))

    def replaced(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """The stored copies that rows of ``fresh`` (not new) now replace."""
        keys = fresh.filter(~F.col("is_new")).select(self.key)
        old = self.stored(exclude_batch=batch_id).join(keys, self.key, "left_semi")
        return earliest(old, self.key, self.order)

    def view(self) -> DataFrame:
        """The table: the earliest stored copy of each key."""
        return earliest(self.stored(), self.key, self.order)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merges ``batch`` as batch ``batch_id``.

        Returns the rows written, with ``is_new`` telling a key new to the
        table from an earlier copy of a key it held. They are read back from
        the table, so the batch is computed once.
        """
        known = batch_id in self._batches()
        b = earliest(batch.select(*self.schema.fieldNames()), self.key, self.order).persist()
        try:
            held = self._held(b, batch_id)
            fresh = (b.join(held, self.key, "left")
                     .filter(F.col("_held").isNull() | (F.col(self.order) < F.col("_held")))
                     .withColumn("is_new", F.col("_held").isNull()).drop("_held"))
            self._write(fresh, batch_id)
        finally:
            b.unpersist()
        if not known and batch_id in self._batches():
            self._made.append(batch_id)
        self._compact(batch_id)
        return self._rows(StructField("is_new", BooleanType())).filter(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.root))

    def _compact(self, last: int) -> None:
        """Merges the finished batches that this object wrote into a partition with a number of its own.

        The ``last`` batch stays apart, as it may be run again. A stop before the old folders are
        gone leaves copies, which the view ignores.
        """
        done = [i for i in self._made if i != last]
        if len(done) < self.compact_after:
            return
        rows = self._rows().filter(F.col(BATCH_COL).isin(done)).drop(BATCH_COL)
        self._write(earliest(rows, self.key, self.order), -time.time_ns())
        for i in done:
            _remove(self.spark, f"{self.root}/{BATCH_COL}={i}")
        self._made = [i for i in self._made if i == last]


class Versions:
    """A table that every batch derives from the version before, as ``root/version=<batch id>``.

    The last two versions stay, so a batch that is run again starts from the same one. Older ones
    are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._made: list[int] = []

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version, or the newest of a batch under ``before``; without one, no rows."""
        found = [i for i in _numbers(self.spark, self.root, "version=") if before is None or i < before]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={max(found)}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        known = batch_id in _numbers(self.spark, self.root, "version=")
        rows.write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")
        if not known:
            self._made.append(batch_id)
        for old in [i for i in self._made if i < batch_id - 1]:
            _remove(self.spark, f"{self.root}/version={old}")
            self._made.remove(old)


class IncrementalCounts:
    """Counts per group over a keyed table, maintained from each batch's changes.

    Per batch: keys new to the table add one to their group; an earlier copy
    of a held key adds one to its group and removes one from the group of
    the copy it replaces. Version ``batch_id`` is the previous version plus
    these deltas, so a re-run batch rewrites its own version identically.
    """

    def __init__(self, spark: SparkSession, root: str, groups, schema: str, count_col: str = "events"):
        self.versions, self.groups, self.count_col = Versions(spark, root, schema), groups, count_col

    def update(self, table: KeyedTable, fresh: DataFrame, batch_id: int) -> None:
        plus = self.groups(fresh.drop("is_new")).withColumn("_d", F.lit(1))
        minus = self.groups(table.replaced(fresh, batch_id)).withColumn("_d", F.lit(-1))
        old = self.versions.read(before=batch_id).withColumnRenamed(self.count_col, "_d")
        delta = old.unionByName(plus).unionByName(minus)
        keys = [c for c in delta.columns if c != "_d"]
        self.versions.write(delta.groupBy(*keys).agg(F.sum("_d").cast("long").alias(self.count_col))
                            .filter(F.col(self.count_col) != 0), batch_id)

    def current(self) -> DataFrame:
        return self.versions.read()
