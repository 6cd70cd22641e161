"""Gapless row numbers over any number of partitions, and stored intermediate tables.

A number must not depend on a later scan dividing the rows in the same way. Each
row therefore gets its partition and its place in it while the sorted rows are
written; the numbers follow from the written columns alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import work_dir

#: Removes a job's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IN_PARTITION = (1 << 33) - 1  # monotonically_increasing_id: the low 33 bits count a partition's rows


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of ``df``. Nothing else reads the
    shuffle files behind it, so they go once the table is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by range and stored, each row with its partition and its place there."""
    return stored((df.orderBy(*order) if order else df)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION))),
                  "numbered")


def _starts(sizes: dict[int, int], first: int) -> Column:
    """What all partitions before a row's own add up to."""
    starts, running = [], first
    for part in range(max(sizes, default=0) + 1):
        starts.append(running)
        running += sizes.get(part, 0)
    return F.get(F.from_json(F.lit(str(starts)), "array<bigint>"), F.col("_part"))


def numbered(df: DataFrame, order: list[Column], name: str = "line_no", first: int = 0) -> DataFrame:
    """``df`` with ``name`` = ``first``, ``first`` + 1, ... in ``order``, without a gap.

    Rows are sorted by range, so no task gets more than its share as long as the
    order tells rows apart. The driver sees one count per partition.
    """
    placed = _in_order(df, order)
    counts = dict(placed.groupBy("_part").agg(F.max("_place") + 1).collect())
    return placed.withColumn(name, _starts(counts, first) + F.col("_place")).drop("_part", "_place")


def running_total(df: DataFrame, order: list[Column], size: str, name: str) -> DataFrame:
    """``df`` with ``name`` = the sum of ``size`` over all rows before it in ``order``.

    Works by ranges like :func:`numbered`. ``size`` holds whole numbers without nulls.
    """
    placed = _in_order(df, order)
    sums = dict(placed.groupBy("_part").agg(F.sum(size)).collect())
    earlier = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn(name, _starts(sums, 0) + F.coalesce(F.sum(size).over(earlier), F.lit(0)))
            .drop("_part", "_place"))
