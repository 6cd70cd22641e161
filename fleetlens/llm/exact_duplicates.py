"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after deleting white space. The index holds one
entry per distinct text: its hash key, SHA-256, number of copies and the row to keep.

- Copies are combined before the shuffle, and the grouping key holds the text itself, so
  texts are compared byte by byte; different texts with the same key stay separate entries
  of one chain.
- Entries go to buckets by the leading bits of their key. While a bucket is overfull, the
  directory doubles; each bucket then takes the fewest bits with which it fits.
- Tasks own ranges of keys and write whole stretches of buckets, sorted by key. Later
  documents are looked up by key against the same files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.numbering import stored
from fleetlens.session import work_dir

#: Entries that a bucket may hold; about 20 MB of files.
CAPACITY = 200_000
WHITESPACE = " \t\n\x0b\x0c\r"

EXACT_DUPLICATES_SQL = r"""
WITH prepared AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM prepared
WINDOW w AS (PARTITION BY body ORDER BY points DESC, doc_id)
"""


def _prepared(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITESPACE, text)
    return (docs.select(F.col(id_col).alias("id"), F.length(text).alias("points"), body.alias("body"), *more)
            .withColumn("key", F.xxhash64("body")))


def _prefix(bits: Column | int) -> Column:
    """The leading ``bits`` of the key; no bits give 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("key"), (F.lit(64) - bits).cast("int")))


def _directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """(cell, depth) for every used combination of leading bits, and how many bits that takes.

    Entries of one key can't be told apart by bits, so buckets are measured in distinct keys.
    """
    keys = entries.select("key").distinct()
    bits = 0
    while True:
        cells = keys.groupBy(_prefix(bits).alias("cell")).count()
        if bits == 63 or cells.where(F.col("count") > capacity).isEmpty():
            break
        bits += 1
    cells = stored(cells, "directory")
    shorter = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    shorter = shorter.withColumn("part", F.call_function("shiftrightunsigned", "cell", F.lit(bits) - F.col("depth")))
    fits = (shorter.groupBy("depth", "part").agg(F.sum("count").alias("held"))
            .where((F.col("held") <= capacity) | (F.col("depth") == bits)))
    return shorter.join(fits, ["depth", "part"]).groupBy("cell").agg(F.min("depth").alias("depth")), bits


def build_index(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Writes the index of ``docs`` to shared files and returns it.

    Columns: key, text_sha256, group_size, keep_id, bucket. Of equal texts, the row with
    the most code points is kept, then the one with the smallest id.
    """
    distinct = (_prepared(docs, id_col, text_col).groupBy("key", "body", "points")
                .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
                .select("key", F.sha2("body", 256).alias("text_sha256"), "points", "copies", "id"))
    entries = stored(distinct.groupBy("key", "text_sha256")
                     .agg(F.sum("copies").alias("group_size"), F.max_by("id", F.struct(F.col("id").isNotNull(), "points")).alias("keep_id")),
                     "entries")
    depths, bits = _directory(entries, capacity)
    path = work_dir(docs.sparkSession, f"text-index-{uuid.uuid4().hex}")
    (entries.withColumn("cell", _prefix(bits)).join(depths, "cell")
     .withColumn("bucket", F.concat_ws("-", "depth", F.lpad(F.hex(_prefix(F.col("depth"))), 16, "0")))
     .drop("cell", "depth").repartitionByRange("key").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(path))
    return docs.sparkSession.read.schema(entries.schema.add("bucket", "string")).parquet(path)


def look_up(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with the index entry of its text; nulls where the text is new."""
    rows = _prepared(docs, id_col, text_col).select(
        F.col("id").alias("doc_id"), "key", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(index, ["key", "text_sha256"], "left")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    A null text counts as empty, and all empty texts are equal. Rows without an id are
    counted but give way to rows with one; where no row of a group has an id, ``keep_id`` is
    null and all of them are kept. Rows that repeat both id and text are kept together.
    Texts count whole, however long. An empty table gives no rows. Other columns are ignored.
    """
    return look_up(docs, build_index(docs, capacity, id_col, text_col), id_col, text_col)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: the one that :func:`exact_duplicates` keeps.

    Where several rows share that id and text, or no row of a text has an id, any one of them stays.
    """
    index = build_index(docs, CAPACITY, id_col, text_col).select(
        F.col("key").alias("own_key"), F.col("text_sha256").alias("own_text"), "keep_id")
    rows = _prepared(docs.withColumn("_row", F.struct("*")), id_col, text_col, "_row").select(
        "_row", "id", "key", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(index, (F.col("key") == F.col("own_key")) & (F.col("text_sha256") == F.col("own_text")))
            .where(F.col("id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["key", "text_sha256"]).select("_row.*"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Names, for every document, the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
