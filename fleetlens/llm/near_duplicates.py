"""Near-duplicate documents by MinHash banding, checked on their full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold; a group is what links connect.

1. Every document gets the minima of ``BANDS * ROWS`` universal hash functions over its
   shingles. Documents with equal sets are one node from here on.
2. Nodes that agree on all minima of a band share a bucket. At a similarity of 0.8 a pair
   shares none of the 40 buckets with a probability of 6 in a million.
3. In each bucket all nodes are first held against its smallest node only. The minima
   estimate the similarity; pairs that are not far below the threshold are confirmed on
   their full sets. This joins large groups at a cost that grows with their size, not its square.
4. What is left are pairs in a shared bucket whose nodes are not yet connected. Nodes that
   such buckets chain together are described by how their sets differ from one of them, the
   pivot. Two nodes can only be linked without both being linked to the pivot if they differ
   from it in the same places (see :func:`fleetlens.llm.prefixes.links_apart`). Such pairs are
   confirmed on their differences alone, so every text is read once here; no link is lost.
5. Components of the confirmed links by alternating large-star and small-star.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.prefixes import links_apart
from fleetlens.llm.text import mixed, shingles, words_of
from fleetlens.operators.numbering import stored
from fleetlens.session import with_small_batches

BANDS, ROWS = 40, 6
#: Pairs whose estimate lies further below the threshold are not confirmed: five standard errors.
MARGIN = 0.13

_RNG = np.random.default_rng(77)
_FACTOR = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSET = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_ROW_FACTOR = _RNG.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_SALT = _RNG.integers(1, 1 << 63, BANDS, dtype=np.uint64)

SKETCH = "id bigint, n_shingles bigint, set_hash binary, minima binary, buckets array<bigint>"


def minima_of(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    low = items.astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(out, (low[i: i + 512, None] * _FACTOR + _OFFSET).min(axis=0), out=out)
    return out


def buckets_of(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, ROWS).astype(np.uint64)
    return mixed((rows * _ROW_FACTOR).sum(axis=1, dtype=np.uint64) ^ _BAND_SALT).view(np.int64)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.binary()),
                            ("minima", pa.binary()), ("buckets", pa.list_(pa.int64()))])
        for batch in batches:
            sizes, hashes, minima, buckets = [], [], [], []
            for words in words_of(batch.column(1).to_pylist()):
                items = shingles(words, width)
                sizes.append(len(items))
                low = minima_of(items)
                hashes.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                minima.append(low.astype(np.uint8).tobytes())
                buckets.append(buckets_of(low))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, f.type) for x, f in
                                    zip((sizes, hashes, minima, buckets), list(schema)[1:]))], schema=schema)
    return run


def _differences(width: int):
    """From (node, component, pivot, text, pivot_text), the sizes of both sets and the shingles that only one of them has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(words_of(batch.column(i).to_pylist()) for i in (3, 4)))
            sets = [(shingles(own, width), shingles(pivot, width)) for own, pivot in texts]
            apart = [np.setxor1d(own, pivot, assume_unique=True).view(np.int64) for own, pivot in sets]
            sizes = (pa.array([len(pair[i]) for pair in sets], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *sizes, pa.array(apart, pa.list_(pa.int64()))],
                                             names=["node", "component", "pivot", "n", "n_pivot", "items"])
    return run


DIFFERENCES = "node bigint, component bigint, pivot bigint, n bigint, n_pivot bigint, items array<bigint>"


def _share_equal(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal minima; only their low bytes are kept, which agree by chance once in 256."""
    if not len(a):
        return pd.Series([], dtype="float64")
    one, two = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(a), -1) for x in (a, b))
    return pd.Series(((one == two).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def _linked(width: int, percent: int):
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(words_of(a), words_of(b)):
            x, y = shingles(x, width), shingles(y, width)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out, dtype="bool")
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own included, and
    ``kept`` says that it is the row's own. Texts that are null or without words link
    with nothing; shorter texts than ``width`` words are one shingle. A row without an id
    stays by itself: its component is null and it is kept. Rows that repeat an id are one
    document for the links and stay as many rows. Other columns are ignored.
    """
    texts = with_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(width), SKETCH), "sketches")
    classes = (sketches.where("n_shingles > 0 AND id IS NOT NULL")
               .groupBy("set_hash").agg(F.min("id").alias("node")))
    nodes = stored(sketches.join(classes.select(F.col("node").alias("id"), "set_hash"), ["id", "set_hash"])
                   .dropDuplicates(["id", "set_hash"]).select("id", "minima", "buckets"), "nodes")

    members = nodes.select(F.col("id").alias("node"), F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = stored(members.join(hubs.drop("last"), "bucket"), "buckets")
    candidates = shared.select(F.col("node").alias("id")).distinct()
    candidate_texts = stored(texts.join(candidates, "id", "left_semi"), "candidates")

    estimate = F.pandas_udf(_share_equal, "double")
    linked = F.pandas_udf(_linked(width, percent), "boolean")

    def estimated(pairs: DataFrame) -> DataFrame:
        a = nodes.select(F.col("id").alias("a"), F.col("minima").alias("a_minima"))
        b = nodes.select(F.col("id").alias("b"), F.col("minima").alias("b_minima"))
        return (pairs.join(a, "a").join(b, "b").select("a", "b", estimate("a_minima", "b_minima").alias("estimate"))
                .where(F.col("estimate") >= percent / 100 - MARGIN))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = candidate_texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
        b = candidate_texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
        return stored(pairs.join(a, "a").join(b, "b").where(linked("a_text", "b_text"))
                      .select("a", "b"), "confirmed")

    to_hub = shared.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    nearest = (estimated(to_hub).groupBy("b")
               .agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a")))
    links = confirmed(nearest)
    groups = components(links)

    placed = (shared.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed_buckets = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low < high").select("bucket"))
    chained = placed.where("node <> hub").join(mixed_buckets, "bucket").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    pivots = components(chained).toDF("node", "pivot")
    members = (pivots.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "pivot")
               .join(candidate_texts.withColumnRenamed("id", "node"), "node")
               .join(candidate_texts.toDF("pivot", "pivot_text"), "pivot")
               .select("node", "component", "pivot", "text", "pivot_text"))
    apart = stored(members.mapInArrow(_differences(width), DIFFERENCES).dropDuplicates(["node"]), "apart")
    groups = components(groups.toDF("a", "b").union(links_apart(apart, percent)))

    named = classes.join(groups, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose group of near-duplicates has a smaller id."""
    dropped = near_duplicates(docs, width, percent, id_col, text_col).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the documents whose sets of word pairs have a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
