"""Batches of documents of similar length, padded as little as a given number of shapes allows.

Documents in one batch are padded to a common length. Few different lengths keep
compiled kernels reusable, so documents are dealt into buckets, each with one padded
length. Dynamic programming over the histogram of all lengths finds the bucket
boundaries with the least padding; inside a bucket, batches are filled up to a
budget of padded tokens, in an order that mixes sources.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import word_count
from fleetlens.operators.numbering import numbered, stored

BUCKETS, BATCH_TOKENS = 16, 65_536
#: Lengths up to here have a histogram cell of their own; each further doubling has half as many cells.
FINE = 1024


def length_cell(length: Column) -> Column:
    """The histogram cell of a length: its number, rounded up to 1 part in 512 where it is long."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length.cast("double"))) - 9, F.lit(0)))
    return F.when(length <= FINE, length).otherwise((F.ceil(length / step) * step).cast("long"))


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets that minimise the padding in total.

    ``longest`` holds each cell's greatest length in ascending order, ``counts`` its documents.
    """
    n = len(longest)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        new[0] = 0
        for j in range(1, n + 1):  # the tokens themselves are the same for every choice
            padded = cost[:j] + longest[j - 1] * (before[j] - before[:j])
            choice[j] = padded.argmin()
            new[j] = padded[choice[j]]
        cost = new
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if j:
            out.append(int(longest[j - 1]))
            j = int(choice[j])
    return out[::-1]


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """(``keep``, n_tokens, padded_length, batch_id, place) for every row of ``docs``.

    Tokens are words. Batches are numbered from 0 without a gap, and so are the places in each.
    A batch holds at most ``batch_tokens`` padded tokens; a longer document is a batch by
    itself. Null and empty texts have length 0 and go to the shortest bucket. Repeated rows are
    separate members. An empty table gives no rows. The first column of ``keep`` sets the order in a bucket.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
                              word_count(text_col).alias("n_tokens"))
                  .withColumn("row", F.monotonically_increasing_id()), "lengths")
    # At most FINE cells and FINE / 2 for every doubling of the length beyond.
    cells = (rows.groupBy(length_cell(F.col("n_tokens")).alias("cell"))
             .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).orderBy("cell").toPandas())
    longest, counts = cells["longest"].to_numpy(), cells["n"].to_numpy()
    bounds = best_boundaries(longest, counts, buckets) if len(cells) else [0]

    shapes, line, batch = [], 0, 0
    held = np.searchsorted(bounds, longest)
    for i, bound in enumerate(bounds):
        members = int(counts[held == i].sum())
        size = max(1, batch_tokens // max(bound, 1))
        shapes.append((bound, line, batch, size))
        line, batch = line + members, batch + -(-members // size)

    def of_bucket(field: int) -> Column:
        return F.get(F.array(*[F.lit(s[field]).cast("long") for s in shapes]), F.col("bucket"))

    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("n_tokens")))
    rows = rows.withColumn("bucket", bucket).withColumn("mix", F.xxhash64(f"doc.`{keep[0]}`"))
    at = F.col("line") - of_bucket(1)
    return (numbered(rows, [F.col("bucket"), F.col("mix"), F.col("row")], "line")
            .select("doc.*", "n_tokens", of_bucket(0).alias("padded_length"),
                    (of_bucket(2) + F.floor(at / of_bucket(3))).alias("batch_id"), (at % of_bucket(3)).alias("place")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into padded batches of up to 65,536 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
