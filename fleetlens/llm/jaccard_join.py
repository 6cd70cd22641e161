"""Exact join of documents by the Jaccard similarity of their word shingles.

1. Documents with equal sets are one node. A node stays if enough of its lowest shingles occur in
   other sets as well; a link would leave it no fewer. Most documents end here.
2. Long sets are cut by hash into parts of about a hundred shingles. Two linked sets have at least
   one part that reaches the threshold by itself, so parts are joined as if they were small sets.
3. Each part is indexed by its prefix: rare shingles singly, frequent ones in pairs
   (:mod:`fleetlens.llm.prefixes`).
4. In each bucket of the index, nodes are first verified against one of them only. Nodes of a
   bucket that this leaves unconnected are compared by what sets them apart from a common pivot.
   So no step makes all pairs of a group, and no link between different groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.prefixes import links_apart, with_signatures
from fleetlens.llm.text import shingles, words_of
from fleetlens.operators.numbering import stored

#: A set is cut once it has this many shingles; parts then have at least half as many on average.
PART = 128
#: Share of a set's shingles that the first step looks at beyond those that a link may lack.
SAMPLE = 0.1

SETS = "id bigint, n_shingles bigint, node binary, due bigint, sample array<bigint>"
ITEMS = "node binary, items array<bigint>"


def _rows(schema: pa.Schema, *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _node(items: np.ndarray) -> bytes:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _sampled(width: int, percent: int):
    """For every text the size and name of its set, its lowest shingles, and how many of these a linked set must share."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()), ("due", pa.int64()),
                        ("sample", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, due, samples = [], [], [], []
            for words in words_of(batch.column(1).to_pylist()):
                items = shingles(words, width)
                may_lack = len(items) * (100 - percent) // 100
                sample = items[: may_lack + 1 + int(SAMPLE * len(items))].view(np.int64)
                sizes.append(len(items))
                nodes.append(_node(items))
                due.append(len(sample) - may_lack)
                samples.append(sample)
            yield _rows(schema, batch.column(0), sizes, nodes, due, samples)
    return run


def _whole(width: int):
    schema = pa.schema([("node", pa.binary()), ("items", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(words, width) for words in words_of(batch.column(0).to_pylist())]
            yield _rows(schema, [_node(s) for s in sets], [s.view(np.int64) for s in sets])
    return run


def _buckets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, signature) of every part. Sets of similar sizes meet on the level of the smaller one."""
    def level(n: str) -> str:
        return f"if({n} < {PART}, 0, length(conv({n} div {PART}, 10, 2)))"

    n = "size(items)"
    levels = sets.withColumn("level", F.explode(F.expr(
        f"array_distinct(array({level(n)}, {level(f'({n} * {percent} + 99) div 100')}))")))
    # A part and a token of a level go by one number each, which keeps the shuffled rows short.
    names = (levels.select("node", "level", F.explode(F.expr("sequence(0L, shiftleft(1L, level) - 1)")).alias("part"))
             .select("node", F.xxhash64("node", "level", "part").alias("part")))
    cut = (levels.select("node", "level", F.explode("items").alias("token"))
           .select(F.xxhash64("node", "level", F.expr("token & (shiftleft(1L, level) - 1)")).alias("part"),
                   F.xxhash64("level", "token").alias("token")))
    owners = cut.groupBy("token").agg(F.count("*").alias("owners")).where("owners > 1")
    parts = (cut.join(owners, "token", "left").groupBy("part")
             .agg(F.count("*").alias("size"),
                  F.sort_array(F.collect_list(F.when(F.col("owners").isNotNull(), F.struct("owners", "token")))).alias("tokens")))
    needed = f"cast(size * {100 - percent} div 100 + 1 - (size - size(tokens)) AS int)"
    return (with_signatures(parts.select("part", "tokens", F.expr(needed).alias("needed")).where("needed > 0"))
            .join(names, "part").select("node", "signature").distinct())


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their sets of ``width`` words have a Jaccard similarity of at least ``percent`` / 100,
    which must be above a half. ``component_id`` is the smallest id that links reach, the row's own included. Texts that
    are null or without words link with nothing; shorter texts than ``width`` words are one shingle. Texts of any
    length count whole. A row without an id has a null component and links nothing. Rows that repeat an id are one
    document, whatever their texts. An empty table gives no rows. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sampled(width, percent), SETS), "sets")
    linkable = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    first = linkable.groupBy("node").agg(F.min("id").alias("id"))

    # Copies are taken out by their keys, so that the samples themselves need no shuffle.
    copies = linkable.select("id", "node").join(first.withColumnRenamed("id", "first"), "node").where("id > first")
    tokens = (linkable.join(copies, ["id", "node"], "left_anti")
              .select(F.xxhash64("node").alias("key"), F.explode("sample").alias("token")))
    repeated = tokens.groupBy("token").agg(F.count("*").alias("owners")).where("owners > 1").select("token")
    shared = tokens.join(repeated, "token").groupBy("key").agg(F.count("*").alias("shared"))
    sizes = linkable.groupBy("node").agg(F.min("id").alias("id"), F.first("due").alias("due"), F.first("n_shingles").alias("n"))
    own = f"unhex(lpad(hex(greatest(0, due + n * {100 - percent} div 100 - shared)), 8, '0'))"
    likely = stored(sizes.withColumn("key", F.xxhash64("node")).join(shared, "key").where("shared >= due")
                    .select("node", "id", F.expr(own).alias("own")), "likely")
    whole = texts.join(likely.select("id").distinct(), "id", "left_semi").select("text").mapInArrow(_whole(width), ITEMS)
    # From here on a node's name begins with the number of shingles that only it has, so the smallest node of a
    # bucket is the one most like the others. It links most of what can be linked at once.
    sets = stored(whole.join(likely, "node").dropDuplicates(["node"]).select(F.concat("own", "node").alias("node"), "items"), "items")

    members = stored(_buckets(sets, percent), "signatures")
    hubs = members.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = stored(members.join(hubs.drop("last"), "signature"), "buckets")
    nearest = (shared.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("n"))
               .groupBy("node").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")))
    both = F.size(F.array_intersect("l.items", "r.items"))
    verified = (nearest.join(sets.alias("l"), "node").join(sets.alias("r"), F.expr("hub = r.node"))
                .where(100 * both >= percent * (F.size("l.items") + F.size("r.items") - both))
                .select(F.col("hub").alias("a"), nearest["node"].alias("b")))
    groups = components(verified)

    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("signature"))
    pivots = components(placed.where("node <> hub").join(unsettled, "signature")
                        .select(F.col("hub").alias("a"), F.col("node").alias("b"))).toDF("node", "pivot")
    apart = (pivots.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(sets, "node").join(sets.toDF("pivot", "pivot_items"), "pivot")
             .select("node", "component", "pivot", F.size("items").alias("n"), F.size("pivot_items").alias("n_pivot"),
                     F.concat(F.array_except("items", "pivot_items"), F.array_except("pivot_items", "items")).alias("items")))
    one_id = linkable.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("id", "a")
    same_id = linkable.join(one_id, "id").select("a", F.col("node").alias("b"))
    links = groups.toDF("a", "b").union(links_apart(stored(apart, "apart"), percent))
    groups = components(links.select(F.expr("substring(a, 5)").alias("a"), F.expr("substring(b, 5)").alias("b")).union(same_id))

    named = first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "node").join(named, "node", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id")))


def jaccard_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the documents whose sets of five-word shingles have a similarity of 0.8 or more."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))
