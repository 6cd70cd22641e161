"""Mixing sources to target weights by systematic sampling.

Every source gets a target of words. Its documents are lined up by size, each is
expected to appear target / source size times, and those expectations are summed
along the line from a random offset. A document is emitted once for every whole number
that its stretch of the sum crosses. Lining up by size keeps the words taken within
the longest document of the target; of a few random offsets, each source uses the one that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import word_count
from fleetlens.operators.numbering import numbered, stored

WEIGHTS, MOST_COPIES = (5, 2, 1), 3
OFFSETS = 16
#: Expected copies are whole multiples of 1 / UNIT, so their sums are exact.
UNIT = 1 << 24


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, size, first) with the words to take from each as ``target``.

    In the order of ``first``, sources weigh as ``weights`` says, over and over. Together the targets
    make up all sizes. No target exceeds ``most`` times its source's size; the excess is shared out again.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    sources = stored(numbered(sources, [F.col("first")], "place").withColumn("weight", weight), "sources")
    full = float(sources.agg(F.sum("size")).first()[0] or 0)
    per_weight, capped_before = 0.0, -1
    while True:
        capped = F.col("size") * most <= F.col("weight") * per_weight
        at_most, n, rest = sources.agg(
            F.sum(F.when(capped, F.col("size") * most)), F.count_if(capped), F.sum(F.when(~capped, F.col("weight")))).first()
        if n == capped_before or not rest:
            break
        per_weight, capped_before = (full - float(at_most or 0)) / rest, n
    return sources.withColumn("target", F.least(F.col("size") * float(most), F.col("weight") * per_weight))


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 1,
           keep: Sequence[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
           source_col: str = "source") -> DataFrame:
    """(doc, size, source_size, target, copies) for every row of ``docs``.

    ``doc`` holds the row itself, or its columns ``keep``; the id must be among them.

    Sizes are words; null and empty texts have none. Rows without a source form one source, the last in order.
    Repeated rows count each. Reruns give the same copies. An empty table gives no rows.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    rows = docs.select(kept.alias("doc"), F.col(source_col).alias("source"),
                       word_count(text_col).alias("size"), F.monotonically_increasing_id().alias("row"))
    # Spark has no hash of maps; their JSON stands in for them.
    content = [F.to_json(F.struct(f"doc.`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"doc.`{f.name}`")
               for f in rows.schema["doc"].dataType]
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col(f"doc.`{id_col}`"),
             F.xxhash64(*content), F.col("row")]  # the last tells only equal rows apart
    lined = numbered(rows, order, "line").drop("row")
    sources = source_targets(lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("line").alias("first"))
                             .withColumn("size", F.col("source_size")), weights, most)
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    sources = sources.select(F.col("source").alias("name"), "source_size", "target", "first",
                             F.floor(F.coalesce(share, F.lit(0.0)) * UNIT).alias("step"))

    def crossed(offset: Column) -> Column:
        reached = offset + (F.col("line") - F.col("first")) * F.col("step")
        return F.shiftright(reached + F.col("step"), 24) - F.shiftright(reached, 24)

    same = F.col("source").eqNullSafe(F.col("name"))
    drawn = [F.pmod(F.xxhash64("source", F.lit(seed + i)), F.lit(UNIT)) for i in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(crossed(offset) * F.col("size")) - F.first("target")).alias("by"), F.first(offset).alias("offset"))
              for offset in drawn]
    chosen = lined.join(sources, same).groupBy("name").agg(F.least(*missed)["offset"].alias("offset"))
    sources = sources.join(chosen.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
    return (lined.join(stored(sources, "targets"), same)
            .select("doc", "size", "source_size", "target", crossed(F.col("offset")).alias("copies")))


def mixed_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; ``options`` are those of :func:`copies`."""
    taken = copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources weighing 5, 2, 1, ... takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (copies(docs, keep=["doc_id"]).select("doc.doc_id", "size", "source_size", "target",
                                (F.col("copies") * F.col("size")).alias("taken"), "copies"))
