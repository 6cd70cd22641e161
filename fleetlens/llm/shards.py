"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked when they agree in a link column, such as a hash of the text. They start in random
shards. In every round, each group names the shard that holds most of it. A shard takes the groups that name it, the
largest first, as long as they fit whole; the groups it refuses try their luck in shards with room left. Only groups
larger than a shard are split, before the first round. In the end the unlinked documents, and the groups that found no
room, fill the remaining places, so all counts are even.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.numbering import numbered, running_total, stored

SHARDS, ROUNDS = 40, 5


def planned(groups: Sequence[tuple[int, int]], room: list[int]) -> dict[int, list[tuple[int, int]]]:
    """Each group's shards with how many documents go to each; takes the places from ``room``.

    ``groups`` are names and sizes. The largest goes first, to the fullest shard that can hold it. One that fits
    nowhere fills the emptiest shard, and its rest waits its turn.
    """
    waiting, plan = [(-size, name) for name, size in groups], {name: [] for name, _ in groups}
    heapify(waiting)
    while waiting:
        size, name = heappop(waiting)
        fits = [(free, i) for i, free in enumerate(room) if free >= -size]
        free, shard = min(fits) if fits else max((free, -i) for i, free in enumerate(room))
        taken, shard = min(-size, free), abs(shard)
        plan[name].append((shard, taken))
        room[shard] -= taken
        if taken < -size:
            heappush(waiting, (size + taken, name))
    return plan


def _placed(rows: DataFrame, link: str, most: int, room: list[int]) -> DataFrame:
    """Gives the documents of groups larger than a shard their ``shard`` and clears ``link`` where it links nothing.

    There are fewer such groups than shards.
    """
    counts = stored(rows.where(F.col(link).isNotNull() & F.col("shard").isNull()).groupBy(F.col(link).alias("value")).count()
                    .where("count > 1"), "groups")
    large = sorted(tuple(r) for r in counts.where(F.col("count") > most).collect())
    plan, starts = planned(large, room), [0, *accumulate(size for _, size in large)]
    shards = rows.sparkSession.createDataFrame(
        [(name, start, list(accumulate(n for _, n in plan[name])), [i for i, _ in plan[name]])
         for (name, _), start in zip(large, starts)], "value bigint, start bigint, ends array<bigint>, shards array<int>")
    free = F.col("shard").isNull()
    known = rows.join(F.broadcast(shards.select("value")), free & (F.col(link) == F.col("value")), "left")
    # The large groups one after another: a document's place in its group tells its shard.
    lined = numbered(known.where("value IS NOT NULL"), [F.col("value"), F.col("row")], "line").join(F.broadcast(shards), "value")
    place = F.col("line") - F.col("start")
    lined = lined.withColumn("shard", F.get("shards", F.size(F.filter("ends", lambda end: end <= place))))
    others = known.where("value IS NULL").drop("value").join(counts.select("value"), F.col(link) == F.col("value"), "left")
    return lined.select(*rows.columns).union(others.withColumn(link, F.col("value")).select(*rows.columns))


def _per_shard(counts: DataFrame, shards: int) -> list[int]:
    """The second column of ``counts`` by the shard in its first; 0 for shards without a row."""
    found = dict(counts.collect())
    return [found.get(i) or 0 for i in range(shards)]


def _of(values: Sequence[int], shard: str) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard))


def _moved(rows: DataFrame, link: str, places: Sequence[int], turn: int, last: bool) -> DataFrame:
    """One round: groups move to the shard that holds most of them if they fit, or else to one with room.

    In the ``last`` round those that don't fit get no shard. Split groups stay, but count for their other links.
    """
    free = ~F.col("placed") & F.col(link).isNotNull()
    votes = (rows.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("value"), "shard")
             .agg(F.count("*").alias("votes"), F.count_if(free).alias("moving")))
    groups = votes.groupBy("value").agg(F.max_by("shard", F.struct("votes", F.xxhash64("value", "shard"))).alias("wanted"),
                                        F.sum("moving").alias("size")).where("size > 0")
    groups = running_total(groups, [F.col("wanted"), F.desc("size"), F.xxhash64("value")], "size", "before")
    # One row per shard each: what stays there anyway, where its applicants start, and what it takes of them.
    room = [max(0, a - b) for a, b in zip(places, _per_shard(rows.where(~free).groupBy("shard").count(), len(places)))]
    starts = _per_shard(groups.groupBy("wanted").agg(F.min("before")), len(places))
    fits = F.col("before") - _of(starts, "wanted") + F.col("size") <= _of(room, "wanted")
    taken = _per_shard(groups.where(fits).groupBy("wanted").agg(F.sum("size")), len(places))
    left = list(accumulate(a - b for a, b in zip(room, taken)))
    # Refused groups are dealt out in proportion to the room that the others leave.
    drawn = F.pmod(F.xxhash64("value", F.lit(turn)), F.lit(max(1, left[-1])))
    other = F.lit(None) if last else F.least(F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in left]), lambda x: x <= drawn)),
                                             F.lit(len(places) - 1))
    goal = groups.select("value", F.when(fits, F.col("wanted")).otherwise(other.cast("int")).alias("goal"))
    moving = rows.where(free).join(goal, F.col(link) == F.col("value")).withColumn("shard", F.col("goal"))
    return moving.select(*rows.columns).union(rows.where(~free))


def balanced_shards(docs: DataFrame, links: Sequence[str], shards: int = SHARDS, rounds: int = ROUNDS,
                    id_col: str = "doc_id") -> DataFrame:
    """(doc, shard, slot) for every row of ``docs``; ``doc`` holds the row without its link columns.

    Shards are numbered from 0 and their counts differ by one at most; slots count from 0 in each.
    ``links`` are columns of which equal values link documents; null links nothing. Groups larger than
    a shard are split into as few pieces as they need; a group that finds no room in any round may be split too. Repeated
    rows and rows without an id are placed like any other. An empty table gives no rows. Texts play no part here.
    """
    named = [f"link_{i}" for i in range(len(links))]
    values = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")).alias(name) for name, c in zip(named, links)]
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in links]).alias("doc"), *values,
                              F.monotonically_increasing_id().alias("row"), F.lit(None).cast("int").alias("shard")), "unsharded")
    total = rows.count()
    ends = [-(-total * (i + 1) // shards) for i in range(shards)]
    places = [b - a for a, b in zip([0, *ends], ends)]
    room = list(places)
    for link in named:
        rows = stored(_placed(rows, link, max(places), room), "grouped")
    rows = rows.withColumn("group", F.coalesce(*named, F.lit(None).cast("long")))
    linked = rows.where("group IS NOT NULL").withColumn("placed", F.col("shard").isNotNull()).withColumn(
        "shard", F.coalesce("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")))
    for turn in range(rounds):
        for link in named:
            linked = _moved(linked, link, places, turn, turn == rounds - 1 and link == named[-1])
        linked = stored(linked, "moved")

    # Whole numbers per shard: its places, its linked documents, and the places left.
    homeless, linked = linked.where("shard IS NULL"), linked.where("shard IS NOT NULL")
    held = _per_shard(linked.groupBy("shard").count(), shards)
    free = [max(0, a - b) for a, b in zip(places, held)]
    starts, gaps = ([sum(x[:i]) for i in range(shards + 1)] for x in (held, free))

    lined = numbered(linked.select("doc", "row", "group", "shard", "placed"),
                     [F.col("shard"), F.desc("placed"), F.col("group"), F.col("row")], "line")
    lined = lined.withColumn("slot", F.col("line") - _of(starts, "shard"))
    stay = F.col("slot") < _of(places, "shard")
    others = rows.where("group IS NULL").select("doc", "row", "group")
    for more in (homeless, lined.where(~stay)):
        others = others.union(more.select("doc", "row", "group"))
    filled = numbered(others, [F.col("group"), F.col("row")], "line").withColumn(
        "shard", F.size(F.filter(F.array(*[F.lit(g).cast("long") for g in gaps[1:]]), lambda g: g <= F.col("line"))))
    return lined.where(stay).select("doc", "shard", "slot").union(filled.select(
        "doc", "shard", F.col("line") - _of(gaps, "shard") + _of([a - b for a, b in zip(places, free)], "shard")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into 40 shards of equal counts, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"))
    return (balanced_shards(docs, ["same_text"])
            .select("doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
