"""Prefixes of token sets: single rare tokens and pairs of frequent ones that similar sets must share.

Tokens are ordered from rare to frequent. A set that may miss ``m`` of its tokens in another set
shares one of its first ``m + 1``. Frequent tokens would bring very many sets together, so they
only count in pairs, and the prefix is extended by one token to make up for it: if two sets share
no rare token of the prefix and at most one frequent token, they miss more than ``m``.

Where many sets are nearly alike, :func:`links_apart` applies the same prefixes to what sets them
apart from one of them, the pivot, since all their common tokens say nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.numbering import stored

#: Tokens in more sets than this count as frequent.
RARE = 16


def with_signatures(sets: DataFrame) -> DataFrame:
    """A row (signature, left) for each signature of a set, beside its other columns.

    ``sets`` has ``tokens``, a sorted array of (owners, token), and ``needed``, the length of the prefix without
    its extension. ``left`` counts the tokens from the signature's first on. Where there is only one frequent
    token for a pair, it counts alone.
    """
    alone = "t -> struct(xxhash64(t.token) AS signature, t.left AS left)"
    return (sets
            .withColumn("placed", F.expr("transform(tokens, (t, i) -> struct(t.owners, t.token, size(tokens) - i AS left))"))
            .withColumn("rare", F.expr(f"slice(filter(placed, t -> t.owners <= {RARE}), 1, greatest(needed, 0))"))
            .withColumn("due", F.expr("if(needed > size(rare), needed - size(rare) + 1, 0)"))
            .withColumn("frequent", F.expr(f"slice(filter(placed, t -> t.owners > {RARE}), 1, due)"))
            .withColumn("pairs", F.expr("""flatten(transform(frequent, (t, i) -> transform(slice(frequent, i + 2, size(frequent)),
                u -> struct(xxhash64(t.token, u.token) AS signature, t.left AS left))))"""))
            .withColumn("s", F.explode(F.expr(f"""concat(transform(rare, {alone}), pairs,
                transform(filter(frequent, t -> size(frequent) = 1), {alone}))""")))
            .select("*", "s.signature", "s.left").drop("tokens", "needed", "placed", "rare", "due", "frequent", "pairs", "s"))


def described(apart: DataFrame, percent: int) -> DataFrame:
    """``apart`` with the number of differences, whether the node is linked to its pivot, and ``least``.

    With c = (100 - percent) / (100 + percent), sets of x and y tokens are linked if they differ in at most
    c * (x + y). Sets that differ from the pivot in dx and dy tokens, s of them the same, differ from each other in
    dx + dy - 2 * s. So a link needs s >= (dx + dy - c * (x + y)) / 2, which is above 0 unless both are linked to
    the pivot; ``least`` is the smallest such s over all partners.
    """
    c = (100 - percent) / (100 + percent)
    linked = F.col("size") * (100 + percent) <= (F.col("n") + F.col("n_pivot")) * (100 - percent)
    least = F.when(linked, (F.col("size") + c * (F.col("n_pivot") - F.col("n"))) / 2).otherwise(
        (F.col("size") - c * (F.col("n") + F.col("n_pivot"))) / (1 + c))
    return (apart.withColumn("size", F.size("items")).withColumn("linked", linked)
            .withColumn("least", F.greatest(F.lit(1), F.ceil(least - 1e-6)).cast("int")))


def pairs_apart(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of :func:`described` nodes of different components that share enough prefix tokens to be linked.

    Where ``least`` is 1, all tokens count singly; links that need more are found by pairs of frequent tokens.
    """
    tokens = nodes.select("pivot", "node", F.explode("items").alias("token"))
    owners = tokens.groupBy("pivot", "token").agg(F.count("*").alias("owners")).where("owners > 1")
    listed = (tokens.join(owners, ["pivot", "token"]).groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("owners", "token"))).alias("tokens")))
    known = (nodes.drop("items").join(listed, "node")
             .select("node", "component", "pivot", "n", "size", "linked", "least", "tokens",
                     F.expr("size - greatest(least, 2) + 1 - (size - size(tokens))").alias("needed")))
    singly = (known.where("least = 1").drop("needed", "least")
              .select("*", F.posexplode("tokens").alias("at", "t"))
              .withColumn("signature", F.xxhash64("t.token", F.lit("single"))).withColumn("left", F.expr("size(tokens) - at"))
              .drop("tokens", "at", "t"))
    members = stored(singly.union(with_signatures(known.drop("least"))), "prefixes")
    possible = F.expr(f"""l.pivot = r.pivot AND l.signature = r.signature AND l.component < r.component
        AND NOT (l.linked AND r.linked)
        AND (l.size + r.size - 2 * least(l.left, r.left)) * {100 + percent} <= (l.n + r.n) * {100 - percent}""")
    return (members.alias("l").join(members.alias("r"), possible)
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct())


def links_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of different components that have the same pivot, and from nodes to their pivot.

    ``apart`` has (node, component, pivot, n, n_pivot, items), one row per node: the sizes of the node's and the
    pivot's set, and the tokens that only one of both has.
    """
    nodes = described(apart, percent)
    sets = nodes.select("node", "n", "size", "items")
    near = F.expr(f"(l.size + r.size - 2 * size(array_intersect(l.items, r.items))) * {100 + percent} <= (l.n + r.n) * {100 - percent}")
    links = (pairs_apart(nodes, percent).join(sets.alias("l"), F.expr("a = l.node")).join(sets.alias("r"), F.expr("b = r.node"))
             .where(near).select("a", "b"))
    return nodes.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(links)
