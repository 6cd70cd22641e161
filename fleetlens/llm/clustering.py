"""K-means over integer vectors, computed by Spark's own expressions.

Components are scaled to integers, so sums and distances are exact and reruns agree. Every
round is one aggregate over the stored vectors: ``zip_with`` and ``aggregate`` give the squared
distance to each centroid, the smallest pair of distance and number names the cluster, and
column sums per cluster move the centroids. The driver sees one row of sums per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.numbering import stored

#: Scaled components must stay below this, so that squared distances over thousands of components fit 64 bits.
LARGEST = 1 << 24


def _scaled(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))  # NaN counts as larger
    too_large = F.raise_error(F.lit(f"a component times {scale} exceeds {LARGEST}"))
    return (vectors.where((F.size(x) == dimensions) & usable)
            .select(F.col(id_col).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("x"))
            .withColumn("x", F.when(F.forall("x", lambda v: F.abs(v) <= LARGEST), F.col("x")).otherwise(too_large)))


def _literal(values: list) -> str:
    """A constant array of integers, or of such arrays."""
    return f"array({', '.join(_literal(v) if isinstance(v, list) else f'{v}L' for v in values)})"


def _nearest(centroids: list[list[int]]) -> Column:
    """The smallest (distance, cluster) of the vector ``x``."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("x", F.expr(_literal(centroid)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids))))


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
              seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    Vectors of another length than ``dimensions``, or with a null, NaN or infinite component, are
    left out. A component counts as floor(``scale`` * component); one beyond ``LARGEST`` is an error.
    The first centroids are the vectors whose ids have the smallest SHA-256 together with ``seed``;
    rows without an id come last there. Fewer vectors than ``clusters`` start fewer clusters. Ties go
    to the smaller cluster; a cluster without vectors keeps its centroid. Rows that repeat an id are
    vectors of their own. An empty table gives no rows. Other columns are ignored.
    """
    points = stored(_scaled(vectors, id_col, vector_col, dimensions, scale), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [row["x"] for row in points.orderBy(digest.asc_nulls_last(), "x").limit(clusters).collect()]
    if not centroids:
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                                 "x AS centroid")
    for _ in range(rounds):
        sums = (points.select("x", _nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster")
                .agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(dimensions))))
        for cluster, count, *totals in sums.collect():
            centroids[cluster] = [total // count for total in totals]
    placed = stored(points.select("vec_id", _nearest(centroids).alias("at"))
                    .select("vec_id", "at.cluster", "at.distance"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())

    def by_cluster(values: list) -> Column:
        return F.get(F.expr(_literal(values)), F.col("cluster"))

    return placed.select("vec_id", "cluster", "distance",
                         by_cluster([inertia.get(i, 0) for i in range(len(centroids))]).alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
                         by_cluster(centroids).alias("centroid"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with a digest of each vector's centroid."""
    found = clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
