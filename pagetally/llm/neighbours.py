"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by the order of its nearest pivots. Blocks of vectors
keep, for each pivot, the vectors that have it among their nearest, with its
rank. A query reads the files of its own nearest pivots, which gives every
vector's footrule distance (how far the ranks are apart); the nearest share by
footrule is then ranked by true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.tables import kept
from pagetally.sources.tables import read_table

#: Vectors drawn as pivots, by a hash of their id.
PIVOTS = 128
#: Nearest pivots that a vector is filed under.
FILED = 64
#: Of each block, the share that is ranked by true distance, and the least number.
RERANKED = 0.3
LEAST = 512
BLOCK = 4096
QUERIES = 512


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its FILED nearest pivots, nearest first."""
    return np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :FILED]


class PivotFiles:
    """For each pivot, the vectors filed under it and its rank among their pivots."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        order = pivot_order(vectors, pivots)
        self.size = len(vectors)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.vectors, self.ranks = np.divmod(by_pivot, order.shape[1])
        self.bounds = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector from a query's order of pivots; a pivot not filed ranks last."""
        far = len(order)
        total = np.full(self.size, sum(far - rank for rank in range(far)))
        for rank, pivot in enumerate(order):
            found = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.vectors[found]] += np.abs(self.ranks[found] - rank) - (far - rank)
        return total


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, reranked: float = RERANKED) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Queries are the rows whose vec_id is
    divisible by ``every``; all other rows are candidates, and a query is never
    its own neighbour. ``score`` is the Euclidean distance in double precision,
    ties go to the smaller vec_id; there are fewer rows if there are fewer
    candidates. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do those of another length than the pivots.
    Repeated rows are neighbours of their own, but ask once; of different vectors
    with one vec_id, the smallest asks. Other columns are ignored.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null and size(v) > 0")
    usable = usable.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    drawn = [r.v for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    length = len(drawn[0]) if drawn else 0
    pivots = np.array([v for v in drawn if len(v) == length])
    usable = usable.where(F.size("v") == length)

    def packed(rows: DataFrame, size: int, names: tuple[str, str]) -> DataFrame:
        blocks = max(1, -(-rows.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        members = rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "v")).alias("m"))
        return kept(members.select(F.col("m.vec_id").alias(names[0]), F.flatten("m.v").alias(names[1])), "vector-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, queries = (batch[c][i].values.to_numpy() for c in ("ids", "queries"))
                here, asked = (batch[c][i].values.to_numpy().reshape(-1, length) for c in ("vectors", "asked"))
                files, out = PivotFiles(here, pivots), []
                most = min(len(ids), max(int(reranked * len(ids)), LEAST, 4 * k) + 1)
                for query, vector, order in zip(queries, asked, pivot_order(asked, pivots)):
                    near = np.argpartition(files.footrule(order), most - 1)[:most]
                    near = near[ids[near] != query]
                    score = np.sqrt(((here[near] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    out.append((np.full(len(best), query), ids[near][best], score[best]))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    # Blocks of queries against blocks of vectors: a few rows, each holding thousands.
    asking = usable.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("v").alias("v"))
    pairs = packed(usable, BLOCK, ("ids", "vectors")).crossJoin(packed(asking, QUERIES, ("queries", "asked")))
    found = pairs.repartition(F.xxhash64(F.get("ids", F.lit(0)), F.get("queries", F.lit(0)))).mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows for every hundredth vector of the embeddings table."""
    return nearest(read_table(spark, data_dir, "embeddings"))
