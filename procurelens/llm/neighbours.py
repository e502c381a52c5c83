"""Approximate nearest neighbours by forests of random-projection trees.

The rows are dealt into blocks of bounded size. Each block has a forest over all of its rows. A query walks all trees of a
forest through one priority queue, nearest cells first, until it has gathered enough rows; their inner products are then
taken exactly. The best rows of all blocks are merged. Equal vectors are searched once, as rows and as queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.storage import open_file, saved
from procurelens.sources.tables import read_table

#: Distinct vectors in a block, and queries that a task holds at a time.
BLOCK_ROWS, QUERY_ROWS = 8192, 2048


class Forest:
    """Trees over the rows of ``vectors``. Each split halves its rows by the projection on the difference of two of them."""

    def __init__(self, vectors: np.ndarray, trees: int = 4, leaf_rows: int = 32, seed: int = 11):
        self.directions: list[np.ndarray] = []
        self.middles: list[float] = []
        self.children: list[tuple[int, int]] = []  # at least 0: a split; below: the leaf ~child
        self.leaves: list[np.ndarray] = []
        self.vectors, self.leaf_rows, self.draw = vectors, leaf_rows, np.random.default_rng(seed)
        self.roots = [self._grow(np.arange(len(vectors))) for _ in range(trees)]
        self.directions_matrix = np.array(self.directions).reshape(len(self.directions), vectors.shape[1]).T

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) <= self.leaf_rows:
            self.leaves.append(rows)
            return ~(len(self.leaves) - 1)
        one, other = self.vectors[self.draw.choice(rows, 2, replace=False)]
        way = (one - other) / np.linalg.norm(one - other)
        places = self.vectors[rows] @ way
        order, half, node = np.argsort(places, kind="stable"), len(rows) // 2, len(self.middles)
        self.directions.append(way)
        self.middles.append(float(places[order[half - 1 : half + 1]].mean()))
        self.children.append((0, 0))
        self.children[node] = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def candidates(self, queries: np.ndarray, share: float) -> Iterator[np.ndarray]:
        """For each query the rows of the leaves it comes to first, until they are ``share`` of all rows.

        One queue holds the open branches of all trees. A branch's distance is the sum of the squared distances to the splits
        on whose far side it lies. Rows found in several trees count each time.
        """
        margins = (queries @ self.directions_matrix - np.array(self.middles)).tolist()
        enough = share * len(self.vectors)
        for margin in margins:
            queue, found, gathered = [(0.0, root) for root in self.roots], [], 0
            heapq.heapify(queue)
            while queue and gathered < enough:
                distance, node = heapq.heappop(queue)
                while node >= 0:
                    side = margin[node]
                    near, far = self.children[node][:: 1 if side < 0 else -1]
                    heapq.heappush(queue, (distance + side * side, far))
                    node = near
                found.append(self.leaves[~node])
                gathered += len(found[-1])
            seen = np.zeros(len(self.vectors), bool)
            seen[np.concatenate(found)] = True
            yield np.flatnonzero(seen)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared: see ``nearest``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.filter(F.size("embedding") == (length[0] if length else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 1.3, trees: int = 4) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest inner products found for each query, own id excluded.

    Both tables have ``vec_id`` and ``embedding``. ``share`` is how many rows a query gathers over all trees, in parts of all
    rows; more finds more. Ties go to the smaller ``vec_id``. Rows take no part when the id or vector is null, when the
    vector is zero, holds a null or non-finite component, or is not of the most common length. Repeated rows count once.
    Other columns are not read.
    """
    spark, vectors, queries = vectors.sparkSession, usable(vectors), usable(queries)
    # of equal vectors, only the k + 1 smallest ids can be among the k nearest of any query
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = vectors.distinct().withColumn("copy", copy).filter(F.col("copy") <= k + 1)
    rows = saved(rows.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    asked = saved(queries.groupBy("embedding").agg(F.min("vec_id").alias("asked")), "distinct_queries")
    members = queries.distinct().join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    files = asked.inputFiles()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        block = pa.Table.from_batches(batches)
        matrix, ids = _matrix(block.column("embedding")), block.column("ids").to_pylist()
        least = np.array([x[0] for x in ids])
        forest = Forest(matrix, trees)
        for file in files:
            for batch in pq.ParquetFile(open_file(file)).iter_batches(QUERY_ROWS):
                asked, sought, out = batch.column("asked").to_pylist(), _matrix(batch.column("embedding")), []
                for name, query, found in zip(asked, sought, forest.candidates(sought, share)):
                    scores = matrix[found] @ query
                    if len(found) > k + 1:  # all that tie with the last place stay
                        kept = scores >= np.partition(scores, -k - 1)[-k - 1]
                        found, scores = found[kept], scores[kept]
                    best = np.lexsort((least[found], -scores))[: k + 1]
                    pairs = sorted((-scores[i], x) for i in best.tolist() for x in ids[found[i]])[: k + 1]
                    out += [(name, x, -score) for score, x in pairs]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))], ["asked", "vec_id", "score"])

    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    found = rows.repartition(blocks, F.xxhash64("embedding")).mapInArrow(of, "asked long, vec_id long, score double")
    order = [F.desc("score"), "vec_id"]
    top = F.row_number().over(Window.partitionBy("asked").orderBy(*order))
    best = found.withColumn("place", top).filter(F.col("place") <= k + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    mine = members.join(best, "asked").filter("vec_id != query_id").withColumn("rank", rank)
    return mine.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
