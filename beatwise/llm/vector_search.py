"""Exact nearest vectors by inner product, with the MaxScore bounds of text search.

The dimensions of a vector take the part of terms, and the vectors of a shard
that of postings. For each query, the extremes of a shard bound what a
dimension can add to a score. Those dimensions whose bounds together stay below
the query's current k-th best score are non-essential: they can't lift a vector
into the result by themselves. All others are traversed for the whole shard,
and the non-essential ones are looked up only for vectors that can still
compete. Each shard gives its k best, which are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SCALE = 64
NEAREST = 20
#: Vectors that one task compares queries with; 64 components of this many take half a GB.
SHARD_ROWS = 1_000_000
#: Queries and vectors compared at once.
QUERY_BLOCK, VECTOR_BLOCK = 512, 2048
#: Pairs whose non-essential dimensions are looked up at once.
PROBED = 1 << 16


def whole_weights(vectors: DataFrame, id_column: str, column: str, scale: int = SCALE) -> DataFrame:
    """(id, weights): each component x as floor(scale * x), without vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    weights = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col(id_column).isNotNull() & finite).select(F.col(id_column).alias("id"), weights.alias("weights"))


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(column), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(row: np.ndarray, place: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each row, equal scores by place; rows stay in order."""
    order = np.lexsort((place, -score, row))
    row, place, score = row[order], place[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], place[rank < k], score[rank < k]


def best_in_shard(queries: np.ndarray, names: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, place, score) of the k best rows of `shard` for each query, without those whose id is the query's name.

    Of equal scores the earlier place wins.
    """
    bounds = np.maximum(queries * shard.max(axis=0), queries * shard.min(axis=0))
    ascending = np.argsort(bounds, axis=1)
    sums = np.cumsum(np.take_along_axis(bounds, ascending, axis=1), axis=1)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least = np.full(len(queries), -np.inf)
    for first in range(0, len(shard), VECTOR_BLOCK):
        block = shard[first:first + VECTOR_BLOCK]
        # The longest run of small bounds that stays below the k-th best score.
        spared = np.logical_and.accumulate(sums < least[:, None], axis=1)
        essential = np.ones(queries.shape, bool)
        np.put_along_axis(essential, ascending, ~spared, axis=1)
        rest = np.where(spared, np.take_along_axis(bounds, ascending, axis=1), 0).sum(axis=1)
        partial = np.where(essential, queries, 0) @ block.T
        # Places ascend, so a later vector with the k-th best score does not enter.
        row, place = np.nonzero(partial + rest[:, None] > least[:, None])
        score = partial[row, place]
        if spared.any():
            others = np.where(essential, 0, queries)
            for i in range(0, len(row), PROBED):
                part = slice(i, i + PROBED)
                score[part] += np.einsum("ij,ij->i", others[row[part]], block[place[part]])
        place = place + first
        competing = (score > least[row]) & (ids[place] != names[row])
        found = _best(*(np.concatenate([a, b[competing]]) for a, b in zip(found, (row, place, score))), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return found


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Vectors of a shard come first, in the order of their ids, then the queries."""
    held: list[pa.RecordBatch] = []
    ids = shard = current = None
    for batch in batches:
        for part in _runs(batch):
            number, is_query = part.column("shard")[0].as_py(), part.column("is_query")[0].as_py()
            if number != current:
                held, shard, current = [], None, number
            if not is_query:
                held.append(part)
                continue
            if shard is None:
                if not held:
                    continue
                ids = np.concatenate([b.column("id").to_numpy() for b in held])
                matrices = [_matrix(b.column("weights")) for b in held]
                width = max(m.shape[1] for m in matrices)
                shard, held = np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]), []
            for first in range(0, part.num_rows, QUERY_BLOCK):
                asked = part.slice(first, QUERY_BLOCK)
                names = asked.column("id").to_numpy()
                queries = _matrix(asked.column("weights"), shard.shape[1])[:, :shard.shape[1]]
                row, place, score = best_in_shard(queries, names, shard, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[row]), pa.array(ids[place]), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold one shard's vectors or one shard's queries."""
    if batch.num_rows:
        kind = batch.column("shard").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query.

    Both tables have (id, weights), with whole numbers as weights; scores are
    exact up to 2 to the power of 53. Ranks begin at 1, and equal scores are
    ranked by id. A vector with the query's own id is no match for it; with
    fewer others than k, all are returned. Ids should be unique: a vector whose
    id repeats is compared once per row. Missing components at the end of
    shorter vectors count as 0. Empty tables give an empty result.

    Every query visits every shard once, and only k rows per query leave a shard.
    """
    spark = vectors.sparkSession
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(vectors.count() / SHARD_ROWS))
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", "weights")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "weights")
    found = (
        dealt.unionAll(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "is_query", "id")
        .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one (ids divisible by 20)."""
    vectors = whole_weights(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter(F.col("id") % 20 == 0))


#: The same matches in DuckDB SQL, comparing every query with every vector.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS w
  FROM embeddings
  WHERE len(embedding) = len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id AS vec_id,
         CAST(list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""
