"""Exact nearest neighbours by integer inner product, through global score histograms.

Every query is scored against every vector, but scores never leave their task. Tasks count
them into a histogram per query; the summed histograms show which bin holds the k-th best
score, and that bin is split again until few scores lie above its lower edge. A last pass
keeps the scores from that edge on and breaks ties by the smaller id.

Queries are taken in blocks of a fixed number, so what is sent to the tasks is bounded;
vectors are only scanned, never shuffled.

Defined results: vectors that are null or hold a null take no part; a shorter vector is
read as if it ended in zeros; rows repeating a query's id ask once, with the least vector;
an empty table gives no rows. Scores beyond 64 bits are held at the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm.corpus import staged

BINS = 1024
_CHUNK = 512
_LIMIT = 2 ** 63 - 1


def _matrix(column: pa.ListArray, dimension: int, dtype) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == dimension).all():
        return flat.reshape(-1, dimension).astype(dtype)
    matrix = np.zeros((len(lengths), dimension), dtype=dtype)
    matrix[np.arange(dimension) < lengths[:, None]] = flat
    return matrix


class QueryBlock:
    """A bounded block of queries and, per query, the score range still in question."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest: int):
        self.ids, self.vectors = ids, vectors
        # No score exceeds the sum of absolute components times the largest component.
        bound = int(np.abs(vectors.astype(object)).sum(axis=1).max(initial=0)) * int(largest)
        self.dtype = np.float32 if bound < 2 ** 23 else np.float64 if bound < 2 ** 52 else object
        self.width = np.full(len(ids), 1 << max(0, (2 * bound // BINS).bit_length()), dtype=object)
        self.low = np.full(len(ids), -bound, dtype=object)

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Blocks of (queries, candidate ids, scores), own rows left out as minus infinity."""
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        matrix = _matrix(batch.column(1), self.vectors.shape[1], self.dtype)
        for rows in range(0, len(ids), 4096):
            part = ids[rows:rows + 4096]
            for start in range(0, len(self.ids), _CHUNK):
                chosen = slice(start, min(start + _CHUNK, len(self.ids)))
                scores = self.vectors[chosen].astype(self.dtype) @ matrix[rows:rows + 4096].T
                own = np.searchsorted(self.ids[chosen], part)
                own[own == len(self.ids[chosen])] = 0
                same = np.flatnonzero(self.ids[chosen][own] == part)
                scores[own[same], same] = -np.inf
                yield chosen, part, scores

    def histogram(self, k: int):
        """Task function: (query, bin, count) for the bins that can hold the k-th score."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(self.ids), BINS), dtype=np.int64)
            for batch in batches:
                for chosen, _, scores in self.scores(batch):
                    low = self.low[chosen].astype(self.dtype)[:, None]
                    width = self.width[chosen].astype(self.dtype)[:, None]
                    bins = np.floor((scores - low) / width) if self.dtype is not object else _floor(scores, low, width)
                    bins = np.minimum(bins, BINS - 1)  # scores above the range count as its last bin
                    inside = bins >= 0
                    rows = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)[inside]
                    flat = rows * BINS + bins[inside].astype(np.int64)
                    counts[chosen] += np.bincount(flat, minlength=len(scores) * BINS).reshape(-1, BINS)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, place = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])],
                                             names=["query", "bin", "n"])
        return run

    def best(self, k: int):
        """Task function: each query's k best candidates from the range's lower edge on."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = []
                for chosen, ids, scores in self.scores(batch):
                    low = self.low[chosen].astype(self.dtype)[:, None]
                    query, row = np.nonzero((scores >= low) & (scores > -np.inf))
                    kept.append(_first_k(query + chosen.start, ids[row], scores[query, row], k))
                query, ids, scores = (np.concatenate(parts) for parts in zip(*kept)) if kept else ([], [], [])
                query, ids, scores = _first_k(np.asarray(query, dtype=np.int64), np.asarray(ids),
                                              np.asarray(scores), k)
                exact = [max(-_LIMIT - 1, min(_LIMIT, int(s))) for s in scores]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(self.ids[query], pa.int64()), pa.array(ids, pa.int64()), pa.array(exact, pa.int64())],
                    names=["query_id", "id", "score"])
        return run


def _floor(scores: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    finite = scores > -np.inf
    return np.where(finite, (np.where(finite, scores, low) - low) // width, -1)


def _first_k(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    order = np.lexsort((ids, -scores, query)) if scores.dtype != object else np.array(
        sorted(range(len(ids)), key=lambda i: (query[i], -scores[i], ids[i])), dtype=np.int64)
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], ids[order[first]], scores[order[first]]


def _narrow(vectors: DataFrame, block: QueryBlock, k: int, enough: int) -> None:
    """Raise each query's lower edge until few scores lie above it."""
    while True:
        counts = (vectors.mapInArrow(block.histogram(k), "query long, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        from_top = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        kth = (counts.withColumn("total", F.sum("n").over(from_top)).filter(F.col("total") >= k)
               .groupBy("query").agg(F.max(F.struct("bin", "total")).alias("kth"))
               .select("query", "kth.*").toPandas())
        if kth.empty:
            return
        crowded = False
        for query, place, total in kth.itertuples(index=False):
            block.low[query] += int(place) * block.width[query]
            crowded |= total > enough and block.width[query] > 1
        if not crowded:
            return
        for query in kth["query"]:
            block.width[query] = max(1, block.width[query] // BINS)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block_size: int = 16_384,
                enough: int = 200) -> DataFrame:
    """The ``k`` candidates with the greatest inner product for each query.

    Both tables have an ``id`` and a ``vector`` of integers; a query never finds its own id.
    Returns query_id, rank (from 1), id and score. ``enough`` is how many scores per query
    may be left for the last pass.
    """
    usable = F.col("vector").isNotNull() & F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors = staged(candidates.filter(usable).select(F.col("id").cast("long").alias("id"),
                                                      F.col("vector").cast("array<bigint>").alias("vector")), "vectors")
    asked = staged(queries.filter(usable).groupBy(F.col("id").cast("long").alias("id"))
                   .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector")), "vector-queries")
    shape = vectors.agg(F.max(F.size("vector")).alias("dimension"), F.max(F.array_max(F.transform(
        "vector", lambda x: F.abs(x)))).alias("largest")).first()
    found = []
    last = None
    while shape["dimension"] is not None:
        following = asked if last is None else asked.filter(F.col("id") > last)
        rows = following.orderBy("id").limit(block_size).toArrow().combine_chunks()
        if rows.num_rows == 0:
            break
        column = rows["vector"].chunk(0)
        longest = max(shape["dimension"], int(np.diff(column.offsets.to_numpy()).max()))
        block = QueryBlock(rows["id"].to_numpy(), _matrix(column, longest, np.int64), shape["largest"] or 0)
        last = int(block.ids[-1])
        _narrow(vectors, block, k, enough)
        found.append(staged(vectors.mapInArrow(block.best(k), "query_id long, id long, score long"), "vector-matches"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
