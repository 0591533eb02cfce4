"""Approximate nearest neighbours with a permutation index.

Every vector is described by its POSTED nearest of PIVOTS pivots, in order of their
distance.  The index holds blocks of vectors with inverted files: for each pivot, the
vectors that list it and the place at which they do.  A query adds up, over the pivots
that it lists too, how close the places are, which ranks the vectors of a block by
footrule distance.  The nearest SHARE of a block, with all ties, is compared exactly.

Pivots are a bounded sample of the vectors; all vectors are indexed.  Queries are
broadcast at most QUERIES at a time.

Vectors that are NULL or zero, that hold NULL or non-finite components, or that
have another length than the pivots take no part.  Equal vectors are neighbours at
distance zero; rows that share the query's id are not its neighbours.  An empty
table has no neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import in_python, store

PIVOTS, POSTED = 256, 64
#: Part of a block that is compared exactly, and the least number of its vectors.
SHARE, LEAST = 0.1, 200
BLOCK, QUERIES = 16_384, 8_192

_INDEX = "ids binary, vectors binary, starts binary, posted binary, places binary"


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(values, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), values.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to PIVOTS different vectors, chosen by the hash of their ids from four times as many rows."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).collect()
    rows = list(dict.fromkeys(tuple(r.vector) for r in sample))
    return np.array([r for r in rows if len(r) == len(rows[0])][:PIVOTS])


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    far = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :POSTED]


def _indexed(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = _matrix(part.column(1), pivots.shape[1])
                listed = _nearest_pivots(vectors, pivots)
                order = np.argsort(listed.reshape(-1), kind="stable")
                starts = np.searchsorted(listed.reshape(-1)[order], np.arange(len(pivots) + 1))
                columns = (part.column(0).to_numpy(), vectors, starts.astype(np.int64),
                           (order // listed.shape[1]).astype(np.int32), (order % listed.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                                 [c.split()[0] for c in _INDEX.split(", ")])
    return rows


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Inverted files over all rows of ``usable`` vectors, written to shared storage, a block a row."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    fitting = vectors.where(F.size("vector") == pivots.shape[1])
    return store(in_python(fitting, _indexed(shared), _INDEX), "permutation-index")


def _candidates(listed: np.ndarray, starts: np.ndarray, posted: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Vectors of a block with the smallest footrule distance to a query's list of pivots."""
    near = np.zeros(size, dtype=np.int32)
    for place, pivot in enumerate(listed):
        entries = slice(starts[pivot], starts[pivot + 1])
        near[posted[entries]] += POSTED - np.maximum(places[entries], place)
    wanted = max(LEAST, int(size * SHARE))
    if wanted >= size:
        return np.arange(size)
    return np.flatnonzero(near >= np.partition(near, size - wanted)[size - wanted])


def _searched(shared, k: int):
    """The k nearest of each query among the blocks of one task."""
    def rows(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, query_ids, queries = shared.value
        listed = _nearest_pivots(queries, pivots)
        best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        for block in blocks:
            for row in zip(*(c.to_pylist() for c in block.columns), strict=True):
                ids, vectors, starts, posted, places = (np.frombuffer(v, t) for v, t in zip(
                    row, (np.int64, np.float64, np.int64, np.int32, np.int32), strict=True))
                vectors = vectors.reshape(len(ids), -1)
                for i, query in enumerate(queries):
                    near = _candidates(listed[i], starts, posted, places, len(ids))
                    near = near[ids[near] != query_ids[i]]
                    far = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                    found, far = np.concatenate((best[i][0], ids[near])), np.concatenate((best[i][1], far))
                    first = np.lexsort((found, far))[:k]
                    best[i] = found[first], far[first]
        counts = [len(b[0]) for b in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([b[0] for b in best])),
                 pa.array(np.concatenate([b[1] for b in best]))], ["query_id", "vec_id", "score"])
    return rows


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other rows of every row that ``is_query`` picks, by Euclidean distance.

    ``query_id, rank, vec_id, score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    all_rows = store(usable(vectors, key, vector), "vectors")
    asked = store(usable(vectors.where(is_query), key, vector), "queries")
    pivots = choose_pivots(all_rows)
    result = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], result)
    if len(pivots):
        index = build_index(all_rows, pivots)
        # A part of twice the mean size is improbable, so parts are planned half full.
        parts = asked.count() * 2 // QUERIES + 1
        for part in range(parts):
            rows = asked.where((F.size("vector") == pivots.shape[1])
                               & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toArrow().combine_chunks()
            if len(rows):
                queries = _matrix(rows.column("vector").combine_chunks(), pivots.shape[1])
                shared = spark.sparkContext.broadcast((pivots, rows.column("id").to_numpy(), queries))
                found = found.union(store(in_python(index, _searched(shared, k), result), "neighbours"))
                shared.unpersist()
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
