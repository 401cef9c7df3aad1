"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors lie in blocks, stored column by column. A query adds up its scores over a block a few
dimensions at a time. What the remaining dimensions can still add is bounded by the product
of the remaining lengths (Cauchy-Schwarz), so candidates that cannot reach the query's best
are dropped and the survivors packed together before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace

BLOCK_VECTORS = 4096
QUERY_VECTORS = 1024
#: Dimensions that are added up before candidates are dropped.
STEP = 16


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: every component times ``scale``, rounded down. Vectors that are null
    or hold a null, infinite or undefined component are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of equal dimension: ``ids`` and ``columns`` as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = np.asarray(batch.column("id")), np.asarray(batch.column("vector").value_lengths())
            values = np.asarray(batch.column("vector").flatten())
            begin = np.cumsum(lengths) - lengths
            for d in np.unique(lengths):
                rows = np.flatnonzero(lengths == d)
                for at in range(0, len(rows), size):
                    part = rows[at:at + size]
                    matrix = values[begin[part][None, :] + np.arange(d)[:, None]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(d)]), pa.array([ids[part].tobytes()]), pa.array([matrix.tobytes()])],
                        names=["dimensions", "ids", "columns"])

    return vectors.mapInArrow(pack, "dimensions long, ids binary, columns binary")


def best_of_block(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, own: int, k: int,
                  rest: np.ndarray, query_rest: np.ndarray, bar: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of a block; candidates below ``bar`` may be missing."""
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive))
    for i, at in enumerate(range(0, len(query), STEP)):
        score += query[at:at + STEP] @ columns[at:at + STEP, alive]
        reach = query_rest[i + 1] * rest[i + 1, alive]
        if len(alive) > k:
            bar = max(bar, np.partition(score - reach, len(alive) - k)[len(alive) - k])
        keep = score + reach >= bar
        if not keep.all():
            alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[order]], score[order]


def remaining(columns: np.ndarray) -> np.ndarray:
    """Length of each column vector over the dimensions from each step on, rounded up a little."""
    steps = range(0, len(columns) + STEP, STEP)
    return np.stack([np.sqrt((columns[at:] ** 2).sum(0)) * (1 + 1e-9) for at in steps])


def search(k: int):
    """Each query's best of a block of vectors, for pairs of a query block and a vector block."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                d = row["dimensions"]
                ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                columns = np.frombuffer(row["columns"], np.int64).reshape(d, -1).astype(float)
                asked = np.frombuffer(row["query_columns"], np.int64).reshape(d, -1).astype(float)
                rest, query_rest = remaining(columns), remaining(asked)
                found = [best_of_block(asked[:, q], columns, ids, own, k, rest, query_rest[:, q], -np.inf)
                         for q, own in enumerate(queries)]
                counts = [len(i) for i, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(queries, counts)), pa.array(np.concatenate([i for i, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                    names=["query_id", "id", "score"])

    return best


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``queries`` selects.

    Components are multiplied by ``scale`` and rounded down, so scores are exact integers (up to
    2**53). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id, and a query with fewer candidates gets all. Candidates are all rows but those of the
    query's own id, of the same dimension. Vectors that are null or hold a null or non-finite
    component take no part. Rows equal in id and score count once. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    rows = integer_vectors(vectors.where(F.col(id_col).isNotNull()), id_col, vector_col, scale)
    asked = integer_vectors(vectors.where(queries), id_col, vector_col, scale)
    blocks = work.stored(packed(rows, BLOCK_VECTORS), "blocks")
    # Every query block meets every vector block: it is sent to each of a few lanes, which share
    # out the vector blocks.
    lanes = max(1, min(blocks.count(), 64))
    held = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    sent = packed(asked, QUERY_VECTORS).select(
        "dimensions", F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"))
    best = held.join(sent, ["lane", "dimensions"]).mapInArrow(search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
