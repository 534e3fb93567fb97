"""Exact top-k search by inner product, block at a time.

Candidates lie in blocks of like vectors with the largest and smallest value of
each term. A query's blocks are ordered by the sum of its best case per term and
scored through the blocks' forward indexes until that bound falls below the
query's k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 512


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    inf = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf)), F.lit(False))


def matrix(vectors: pd.Series, terms: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled with zeros."""
    out = np.zeros((len(vectors), terms))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, block_rows: int = BLOCK_ROWS) -> pd.DataFrame:
    """The k best rows of each query; ties go to the smaller id, and a row never finds itself."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    n = len(ids)
    near = np.concatenate([(rows[i : i + 8192] @ rows[::block_rows].T).argmax(axis=1) for i in range(0, n, 8192)])
    placed = np.argsort(near, kind="stable")
    blocks = [placed[i : i + block_rows] for i in range(0, n, block_rows)]
    high, low = (np.array([f(rows[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    nothing = np.iinfo(np.int64).min
    best = np.full((len(queries), k), nothing)  # score * n + (n - 1 - place by id): one number orders both
    for r in range(len(blocks)):
        kth = best.min(axis=1)
        bound = bounds[np.arange(len(queries)), turn[:, r]]
        active = np.flatnonzero((kth == nothing) | (bound >= kth // n))
        if not len(active):
            break
        for b in np.unique(turn[active, r]):
            q, own = active[turn[active, r] == b], blocks[b]
            keys = (queries[q] @ rows[own].T).astype(np.int64) * n + (n - 1 - own)
            keys[query_ids[q][:, None] == ids[own][None, :]] = nothing
            both = np.concatenate([best[q], keys], axis=1)
            best[q] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    at, column = np.nonzero(best != nothing)
    found = best[at, column]
    return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[n - 1 - found % n], "score": found // n})


def top_k(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "vector", k: int = 20, cell_queries: int = 4096, cell_rows: int = 65_536
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best other rows.

    ``vectors`` holds long ids and arrays of whole numbers; scores must stay
    below 2^46. Queries and rows meet in cells of bounded size, each searched in
    one task. Rows without id or vector take no part; rows equal in both count
    once; shorter vectors are filled with zeros.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null").distinct()
    counts = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size(vector)).alias("terms")).first()
    across, down = (max(1, -(-counts[c] // most)) for c, most in (("queries", cell_queries), ("rows", cell_rows)))
    terms = max(counts.terms or 0, 1)
    dealt = lambda parts: F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")
    asked = vectors.where(is_query).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null").distinct()
    asked = asked.select("id", "v", dealt(across).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("d"))
    held = rows.select("id", "v", dealt(down).alias("d"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("q"))

    def cell(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search(queries.id.to_numpy(), matrix(queries.v, terms), own.id.to_numpy(), matrix(own.v, terms), k)

    found = asked.groupBy("q", "d").cogroup(held.groupBy("q", "d")).applyInPandas(cell, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
