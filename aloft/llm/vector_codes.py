"""Vectors compressed to one code number for each of a few parts.

Each part of a vector is replaced by its nearest entry in that part's codebook.
Codebooks start from the first vectors and follow the means of their parts for a
few rounds. All components are whole numbers, so codes are exact and do not
depend on how rows are spread.

The nearest entry is found through a geometric near-neighbour access tree
(Brin, 1995): split points keep the range of their distances to the points below
every other split point, and a query's distance to one split point rules out
whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import sized
from aloft.llm.topk_search import finite

LARGEST = 2**22  # components beyond it are cut to it, so that squared distances stay exact in doubles
ROUNDING = 1e-9  # share by which distance ranges are widened


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Between all queries and points; exact, since all terms are whole numbers below 2^53."""
    return np.einsum("ij,ij->i", queries, queries)[:, None] + queries @ (-2 * points.T) + np.einsum("ij,ij->i", points, points)


class Tree:
    """A tree over whole-number points that finds each query's nearest one; ties go to the lower index."""

    def __init__(self, points: np.ndarray, index: np.ndarray | None = None, degree: int = 16) -> None:
        index = np.arange(len(points)) if index is None else index
        splits = [0]  # spread: each is farthest from those before it
        nearest = squared_distances(points, points[:1])[:, 0] if len(points) else np.zeros(0)
        while len(splits) < min(degree, len(points)) and nearest.max() > 0:
            splits.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(points, points[splits[-1:]])[:, 0])
        if len(points) <= degree or len(splits) < 2:  # few points, or equal ones
            splits = list(range(len(points)))
        splits = sorted(splits)  # so that the first of equal distances has the lowest index
        self.points, self.index = points[splits], index[splits]
        rest = np.setdiff1d(np.arange(len(points)), splits)
        between = squared_distances(points[rest], self.points)
        owner = between.argmin(axis=1) if len(rest) else rest
        self.children: list[tuple[int, Tree]] = []
        low, high = [], []
        for split in np.unique(owner):
            own = owner == split
            self.children.append((int(split), Tree(points[rest[own]], index[rest[own]], degree)))
            reach = np.sqrt(between[own])
            low.append(reach.min(axis=0) * (1 - ROUNDING))
            high.append(reach.max(axis=0) * (1 + ROUNDING))
        self.low, self.high = np.array(low), np.array(high)  # by child and split point
        self.split = np.array([split for split, _ in self.children], int)

    def search(self, queries: np.ndarray, best: np.ndarray, found: np.ndarray, rows: np.ndarray) -> int:
        """Improve ``best`` squared distances and ``found`` indexes of the queries in ``rows``; returns how many distances it took."""
        between = squared_distances(queries[rows], self.points)
        taken = between.size
        own = between.argmin(axis=1)
        least, at = between[np.arange(len(rows)), own], self.index[own]
        better = (least < best[rows]) | (least == best[rows]) & (at < found[rows])
        best[rows[better]], found[rows[better]] = least[better], at[better]
        if not self.children:
            return taken
        reach = np.sqrt(between)
        for child, (split, tree) in enumerate(self.children):  # the nearest split point's subtree leaves little to look for in the others
            if len(some := np.flatnonzero(own == split)):
                taken += tree.search(queries, best, found, rows[some])
        radius = np.sqrt(best[rows])[:, None] * (1 + ROUNDING)
        # a subtree goes only if all its points are farther than the best one, so equal ones are still compared
        near = (reach[:, self.split] - radius <= self.high[np.arange(len(self.split)), self.split]) & (own[:, None] != self.split)
        near &= reach[np.arange(len(rows)), own][:, None] + radius >= self.low[:, own].T
        for child, (_, tree) in enumerate(self.children):
            if len(some := np.flatnonzero(near[:, child])):
                taken += tree.search(queries, best, found, rows[some])
        return taken

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each query's nearest point, and the squared distance."""
        best, found = np.full(len(queries), np.inf), np.full(len(queries), np.iinfo(np.int64).max)
        self.search(queries, best, found, np.arange(len(queries)))
        return found, best


@dataclass(frozen=True)
class Codebooks:
    """``entries`` of each part, as rows of whole numbers in doubles."""

    entries: tuple[np.ndarray, ...]

    @property
    def sha256(self) -> str:
        """Of all components in decimal, by part and entry, joined by commas."""
        return hashlib.sha256(",".join(str(int(x)) for part in self.entries for x in part.ravel()).encode()).hexdigest()

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        widths = np.cumsum([part.shape[1] for part in self.entries])[:-1]
        return np.split(vectors, widths, axis=1)


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows: each component times the scale, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).reshape(len(vectors), len(flat) // max(len(vectors), 1))


def usable(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Rows that can be encoded, and the length of their vectors, which is that of the first one by key."""
    rows = vectors.where(finite(F.col(vector)) & (F.size(vector) > 0))
    length = rows.agg(F.min_by(F.size(vector), F.struct(key, vector))).first()[0] or 0
    return rows.where(F.size(vector) == length), length


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks of all vectors.

    They start from the vectors of smallest key. In each round every part goes to
    its nearest entry, and entries move to the mean of their parts, rounded down.
    Only sums and counts of each entry leave the tasks.
    """
    rows, _ = usable(vectors, key, vector)
    first = rows.orderBy(key, vector).select(F.col(vector).alias("v")).limit(entries).toArrow().column("v").combine_chunks()
    books = Codebooks(tuple(np.array_split(whole_numbers(first, scale), parts, axis=1)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(part) for part in books.entries]
        totals = [np.zeros((len(part), part.shape[1] + 1), np.int64) for part in books.entries]  # the last column counts
        for batch in batches:
            for part, tree, total in zip(books.parts(whole_numbers(batch.column(0), scale)), trees, totals):
                np.add.at(total, tree.nearest(part)[0], np.c_[part, np.ones(len(part))].astype(np.int64))
        flat = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(flat)), pa.int64()), "n": pa.array(flat, pa.int64())})

    for _ in range(rounds):
        flat = np.zeros(sum(part.size + len(part) for part in books.entries), np.int64)
        for row in rows.select(vector).mapInArrow(sums, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
            flat[row.place] = row.n
        moved, start = [], 0
        for part in books.entries:
            total = flat[start : (start := start + part.size + len(part))].reshape(len(part), part.shape[1] + 1)
            moved.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), part).astype(np.float64))
        books = Codebooks(tuple(moved))
    return books


def encode(vectors: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding", group: str = "label", scale: int = 1024) -> DataFrame:
    """``key``, ``code`` (two hex digits a part), ``error`` (squared distance to the entries) and the group's summed ``<group>_error``.

    Rows whose vector is null, empty, of another length than the first one or
    holds null or non-finite components are left out. Null groups are one group.
    """
    rows, _ = usable(vectors, key, vector)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(part) for part in books.entries]
        for batch in batches:
            found = [tree.nearest(part) for part, tree in zip(books.parts(whole_numbers(batch.column(2), scale)), trees)]
            codes = [bytes(c).hex() for c in np.stack([at for at, _ in found], axis=1).astype(np.uint8)]
            error = sum(e for _, e in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error)], names=["id", "part_of", "code", "error"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in (key, group)]
    coded = rows.select(F.col(key).alias("id"), F.col(group).alias("part_of"), F.col(vector).alias("v")).mapInArrow(
        assign, f"id {kinds[0]}, part_of {kinds[1]}, code string, error long"
    )
    sums = sized(coded.groupBy(F.col("part_of").alias("group")).agg(F.sum("error").alias("group_error")), F.lit(32))
    return coded.join(sums, F.col("part_of").eqNullSafe(F.col("group"))).select(
        F.col("id").alias(key), "code", "error", F.col("group_error").alias(f"{group}_error"), F.lit(books.sha256).alias("codebooks_sha256")
    )
