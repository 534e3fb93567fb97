"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Fingerprints within the radius agree on all but ``radius`` of any blocks the 64
bits are cut into. Every distinct fingerprint goes to one shard per choice of
agreeing blocks, so each link is met inside some shard. A shard is indexed as a
BK-tree and only edges within the radius of a distance are followed. The trees
stay in the tasks that build them: their size grows with the corpus, so they
are not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import map_texts, unused, words
from aloft.plans.workspace import checkpoint_root

SEED = 42
ROWS_SUMMED = 255  # as many bits fit a byte


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    parts = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(bits), ROWS_SUMMED):
        counts += bits[start : start + ROWS_SUMMED].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and the ``fingerprint`` (as a signed long) of every row; a null text counts as empty."""
    return map_texts(docs, text, [key], "fingerprint long", lambda: lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if (child := node[1].get(distance)) is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        todo = [self.root] if self.root else []
        while todo:
            held, children = todo.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                yield held
            todo += [c for d, c in children.items() if distance - radius <= d <= distance + radius]


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within the radius, directly or in steps: one from each value to its group's smallest."""
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for value in values:
        for near in tree.within(value & (2**64 - 1), radius):
            near = near - 2**64 if near >= 2**63 else near
            a, b = sorted((top(value), top(near)))
            parent[b] = a
        tree.add(value & (2**64 - 1))
    return [(v, top(v)) for v in values if top(v) != v]


def shard_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree under at least one."""
    blocks = radius + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    return [signed(sum(chosen)) for chosen in combinations(block, blocks - radius)]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints lying within the radius."""
    masks = shard_masks(radius)
    shards = distinct.select(
        "fingerprint", F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("s")
    ).select("fingerprint", F.xxhash64("s.i", "s.bits").alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            shard, value = np.concatenate([rest[0], batch.shard]), np.concatenate([rest[1], batch.fingerprint])
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            rest = (shard[starts[-1] :], value[starts[-1] :])  # may go on in the next batch
            yield links(value, starts)
        if len(rest[0]):
            yield links(rest[1], np.array([0, len(rest[1])]))

    def links(value: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        found = [x for i in np.flatnonzero(np.diff(starts) > 1) for x in tree_links(value[starts[i] : starts[i + 1]].tolist(), radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return shards.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node that has a link to another.

    Alternates two steps: link each node's larger neighbours, then its smaller
    ones, to its smallest neighbour, until nothing changes.
    """

    def star(edges: DataFrame, small: bool) -> DataFrame:
        turned = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if not small:
            turned = turned.union(turned.select("b", "a"))
        least = turned.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        joined = turned.join(least, F.col("a") == F.col("of"))
        if small:
            new = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select(F.col("of"), "least"))
        else:
            new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return new.where("a <> b").distinct()

    checkpoint_root(links.sparkSession)
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = links.where("a <> b").distinct().checkpoint()
    before = state(links)
    while before[0]:
        links = star(star(links, small=False), small=True).checkpoint()
        if (now := state(links)) == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is
    the smallest key that links reach, the row's own included. Null and empty
    texts have fingerprint zero. Rows with a null key are linked like others
    but never name a component. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, key, text, shingle).select(F.col(key).alias("id"), "fingerprint").checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", "root")
    component = rooted.where("root is not null").groupBy("root").agg(F.min("first").alias("smallest"))
    named = rooted.join(component, "root", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return found.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document(key: str, text: str) -> Column:
    """What tells documents apart where rows share a key or have none: the key and a hash of the text."""
    return F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("text"))


def with_groups(docs: DataFrame, into: str, keep: list[Column], text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """What ``keep`` gives of every row, and a number for its group of near duplicates in column ``into``.

    The number is null where the text has no words. The kept values travel with
    the fingerprints, so texts are read once and never shuffled; keep them small.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(f"`{text}`").alias("text"))
    group = F.when(F.col("fingerprint") != "0" * 16, F.xxhash64("component_id"))
    return near_duplicates(rows, "row", "text", shingle, radius).select("row.*", group.alias(into))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near duplicates: of each component the document with the smallest key stays.

    Documents are told apart by key and text, so rows that share a key, or have
    none, are judged each by its own text. Repeated rows, equal in both, stay or
    go together.
    """
    name = unused("document", docs.columns)
    named = docs.withColumn(name, document(key, text))
    gone = near_duplicates(named, name, text, shingle, radius).where(F.col(name) != F.col("component_id")).select(name)
    return named.join(gone, name, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
