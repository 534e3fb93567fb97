"""Best-fit packing of documents into training sequences, under conflicts.

No sequence holds two documents of one source or of one duplicate cluster. Bins
are ordered by the room left and carry a bitmap of their sources and one of
their clusters; for each document the search starts at the tightest bin that has
room and goes on to the next until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.plans.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\v\f\r"


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, largest items placed first. Codes under 0 conflict with nothing."""
    room: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source = 1 << sources[i] if sources[i] >= 0 else 0
        cluster = 1 << clusters[i] if clusters[i] >= 0 else 0
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (source_bits[room[at][1]] & source or cluster_bits[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[b] |= source
        cluster_bits[b] |= cluster
        insort(room, (left - sizes[i], b))
        placed[i] = b
    return placed


def n_words(text: str) -> Column:
    """How many runs of anything but ASCII white space the text column holds; null for a null text."""
    return F.regexp_count(text, F.lit(WORD))


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", cluster: str | None = None, words: str | None = None, capacity: int = 1024, group_rows: int = 4096) -> DataFrame:
    """One row per piece of a document: ``key``, ``piece``, ``first_word``, ``n_words``, ``sequence_id``.

    Texts over ``capacity`` words are cut into full sequences and a rest; only
    rests share sequences. ``cluster`` names the column of duplicate clusters
    (default: equal texts) and ``words`` that of word counts, if they are known;
    with both, no text is needed. Rows are packed in groups of about ``group_rows``,
    dealt by position, so a hot source or cluster spreads over all groups; no
    text enters a group. Null sources and clusters conflict with nothing; a null
    or empty text is one piece of no words.
    """
    groups = max(1, -(-docs.count() // group_rows))
    group = F.col(cluster) if cluster else F.col(text)
    items = docs.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(words) if words else n_words(text), F.lit(0)).alias("words"),
        F.xxhash64(source).alias("source"),
        F.col(source).isNull().alias("no_source"),
        F.xxhash64(group).alias("cluster"),
        group.isNull().alias("no_cluster"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"),
    )
    kind = docs.schema[key].dataType.simpleString()

    def packed(which: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "id", "cluster"], ignore_index=True)
        codes = [pd.factorize(rows[c].where(~rows[f]))[0].tolist() for c, f in (("source", "no_source"), ("cluster", "no_cluster"))]
        bins = best_fit((rows.words % capacity).tolist(), *codes, capacity)
        out, full = [], max(bins) + 1
        for i, (name, words) in enumerate(zip(rows.id, rows.words)):
            for piece in range(words // capacity):
                out.append((name, piece, piece * capacity, capacity, full))
                full += 1
            if words % capacity or not words:
                out.append((name, words // capacity, words - words % capacity, words % capacity, bins[i]))
        found = pd.DataFrame(out, columns=["id", "piece", "first_word", "n_words", "bin"])
        return found.assign(sequence_id=found.pop("bin").map(lambda b: f"{which[0]}-{b}"))

    schema = f"id {kind}, piece int, first_word int, n_words int, sequence_id string"
    return items.groupBy("group").applyInPandas(packed, schema).withColumnRenamed("id", key)


def packed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The pieces that :func:`pack` makes, each with its part of the text from its first word to its last, white space inside it as it is.

    Rows are numbered once and checkpointed with their numbers, since a scan
    planned again after the loss of an executor may cut its input differently.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    pieces = pack(rows, "_row", text, **options)
    return (
        rows.select("_row", F.col(key), F.col(text).alias("_text"))
        .join(pieces, "_row")
        .withColumn("_words", F.regexp_extract_all(F.coalesce("_text", F.lit("")), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
        .select("sequence_id", key, "piece", "n_words", F.rtrim(F.array_join(F.slice("_words", F.col("first_word") + 1, F.col("n_words")), ""), F.lit(SPACE)).alias(text))
    )
