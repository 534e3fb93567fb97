"""Importance resampling towards a target distribution of word runs.

Every run of one to three words falls in a bucket. How much likelier a bucket is
in the target texts than in the corpus is its gain; a text's weight is the sum of
gains over its runs, looked up in one array. The sample is the head of all texts
sorted by weight plus random noise. They are sorted by regular sampling: each
task's sorted run gives splitters at regular places, rows are exchanged by
segment, segments are merged one by one, and prefix counts of the segments turn
a place in a segment into an exact rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.plans.workspace import checkpoint_root

BUCKETS = 10_000
SAMPLES = 32  # regular samples for each segment
#: Letters and digits stand for themselves, A-Z in lower case; other ASCII parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def run_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words: the CRC-32 of the run, joined by spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    next_words = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, next_words, one))  # a checksum goes on from that of the run before the last word
    three = list(map(crc32, next_words[1:], two))
    return len(words), np.array(one + two + three, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(run_buckets(value.as_py())[1], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    counted = texts.select(F.col(text).cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, with one added to each count."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw fixed by the key; adding it to log weights makes the highest sums a weighted sample."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def weights(docs: DataFrame, gain: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                n, at = run_buckets(value.as_py())
                found.append((n, len(at), int(gain[at].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


@dataclass(frozen=True)
class Segments:
    """Where the sorted order is cut: segment i holds the scores below ``splitters[i - 1]`` and from ``splitters[i]``."""

    splitters: np.ndarray  # falling

    def of(self, scores: np.ndarray) -> np.ndarray:
        return np.searchsorted(-self.splitters, -scores, side="left")


def regular_splitters(rows: DataFrame, n: int, segments: int) -> Segments:
    """Splitters from the sorted run of each task: every so many rows a sample, then every so many samples a splitter.

    The samples number at most ``SAMPLES`` a segment, whatever the number of rows.
    """
    step = max(1, n // (segments * SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = np.sort(np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)]))[::-1]
        start = int(run[len(run) // 2]) % step if len(run) else 0  # runs shorter than a step give a sample now and then
        yield pa.RecordBatch.from_pydict({"score": pa.array(run[start::step], pa.int64())})

    samples = rows.select("score").mapInArrow(sample, "score long").toPandas().score.to_numpy(np.int64)
    samples = np.sort(samples)[::-1]
    places = np.arange(1, segments) * len(samples) // segments
    return Segments(np.unique(samples[places])[::-1] if len(samples) else samples)


def ranked(rows: DataFrame, first: int, segments: int | None = None) -> DataFrame:
    """The rows with their ``rank`` by falling ``score``, ties by smaller ``id``; null beyond the ``first`` ones.

    ``segments`` is by default the session's number of shuffle partitions.
    Segments that begin beyond the ``first`` rows are not exchanged. Rows of one
    score share a segment.
    """
    segments = segments or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = regular_splitters(rows, rows.count(), segments)
    names = rows.columns
    at = names.index("score")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cut.of(batch.column(at).to_numpy()), pa.int64())], names=[*names, "segment"])

    placed = rows.mapInArrow(place, f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, segment long")
    before, starts = 0, []
    for row in placed.groupBy("segment").count().orderBy("segment").collect():  # one row a segment
        starts.append((row.segment, before))
        before += row["count"]
    start = F.broadcast(rows.sparkSession.createDataFrame(starts, "segment long, start long"))
    placed = placed.join(start, "segment")
    inside = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id"))
    head = placed.where(F.col("start") < first).withColumn("rank", F.col("start") + inside)
    head = head.withColumn("rank", F.when(F.col("rank") <= first, F.col("rank")))
    tail = placed.where(F.col("start") >= first).withColumn("rank", F.lit(None).cast("long"))
    return head.unionByName(tail).select(*names, "rank")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row; the rows with a rank are the sample.

    The sample holds ``percent`` of the texts of at least ``least_words`` words,
    and looks like the ``target`` texts. A null text has no words, and weight 0.
    The noise comes from the key, so equal rows score alike; a null key counts as
    an empty one. Further columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = weights(docs, gain, key, text).withColumn("score", F.col("weight") + noise(F.col("id"), seed)).checkpoint()
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    rows = ranked(scored.where(enough), drawn).unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    return rows.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")
