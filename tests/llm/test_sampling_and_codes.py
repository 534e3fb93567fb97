"""Source mixing, importance resampling and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from aloft.llm import jobs, mixing, resampling, vector_codes


def shared_out(sizes: dict, weights: list[int], most: int) -> dict:
    """Targets by sharing again and again what full sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_capped_targets(spark, scratch):
    draw = random.Random(5)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), draw.choice("aaaaaabcdé")) for i in range(3000)]
    rows += [(3000, "x " * 9, "small"), (3001, None, None), (3002, "  one\ttwo\x0b", None), (3003, "", "empty"), (3004, "y " * 5000, "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.mixed_sources(spark, scratch).collect()}
    assert len(got) == len(rows)
    sizes, taken, source = Counter(), Counter(), {i: s for i, _, s in rows}
    for i, text, s in rows:
        assert got[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[i].taken in [n * got[i]["size"] for n in range(4)]
        sizes[s] += got[i]["size"]
        taken[s] += got[i].taken
    target = shared_out(sizes, [1, 2, 3], 3)
    assert target["small"] == 27 == taken["small"]
    for i, row in got.items():
        assert row.source_size == sizes[source[i]]
        assert row.target == pytest.approx(target[source[i]], rel=1e-9)
    for s in "abcdé":
        assert abs(taken[s] - target[s]) <= 3
    again = {r.doc_id: r.taken for r in jobs.mixed_sources(spark, scratch).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_inclusion_follows_the_preference(spark):
    rows = [(i, "s" if i % 2 else "t", 10, 1 + i % 4 // 2) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, preference long").withColumn("target", F.lit("clashes"))
    got = mixing.copies(docs, weights=[1, 3], most=3).groupBy("source", "preference").agg(F.avg("copies").alias("n")).collect()
    mean = {(r.source, r.preference): r.n for r in got}
    # s: half as many words as it has, t: three halves; copies within a source as 1 to 2
    assert [mean["s", 1], mean["s", 2], mean["t", 1], mean["t", 2]] == pytest.approx([1 / 3, 2 / 3, 1, 2], abs=0.03)
    assert mixing.copies(docs.limit(0)).count() == 0


def test_mixed_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "k"), (2, "d e", "y", "l"), (3, None, None, None)], "doc_id long, text string, source string, size string")
    got = mixing.mixed(docs, weights=[1, 5], most=3)
    assert got.columns == docs.columns
    assert all(r in docs.collect() for r in got.collect())
    assert sum(r.doc_id == 2 for r in got.collect()) == 2


def plain_sample(docs: list, target: list, percent: int, least_words: int) -> dict:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    def runs(text):
        w = word.findall((text or "").translate(lower))
        return len(w), [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    bucket = lambda run: crc32(run.encode()) % 10_000
    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[1]) for texts in ([x for _, x in docs], target))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
    out, enough = {}, []
    for i, text in docs:
        n, found = runs(text)
        weight = sum(gain(bucket(r)) for r in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if n >= least_words:
            enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(enough)[: percent * len(enough) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_resampling_equals_a_plain_version(spark):
    draw = random.Random(6)
    some = [f"{a}{b}" for a in "Bcdfé" for b in "aeiou世"]
    docs = [(i, draw.choice(" -\n").join(draw.choices(some, k=draw.randint(0, 60)))) for i in range(1500)]
    docs += [(1500, None), (1501, ""), (1502, "One two\x7fthree_FOUR " * 30), (1503, "ÀB c " * 20_000)]
    target = [" ".join(draw.choices(some[:12], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).withColumn("score", F.lit("clashes"))
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=40).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_sample(docs, target, 40, 20)


def test_ranks_by_regular_sampling_are_exact_with_ties(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice([5, draw.randint(-999, 999)])) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, score long").repartition(5)
    right = {i: n for n, (_, i) in enumerate(sorted((-s, i) for i, s in rows), 1)}
    for first in (0, 1, 1777, 4000):
        got = resampling.ranked(table, first, segments=9).collect()
        assert {r.id: r["rank"] for r in got} == {i: n if n <= first else None for i, n in right.items()}
    assert resampling.ranked(table.limit(0), 0, segments=3).count() == 0


def test_tree_finds_the_nearest_point_and_the_lower_of_equal_ones():
    draw = np.random.default_rng(1)
    for width, spread, n in ((2, 9, 300), (3, 1000, 256), (1, 3, 40), (4, 50, 1), (16, 400, 256)):
        points = draw.integers(-spread, spread, (n, width)).astype(float)
        queries = np.vstack([draw.integers(-2 * spread, 2 * spread, (500, width)), points])
        right = ((queries[:, None] - points) ** 2).sum(axis=2)
        found, least = vector_codes.Tree(points, degree=5).nearest(queries)
        assert (found == right.argmin(axis=1)).all() and (least == right.min(axis=1)).all()


def test_tree_rules_out_most_points_of_clustered_data():
    draw = np.random.default_rng(2)
    points = np.repeat(draw.integers(-9000, 9000, (16, 4)), 16, axis=0) + draw.integers(-20, 20, (256, 4)).astype(float)
    queries = points + 3
    taken = vector_codes.Tree(points).search(queries, np.full(256, np.inf), np.full(256, 2**62), np.arange(256))
    assert taken < 256 * 256 / 4


def test_codes_equal_a_plain_version(spark):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(8)], draw.choice([None, 1, 2])) for i in range(400)]
    rows += [(400 + i, [0.25] * 8, 3) for i in range(50)]
    nan = float("nan")
    odd = [(-3, None, 1), (-2, [nan] * 8, 1), (-1, [None] * 8, None), (900, [], 1), (901, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(6).withColumn("code", F.lit(0))
    got = {r.vec_id: r for r in vector_codes.encode(table, vector_codes.fit(table, entries=30, rounds=3)).collect()}

    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:30].copy()
        for turn in range(4):
            far = ((part[:, None] - book) ** 2).sum(axis=2)
            at = far.argmin(axis=1)
            if turn < 3:
                book = np.array([part[at == e].sum(axis=0) // (at == e).sum() if (at == e).any() else book[e] for e in range(30)])
        codes.append(at)
        errors = errors + far.min(axis=1)
        books += book.ravel().tolist()
    by_label = defaultdict(int)
    for (_, _, label), e in zip(rows, errors):
        by_label[label] += int(e)
    assert set(got) == {i for i, _, _ in rows}
    for n, (i, _, label) in enumerate(rows):
        assert (got[i].code, got[i].error, got[i].label_error) == ("".join(f"{c[n]:02x}" for c in codes), errors[n], by_label[label])
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}
    empty = table.limit(0)
    assert vector_codes.encode(empty, vector_codes.fit(empty)).count() == 0
