"""Exact search against all scores, and the promises of packing."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from aloft.llm import jobs, packing, topk_search


def test_top_k_equals_sorting_all_scores(spark):
    draw = random.Random(2)
    rows = [(i, [draw.randint(-9, 9) for _ in range(6)]) for i in range(600)]
    rows += [(i, [3, 3, 3, 3, 3, 3]) for i in range(600, 900)]  # ties
    odd = [(900, None), (None, [1] * 6), (901, [5]), (902, []), rows[0]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=7, cell_queries=20, cell_rows=200).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    valid = [*rows, odd[2], odd[3]]
    for i, v in valid:
        if i % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in valid if j != i)[:7]
            assert got.pop(i) == [(j, -s) for s, j in best]
    assert not got


def test_top_k_of_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk_search.top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert topk_search.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_only_finite_vectors_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([1.0],), ([None],), ([nan],), ([-inf],), (None,), ([],)]
    assert spark.createDataFrame(rows, "v array<float>").where(topk_search.finite(F.col("v"))).count() == 2


def test_best_fit_takes_the_tightest_compatible_bin():
    # bins after the first three items have 4, 3 and 2 left; the last fits the third best, but its source is there
    assert packing.best_fit([8, 7, 6, 2], [0, 1, 2, 0], [-1] * 4, 10) == [0, 1, 2, 1]
    assert packing.best_fit([5, 5], [-1, -1], [3, 3], 10) == [0, 1]


def test_sequences_keep_all_words_capacity_and_conflicts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(draw.randint(0, 90))), f"s{max(0, draw.randint(-3, 9))}") for i in range(700)]
    rows += [(700, None, None), (701, "", "s1"), (None, "a b", "s2"), (702, "same", "s3"), (702, "same", "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.packed_texts(docs, capacity=50, group_rows=300).collect()
    source = {(i): s for i, _, s in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        pieces[r.doc_id].append((r.piece, r.text))
        sequences[r.sequence_id].append(r)
    assert all(sum(r.n_words for r in s) <= 50 for s in sequences.values())
    for s in sequences.values():
        named = [source[r.doc_id] for r in s if source[r.doc_id]]
        assert len(named) == len(set(named))
    for i, t, _ in rows[:-2]:
        assert " ".join(x for _, x in sorted(pieces[i])) == (t or "")
    assert len(pieces[702]) == 2
    assert packing.pack(docs.limit(0)).count() == 0


def test_no_sequence_holds_near_copies_from_different_sources(spark, scratch):
    page = " ".join(f"w{i}" for i in range(300))
    copies = [page, page.upper(), page.replace(" ", "\n")]
    rows = [(i, t, f"s{i}") for i, t in enumerate([*copies, "", None])] + [(None, "other words here", "s8"), (9, "yet another text", "s9"), (9, "yet another text", "s9")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = jobs.packed_sequences(spark, scratch).collect()
    assert len(got) == len(rows)
    assert len({r.sequence_id for r in got if r.doc_id in (0, 1, 2)}) == 3


def test_packed_texts_keep_line_breaks_and_indentation(spark):
    code = "def f(x):\n    if x:\n\t\treturn 1\n\n    return 2\n"
    docs = spark.createDataFrame([(1, "\n" + code, "s")], "doc_id long, text string, source string")
    whole = packing.packed_texts(docs).collect()
    assert [r.text for r in whole] == [code.strip()]
    cut = sorted((r.piece, r.text) for r in packing.packed_texts(docs, capacity=4).collect())
    assert cut == [(0, "def f(x):\n    if x:"), (1, "return 1\n\n    return 2")]
