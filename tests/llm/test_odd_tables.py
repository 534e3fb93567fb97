"""Tables with columns named like inner ones, very long texts, and the rules of whole jobs."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib

import numpy as np
from pyspark.sql import functions as F

from aloft.llm import decontaminate, jobs, language_id, line_dedup, simhash


def test_columns_named_like_inner_ones_are_kept(spark):
    lines = "menu\n" + "\n".join(f"line {i}" for i in range(3))
    rows = [(i, f"{lines}\nown {i}", "s", i, -i, f"x{i}", 7, "d") for i in range(8)] + [(8, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, boilerplate int, _boilerplate int, site string, lines_dropped int, document string")
    whole = line_dedup.drop_boilerplate(docs, count=None)
    assert whole.columns == docs.columns
    got = {r.doc_id: r for r in whole.collect()}
    assert got[3][2:] == ("s", 3, -3, "x3", 7, "d") and got[3].text == "own 3" and got[8].text is None
    counted = {r.doc_id: r.lines_dropped for r in line_dedup.drop_boilerplate(docs).collect()}
    assert counted == {i: 4 * (i < 8) for i in range(9)}
    kept = simhash.one_of_each(docs.withColumn("text", F.lit("one text for all")))
    assert [tuple(r) for r in kept.select("doc_id", "document").collect()] == [(0, "d")]


def peak_megabytes(run) -> float:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_a_text_of_a_million_words_takes_bounded_memory():
    draw = random.Random(5)
    words = [f"w{i}".encode() for i in range(4000)]
    items = decontaminate.Items(list(range(1000)), [draw.choices(words, k=30) for _ in range(1000)], [20] * 1000)
    space = np.random.default_rng(1).standard_normal((len(items.vocabulary), 128)).astype(np.float32)
    find = decontaminate.item_finder(items, space, 0.45, 0.7, 0.5)
    filler = " ".join(f"z{i % 5000}" for i in range(1_000_000))
    held = " ".join(w.decode() for w in items.words[17])
    assert peak_megabytes(lambda: find(filler)) < 400
    assert find(f"{filler} {held} {filler}")[0] == (17, 1.0)


def test_many_distinct_letters_take_bounded_memory_and_give_the_same_vectors():
    draw = random.Random(6)
    texts = ["".join(chr(draw.randint(0x4E00, 0x5200)) for _ in range(10_000)) for _ in range(64)]
    letters = language_id.Letters()
    found = []
    assert peak_megabytes(lambda: found.append(letters.bundle(texts))) < 400
    assert np.array_equal(found[0][5], letters.bundle([texts[5]])[0])


def test_best_matches_multiply_components_times_64_rounded_down(spark, scratch):
    draw = random.Random(7)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(5)]) for i in range(70)] + [(80, None), (100, [float("nan")] * 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows[:70]}
    expected = []
    for q in range(0, 70, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(tuple(r) for r in jobs.nearest_embeddings(spark, scratch).collect()) == expected


def test_jobs_hold_out_documents_by_the_checksum_of_their_id(spark, scratch):
    text = {"en": "the cat sat on the mat and looked at the rain", "de": "der Hund schläft nicht und wartet auf den Regen"}
    rows = [(i, f"{text[lang]} {i}", lang, "s") for i in range(60) for lang in [("en", "de")[i % 2]]] + [(60, None, "en", "s"), (61, "123", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = lambda i, folds, fold: zlib.crc32(str(i).encode()) % folds == fold
    languages = {r.doc_id: r for r in jobs.document_languages(spark, scratch).collect()}
    assert {i: r.held_out for i, r in languages.items()} == {i: left(i, 5, 0) for i in range(62)}
    assert all(languages[i].lang_pred == lang for i, _, lang, _ in rows[:60])
    assert languages[60].lang_pred == languages[61].lang_pred == "und"
    toxic = jobs.toxicity_scores(spark, scratch).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {i: left(i, 3, 1) for i in range(62)}
    assert all(r.predicted == (r.score >= 0.7) for r in toxic)
