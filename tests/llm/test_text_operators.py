"""The text operators on small built tables, against plain versions of the same rule. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from aloft.llm import class_lm, decontaminate, html_wrappers, language_id, license_scan, line_dedup, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, word string, fingerprint string"


def table(spark, texts, sources=None):
    """Documents with ids from 0, and columns whose names clash with those the operators use."""
    rows = [(i, t, sources[i] if sources else "s", "w", "f") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, words: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(words, k=draw.randint(2, 6))) for _ in range(n))


ODD = [None, "", " \n\t ", "One", "été 中文 \U0001f600", "!!! ... ???", prose(1, 30_000), "same text", "same text"]


def expected_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    long = prose(3, 400).split()
    near = [" ".join([*long[:i], "zz", *long[i + 1 :]]) for i in range(0, 400, 9)]
    texts = [*ODD[:6], prose(2, 300), *near, *(prose(s, 4) for s in range(20)), "same text", "same text"]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [expected_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 5
    kept = simhash.one_of_each(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 5


def test_links_of_many_close_fingerprints(spark):
    draw = random.Random(5)
    values = {0}
    for _ in range(300):
        values.add((draw.choice(sorted(values)) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert {r.root for r in simhash.connected(links).collect()} == {0}
    assert simhash.connected(links).count() == len(values)


def test_class_model_base_scores_match_the_formula(spark):
    texts = [*ODD, *(prose(s, 60, "abc") for s in range(30))]
    docs = table(spark, texts)
    train = docs.where("doc_id % 5 <> 0")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in tokens(t))
    total = sum(counts.values())
    for looked_up in (20, 50_000):  # the bound of the table changes nothing
        model = class_lm.fit(train, clustered=15, classes=4, looked_up=looked_up)
        got = {r.doc_id: r for r in class_lm.score(docs, model).collect()}
        for i, t in enumerate(texts):
            expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))
            assert got[i].base_score == pytest.approx(expected)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total)
            assert got[i].score < 0


def test_class_model_predicts_order_better_than_single_words(spark):
    draw = random.Random(1)
    kinds = ["red blue green".split(), "cat dog bird".split(), "runs sits sings".split()]
    texts = [" ".join(draw.choice(k) for _ in range(30) for k in kinds) for _ in range(40)]
    rows = class_lm.score(table(spark, texts), class_lm.fit(table(spark, texts), clustered=9, classes=3)).collect()
    assert sum(r.score for r in rows) < 0
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)  # ideal is near one half


def test_class_model_learns_a_class_for_every_word(spark):
    draw = random.Random(6)
    kinds = [[prose(100 * k + i, 1) for i in range(40)] for k in range(3)]
    texts = [" ".join(draw.choice(k) for _ in range(30) for k in kinds) for _ in range(60)]
    rows = class_lm.score(table(spark, texts), class_lm.fit(table(spark, texts), clustered=9, classes=3)).collect()
    gained = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gained > 0.9 * math.log10(3)  # the word before tells which third of the words comes next


def test_benchmark_passages_are_found_even_if_reworded(spark):
    items = [prose(s, 40, "abcdefghijkl") + ". " + prose(s + 50, 8, "abcdefghijkl") + "." for s in range(5)]
    words = items[1].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 9)
    clean = [prose(100 + s, 200, "abcdefghijkl") for s in range(30)]
    texts = [*ODD, prose(7, 300) + " " + items[0] + " " + prose(8, 300), reworded.upper(), *clean]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.contamination(docs, decontaminate.fit(docs, benchmark)).where("contaminated").collect()
    assert {(r.doc_id, r.item) for r in found} == {(len(ODD), "0"), (len(ODD) + 1, "1")}
    assert decontaminate.without_benchmark(docs, decontaminate.fit(docs, benchmark)).count() == len(texts) - 2
    assert decontaminate.contamination(docs, decontaminate.fit(docs, benchmark.limit(0))).where("contaminated").count() == 0


def test_the_latent_space_comes_from_the_passages_of_all_documents(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(draw.choices([*words, "other"], range(1, 22), k=draw.randint(1, 90))) for _ in range(6000)]
    items = decontaminate.Items([0], [[w.encode() for w in words]], [0])
    space = decontaminate.latent_space(table(spark, [*texts, None, ""]).repartition(5), items)
    order = sorted(words, key=str.encode)
    passages = np.array([[p.count(w) for w in order] for t in texts for p in (t.split()[:64], t.split()[64:]) if p], float)
    idf = np.log((1 + len(passages)) / (1 + (passages > 0).sum(axis=0))) + 1e-3
    values, vectors = np.linalg.eigh(idf[:, None] * (passages.T @ passages) * idf)
    np.testing.assert_allclose(space @ space.T, idf[:, None] * (vectors / np.sqrt(values)) @ vectors.T * idf, rtol=1e-3, atol=1e-6)


def test_the_pipeline_drops_leaks_whose_words_stand_in_no_other_document(spark, tmp_path):
    items = [" ".join(f"w{i}x{k}" for k in range(16)) for i in range(30)]
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(s, 12) for s in range(6000)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, [*clean, *(f"{prose(i, 20)} {t}" for i, t in enumerate(items))]), str(tmp_path))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(len(clean)))


def test_every_benchmark_item_in_a_text_is_reported(spark):
    items = [prose(s, 40, "abcdefghijkl") for s in range(4)] + ["Which river is longest?"]
    texts = [f"{prose(7, 300)} {items[0]} {prose(8, 300)} {items[2]} {prose(9, 50)} which river is longest", "is which river longest", *(prose(100 + s, 200, "abcdefghijkl") for s in range(30))]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = decontaminate.contamination(docs, decontaminate.fit(docs, benchmark)).where("contaminated").collect()
    assert [(r.doc_id, {i.item: i.share for i in r["items"]}) for r in got] == [(0, {"0": 1.0, "2": 1.0, "4": 1.0})]


def test_boilerplate_lines_go_and_copies_of_a_page_count_once(spark):
    pages = [f"Menu\n{prose(s, 9)}\n\nEnd {s}" for s in range(40)] + ["a copied\npage"] * 30 + [None, ""]
    sources = ["a"] * 72
    texts, sources = [*pages, "Menu\nx"], [*sources, None]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(table(spark, texts, sources)).collect()}
    for i, t in enumerate(texts):
        assert got[i].text == (t.replace("Menu\n", "") if i < 40 else t)
        assert got[i].lines_dropped == (i < 40)


def test_a_line_on_a_twelfth_of_a_sites_pages_is_boilerplate_and_one_on_a_fiftieth_is_not(spark):
    texts = [f"{'Follow us' if i % 25 < 2 else 'x'}{'' if i % 25 < 2 else i}\n{'Chapter one' if i % 50 == 5 else i}\n{prose(i, 9)}" for i in range(300)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table(spark, texts)).collect()}
    assert all(got[i] == t.replace("Follow us\n", "") for i, t in enumerate(texts))


def test_neighbours_of_words_outside_the_table(spark):
    texts = ["a bb ccc a", None, "", "ccc  CCC dddddddddddddddddddd", "a bb ccc a"]
    codes = class_lm.Codes({b"a": 0, class_lm.END: 2}, 2)
    code = lambda w: codes.get(w, 2 + min((len(w) + 1) // 2, class_lm.LENGTHS))
    expected, width = Counter(), 2 + class_lm.LENGTHS + 1
    for text in texts:
        found = [class_lm.END, *(text or "").lower().encode().split(), class_lm.END]
        for a, b in zip(found, found[1:]):
            expected.update([(class_lm.name(a), code(b))] * (a not in codes) + [(class_lm.name(b), width + code(a))] * (b not in codes))
    got = Counter()
    for r in class_lm.neighbour_classes(table(spark, texts).select("text"), codes).collect():
        got.update({(r.name, slot): n for slot, n in zip(r.slots, r.counts)})
    assert got == expected


def test_class_model_scores_reach_spark_as_arrow_batches(spark):
    docs = table(spark, [*ODD, "one two one"])
    plan = class_lm.score(docs, class_lm.fit(docs, looked_up=3))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "MapInPandas" not in plan


def test_license_evidence(spark):
    texts = [*ODD, "Use it Under THE\n MIT-license, or Apache License, Version 2.0. Under the MIT license", "under the mit licenses",
             "x. This work is licensed under the GNU General Public License, version 3. y", "licensed K cc by—nc", "CC BY-NC"]
    got = [r for r in license_scan.scan(table(spark, texts)).orderBy("doc_id").collect()]
    a, b, c, d, e = got[len(ODD) :]
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels) == (16, 3, 2, 12, "apache-2,mit")
    assert (b.n_base, b.first_word, b.base_labels) == (0, None, "")
    assert (c.labels, c.score, c.base_labels) == ("gpl-3", 1.0, "")
    assert (d.n_base, e.n_base, e.first_word, e.labels, e.score) == (0, 1, 0, "cc-by-nc", 1.0)
    assert [(r.n_words, r.labels, r.score) for r in got[:3]] == [(0, "", 0.0)] * 3


def test_notices_wrapped_over_lines_are_found(spark):
    bsd = """# Copyright the authors.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    narrow = "Permission is hereby granted,\nfree of charge, to any\nperson obtaining a copy\nof this software"
    apart = "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted"
    got = license_scan.scan(table(spark, [bsd, mpl, narrow, apart])).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in got] == [("bsd", 1.0), ("mpl-2", 1.0), ("mit-text", 1.0), ("", 0.0)]


def test_a_sentence_names_its_license_and_no_other(spark):
    right = {
        "Foo is licensed under the GNU General Public License version 3.": "gpl-3",
        "Foo is licensed under the GNU General Public License, version 2.": "gpl-2",
        "Foo is licensed under the GNU Affero General Public License version 3.": "agpl-3",
        "Foo is licensed under the GNU Lesser General Public License version 3.": "lgpl-3",
        "Foo is licensed under the GNU Lesser General Public License version 2.1.": "lgpl-2.1",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "Licensed under the Eclipse Public License version 2.": "epl-2",
        "Licensed under the Mozilla Public License, version 2.0.": "mpl-2",
        "Foo is released under the MIT License.": "mit",
        "Foo is licensed under the ISC license.": "isc",
        "Foo is licensed under the BSD license.": "bsd",
        "The text is licensed under CC BY 4.0.": "cc-by",
        "The text is licensed under CC BY-SA 4.0.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Released under CC0 1.0 Universal.": "cc0",
        "Foo is licensed under the Umbrella Public License version 2.": "",
        "Foo is licensed under the general terms of version 3.": "",
        "Licensed under the MIT License or the Apache License, version 2.": "apache-2,mit",
    }
    got = license_scan.scan(table(spark, list(right))).orderBy("doc_id").collect()
    assert {t: r.labels for t, r in zip(right, got)} == right


def test_license_join_finds_the_blocks_that_a_plain_comparison_finds(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(300):
        words = draw.choice(list(license_scan.TEMPLATES.values())).split()
        draw.shuffle(words)
        texts.append(" ".join(words[draw.randint(0, 4) :] + ["other"] * draw.randint(0, 2)))
    docs = table(spark, texts)
    got = {(r.key, r.label) for r in license_scan.matching_blocks(docs.selectExpr("doc_id as key", "text"), license_scan.TEMPLATES, 0.8).collect()}
    sets = {k: set(t.split()) for k, t in license_scan.TEMPLATES.items()}
    assert got == {(i, k) for i, t in enumerate(texts) for k, s in sets.items() if len(s & set(t.split())) >= 0.8 * len(s) - 1e-9}


def test_license_phrases_stand_between_characters_that_are_no_part_of_words(spark):
    beside = [*map(chr, range(1, 200)), "\u212a", "\u4e2d", "\U0001f600"]
    part = [not c.isascii() or c.isalnum() for c in beside]
    for text in ("{}under the MIT license", "under the{}mit license", "under the mit license{}"):
        found = license_scan.scan(table(spark, [text.format(c) for c in beside])).orderBy("doc_id").collect()
        assert [r.n_base == 0 for r in found] == part


def test_license_blocks_are_sought_by_the_rarer_words(spark):
    docs = table(spark, ["Mit dem Zug, mit dem Rad, mit dem Bus, mit dem Boot.", "Released under the MIT license", None]).selectExpr("doc_id as key", "text")
    found = license_scan.matching_blocks(docs, license_scan.TEMPLATES, 0.8, license_scan.TELLING)
    assert [(r.key, r.label) for r in found.collect()] == [(1, "mit")]
    tested = re.findall(r"RLIKE\(text#\d+, \(\?i\)\(\?<!.*?\]\)\((.*?)\)", found._jdf.queryExecution().optimizedPlan().toString())
    assert tested and all("released" in t.split("|") and "mit" not in t.split("|") for t in tested)


def test_languages_of_held_out_texts(spark):
    letters = {"xa": "abcdeo", "xb": "fghijo", "xc": "klmnop"}
    rows = [(i, prose(i, 40, letters[k]), k) for i, k in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 3 <> 0 or doc_id < 3"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    odd = [r for r in language_id.identify(table(spark, ODD), model).orderBy("doc_id").collect()]
    assert [r.lang_pred == "und" for r in odd[:6]] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in odd)


def test_toxic_documents_and_their_sentence(spark):
    rows = [(i, ". ".join([prose(i, 8), prose(i + 500, 8) + (" grumbletoad" if i % 4 == 0 else ""), prose(i + 900, 8)]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all((got[i].score >= 0.7) == bool(y) for i, _, y in rows)
    assert all(got[i].sentence_no == 1 for i, _, y in rows if y)
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.without_toxic(docs, model).count() == 300
    odd = toxicity.score_documents(table(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.score for r in odd[:3]] == [0.0] * 3 and len(odd) == len(ODD)


def test_the_story_is_told_from_cards_comments_and_notices(spark):
    story, other = prose(1, 100), prose(2, 400)
    text = lambda page: html_wrappers.main_text(page, html_wrappers.infer([page]))
    assert text(f"<body><div class=story><p>{story}</p></div><article class=card><p>Other post</p></article></body>").startswith(story)
    assert text(f"<body><article><p>{story}</p><div class=comments><p>{other}</p></div></article></body>") == story
    assert text(f"<body><div class='cookie-notice'>{other}</div><main><p>{story}</p></main></body>") == story
    assert text(f"<body><div class='ad'>{other}</div><div class=sidebar><p>{story}</p></div></body>") == story


def test_title_and_all_sections_are_kept_without_an_article_element(spark):
    page = lambda i: f"<body><p class=legal>All rights reserved</p><div class=page><h1>Title {i}</h1><div class=a><p>{prose(i, 90)}</p></div><div class=b><p>{prose(i + 50, 60)}</p></div></div></body>"
    pages = spark.createDataFrame([(i, f"http://host.test/{i}", page(i)) for i in range(8)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extract(pages).collect()}
    assert got == {i: f"Title {i}\n\n{prose(i, 90)}\n\n{prose(i + 50, 60)}" for i in range(8)}


def test_malformed_pages_take_linear_time():
    for part in ("<a ", "<div>a", "<!a ", '<a "', '<p class="', "<td>x</tr>"):
        start = time.process_time()
        html_wrappers.main_text(part * (1_000_000 // len(part)), html_wrappers.Wrapper())
        assert time.process_time() - start < 20  # minutes if each tag read on to the end


def test_main_text_of_pages(spark):
    known = "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>" \
            "<header>Site</header><div class=\"ad\">Buy</div><article><h1>Head &amp; title</h1><p><b>One\n two.<br><p>a &lt; b&nbsp;c</p>" \
            "<form><p>Mail</p></form><div class='comments'><p>First!</p></div></article><aside>More</aside><footer>&copy;</footer>"
    assert html_wrappers.main_text(known, html_wrappers.Wrapper()) == "Head & title\n\nOne two.\n\na < b c"
    plain = lambda i: f"<body><div id=x1><p>Home</p><p>About {'us'}</p></div><div id=x2><h2>Title {i}</h2><p>{prose(i, 40)}</p><p>{prose(i + 50, 30)}</p></div><div id=x3>All rights</div></body>"
    pages = [(i, f"http://host.test/{i}", plain(i)) for i in range(8)] + [(8, None, None), (9, "http://other.test/", ""), (10, "x", known)]
    got = {r.page_id: r for r in html_wrappers.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i].text == f"Title {i}\n\n{prose(i, 40)}\n\n{prose(i + 50, 30)}"
        assert got[i].n_chars == len(got[i].text)
    assert (got[8].text, got[9].text, got[9].n_chars) == ("", "", 0)
    assert len(got) == len(pages)


def test_names_that_only_mention_a_surrounding_part_hide_nothing():
    text = lambda page: html_wrappers.main_text(page, html_wrappers.Wrapper())
    long, short = prose(1, 60), prose(2, 5)
    for names in ("container has-sidebar", "elementor-widget", "no-comments", "widget"):  # the last holds most of the text
        assert text(f"<body><article><div class='{names}'><p>{long}</p></div><p>{short}</p></article></body>") == f"{long}\n\n{short}"
    assert text(f"<article><div class='has-sidebar'><p>{short}</p></div><p>{long}</p></article>") == f"{short}\n\n{long}"
    assert text("<div class='widget'>" * 3000 + long) == long
    for names in ("ad", "share-buttons", "x sidebar", "site-footer", "related_posts"):
        assert text(f"<article><p>{long}</p><div class='{names}'><p>{short}</p></div></article>") == long


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(docs).count() == 0
    assert class_lm.score(docs, class_lm.fit(docs)).count() == 0
    assert line_dedup.drop_boilerplate(docs).count() == 0
    assert license_scan.scan(docs).count() == 0
    assert language_id.identify(docs, language_id.fit(docs.withColumn("lang", docs.word))).count() == 0
    assert toxicity.score_documents(docs, toxicity.train([])).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_wrappers.extract(pages).count() == 0


def test_near_duplicates_with_shared_or_missing_keys_are_judged_by_their_own_text(spark):
    copy = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(3, copy), (5, copy), (5, "an altogether different text about trains and their timetables"), (None, copy), (None, "only here do we speak of gardens and rain")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [r.text for r in kept.collect()]
    assert sorted(texts) == sorted({t for _, t in rows})
