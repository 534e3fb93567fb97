"""License notices in text, by phrases and by an exact set-similarity join.

The join finds every block of text that holds at least a given share of a
template's distinct words. Words are ordered by their number in the corpus,
rarest first: a block that matches must hold one of the template's first few
words, have enough words, and have enough of them left behind the first match.
DataFrame functions do all of the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_CHARS = r"\p{Alnum}\P{ASCII}"  # ASCII digits and letters, anything beyond ASCII; Java tests these named classes much faster than ranges
WORD = f"[{WORD_CHARS}]+"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual short notices. What follows a slash tells apart several notices of one label.
TEMPLATES = {
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd/sentence": "licensed under the bsd license",
    "cc-by": "licensed under cc by 4 0",
    "cc-by/sentence": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "released under cc0 1 0 universal",
    "epl-2": "licensed under the eclipse public license version 2",
    "gpl-2": "licensed under the gnu general public license version 2",
    "gpl-3": "licensed under the gnu general public license version 3",
    "isc": "licensed under the isc license",
    "isc/text": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-2.1": "licensed under the gnu lesser general public license version 2 1",
    "lgpl-3": "licensed under the gnu lesser general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2/sentence": "licensed under the mozilla public license version 2",
}

#: Words without which a notice is not that of the license, however many of its words are there.
TELLING = {
    "agpl-3": "affero 3", "apache-2": "apache 2", "bsd/sentence": "bsd", "cc-by": "cc by 4", "cc-by/sentence": "creative commons attribution", "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa", "cc0": "cc0", "epl-2": "eclipse 2", "gpl-2": "gnu general 2", "gpl-3": "gnu general 3", "isc": "isc", "isc/text": "fee", "lgpl-2.1": "lesser 2 1",
    "lgpl-3": "lesser 3", "mit": "mit", "mpl-2": "mozilla 2", "mpl-2/sentence": "mozilla 2",
}


def phrase_pattern(phrase: str) -> str:
    """The phrase's words with anything but words between them; A-Z match in either case.

    Only where the first word stands does the pattern look at what is before it,
    not at every character of a text.
    """
    first, *others = phrase.split()
    return f"(?i){first}(?<![{WORD_CHARS}]{first}){''.join(f'[^{WORD_CHARS}]+{w}' for w in others)}(?![{WORD_CHARS}])"


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def lower_words(text: Column) -> Column:
    """The words of a text, with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD), F.lit(0))


def either(words: list[str]) -> str:
    return f"(?i)(?<![{WORD_CHARS}])({'|'.join(words)})(?![{WORD_CHARS}])"


def text_blocks(text: Column) -> Column:
    """Sentences and lines, then sentences that go on over line ends, up to a line without words."""
    sentence = r"(?<=[.!?])(?<!\b[vV]\.)\s+"  # not after the "v." of a version
    wrapped = F.split(text, rf"\n[^{WORD_CHARS}]*\n|{sentence}")
    return F.concat(F.split(text, rf"\n+|{sentence}"), F.filter(wrapped, lambda b: F.contains(F.trim(b), F.lit("\n"))))


def matching_blocks(texts: DataFrame, templates: dict[str, str], share: float, telling: dict[str, str] | None = None) -> DataFrame:
    """``key``, ``block``, ``label`` and ``contained`` of every block that holds ``share`` of a template's words, and all its ``telling`` ones.

    ``texts`` has ``key`` and ``text``. Blocks are those of :func:`text_blocks`.
    """
    spark = texts.sparkSession
    sets = {label: sorted(set(t.split())) for label, t in templates.items()}
    vocabulary = sorted(set().union(*sets.values()))
    found = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("w"))
    counts = found.where(F.col("w").isin(vocabulary)).groupBy("w").count()
    frequency = {r.w: r["count"] for r in counts.collect()}  # one row per word of the templates
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    ordered = {label: sorted(ws, key=rank.get) for label, ws in sets.items()}
    need = {label: math.ceil(share * len(ws) - 1e-9) for label, ws in ordered.items()}
    must = {label: (telling or {}).get(label, "").split() for label in sets}
    prefix = [(w, label, ws, need[label], i, must[label]) for label, ws in ordered.items() for i, w in enumerate(ws[: len(ws) - need[label] + 1])]
    index = F.broadcast(spark.createDataFrame(prefix, "word string, label string, template array<string>, need int, place int, telling array<string>"))
    # a block that matches holds every telling word and one of the first few: look for what is rarer
    number = lambda some: sum(frequency.get(w, 0) for w in some)
    rarest = [min([[word for word, other, *_ in prefix if other == label], *([w] for w in must[label])], key=number) for label in sets]
    first = F.lit(either(sorted(set().union(*rarest))))
    places = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    blocks = (
        texts.where(F.regexp_like("text", first))
        .select("key", F.posexplode(text_blocks(F.col("text"))).alias("block", "body"))
        .where(F.regexp_like("body", first))
        .select("key", "block", F.array_distinct(lower_words(F.col("body"))).alias("words"))
    )
    # of the block's words only those of some template can match; they stand in the global order
    known = F.array_sort(F.transform(F.filter("words", lambda w: F.array_contains(F.lit(vocabulary), w)), lambda w: F.struct(F.element_at(places, w).alias("rank"), w.alias("word"))))
    held = blocks.select("key", "block", known.alias("known")).select("key", "block", "known", F.posexplode("known").alias("at", "w"))
    candidates = (
        held.join(index, F.col("w.word") == F.col("word"))
        .where(F.size("known") >= F.col("need"))
        .where(F.least(F.size("known") - F.col("at"), F.size("template") - F.col("place")) + F.least("at", "place") >= F.col("need"))
    )
    own = F.transform("known", lambda k: k["word"])
    common = F.size(F.array_intersect(own, "template"))
    named = F.size(F.array_except("telling", own)) == 0
    return candidates.where((common >= F.col("need")) & named).select("key", "block", "label", (common / F.size("template")).alias("contained")).distinct()


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None, share: float = 0.8, telling: dict[str, str] | None = None) -> DataFrame:
    """License evidence of every row.

    ``key``, ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and
    ``last_word`` (their smallest and largest start, in words from 0),
    ``base_labels``, ``labels`` (with those of matching blocks; both sorted and
    joined by commas) and ``score``: 1 with a phrase, else the largest share of a
    template in a block, or 0. A null text counts as empty.
    """
    phrases, telling, templates = phrases or PHRASES, telling or ({} if templates else TELLING), templates or TEMPLATES
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(key).alias("id"), whole.alias("text"), F.xxhash64(key, whole).alias("key"))
    places = {p: F.regexp_count("text", F.lit(phrase_pattern(p))) for p in phrases}
    before = lambda p, some: n_words(F.regexp_extract("text", f"(?s)^(.{some}){phrase_pattern(p)}", 1))
    found = texts.select(
        "id", "key", "text", n_words(F.col("text")).alias("n_words"), *(c.alias(f"p{i}") for i, c in enumerate(places.values()))
    )
    held = lambda some: [F.when(F.col(f"p{i}") > 0, before(p, some)) for i, p in enumerate(phrases)]
    least, most = (F.array_min(F.array(*held("*?"))), F.array_max(F.array(*held("*"))))
    base = found.select(
        "id", "key", F.col("n_words").cast("long").alias("n_words"),
        sum((F.col(f"p{i}") for i in range(len(phrases))), F.lit(0)).cast("long").alias("n_base"),
        least.cast("long").alias("first_word"), most.cast("long").alias("last_word"),
        F.array_compact(F.array(*(F.when(F.col(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())))).alias("base"),
    )
    # notices of one family share most words: one whose words all lie in another that matches too is not meant
    sets = {label: set(t.split()) for label, t in templates.items()}
    wider = F.create_map(*(x for label, ws in sets.items() for x in (F.lit(label), F.array(*(F.lit(o) for o in sets if ws < sets[o])).cast("array<string>"))))
    matched = matching_blocks(texts, templates, share, telling).groupBy("key", "block").agg(F.collect_set("label").alias("all"), F.max("contained").alias("most"))
    meant = F.filter("all", lambda label: ~F.arrays_overlap("all", F.element_at(wider, label)))
    more = matched.select("key", "most", F.explode(meant).alias("label")).groupBy("key").agg(
        F.collect_set(F.substring_index("label", "/", 1)).alias("more"), F.max("most").alias("contained")
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(more, "key", "left").select(
        F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
