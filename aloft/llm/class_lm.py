"""Class-based bigram language model after Brown et al., with classes from exchange clustering.

P(word | previous word) = P(class | previous class) · P(word | class). Every word
of the training texts has a class found by exchange: words move to the class that
raises the likelihood of the corpus most. The most frequent ones start, one at a
time; then all others are placed, in tasks that know how often each word stands
beside each class. Only words never seen in training have a class by their
length. Frequent words are looked up in a table of bounded size, the others by a
join.
"""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aloft.llm.texts import sized, words
from aloft.plans.workspace import checkpoint_root

END = b""  # no word is empty
LENGTHS = 8  # classes of words never seen in training
ADDED = 0.1  # to every word count
FEW = 8  # counts below it are looked up


def name(word: bytes) -> int:
    """A number for a word, by which words are counted and joined: its hash, with its length class in the last four bits."""
    return (xxhash.xxh64_intdigest(word) - 2**63) & ~15 | min((len(word) + 1) // 2, LENGTHS)


def entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def word_counts(texts: DataFrame) -> DataFrame:
    """``name``, ``word`` and ``n`` of every distinct token of column ``text``, each text ending in an end token."""

    def count(batches):
        for batch in batches:
            for start in range(0, len(batch), 2000):
                seen: Counter = Counter()
                part = batch.column("text")[start : start + 2000]
                for text in part.to_pylist():
                    seen.update(words(text))
                seen[END] += len(part)
                yield pa.RecordBatch.from_pydict({"name": pa.array([name(w) for w in seen], pa.int64()), "word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    return texts.mapInArrow(count, "name long, word binary, n long").groupBy("name").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, movable: int, classes: int, rounds: int = 8) -> np.ndarray:
    """The class of each unit, from the counts of unit pairs; only the first ``movable`` units change class.

    The others keep a class of their own behind the first ``classes``. Words
    start in turn by frequency. The likelihood of a clustering is the sum of
    N log N over class pairs, less that over the classes as left and right side.
    """
    units = len(pairs)
    of = np.r_[np.arange(movable) % classes, classes + np.arange(units - movable)]
    k = classes + units - movable
    member = np.zeros((units, k))
    member[np.arange(units), of] = 1
    right, left = pairs @ member, pairs.T @ member  # of each unit, by the class of its neighbour
    table = member.T @ right
    for _ in range(rounds):
        moved = 0
        for w in range(movable):
            a, own, r, l = of[w], pairs[w, w], right[w].copy(), left[w].copy()
            r[a] -= own
            l[a] -= own
            table[a] -= r
            table[:, a] -= l
            table[a, a] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            some = table[:classes]
            gain = (entropy(some + r) - entropy(some)).sum(axis=1) + (entropy(table[:, :classes].T + l) - entropy(table[:, :classes].T)).sum(axis=1)
            corner = np.diag(table)[:classes]  # row and column cross there
            gain += entropy(corner + r[:classes] + l[:classes] + own) + entropy(corner) - entropy(corner + r[:classes]) - entropy(corner + l[:classes])
            gain -= entropy(rows[:classes] + r.sum() + own) - entropy(rows[:classes]) + entropy(columns[:classes] + l.sum() + own) - entropy(columns[:classes])
            b = int(gain.argmax())
            table[b] += r
            table[:, b] += l
            table[b, b] += own
            if b != a:
                moved += 1
                of[w] = b
                for side, counts in ((right, pairs[:, w]), (left, pairs[w])):
                    side[:, a] -= counts
                    side[:, b] += counts
        if moved <= movable // 100:
            break
    return of


class Codes(dict):
    """A number for each word of a bounded table; any other word has that of its length, from ``free`` on."""

    def __init__(self, known: dict[bytes, int], free: int) -> None:
        super().__init__(known)
        self.free = free

    def of(self, found: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.get, found, itertools.repeat(-1)), np.int64, len(found))
        others = np.flatnonzero(at < 0)
        lengths = np.fromiter((len(found[i]) for i in others.tolist()), np.int64, len(others))
        at[others] = self.free + np.minimum((lengths + 1) // 2, LENGTHS)
        return at


def code_pairs(texts: DataFrame, codes: Codes) -> np.ndarray:
    """How often each code follows each, where texts lie between end tokens."""
    k = codes.free + LENGTHS + 1

    def count(batches):
        total = np.zeros(k * k, np.int64)
        for batch in batches:
            for text in batch.text:
                at = codes.of([END, *words(text), END])
                pairs = at[:-1] * k + at[1:]
                if len(pairs) < k:
                    np.add.at(total, pairs, 1)
                else:
                    total += np.bincount(pairs, minlength=k * k)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"pair": at, "n": total[at]})

    found = texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most k * k rows
    table = np.zeros(k * k)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(k, k)


def neighbour_classes(texts: DataFrame, codes: Codes) -> DataFrame:
    """``name`` of every word outside the table, with ``slots`` and ``counts``: how often each code follows it (slot: the code) or precedes it (``width`` more).

    A word has one row from each million or so tokens.
    """
    width = codes.free + LENGTHS + 1

    def count(found):
        number: dict[bytes, int] = {}
        near = codes.of(found)
        others = np.flatnonzero(near > codes.free)  # the end token has the first free code
        at = np.full(len(found), -1)
        at[others] = np.fromiter((number.setdefault(found[i], len(number)) for i in others.tolist()), np.int64, len(others))
        right, left = np.flatnonzero(at[:-1] >= 0), np.flatnonzero(at[1:] >= 0) + 1
        cells, n = np.unique(np.r_[at[right] * 2 * width + near[right + 1], at[left] * 2 * width + width + near[left - 1]], return_counts=True)
        offsets = pa.array(np.searchsorted(cells, np.arange(len(number) + 1) * 2 * width), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (cells % (2 * width), n)]
        return pa.RecordBatch.from_arrays([pa.array([name(w) for w in number], pa.int64()), *lists], names=["name", "slots", "counts"])

    def run(batches):
        found = [END]
        for batch in batches:
            for text in batch.column(0):
                found += words(text.as_py())
                found.append(END)
                if len(found) > 1_000_000:
                    yield count(found)
                    found = [END]
        yield count(found)

    return texts.mapInArrow(run, "name long, slots array<int>, counts array<int>")


def best_classes(word: np.ndarray, slots: np.ndarray, counts: np.ndarray, table: np.ndarray, few: np.ndarray, classes: int) -> np.ndarray:
    """The class, of the first ``classes``, in which each word raises the likelihood most while all others stay.

    ``word`` rises from 0 without gaps. ``table`` holds the count of each class
    beside each slot, ``few`` what 0, 1, 2 ... more there add to its N log N.
    """
    gain = few[np.minimum(counts, len(few) - 1), slots]
    many = np.flatnonzero(counts >= len(few))
    gain[many] = entropy(table[slots[many]] + counts[many, None]) - entropy(table[slots[many]])
    gain = np.add.reduceat(gain, np.flatnonzero(np.diff(word, prepend=-1)))
    half = len(table) // 2
    for total, side in ((table[:half].sum(axis=0), slots < half), (table[half:].sum(axis=0), slots >= half)):
        n = np.bincount(word[side], counts[side], len(gain))[:, None]
        gain -= entropy(total + n) - entropy(total)
    return gain.argmax(axis=1)


def placed(beside: DataFrame, pairs: np.ndarray, classes: int) -> DataFrame:
    """``name`` and best ``class`` of every word of :func:`neighbour_classes`, by the pair counts of classes.

    A word's rows are sorted next to each other and added up as they come.
    """
    table = np.vstack([pairs[:classes].T, pairs[:, :classes]])  # by slot and class
    tasks = int(beside.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # placing words takes longer than their size suggests

    def place(batches):
        few = np.array([entropy(table + n) - entropy(table) for n in range(FEW)])
        carried = [np.zeros(0, np.int64)] * 3
        for batch in itertools.chain(batches, [None]):
            names, slots, counts = carried
            if batch is not None:
                lengths = np.diff(batch.column("slots").offsets.to_numpy())
                names = np.r_[names, np.repeat(batch.column("name").to_numpy(), lengths)]
                slots, counts = (np.r_[old, batch.column(c).flatten().to_numpy()] for old, c in ((slots, "slots"), (counts, "counts")))
            if not len(names):
                continue
            of, word = np.unique(names, return_inverse=True)
            cells, at = np.unique(word * len(table) + slots, return_inverse=True)
            word, slots, counts = cells // len(table), cells % len(table), np.bincount(at, counts).astype(np.int64)
            if batch is not None:  # the last word may go on in the next batch
                last = word == len(of) - 1
                carried = [of[word[last]], slots[last], counts[last]]
                of, word, slots, counts = of[:-1], word[~last], slots[~last], counts[~last]
            new = np.zeros(len(of), np.int32)
            for i in range(0, len(of), 2000):
                a, b = np.searchsorted(word, [i, i + 2000])
                new[i : i + 2000] = best_classes(word[a:b] - i, slots[a:b], counts[a:b], table, few, classes)
            yield pa.RecordBatch.from_pydict({"name": pa.array(of), "class": pa.array(new)})

    return beside.repartition(tasks, "name").sortWithinPartitions("name").mapInArrow(place, "name long, class int")


@dataclass(frozen=True)
class ClassModel:
    """The trained model.

    ``known``: class and count of frequent words and the end token;
    ``transitions``: log10 P(class | class); ``emissions``: log10 of each class's
    word total; ``tokens``, ``distinct``: of the training texts; ``counts``:
    name, count and class of all words.
    """

    known: dict[bytes, tuple[int, int]]
    transitions: np.ndarray
    emissions: np.ndarray
    tokens: int
    distinct: int
    counts: DataFrame


def frequent_words(counts: DataFrame, most: int) -> list[tuple[int, bytes, int]]:
    """Name, word and count of the end token and of about the ``most`` most frequent words, in order."""
    level = F.floor(16 * F.log2("n"))  # a few hundred levels at most, whatever the corpus
    least, held = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.level
    found = counts.where((F.length("word") == 0) | (level >= F.lit(least))).select("name", "word", "n").toArrow().to_pylist()
    return sorted(((r["name"], r["word"], r["n"]) for r in found), key=lambda r: (-r[2], r[1]))


def fit(docs: DataFrame, text: str = "text", clustered: int = 2000, classes: int = 100, looked_up: int = 200_000) -> ClassModel:
    """Count all words over all documents, and cluster all of them into ``classes``.

    The ``clustered`` most frequent words are exchanged one at a time, until few
    move. Then every other word takes the class in which it raises the likelihood
    most, by its neighbours' classes; other neighbours than the frequent ones count
    by their length. Tasks hold the classes of the ``looked_up`` most frequent
    words. A null text is a text without words.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(text).cast("string").alias("text"))
    counts = word_counts(texts).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, looked_up)
    first = [w for _, w, _ in top if w != END][:clustered]
    k = classes + LENGTHS + 1  # the end token has the first class behind the learned ones

    codes = Codes({w: i for i, w in enumerate(first)}, len(first))
    pairs = code_pairs(texts, codes)
    start = exchange(pairs, len(first), classes)
    member = np.eye(k)[np.r_[start[: len(first)], np.arange(classes, k)]]
    learned = dict(zip(first, start.tolist()))
    end_too = Codes(learned | {END: classes}, classes)
    rest = placed(neighbour_classes(texts, end_too), member.T @ pairs @ member, classes).checkpoint()
    others = F.broadcast(spark.createDataFrame([(i,) for i, w, _ in top if w not in end_too], "name long"))
    words_of = {i: w for i, w, _ in top}
    learned |= {words_of[r["name"]]: r["class"] for r in rest.join(others, "name").toArrow().to_pylist()}  # at most the looked-up words
    of_first = spark.createDataFrame([(name(w), learned[w]) for w in first], "name long, class int")
    end = spark.createDataFrame([(name(END), classes)], "name long, class int")
    counts = sized(counts.join(rest.union(of_first).union(end), "name").select("name", "n", "class"), F.lit(20))

    between = spread(code_pairs(texts, Codes(learned, classes)), rare_classes(counts, [i for i, _, _ in top], k), classes)
    overall = (between.sum(axis=0) + 1) / (between.sum() + k)
    transitions = np.log10((between + 10 * overall) / (between.sum(axis=1, keepdims=True) + 10))
    totals, sizes = np.zeros(k), np.zeros(k)
    sizes[classes:] = 1  # for words never seen
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row["class"]] += row.n
        sizes[row["class"]] += row.v
    known = {w: (learned.get(w, classes), n) for _, w, n in top}
    return ClassModel(known, transitions, np.log10(np.maximum(totals + ADDED * sizes, ADDED)), tokens, distinct, counts)


def rare_classes(counts: DataFrame, top: list[int], k: int) -> np.ndarray:
    """How many tokens of each class come from words outside the table, by their length class."""
    held = F.broadcast(counts.sparkSession.createDataFrame([(i,) for i in top], "name long"))
    length = F.col("name").bitwiseAND(F.lit(15))
    out = np.zeros((LENGTHS + 1, k))
    for row in counts.join(held, "name", "left_anti").groupBy(length.alias("length"), "class").agg(F.sum("n").alias("n")).collect():
        out[row.length, row["class"]] = row.n
    return out


def spread(pairs: np.ndarray, rare: np.ndarray, classes: int) -> np.ndarray:
    """The pair counts with each length class, under which rare words were counted, dealt to the classes that these words have."""
    deal = np.eye(len(pairs))
    total = rare.sum(axis=1)
    some = np.flatnonzero(total)
    deal[classes + some] = rare[some] / total[some, None]
    return deal.T @ pairs @ deal


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """Log10 probabilities of every text, with ``key`` and the ``extra`` columns.

    ``n_tokens`` counts the words and the end, ``n_known`` those seen in
    training; ``base_score`` is that of single words with 0.1 added to each count,
    ``score`` that of the class model, ``perplexity`` follows from it. A null
    text is an empty one: an end token alone.
    """
    extra = extra or {}
    known, transitions, emissions = model.known, model.transitions, model.emissions
    k = len(emissions)
    classes = k - LENGTHS - 1
    places_of = {w: i for i, w in enumerate(known)}
    class_at = np.array([c for c, _ in known.values()] + [-1])  # the last place is for words outside the table
    log_at = np.array([np.log10(n + ADDED) for _, n in known.values()] + [0.0])

    fields = "row long, a long, b long, a_known int, b_known int, times int, n_tokens long, n_known long, logs double, places double"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def rows(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                out = []
                names: dict[bytes, int] = {}
                for row, t in zip(*(column[start : start + 500].to_pylist() for column in batch.columns)):
                    found = [END, *words(t), END]
                    at = np.fromiter(map(places_of.get, found, itertools.repeat(-1)), np.int64, len(found))
                    c = class_at[at]
                    rare = at < 0
                    alone = name(b" %d" % row)  # no word has a space, so this joins nothing
                    open_pairs = rare[:-1] | rare[1:]
                    own = c[1:][~rare[1:]]
                    places = transitions[c[:-1], c[1:]][~open_pairs].sum() - emissions[own].sum()
                    out.append((row, alone, alone, 0, 0, 0, len(found) - 1, len(own), float(log_at[at[1:]].sum()), float(places)))
                    for i in np.flatnonzero(rare).tolist():
                        if found[i] not in names:
                            names[found[i]] = name(found[i])
                    of = c.tolist()
                    pairs = Counter((found[i] if of[i] < 0 else of[i], found[i + 1] if of[i + 1] < 0 else of[i + 1]) for i in np.flatnonzero(open_pairs).tolist())
                    for (a, b), n in pairs.items():
                        sides = [(alone, w) if isinstance(w, int) else (names[w], -1) for w in (a, b)]
                        out.append((row, sides[0][0], sides[1][0], sides[0][1], sides[1][1], n, 0, 0, 0.0, 0.0))
                yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*out), schema)], schema=schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).cast("string").alias("text"), *(c.alias(n) for n, c in extra.items()))
    parts = numbered.select("row", "text").mapInArrow(rows, fields)
    for side in ("a", "b"):  # words outside the table
        parts = parts.join(model.counts.select(F.col("name").alias(side), F.col("n").alias(f"{side}_n"), F.col("class").alias(f"{side}_class")), side, "left")
    numbers = lambda values: F.split(F.lit(",".join(map(repr, values.ravel().tolist()))), ",").cast("array<double>")
    at = lambda side: F.when(F.col(f"{side}_known") >= 0, F.col(f"{side}_known")).otherwise(F.coalesce(f"{side}_class", classes + F.col(side).bitwiseAND(F.lit(15)))).cast("int")
    seen = F.coalesce("b_n", F.lit(0))
    looked = F.when(F.col("b_known") < 0, F.col("times")).otherwise(0)
    sums = parts.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(seen > 0, looked).otherwise(0))).alias("n_known"),
        (F.sum("logs") + F.sum(looked * F.log10(seen + ADDED))).alias("logs"),
        # a looked-up word's count over its class total is part of logs and places
        (F.sum("places") + F.sum(F.col("times") * F.get(numbers(transitions), at("a") * k + at("b")) - looked * F.get(numbers(emissions), at("b")))).alias("places"),
    )
    base = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return (
        numbered.drop("text")
        .join(sums, "row")
        .select(F.col("id").alias(key), *extra, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), (F.col("logs") + F.col("places")).alias("score"))
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
