"""Finding benchmark passages in a corpus, exact or reworded, by latent semantic retrieval.

Passages of the corpus, as TF-IDF vectors over the benchmark's words, are reduced
to latent dimensions by a distributed randomised SVD. Windows
of each document whose cosine with a benchmark item is high are candidates; a
longest common subsequence of words and a check of the item's answer, its last
sentence, decide. Items of a few words are sought as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import TextFunction, filter_texts, map_texts

BLOCK = 8  # words; items of up to three blocks are sought in windows of two, longer ones in windows of four
PASSAGE = 64  # words
SLICE = 1024  # passages or windows of a text held at a time
PIECE = 64  # words of the benchmark whose counts are added up together
LEAST = 8  # words; shorter items must stand in the text word for word
MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, MARKS).split()


@dataclass(frozen=True)
class Items:
    """The benchmark: ids, the words of each item, and where its answer begins."""

    ids: list
    words: list[list[bytes]]
    answers: list[int]

    @property
    def vocabulary(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(sorted(set().union(*self.words)))}


def read_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Items:
    """The benchmark's items, which must fit in memory; those without words are left out."""
    ids, words, answers = [], [], []
    for name, value in benchmark.select(item, text).where(F.col(text).isNotNull()).distinct().orderBy(item, text).toLocalIterator():
        if found := plain_words(value):
            sentences = [n for s in re.split(r"(?<=[.!?])\s+", value) if (n := len(plain_words(s)))]
            ids.append(name)
            words.append(found)
            answers.append(len(found) - sentences[-1] if len(sentences) > 1 else 0)
    return Items(ids, words, answers)


def words_together(docs: DataFrame, vocabulary: dict[bytes, int], draw: np.ndarray) -> np.ndarray:
    """What the passages of all documents say of each word of the vocabulary, a row each.

    The first columns are C·``draw``, where C holds how often words stand in the
    same passage; the last counts the passages with the word. One more row ends
    in the number of passages. With whole numbers in ``draw`` all sums are exact,
    so they don't depend on how the documents are dealt to tasks.
    """
    size, width = draw.shape

    def count(batches):
        total = np.zeros((size + 1, width + 1))
        for text in (t for batch in batches for t in batch.column(0).to_pylist()):
            found = np.array([vocabulary.get(w, -1) for w in plain_words(text)], np.int64)
            total[-1, -1] += -(-len(found) // PASSAGE)
            for some in (found[i : i + SLICE * PASSAGE] for i in range(0, len(found), SLICE * PASSAGE)):
                at = np.flatnonzero(some >= 0)
                if len(at):
                    terms, column = np.unique(some[at], return_inverse=True)
                    shape = (len(some) // PASSAGE + 1, len(terms))
                    passages = np.bincount(at // PASSAGE * len(terms) + column, minlength=shape[0] * shape[1]).reshape(shape).astype(np.float32)
                    total[terms, :-1] += passages.T @ (passages @ draw[terms])
                    total[terms, -1] += np.count_nonzero(passages, axis=0)
        for start in range(0, size + 1, PIECE):
            yield piece(start, total[start : start + PIECE])

    def piece(start: int, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "part": pa.array([rows.ravel()], pa.list_(pa.float64()))})

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(batch.column("start").to_pylist(), batch.column("part")):
                totals[start] = totals.get(start, 0) + part.values.to_numpy()
        for start, rows in totals.items():
            yield piece(start, rows)

    fields = "start int, part array<double>"
    out = np.zeros((size + 1, width + 1))
    for row in docs.mapInArrow(count, fields).repartition("start").mapInArrow(add, fields).toLocalIterator():  # the size of the table, whatever that of the corpus
        out[row.start : row.start + PIECE] = np.reshape(row.part, (-1, width + 1))
    return out


def latent_space(docs: DataFrame, items: Items, text: str = "text", dimensions: int = 128, seed: int = 7) -> np.ndarray:
    """A row of weights for each word of the benchmark: its IDF times its place in the latent space.

    Both come from the passages of all documents: tasks sketch the passages'
    word-by-word matrix C as C·G for a random G, and the leading eigenvectors
    follow from the sketch alone (Nystroem's method); C of a few words is kept whole. Each is weighted by the
    inverse root of its singular value, since the strongest ones only tell
    languages apart.
    """
    vocabulary = items.vocabulary
    size = len(vocabulary)
    width = dimensions + 32
    draw = np.eye(size, dtype=np.float32) if size <= width else np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (size, width))
    known = docs.select(F.col(text).cast("string").alias("text")).where("text is not null")
    found = words_together(known, vocabulary, draw)
    idf = np.log((1 + found[-1, -1]) / (1 + found[:-1, -1])) + 1e-3
    sketched = idf[:, None] * found[:-1, :-1]  # C, weighted by IDF on both sides, applied to draw / idf
    core = (draw / idf[:, None]).T @ sketched
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(), 1e-9) * 1e-7
    if not good.any():
        return np.ones((size, 1), np.float32)
    basis, singular, _ = np.linalg.svd(sketched @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (idf[:, None] * basis[:, :dimensions] / np.sqrt(singular[:dimensions])).astype(np.float32)


def common_words(item: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Bits of the item's words that a longest common subsequence with ``words`` uses (bit-parallel)."""
    full = (1 << length) - 1
    state = full
    for w in words:
        if m := item.get(w):
            u = state & m
            state = (state + u | state - u) & full
    return full & ~state


def item_finder(items: Items, space: np.ndarray, cosine: float, share: float, answer_share: float) -> Callable[[str | None], list[tuple]]:
    """Function of a text: the items it holds, each with the share of its words found in order, the largest first."""
    vocabulary = items.vocabulary
    weights = np.vstack([space, np.zeros((1, space.shape[1]), np.float32)])
    vectors = np.array([weights[[vocabulary[w] for w in words]].sum(axis=0) for words in items.words]) if items.ids else np.zeros((0, 1))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    masks = []
    for words in items.words:
        mask: dict[bytes, int] = {}
        for i, w in enumerate(words):
            mask[w] = mask.get(w, 0) | 1 << i
        masks.append(mask)
    rest, longest = len(vocabulary), max(map(len, items.words), default=0)
    lengths = np.array([len(words) for words in items.words])
    short, long = ((of, vectors[of].T) for of in (np.flatnonzero((lengths >= LEAST) & (lengths <= 3 * BLOCK)), np.flatnonzero(lengths > 3 * BLOCK)))

    exact = np.flatnonzero(lengths < LEAST)
    sought = {i: np.array([vocabulary[w] for w in items.words[i]]) for i in exact.tolist()}

    every = np.full((len(items.words), longest), rest + 1)  # numbers of each item's distinct words; the filler counts as present
    for row, mask in zip(every, masks):
        row[: len(mask)] = [vocabulary[w] for w in mask]

    def candidates(windows: np.ndarray, some: tuple[np.ndarray, np.ndarray], step: int, possible: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        """Where windows, ``step`` blocks apart, lie in the text, each with one of ``some`` items that it is like and that is ``possible``."""
        own, directions = some
        own, directions = own[possible[own]], directions[:, possible[own]]
        for start in range(0, len(windows) if len(own) else 0, SLICE):
            part = windows[start : start + SLICE]
            like = part @ directions >= cosine * np.sqrt(np.einsum("ij,ij->i", part, part))[:, None] + 1e-9
            for at, i in zip(*(x.tolist() for x in np.nonzero(like))):
                yield ((start + at) * step * BLOCK, (start + at + 2) * step * BLOCK), int(own[i])

    def stands(item: np.ndarray, numbers: np.ndarray) -> bool:
        """Whether the item's words follow each other in the text."""
        at = np.flatnonzero(numbers[: max(0, len(numbers) - len(item) + 1)] == item[0])
        for i in range(1, len(item)):
            at = at[numbers[at + i] == item[i]]
        return len(at) > 0

    def find(text: str | None) -> list[tuple]:
        words = plain_words(text)
        if not words or not items.ids:
            return []
        numbers = np.array([vocabulary.get(w, rest) for w in words])
        present = np.zeros(rest + 2, bool)
        present[numbers] = present[-1] = True
        possible = (~present[every]).sum(axis=1) <= (1 - share) * lengths  # each missing word costs a place at least
        filled = np.pad(numbers, (0, -len(numbers) % (2 * BLOCK)), constant_values=rest)  # so that windows of four reach the text's end
        first, *others = filled.reshape(-1, BLOCK).T
        blocks = weights.take(first, axis=0)
        for place in others:
            blocks += weights.take(place, axis=0)
        pairs = blocks[:-1] + blocks[1:]
        fours = pairs if len(pairs) == 1 else pairs[:-2:2] + pairs[2::2]
        shares = {i: 1.0 for i in exact[possible[exact]].tolist() if stands(sought[i], numbers)}
        last, around = None, set()
        for at, i in chain(candidates(pairs, short, 1, possible), candidates(fours, long, 2, possible)):
            if at != last:
                last, around = at, set(words[max(0, at[0] - longest) : at[1] + longest])
            length, answer = len(items.words[i]), items.answers[i]
            if len(masks[i].keys() - around) > (1 - share) * length:  # too many are missing near the window
                continue
            near = words[max(0, at[0] - length) : at[1] + length]
            used = common_words(masks[i], length, near)
            found = used.bit_count() / length
            if found >= share and found > shares.get(i, 0.0) and (used >> answer).bit_count() >= answer_share * (length - answer):
                shares[i] = found
        return [(items.ids[i], share) for i, share in sorted(shares.items(), key=lambda x: (-x[1], x[0]))]

    return find


@dataclass(frozen=True)
class Detector:
    """What the search for a benchmark needs: its items, the latent space and the three thresholds."""

    items: Items
    space: np.ndarray
    cosine: float = 0.45
    share: float = 0.7
    answer_share: float = 0.5

    def finder(self) -> Callable[[str | None], list[tuple]]:
        return item_finder(self.items, self.space, self.cosine, self.share, self.answer_share)


def fit(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> Detector:
    """Read the benchmark and learn the latent space from all documents."""
    items = read_items(benchmark, item, item_text)
    return Detector(items, latent_space(docs, items, text) if items.ids else np.zeros((0, 1), np.float32))


def contamination(docs: DataFrame, detector: Detector, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``contaminated``, the ``item`` found best (as text), the ``share`` of its words found in order, and all ``items`` found with theirs.

    Null and empty texts, and an empty benchmark, give false, null, 0 and no items.
    """

    def make() -> TextFunction:
        find = detector.finder()

        def of(texts: list[str | None]) -> dict[str, list]:
            found = [[{"item": str(i), "share": share} for i, share in find(t)] for t in texts]
            best = [items[0] if items else {"item": None, "share": 0.0} for items in found]
            return {"contaminated": [bool(items) for items in found], "item": [b["item"] for b in best], "share": [b["share"] for b in best], "items": found}

        return of

    return map_texts(docs, text, [key], "contaminated boolean, item string, share double, items array<struct<item: string, share: double>>", make)


def without_benchmark(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""

    def make() -> Callable[[list[str | None]], np.ndarray]:
        find = detector.finder()
        return lambda texts: np.array([not find(t) for t in texts], bool)

    return filter_texts(docs, text, make)
