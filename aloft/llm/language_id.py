"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter triple is bound into one
vector as the product of its letters' vectors, rotated by their place; a text is
the sum of its triples, and a language prototype the sum over its texts. A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import TextFunction, map_texts

DIMENSIONS = 1024
BATCH = 128
SLICE = 8192  # letter triples bound at a time
UNKNOWN = "und"


@dataclass(frozen=True)
class Profiles:
    """``names`` of the languages and their prototypes (unit length, one row each), less their common ``mean``."""

    names: list[str]
    prototypes: np.ndarray


class Letters:
    """Letter vectors and the vectors of texts. A letter's vector depends on its code point alone."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        self.number = np.full(0x110000, -1, np.int32)  # by code point; 0: anything that isn't a letter
        self.vectors = np.empty((0, 3, dimensions), np.int8)
        self._learn(np.array([32]))

    def _learn(self, points: np.ndarray) -> None:
        new = []
        for p in points.tolist():
            if p != 32 and not chr(p).isalpha():
                self.number[p] = 0
                continue
            self.number[p] = len(self.vectors) + len(new)
            letter = np.random.default_rng(p).choice(np.array([-1, 1], np.int8), self.dimensions)
            new.append([np.roll(letter, 2), np.roll(letter, 1), letter])
        if new:
            self.vectors = np.concatenate([self.vectors, np.array(new, np.int8)])

    def triples(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct letter triples and their counts. Runs of other characters count as one space."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        numbers = self.number[points]
        if (numbers < 0).any():
            self._learn(np.unique(points[numbers < 0]))
            numbers = self.number[points]
        numbers = numbers[np.r_[True, (numbers[1:] > 0) | (numbers[:-1] > 0)]].astype(np.int64)
        if len(numbers) < 3:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(numbers[:-2] << 42 | numbers[1:-1] << 21 | numbers[2:], return_counts=True)

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One vector per text; zeros for a text without letters."""
        found = [self.triples(t) for t in texts]
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        if not len(keys):
            return np.zeros((len(texts), self.dimensions), np.float32)
        order = np.argsort(at, kind="stable")
        of = np.repeat(np.arange(len(texts)), [len(k) for k, _ in found])[order]
        at, times = at[order], np.concatenate([n for _, n in found])[order]
        total = np.zeros((len(texts), self.dimensions), np.float32)
        low = (1 << 21) - 1
        for start in range(0, len(keys), SLICE):
            k = keys[start : start + SLICE]
            some = slice(*np.searchsorted(at, [start, start + SLICE]))
            counts = np.zeros((len(texts), len(k)), np.float32)
            counts[of[some], at[some] - start] = times[some]
            bound = self.vectors[k >> 42, 0] * self.vectors[k >> 21 & low, 1] * self.vectors[k & low, 2]
            total += counts @ bound.astype(np.float32)
        return total


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 3000) -> Profiles:
    """Prototypes from about ``per_language`` texts of each language, picked by a hash of the text.

    Rows without text or language are left out. The texts are bundled in tasks;
    the driver gets one vector per language and task. The languages must be few
    enough to hold a prototype of each in memory.
    """
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    picked = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def profile(batches):
        letters, sums = Letters(), {}
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.iloc[start : start + BATCH]
                vectors = unit(letters.bundle(part.text.tolist()))
                for lang in part.lang.unique():
                    sums[lang] = sums.get(lang, 0) + vectors[(part.lang == lang).to_numpy()].sum(axis=0)
        yield pd.DataFrame({"lang": list(sums), "vector": [v.astype(float).tolist() for v in sums.values()]})

    total: dict[str, np.ndarray] = {}
    for row in picked.mapInPandas(profile, "lang string, vector array<double>").toLocalIterator():
        total[row.lang] = total.get(row.lang, 0) + np.array(row.vector)
    names = sorted(total)
    return Profiles(names, unit(np.array([total[n] for n in names])).astype(np.float32) if names else np.zeros((0, DIMENSIONS), np.float32))


def identify(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (the cosine, 0 at least) of every row.

    A null text, a text without letters, or an empty model gives ``und`` and 0.
    """

    def make() -> TextFunction:
        letters = Letters()
        middle = profiles.prototypes.mean(axis=0) if len(profiles.names) > 1 else 0.0
        apart = unit(profiles.prototypes - middle)  # what the languages share tells nothing

        def of(texts: list[str | None]) -> dict[str, list]:
            names, scores = [], []
            for start in range(0, len(texts), BATCH):
                vectors = unit(letters.bundle([t or "" for t in texts[start : start + BATCH]]))
                if not profiles.names:
                    names += [UNKNOWN] * len(vectors)
                    scores += [0.0] * len(vectors)
                    continue
                best = ((vectors - middle) @ apart.T).argmax(axis=1)
                cosine = np.clip((vectors * profiles.prototypes[best]).sum(axis=1), 0, 1)
                some = vectors.any(axis=1)
                names += [profiles.names[b] if s else UNKNOWN for b, s in zip(best, some)]
                scores += np.where(some, cosine, 0.0).astype(float).tolist()
            return {"lang_pred": names, "score": scores}

        return of

    return map_texts(docs, text, [key], "lang_pred string, score double", make)
