"""Toxicity by multiple-instance learning: sentences are scored, documents carry the labels.

A document is toxic if any of its sentences is: the sentence probabilities are
joined by noisy-or, 1 - prod(1 - p). The sentence model is a logistic one over
words and word beginnings, trained from document labels alone.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import TextFunction, filter_texts, map_texts

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class SentenceModel:
    """A sentence's log-odds: ``bias`` and the weight of each word and word beginning in it."""

    bias: float
    weights: dict[str, float]


def features(word: str) -> list[str]:
    """The whole word (marked) and its beginnings, which inflected forms share."""
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def training_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int, chars: int) -> list[tuple[str, int]]:
    """About ``rows`` labelled texts of up to ``chars`` characters per class, chosen by a hash of the key."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    turn = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    share = {r.label: rows / r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where((F.col("label") == value) & (turn < share.get(value, 0.0) * 1_000_000)) for value in (0, 1)]
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= chars)
    return [(r.text, r.label) for r in found.join(F.broadcast(picked[0].union(picked[1])), "key").orderBy("key").select("text", "label").collect()]


def train(sample: list[tuple[str, int]], least: int = 5, features_kept: int = 4000, steps: int = 300, decay: float = 2e-5) -> SentenceModel:
    """Fit the sentence model to document labels by gradient ascent on the noisy-or likelihood.

    Features are those in at least ``least`` toxic documents that are most
    over-represented in them. Without labels of both kinds every score is low.
    """
    toxic = sum(y for _, y in sample)
    if not 0 < toxic < len(sample):
        return SentenceModel(-8.0, {})
    sentences = lambda t: ({f for w in set(WORD.findall(s)) for f in features(w)} for s in SENTENCE.findall(t.lower()) if not s.isspace())
    seen = Counter(f for t, y in sample if y for f in set().union(*sentences(t)))
    seen = {f: n for f, n in seen.items() if n >= least}
    others = Counter(f for t, y in sample if not y for f in set().union(*sentences(t)) & seen.keys())
    lift = {f: np.log((n + 0.5) / toxic) - np.log((others[f] + 0.5) / (len(sample) - toxic)) for f, n in seen.items()}
    kept = sorted((f for f in lift if lift[f] > 0.7), key=lambda f: (-lift[f] * np.sqrt(seen[f]), f))[:features_kept]
    at = {f: i for i, f in enumerate(kept)}
    row, col, of = array("q"), array("q"), array("q")
    for d, (text, _) in enumerate(sample):
        for found in sentences(text):
            for f in found & at.keys():
                row.append(len(of))
                col.append(at[f])
            of.append(d)
    row, col, of = (np.array(x, np.int64) for x in (row, col, of))
    y = np.array([y for _, y in sample], float)
    theta = np.r_[np.zeros(len(kept)), -5.0]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[col], len(of))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clear = np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y))  # log of the chance that no sentence is toxic
        share = np.where(y > 0, np.exp(clear) / np.maximum(-np.expm1(clear), 1e-9), -1.0)
        slope = share[of] * p
        grad = np.r_[np.bincount(col, slope[row], len(kept)), slope.sum()] / len(y) - decay * np.r_[theta[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(theta[-1]), {f: float(w) for f, w in zip(kept, theta) if abs(w) > 1e-3})


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 3000, chars: int = 20_000) -> SentenceModel:
    """Train on a bounded sample: about ``rows`` labelled documents per class of up to ``chars`` characters."""
    return train(training_sample(docs, labels, key, text, label, rows, chars))


def sentence_scorer(model: SentenceModel) -> Callable[[str], tuple[float, int, str]]:
    """Function of a text: its score, and the number and text of the sentence that offends most."""
    weights, bias = model.weights, model.bias
    cache: dict[str, float] = {}
    beginnings = {f for f in weights if not f.endswith("$")}

    def weight(word: str) -> float:
        value = weights.get(f"{word}$", 0.0) + sum(weights[b] for n in BEGINNINGS if len(word) >= n and (b := word[:n]) in beginnings)
        if len(cache) < 200_000:
            cache[word] = value
        return value

    def score(text: str) -> tuple[float, int, str]:
        clear, worst, number, sentence = 0.0, -np.inf, -1, ""
        for i, s in enumerate(s for s in SENTENCE.findall(text) if not s.isspace()):
            known = {w: cache[w] if w in cache else weight(w) for w in set(WORD.findall(s.lower()))}
            z = bias + sum(known.values())
            clear -= np.logaddexp(0.0, z) if z > -20 else 0.0
            if z > worst:
                worst, number, sentence = z, i, s
        return abs(float(np.expm1(clear))), number, sentence.strip()

    return score


def score_documents(docs: DataFrame, model: SentenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1), ``sentence_no`` (from 0) and ``sentence``: the one that offends most.

    Null and empty texts have no sentence: score 0, number -1, an empty sentence.
    """

    def make() -> TextFunction:
        score = sentence_scorer(model)

        def of(texts: list[str | None]) -> dict[str, list]:
            found = [score(t or "") for t in texts]
            return {"score": [x[0] for x in found], "sentence_no": [x[1] for x in found], "sentence": [x[2] for x in found]}

        return of

    return map_texts(docs, text, [key], "score double, sentence_no int, sentence string", make)


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns."""

    def make() -> Callable[[list[str | None]], np.ndarray]:
        score = sentence_scorer(model)
        return lambda texts: np.array([score(t or "")[0] < threshold for t in texts], bool)

    return filter_texts(docs, text, make)
