"""Severity of toxic language by ordinal regression on the words of a text.

The model is a cumulative-link one: a text's words add up to one strength f, and the probability that its grade is
at most k is sigmoid(threshold_k - f), with ordered thresholds that share the word weights. It reports the expected
grade. A word counts once a text, through the word itself and its first letters, which carry over to forms that the
labelled texts lack. Only words that stand out in toxic texts get a weight.

The model is fitted on a bounded sample of labelled texts; it then scores every text where it lies, without a shuffle.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text, labelled_sample

#: Hash values of word features.
SPACE = 1 << 24
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its first four and five letters."""
    word = word.strip(_EDGES)
    parts = [f"={word}"] + [f"^{word[:n]}" for n in (4, 5) if len(word) > n]
    return [zlib.crc32(p.encode()) % SPACE for p in parts] if word else []


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def strength(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def above(self, f: np.ndarray) -> np.ndarray:
        """Probability that the grade is above 0, 1, ... for each strength."""
        return _sigmoid(f[:, None] - self.thresholds[None, :])


class _Strengths(dict):
    """Strength by word, worked out at first sight; bounded."""

    def __init__(self, model: ToxicityModel, most: int = 200_000):
        super().__init__()
        self.model, self.most = model, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.model.strength(word)
        return value


def standing_out(texts: list[np.ndarray], toxic: np.ndarray, most: int, least: int = 3) -> np.ndarray:
    """Features found in toxic texts far more often than by chance, from each text's features and its label; of many, the ``most`` that stand out furthest.

    The more features there are, the further the largest of them strays by chance: by sqrt(2 ln n) deviations.
    """
    if not toxic.any() or toxic.all():
        return np.empty(0, np.int64)
    each = lambda rows: np.unique(np.concatenate([np.unique(r) for r in rows] or [np.empty(0, np.int64)]), return_counts=True)
    found, inside = each([t for t, y in zip(texts, toxic) if y])
    other, outside = each([t for t, y in zip(texts, toxic) if not y])
    at = np.minimum(np.searchsorted(other, found), max(len(other) - 1, 0))
    rest = np.where(other[at] == found, outside[at], 0) if len(other) else np.zeros(len(found))
    expected = (inside + rest) * toxic.mean()
    deviations = np.sqrt(2 * np.log(len(found) + len(other)))
    strength = (inside - expected) / np.sqrt(expected * (1 - toxic.mean()))
    strength[inside < least] = 0
    furthest = np.argsort(-strength, kind="stable")[:most]
    return np.sort(found[furthest[strength[furthest] >= deviations]])


def hits(texts: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """How often each text has each of the features ``chosen``, which are sorted."""
    x = np.zeros((len(texts), len(chosen)), np.float32)
    for i, t in enumerate(texts):
        np.add.at(x[i], np.searchsorted(chosen, t[np.isin(t, chosen)]), 1)
    return x


def grades_of(texts: list[np.ndarray], toxic: np.ndarray, marks: int) -> np.ndarray:
    """Grades 0 to 3 for texts that are only known as toxic or not: toxic ones in thirds by their marking words.

    Each half of the texts is graded with words learned from the other half, so no text takes part in its own grade.
    """
    amount, half = np.zeros(len(texts)), np.arange(len(texts)) % 2
    for h in (0, 1):
        learned = standing_out([t for t, k in zip(texts, half) if k != h], toxic[half != h], marks)
        amount[half == h] = hits([t for t, k in zip(texts, half) if k == h], learned).sum(1)
    cuts = np.quantile(amount[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + (amount[:, None] > cuts[None, :]).sum(1), 0)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, row_weights: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4):
    """Weights and ordered thresholds of a cumulative-link model, by gradient ascent with adaptive steps (Adam)."""
    n, top = x.shape[1], int(grades.max())
    params = np.concatenate([np.zeros(n), [1.0], np.zeros(max(top - 1, 0))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    share = row_weights / row_weights.sum()
    for step in range(1, steps + 1):
        w, gaps = params[:n], np.exp(params[n + 1:])
        theta = np.concatenate([[-np.inf], params[n] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        f = x @ w
        high, low = _sigmoid(theta[grades + 1] - f), _sigmoid(theta[grades] - f)
        p = np.maximum(high - low, 1e-12)
        d_theta = np.bincount(grades, share * high * (1 - high) / p, top + 1)[:top] - np.bincount(grades, share * low * (1 - low) / p, top + 1)[1:]
        later = np.cumsum(d_theta[::-1])[::-1]
        grad = np.concatenate([x.T @ (share * (high + low - 1)) - ridge * w, [later[0]], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:n], params[n] + np.concatenate([[0.0], np.cumsum(np.exp(params[n + 1:]))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = 4000, marks: int = 2000, top: int = 1) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other labelled texts, with at most ``marks`` word features.

    Labels are grades from 0 (not toxic) to ``top``, with as many texts of each. If they only say toxic or not, toxic texts are
    graded by marking words learned from other texts. Without toxic labels, or without words that mark them, no text is toxic to the model.
    """
    sample = F.broadcast(labelled_sample(labels, id_col, label, per_class, top))
    shown = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(sample, "id")
    distinct = lambda texts: [[[f for w in sorted(set(t.lower().split())) for f in word_features(w)] for t in texts]]
    rows = append_from_text(shown, F.col("text"), ["label"], "features array<int>", distinct).toArrow()
    labelled = rows["label"].to_numpy()
    toxic = labelled > 0
    texts = [np.asarray(r.values, np.int64) for r in rows["features"]]
    chosen = standing_out(texts, toxic, marks)
    if not len(chosen):
        return ToxicityModel({}, np.array([np.inf]))
    x = hits(texts, chosen)
    grades = np.unique(labelled if top > 1 else grades_of(texts, toxic, marks), return_inverse=True)[1]
    weights, thresholds = fit_ordinal(x, grades, np.ones(len(x)))
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist())), thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", reject_at: float = 0.5) -> DataFrame:
    """The columns ``keep`` with ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic``.

    ``toxic`` holds where a grade above 0 has at least the probability ``reject_at``. A null or empty text has no words
    and thus the lowest severity. Repeated rows stay; columns of ``keep`` with the new names are replaced.
    """
    strengths = []

    def compute(texts: list[str]) -> list:
        if not strengths:
            strengths.append(_Strengths(model))
        known = strengths[0]
        above = model.above(np.array([sum(map(known.__getitem__, set(t.lower().split()))) for t in texts], float))
        each = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]))
        return [above.sum(1), each.argmax(1).astype(np.int32), above[:, 0] >= reject_at]

    return append_from_text(docs, F.coalesce(F.col(text), F.lit("")), keep, "severity double, grade int, toxic boolean", compute)
