"""Text quality by a factorisation machine over words, structure and metadata.

Inputs are the shares of hashed words, figures on the structure of a text (symbols, capitals, repeats, line and word
lengths) and the recorded length. Beside a weight for each input, each pair of inputs has one: the product of two short
factor vectors. The sum over all pairs costs no more than one pass over the inputs, since it equals half of
(sum of v*x) squared minus the sum of (v*x) squared, for each factor.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text, labelled_sample

#: Hash values of words.
WORDS = 4096
_SYMBOLS, _DIGITS, _CAPITALS, _MARKS = b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), b"!?"


def structure(text: bytes, words: list[bytes], n_chars: int | None) -> list[float]:
    """Figures on the structure of a text, and its recorded length."""
    n, size = max(len(words), 1), max(len(text), 1)
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    lines = [x for x in text.split(b"\n") if x.strip()]
    return [
        np.log1p(len(words)), len(text) / n / 10, 10 * share(_SYMBOLS), 10 * share(_DIGITS), share(_CAPITALS), 10 * share(_MARKS),
        10 * share(b".,"), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)), float(not words), np.log1p(max(n_chars or 0, 0)), float(n_chars is None),
    ]


def inputs(texts: list[bytes], lengths: list[int | None]) -> np.ndarray:
    """One row a text: shares of hashed words, then structure and metadata."""
    rows = []
    for text, n_chars in zip(texts, lengths):
        words = text.split()
        hashed = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS
        rows.append(np.concatenate([np.bincount(hashed, minlength=WORDS) / max(len(words), 1), structure(text, words, n_chars)]))
    return np.array(rows, np.float32).reshape(len(rows), -1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x[:, :WORDS], np.clip((x[:, WORDS:] - self.mean) / self.scale, -5, 5)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for scaled inputs."""
        sums = x @ self.factors
        pairs = 0.5 * (sums**2 - x**2 @ self.factors**2).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> QualityModel:
    """Fit on raw inputs by stochastic gradient steps of adaptive size (Adam) on small batches."""
    dense = x[:, WORDS:]
    rng = np.random.default_rng(seed)
    model = QualityModel(dense.mean(0), dense.std(0) + 1e-3, 0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.02, (x.shape[1], rank)).astype(np.float32))
    state = [[0.0, 0.0] for _ in range(3)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            b, step = model.scaled(x[rows]), step + 1
            off = (model.score(b) - y[rows]) / len(rows)
            pull = b.T @ (off[:, None] * (b @ model.factors)) - model.factors * ((b**2).T @ off)[:, None]
            grads = [off.sum(), b.T @ off + decay * model.weights, pull + decay * model.factors]
            moved = []
            for old, grad, s in zip((model.bias, model.weights, model.factors), grads, state):
                s[0], s[1] = 0.9 * s[0] + 0.1 * grad, 0.999 * s[1] + 0.001 * grad**2
                moved.append(old - rate * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8))
            model.bias, model.weights, model.factors = moved
    return model


def _body(text: str, n_chars: str | None) -> Column:
    """Text as bytes and recorded length."""
    length = F.col(n_chars).cast("long") if n_chars else F.lit(None).cast("long")
    return F.struct(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"), length.alias("n"))


def _inputs(rows: list[dict]) -> np.ndarray:
    return inputs([r["t"] for r in rows], [r["n"] for r in rows])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", n_chars: str | None = "n_chars",
                label: str = "quality", per_class: int = 3000) -> QualityModel | None:
    """Fit on at most ``per_class`` labelled texts of either label; None if a label is missing."""
    sample = F.broadcast(labelled_sample(labels, id_col, label, per_class).select(F.col("id").alias("_id"), F.col("label").alias("_label")))
    shown = docs.join(sample, F.col(id_col) == F.col("_id"))
    rows = append_from_text(shown, _body(text, n_chars), ["_label"], "x binary", lambda r: [[x.astype(np.float16).tobytes() for x in _inputs(r)]]).toArrow()
    y = rows["_label"].to_numpy().astype(np.float32)
    if not 0 < y.sum() < len(y):
        return None
    return fit_machine(np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(len(y), -1).astype(np.float32), y)


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str], text: str = "text", n_chars: str | None = "n_chars",
                  accept_at: float = 0.7) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``accept_at``).

    Null and empty texts are scored alike, as texts without words. Without a model every score is 1. Repeated rows
    stay; columns of ``keep`` with the new names are replaced.
    """

    def compute(rows: list[dict]) -> list:
        scores = model.score(model.scaled(_inputs(rows))).astype(float) if model else np.ones(len(rows))
        return [scores, (scores >= accept_at).astype(np.int32)]

    return append_from_text(docs, _body(text, n_chars), keep, "score double, predicted int", compute)
