"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed text statistics. Per class the model
keeps a mean and the Cholesky factor of a covariance shrunk towards its diagonal; a score
is the logistic of the difference of the two Gaussian log densities.

Defined results: a null text counts as empty, an empty text gets the statistics of zero
words and a normal score, and repeated rows are scored alike. A class without examples falls
back to the pooled moments, so that the score is the (smoothed) share of label 1; without any
labelled document every score is 0.5.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

STATISTICS = ("words", "word_length", "symbols", "exclamations", "upper_words", "repeats",
              "top_word", "distinct_pairs", "distinct_words", "distinct_lines", "line_words")

_SYMBOL = re.compile(r"[#*$%&|<>=~^@\\{}\[\]_]")
_EPSILON = 0.01


def _logit(part: float, whole: float) -> float:
    share = part / whole if whole > 0 else 0.0
    return math.log((share + _EPSILON) / (1.0 - share + _EPSILON))


def text_statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS``: logs of sizes, log-odds of shares."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    n = len(words)
    pairs = list(zip(words, words[1:]))
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        math.log1p(n),
        math.log1p(len(text) / max(n, 1)),
        _logit(len(_SYMBOL.findall(text)), len(text)),
        _logit(text.count("!"), len(text)),
        _logit(sum(c for w, c in counts.items() if len(w) > 1 and w.isupper()), n),
        _logit(sum(a == b for a, b in pairs), len(pairs)),
        _logit(max(counts.values(), default=0), n),
        _logit(len(set(pairs)), len(pairs)) if pairs else _logit(1, 1),
        _logit(len(counts), n) if n else _logit(1, 1),
        _logit(len(set(lines)), len(lines)) if lines else _logit(1, 1),
        math.log1p(n / max(len(lines), 1)),
    ]


def document_statistics(text: Column | str) -> Column:
    """The statistics vector of each text."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(value) for value in texts], dtype=object)

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussians: per class the log prior, the mean and the Cholesky factor."""

    log_prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        densities = []
        for prior, mean, factor in zip(self.log_prior, self.mean, self.factor):
            z = np.linalg.solve(factor, (vectors - mean).T)
            densities.append(prior - 0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return densities[1] - densities[0]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.log_odds(vectors), -30.0, 30.0)))


def fit_quality(examples: DataFrame, statistics: str = "statistics", label: str = "label",
                shrinkage: float = 0.02, floor: float = 1e-3) -> QualityModel:
    """Fit the classifier on every labelled row of ``examples``.

    One aggregation gathers each class's count, sums and products, so only a few hundred
    numbers reach the driver whatever the number of rows. ``shrinkage`` pulls covariances
    towards their diagonal; ``floor`` adds that share of the pooled variances, which keeps
    a statistic that is constant within a class usable.
    """
    d = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(d)]
    sums = [F.sum(x[i]) for i in range(d)]
    products = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = (examples.filter(F.col(label).isin(0, 1) & F.col(statistics).isNotNull())
            .groupBy(F.col(label).cast("int").alias("class"))
            .agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"),
                 F.array(*products).alias("products")).collect())
    if not rows:
        return QualityModel(np.full(2, math.log(0.5)), np.zeros((2, d)), np.stack([np.eye(d)] * 2))
    upper = np.triu_indices(d)
    moments = {}
    for row in rows:
        second = np.zeros((d, d))
        second[upper] = row["products"]
        moments[row["class"]] = (row["n"], np.array(row["sums"]), second + np.triu(second, 1).T)
    pooled = tuple(sum(parts) for parts in zip(*moments.values()))

    def gaussian(n, sums, second):
        mean = sums / n
        return mean, second / n - np.outer(mean, mean)

    spread = np.maximum(np.diag(gaussian(*pooled)[1]), 1e-6)
    total = pooled[0]
    priors, means, factors = [], [], []
    for label_class in (0, 1):
        mean, covariance = gaussian(*moments.get(label_class, pooled))
        covariance = (1.0 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        count = moments[label_class][0] if label_class in moments else 0
        priors.append(math.log((count + 0.5) / (total + 1.0)))
        means.append(mean)
        factors.append(np.linalg.cholesky(covariance + np.diag(floor * spread)))
    return QualityModel(np.array(priors), np.array(means), np.array(factors))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each statistics vector; higher means label 1 is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(model.scores(np.vstack(vectors)) if len(vectors) else [], dtype=float)

    return score(statistics)
