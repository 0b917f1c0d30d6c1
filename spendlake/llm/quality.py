"""Quality classifier: a regularised quadratic discriminant on text statistics.

Every whole text is described by a few statistics, transformed to be close to
normal (logarithms of counts, log odds of shares with a small prior). The two
classes get their own mean and covariance; the covariances are shrunk towards
their common one and its diagonal. A text's score is the logistic function of
the difference of the class log densities, each from a Mahalanobis distance
by a Cholesky factor computed once.

Class moments are summed over all labelled rows by Spark; only the sums reach
the driver. Null and empty texts have the statistics of an empty text and get
a score like any other. Without labelled rows of both classes every score is
0.5. Labels that are null or of documents not in the table are ignored;
repeated rows count each. An empty table returns an empty table. A document
column named like a result column is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spendlake.llm.texts import annotate

STATISTICS = (
    "length", "letters", "capitals", "digits", "marks", "blanks", "long_words", "short_words",
    "distinct_words", "distinct_nearby", "repeats", "top_word", "lines", "repeated_lines",
)
NEARBY_WORDS = 50
SHRINK_TO_COMMON = 0.2
SHRINK_TO_DIAGONAL = 0.1
ACCEPT = 0.7

_KIND = np.full(256, 3, np.uint8)  # 0 small letters and non-ASCII, 1 capitals, 2 digits, 3 marks, 4 blanks
_KIND[97:123] = _KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 4


def _log_odds(part: float, whole: float, prior: float = 0.1, weight: float = 10.0) -> float:
    """Log odds of a share that starts from a prior worth ``weight`` observations."""
    share = (part + prior * weight) / (whole + weight)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def text_statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of one whole text, in order of ``STATISTICS``."""
    text = text or b""
    size = len(text)
    small, capitals, digits, marks, blanks = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=5).tolist()
    words = text.lower().split()
    count = len(words)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in text.split(b"\n") if line.strip()]
    blocks = [words[i : i + NEARBY_WORDS] for i in range(0, count, NEARBY_WORDS)]
    nearby = sum(len(set(block)) for block in blocks)
    return [
        float(np.log1p(count)),
        _log_odds(small, size, 0.8),
        _log_odds(capitals, size, 0.02),
        _log_odds(digits, size, 0.01),
        _log_odds(marks, size, 0.03),
        _log_odds(blanks, size, 0.15),
        _log_odds(sum(len(w) > 14 for w in counts), len(counts), 0.05),
        _log_odds(sum(len(w) < 4 for w in words), count, 0.3),
        _log_odds(len(counts), count, 0.8),
        _log_odds(nearby / max(len(blocks), 1), count / max(len(blocks), 1), 0.8),
        _log_odds(sum(a == b for a, b in zip(words, words[1:])), count, 0.01),
        _log_odds(max(counts.values(), default=0), count, 0.06),
        _log_odds(len(lines), count, 0.02),
        _log_odds(len(lines) - len(set(lines)), len(lines), 0.05, 5.0),
    ]


def with_statistics(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The documents with ``statistics``, an array of doubles."""

    def prepare():
        return lambda texts: [pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))]

    return annotate(docs, text_column, "statistics array<double>", prepare, keep)


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log normalisers."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [
            constant - 0.5 * np.square((statistics - mean) @ whitener.T).sum(axis=1)
            for mean, whitener, constant in zip(self.means, self.whiteners, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, label_column: str) -> Discriminant | None:
    """Fit on rows with ``statistics`` and a 0/1 label; None if a class is missing."""
    size = len(STATISTICS)

    def moments(batches):
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.array(batch.column(1).to_pylist(), float).reshape(-1, size)
            for k in (0, 1):
                x = rows[labels == k]
                sums[k] += np.r_[len(x), x.sum(axis=0), (x.T @ x).ravel()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], sums.shape[1])), pa.array(np.tile(np.arange(sums.shape[1]), 2)), pa.array(sums.ravel())],
            ["label", "entry", "value"],
        )

    partial = labelled.where(F.col(label_column).isin(0, 1)).select(label_column, "statistics").mapInArrow(
        moments, "label long, entry long, value double"
    )
    sums = np.zeros((2, 1 + size + size * size))
    for label, entry, value in partial.groupBy("label", "entry").agg(F.sum("value")).collect():
        sums[label, entry] = value
    counts = sums[:, 0]
    if min(counts) < 1:
        return None
    means = sums[:, 1 : 1 + size] / counts[:, None]
    spread = sums[:, 1 + size :].reshape(2, size, size) / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    common = np.tensordot(counts / counts.sum(), spread, 1)
    whiteners, constants = [], []
    for k in (0, 1):
        own = (1 - SHRINK_TO_COMMON) * spread[k] + SHRINK_TO_COMMON * common
        own = (1 - SHRINK_TO_DIAGONAL) * own + SHRINK_TO_DIAGONAL * np.diag(np.diag(common)) + 1e-6 * np.eye(size)
        factor = np.linalg.cholesky(own)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiteners), np.array(constants))


def score(
    docs: DataFrame, model: Discriminant | None, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The documents with ``score``, from 0 to 1 (higher: better)."""

    def prepare():
        def compute(texts):
            if model is None or not texts:
                return [pa.array([0.5] * len(texts), pa.float64())]
            return [pa.array(model.scores(np.array([text_statistics(t) for t in texts])))]

        return compute

    return annotate(docs, text_column, "score double", prepare, keep)


def score_statistics(described: DataFrame, model: Discriminant | None, keep: list[str]) -> DataFrame:
    """``score`` for rows whose ``statistics`` are already known."""
    schema = described.select(*keep).schema.add("score", "double")

    def run(batches):
        for batch in batches:
            rows = batch.column(len(keep)).to_pylist()
            scores = np.full(len(rows), 0.5) if model is None or not rows else model.scores(np.array(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=schema.names)

    return described.select(*keep, "statistics").mapInArrow(run, schema)
