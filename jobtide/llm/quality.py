"""Quality of texts, learned from labelled ones by a regularised quadratic discriminant.

Every text is described by a few statistics that hold in any language: which characters it is
made of, how long its words and lines are, and how much it repeats itself. Shares enter as
log-odds and lengths as logarithms, which makes them roughly normal. Each class is a normal
distribution of its own; its covariance is shrunk towards that of both classes together, so
that a small class stays usable. The score of a text is the probability of the good class,
from the difference of the two log-densities.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of the common covariance in that of each class, and what is added to its diagonal.
SHRINKAGE = 0.1
RIDGE = 1e-3

UPPER, LOWER, DIGITS = (s.encode() for s in (string.ascii_uppercase, string.ascii_lowercase,
                                            string.digits))
STOPS = b".,;:!?"
SYMBOLS = bytes(sorted(set(string.punctuation.encode()) - set(STOPS + b"'-")))
CHARACTER_SETS = [UPPER, LOWER, DIGITS, STOPS, SYMBOLS, b"\n"]


def log_odds(part: float, whole: float) -> float:
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def text_statistics(text: str) -> list[float]:
    """The statistics of one text; those of an empty text are what no evidence gives."""
    data = text.encode()
    words = text.split()
    n = len(words)
    counts = Counter(words)
    found = [log_odds(len(data) - len(data.translate(None, chars)), len(data))
             for chars in CHARACTER_SETS]
    return found + [
        np.log1p(n), np.log((len(data) + 1) / (n + 1)), np.log((n + 1) / (text.count("\n") + 1)),
        log_odds(len(counts), n), log_odds(max(counts.values(), default=0), n),
        log_odds(sum(map(eq, words, words[1:])), n),
        log_odds(sum(len(w) == 1 for w in words), n)]


N_STATISTICS = len(text_statistics(""))


def document_statistics(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``(doc_id, stats)`` for every row; a null text counts as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, stats array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


@dataclass
class Discriminant:
    """Mean, inverse Cholesky factor and log-weight of the bad and the good class."""

    mean: list[np.ndarray]
    whiten: list[np.ndarray]
    log_weight: list[float]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        bad, good = (log_weight - 0.5 * np.square((stats - mean) @ whiten.T).sum(axis=1)
                     for mean, whiten, log_weight in zip(self.mean, self.whiten, self.log_weight))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def moments(labelled: DataFrame) -> np.ndarray:
    """Per class the sums of products of all statistics, with a constant 1 among them.

    Each task adds up its rows, and Spark adds up the tasks' cells, so the driver receives
    two small matrices however many rows and tasks there are.
    """
    size = N_STATISTICS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            rows = np.column_stack([np.ones(batch.num_rows), matrix(batch.column(0))])
            label = batch.column(1).to_numpy()
            for k in (0, 1):
                total[k] += rows[label == k].T @ rows[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "value"])

    total = np.zeros(2 * size * size)
    cells = (labelled.where(F.col("label").isin(0, 1)).select("stats", "label")
             .mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")))
    for row in cells.collect():
        total[row[0]] = row[1]
    return total.reshape(2, size, size)


def fit(labelled: DataFrame) -> Discriminant:
    """Learn from ``(stats, label)``; 1 marks good texts, 0 bad ones, other labels are ignored.

    A class without rows takes the distribution of the other, and without any rows every
    text scores 0.5.
    """
    both = moments(labelled)
    n = both[:, 0, 0]

    def centre_and_spread(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / max(sums[0, 0], 1)
        return mean, sums[1:, 1:] / max(sums[0, 0], 1) - np.outer(mean, mean)

    everyone = centre_and_spread(both.sum(axis=0))
    model = Discriminant([], [], [])
    for k in (0, 1):
        mean, spread = centre_and_spread(both[k]) if n[k] else everyone
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * everyone[1] + RIDGE * np.eye(len(mean))
        factor = np.linalg.cholesky(spread)
        model.mean.append(mean)
        model.whiten.append(np.linalg.inv(factor))
        model.log_weight.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return model


def score(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``(doc_id, score)``: the probability that a text is good, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(matrix(batch.column(1))))],
                ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.select("doc_id", "stats").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of the training, to test the scores on."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2
