"""Choosing documents by a graded quality rating, learned from labelled ones.

An ordinal regression with cumulative logits: hashed text features share one
weight vector, and ordered thresholds cut its score into grades. It gives the
expected grade and the chance of at least a wanted grade.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.shared import texts
from gambit.sources.tables import read_table

BUCKETS = 1 << 20
SAMPLE = 20_000  # labelled documents the model is fitted on, at most
LEAST_SEEN = 4  # sample documents a feature must occur in
_LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum())
_MARKS_TO_BLANKS = bytes(c if c in _LETTERS else 32 for c in range(256))
_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)


def text_features(text: bytes) -> np.ndarray:
    """Hash buckets of what occurs in the whole text: its words, its runs of
    punctuation, and coarse shares of capitals and of distinct words."""
    words = text.lower().translate(_MARKS_TO_BLANKS).split()
    distinct = set(words)
    marks = {b"mark " + m for m in set(text.translate(None, _LETTERS).split())}
    capitals = 8 * len(text.translate(None, _NOT_CAPITALS)) // max(1, len(text))
    variety = 8 * len(distinct) // max(1, len(words))
    found = distinct | marks | {b"capitals %d" % capitals, b"variety %d of %d" % (variety, len(words).bit_length())}
    return np.unique(np.fromiter(map(zlib.crc32, found), np.uint32, len(found)) % BUCKETS)


def _upto(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Chance of each grade or a lower one, a column per grade, after a column of zeros."""
    inner = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - scores[:, None], -30, 30)))
    return np.column_stack([np.zeros(len(scores)), inner, np.ones(len(scores))])


class OrdinalModel:
    """Weights by feature bucket and ``grades - 1`` ordered thresholds."""

    def __init__(self, grades: int = 3, ridge: float = 0.02, steps: int = 150, rate: float = 0.1):
        self.grades, self.ridge, self.steps, self.rate = grades, ridge, steps, rate
        self.weights = np.zeros(BUCKETS, np.float32)
        self.thresholds = np.zeros(grades - 1)

    def fit(self, rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
        """Maximise the penalised likelihood by gradient steps scaled per
        weight. Without any rating, the top grade is the likeliest for all."""
        seen = np.bincount(grades, minlength=self.grades) + np.append(np.full(self.grades - 1, 0.1), 1.0)
        share = np.cumsum(seen)[:-1] / seen.sum()
        self.thresholds = np.log(share / (1 - share))
        if not len(rows):
            return self
        used, column = np.unique(np.concatenate(rows), return_inverse=True)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        often = np.bincount(column) >= LEAST_SEEN
        keep = often[column]
        row, column = row[keep], (np.cumsum(often) - 1)[column[keep]]
        used = used[often]
        parameters = np.concatenate([np.zeros(len(used)), self.thresholds])
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        every = np.arange(len(rows))
        for step in range(1, self.steps + 1):
            weights, thresholds = parameters[: len(used)], np.sort(parameters[len(used) :])
            scores = np.bincount(row, weights[column], len(rows))
            upto = _upto(thresholds, scores)
            slope = upto * (1 - upto)
            chance = np.maximum(upto[every, grades + 1] - upto[every, grades], 1e-9)
            by_score = (slope[every, grades + 1] - slope[every, grades]) / chance
            by_threshold = np.zeros((len(rows), self.grades + 1))
            by_threshold[every, grades + 1] -= slope[every, grades + 1] / chance
            by_threshold[every, grades] += slope[every, grades] / chance
            gradient = np.concatenate([np.bincount(column, by_score[row], len(used)) + self.ridge * len(rows) ** 0.5 * weights, by_threshold[:, 1:-1].sum(axis=0)])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            parameters = parameters - self.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights[used] = parameters[: len(used)]
        self.thresholds = np.sort(parameters[len(used) :])
        return self

    def grade(self, rows: list[np.ndarray], at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the chance of grade ``at_least`` or better."""
        upto = _upto(self.thresholds, np.array([self.weights[r].sum(dtype=np.float64) for r in rows]))
        return (1 - upto[:, 1:-1]).sum(axis=1), 1 - upto[:, at_least]


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of the id.

    The grade is ``quality`` plus one if the document is not toxic: 0 to 2.
    Rows with a null label are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(t.as_py()).astype("<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch.column("grade")], ["features", "grade"])

    grade = (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade")
    rated = labels.select(F.col("doc_id").alias("__id"), grade).where("grade between 0 and 2")
    rated = rated.orderBy(F.xxhash64("__id"), "__id").limit(sample)
    text = docs.select("doc_id", "text").join(F.broadcast(rated), F.col("doc_id") == F.col("__id"))
    rows = texts(text, "grade").mapInArrow(run, "features binary, grade int").collect()
    rows.sort()
    return OrdinalModel().fit([np.frombuffer(r[0], "<u4") for r in rows], np.array([r[1] for r in rows], np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: int = 2, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``chance`` of grade ``at_least`` or
    better, and ``keep``, whether that reaches ``threshold``, for every
    document. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, chance = shared.value.grade([text_features(t.as_py()) for t in batch.column("text")], at_least)
            columns = [batch.column("doc_id"), pa.array(expected), pa.array(chance), pa.array(chance >= threshold)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "chance", "keep"])

    return texts(docs).mapInArrow(run, "doc_id long, expected_grade double, chance double, keep boolean")


def select_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose chance of the top grade reaches ``threshold``, with
    all their columns. Each row is judged by its own text, whatever its
    ``doc_id``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            features = [text_features((t.as_py() or "").encode()) for t in batch.column("text")]
            yield batch.filter(pa.array(model.grade(features, model.grades - 1)[1] >= threshold))

    return docs.mapInArrow(run, docs.schema)


def documents_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and selection of all documents, learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
