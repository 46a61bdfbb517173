"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text is reduced to a dozen statistics (length, letter case, symbols, repetition, ...),
transformed towards a normal shape. Both classes get a Gaussian whose covariance is shrunk
towards the pooled one and towards a multiple of the identity; a score is the posterior
probability from the difference of the two log densities, computed with the Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import id_and_bytes
from contrail.operators.lineage import cut

STATISTICS = ("length", "word_length", "upper_case", "symbols", "sentence_marks", "digits", "non_ascii",
              "line_breaks", "distinct_words", "repeated_neighbours", "commonest_word", "byte_entropy")
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARKS = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _MARKS)


def statistics(data: bytes) -> list[float]:
    """The ``STATISTICS`` of a UTF-8 text. Shares are put on an arcsine scale, sizes on a log scale.

    Shares are taken as if some ordinary prose stood before the text, so that one capital or
    one repeated word says little in a text of a few words.
    """
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, words = len(data) + 60, data.split()
    w = len(words) + 10
    letters = count[_UPPER].sum() + count[_LOWER].sum() + 45
    times = Counter(words)
    present = count[count > 0] / max(1, len(data))
    shares = ((count[_UPPER].sum() + 1) / letters, count[_SYMBOL].sum() / n, (count[_MARKS].sum() + 1) / n,
              count[_DIGIT].sum() / n, count[128:].sum() / n, count[10] / w, (len(times) + 10) / w ** 0.9 / 2,
              sum(map(bytes.__eq__, words, words[1:])) / w, max(times.values(), default=1) / w)
    return [np.log(w), np.log(n / w), *np.arcsin(np.sqrt(np.minimum(1, shares))),
            -float((present * np.log(present)).sum()) * len(data) / n]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one double for each of ``STATISTICS``) for every document."""
    source = id_and_bytes(docs)
    names = ["doc_id", *STATISTICS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(x.as_py()) for x in batch.column(1)], float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=names)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(measure, ", ".join([f"doc_id {id_type}", *(f"{x} double" for x in STATISTICS)]))


@dataclass
class Discriminant:
    """Two Gaussians: for each label its mean, inverse Cholesky factor and log weight."""

    means: np.ndarray
    factors: np.ndarray
    log_weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, w in zip(self.means, self.factors, self.log_weights)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrink_to_pooled: float = 0.05, shrink_to_identity: float = 0.01) -> Discriminant | float:
    """The discriminant for rows of (label, statistics); label is 0 or 1.

    Counts, sums and sums of products are added up by Spark over all rows; only those reach
    the driver. With fewer than two rows of a label no Gaussian exists, and the share of
    label 1 is returned instead (0.5 without any rows).
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    totals = {r["label"]: r for r in labelled.where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(x) for x in STATISTICS)).alias("sums"),
        F.array(*(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)).alias("products")).collect()}
    n = np.array([totals[k]["n"] if k in totals else 0 for k in (0, 1)], float)
    if n.min() < 2:
        return float((n[1] + 0.5) / (n.sum() + 1))
    means, covariances = [], []
    for k in (0, 1):
        mean, products = np.array(totals[k]["sums"]) / n[k], np.zeros((d, d))
        for (i, j), x in zip(pairs, totals[k]["products"]):
            products[i, j] = products[j, i] = x
        means.append(mean)
        covariances.append(products / n[k] - np.outer(mean, mean))
    pooled = (n[0] * covariances[0] + n[1] * covariances[1]) / n.sum()
    factors, weights = [], []
    for k in (0, 1):
        c = (1 - shrink_to_pooled) * covariances[k] + shrink_to_pooled * pooled
        c = (1 - shrink_to_identity) * c + shrink_to_identity * np.eye(d) * max(np.trace(c) / d, 1e-6)
        lower = np.linalg.cholesky(c)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``labels`` has (doc_id, quality); rows that are held out, or whose quality is neither 0
    nor 1, teach nothing. ``score`` lies between 0 and 1, higher for better texts;
    ``predicted`` is 1 from ``threshold`` on. Empty and null texts are scored like others.
    """
    measured = cut(document_statistics(docs))
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("label")).where(~is_held_out(F.col("doc_id")))
    model = fit(measured.join(known, "doc_id"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)
            found = model.score(x) if isinstance(model, Discriminant) else np.full(len(x), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    id_type = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(apply, f"doc_id {id_type}, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
