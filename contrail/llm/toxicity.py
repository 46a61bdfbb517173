"""Toxicity categories predicted by a chain of linear models.

The categories are put in order. Each model sees the words of a text and the probabilities of
the categories before its own; while training, those come from models that have not seen the
text (out of fold), as they will when new texts are scored. A text's features are its words,
their beginnings (which catch inflected and compound forms) and its runs of symbols.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.licenses import _WORD_BYTES
from contrail.llm.quality import is_held_out
from contrail.llm.texts import id_and_bytes

FEATURE_SPACE = 1 << 20
STEM_BYTES = (4, 5, 7)
SYMBOL_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2,}")
REMEMBERED_WORDS = 300_000


def features_of(word: bytes) -> list[int]:
    """Feature numbers of a word and of its beginnings."""
    return [zlib.crc32(word) % FEATURE_SPACE, *(zlib.crc32(b"%d-" % n + word[:n]) % FEATURE_SPACE for n in STEM_BYTES if len(word) >= n)]


def words_of(data: bytes) -> set[bytes]:
    return set(data.translate(_WORD_BYTES).split()).union(SYMBOL_RUN.findall(data))


@dataclass
class Link:
    """One category's model: weights of chosen features, of earlier probabilities, and a bias last."""

    features: np.ndarray
    weights: np.ndarray

    def probability(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``present``: a row for each text with 1 where it has a chosen feature."""
        x = np.hstack([present, earlier, np.ones((len(present), 1))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


class Sample:
    """Feature sets of labelled texts as (text, feature) pairs."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        self.text = np.repeat(np.arange(self.n), [len(s) for s in sets])
        self.feature = np.concatenate([*sets, np.empty(0, np.int32)]).astype(np.int64)

    def present(self, features: np.ndarray) -> np.ndarray:
        column = np.full(FEATURE_SPACE, -1, np.int32)
        column[features] = np.arange(len(features))
        at = column[self.feature]
        x = np.zeros((self.n, len(features)))
        x[self.text[at >= 0], at[at >= 0]] = 1
        return x

    def telling(self, label: np.ndarray, use: np.ndarray, most: int) -> np.ndarray:
        """The features whose presence departs most from independence of the label."""
        used = use[self.text]
        seen = np.bincount(self.feature[used], minlength=FEATURE_SPACE)
        positive = np.bincount(self.feature[used & label[self.text]], minlength=FEATURE_SPACE)
        share = label[use].mean()
        surprise = (positive - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        best = np.argsort(-surprise, kind="stable")[:most]
        return np.sort(best[surprise[best] > 3])


def fit_link(sample: Sample, label: np.ndarray, earlier: np.ndarray, use: np.ndarray, most_features: int, penalty: float = 1.0) -> Link:
    """Logistic regression by Newton's method on the texts in ``use``."""
    features = sample.telling(label, use, most_features)
    x = np.hstack([sample.present(features), earlier, np.ones((sample.n, 1))])[use]
    y, w = label[use].astype(float), np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(features, w)


def fit_chain(sets: list[np.ndarray], labels: np.ndarray, folds: int = 3, most_features: int = 400) -> list[Link]:
    """One link for each column of ``labels`` (a row of booleans for each text)."""
    sample, chain = Sample(sets), []
    fold, every = np.arange(sample.n) % folds, np.ones(sample.n, bool)
    earlier = np.empty((sample.n, 0))
    for label in labels.T:
        unseen = np.zeros(sample.n)
        for k in range(folds):
            link = fit_link(sample, label, earlier, fold != k, most_features)
            unseen[fold == k] = link.probability(sample.present(link.features), earlier)[fold == k]
        chain.append(fit_link(sample, label, earlier, every, most_features))
        earlier = np.column_stack([earlier, unseen])
    return chain


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [sorted({f for w in words_of(x.as_py()) for f in features_of(w)}) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], names=["doc_id", "features"])


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5,
             sample_rows: int = 8000) -> DataFrame:
    """(doc_id, held_out, a probability for each category, toxic) for every document.

    ``labels`` has doc_id and a boolean column for each of ``categories``; the last one decides
    ``toxic`` (its probability reaches ``threshold``). The chain learns from about
    ``sample_rows`` labelled documents at most, chosen by a hash of their id; held-out ones and
    those with a null category teach nothing. Without both kinds of a category its probability
    is the share of positives, as it is with too few documents for any word to tell (smoothed,
    and low without any). Empty and null texts are scored like others.
    """
    source = id_and_bytes(docs)
    known = labels.select("doc_id", *(F.col(c).cast("boolean") for c in categories)).dropna().where(~is_held_out(F.col("doc_id")))
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    id_type = source.schema["doc_id"].dataType.simpleString()
    rows = (source.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(_feature_sets, f"doc_id {id_type}, features array<int>").join(known, "doc_id").orderBy("doc_id").toArrow())
    sets = np.split(rows["features"].combine_chunks().flatten().to_numpy(), np.cumsum(
        [len(x) for x in rows["features"]])[:-1]) if len(rows) else []
    truth = np.array([rows[c].to_numpy() for c in categories], bool).reshape(len(categories), -1).T
    if len(rows) > 10:
        chain = fit_chain(sets, truth)
    else:
        positive = (truth.sum(axis=0) + 0.5) / (len(truth) + 2)
        chain = [Link(np.empty(0, np.int64), np.append(np.zeros(k), np.log(p / (1 - p)))) for k, p in enumerate(positive)]

    chosen = np.unique(np.concatenate([link.features for link in chain])).astype(np.int64)
    columns = [np.searchsorted(chosen, link.features) for link in chain]
    number = {int(f): k for k, f in enumerate(chosen)}
    remembered: dict[bytes, tuple[int, ...]] = {}

    def chosen_of(word: bytes) -> tuple[int, ...]:
        found = remembered.get(word)
        if found is None:
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
            found = remembered[word] = tuple(number[f] for f in features_of(word) if f in number)
        return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present = np.zeros((batch.num_rows, len(chosen)))
            for k, x in enumerate(batch.column(1)):
                present[k, [f for found in map(chosen_of, words_of(x.as_py())) for f in found]] = 1
            earlier = np.empty((len(present), 0))
            for link, own in zip(chain, columns):
                earlier = np.column_stack([earlier, link.probability(present[:, own], earlier)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, earlier.T)], names=["doc_id", *(f"p{k}" for k in range(len(chain)))])

    scored = source.mapInArrow(score, ", ".join([f"doc_id {id_type}", *(f"p{k} double" for k in range(len(chain)))]))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), *(F.col(f"p{k}").alias(c) for k, c in enumerate(categories)),
                         (F.col(f"p{len(chain) - 1}") >= threshold).alias("toxic"))
