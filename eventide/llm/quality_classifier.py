"""Quality classifier: regularised quadratic discriminant analysis.

Documents are described by transformed statistics of their text.  Each class
gets a Gaussian with its own covariance, shrunk towards the pooled one and
towards a multiple of the identity so that it always has a Cholesky factor.  A
score is the difference of the two log densities, from Mahalanobis distances
computed with the factors.  The class moments are aggregated over all training
rows by Spark; only a few hundred numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.hashing import BLANK, find_words, owners, text_slices, word_codes
from eventide.llm.robust_outliers import repeated_lines, repeated_words
from eventide.session import cut_lineage


def _bytes_in(chars: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars)] = True
    return found


#: Byte classes whose share of a text is a feature: capitals, digits, sentence marks, exclamation marks, other punctuation, beyond ASCII.
_CLASSES = [
    _bytes_in(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _bytes_in(b"0123456789"),
    _bytes_in(b".,;:?'\"()-"),
    _bytes_in(b"!"),
    _bytes_in(b"#$%&*+/<=>@[\\]^_`{|}~"),
    _bytes_in(bytes(range(128, 256))),
]
#: Words, word length, distinct words, repeated words, repeated lines, then the byte classes.
N_FEATURES = 5 + len(_CLASSES)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Transformed statistics of every text, one row each; finite for empty texts too."""
    starts, ends, bounds = find_words(data, offsets)
    codes, row, rows = word_codes(data, starts, ends, fold_case=True), owners(bounds), offsets.size - 1
    words = np.diff(bounds)
    order = np.lexsort((codes, row))
    again = (codes[order][1:] == codes[order][:-1]) & (row[order][1:] == row[order][:-1])
    distinct = words - np.bincount(row[order][1:][again], minlength=rows)
    filled = np.concatenate([[0], np.cumsum(~BLANK[data])])
    letters = np.diff(filled[offsets])
    share = lambda part, whole: np.log((part + 0.5) / (whole + 50.0))
    columns = [
        np.log1p(words),
        np.log((letters + 5.0) / (words + 1.0)),
        np.log((distinct + 1.0) / (words + 1.0)),
        share(repeated_words(codes, bounds, 5), words),
        np.log1p(repeated_lines(data, offsets)),
    ]
    for member in _CLASSES:
        count = np.concatenate([[0], np.cumsum(member[data])])
        columns.append(share(np.diff(count[offsets]), letters))
    return np.column_stack(columns).astype(float)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(data, offsets) for _, data, offsets in text_slices(batch["text"])]
        table = np.concatenate([np.zeros((0, N_FEATURES)), *found])
        x = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * N_FEATURES), pa.array(table.ravel()))
        yield pa.RecordBatch.from_arrays([batch["id"], x], names=["id", "x"])


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean and Cholesky factor of the covariance; class 1 is the good one."""

    priors: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, with priors."""
        found = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            found.append(prior - 0.5 * np.square(z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return found[1] - found[0]


def fit(rows: DataFrame, label: Column, shrink: float = 0.2, ridge: float = 0.02) -> Discriminant:
    """Fit on rows with features ``x`` and a 0/1 label; rows with another label are left out.

    ``shrink`` is the weight of the pooled covariance in each class's, ``ridge``
    the variance added to every feature.  A class without rows takes the pooled
    moments, so scores stay defined.
    """
    x = [F.col("x")[i] for i in range(N_FEATURES)]
    products = [F.avg(x[i] * x[j]) for i in range(N_FEATURES) for j in range(i + 1)]
    stats = rows.withColumn("label", label.cast("int")).where("label in (0, 1)").groupBy("label")
    found = {r.label: r for r in stats.agg(F.count("*").alias("n"), F.array(*(F.avg(v) for v in x)).alias("mean"), F.array(*products).alias("square")).collect()}
    counts, means, covs = np.zeros(2), np.zeros((2, N_FEATURES)), np.zeros((2, N_FEATURES, N_FEATURES))
    low = np.tril_indices(N_FEATURES)
    for k, r in found.items():
        counts[k], means[k] = r.n, r.mean
        covs[k][low] = r.square
        covs[k] = covs[k] + np.tril(covs[k], -1).T - np.outer(means[k], means[k])
    total = max(counts.sum(), 1.0)
    pooled = np.tensordot(counts / total, covs, axes=1)
    centre = counts @ means / total
    factors = []
    for k in (0, 1):
        if not counts[k]:
            means[k], covs[k] = centre, pooled
        factors.append(np.linalg.cholesky((1 - shrink) * covs[k] + shrink * pooled + ridge * np.eye(N_FEATURES)))
    priors = np.log((counts + 1) / (total + 2))
    return Discriminant((float(priors[0]), float(priors[1])), (means[0], means[1]), (factors[0], factors[1]))


def _score(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = model.margins(batch["x"].flatten().to_numpy().reshape(-1, N_FEATURES))
            # Keeps the order of far-off documents, where a logistic curve would round to 0 or 1.
            score = 0.5 + 0.5 * margin / (1 + np.abs(margin))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], names=["id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", label_id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Score every document by how much its text resembles those labelled 1.

    ``train`` says, from the column ``id``, which documents' labels may be used.
    Returns ``id`` and ``score`` between 0 and 1; 0.5 or more means that label 1 is
    likelier.  Only the text enters a score.

    Null and empty texts get the score of a text without words.  Null labels and
    labels of unknown documents are ignored; without any label every score is
    0.5.  Repeated rows are scored alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = cut_lineage(texts.mapInArrow(_describe, f"id {kind}, x array<double>"))
    known = labels.select(F.col(label_id_col).alias("id"), F.col(label_col).alias("known"))
    model = fit(rows.where(train).join(known.where(train), "id"), F.col("known"))
    return rows.mapInArrow(_score(model), f"id {kind}, score double")
