"""Quality rules from robust multivariate statistics.

Plain counts per document (words, symbols, repeated lines, repeated words) are
turned into rates on a log scale.  For every group, such as a language and
source, the minimum-covariance-determinant estimate gives the centre and spread
of the tightest majority of its documents; documents far from it in Mahalanobis
distance are rejected.  Junk neither shifts the centre nor widens the spread.

The estimate is fitted over all documents by concentration steps: distances
under the present estimate, a cut at the group's ``support`` quantile, moments
of the documents inside.  Each step is one partially aggregated pass over a
narrow table, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.hashing import BLANK, SpanHasher, find_words, owners, text_slices, word_codes
from eventide.llm.storage import join_groups
from eventide.session import cut_lineage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_words(codes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Per row, words in a window of ``window`` words that its text has twice or more."""
    row = owners(bounds)
    runs = SpanHasher(codes).runs(window)
    whole = np.flatnonzero(row[: runs.size] == row[window - 1 :]) if runs.size else np.zeros(0, dtype=np.int64)
    order = np.lexsort((runs[whole], row[whole]))
    r, h = row[whole][order], runs[whole][order]
    same = np.zeros(whole.size + 1, dtype=bool)
    same[1:-1] = (r[1:] == r[:-1]) & (h[1:] == h[:-1])
    hit = whole[order][same[:-1] | same[1:]]
    cover = np.zeros(codes.size + 1, dtype=np.int32)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + window, -1)
    return np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=bounds.size - 1)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    starts, ends = np.sort(starts), np.sort(ends)
    row = np.repeat(np.arange(offsets.size - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    words = np.concatenate([[0], np.cumsum(~BLANK[data])])
    filled = words[ends] > words[starts]
    lines = word_codes(data, starts[filled], ends[filled])
    row = row[filled]
    order = np.lexsort((lines, row))
    r, h = row[order], lines[order]
    again = (r[1:] == r[:-1]) & (h[1:] == h[:-1])
    return np.bincount(r[1:][again], minlength=offsets.size - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for _, data, offsets in text_slices(batch["text"]):
            starts, ends, bounds = find_words(data, offsets)
            inside = ~BLANK[data] & ((data & 0xC0) != 0x80)
            sums = np.concatenate([np.zeros((1, 2), dtype=np.int64), np.cumsum(np.column_stack([inside, _SYMBOL[data]]), axis=0, dtype=np.int64)])
            codes = word_codes(data, starts, ends)
            parts.append(
                np.column_stack(
                    [np.diff(bounds), np.diff(sums[offsets], axis=0), repeated_lines(data, offsets), repeated_words(codes, bounds, 5)]
                )
            )
        counts = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), dtype=np.int64)
        rest = [batch[name] for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*rest, *(pa.array(x, pa.int64()) for x in counts.T.astype(np.int64))], names=[*names, *COUNTS]
        )


def count_text(docs: DataFrame, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The counts of every whole text, beside the columns that ``keep`` names.

    ``n_words`` counts runs of characters other than ASCII white space,
    ``word_chars`` their code points, ``n_symbols`` the characters
    ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in five-word windows that the text
    has twice or more.  All are 0 for null and empty texts.
    """
    frame = docs.select(*(c.alias(n) for n, c in (keep or {}).items()), F.col(text_col).alias("text"))
    kept = [f for f in frame.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} long" for c in COUNTS)])
    return frame.mapInArrow(_count, schema)


def _features() -> list[Column]:
    """Rates of the counts on scales where ordinary text is roughly normal."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.log1p(100 * F.col("n_repeat_words") / words),
    ]


#: Smallest spread taken as real, per feature: a group of equal documents must not make its neighbours outliers.
FLOORS = (0.08, 0.35, 0.35, 0.5)


def _distance(x: list[Column], centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the inverse covariance by rows."""
    d = [v - centre[i] for i, v in enumerate(x)]
    return reduce(add, (d[i] * d[j] * inverse[i * len(x) + j] for i in range(len(x)) for j in range(len(x))))


def _invert(size: int):
    """Moments of a group to its centre and inverse covariance, floored so it always exists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = np.diag(np.square(FLOORS[:size]))
        for batch in batches:
            moments = np.array(batch["moments"].to_pylist(), dtype=float).reshape(-1, size + size * size)
            centres, inverses = [], []
            for row in moments:
                centre = row[:size]
                cov = row[size:].reshape(size, size) - np.outer(centre, centre)
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(cov + floors).ravel().tolist())
            kind = pa.list_(pa.float64())
            names = [n for n in batch.schema.names if n != "moments"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(centres, kind), pa.array(inverses, kind)], names=[*names, "centre", "inverse"]
            )

    return run


def _estimate(rows: DataFrame, x: list[str], keys: list[str]) -> DataFrame:
    """Centre and inverse covariance of every group's rows."""
    means = [*(F.avg(v) for v in x), *(F.avg(F.col(v) * F.col(w)) for v in x for w in x)]
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), "centre array<double>", "inverse array<double>"])
    return rows.groupBy(*keys).agg(F.array(*means).alias("moments")).mapInArrow(_invert(len(x)), schema)


def fit_groups(rows: DataFrame, x: list[str], keys: list[str], support: float = 0.75, steps: int = 3) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group: ``keys``, ``centre``, ``inverse``.

    The start is the median and the median absolute deviation of each feature,
    which no minority of outliers can move; each step keeps the ``support`` share
    of the rows nearest to the estimate.  ``keys`` must not be null.
    """
    medians = rows.groupBy(*keys).agg(*(F.percentile_approx(v, 0.5, 1000).alias(f"m{i}") for i, v in enumerate(x)))
    spread = join_groups(rows, cut_lineage(medians), keys).groupBy(*keys)
    diagonal = [
        1 / (F.pow(1.4826 * F.percentile_approx(F.abs(F.col(v) - F.col(f"m{i}")), 0.5, 1000), 2) + F.lit(FLOORS[i] ** 2)) for i, v in enumerate(x)
    ]
    inverse = [diagonal[i] if i == j else F.lit(0.0) for i in range(len(x)) for j in range(len(x))]
    fit = spread.agg(F.array(*(F.first(f"m{i}") for i in range(len(x)))).alias("centre"), F.array(*inverse).alias("inverse"))
    for _ in range(steps):
        fit = cut_lineage(fit)
        near = join_groups(rows, fit, keys).withColumn("distance", _distance([F.col(v) for v in x], F.col("centre"), F.col("inverse")))
        cuts = near.groupBy(*keys).agg(F.percentile_approx("distance", support, 1000).alias("cut"))
        fit = _estimate(join_groups(near, cut_lineage(cuts), keys).where("distance <= cut"), x, keys)
    return cut_lineage(fit)


def flag_outliers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    max_distance: float = 10.0,
) -> DataFrame:
    """Counts of every document and whether its statistics are those of ordinary text.

    Returns ``id``, the counts of :func:`count_text`, ``base_failed`` (under 10
    words, or over 20% of the words in repeated five-word windows), ``distance``
    (Mahalanobis, from the group's centre) and ``kept``.  A document is kept
    unless ``base_failed`` or its distance is over ``max_distance`` standard
    deviations.  Groups are fitted on their documents that pass the base rules.

    A null group value is a group of its own; a group without any document to
    fit on has a null distance and keeps none.  Null and empty texts fail the base
    rules.  Repeated rows are judged alike, each on its own.
    """
    groups = [f"g{i}" for i in range(len(group_cols))]
    named = {"id": F.col(id_col)} | {g: F.to_json(F.array(F.col(c).cast("string"))) for g, c in zip(groups, group_cols, strict=True)}
    counts = count_text(docs, text_col, named)
    x = [f"x{i}" for i in range(len(FLOORS))]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Read several times below, and far narrower than the texts.
    rows = cut_lineage(counts.select("*", failed.alias("base_failed"), *(f.alias(v) for f, v in zip(_features(), x, strict=True))))
    fit = fit_groups(rows.where("not base_failed"), x, groups)
    distance = F.sqrt(_distance([F.col(v) for v in x], F.col("centre"), F.col("inverse")))
    judged = join_groups(rows, fit, groups, "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return judged.select("id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
