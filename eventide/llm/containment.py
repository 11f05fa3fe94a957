"""Benchmark decontamination: find short test items inside long documents.

Similarity between a test item and a whole document says nothing, because the
document is far longer.  What counts is containment, the share of the item's
shingles that the document has.  Items are partitioned by size, and each keeps a
MinHash sketch, its smallest shingle hashes: so many, for its size class, that a
document containing enough of the item must have at least one of them.
Documents look their shingles up in the sketches; each hit is verified by the
exact containment of all the item's shingles.

Documents are read once and never shuffled.  The items travel to the tasks in
blocks of bounded size; with a larger benchmark, documents pass through more
blocks in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventide.llm.hashing import SpanHasher, find_words, owners, text_slices, word_codes

#: Bytes of a task's table that tells most shingles apart from those of any item.
_FILTER_BITS = 22
#: Everything in ASCII but letters and digits separates words here, so punctuation doesn't hide an item.
_APART = np.array([not chr(i).isalnum() for i in range(128)] + [False] * 128)


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of lower-cased texts: first row, rows, and the row and hash of every shingle, in order."""
    for first, data, offsets in text_slices(pc.utf8_lower(texts)):
        starts, ends, bounds = find_words(data, offsets, _APART)
        row = owners(bounds)
        runs = SpanHasher(word_codes(data, starts, ends)).runs(size)
        whole = np.flatnonzero(row[: runs.size] == row[size - 1 :]) if runs.size else np.zeros(0, dtype=np.int64)
        yield first, offsets.size - 1, row[whole], runs[whole]


class _Items:
    """A block of test items: their shingle sets and sketches.

    With ``whole``, only those that are one shingle long.
    """

    def __init__(self, ids: list, texts: list, size: int, threshold: float, whole: bool = False):
        self.ids, self.sets, self.size = [], [], size
        for first, rows, row, runs in _shingles(pa.array(texts, pa.string()), size):
            bounds = np.searchsorted(row, np.arange(rows + 1))
            for i in range(rows):
                found = np.unique(runs[bounds[i] : bounds[i + 1]])
                if found.size and not (whole and bounds[i + 1] - bounds[i] > 1):
                    self.ids.append(ids[first + i])
                    self.sets.append(found)
        # Items of up to 2^c shingles lack at most (1 - threshold) 2^c of them in a document that counts.
        sketches = [s[: int((1 - threshold) * (1 << int(s.size - 1).bit_length()) + 1e-9) + 1] for s in self.sets]
        hashes = np.concatenate([np.zeros(0, np.uint64), *sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(sketches)), [s.size for s in sketches])[order]
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, row: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Pairs of row and item that share a sketch value."""
        maybe = np.flatnonzero(self.known[runs >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, runs[maybe], "left")
        count = np.searchsorted(self.hashes, runs[maybe], "right") - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.unique(np.column_stack([np.repeat(row[maybe], count), self.items[at]]), axis=0)


def _match(shared, size: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An item with fewer words than a shingle is one shingle of its own length.
        sets = [_Items(*shared.value, n, threshold, whole=n < size) for n in range(1, size + 1)]
        sets = [items for items in sets if items.ids]
        for batch in batches:
            matches: list[list] = batch["matches"].to_pylist()
            for items in sets:
                for first, rows, row, runs in _shingles(batch["text"], items.size):
                    bounds = np.searchsorted(row, np.arange(rows + 1))
                    for r, i in items.candidates(row, runs):
                        wanted = items.sets[i]
                        share = float(np.isin(wanted, runs[bounds[r] : bounds[r + 1]]).mean())
                        if share >= threshold:
                            matches[first + r].append({"item": items.ids[i], "containment": share})
            kind = pa.list_(pa.struct({"item": pa.int64(), "containment": pa.float64()}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(matches, kind)], names=batch.schema.names)

    return run


def match_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Each document with the test items that it contains.

    Returns ``row``, a struct of the document's columns whatever their names, and
    ``matches``, an array of ``item`` and ``containment``, empty for clean
    documents.  An item is contained if the document has at least ``threshold`` of
    its distinct runs of ``shingle`` words; case and ASCII punctuation don't
    count.  Every text is searched whole, and no match is lost to the sketches.

    Null and empty texts match nothing.  An item with fewer than ``shingle`` words is
    contained if the document has all of them in a row.  Repeated items are all reported.  Items go to the tasks in blocks of
    about ``block_bytes`` of text.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    none = F.array().cast("array<struct<item:long,containment:double>>")
    frame = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), none.alias("matches"))
    schema = StructType([StructField(f.name, f.dataType) for f in frame.schema.fields])
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r.id for r in part], [r.text for r in part]))
        frame = frame.mapInArrow(_match(shared, shingle, threshold), schema)
    return frame.select("row", "matches")
