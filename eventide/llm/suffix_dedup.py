"""Byte-exact removal of strings that an earlier document has.

Sorting all suffixes would need more than ten times the corpus in temporary
files, so no suffix array is built.  Instead, equal windows of ``min_bytes``
bytes are found by anchored hashes (``eventide.llm.blocks``): what Spark sorts
are hashes of strings of 20, 32 and ``min_bytes`` bytes, each length only where
the one before left a window open.  Shards may be far larger than memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventide.llm.blocks import covered, with_copied_spans
from eventide.llm.hashing import BYTE_CODES

_OUT = "id long, n_bytes long, n_removed long, spans array<struct<start:long,length:long>>, kept binary"


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def _cut(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()
            sizes, removed, spans, kept = [], [], [], []
            for text, copied in zip(texts, batch["copied"].to_pylist(), strict=True):
                found, parts, at = covered(copied, min_bytes), [], 0
                for start, end in found:
                    parts.append(text[at:start])
                    at = end
                parts.append(text[at:])
                sizes.append(len(text))
                removed.append(sum(end - start for start, end in found))
                spans.append([{"start": s, "length": e - s} for s, e in found])
                kept.append(b"".join(parts))
            kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=["id", "n_bytes", "n_removed", "spans", "kept"])

    return run


def drop_copied_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """Cut every string of ``min_bytes`` UTF-8 bytes or more that starts in an earlier document.

    A byte goes if some string of ``min_bytes`` bytes that covers it also occurs
    in a document with a smaller id; strings never cross documents and are
    judged on the input.  Returns, per input row, ``id``, ``n_bytes``,
    ``n_removed``, ``spans`` (maximal removed runs) and ``kept``, the remaining
    bytes, which may split a character.

    Null and empty texts give an empty ``kept``.  A null id comes after all
    others; rows with equal ids are no copies of one another.  Other columns are
    not read.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    anchors = tuple(x for x in (20, 32) if x < min_bytes) or (max(1, min_bytes // 2),)
    return with_copied_spans(docs, id_col, text_col, _bytes, min_bytes, anchors).mapInArrow(_cut(min_bytes), _OUT)
