"""Removal of word passages that an earlier document has.

Every document is a reference for those with larger ids.  No document is parsed
greedily against its references, as relative Lempel-Ziv compression does: that
needs all references at hand in every task.  Instead, equal windows of
``min_words`` words are found by anchored hashes (``eventide.llm.blocks``) and
merged into factors, which cover the same words as all matches of at least that
length.  Factors are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.blocks import covered, with_copied_spans
from eventide.llm.hashing import find_words, text_slices, word_codes

_OUT = "id long, n_words long, n_removed long, factors array<struct<start:long,length:long>>, kept string"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = find_words(data, offsets)
    return word_codes(data, starts, ends), bounds


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, out = batch["copied"].to_pylist(), {k: [] for k in ("n_words", "n_removed", "factors", "kept")}
            for row, data, offsets in text_slices(batch["text"]):
                starts, _, bounds = find_words(data, offsets)
                whole = data.tobytes()
                for i in range(offsets.size - 1):
                    factors = covered(spans[row + i], min_words)
                    first, after = bounds[i], bounds[i + 1]
                    kept, at = [], offsets[i]
                    for start, end in factors:
                        kept.append(whole[at : starts[first + start]])
                        at = starts[first + end] if first + end < after else offsets[i + 1]
                    kept.append(whole[at : offsets[i + 1]])
                    out["n_words"].append(after - first)
                    out["n_removed"].append(sum(end - start for start, end in factors))
                    out["factors"].append([{"start": s, "length": e - s} for s, e in factors])
                    out["kept"].append(b"".join(kept).decode())
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})), pa.string())
            columns = [pa.array(v, type=kind) for v, kind in zip(out.values(), kinds, strict=True)]
            rest = [n for n in batch.schema.names if n == "row"]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, *(batch[n] for n in rest)], names=["id", *out, *rest])

    return run


def drop_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, carry: bool = False) -> DataFrame:
    """Cut every passage of ``min_words`` words or more that starts in an earlier document.

    A word (characters other than ASCII white space) goes if some window of
    ``min_words`` consecutive words that covers it also occurs in a document
    with a smaller id.  Windows are judged on the input, not on what is left.
    Returns, per input row, ``id``, ``n_words``, ``n_removed``, ``factors`` (the
    spans cut, in words) and ``kept`` (the rest of the text, spacing unchanged).

    Null and empty texts have no words and give an empty ``kept``.  A null id
    comes after all others; rows with equal ids are no copies of one another.
    Other columns are read only with ``carry``, which adds them as a struct ``row``.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    spans = with_copied_spans(docs, id_col, text_col, _words, min_words, (min(8, min_words - 1),), carry)
    row = f", row {spans.schema['row'].dataType.simpleString()}" if carry else ""
    return spans.mapInArrow(_cut(min_words), _OUT + row)
