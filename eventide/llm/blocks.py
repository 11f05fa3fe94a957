"""Exact search for passages that an earlier document already has.

A window is ``size`` consecutive symbols (words or bytes) of one document.  A
window is copied if a document with a smaller id has an equal one.  Shuffling a
hash per window would move many times the corpus, so windows are judged in
blocks.  Each window picks an anchor, the run of ``anchor`` symbols in it with
the smallest hash, and neighbouring windows with the same anchor form a block.
Anchors and blocks depend on content alone: documents that share a passage cut
it into the same blocks, except at the passage's two ends.

Per level, a block equal to one of an earlier document is copied as a whole, a
block whose anchor no other document has is free, and the windows of the few
blocks left (same anchor, other surroundings) go to the next level, with a
longer anchor.  At the last level the anchor is the window itself.  Every window
is judged exactly; no group is compared pair by pair.

Frequent content: each task first settles its own documents, and sends at most
a few rows per anchor, so a passage that a third of all documents share costs
its anchor's partition a few rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.hashing import SpanHasher, mix, sliding_min, text_slices
from eventide.llm.storage import FEW_ROWS, free_shuffles
from eventide.session import cut_lineage

#: Stands in for a null document id: such documents come after all others.
LAST_ID = (1 << 63) - 1

#: Turns a slice's bytes and row offsets into symbol codes and the rows' first symbols.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Blocks(NamedTuple):
    """Blocks of several rows' symbols: windows ``first`` to ``last`` start in a block of ``row``."""

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray


def cut_blocks(hasher: SpanHasher, bounds: np.ndarray, size: int, anchor: int) -> Blocks:
    """The blocks of the rows whose symbols ``hasher`` holds; row r's symbols start at ``bounds[r]``."""
    lowest = sliding_min(hasher.runs(anchor), size - anchor + 1)
    ends = bounds[:-1] + np.maximum(np.diff(bounds) - size + 1, 0)
    filled = ends > bounds[:-1]
    starts, ends = bounds[:-1][filled], ends[filled]
    # Runs of equal anchors, cut where a row's windows begin and end.
    edge = np.zeros(lowest.size + 1, dtype=bool)
    edge[1:-1] = lowest[1:] != lowest[:-1]
    edge[starts] = edge[ends] = True
    first = np.flatnonzero(edge[:-1])
    last = np.append(first[1:], lowest.size) - 1
    row = np.searchsorted(starts, first, "right") - 1
    inside = (row >= 0) & (first < ends[row]) if starts.size else np.zeros(first.size, dtype=bool)
    first, last, row = first[inside], last[inside], np.flatnonzero(filled)[row[inside]]
    found = lowest[first]
    return Blocks(found, found if anchor == size else hasher.spans(first, last + size), first, last, row)


def _pieces(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of several spans after one another, and where each span begins in them."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    shift = np.repeat(starts - bounds[:-1], ends - starts)
    return codes[np.arange(bounds[-1]) + shift], bounds


COPIED, OPEN, ASKED = 2, 1, 0
#: Asks for the open blocks of an anchor: whoever else has the anchor is open too.
CONTESTED = 3
_ROWS = "slot long, block long, key long, twin long, first int, last int, state byte"


def _settle(anchor, content, key, twin, first, last) -> dict[str, np.ndarray]:
    """One task's blocks as rows for the judge, settled among themselves as far as possible.

    A repeat of another document's block in the batch is copied.  If several
    documents have an anchor with different surroundings, their blocks are open
    for sure, and one of them asks for all: the judge sees that one block only,
    so it opens every other task's blocks with the anchor.
    """
    order = np.lexsort((key, content, anchor))
    anchor, content, key, twin, first, last = (x[order] for x in (anchor, content, key, twin, first, last))
    new_anchor = np.ones(anchor.size, dtype=bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_block = new_anchor.copy()
    new_block[1:] |= content[1:] != content[:-1]
    anchors, blocks = np.flatnonzero(new_anchor), np.flatnonzero(new_block)
    group = np.cumsum(new_anchor) - 1
    owner = key[blocks][np.cumsum(new_block) - 1]
    state = np.where(owner < key, COPIED, ASKED).astype(np.int8)
    if anchors.size:
        lowest, highest = np.minimum.reduceat(owner, anchors), np.maximum.reduceat(owner, anchors)
        contested = (lowest < highest)[group] & (state == ASKED)
        state[contested] = OPEN
        # Of the open blocks, the first one of the anchor's earliest document asks for the others.
        asks = np.flatnonzero(contested & (key == lowest[group]))
        asks = asks[np.unique(group[asks], return_index=True)[1]]
        state = np.append(state, np.full(asks.size, CONTESTED, dtype=np.int8))
        anchor, content, key, twin, first, last = (np.append(x, x[asks]) for x in (anchor, content, key, twin, first, last))
    # Settled rows need no judge: they spread evenly.
    slot = np.where((state == ASKED) | (state == CONTESTED), anchor, mix(content ^ mix((key ^ twin).astype(np.uint64))))
    return {"slot": slot.view(np.int64), "block": content.view(np.int64), "key": key, "twin": twin, "first": first, "last": last, "state": state}


def _record(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    kinds = {"first": np.int32, "last": np.int32}
    return pa.RecordBatch.from_pydict({k: v.astype(kinds[k]) if k in kinds else v for k, v in columns.items()})


def _concat(parts: list[tuple], like: tuple) -> tuple:
    return tuple(np.concatenate(x) if parts else y[:0] for x, y in zip(zip(*parts) if parts else like, like, strict=True))


_NONE = (*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 4)


def _first_level(symbols: Symbols, size: int, anchor: int):
    """Blocks of whole texts.  Positions stay 0: they are found again from the content, which costs less than moving them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, twins, parts = batch["key"].to_numpy(), batch["twin"].to_numpy(), []
            for row, data, offsets in text_slices(batch["text"]):
                codes, bounds = symbols(data, offsets)
                found = cut_blocks(SpanHasher(codes), bounds, size, anchor)
                zero = np.zeros(found.row.size, dtype=np.int64)
                parts.append((found.anchor, found.content, keys[row + found.row], twins[row + found.row], zero, zero))
            yield _record(_settle(*_concat(parts, _NONE)))

    return run


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of an array column of longs and the row of each."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not among.size:
        return np.zeros(values.size, dtype=bool)
    among = np.sort(among)
    return among[np.minimum(np.searchsorted(among, values), among.size - 1)] == values


def _merge(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adjacent and overlapping spans of a row as one; the input lies in row and position order."""
    if not row.size:
        return row, first, last
    begins = np.ones(row.size, dtype=bool)
    begins[1:] = (row[1:] != row[:-1]) | (first[1:] > last[:-1] + 1)
    start = np.flatnonzero(begins)
    return row[start], first[start], np.maximum.reduceat(last, start)


def _next_level(symbols: Symbols, size: int, before: int | None, anchor: int):
    """Cuts the open windows again, with a longer anchor, and passes on what is settled.

    ``before`` is the anchor length of blocks that are known by content only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, twins, parts, settled = batch["key"].to_numpy(), batch["twin"].to_numpy(), [], []
            copied, copied_row = _flat(batch["copied"])
            opened, opened_row = _flat(batch["opened"])
            for row, data, offsets in text_slices(batch["text"]):
                codes, bounds = symbols(data, offsets)
                rows = bounds.size - 1
                one = slice(*np.searchsorted(copied_row, [row, row + rows])), slice(*np.searchsorted(opened_row, [row, row + rows]))
                done, todo = (copied[one[0]], copied_row[one[0]] - row), (opened[one[1]], opened_row[one[1]] - row)
                if before:
                    found = cut_blocks(SpanHasher(codes), bounds, size, before)
                    tagged = found.content ^ mix(found.row.astype(np.uint64))
                    spans = []
                    for values, of in (done, todo):
                        hit = _member(tagged, values.view(np.uint64) ^ mix(of.astype(np.uint64)))
                        spans.append((found.row[hit], found.first[hit], found.last[hit]))
                else:
                    spans = [(of, (v >> 32) + bounds[of], (v & 0xFFFFFFFF) + bounds[of]) for v, of in (done, todo)]
                    spans = [tuple(x[np.lexsort((s[1], s[0]))] for x in s) for s in spans]
                (row_done, first_done, last_done), (row_todo, first_todo, last_todo) = spans[0], _merge(*spans[1])
                row_done, first_done, last_done = _merge(row_done, first_done, last_done)
                of = row + row_done
                settled.append((keys[of], twins[of], first_done - bounds[row_done], last_done - bounds[row_done]))
                inner, starts = _pieces(codes, first_todo, last_todo + size)
                found = cut_blocks(SpanHasher(inner), starts, size, anchor)
                shift = first_todo[found.row] - starts[found.row] - bounds[row_todo[found.row]]
                of = row + row_todo[found.row]
                parts.append((found.anchor, found.content, keys[of], twins[of], found.first + shift, found.last + shift))
            yield _record(_settle(*_concat(parts, _NONE)))
            key, twin, first, last = _concat(settled, _NONE[2:])
            slot = mix((key ^ twin).astype(np.uint64) ^ mix(first.astype(np.uint64))).view(np.int64)
            state = np.full(key.size, COPIED, dtype=np.int8)
            yield _record({"slot": slot, "block": slot, "key": key, "twin": twin, "first": first, "last": last, "state": state})

    return run


def _judge(rows: DataFrame, found: Column) -> DataFrame:
    """Per document, what is copied and what stays open, as arrays of ``found``.

    Sets, since equal rows send the same spans.
    """
    anchor, block = Window.partitionBy("slot"), Window.partitionBy("slot", "block")
    asked = F.col("state").isin(ASKED, CONTESTED)
    seen = rows.repartition("slot").select(
        "*",
        F.min("key").over(anchor).alias("earliest"),
        F.max("key").over(anchor).alias("latest"),
        F.min("block").over(anchor).alias("low"),
        F.max("block").over(anchor).alias("high"),
        F.max(F.col("state") == CONTESTED).over(anchor).alias("contested"),
    )
    shared = seen.where(~asked | F.col("contested") | (F.col("earliest") < F.col("latest"))).withColumn("owner", F.min("key").over(block))
    copied = (F.col("state") == COPIED) | (asked & (F.col("owner") < F.col("key")))
    differs = F.col("contested") | (F.col("low") < F.col("high"))
    opened = (F.col("state") == OPEN) | ((F.col("state") == ASKED) & (F.col("owner") == F.col("key")) & differs)
    return (
        shared.select("key", "twin", found.alias("found"), copied.alias("is_copied"), opened.alias("is_open"))
        .where("is_copied or is_open")
        .groupBy("key", "twin")
        .agg(
            F.collect_set(F.when(F.col("is_copied"), F.col("found"))).alias("copied"),
            F.collect_set(F.when(~F.col("is_copied"), F.col("found"))).alias("opened"),
        )
    )


def _with_twins(texts: DataFrame) -> DataFrame:
    """Adds ``key``, the id to order by, and ``twin``, which tells apart the rows that share an id.

    A hash in every row would take much of the temporary files, so ``twin`` is 0
    where an id has one row, and the text's hash elsewhere.
    """
    repeated = cut_lineage(texts.where("id is not null").groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("repeated")))
    if repeated.count() <= FEW_ROWS:
        texts = texts.join(F.broadcast(repeated), "id", "left")
    else:
        texts = texts.withColumn("repeated", F.lit(True))
    twin = F.when(F.col("id").isNull() | F.col("repeated"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    return texts.select("*", F.coalesce("id", F.lit(LAST_ID)).alias("key"), twin.alias("twin")).drop("repeated")


def with_copied_spans(docs: DataFrame, id_col: str, text_col: str, symbols: Symbols, size: int, anchors: tuple[int, ...], carry: bool = False) -> DataFrame:
    """Each document with the spans of windows that a document with a smaller id has too.

    Returns ``id``, ``text`` and ``copied``, an array of longs, each the first
    and last window start of a span (``first << 32 | last``), null if there is
    none; spans may touch.  With ``carry``, ``row`` holds the other columns.  Rows with a null id come after all others, and rows
    with equal ids never count as copies of one another.
    """
    rest = [F.struct(*(c for c in docs.columns if c != text_col)).alias("row")] if carry else []
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *rest)
    texts = _with_twins(texts)
    rows = texts.select("key", "twin", "text").mapInArrow(_first_level(symbols, size, anchors[0]), _ROWS)
    found, before = F.col("block"), anchors[0]
    for anchor in (*anchors[1:], size):
        verdicts = _judge(rows, found)
        if before:
            # The first level moves most rows; the others need not keep its files.
            verdicts = cut_lineage(verdicts)
            free_shuffles(docs.sparkSession)
        open_texts = texts.join(verdicts, ["key", "twin"])
        rows = open_texts.mapInArrow(_next_level(symbols, size, before, anchor), _ROWS)
        found, before = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long")), None
    return texts.join(_judge(rows, found), ["key", "twin"], "left").select("id", "text", "copied", *(["row"] if carry else []))


def covered(copied: list[int] | None, size: int) -> list[tuple[int, int]]:
    """The symbol spans ``[start, end)`` that the copied windows cover, merged and in order."""
    spans: list[tuple[int, int]] = []
    for value in sorted(copied or ()):
        start, end = value >> 32, (value & 0xFFFFFFFF) + size
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans
