"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

Sets of similar size fall into the same size bands.  Within a band, two sets
that are similar enough differ in at most ``k`` shingles.  The shingle domain is
partitioned at random, and subsets of the partitions are enumerated so that any
``k`` differences leave at least one subset untouched: the sets then share that
subset's signature.  Sets sharing a signature are candidates; an exact count
decides.

Groups of near copies are never expanded into all their pairs.  Candidates are
first checked against one member of each signature's bucket, which joins true
groups.  Then only members of different components are compared, inside tasks,
by parity bits that bound the number of differences from below, within a few per
cent; what passes is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import LAST_ID
from eventide.llm.components import connected_components
from eventide.llm.hashing import SpanHasher, find_words, mix, owners, text_slices, word_codes
from eventide.llm.storage import join_groups, short_lived_shuffles
from eventide.session import cut_lineage

#: Spare partitions: a shared signature exists even if so many of the untouched partitions hold no shingle.
SPARE = 2
#: Least parity bits per shingle of a set; with up to twice as many, two sets' bits show nearly all their differences.
BITS_PER_SHINGLE = 2
#: Members of a bucket compared in one go; a larger bucket is cut into pairs of such blocks.
BLOCK = 1000
#: Signatures that a task settles among themselves in one go.
SIGNATURES = 1 << 19
#: Up to so many document ids (16 MB) are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row, sorted by row: the row and the hash of each.

    A row with fewer than ``size`` words has its whole sequence as one shingle.
    """
    starts, ends, bounds = find_words(data, offsets)
    row = owners(bounds)
    hasher = SpanHasher(word_codes(data, starts, ends, fold_case=True))
    runs = hasher.runs(size)
    whole = np.flatnonzero(row[: runs.size] == row[size - 1 :]) if runs.size else np.zeros(0, dtype=np.int64)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    values = np.concatenate([runs[whole], hasher.spans(bounds[short], bounds[short + 1])])
    row = np.concatenate([row[whole], short])
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(values.size, dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return row[new], values[new]


def _fingerprints(row: np.ndarray, values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free 64-bit fingerprint of every row's set."""
    sums = np.zeros(rows, dtype=np.uint64)
    np.add.at(sums, row, mix(values ^ np.uint64(0x5851F42D4C957F2D)))
    sizes = np.bincount(row, minlength=rows)
    return sizes, mix(sums + sizes.astype(np.uint64))


def parity_bits(row: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """For every row's set, whether each of 2**k cells holds an odd number of its shingles."""
    cells = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(BITS_PER_SHINGLE * sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(cells)])
    cell = first[row] + (values % cells[row].astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=first[-1]) & 1).astype(np.uint8)
    offsets = (first // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), sizes.size, [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd))])


def stack_bits(bits: list[bytes], length: int) -> np.ndarray:
    """Parity bits of many sets as one matrix; cells are hashes modulo a power of two, so longer ones fold to ``length`` bytes."""
    sizes, stacked = np.array([len(b) for b in bits]), np.zeros((len(bits), length // 8), dtype=np.uint64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        joined = np.frombuffer(b"".join(bits[row] for row in rows), dtype=np.uint64)
        stacked[rows] = np.bitwise_xor.reduce(joined.reshape(rows.size, size // length, length // 8), axis=1)
    return stacked


def _describe(size: int):
    """Per document: set size, fingerprint and parity bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bits = [], [], []
            for _, data, offsets in text_slices(batch["text"]):
                row, values = shingle_sets(data, offsets, size)
                n, fingerprint = _fingerprints(row, values, offsets.size - 1)
                sizes.append(n)
                prints.append(fingerprint.view(np.int64))
                bits.append(parity_bits(row, values, n))
            columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (sizes, prints)]
            held = pa.chunked_array(bits, pa.binary()).combine_chunks()
            yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], *columns, held], names=["key", "id", "n", "print", "bits"])

    return run


@lru_cache(maxsize=8)
def size_bands(similarity: float) -> np.ndarray:
    """Smallest set size of every band; sets that are similar enough lie in the same or in adjacent bands."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(int(lows[-1] / similarity + 1e-9) + 1)
    return np.array(lows)


def signatures(row: np.ndarray, values: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of every row's set: row and signature.

    A set signs for its own band and the next, so any two similar sets sign for
    the larger one's band.
    """
    lows = size_bands(similarity)
    own = np.searchsorted(lows, sizes, "right") - 1
    out_row, out = [], []
    for band in (own, own + 1):
        largest = lows[np.maximum(band, 0) + 1] - 1
        differ = ((1 - similarity) / (1 + similarity) * 2 * largest + 1e-9).astype(np.int64)
        # Few differences: subsets of two of k + 2 partitions.  Otherwise single partitions of k + 1 + SPARE.
        parts = np.where(sizes == 0, 0, np.where(differ <= 3, differ + 2, differ + 1 + SPARE))
        first = np.concatenate([[0], np.cumsum(parts)])
        salt = mix(band.astype(np.uint64) + np.uint64(1))
        part = first[row] + (mix(values ^ salt[row]) % np.maximum(parts, 1).astype(np.uint64)[row]).astype(np.int64)
        content = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(content, part, values)
        filled = np.bincount(part, minlength=first[-1]) > 0
        of = np.repeat(np.arange(sizes.size), parts)
        number = (np.arange(first[-1]) - first[of]).astype(np.uint64)
        signed = mix(content + mix(number ^ salt[of]))
        empty = np.bincount(of[~filled], minlength=sizes.size)
        single = (differ[of] > 3) & (filled | (empty > SPARE)[of])
        out_row.append(of[single])
        out.append(signed[single])
        for k in (1, 2, 3):
            few = np.flatnonzero((differ == k) & (sizes > 0))
            table = signed[first[few][:, None] + np.arange(k + 2)]
            for i, j in combinations(range(k + 2), 2):
                out_row.append(few)
                out.append(mix(table[:, i] + mix(table[:, j])))
    return np.concatenate(out_row), np.concatenate(out)


def _sign(size: int, similarity: float):
    """Signatures of a task's distinct sets; those shared within the batch are marked so.

    A signature shared by many sets costs its partition one row per such part.  The
    column ``sign`` is filled only where ``slot`` is not the signature itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, held = batch["key"].to_numpy(), [], 0
            for start, data, offsets in text_slices(batch["text"]):
                row, values = shingle_sets(data, offsets, size)
                sizes, fingerprint = _fingerprints(row, values, offsets.size - 1)
                first = np.zeros(sizes.size, dtype=bool)
                first[np.unique(fingerprint, return_index=True)[1]] = True
                kept = first[row]
                of, signed = signatures(row[kept], values[kept], np.where(first, sizes, 0), similarity)
                parts.append((signed, fingerprint[of], keys[start + of]))
                held += signed.size
                if held > SIGNATURES:
                    yield settle(parts)
                    parts, held = [], 0
            if parts:
                yield settle(parts)

    def settle(parts: list[tuple]) -> pa.RecordBatch:
        sign, fingerprint, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((fingerprint, sign))
        sign, fingerprint, owner = sign[order], fingerprint[order], owner[order]
        new = np.ones(sign.size, dtype=bool)
        new[1:] = (sign[1:] != sign[:-1]) | (fingerprint[1:] != fingerprint[:-1])
        sign, owner = sign[new], owner[new]
        begins = np.ones(sign.size + 1, dtype=bool)
        begins[1:-1] = sign[1:] != sign[:-1]
        asks, shared = begins[:-1], ~(begins[:-1] & begins[1:])
        slot = np.concatenate([sign[asks], mix(sign[shared] ^ mix(owner[shared].astype(np.uint64)))])
        named = np.concatenate([np.zeros(asks.sum(), np.uint64), sign[shared]])
        marks = np.repeat([False, True], [asks.sum(), shared.sum()])
        # Keys are mostly small numbers, which compress far better than fingerprints.
        columns = [slot.view(np.int64), named.view(np.int64), np.concatenate([owner[asks], owner[shared]]), marks]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["slot", "sign", "key", "shared"])

    return run


def _read_sets(size: int):
    """Shingle sets as arrays of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                rows = offsets.size - 1
                row, values = shingle_sets(data, offsets, size)
                bounds = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))
                prints = _fingerprints(row, values, rows)[1].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(prints), sets], names=["print", "shingles"])

    return run


def _may_link(size: np.ndarray, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets can be similar, by size and parity bits: no true link is turned away."""
    most = (1 - similarity) / (1 + similarity) * (sizes + size) + 1e-6
    maybe = np.abs(sizes - size) <= most
    # A cell whose parity differs holds a shingle that only one of the sets has.
    apart = np.bitwise_count(others[maybe] ^ (bits if bits.ndim == 1 else bits[maybe])).sum(axis=1, dtype=np.int64)
    maybe[maybe] = apart <= most[maybe]
    return maybe


def _sift(similarity: float):
    """Drops pairs that cannot be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[c].to_numpy() for c in ("n_a", "n_b")]
            bits = [np.array(batch[c].to_pylist(), dtype=object) for c in ("bits_a", "bits_b")]
            lengths = np.array([min(len(a), len(b)) for a, b in zip(*bits)], dtype=np.int64)
            kept = np.zeros(batch.num_rows, dtype=bool)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                a, b = (stack_bits(side[rows].tolist(), length) for side in bits)
                kept[rows] = _may_link(sizes[0][rows], a, sizes[1][rows], b, similarity)
            yield pa.RecordBatch.from_arrays([batch[c].filter(pa.array(kept)) for c in ("a", "b")], names=["a", "b"])

    return run


def _compare(similarity: float, forest: bool):
    """Pairs of different components in a bucket that can be similar.  Rows come sorted by bucket and block pair.

    With ``forest``, only so many pairs as would join the bucket's components if all were similar.
    """

    def pairs(table: dict[str, np.ndarray], start: int, end: int) -> Iterator[tuple[int, int]]:
        sizes, side, component = table["n"][start:end], table["side"][start:end], table["component"][start:end].copy()
        # Sets that share a signature are of similar size, so folding to the shortest loses little.
        bits = stack_bits(table["bits"][start:end], min(map(len, table["bits"][start:end])))
        both = table["i"][start] != table["j"][start]
        for i in range(end - start - 1):
            rest = np.arange(i + 1, end - start)
            rest = rest[component[rest] != component[i]]
            if both:
                rest = rest[side[rest] != side[i]]
            for j in rest[_may_link(sizes[i], bits[i], sizes[rest], bits[rest], similarity)]:
                if component[j] != component[i]:
                    yield table["print"][start + i], table["print"][start + j]
                    if forest:
                        component[component == component[j]] = component[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(batch: pa.RecordBatch, last: bool) -> tuple[pa.RecordBatch, pa.RecordBatch]:
            table = {n: batch[n].to_pylist() if n == "bits" else batch[n].to_numpy() for n in batch.schema.names}
            new = np.ones(batch.num_rows, dtype=bool)
            new[1:] = False
            for n in ("sign", "i", "j"):
                new[1:] |= table[n][1:] != table[n][:-1]
            edges = [*np.flatnonzero(new), batch.num_rows]
            whole = edges if last else edges[:-1]
            found = {p for a, b in zip(whole, whole[1:], strict=False) for p in pairs(table, a, b)}
            out = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": out[:, 0], "b": out[:, 1]}), batch.slice(whole[-1])

        for batch in batches:
            if not batch.num_rows:
                continue
            joined = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            found, rest = compare(joined, last=False)
            held = [rest]
            yield found
        if held:
            yield compare(held[0], last=True)[0]

    return run


def _verify(pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Of candidate pairs of fingerprints, those whose sets are similar enough, by exact count."""
    for side in ("a", "b"):
        known = sets.select(F.col("print").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))
        pairs = pairs.join(known, side)
    pairs = cut_lineage(pairs.mapInArrow(_sift(percent / 100), "a long, b long"))
    # Only the sets that a pair names are read again, one document for each.
    named = pairs.select(F.col("a").alias("print")).union(pairs.select("b")).distinct()
    chosen = cut_lineage(sets.join(named, "print").select("key").distinct())
    few = chosen.count() <= BROADCAST_IDS
    read = texts.join(F.broadcast(chosen) if few else chosen, "key").select("text")
    content = cut_lineage(read.mapInArrow(_read_sets(size), "print long, shingles array<long>"))
    a = content.select(F.col("print").alias("a"), F.col("shingles").alias("of_a"))
    b = content.select(F.col("print").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * either).select("a", "b")


def _linked_sets(texts: DataFrame, described: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The component of every set that is similar to another: ``node`` and ``component``, by fingerprint."""
    similarity = percent / 100
    bucket = Window.partitionBy("slot")
    signed = texts.mapInArrow(_sign(shingle, similarity), "slot long, sign long, key long, shared boolean")
    shared = (
        signed.repartition("slot")
        .select("*", F.min("key").over(bucket).alias("low"), F.max("key").over(bucket).alias("high"))
        .where("shared or low < high")
        .select(F.when(F.col("shared"), F.col("sign")).otherwise(F.col("slot")).alias("sign"), "key")
    )
    members = cut_lineage(shared.join(described.select("key", "print"), "key").select("sign", "print").distinct())
    known = sets.select("print", "n", "bits")
    # First, every member against one of its bucket.
    hubs = members.groupBy("sign").agg(F.min("print").alias("hub"))
    stars = members.join(hubs, "sign").where("hub < print").select(F.col("hub").alias("a"), F.col("print").alias("b")).distinct()
    links = cut_lineage(_verify(stars, texts, sets, shingle, percent))
    # Then the members of different components: first a few pairs that would join them, then all that are left.
    for forest in (True, False):
        groups = connected_components(links)
        placed = members.join(groups, members["print"] == groups["node"], "left").select("sign", "print", F.coalesce("component", "print").alias("component"))
        members_hash = F.bit_xor(F.xxhash64("print")).alias("content")
        buckets = placed.groupBy("sign").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), members_hash)
        # Close sets share many signatures; buckets with the same members are compared once.
        mixed = buckets.where("low < high").groupBy("content", "size", "low", "high").agg(F.min("sign").alias("sign"))
        blocks = F.ceil(F.col("size") / BLOCK).cast("int")
        cut = placed.join(mixed.select("sign", blocks.alias("blocks")), "sign").join(known, "print").withColumn("side", F.pmod("print", "blocks").cast("int"))
        cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        cut = cut.select("sign", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "print", "component", "n", "bits")
        pairs = cut.repartition("sign", "i", "j").sortWithinPartitions("sign", "i", "j").mapInArrow(_compare(similarity, forest), "a long, b long")
        pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = cut_lineage(links.union(_verify(pairs, texts, sets, shingle, percent)))
    return connected_components(links)


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Put documents into groups linked by similar word shingles.

    A document's set holds its distinct runs of ``shingle`` words, A-Z read as
    a-z; with fewer words, the whole sequence as one.  Two documents link if
    ``100 * |intersection| >= percent * |union|``.  Returns, per input row, ``id``,
    ``n_shingles`` and ``component``, the smallest id that links reach.

    Null and empty texts have no shingle and link with nothing.  Rows with a null
    id keep it, join groups like others, and get a null component if no row of
    their group has an id.  Repeated rows are copies.  Other columns are not read.
    """
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    # A row without an id is known by its text.
    key = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col).bitwiseOR(F.lit(-1 << 63)))
    texts = docs.select(key.alias("key"), ids.alias("id"), F.col(text_col).alias("text"))
    described = cut_lineage(texts.mapInArrow(_describe(shingle), "key long, id long, n long, print long, bits binary"))
    # One document stands for all with the same set.
    sets = described.where("n > 0").groupBy("print").agg(F.min("key").alias("key"), F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    with short_lived_shuffles(docs.sparkSession):
        groups = _linked_sets(texts, described, sets, shingle, percent)
        # Fingerprint groups to the smallest document id in them.
        linked = cut_lineage(sets.join(groups, sets["print"] == groups["node"]).select("print", "id", "component"))
        smallest = cut_lineage(linked.groupBy("component").agg(F.min("id").alias("least")))
    reached = join_groups(linked, smallest, "component").select("print", "least")
    named = sets.join(reached, "print", "left").select("print", F.coalesce("least", "id").alias("component"))
    joined = described.select("id", "n", "print").join(named, "print", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return joined.select(
        F.nullif("id", F.lit(LAST_ID)).alias("id"), F.col("n").alias("n_shingles"), F.nullif(component, F.lit(LAST_ID)).alias("component")
    )
