"""The trie of conversation prefixes, from vertical bitmaps per shard.

A shard is a run of conversations in order of their ids.  Its index maps every
(position, turn) to the set of its conversations that have the turn there, as the
bits of one integer.  Depth first, a node's set meets the sets of the next position:
each non-empty intersection is a child, its population count the child's members.

Shards know a node by a digest of its path.  One exchange by path adds up the
members of a node over all shards and gives the node to the first shard that has
it; back in their shards, children pass their totals on to their parents; a second
exchange by path adds the shards' totals.  So no task handles more than a shard, or
one row per shard of one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Conversations of a shard, which is the length of its bitmaps.
SHARD = 1024

NODE = (
    "path binary, shard long, place int, parent int, depth int, members long, first long, size long, inner boolean, ends string"
)


class Shard:
    """Vertical bitmaps over some conversations, given as lists of (turn, size)."""

    def __init__(self, ids: list[int], conversations: list[list[tuple[bytes, int]]]):
        self.ids, self.conversations = ids, conversations
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ends: dict[int, int] = {}
        for number, turns in enumerate(conversations):
            bit = 1 << number
            for position, (turn, _) in enumerate(turns):
                self.postings[position, turn] = self.postings.get((position, turn), 0) | bit
            self.ends[len(turns)] = self.ends.get(len(turns), 0) | bit

    def nodes(self) -> Iterator[tuple]:
        """All nodes as rows of ``NODE``, parents before their children."""
        place = 0
        waiting = [((1 << len(self.ids)) - 1, 0, b"", 0, -1)]
        while waiting:
            members, depth, path, size, parent = waiting.pop()
            ends = members & self.ends.get(depth, 0)
            rest = members & ~ends
            first = self.ids[(members & -members).bit_length() - 1]
            listed = ",".join(str(self.ids[number]) for number in _bits(ends))
            yield path, self.ids[0], place, parent, depth, members.bit_count(), first, size, rest > 0, listed
            while rest:
                turn, size = self.conversations[(rest & -rest).bit_length() - 1][depth]
                child = rest & self.postings[depth, turn]
                waiting.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), size, place))
                rest &= ~child
            place += 1


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


ARROW = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}


def _table(rows: list[tuple], fields: str) -> Iterator[pa.RecordBatch]:
    """Rows of the given columns, as one batch if there are any."""
    if rows:
        names, kinds = zip(*(field.split() for field in fields.split(", ")))
        columns = [pa.array(column, ARROW[kind]) for column, kind in zip(zip(*rows), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every ``SHARD`` conversations, which come in order of id and turn."""
    rows = ((i, turn, size) for batch in batches for i, turn, size in zip(*(batch[c].to_pylist() for c in ("id", "turn", "size"))))
    ids: list[int] = []
    conversations: list[list[tuple[bytes, int]]] = []
    for number, turns in groupby(rows, key=lambda row: row[0]):
        if len(ids) == SHARD:
            yield from _table(list(Shard(ids, conversations).nodes()), NODE)
            ids, conversations = [], []
        ids.append(number)
        conversations.append([(turn, size) for _, turn, size in turns if turn is not None])
    if ids:
        yield from _table(list(Shard(ids, conversations).nodes()), NODE)


TOTALS = (
    "path binary, shard long, depth int, members long, first long, ends string, above long, children long, leaves long, saved long"
)


def _pass_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Subtree totals of one shard's nodes, over those that the shard owns."""
    nodes = nodes.sort_values("place", ignore_index=True)
    parent, own = nodes["parent"].to_numpy(), nodes["own"].to_numpy()
    first = nodes["first"].to_numpy()
    children = np.bincount(parent[1:][own[1:]], minlength=len(nodes))
    leaves = (own & ~nodes["inner"].to_numpy()).astype(int).tolist()
    saved = np.where(own, (nodes["members"].to_numpy() - 1) * nodes["size"].to_numpy(), 0).tolist()
    for place in range(len(nodes) - 1, 0, -1):
        leaves[parent[place]] += leaves[place]
        saved[parent[place]] += saved[place]
    above = pd.array(first[parent], dtype="Int64")
    above[0] = pd.NA
    return nodes[["path", "shard", "depth", "members", "first", "ends"]].assign(
        above=above, children=children, leaves=leaves, saved=saved
    )


TRIE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)

def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its shards' rows, which come in order of path and shard."""
    path = node = digest = None
    for batch in batches:
        done = []
        for key, *row, ends in zip(*(batch[c].to_pylist() for c in ("path", "first", "depth", "above", "members", "children", "leaves", "saved", "ends"))):
            if key != path:
                if node:
                    done.append((*node, digest.hexdigest()))
                path, node, digest, ended = key, row, hashlib.sha256(), False
            else:
                node[4:] = [a + b for a, b in zip(node[4:], row[4:])]
            if ends:
                digest.update(("," * ended + ends).encode())
                ended = True
        yield from _table(done, TRIE)
    if node:
        yield from _table([(*node, digest.hexdigest())], TRIE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has a row per turn with ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids, of conversations without turns.  Returns

    * ``conv_id``: the smallest member, a member being a conversation that starts so;
    * ``depth``: the number of turns, 0 for the root, which has no text;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children``: members and children;
    * ``n_leaves``: nodes without children in the subtree, the node included;
    * ``saved_tokens``: over the subtree, the bytes of each node's last text times its
      members but one, which is what a cache of prefixes need not read again;
    * ``ends_sha256``: SHA-256 of the ids, ascending and joined by commas, of the
      members that end here.

    A null role or text counts as empty, and an empty text is a turn like any other.
    Turns are taken in order of ``turn``, null first; several under one number are all
    kept, in an order that only their contents decide.  Rows without a ``conv_id``
    are left out.  An empty table gives no rows; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps role and text apart.
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("id"),
        F.col("turn").alias("number"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("turn"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    arranged = rows.where("id is not null").repartitionByRange("id").sortWithinPartitions("id", "number", "turn")
    nodes = arranged.select("id", "turn", "size").mapInArrow(_walk, NODE)

    everywhere = Window.partitionBy("path")
    owned = nodes.withColumns({
        "members": F.sum("members").over(everywhere),
        "first": F.min("first").over(everywhere),
        "inner": F.max("inner").over(everywhere),
        "own": F.col("shard") == F.min("shard").over(everywhere),
    })
    totals = owned.groupBy("shard").applyInPandas(_pass_up, TOTALS)
    return totals.repartition("path").sortWithinPartitions("path", "shard").mapInArrow(_merge, TRIE)
