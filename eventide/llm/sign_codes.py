"""One-bit codes of rotated vectors that bound inner products without reading the vectors.

A rotation spreads a vector evenly over all axes, and its code keeps one sign per
axis.  With the stored alignment of vector and code, the vector is ``alignment``
times the code's unit vector plus a remainder at a right angle to it.  A query's
product with the first part comes from popcounts; the Cauchy-Schwarz inequality
bounds the product with the remainder.
"""

from __future__ import annotations

import numpy as np

#: Bits per component of a query when it meets the codes.
QUERY_BITS = 6

#: Rounds of random signs and Hadamard mixing that make up the rotation.
ROUNDS = 3


def rotate(vectors: np.ndarray, width: int) -> np.ndarray:
    """The same random rotation of every row, in ``width`` (a power of two) dimensions."""
    signs = np.random.default_rng(20).choice((-1.0, 1.0), (ROUNDS, width))
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for sign in signs:
        turned *= sign
        half = 1
        while half < width:
            pairs = turned.reshape(len(vectors), width // (2 * half), 2, half)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            half *= 2
        turned = turned.reshape(len(vectors), width) / np.sqrt(width)
    return turned


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of every row, and its alignment: the product of the row with its code's unit vector."""
    turned = rotate(vectors, width)
    return pack(turned >= 0), np.abs(turned).sum(axis=1) / np.sqrt(width)


class Codes:
    """Stored codes of a batch of rows."""

    def __init__(self, codes: np.ndarray, alignment: np.ndarray, lengths: np.ndarray):
        self.codes, self.alignment, self.lengths = codes, alignment, lengths
        self.remainder = np.sqrt(np.maximum(lengths**2 - alignment**2, 0))
        self.ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)

    def bounds(self, query: Query, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of ``query`` with each of ``rows``."""
        codes, alignment = self.codes[rows], self.alignment[rows]
        hits = np.zeros(len(codes), dtype=np.int64)
        for bit, plane in enumerate(query.planes):
            hits += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit
        # Components under a set bit count once positive, all others once negative.
        positive = query.low * self.ones[rows] + query.step * hits
        along = (2 * positive - query.total) / query.root
        sure = np.maximum(np.abs(along) - query.error, 0)
        across = np.sqrt(np.maximum(query.length**2 - sure**2, 0))
        slack = alignment * query.error + self.remainder[rows] * across
        slack += 1e-9 * query.length * self.lengths[rows] + 1e-6  # rounding of the sums above
        return alignment * along - slack, alignment * along + slack


class Query:
    """A rotated query, cut into bit planes for popcounts."""

    def __init__(self, turned: np.ndarray):
        top = (1 << QUERY_BITS) - 1
        self.root = np.sqrt(turned.size)
        self.length = float(np.sqrt((turned**2).sum()))
        self.low = float(turned.min())
        self.step = (float(turned.max()) - self.low) / top
        steps = np.rint((turned - self.low) / (self.step or 1)).astype(np.uint8)
        rounded = self.low + self.step * steps
        self.total = float(rounded.sum())
        self.error = float(np.abs(turned - rounded).sum() / self.root)
        self.planes = [pack((steps >> bit) & 1) for bit in range(QUERY_BITS)]
