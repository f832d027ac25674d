"""K-d trees over the letter counts of words, with vectorized range queries inside a task.

A substitution removes one letter and adds one, while a deletion only removes one. The count vectors
of words at edit distance 1 are therefore within L1 distance 2, at most 1 in each direction.

Counts are unary-encoded as bits, so the distance from a point to a bounding box is a popcount: the
bits set in the point but not in the upper bound, plus the bits set in the lower bound but not in
the point.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetpulse.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    slice_by_size,
    encode_utf8,
)

# Letters are bucketed by code point modulo this value, so a to z never collide. Collisions, like
# the cap on counts, can only reduce distances, so they cause no false negatives.
AXES = 32
_MAX_COUNT = 4
BITS = AXES * _MAX_COUNT

# Number of pairs a search holds in one array.
_PAIRS_PER_BATCH = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


class LetterTree(NamedTuple):
    """An array-backed k-d tree. Node i has the bit-packed bounds `low[:, i]` and `high[:, i]`.

    Its children are nodes `child[i]` and `child[i] + 1`; `child[i]` is 0 for a leaf. Its point
    indices are the `size[i]` entries of `order` starting at `start[i]`.
    """

    low: np.ndarray
    high: np.ndarray
    start: np.ndarray
    size: np.ndarray
    child: np.ndarray
    order: np.ndarray


def to_code_points(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    chunks = words.chunks if isinstance(words, pa.ChunkedArray) else [words]
    encoded = b"".join(
        get_bytes_and_offsets(encode_utf8(chunk))[0] for chunk in chunks if len(chunk)
    )
    return np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4").reshape(
        len(words), length
    )


def encode_letter_counts(code_points: np.ndarray) -> np.ndarray:
    """Encode each row of code points as a unary letter-count vector of `BITS` booleans."""
    bins = np.arange(len(code_points))[:, None] * AXES + code_points % AXES
    counts = np.bincount(bins.ravel(), minlength=len(code_points) * AXES)
    return (counts[:, None] > np.arange(_MAX_COUNT)).reshape(-1, BITS)


def deduplicate_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vectors and each row's index into them. Anagrams share a vector."""
    keys = np.packbits(vectors, axis=1).view(f"V{BITS // 8}").ravel()
    _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return vectors[unique_idx], inverse


def build_tree(
    points: np.ndarray, leaf_size: int, covering: bool = False
) -> LetterTree:
    """Build a k-d tree, splitting nodes above `leaf_size` on the most balanced letter and count.

    Bounding boxes are tight by default. With `covering`, the leaves partition the whole space.
    """
    order = np.arange(len(points))
    nodes = [[np.zeros(BITS, bool), np.ones(BITS, bool), 0, len(points)]]
    children = []
    while len(children) < len(nodes):
        node = nodes[len(children)]
        low, high, start, size = node
        members = order[start : start + size]
        bit_counts = points[members].sum(axis=0)
        if not covering:
            node[:2] = bit_counts == size, bit_counts > 0
        split_bit = np.abs(2 * bit_counts - size).argmin()
        n_left = size - int(bit_counts[split_bit])
        if size <= leaf_size or n_left in (0, size):
            children.append(0)
            continue
        members[:] = members[np.argsort(points[members, split_bit], kind="stable")]
        split_mask = np.arange(BITS) == split_bit
        children.append(len(nodes))
        nodes.append([low, high & ~split_mask, start, n_left])
        nodes.append([low | split_mask, high, start + n_left, size - n_left])
    low, high, start, size = map(np.array, zip(*nodes))
    return LetterTree(
        _pack_bits(low), _pack_bits(high), start, size, np.array(children), order
    )


def find_leaves_in_range(
    tree: LetterTree, queries: np.ndarray, max_removed: int, max_added: int
) -> Iterator[Pairs]:
    """Yield (query, leaf) index pairs within `max_removed` removals and `max_added` additions."""
    packed_queries = _pack_bits(queries)
    stack = [(np.arange(len(queries)), np.zeros(len(queries), np.intp))]
    while stack:
        query, node = stack.pop()
        if len(query) > _PAIRS_PER_BATCH:
            stack.extend(zip(np.array_split(query, 2), np.array_split(node, 2)))
            continue
        bounds = tree.low.take(node, axis=1), tree.high.take(node, axis=1)
        matches = _find_within_bounds(
            packed_queries.take(query, axis=1), *bounds, max_removed, max_added
        )
        query, node = query[matches], node[matches]
        child = tree.child[node]
        is_internal = child > 0
        if not is_internal.all():
            yield query[~is_internal], node[~is_internal]
        if is_internal.any():
            child = child[is_internal]
            stack.append(
                (np.tile(query[is_internal], 2), np.concatenate([child, child + 1]))
            )


def find_points_in_range(
    tree: LetterTree,
    points: np.ndarray,
    queries: np.ndarray,
    max_removed: int,
    max_added: int,
) -> Iterator[Pairs]:
    """Like `find_leaves_in_range`, but match the `points` that the tree was built from."""
    packed_queries = _pack_bits(queries)
    packed_points = _pack_bits(points[tree.order])
    for query_ids, leaves in find_leaves_in_range(
        tree, queries, max_removed, max_added
    ):
        for query, position in expand_ranges(
            query_ids, tree.start[leaves], tree.size[leaves]
        ):
            point = packed_points.take(position, axis=1)
            matches = _find_within_bounds(
                packed_queries.take(query, axis=1), point, point, max_removed, max_added
            )
            yield query[matches], tree.order[position[matches]]


def expand_ranges(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[Pairs]:
    """Pair each id with every index in its range, yielding the pairs in bounded batches."""
    for chunk in slice_by_size(pa.array(sizes), _PAIRS_PER_BATCH):
        yield ids[chunk].repeat(sizes[chunk]), concat_ranges(
            starts[chunk], sizes[chunk]
        )


def _pack_bits(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(vectors, axis=1).view(np.uint64).T)


def _find_within_bounds(
    vectors: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    max_removed: int,
    max_added: int,
) -> np.ndarray:
    n_removed = sum(np.bitwise_count(vectors & ~high))
    n_added = sum(np.bitwise_count(low & ~vectors))
    return np.flatnonzero((n_removed <= max_removed) & (n_added <= max_added))
