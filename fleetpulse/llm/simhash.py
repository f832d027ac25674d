"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on a binary trie.

The distinct fingerprints are the leaves of a trie over their bits. The join traverses pairs of
nodes, tracks the Hamming distance between their prefixes, and prunes a pair as soon as it exceeds
the maximum distance. Pairs of large subtrees are expanded with Spark joins, a few levels at a time.
Once both subtrees are small, a single task traverses them to the leaves. Skewed prefixes are thus
split until they are small enough, and exact duplicates always share a single leaf.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.algorithms.components import find_connected_components
from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import get_first_per_key
from fleetpulse.llm.batches import lengths_to_offsets, slice_by_size, encode_utf8
from fleetpulse.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    pack_with_document_key,
    unpack_rows,
    workspace,
)
from fleetpulse.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
LEVELS_PER_JOIN = 4
SUBTREE_LEAVES = 4096

# Maximum size of the broadcast Bloom filter of duplicate keys. Does not affect results.
FILTER_BYTES = 32 << 20
_FILTER_BYTES_PER_KEY = 8

_LEAVES_PER_WALK = 16_384


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text, with A-Z lowercased.

    A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates. A text
    with fewer than `shingle_words` words is one shingle. Null text or text with no words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words) for text in encode_utf8(texts).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_leaves: int = SUBTREE_LEAVES,
) -> DataFrame:
    """Return `doc_id`, `version` (a text hash), `fingerprint`, `component_id` and `leads` per row.

    Fingerprints are connected when their Hamming distance is at most `max_distance`. `component_id`
    is the smallest `doc_id` in the connected component, and `leads` flags that document as the
    representative, with ties broken by the smaller `version`. A null `doc_id` is matched normally but
    sorts last. `subtree_leaves` limits the work per task and does not affect the result. Empty input
    gives empty output.
    """
    with workspace(documents.sparkSession) as scratch:
        return materialize(
            _compute_groups(
                documents, shingle_words, max_distance, subtree_leaves, scratch
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Keep only the representative row of each group from `near_duplicate_groups`, unchanged.

    Rows with the same `doc_id` and text are reduced to one, and only those rows need a tie-break. A
    Bloom filter of at most `filter_bytes` lets most retained rows skip the shuffle. The rest go
    through an exact join, which grows as the filter saturates. Empty input gives empty output.
    """
    key = F.struct(*DOCUMENT_KEY).alias("key")
    with workspace(documents.sparkSession) as scratch:
        groups_df = _compute_groups(
            documents, shingle_words, max_distance, SUBTREE_LEAVES, scratch
        )
        key_counts_df = groups_df.groupBy(*DOCUMENT_KEY, "leads").count()
        is_duplicate = ~F.col("leads") | (F.col("count") > 1)
        duplicate_keys_df = materialize(
            key_counts_df.filter(is_duplicate).select(key, "leads")
        )
    keyed_df = pack_with_document_key(documents).select(key, "row")
    is_candidate = _build_bloom_filter(duplicate_keys_df, filter_bytes)
    candidates_df = keyed_df.filter(is_candidate)
    exact_duplicates_df = candidates_df.join(
        duplicate_keys_df.filter("leads"), "key", "left_semi"
    )
    deduped_df = get_first_per_key(
        exact_duplicates_df, ["key"], [F.to_json(F.col("row").dropFields("text"))]
    )
    false_positives_df = candidates_df.join(duplicate_keys_df, "key", "left_anti")
    return unpack_rows(
        keyed_df.filter(~is_candidate)
        .unionByName(false_positives_df)
        .unionByName(deduped_df)
    )


def find_trie_edges(
    leaves_df: DataFrame, max_distance: int, subtree_leaves: int, scratch: Scratch
) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connectivity as all near-duplicate pairs.

    `leaves_df` must have distinct `fingerprint` values. Each task reduces its pairs to star graphs,
    so a dense cluster yields roughly one edge per member.
    """
    if subtree_leaves < 1:
        raise ValueError("a subtree holds at least one leaf")
    # A node id is its bit prefix as an integer. Traversal starts at the root, 0.
    pairs_df = (
        leaves_df.sparkSession.range(1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    edge_dfs = []
    for depth in range(LEVELS_PER_JOIN, BITS + 1, LEVELS_PER_JOIN):
        prefixed_df = leaves_df.withColumn(
            "node", F.shiftrightunsigned("fingerprint", BITS - depth)
        )
        expanded_df = scratch.store(
            _expand_child_pairs(
                pairs_df, prefixed_df.groupBy("node").count(), max_distance
            )
        )
        is_small = F.col("n_leaves") <= subtree_leaves
        edge_dfs.append(
            _find_subtree_edges(
                expanded_df.filter(is_small), prefixed_df, depth, max_distance
            )
        )
        pairs_df = expanded_df.filter(~is_small)
        if pairs_df.isEmpty():
            break
        leaves_df = scratch.store(
            _get_subtree_leaves(pairs_df, prefixed_df).select("fingerprint")
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _build_bloom_filter(keys_df: DataFrame, max_bytes: int) -> Column:
    """Return a single-hash Bloom filter predicate that is false only if `key` is not in `keys_df`."""
    n_words = max(min(keys_df.count() * _FILTER_BYTES_PER_KEY, max_bytes) // 8, 1)
    bit_position = F.pmod(F.xxhash64("key"), F.lit(n_words * 64))
    word_index = F.shiftright(bit_position, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_position % 64).cast("int")
    )
    word_masks = (
        keys_df.groupBy(word_index.alias("index"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[word_masks["index"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_bitset = keys_df.sparkSession.sparkContext.broadcast(bitset)

    @F.arrow_udf("boolean")
    def is_set(indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_bitset.value[indices.to_numpy()] & masks.to_numpy() != 0
        )

    return is_set(word_index, mask)


def _compute_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    subtree_leaves: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute the result of `near_duplicate_groups`, backed by temporary data in `scratch`."""
    hashed_df = scratch.store(
        documents.select(
            *document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    leaves_df = scratch.store(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    edges_df = find_trie_edges(
        leaves_df.select("fingerprint"), max_distance, subtree_leaves, scratch
    )
    roots_df = find_connected_components(edges_df, [], scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    groups_df = leaves_df.join(roots_df, "fingerprint", "left")
    groups_df = scratch.store(
        groups_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    leaders_df = groups_df.groupBy("root").agg(F.min("leader").alias("leader"))
    members_df = join_lookup(
        hashed_df,
        join_lookup(groups_df.drop("leader"), leaders_df, ["root"]),
        ["fingerprint"],
    )
    return members_df.select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def _expand_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs by `LEVELS_PER_JOIN` levels, keeping those within `max_distance`."""
    children_by_parent_df = children_df.groupBy(
        F.shiftrightunsigned("node", LEVELS_PER_JOIN)
    ).agg(F.collect_list(F.struct("node", "count")))
    hamming_distance = F.bit_count(F.col("a.node").bitwiseXOR(F.col("b.node")))
    return (
        pairs_df.join(children_by_parent_df.toDF("left", "left_children"), "left")
        .join(children_by_parent_df.toDF("right", "right_children"), "right")
        .withColumn("a", F.explode("left_children"))
        .withColumn("b", F.explode("right_children"))
        .filter(
            (F.col("left") != F.col("right")) | (F.col("a.node") <= F.col("b.node"))
        )
        .select(
            F.col("a.node").alias("left"),
            F.col("b.node").alias("right"),
            hamming_distance.alias("errors"),
            F.greatest("a.count", "b.count").alias("n_leaves"),
        )
        .filter(F.col("errors") <= max_distance)
    )


def _get_subtree_leaves(pairs_df: DataFrame, prefixed_df: DataFrame) -> DataFrame:
    nodes_df = pairs_df.select(
        F.explode(F.array("left", "right")).alias("node")
    ).distinct()
    return join_lookup(prefixed_df, nodes_df, ["node"])


def _find_subtree_edges(
    pairs_df: DataFrame, prefixed_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    sorted_leaves = F.sort_array(F.collect_list("fingerprint"))
    subtrees_df = (
        _get_subtree_leaves(pairs_df, prefixed_df).groupBy("node").agg(sorted_leaves)
    )
    return (
        pairs_df.join(subtrees_df.toDF("left", "left_leaves"), "left")
        .join(subtrees_df.toDF("right", "right_leaves"), "right")
        .mapInArrow(
            partial(_generate_edge_batches, depth=depth, max_distance=max_distance),
            "node bigint, neighbour bigint",
        )
    )


def _generate_edge_batches(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.add(
            batch["left_leaves"].value_lengths(), batch["right_leaves"].value_lengths()
        )
        for rows in slice_by_size(sizes, _LEAVES_PER_WALK):
            node, neighbour = _reduce_to_star_edges(
                _traverse_subtree_pairs(batch[rows], depth, max_distance)
            )
            yield pa.record_batch({"node": node, "neighbour": neighbour})


def _traverse_subtree_pairs(
    pairs: pa.RecordBatch, depth: int, max_distance: int
) -> np.ndarray:
    """Traverse subtree pairs bit by bit and return leaf pairs within `max_distance`, shape (2, n).

    A node is a range of sorted leaves. `low` and `high` bound the two nodes of each active pair.
    """
    subtrees = pa.concat_arrays([pairs["left_leaves"], pairs["right_leaves"]])
    leaves = subtrees.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(subtrees.value_lengths().to_numpy()).astype(np.int32)
    low = offsets[:-1].reshape(2, -1)
    high = offsets[1:].reshape(2, -1)
    distances = pairs["errors"].to_numpy()
    matches = []
    for bit in range(BITS - depth - 1, -2, -1):
        # Two single-leaf nodes cannot branch further, so compare their fingerprints directly.
        is_leaf_pair = (high - low == 1).all(axis=0)
        leaf_pairs = leaves[low[:, is_leaf_pair]]
        matches.append(
            leaf_pairs[
                :, np.bitwise_count(leaf_pairs[0] ^ leaf_pairs[1]) <= max_distance
            ]
        )
        if is_leaf_pair.all():
            break
        low = low[:, ~is_leaf_pair]
        high = high[:, ~is_leaf_pair]
        distances = distances[~is_leaf_pair]
        cumulative_zeros = lengths_to_offsets((leaves >> bit) & 1 == 0).astype(np.int32)
        child_bounds = low, low + cumulative_zeros[high] - cumulative_zeros[low], high
        is_self_pair = leaves[low[0]] == leaves[low[1]]
        children = []
        for left_bit, right_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
            child_low = np.stack(
                [child_bounds[left_bit][0], child_bounds[right_bit][1]]
            )
            child_high = np.stack(
                [child_bounds[left_bit + 1][0], child_bounds[right_bit + 1][1]]
            )
            child_distances = distances + (left_bit != right_bit)
            is_active = (child_low < child_high).all(axis=0) & (
                child_distances <= max_distance
            )
            is_active &= ~is_self_pair | (left_bit <= right_bit)
            children.append(
                (
                    child_low[:, is_active],
                    child_high[:, is_active],
                    child_distances[is_active],
                )
            )
        low, high, distances = (
            np.concatenate(parts, axis=-1) for parts in zip(*children)
        )
    return np.concatenate(matches, axis=1).view(np.int64)


def _reduce_to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )
