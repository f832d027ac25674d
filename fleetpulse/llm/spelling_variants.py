"""Group spelling variants of a word under its canonical form.

Two words are neighbours if their Levenshtein distance is 1. Each word length has a k-d tree over
letter-count vectors (see `letter_trees`). A word queries the tree for its own length to find
substitutions and the next shorter one to find deletions. Letter counts ignore order, so candidates
are then verified against their actual spelling.

The top levels of each tree are built from a bounded sample and partition the space into cells. Each
word is shuffled to its own cell for indexing, and as a query to every cell whose bounding box is in
range. A task then builds and searches the subtree for one cell. The sample only affects
partitioning: every word is indexed, and no pair is missed.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.llm.batches import GOLDEN_GAMMA, SLICE_BYTES, lengths_to_offsets, mix64
from fleetpulse.llm.corpus import workspace
from fleetpulse.llm.letter_trees import (
    BITS,
    LetterTree,
    Pairs,
    to_code_points,
    deduplicate_vectors,
    build_tree,
    find_leaves_in_range,
    encode_letter_counts,
    find_points_in_range,
    expand_ranges,
)
from fleetpulse.sources.scratch import Scratch, materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3

# Minimum frequency ratio of a canonical form to its variant. This keeps chains of forms short.
FORM_RATIO = 2

CELL_WORDS = 20_000
MAX_SAMPLE = 500_000

_SAMPLED_PER_CELL = 32
_SAMPLED_LENGTH = 64
_LEAF_VECTORS = 16

# A cell is split further if its indexed and query rows together exceed this multiple of `cell_words`.
_LARGE_GROUP_THRESHOLD = 16

# Each probe type maps to (how much shorter the target tree's words are, max letters removed, max
# letters added). `_HOME` routes a word to the cell that indexes it.
_HOME, _REPLACE, _DELETE = range(3)
_PROBE_TYPES = {_HOME: (0, 0, 0), _REPLACE: (0, 1, 1), _DELETE: (1, 1, 0)}

_CELL_KEY = ["length", "cell"]
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)


def tokenize_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` for each run of at least `min_length` `LETTERS`, with A-Z lowercased.

    Texts are scanned in full, in linear time. Null or empty text yields no tokens, duplicate rows
    are each tokenized, and other columns are ignored.
    """
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    tokens = F.regexp_extract_all(
        lowercase_text, F.lit(f"{LETTERS}{{{min_length},}}+"), 0
    )
    return documents.select("doc_id", F.explode(tokens).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its occurrence count `n`."""
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate stops Spark from pushing the length filter down to every occurrence.
    return counts_df.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def group_variants(vocabulary: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` per `word` in a vocabulary with counts `n`.

    `form` is the word's most frequent neighbour (lexicographically smallest on ties) if it is at
    least `FORM_RATIO` times as frequent, and null otherwise. `root` is the end of the chain of forms.
    Counts of duplicate words are summed. Rows with a null or empty word or a non-positive count are
    dropped, empty input gives empty output, and other columns are ignored. Words may have any length
    and script. `cell_words` controls task size and does not affect the result.
    """
    valid_df = vocabulary.filter((F.col("word") != "") & (F.col("n") > 0))
    with workspace(vocabulary.sparkSession) as scratch:
        words_df = scratch.store(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
        pairs_df = scratch.store(find_one_edit_pairs(words_df, scratch, cell_words))
        forms_df = scratch.store(_with_canonical_forms(words_df, pairs_df))
        resolved_df = forms_df.join(_resolve_roots(forms_df, scratch), "word", "left")
        root = F.coalesce("root", "word").alias("root")
        return materialize(
            resolved_df.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_one_edit_pairs(
    words_df: DataFrame, scratch: Scratch, cell_words: int = CELL_WORDS
) -> DataFrame:
    """Return `word, n, near, near_n` for each pair at edit distance 1. Input words must be distinct."""
    broadcast_trees = words_df.sparkSession.sparkContext.broadcast(
        _build_partition_trees(words_df, cell_words)
    )

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {
            length: LetterTree(*arrays)
            for length, arrays in broadcast_trees.value.items()
        }
        for batch in batches:
            yield from _generate_cell_probes(batch, trees)

    schema = "word string, n bigint, length bigint, cell bigint, visit bigint"
    # The stored vocabulary is small but expensive to process, so repartition it for parallelism.
    probes_df = scratch.store(
        words_df.select("word", "n")
        .repartition("word")
        .mapInArrow(route_to_cells, schema)
    )
    n_partitions = int(words_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_df = _split_large_cells(
        probes_df, _LARGE_GROUP_THRESHOLD * cell_words
    ).repartition(n_partitions, *_CELL_KEY, "part")
    pairs_df = parts_df.groupBy(*_CELL_KEY, "part").applyInArrow(
        _find_pairs_in_cell, "word string, n bigint, near string, near_n bigint"
    )
    return pairs_df.distinct()


def _build_partition_trees(words_df: DataFrame, cell_words: int) -> dict[int, tuple]:
    """Return tree arrays keyed by word length, targeting at most about `cell_words` words per leaf.

    At most `MAX_SAMPLE` short words are collected to the driver, which also bounds the tree sizes.
    """
    short_words_df = words_df.select("word").filter(F.length("word") <= _SAMPLED_LENGTH)
    stride = max(
        cell_words // _SAMPLED_PER_CELL,
        math.ceil(short_words_df.count() / MAX_SAMPLE),
        1,
    )
    sample = (
        short_words_df.filter(F.xxhash64("word") % stride == 0)
        .limit(MAX_SAMPLE)
        .toArrow()
    )
    return {
        length: tuple(
            build_tree(letter_counts, max(cell_words // stride, 1), covering=True)
        )
        for length, _, letter_counts in _group_by_length(sample)
    }


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each word length with its row indices and letter-count vectors."""
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        yield length, indices, encode_letter_counts(
            to_code_points(rows["word"].take(indices), length)
        )


def _generate_cell_probes(
    words: pa.RecordBatch, trees: dict[int, LetterTree]
) -> Iterator[pa.RecordBatch]:
    single_cell_tree = build_tree(np.zeros((0, BITS), bool), 1, covering=True)
    for length, row_indices, letter_counts in _group_by_length(words):
        for probe_type, (length_diff, max_removed, max_added) in _PROBE_TYPES.items():
            tree = trees.get(length - length_diff, single_cell_tree)
            for query_ids, cell_ids in find_leaves_in_range(
                tree, letter_counts, max_removed, max_added
            ):
                probes = words.take(row_indices[query_ids])
                probes = probes.append_column(
                    "length", pa.repeat(length - length_diff, len(probes))
                )
                probes = probes.append_column("cell", pa.array(cell_ids))
                yield probes.append_column("visit", pa.repeat(probe_type, len(probes)))


def _split_large_cells(visits: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each cell into subpartitions according to its row count. Most cells need only one.

    Anagrams have identical letter counts, so subpartitions are keyed on spelling. A single edit
    leaves either the first or second half of a word unchanged. Hashing each word by both halves
    therefore guarantees that it shares a subpartition with each of its neighbours.
    """
    part_counts_df = visits.groupBy(_CELL_KEY).agg(
        F.ceil(F.count("*") / rows_per_part).alias("n_parts")
    )
    length = F.col("length").cast("int")
    prefix_length = F.shiftright(length, 1)
    halves = F.left("word", prefix_length), F.right("word", length - prefix_length)
    part_ids = F.array_distinct(
        F.array(*[F.pmod(F.xxhash64(half), "n_parts") for half in halves])
    )
    return (
        join_lookup(visits, part_counts_df, _CELL_KEY)
        .withColumn("part", F.explode(part_ids))
        .drop("n_parts")
    )


def _find_pairs_in_cell(visits: pa.Table) -> pa.Table:
    length = visits["length"][0].as_py()
    indexed_words = visits.filter(pc.equal(visits["visit"], _HOME))
    if not len(indexed_words):
        return _PAIR_SCHEMA.empty_table()
    indexed_chars = to_code_points(indexed_words["word"], length)
    points, row_to_point = deduplicate_vectors(encode_letter_counts(indexed_chars))
    tree = build_tree(points, _LEAF_VECTORS)
    edge_tables = []
    for probe_type in (_REPLACE, _DELETE):
        length_diff, max_removed, max_added = _PROBE_TYPES[probe_type]
        query_words = visits.filter(pc.equal(visits["visit"], probe_type))
        query_chars = to_code_points(query_words["word"], length + length_diff)
        queries, row_to_query = deduplicate_vectors(encode_letter_counts(query_chars))
        candidates, matches = find_points_in_range(
            tree, points, queries, max_removed, max_added
        ), [np.zeros((2, 0), int)]
        for pairs in _match_by_prefix_or_suffix(
            candidates, query_chars, row_to_query, indexed_chars, row_to_point
        ):
            matches.append(
                np.stack(pairs)[
                    :, _is_one_edit_apart(query_chars, indexed_chars, *pairs)
                ]
            )
        sides = [
            side.take(rows)
            for side, rows in zip((query_words, indexed_words), np.hstack(matches))
        ]
        edges = pa.table(
            [side[name] for side in sides for name in ("word", "n")],
            schema=_PAIR_SCHEMA,
        )
        # Same-length words match themselves and in both directions, so keep only `word < near`.
        edge_tables.append(
            edges
            if length_diff
            else edges.filter(pc.less(edges["word"], edges["near"]))
        )
    return pa.concat_tables(edge_tables)


def _match_by_prefix_or_suffix(
    vector_pairs: Iterator[Pairs],
    query_chars: np.ndarray,
    row_to_query: np.ndarray,
    indexed_chars: np.ndarray,
    row_to_point: np.ndarray,
) -> Iterator[Pairs]:
    """Expand `vector_pairs` into row index pairs for words that share a prefix or suffix.

    Words are looked up by a hash of each half, which avoids a cross join between sets of anagrams.
    """
    length = indexed_chars.shape[1]
    hash_weights = mix64(np.arange(1, length + 1, dtype=np.uint64))
    hash_indexes = []
    for half in (slice(length // 2), slice(length // 2 - length, None)):
        keys = (
            indexed_chars[:, half] @ hash_weights[half]
            + row_to_point.astype(np.uint64) * GOLDEN_GAMMA
        )
        order = np.argsort(keys)
        hash_indexes.append(
            (query_chars[:, half] @ hash_weights[half], keys[order], order)
        )
    n_words = np.bincount(row_to_query)
    rows_by_query = np.argsort(row_to_query)
    offsets = lengths_to_offsets(n_words)
    for query_ids, point_ids in vector_pairs:
        for expanded_point_ids, positions in expand_ranges(
            point_ids, offsets[query_ids], n_words[query_ids]
        ):
            query_rows = rows_by_query[positions]
            point_hashes = expanded_point_ids.astype(np.uint64) * GOLDEN_GAMMA
            for query_hashes, keys, order in hash_indexes:
                lookup_keys = query_hashes[query_rows] + point_hashes
                starts = keys.searchsorted(lookup_keys)
                is_match = keys.take(starts, mode="clip") == lookup_keys
                n_matches = (
                    keys.searchsorted(lookup_keys[is_match], "right") - starts[is_match]
                )
                for matched_rows, key_positions in expand_ranges(
                    query_rows[is_match], starts[is_match], n_matches
                ):
                    yield matched_rows, order[key_positions]


def _is_one_edit_apart(
    longer: np.ndarray,
    shorter: np.ndarray,
    longer_rows: np.ndarray,
    shorter_rows: np.ndarray,
) -> np.ndarray:
    """Return whether each pair's common prefix and suffix leave at most one letter unmatched."""
    short_length = shorter.shape[1]
    long_length = longer.shape[1]
    is_match = np.zeros(len(longer_rows), bool)
    chunk_size = max(SLICE_BYTES // long_length, 1)
    for start in range(0, len(longer_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = longer[longer_rows[chunk]]
        right = shorter[shorter_rows[chunk]]
        match_masks = (
            left[:, :short_length] == right,
            (left[:, -short_length:] == right)[:, ::-1],
        )
        n_matched = sum(
            np.logical_and.accumulate(mask, axis=1).sum(axis=1) for mask in match_masks
        )
        is_match[chunk] = n_matched >= long_length - 1
    return is_match


def _with_canonical_forms(words_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    symmetric_df = pairs_df.select("word", "near", "near_n").union(
        pairs_df.select("near", "word", "n")
    )
    most_frequent = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    neighbours_df = symmetric_df.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    canonical_form = F.when(
        F.col("best.near_n") >= FORM_RATIO * F.col("n"), F.col("best")
    )
    return words_df.join(neighbours_df, "word", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        canonical_form["near"].alias("form"),
        canonical_form["near_n"].alias("form_n"),
    )


def _resolve_roots(forms_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the `root` of each word that has a form by pointer jumping, doubling the hops each pass."""
    roots_df = forms_df.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hop_df = roots_df.select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        joined_df = scratch.store(join_lookup(roots_df, next_hop_df, ["root"], "left"))
        if joined_df.dropna(subset="next").isEmpty():
            return roots_df
        roots_df = joined_df.select("word", F.coalesce("next", "root").alias("root"))
