"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1 words, and each document is a walk. A *junction* (branch node) is a node where walks merge or
diverge. The graph does not branch between two junctions, so walks that share one edge share the
whole path, which is matched as one row instead of one row per window. Splitting the walks at their
junctions compacts the graph without iteration (Minkin, Pham and Medvedev, "TwoPaCo", 2017). The
algorithm uses three joins:

1. Group nodes by their minimizer (`anchor`), the minimum hash of the shorter n-grams they contain.
   Equal nodes share a minimizer, and adjacent nodes usually do, so one row represents a *segment*
   of several nodes. A minimizer found in only one document has no duplicates, and one whose
   segments are all identical has no junctions.
2. Compare the individual nodes of the remaining minimizers to find the junctions.
3. Read each path's words from the text by offset, and match it to the first path with the same
   SHA-256 digest. Words are never removed based on the graph's short hashes alone.

Each join is against a partial aggregate, and adaptive query execution splits skewed keys. No
collected value is larger than one document.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.llm.batches import (
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    split_text_batches,
    encode_utf8,
    hash_words,
)
from fleetpulse.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    pack_with_document_key,
    unpack_rows,
    workspace,
)
from fleetpulse.sources.scratch import materialize

WINDOW_WORDS = 13

# Number of candidate hashes per minimizer. This gives an average segment length of 4.5 nodes.
ANCHOR_CHOICES = 8

# Truncating SHA-256 to 128 bits keeps the collision probability for 10^13 paths below 10^-12.
DIGEST_BYTES = 16

_KEY_SCHEMA = "doc_id bigint, version bigint"


def find_duplicate_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of `window` or more words that also occur in a document with a smaller `doc_id`.

    Returns `doc_id`, `version` (a hash of the text), `start` (zero-based word offset), `n_words`,
    and the first occurrence as `source_doc_id` and `source_start`. Spans may overlap, and their
    union covers exactly the duplicate windows. Rows with a null `doc_id` or text are ignored, and
    rows with the same `doc_id` never match each other. Empty input returns no spans.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = documents.select(*document_key(), "text").dropna(subset=["doc_id", "text"])
    with workspace(documents.sparkSession) as scratch:
        segments = scratch.store(_find_shared_segments(texts, window))
        candidate_docs = scratch.store(texts.join(segments, DOCUMENT_KEY))
        junctions = scratch.store(
            _find_branch_nodes(
                scratch.store(_extract_node_edges(candidate_docs, window))
            )
        )
        paths = scratch.store(
            candidate_docs.join(junctions, DOCUMENT_KEY, "left").mapInArrow(
                partial(_generate_path_batches, window=window),
                f"{_KEY_SCHEMA}, start int, n_words int, digest binary",
            )
        )
        return materialize(_find_duplicate_occurrences(paths))


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, keeping every row.

    Adds or replaces `n_words` (before removal) and `n_removed`. Each word is removed with its
    trailing whitespace, and the rest of the text is unchanged. Null text stays null and has zero
    words. Duplicate rows are all returned with the same result. Empty input returns no rows. Each
    text is loaded in full, however long, using a few numeric values of memory per word.
    """
    spans = _collect_per_document(
        find_duplicate_spans(documents, window), F.struct("start", "n_words"), "spans"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    docs_with_spans = join_lookup(
        pack_with_document_key(documents), spans, DOCUMENT_KEY, "left"
    )
    results = docs_with_spans.select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    ).select("row", "cut.*")
    return unpack_rows(results, "text", "n_words", "n_removed")


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's segments that share a minimizer with another, flagging possible branches."""
    segments = texts.mapInArrow(
        partial(_generate_segment_batches, window=window),
        f"{_KEY_SCHEMA}, start int, n_nodes int, anchor bigint, reading bigint",
    )
    shared_minimizers = (
        segments.groupBy("anchor")
        .agg(
            _has_multiple_values("doc_id").alias("shared"),
            _has_multiple_values("reading").alias("forks"),
        )
        .filter("shared")
    )
    shared_segments = join_lookup(segments, shared_minimizers, ["anchor"])
    return _collect_per_document(
        shared_segments, F.struct("start", "n_nodes", "forks"), "stretches"
    )


def _extract_node_edges(candidate_docs: DataFrame, window: int) -> DataFrame:
    """Return the nodes of segments that may branch, with a hash of their incoming and outgoing `edges`."""
    schema = f"{_KEY_SCHEMA}, place int, node bigint, edges bigint"
    branching_docs = candidate_docs.filter(F.array_contains("stretches.forks", True))
    return branching_docs.mapInArrow(
        partial(_generate_node_batches, window=window), schema
    )


def _find_branch_nodes(node_edges: DataFrame) -> DataFrame:
    """Collect, per document, the positions of nodes with multiple incoming or outgoing edges."""
    branch_nodes = (
        node_edges.groupBy("node")
        .agg(_has_multiple_values("edges").alias("branches"))
        .filter("branches")
    )
    return _collect_per_document(
        join_lookup(node_edges, branch_nodes, ["node"]), F.struct("place"), "junctions"
    )


def _find_duplicate_occurrences(paths: DataFrame) -> DataFrame:
    first_occurrences = paths.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    duplicates = join_lookup(paths, first_occurrences, ["digest"]).filter(
        F.col("doc_id") > F.col("source.doc_id")
    )
    return duplicates.select(
        *DOCUMENT_KEY,
        "start",
        "n_words",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.start").alias("source_start"),
    )


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _collect_per_document(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.groupBy(*DOCUMENT_KEY).agg(F.collect_set(value).alias(name))


class _TokenizedBatch:
    """A batch of documents flattened into a single token sequence.

    Nodes are identified by the index of their first token. A zero sentinel before and after each
    text represents the missing edge at the document boundary.
    """

    def __init__(self, batch: pa.RecordBatch):
        words = split_words(batch["text"])
        self.n_words = np.diff(words.bounds)
        self.firsts = words.bounds[:-1] + np.arange(1, len(batch) + 1)
        self.n_tokens = len(words.starts) + len(words.bounds)
        self.runs = RollingHash(np.insert(hash_words(words), words.bounds, 0))

    def anchors(self, words_per_node: int) -> np.ndarray:
        """Return the minimizer (minimum sub-window hash) of the node starting at each index."""
        n_candidates = min(ANCHOR_CHOICES, words_per_node)
        width = words_per_node - n_candidates + 1
        candidates = self.runs.of(np.arange(self.n_tokens - width), width)
        minimizers = candidates.copy()
        for offset in range(1, n_candidates):
            np.minimum(
                minimizers[:-offset], candidates[offset:], out=minimizers[:-offset]
            )
        return minimizers


def _generate_segment_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = _TokenizedBatch(batch)
        nodes_per_text = np.maximum(tokens.n_words - window + 2, 0)
        nodes = concat_ranges(tokens.firsts, nodes_per_text)
        minimizers = tokens.anchors(window - 1)[nodes]
        segment_starts = np.flatnonzero(
            (minimizers != np.roll(minimizers, 1)) | (nodes != np.roll(nodes, 1) + 1)
        )
        first = nodes[segment_starts]
        n_nodes = np.diff(segment_starts, append=len(nodes))
        row = np.searchsorted(tokens.firsts, first, "right") - 1
        yield _build_keyed_batch(
            batch,
            row,
            start=(first - tokens.firsts[row]).astype(np.int32),
            n_nodes=n_nodes.astype(np.int32),
            anchor=minimizers[segment_starts].view(np.int64),
            reading=tokens.runs.of(first - 1, n_nodes + window).view(np.int64),
        )


def _generate_node_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = _TokenizedBatch(batch)
        row, start, n_nodes, may_branch = _unnest(batch["stretches"])
        row = np.repeat(row[may_branch], n_nodes[may_branch])
        pos = concat_ranges(start[may_branch], n_nodes[may_branch])
        nodes = tokens.firsts[row] + pos
        yield _build_keyed_batch(
            batch,
            row,
            place=pos.astype(np.int32),
            node=tokens.runs.of(nodes, window - 1).view(np.int64),
            edges=tokens.runs.of(nodes - 1, window + 1).view(np.int64),
        )


def _generate_path_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split each document at its junctions and yield the paths fully covered by shared segments."""
    for batch in split_text_batches(batches):
        texts = [text.split() for text in encode_utf8(batch["text"]).to_pylist()]
        offsets = lengths_to_offsets(
            np.array([len(words) - window + 2 for words in texts])
        )
        row, start, n_nodes, _ = _unnest(batch["stretches"])
        is_shared = np.zeros(offsets[-1], bool)
        is_shared[concat_ranges(offsets[row] + start, n_nodes)] = True

        row, pos = _unnest(batch["junctions"])
        split_points = np.unique(
            np.concatenate([offsets[:-1], offsets[row] + pos, offsets[1:] - 1])
        )
        first = split_points[:-1]
        last = split_points[1:]
        n_shared = lengths_to_offsets(is_shared)
        row = np.searchsorted(offsets, first, "right") - 1
        is_valid = (last < offsets[row + 1]) & (
            n_shared[last + 1] - n_shared[first] > last - first
        )
        row = row[is_valid]
        first = first[is_valid]
        last = last[is_valid]
        start = first - offsets[row]
        n_words = last - first + window - 1

        word_ranges = zip(row.tolist(), start.tolist(), (start + n_words).tolist())
        digests = [
            sha256(b" ".join(texts[index][a:b])).digest() for index, a, b in word_ranges
        ]
        yield _build_keyed_batch(
            batch,
            row,
            start=start.astype(np.int32),
            n_words=n_words.astype(np.int32),
            digest=pc.binary_slice(pa.array(digests, pa.binary()), 0, DIGEST_BYTES),
        )


def _build_keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the document keys of the given `rows` of `source`, followed by `columns`."""
    return pa.record_batch(
        {key: source[key].take(rows) for key in DOCUMENT_KEY} | columns
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        _remove_spans_from_slice(texts[rows], spans[rows])
        for rows in slice_by_size(pc.binary_length(texts))
    ]
    return pa.concat_arrays(chunks)


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    row, start, length = _unnest(spans)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(words.bounds[row] + start, length)] = True
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    for index in np.unique(row):
        word_slice, text = (
            slice(words.bounds[index], words.bounds[index + 1]),
            output_texts[index],
        )
        byte_offsets = (
            words.starts[word_slice]
            - words.starts[word_slice][0]
            + len(text)
            - len(text.lstrip())
        )
        boundaries = [
            0,
            *byte_offsets[np.diff(is_removed[word_slice], prepend=False)],
            len(text),
        ]
        output_texts[index] = b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
    counts = np.diff(words.bounds), np.diff(
        lengths_to_offsets(is_removed)[words.bounds]
    )
    return pa.StructArray.from_arrays(
        [pa.array(output_texts, pa.binary()).view(pa.string()), *counts],
        ["text", "n_words", "n_removed"],
    )


def _unnest(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]
