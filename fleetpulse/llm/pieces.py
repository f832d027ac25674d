"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies with byte fallback.

A text starts as one symbol per character. Every pair of adjacent symbols that forms a piece is a
merge candidate. The highest-scoring candidate is merged (the leftmost on ties), the two new
neighbouring pairs are considered as candidates, and this repeats until none remain.

Pieces never cross word boundaries, so each Arrow batch only encodes its distinct words. Results are
validated against the sentencepiece library. No shuffle is needed, and the model file is only read
on the driver.
"""

import heapq
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_size,
    encode_utf8,
)
from fleetpulse.llm.corpus import configure_corpus_session

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SLICE_BYTES = 4 << 20

# Words up to this length are merged in vectorised steps, as rows of a matrix. Each step is linear
# in the word length, so longer words use a heap instead.
_MATRIX_WIDTH = 48

# A symbol is either a code point or a piece id offset past the end of the Unicode range.
_PIECE_SYMBOL_OFFSET = 0x110000
_NO_SYMBOL = -1
_NO_RANK = np.iinfo(np.int32).max

# Detects unsupported models: any other normalisation or model type encodes this text differently.
_PROBE_TEXT = "  Unquestionably  ﬁne,\tＷＩＤＥ\n\U000e0001 thereabouts "


class Vocabulary:
    """Pieces and merge rules loaded from a model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Raises `ValueError` if the model normalises text, lacks byte fallback or is not a BPE model.
    """

    def __init__(self, model_file: str | Path | None = None):
        path = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self.model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.model)
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_control,
            processor.is_byte,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in range(self.size)
            if not any(is_special(id_) for is_special in special_checks)
        }
        self._character_ids = {
            ord(piece): id_ for piece, id_ in piece_to_id.items() if len(piece) == 1
        }
        self._index_merges(piece_to_id, processor)
        self._index_surfaces(piece_to_id, processor)
        has_multiword_piece = any(re.search("[^ ] ", piece) for piece in piece_to_id)
        if has_multiword_piece or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(f"not a plain merge-type model with byte fallback: {path}")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null and empty texts give an empty list."""
        normalised = pc.replace_substring(encode_utf8(texts), _SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(normalised, 0, 0, " ")
        data, offsets = get_bytes_and_offsets(
            pc.if_else(pc.equal(pc.binary_length(normalised), 0), normalised, prefixed)
        )
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return _concat_lists(ids, np.searchsorted(word_offsets, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes are replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().copy()
        if ((flat_ids < 0) | (flat_ids >= self.size)).any():
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_visible = self._is_visible[flat_ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(flat_ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        flat_ids[first_visible[first_visible < offsets[1:]]] += self.size
        # Split at control tokens so that bytes on either side never combine into one character.
        segment_offsets = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = pc.binary_join(
            pa.ListArray.from_arrays(segment_offsets, self._surfaces.take(flat_ids)),
            b"",
        )
        texts = pa.array(map(_decode_utf8_lossy, segments.to_pylist()), pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(segment_offsets, offsets), texts),
            "",
        )

    def _index_merges(
        self, piece_to_id: dict[str, int], processor: SentencePieceProcessor
    ) -> None:
        def to_symbol(text: str) -> int:
            return (
                ord(text)
                if len(text) == 1
                else _PIECE_SYMBOL_OFFSET + piece_to_id[text]
            )

        scores = np.array([processor.get_score(id_) for id_ in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = {
            _pack_pair(*map(to_symbol, pair)): (ranks[id_], _PIECE_SYMBOL_OFFSET + id_)
            for piece, id_ in piece_to_id.items()
            for pair in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            )
            if all(len(part) == 1 or part in piece_to_id for part in pair)
        }
        self._pairs = pd.Index(list(self._merges))
        self._outcomes = np.array(
            [*self._merges.values(), (_NO_RANK, _NO_SYMBOL)], np.int32
        ).T

    def _index_surfaces(
        self, piece_to_id: dict[str, int], processor: SentencePieceProcessor
    ) -> None:
        """Build the id-to-bytes lookup table: all mid-text forms, then all start-of-text forms."""
        initial_forms = [processor.decode([id_]).encode() for id_ in range(self.size)]
        for byte, id_ in enumerate(self._byte_ids):
            initial_forms[id_] = bytes([byte])
        mid_text_forms = initial_forms.copy()
        for piece, id_ in piece_to_id.items():
            mid_text_forms[id_] = piece.encode()
        self._is_visible = np.array(list(map(bool, mid_text_forms)))
        self._surfaces = pa.array(mid_text_forms + initial_forms)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = get_bytes_and_offsets(words)[0].tobytes().decode()
        symbols = np.frombuffer(text.encode("utf-32-le"), "<i4")
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        merged = self._merge_in_matrix(symbols, offsets)
        for word_index in np.flatnonzero(lengths > _MATRIX_WIDTH):
            span = slice(offsets[word_index], offsets[word_index + 1])
            merged[span] = self._merge_in_heap(symbols[span].tolist())
        has_symbol = merged != _NO_SYMBOL
        final_symbols = pa.array(merged[has_symbol]).dictionary_encode()
        ids = pa.array(
            map(self._ids_of, final_symbols.dictionary.to_pylist()),
            pa.list_(pa.int32()),
        )
        return _concat_lists(
            ids.take(final_symbols.indices), lengths_to_offsets(has_symbol)[offsets]
        )

    def _merge_in_matrix(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply vectorised BPE merges to the short words, keeping each at its original offset.

        Each step merges the best pair in every row, removing one column. A word is added when the
        matrix has shrunk to its length, and removed when it has no merge candidates left.
        """
        result = np.full_like(symbols, _NO_SYMBOL)
        lengths = np.diff(offsets)
        starts = np.zeros(0, np.int64)
        rows = np.zeros((0, _MATRIX_WIDTH + 2), np.int32)
        ranks = rows[:, 1:]
        for width in range(_MATRIX_WIDTH, 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            new_rows = np.full((len(new_starts), width + 2), _NO_SYMBOL, np.int32)
            new_rows[:, 1:-1] = symbols[new_starts[:, None] + columns]
            starts, rows = np.concatenate([starts, new_starts]), np.concatenate(
                [rows, new_rows]
            )
            ranks = np.concatenate(
                [ranks, self._look_up(new_rows[:, :-1], new_rows[:, 1:])[0]]
            )

            best = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), best] == _NO_RANK
            result[starts[done, None] + columns] = rows[done, 1:-1]
            starts, rows, ranks, best = (
                array[~done] for array in (starts, rows, ranks, best)
            )

            row_indices = np.arange(len(rows))
            merged = self._look_up(
                rows[row_indices, best], rows[row_indices, best + 1]
            )[1]
            rows[row_indices, best + 1] = merged
            ranks[row_indices, best - 1] = self._look_up(
                rows[row_indices, best - 1], merged
            )[0]
            ranks[row_indices, best + 1] = self._look_up(
                merged, rows[row_indices, best + 2]
            )[0]
            rows, ranks = _drop_column_per_row(rows, best), _drop_column_per_row(
                ranks, best
            )
        return result

    def _merge_in_heap(self, word: list[int]) -> list[int]:
        """Apply BPE merges to one word, storing each symbol at its first character's position."""
        symbols = [_NO_SYMBOL, *word, _NO_SYMBOL]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(pos: int) -> None:
            pair = _pack_pair(symbols[pos], symbols[next_pos[pos]])
            if pair in self._merges:
                heapq.heappush(heap, (self._merges[pair][0], pos, pair))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if pair == _pack_pair(symbols[pos], symbols[right]):
                symbols[pos], symbols[right] = self._merges[pair][1], _NO_SYMBOL
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[1:-1]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank and merged symbol for each pair."""
        indices = self._pairs.get_indexer(
            _pack_pair(left.astype(np.int64), right).ravel()
        )
        return self._outcomes[:, indices.reshape(left.shape)]

    def _ids_of(self, symbol: int) -> list[int]:
        if symbol >= _PIECE_SYMBOL_OFFSET:
            return [symbol - _PIECE_SYMBOL_OFFSET]
        if symbol in self._character_ids:
            return [self._character_ids[symbol]]
        return [self._byte_ids[byte] for byte in chr(symbol).encode()]


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    add_begin: bool = False,
    add_end: bool = True,
    check_every: int = 1,
) -> DataFrame:
    """Tokenise the full `text` into an `ids` column, replacing any existing column of that name.

    Null text is treated as empty. Every result is validated against the sentencepiece library
    unless `check_every` is raised, and a mismatch fails the job. Duplicate rows get identical ids,
    and empty input gives empty output. Even a very long text is encoded within a single task.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        for texts in batches:
            slices = slice_by_size(pc.binary_length(texts), _SLICE_BYTES)
            ids = pa.concat_arrays([vocabulary.encode(texts[rows]) for rows in slices])
            sampled_texts = texts[::check_every].fill_null("").to_pylist()
            for text, token_ids in zip(
                sampled_texts, _iter_lists(ids[::check_every]), strict=True
            ):
                if token_ids != processor.encode(text):
                    raise ValueError(
                        "the encoding differs from that of the sentencepiece library"
                    )
            yield ids

    configure_corpus_session(documents_df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not inline it into every downstream use.
    text_ids = F.arrow_udf(encode_batches, "array<int>").asNondeterministic()(
        F.make_valid_utf8("text")
    )
    bos_ids = F.lit([vocabulary.begin_id] * add_begin)
    eos_ids = F.lit([vocabulary.end_id] * add_end)
    return documents_df.withColumn("ids", F.concat(bos_ids, text_ids, eos_ids))


def decode(
    documents_df: DataFrame, vocabulary: Vocabulary, check_every: int = 1
) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column of that name.

    Control tokens and null lists decode to the empty string. Every result is validated against the
    sentencepiece library unless `check_every` is raised. A mismatch or an out-of-vocabulary id
    fails the job. Duplicate rows get identical text, very long lists are decoded without splitting,
    and empty input gives empty output.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        for ids in batches:
            slices = slice_by_size(ids.value_lengths())
            texts = pa.concat_arrays([vocabulary.decode(ids[rows]) for rows in slices])
            sampled_texts = texts[::check_every].to_pylist()
            for text, token_ids in zip(
                sampled_texts, _iter_lists(ids[::check_every]), strict=True
            ):
                if text != processor.decode(token_ids):
                    raise ValueError(
                        "the decoding differs from that of the sentencepiece library"
                    )
            yield texts

    configure_corpus_session(documents_df.sparkSession)
    return documents_df.withColumn("decoded", decode_batches("ids"))


def _pack_pair(left, right):
    return left << 32 | right


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the given column removed from each row."""
    is_before_dropped = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before_dropped, matrix[:, :-1], matrix[:, 1:])


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _iter_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """Iterate over the lists, treating null as empty. Much faster than `to_pylist`."""
    flat_ids = ids.flatten().to_numpy()
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return (flat_ids[start:end].tolist() for start, end in pairwise(offsets))


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))
