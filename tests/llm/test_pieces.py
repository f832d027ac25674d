import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm import queries
from fleetpulse.llm.pieces import Vocabulary, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    digest,
    generate_text,
    read_table_rows,
)
from tests.support import final_plan, make_df

TOKEN_ID_STRATEGY = st.integers(0, 280) | st.integers(0, 31_999)
FRAGMENTS = ["  ", "the", "ing", "<s>", *" ▁\n\r\ta=-é😀\U000e0001"]
MIXED_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=80
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@settings(deadline=None, database=None)
@given(texts=st.lists(MIXED_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_encode_matches_sentencepiece(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_handles_varied_word_lengths_and_tied_scores(vocabulary, library):
    long_word = generate_text(random.Random(4), 3000).replace(" ", "")
    repeats = [pattern * n for n in range(1, 130) for pattern in (" ", "=", "ab")]
    texts = [*repeats, *(long_word[:n] for n in range(130)), long_word]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(ids=st.lists(st.lists(TOKEN_ID_STRATEGY, max_size=12), min_size=1))
def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(sequence) for sequence in ids]


@pytest.mark.parametrize("id_", [-1, 32_000, None])
def test_decode_rejects_invalid_token_ids(vocabulary, id_):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        vocabulary.decode(pa.array([[5, id_]], pa.list_(pa.int32())))


def test_rejects_model_with_normalization(vocabulary, tmp_path):
    # The second-to-last field in the model file controls whether consecutive spaces are collapsed.
    assert vocabulary.model.endswith(b" \x002\x00")
    (tmp_path / "collapsing.model").write_bytes(vocabulary.model[:-3] + b"\x012\x00")
    with pytest.raises(ValueError, match="not a plain merge-type model"):
        Vocabulary(tmp_path / "collapsing.model")


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [(None, text, "old", 1) for text in EDGE_CASE_TEXTS * 2]
    documents = make_df(spark, f"{TEXTS_SCHEMA}, ids string, decoded int", rows)
    actual = decode(
        encode(documents, vocabulary, add_begin=True, check_every=1), vocabulary
    )
    expected = [
        (None, text, [1, *library.encode(text or ""), 2], text or "")
        for text in EDGE_CASE_TEXTS
    ]
    assert list(map(tuple, actual.collect())) == expected * 2
    assert final_plan(actual).count("token_ids(") == 1
    assert (
        decode(
            encode(make_df(spark, TEXTS_SCHEMA, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_control_only_empty_and_null_arrays_decode_to_empty_string(spark, vocabulary):
    ids_df = spark.sql("VALUES (array(1, 2)), (array()), (NULL)").toDF("ids")
    assert [
        row.decoded for row in decode(ids_df, vocabulary, check_every=1).collect()
    ] == [""] * 3


def test_encoding_mismatch_fails_job(spark):
    corrupted_vocab = Vocabulary()
    corrupted_vocab._byte_ids.reverse()
    with pytest.raises(
        PythonException, match="differs from that of the sentencepiece library"
    ):
        encode(make_df(spark, TEXTS_SCHEMA, [(1, "a\nb")]), corrupted_vocab).collect()


@pytest.mark.parametrize("place", [1, 63, 99])
def test_encoding_mismatch_in_any_row_fails_job(spark, place):
    # Deliberately corrupt the vocabulary. Only the one text containing a newline is affected.
    corrupted_vocab = Vocabulary()
    corrupted_vocab._byte_ids.reverse()
    rows = [(n, "a\nb" if n == place else "a b") for n in range(100)]
    with pytest.raises(PythonException, match="the encoding differs"):
        encode(
            make_df(spark, TEXTS_SCHEMA, rows).coalesce(1), corrupted_vocab
        ).collect()


@pytest.mark.parametrize("place", [1, 63, 99])
def test_decoding_mismatch_in_any_row_fails_job(spark, library, place):
    # Deliberately corrupt the vocabulary. Only the one sequence containing a newline is affected.
    corrupted_vocab = Vocabulary()
    corrupted_vocab._surfaces = pc.replace_substring(
        corrupted_vocab._surfaces, "\n", "?"
    )
    rows = [(library.encode("a\nb" if n == place else "a b"),) for n in range(100)]
    with pytest.raises(PythonException, match="the decoding differs"):
        decode(
            spark.createDataFrame(rows, "ids array<int>").coalesce(1), corrupted_vocab
        ).collect()


def test_byte_tokens_are_not_merged_across_control_tokens(vocabulary, library):
    first, second = (library.piece_to_id(f"<0x{byte:02X}>") for byte in "é".encode())
    ids = [
        [first, 2, second],
        [],
        [1, first, second, 2],
        [first, 1, 2, second, first, second],
    ]
    decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert (
        decoded
        == [library.decode(sequence) for sequence in ids]
        == ["��", "", "é", "��é"]
    )


def test_round_trip_query_matches_sentencepiece(spark, data_root, library):
    expected = []
    for row in read_table_rows(data_root / "sf0.01", "documents"):
        ids = library.encode(row["text"], add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    actual = queries.piece_round_trip(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
