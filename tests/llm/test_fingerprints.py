import random
import struct
from collections import Counter

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.llm.fingerprints import (
    SLOTS,
    signature_similarity,
    with_signature,
    signature_to_hex,
)
from tests.llm.support import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text, split_words
from tests.support import final_plan, make_df


def reference_slot_tuples(text):
    """Return each slot's two lowest-ranked hashes of occurrence-numbered bigrams, in text order."""
    words = []
    occurrences = Counter()
    kmer_hashes = []
    for token in split_words(text):
        words += (
            [token]
            if len(token) <= 24
            else [token[i : i + 6] for i in range(len(token))]
        )
    for pos in range(len(words)):
        kmer = 42
        for word in words[pos : pos + 2]:
            kmer = xxh64_intdigest(word.encode(), kmer)
        kmer_seed = xxh64_intdigest(struct.pack("<Q", kmer >> 32 << 32), 42)
        kmer_hashes.append(
            (
                pos,
                xxh64_intdigest(struct.pack("<i", occurrences[kmer]), kmer_seed) >> 32,
            )
        )
        occurrences[kmer] += 1

    def rank_in_slot(kmer_hash, start):
        if (kmer_hash - start) % 2**32 < 2**32 // SLOTS:
            return 0, kmer_hash
        seed = xxh64_intdigest(struct.pack("<Q", kmer_hash << 32), 42)
        return 1, xxh64_intdigest(struct.pack("<Q", start << 32), seed) >> 32 ^ 2**31

    starts = [slot * 2**32 // SLOTS ^ 2**31 for slot in range(SLOTS)]
    min_pairs = [
        sorted(kmer_hashes, key=lambda kmer: rank_in_slot(kmer[1], start))[:2]
        for start in starts
    ]
    return [tuple(kmer_hash for _, kmer_hash in sorted(pair)) for pair in min_pairs]


def similarity_to_first(spark, texts):
    signatures = with_signature(
        make_df(spark, TEXTS_SCHEMA, list(enumerate(texts)))
    ).orderBy("doc_id")
    baseline = F.lit(signatures.first().signature)
    return [
        row[0]
        for row in signatures.select(
            signature_similarity("signature", baseline)
        ).collect()
    ]


def test_slot_values_map_one_to_one_to_reference_tuples(spark):
    rng = random.Random(5)
    texts = [
        generate_text(rng, rng.randrange(200), rng.choice([2, 4, 30]))
        for _ in range(40)
    ] + EDGE_CASE_TEXTS
    signatures = with_signature(make_df(spark, "text string", zip(texts * 2))).collect()
    pairs = {
        pair
        for row in signatures
        for pair in zip(row.signature, reference_slot_tuples(row.text))
    }
    assert (
        len(pairs)
        == len({slot for slot, _ in pairs})
        == len({ref_tuple for _, ref_tuple in pairs})
    )


def test_slots_are_independent_for_short_texts(spark):
    rng = random.Random(9)
    texts = [
        (n_words, generate_text(rng, n_words))
        for n_words in (10, 30)
        for _ in range(20)
    ]
    signatures = with_signature(make_df(spark, "n_words int, text string", texts))
    avg_distinct = signatures.groupBy("n_words").agg(
        F.avg(F.size(F.array_distinct("signature")))
    )
    for n_words, actual in avg_distinct.collect():
        n_tuples = n_words * (n_words - 1) / 2
        assert abs(actual - n_tuples * (1 - (1 - 1 / n_tuples) ** SLOTS)) < 2


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(6)
    words = generate_text(rng, 30_000).split()
    other_words = generate_text(rng, 30_000).split()
    texts = [
        " ".join(words[:n_shared] + other_words[n_shared:])
        for n_shared in (30_000, 28_500, 20_000, 0)
    ]
    identical, minor_edit, major_edit, unrelated = similarity_to_first(spark, texts)
    assert identical == 1 > minor_edit > 0.6 > major_edit > 0.1 > unrelated


def test_similarity_reflects_edits_in_text_without_spaces(spark):
    rng = random.Random(8)
    text, other = (
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2000))
        for _ in range(2)
    )
    variants = [text, f"{text[:900]}x{text[901:]}", text[:1300] + other[1300:], other]
    _, minor_edit, major_edit, unrelated = similarity_to_first(spark, variants)
    assert minor_edit > 0.9 > major_edit > 0.1 > unrelated


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    rng = random.Random(7)
    first = generate_text(rng, 500)
    second = generate_text(rng, 500)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 3]
    _, swapped, tripled = similarity_to_first(spark, texts)
    assert 0.3 < swapped < 0.7
    assert tripled < 0.3


def test_with_signature_preserves_other_columns_and_avoids_python_udfs(spark):
    schema = "value int, row string, signature string, text string"
    rows = [(1, None, "old", "a b"), (None, "r", None, None)]
    signatures = with_signature(make_df(spark, schema, rows))
    assert signatures.columns == ["value", "row", "signature", "text"]
    actual = signatures.select(
        "value", "row", signature_to_hex("signature").rlike("^[0-9a-f]{512}$")
    ).collect()
    assert list(map(tuple, actual)) == [(1, None, True), (None, "r", True)]
    assert "Python" not in final_plan(signatures)
    assert with_signature(make_df(spark, schema, [])).collect() == []
