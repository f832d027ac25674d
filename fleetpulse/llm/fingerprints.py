"""Document fingerprints that approximate edit distance: Order MinHash (Marçais et al., 2019).

A text is a sequence of word k-mers, each tagged with its occurrence number so that repeats are
distinct. Each signature slot selects the few smallest k-mers under its own random permutation,
sorts them by text position and hashes that tuple. Two texts match in a slot only if they share
those k-mers in the same order, so unlike MinHash it detects reordered passages.

Each slot is assigned an equal sector of the hash ring. Its permutation ranks the k-mers in that
sector first, then all others by a hash seeded per slot, as in the fast sketches of Dahlgaard et al.
(2017). Slots therefore sample independently even in a short text, while in a long text they share
a single sort. Everything is computed per row with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import count_below
from fleetpulse.functions.evaluation import evaluate_once, bind_once
from fleetpulse.llm.corpus import null_to_empty

KMER_WORDS = 2
TUPLE_KMERS = 2
SLOTS = 64

# A sequence too long to be a word, as in scripts without spaces, is split into overlapping
# character 6-grams. An edit then changes a few of many k-mers instead of the only one.
_WHOLE_WORD = r"(?<!\S)\S{1,24}+(?!\S)"
_TOKEN = rf"(?=({_WHOLE_WORD}|\S{{1,6}}+))(?:{_WHOLE_WORD}|\S)"

# Integers sort far faster than structs, so each k-mer is packed into a long: its hash in the high
# bits and its position in the low bits.
_HALF_BITS = 32
_LOW_MASK = (1 << _HALF_BITS) - 1
_INT64_MIN = -(1 << 63)


def with_signature(
    documents: DataFrame,
    input_col: str = "text",
    output_col: str = "signature",
    kmer_size: int = KMER_WORDS,
    tuple_size: int = TUPLE_KMERS,
    n_slots: int = SLOTS,
) -> DataFrame:
    """Add each full text's signature, an array of `n_slots` integers, as `output_col`.

    The signature depends only on the words, and overwrites any column of that name. Trailing k-mers
    are truncated, so one word is enough. Null texts and texts without words share one signature.
    Duplicate rows get identical signatures, and empty input gives empty output. A long text
    requires two sorts of its k-mers, at eight bytes per k-mer.
    """
    previous_result = F.col(output_col)
    kmers = _build_sorted_kmers(previous_result, kmer_size)
    tuple_hashes = _hash_slot_tuples(previous_result, tuple_size, n_slots)
    tokens = F.regexp_extract_all(null_to_empty(input_col), F.lit(_TOKEN), 1)
    for step in (tokens, kmers, _build_hash_ring(previous_result), tuple_hashes):
        documents = documents.withColumn(output_col, evaluate_once(step))
    return documents


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.zip_with(signature, other, lambda left, right: left == right)
    return F.size(F.array_remove(matches, False)) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    digits = F.transform(signature, lambda slot: F.lpad(F.hex(_low_bits(slot)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def _build_sorted_kmers(tokens: Column, kmer_size: int) -> Column:
    """Build all packed k-mers, sorted by hash and then by text position."""

    def pack_kmer(word: Column, position: Column) -> Column:
        next_words = [
            F.get(tokens, position + offset) for offset in range(1, kmer_size)
        ]
        return _high_bits(F.xxhash64(word, *next_words)).bitwiseOR(position)

    return F.sort_array(F.transform(tokens, pack_kmer))


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number and sort by the new hash."""

    def rehash_with_occurrence(kmer: Column, index: Column) -> Column:
        is_repeat = F.get(kmers, index - 1) >= _high_bits(kmer)
        occurrence = F.when(
            is_repeat, index - count_below(kmers, _high_bits(kmer))
        ).otherwise(0)
        return _high_bits(F.xxhash64(_high_bits(kmer), occurrence)).bitwiseOR(
            _low_bits(kmer)
        )

    return F.sort_array(F.transform(kmers, rehash_with_occurrence))


def _hash_slot_tuples(ring: Column, tuple_size: int, n_slots: int) -> Column:
    """Hash each slot's lowest-ranked k-mers in text order."""

    def hash_slot(start: Column, end: Column) -> Column:
        def rank_kmer(kmer: Column, index: Column) -> Column:
            seeded_hash = _high_bits(F.xxhash64(_high_bits(kmer), start))
            return (
                F.when(kmer.between(start, end), _INT64_MIN)
                .otherwise(seeded_hash)
                .bitwiseOR(index)
            )

        def select_min_kmers(start_index: Column) -> Column:
            ranks = F.slice(F.sort_array(F.transform(ring, rank_kmer)), 1, tuple_size)
            fallback_kmers = F.transform(
                ranks, lambda rank: F.get(ring, _low_bits(rank).cast("int"))
            )
            has_enough_kmers = F.get(ring, start_index + tuple_size - 1) <= end
            return F.when(
                has_enough_kmers, F.slice(ring, start_index + 1, tuple_size)
            ).otherwise(fallback_kmers)

        def swap_hash_and_position(kmer: Column) -> Column:
            return F.shiftleft(kmer, _HALF_BITS).bitwiseOR(
                F.shiftrightunsigned(kmer, _HALF_BITS)
            )

        keyed_by_position = F.transform(
            bind_once(count_below(ring, start), select_min_kmers),
            swap_hash_and_position,
        )
        return F.hash(F.transform(F.sort_array(keyed_by_position), _low_bits))

    sector_bounds = [
        ((slot << _HALF_BITS) // n_slots << _HALF_BITS) + _INT64_MIN
        for slot in range(n_slots + 1)
    ]
    starts = F.lit(sector_bounds[:-1])
    ends = F.lit([bound - 1 for bound in sector_bounds[1:]])
    return F.zip_with(starts, ends, hash_slot)


def _high_bits(value: Column) -> Column:
    return value.bitwiseAND(~_LOW_MASK)


def _low_bits(value: Column) -> Column:
    return value.bitwiseAND(_LOW_MASK)
