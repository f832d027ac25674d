"""Test spelling variant grouping against a brute-force search of single-character edits."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import spelling_variants
from fleetpulse.llm.letter_trees import (
    build_tree,
    find_leaves_in_range,
    encode_letter_counts,
    find_points_in_range,
)
from fleetpulse.llm.spelling_variants import count_words, group_variants, tokenize_words
from tests.llm.support import EDGE_CASE_TEXTS, TEXTS_SCHEMA
from tests.support import make_df, sort_rows, collect_sorted_rows

VOCABULARY_SCHEMA = "word string, n bigint"


def reference_variant_groups(counts: dict[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    for word in counts:
        for pos in range(len(word)):
            for candidate in (
                word[:pos] + letter + word[pos + 1 :] for letter in ["", *alphabet]
            ):
                if candidate in counts and candidate != word:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sort_rows(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )


@pytest.mark.parametrize("cell_words", [20, 10_000])
def test_groups_match_reference_for_any_cell_size(spark, cell_words):
    rng = random.Random(3)
    # `a`, `á` and `!` map to the same dimension of the letter-count vector.
    words = {"".join(rng.choices("aábc!😀", k=rng.randint(1, 7))) for _ in range(4000)}
    words |= {"".join(letters) for letters in permutations("uvwxyz")} | {
        "uvwxy",
        "uvwxyy",
    }
    counts = {word: 2 ** rng.randrange(9) for word in sorted(words)}
    groups_df = group_variants(
        make_df(spark, VOCABULARY_SCHEMA, counts.items()), cell_words
    )
    assert collect_sorted_rows(groups_df) == reference_variant_groups(counts)


def test_resolves_canonical_forms_with_ties_and_long_chains(spark):
    chain = {"z" * (5 + step): 3 * 2**step for step in range(12)}
    counts = {"house": 6, "mouse": 6, "louse": 3, "hosue": 3, "horse": 4, **chain}
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()))
        )
    }
    assert actual["louse"] == ("house", "house", 3, 2, 6)
    assert actual["horse"] == (None, "horse", 4, 1, None)
    assert actual["hosue"] == (None, "hosue", 3, 0, None)
    assert {actual[word][1] for word in chain} == {"z" * 16}


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_word = "x" * 70_000
    rows = [
        (long_word, 3),
        (long_word, 3),
        (long_word[1:], 3),
        (long_word + "y", 1),
        (None, 5),
        ("", 5),
        ("a", None),
    ]
    conflicting_columns = dict.fromkeys(
        ["form", "root", "near", "cell", "length"], F.lit("other")
    )
    groups_df = group_variants(
        make_df(spark, VOCABULARY_SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert collect_sorted_rows(groups_df) == [
        (long_word[1:], long_word, long_word, 3, 1, 6),
        (long_word, None, long_word, 6, 2, None),
        (long_word + "y", long_word, long_word, 1, 1, 6),
    ]


def test_words_are_counted_over_whole_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École éCOLE four",
        "ÉCOLE-École, abcde1abcde_ABCDE",
    ]
    counts_df = count_words(
        tokenize_words(
            make_df(spark, TEXTS_SCHEMA, enumerate(texts)).withColumn("word", F.lit(1))
        )
    )
    assert collect_sorted_rows(counts_df) == [
        ("abcde", 3),
        ("again", 9000),
        ("École", 4),
    ]


def test_empty_table_has_no_groups(spark):
    assert group_variants(
        count_words(tokenize_words(make_df(spark, TEXTS_SCHEMA, [])))
    ).isEmpty()


def test_range_search_prunes_most_leaves_and_finds_all_matches():
    letters = np.random.default_rng(5).integers(97, 123, (20_000, 6))
    points = encode_letter_counts(letters)
    counts = np.eye(26, dtype=np.int8)[letters - 97].sum(1, np.int8)
    queries = points[:200]
    tree = build_tree(points, 8)
    actual = {
        pair
        for batch in find_points_in_range(tree, points, queries, 1, 1)
        for pair in zip(*batch)
    }
    distances = np.abs(counts[:200, None, :] - counts[None, :, :]).sum(axis=2)
    assert actual == set(zip(*np.nonzero(distances <= 2)))
    n_visited = sum(
        tree.size[leaf].sum() for _, leaf in find_leaves_in_range(tree, queries, 1, 1)
    )
    assert n_visited < 0.03 * distances.size


def test_splits_oversized_cell_of_anagrams(spark):
    anagrams = [("".join(letters), 7, 0) for letters in permutations("abcdefg")]
    assignments_df = make_df(spark, "word string, length bigint, cell bigint", anagrams)
    sizes_df = (
        spelling_variants._split_large_cells(assignments_df, 200)
        .groupBy("part")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(sizes_df)) < len(anagrams) / 8
