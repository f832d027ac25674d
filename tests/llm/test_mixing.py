import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import queries
from fleetpulse.llm.mixing import allocate_copies, mix_sources
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, split_words
from tests.support import make_df

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sources, cycle([5, 2, 1]))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def reference_copy_counts(sizes, target):
    """Return one source's copy counts using Pareto sampling, with the scale found by bisection."""
    base_copies, remainder = divmod(target, sum(sizes.values()))
    low, high = 0, 1
    for _ in range(80):
        scale = (low + high) / 2
        expected_size = sum(size * min(1, scale * size**0.5) for size in sizes.values())
        low, high = (scale, high) if expected_size < remainder else (low, scale)

    def pareto_rank(doc_id):
        uniform = (
            xxh64_intdigest(struct.pack("<q", doc_id), xxh64_intdigest(bytes(4), 42))
            / 2**64
        )
        inclusion_prob = min(1, scale * sizes[doc_id] ** 0.5)
        return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

    ranked_ids = sorted(sizes, key=pareto_rank)
    errors = [
        abs(total - remainder)
        for total in accumulate(map(sizes.get, ranked_ids), initial=0)
    ]
    return {
        doc_id: base_copies + (i < errors.index(min(errors)))
        for i, doc_id in enumerate(ranked_ids)
    }


def test_copy_counts_match_sort_based_reference(spark):
    rng = random.Random(7)
    names = [
        None,
        "",
        "Z",
        "a",
        "é",
        "￿",
        "😀",
        *(f"s{n}" for n in range(60)),
        *["hot"] * 30,
    ]
    rows = [
        (doc_id, rng.choice(names), int(rng.paretovariate(1.2) * 20))
        for doc_id in range(3000)
    ]
    sizes_by_source = defaultdict(dict)
    for doc_id, source, size in rows:
        sizes_by_source[source][doc_id] = size
    targets = reference_source_targets(
        {name: sum(sizes.values()) for name, sizes in sizes_by_source.items()}
    )
    expected = {}
    for name, sizes in sizes_by_source.items():
        expected |= reference_copy_counts(sizes, targets[name])

    actual = allocate_copies(
        make_df(spark, DOC_SIZES_SCHEMA, rows).repartition(5)
    ).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert {row.doc_id: row.copies for row in actual} == expected


def test_handles_custom_weights_and_empty_sources(spark):
    rows = [(doc_id, "abc"[doc_id % 3], 10) for doc_id in range(300)]
    rows += [(300, "empty", 0), (301, "empty", None), (302, "a", 0)]
    weights = make_df(
        spark, "source string, weight double", [("a", 3), ("b", 1), ("empty", 9)]
    )
    actual = allocate_copies(
        make_df(spark, DOC_SIZES_SCHEMA, rows), weights, total_share=0.6
    ).collect()
    copies = Counter()
    for row in actual:
        copies[row.source, row.size] += row.copies
    assert +copies == {("a", 10): 135, ("b", 10): 45, ("a", 0): 1}


@pytest.mark.parametrize(("total_share", "copies"), [(0.4, 0), (0.6, 1)])
def test_ties_at_cutoff_are_kept_or_dropped_together_to_minimize_error(
    spark, total_share, copies
):
    tied_df = make_df(spark, DOC_SIZES_SCHEMA, [(7, "a", 10)] * 10).repartition(3)
    actual = allocate_copies(tied_df, total_share=total_share).collect()
    assert [row.copies for row in actual] == [copies] * 10


def test_mix_sources_preserves_row_values(spark):
    schema = (
        "doc_id bigint, text string, source string, size string, copies int, row int"
    )
    rows = [(None, text, None, "x", 7, 8) for text in EDGE_CASE_TEXTS] + [
        (1, "a b", "s", None, 7, 8)
    ] * 2
    mixed = mix_sources(make_df(spark, schema, rows), total_share=5).collect()
    assert Counter(map(tuple, mixed)) == Counter(rows * 2)
    assert mix_sources(make_df(spark, schema, [])).collect() == []


def test_source_mix_query_meets_targets_within_tolerance(spark, data_root):
    documents = read_table_rows(data_root / "sf0.01", "documents")
    actual = {
        row.doc_id: row
        for row in queries.source_mix(spark, f"{data_root}/sf0.01").collect()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for document in documents:
        row, source = actual[document["doc_id"]], document["source"]
        assert row.size == len(split_words(document["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_source_targets(sizes)
    assert {row.source: row.source_size for row in actual.values()} == sizes
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
