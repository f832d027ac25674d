import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import queries
from fleetpulse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_trie_edges,
)
from fleetpulse.session import overridden
from fleetpulse.sources.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import final_plan, make_df


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def reference_document_clusters(rows):
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_hashes}
    components = reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_hashes:
        ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize(
    ("distance", "subtree_leaves"), [(0, 4096), (2, 4096), (3, 4096), (2, 75)]
)
def test_trie_components_match_all_pairs_comparison(spark, distance, subtree_leaves):
    rng = random.Random(distance)
    fingerprints = [
        0,
        1,
        3,
        2**63,
        2**63 - 1,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(150)),
    ]
    fingerprints += [rng.getrandbits(54) for _ in range(40)]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(fingerprints)
    signed_rows = [
        ((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints
    ]
    leaves_df = make_df(spark, "fingerprint bigint", signed_rows)
    edges = find_trie_edges(
        leaves_df, distance, subtree_leaves, Scratch(spark)
    ).collect()
    actual = reference_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 1500) for _ in range(3)]
    for _ in range(40):
        texts.append(rng.choice(texts) + " " + generate_text(rng, 4))
    rows = list(
        enumerate([*texts, texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -5)
    )
    rows += [
        rows[3],
        (rows[4][0], "another text"),
        (None, texts[1]),
        (None, "all alone"),
    ]
    groups = near_duplicate_groups(make_df(spark, TEXTS_SCHEMA, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert Counter(actual) == Counter(reference_document_clusters(rows))
    assert len({row.component_id for row in groups}) < len(
        {row.fingerprint for row in groups}
    )


def test_keeps_one_row_per_group(spark):
    schema = "doc_id bigint, text string, fingerprint string, key int, copy int"
    expected = [(2, "a b", "x", 1, None), (4, None, None, 3, 3), (None, "c", "z", 4, 4)]
    duplicates = [
        expected[0],
        (2, "a b", "y", 1, 1),
        (3, "A\nB", "x", 2, 2),
        (None, "", "x", 5, 5),
    ]
    actual = drop_near_duplicates(
        make_df(spark, schema, duplicates + expected)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_texts_are_not_shuffled_without_duplicate_rows(spark):
    documents_df = Scratch(spark).store(
        make_df(spark, TEXTS_SCHEMA, [(1, "a b"), (2, "A B"), (3, "c")])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert "hashpartitioning" not in final_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def max_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_maxima = [
        max_shuffled_rows(children.apply(index)) for index in range(children.size())
    ]
    return max(
        [
            records_written.get().value() if records_written.isDefined() else 0,
            *child_maxima,
        ]
    )


def test_shuffles_only_candidate_rows_and_saturated_filter_loses_no_rows(spark):
    rows = [(doc_id, f"word{doc_id % 1500}") for doc_id in range(2000)]
    documents_df = Scratch(spark).store(make_df(spark, TEXTS_SCHEMA, rows + rows[:10]))
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    for filter_bytes, expected_range in (1 << 20, range(520, 600)), (
        8,
        range(1900, 2011),
    ):
        deduplicated_df = drop_near_duplicates(documents_df, filter_bytes=filter_bytes)
        with overridden(spark, no_broadcast | {"spark.sql.adaptive.enabled": "false"}):
            assert sorted(map(tuple, deduplicated_df.collect())) == rows[:1500]
        assert (
            max_shuffled_rows(deduplicated_df._jdf.queryExecution().executedPlan())
            in expected_range
        )


def test_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, TEXTS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.001"
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in reference_document_clusters(rows)
    ]
    actual = queries.simhash_groups(spark, str(folder)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
