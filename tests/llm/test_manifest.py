"""Test the Merkle manifest against a pure-Python reference tree built node by node."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import manifest
from fleetpulse.llm.corpus import SCHEMAS
from fleetpulse.llm.manifest import (
    build_manifest,
    read_manifest,
    concat_sibling_digests,
    verify_rows,
)
from tests.llm.support import EDGE_CASE_TEXTS, digest
from tests.support import final_plan, make_df, sort_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = SCHEMAS["documents"]


def reference_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = doc_id, source, lang, n_chars, text
    return digest(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + 8] for start in range(0, len(nodes), 8)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, 8)
            proof.append(
                (
                    "".join(groups[group_idx][:pos]),
                    "".join(groups[group_idx][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest("".join(group)) for group in groups
        ], leaves_per_node * 8
    return nodes[0], proofs


def reference_manifest(rows) -> list[tuple]:
    """Return the expected `(doc_id, leaf, subroot, root, proof)` for each row."""
    leaves = sort_rows((row[2], row[0], reference_leaf_hash(*row)) for row in rows)
    groups = [
        list(lang_leaves) for _, lang_leaves in groupby(leaves, lambda leaf: leaf[0])
    ]
    subtrees = [reference_merkle_tree([leaf for *_, leaf in group]) for group in groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def assert_matches_reference(built_manifest, rows):
    actual = built_manifest.proofs().withColumn(
        "proof", concat_sibling_digests(F.col("proof"))
    )
    expected = [
        (*row, "".join(map("".join, proof))) for *row, proof in reference_manifest(rows)
    ]
    assert collect_sorted_rows(actual) == sort_rows(expected)


def corpus(lang_counts: dict) -> list[tuple]:
    languages = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(languages))
    return [(n, f"Text {n}", lang, "web", n % 99) for n, lang in zip(ids, languages)]


def test_manifest_matches_reference_across_tree_shapes(spark, tmp_path):
    lang_counts = {
        None: 9,
        "": 1,
        "a": 8,
        "b": 64,
        "c": 65,
        "Z": 512,
        "é": 513,
        "😀": 2,
        "￿": 4097,
    }
    rows = corpus(lang_counts)
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(5)
    assert_matches_reference(build_manifest(documents, str(tmp_path)), rows)
    result = verify_rows(documents, read_manifest(spark, str(tmp_path)))
    assert collect_sorted_rows(result.groupBy("verified").count()) == [
        (True, len(rows))
    ]
    plan = final_plan(result.select("verified"))
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_digests_are_independent_of_block_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    rows = corpus({"hot": 130, **{f"l{n}": 1 + n % 3 for n in range(70)}})
    assert_matches_reference(
        build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)), rows
    )


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, tmp_path):
    rows = [
        (n % 4 or None, text, "x" * (n % 2), None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[3]] * 20
    colliding_cols = dict.fromkeys(
        ["leaf", "tree", "position", "root", "found"], F.lit("other")
    )
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_cols)
    built_manifest = build_manifest(documents, str(tmp_path))
    assert_matches_reference(built_manifest, rows)
    assert collect_sorted_rows(verify_rows(documents, built_manifest), "verified") == [
        (True,)
    ] * len(rows)


def test_modified_rows_fail_verification(spark, tmp_path):
    rows = [(n, "ab", "en", "c", 2) for n in range(7)]
    built_manifest = build_manifest(
        make_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)
    )
    # Deliberately modified synthetic rows. The first is unchanged; the last was never in the dataset.
    modified_rows = [
        (0, "ab", "en", "c", 2),
        (1, "aB", "en", "c", 2),
        (2, None, "en", "c", 2),
        (3, "ab", "fr", "c", 2),
        (4, "ab", "n", "ce", 2),
        (5, "ab", "en", "c", None),
        (9, "ab", "en", "c", 2),
    ]
    result = verify_rows(
        make_df(spark, DOCUMENTS_SCHEMA, modified_rows), built_manifest
    )
    expected = [
        (n, built_manifest.root() if n < 9 else None, n == 0) for n, *_ in modified_rows
    ]
    assert collect_sorted_rows(result, "doc_id", "root", "verified") == expected


@pytest.mark.parametrize("n_rows", [0, 1])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(
    spark, tmp_path, n_rows
):
    rows = [(1, "", "en", None, 0)][:n_rows]
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows)
    built_manifest = build_manifest(documents, str(tmp_path))
    assert built_manifest.root() == (reference_leaf_hash(*rows[0]) if rows else None)
    assert (
        collect_sorted_rows(verify_rows(documents, built_manifest), "proof", "verified")
        == [([], True)] * n_rows
    )
