"""A Merkle manifest: one digest for a whole dataset, and a short inclusion proof for each row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves of a top tree.
A parent is the SHA-256 of its children's concatenated hexadecimal digests.

Each tree is split into aligned blocks that store every level as one string. A parent's children
are then a fixed-width substring, and a node's siblings are the substrings on either side of it.
Block roots become the leaves of the next pass. This layout takes about 75 bytes per row. Proofs are
fifty times larger, so they are only extracted after the last shuffle.
Only built-in expressions are used, and tasks hold individual blocks rather than whole trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import quantile_segment, with_exclusive_running_sum
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.llm.corpus import workspace
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.warehouse import StoredTable

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# Tree levels per block: 512 nodes, or 32 kB. Does not affect the digests.
BLOCK_LEVELS = 3

_DIGITS = 64
_PROOF = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """`leaves` maps each row to its `tree` and `position`, and `blocks` stores the trees."""

    leaves: DataFrame
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        first_row = self.blocks.select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and the inclusion `proof` for each row.

        A proof has one step per level, holding the `left` and `right` sibling digests.
        """
        with_proofs = _with_proof(self.leaves, self.blocks)
        return with_proofs.select("doc_id", "leaf", "subroot", "root", "proof")


def build_manifest(
    documents: DataFrame,
    location: str,
    group: str = "lang",
    fields: Sequence[str] = FIELDS,
) -> Manifest:
    """Build a manifest over the `fields` of all rows, write it under `location`, and return it.

    Leaves within a group are sorted by `doc_id`, nulls first, with ties broken by digest. Duplicate
    rows each get a leaf. Groups are sorted bytewise by name, nulls first. Until a single node
    remains, every `FAN_OUT` nodes are hashed into a parent, as are any remaining at the end.
    Texts are hashed in full, empty input yields an empty manifest, and other columns are ignored.
    """
    spark = documents.sparkSession
    # Prefix non-null groups so that the null group gets a distinct key that sorts first.
    tree = F.coalesce(
        F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")
    ).alias("tree")
    hashed = documents.select(tree, "doc_id", leaf_digest(fields).alias("leaf"))
    with workspace(spark) as scratch:
        with_row_ids = scratch.store(
            hashed.withColumn("copy", F.monotonically_increasing_id())
        )
        indexed = _with_position(with_row_ids, ["doc_id", "leaf", "copy"]).drop("copy")
        leaves = StoredTable(spark, f"{location}/leaves").replace(indexed)
        forest = _build_merkle_trees(leaves, scratch).withColumnRenamed(
            "root", "subroot"
        )
        blocks = join_lookup(forest, _build_top_tree(forest, scratch), ["tree"]).select(
            "tree",
            "block",
            "levels",
            F.concat("above", "proof").alias("above"),
            "subroot",
            "root",
        )
        return Manifest(
            leaves, StoredTable(spark, f"{location}/blocks").replace(blocks)
        )


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read the manifest that `build_manifest` wrote to `location`."""
    tables = [StoredTable(spark, f"{location}/{name}") for name in ("leaves", "blocks")]
    return Manifest(*[table.read() for table in tables])


def verify_rows(
    documents: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify each row, returning the `Manifest.proofs` columns plus `folded_root` and `verified`.

    A row is verified if hashing its digest with the stored siblings reproduces the stored root. If
    several leaves share its id, the first with a matching digest is used, or else the first one.
    Rows whose id is not in the manifest get nulls and fail verification. `documents` may be any
    subset of the dataset, including an empty one. Duplicate rows are verified individually.
    """
    first_leaf = F.min(F.struct("tree", "position", "leaf"))
    leaves = manifest.leaves.withColumn("found", F.col("leaf"))
    hashed = documents.select("doc_id", leaf_digest(fields).alias("found"))
    for name, keys in (("equal", ["doc_id", "found"]), ("namesake", ["doc_id"])):
        hashed = join_lookup(
            hashed, leaves.groupBy(keys).agg(first_leaf.alias(name)), keys, "left"
        )
    matched = hashed.withColumn("place", F.coalesce("equal", "namesake"))
    with_proofs = _with_proof(
        matched.select("doc_id", "found", "place.*"), manifest.blocks
    )
    computed_root = evaluate_once(folded_root(F.col("found"), F.col("proof"))).alias(
        "folded_root"
    )
    result = with_proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof", computed_root
    )
    return result.withColumn(
        "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or `-` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return _digest(F.concat(*[F.coalesce(field, F.lit("-")) for field in encoded]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from `leaf` and its `proof`."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _digest(F.concat(step["left"], node, step["right"])),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, bottom-up and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


def _with_position(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` in its tree, computed over evenly sized segments."""
    segment = quantile_segment(nodes, ["tree", *order])
    indexed = with_exclusive_running_sum(
        nodes.withColumn("one", F.lit(1)), ["tree"], order, [segment], "one"
    )
    return indexed.select(*nodes.columns, F.col("before").alias("position"))


def _build_top_tree(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the dataset `root` and the subroot's inclusion `proof` for each `tree`."""
    subroots = forest.filter(F.col("block") == 0).select(
        F.lit("").alias("tree"),
        F.col("tree").alias("name"),
        F.col("subroot").alias("leaf"),
    )
    indexed = scratch.store(_with_position(scratch.store(subroots), ["name"]))
    with_proofs = _with_proof(indexed, _build_merkle_trees(indexed, scratch))
    return with_proofs.select(F.col("name").alias("tree"), "proof", "root")


def _build_merkle_trees(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Hash `leaves` into blocks with their `levels`, tree `root` and proof to it (`above`)."""
    blocks = scratch.store(_hash_blocks(leaves))
    block_roots = blocks.filter(F.col("n_leaves") > FAN_OUT**BLOCK_LEVELS).select(
        "tree", F.col("block").alias("position"), F.col("top").alias("leaf")
    )
    empty_proof = F.array().cast(_PROOF)
    if block_roots.isEmpty():
        return blocks.withColumns({"above": empty_proof, "root": F.col("top")})
    block_proofs = _with_proof(
        block_roots, _build_merkle_trees(block_roots, scratch)
    ).select(
        "tree", F.col("position").alias("block"), F.col("proof").alias("above"), "root"
    )
    return blocks.join(block_proofs, ["tree", "block"], "left").withColumns(
        {"above": F.coalesce("above", empty_proof), "root": F.coalesce("root", "top")}
    )


def _hash_blocks(leaves: DataFrame) -> DataFrame:
    """Compute each block's root (`top`) and the `levels` at which its tree has multiple nodes.

    Levels are stored as binary so that substring lookups do not have to scan characters.
    """
    sorted_leaves = F.sort_array(F.collect_list(F.struct("position", "leaf")))["leaf"]
    blocks = leaves.groupBy("tree", _block_index().alias("block")).agg(
        F.array(F.array_join(sorted_leaves, "").cast("binary")).alias("levels")
    )
    tree_sizes = leaves.groupBy("tree").agg(F.count("*").alias("n_leaves"))

    def append_parent_level(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        width = FAN_OUT * _DIGITS
        starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
        parents = F.transform(
            starts, lambda start: _digest(F.substring(level, start, width))
        )
        return F.array_append(levels, F.array_join(parents, "").cast("binary"))

    spans = F.lit([FAN_OUT**height for height in range(BLOCK_LEVELS)])
    all_levels = F.aggregate(
        F.filter(spans, lambda span: span < F.col("n_leaves")),
        "levels",
        append_parent_level,
    )
    return (
        join_lookup(blocks, tree_sizes, ["tree"])
        .withColumn("levels", evaluate_once(all_levels))
        .withColumn("top", F.element_at("levels", -1).cast("string"))
        .withColumn("levels", F.slice("levels", 1, F.size("levels") - 1))
    )


def _with_proof(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join nodes to their blocks and extract each node's `proof` from the block's levels."""

    def build_step(height: int) -> Column:
        level = F.get("levels", height)
        index = F.floor(
            F.col("position") % FAN_OUT**BLOCK_LEVELS / FAN_OUT**height
        ).cast("int")
        n_left = index % FAN_OUT

        def get_digests(start: Column, count: Column) -> Column:
            return F.substring(level, start * _DIGITS + 1, count * _DIGITS).cast(
                "string"
            )

        left = get_digests(index - n_left, n_left)
        right = get_digests(index + 1, FAN_OUT - 1 - n_left)
        return F.struct(left.alias("left"), right.alias("right"))

    local_proof = F.slice(
        F.array(*map(build_step, range(BLOCK_LEVELS))), 1, F.array_size("levels")
    )
    joined = nodes.withColumn("block", _block_index()).join(
        blocks, ["tree", "block"], "left"
    )
    return joined.withColumn("proof", evaluate_once(F.concat(local_proof, "above")))


def _block_index() -> Column:
    return F.call_function("div", F.col("position"), F.lit(FAN_OUT**BLOCK_LEVELS))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)
