"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Multiplying the document-shingle incidence matrix by its transpose gives all pairwise intersection
sizes. The product is computed only for candidate pairs:

1. Drop rows that the shingle statistics rule out, and merge identical rows into one weighted row.
2. Drop shingles that occur in only one row, and sort each row by ascending shingle frequency. Two
   rows can then match only if their prefixes intersect (prefix filtering), where prefix length
   depends on set size. Passages common to many documents sort last and stay out of the prefixes.
3. Group rows of the same size that are now identical, as they have the same overlap with every
   other row. Only one representative per group is multiplied, so a million instances of a template
   are processed once.
4. Partition rows into bounded blocks by likely match and size band. Two blocks form a tile if their
   prefixes intersect and their size bands are equal or adjacent.
5. Multiply each tile in a task and discard overlaps below the minimum for the two set sizes. Tasks
   return link counts and a spanning forest, so a large cluster of near-duplicates is spread over
   many tiles and its pairs are never written out.

Shingles are compared by 64-bit hash. The probability of a hash collision between two 20,000-word
texts is 2 in 10**11.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import Batches
from creditmart.llm.components import connected_components
from creditmart.llm.frames import document_key, deduplicate_by_group, stored
from creditmart.llm.incidence import incidence_rows
from creditmart.llm.shingles import compute_shingle_stats
from creditmart.llm.sparse_product import Block, count_overlaps
from creditmart.operators.joins import salted_join, split_by_bloom_filter, skew_join
from creditmart.scratch import checkpoint

# Each row counts as at least this many block entries, which bounds the number of cells per tile.
_LEAST_ROW_COST = 256
BLOCK_ENTRIES = 2**17


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links``. Shingles are ``width`` words long. Words are split
    on ASCII whitespace, with A-Z lowercased. ``block_entries`` bounds memory per task and does not
    affect the result.

    A text shorter than ``width`` words is a single shingle. Null texts and texts without words have
    no links. Rows with the same id are treated as one document, using the largest shingle set. Rows
    with a null id are dropped because links cannot reference them. Empty input gives empty output.
    """
    clustered = _cluster_documents(documents, threshold, width, block_entries)
    return clustered.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one full row for each component found by ``cluster_near_duplicates``.

    Rows that are never compared are also kept: those with a null id, and additional texts that
    share an id.
    """
    clustered = _cluster_documents(documents, threshold, width, BLOCK_ENTRIES)
    members = (
        clustered.withColumn("stays", F.col("doc_id") == F.col("component_id"))
        .filter("NOT stays OR n_rows > 1")
        .selectExpr("struct(doc_id, version) AS key", "component_id AS group", "stays")
    )
    return deduplicate_by_group(documents, checkpoint(members))


def _cluster_documents(
    documents: DataFrame, threshold: float, width: int, block_entries: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = documents.filter("doc_id IS NOT NULL").select(document_key(), "text")
    stats = checkpoint(
        compute_shingle_stats(texts.select("key.*", "text"), exact_threshold, width)
    )
    distinct_sets = checkpoint(
        stats.filter("may_link")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "version")).alias("key"),
            F.count("*").alias("copies"),
        )
    )
    candidates, _ = split_by_bloom_filter(texts, distinct_sets, ["key"])
    distinct_texts = candidates.dropDuplicates(["key"]).join(distinct_sets, "key")
    nodes = distinct_texts.select(F.col("key.doc_id").alias("node"), "copies", "text")
    matrix = incidence_rows(nodes, exact_threshold, width)
    node_groups = _group_equivalent_nodes(matrix, exact_threshold)
    blocks = _build_blocks(
        matrix, node_groups.filter("node = head"), exact_threshold, block_entries
    )
    links = checkpoint(_multiply_tiles(_tiles(blocks), exact_threshold))

    set_nodes = distinct_sets.select(
        "digest", "copies", F.col("key.doc_id").alias("node")
    )
    set_components = set_nodes.join(
        _propagate_components(links, node_groups), "node", "left"
    )
    return skew_join(stats, set_components, ["digest"], "left").withColumns(
        {
            "component_id": F.coalesce("component", "node", "doc_id"),
            "n_links": F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1),
        }
    )


def _group_equivalent_nodes(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Group nodes that have the same set size and the same shared shingles.

    For each ``node``, ``head`` is the group's representative (its smallest node), ``weight`` is the
    group's document count and ``twin_links`` counts links to documents of the group's other nodes.
    Unique shingles can keep nodes in the same group below the similarity threshold.
    """
    is_similar = F.size("shingles").cast("bigint") * sum(
        threshold.as_integer_ratio()
    ) >= (2 * F.col("size") * threshold.numerator)
    keys = ["size", "shared_digest"]
    nodes = checkpoint(
        matrix.select("node", "copies", *keys, is_similar.alias("similar"))
    )
    groups = nodes.groupBy(*keys).agg(
        F.min("node").alias("head"), F.sum("copies").alias("weight")
    )
    intra_group_links = F.when(
        F.col("similar"), F.col("weight") - F.col("copies")
    ).otherwise(0)
    grouped = skew_join(nodes, groups, keys).withColumn("twin_links", intra_group_links)
    return checkpoint(grouped.select("node", "size", "head", "weight", "twin_links"))


def _propagate_components(links: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Derive each linked node's ``component`` and ``n_links`` from its group's representative."""
    representatives = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("head_links"))
        .join(connected_components(links, "node", "leader"), "node", "left")
        .withColumnRenamed("node", "head")
    )
    n_links = (F.zeroifnull("head_links") + F.col("twin_links")).alias("n_links")
    return (
        skew_join(node_groups, representatives, ["head"], "left")
        .select("node", F.coalesce("component", "head").alias("component"), n_links)
        .filter("n_links > 0")
    )


def _build_blocks(
    matrix: DataFrame,
    representatives: DataFrame,
    threshold: Fraction,
    block_entries: int,
) -> DataFrame:
    """Partition representatives into blocks by size band and pivot.

    A node's pivot is the smallest node that shares one of its prefix shingles.
    """
    postings = matrix.select("node", F.explode("prefix").alias("shingle"))
    stats = postings.groupBy("shingle").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = skew_join(postings, stats.filter("n > 1"), ["shingle"])
    # Bands are slightly wider than the maximum size ratio of two matching sets.
    band = F.floor(F.log("size") / (0.01 - math.log(threshold)))
    cost = F.greatest("size", F.lit(_LEAST_ROW_COST))
    assignments = checkpoint(
        pivots.groupBy("node")
        .agg(F.min("pivot").alias("pivot"))
        .join(
            representatives.select(
                "node", "weight", band.alias("band"), cost.alias("cost")
            ),
            "node",
        )
    )
    block_counts = assignments.groupBy("pivot", "band").agg(
        F.ceil(F.sum("cost") / block_entries).alias("n")
    )
    block_id = F.struct("pivot", "band", F.pmod(F.xxhash64("node"), "n").alias("piece"))
    members = skew_join(assignments, block_counts, ["pivot", "band"]).withColumn(
        "block", block_id
    )
    blocks = (
        matrix.join(members.select("node", "weight", "block"), "node")
        .groupBy("block")
        .agg(
            F.collect_list(F.struct("node", "weight", "size", "shingles")).alias(
                "rows"
            ),
            F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefixes"),
        )
    )
    return stored(blocks, "blocks")


def _tiles(blocks: DataFrame) -> DataFrame:
    """Return candidate block pairs. ``right_rows`` is null when a block is paired with itself."""

    def select_postings(side: str) -> DataFrame:
        return blocks.select(
            F.col("block").alias(side), F.explode("prefixes").alias("shingle")
        )

    def select_block_rows(side: str) -> DataFrame:
        return blocks.select(
            F.col("block").alias(side), F.col("rows").alias(f"{side}_rows")
        )

    tiles = (
        salted_join(select_postings("left"), select_postings("right"), ["shingle"])
        .filter("`left` < `right` AND abs(`left`.band - `right`.band) <= 1")
        .select("left", "right")
        .distinct()
    )
    for side in ("left", "right"):
        tiles = skew_join(tiles, select_block_rows(side), [side])
    tiles = tiles.unionByName(select_block_rows("left"), allowMissingColumns=True)
    return tiles.select("left_rows", "right_rows")


def _multiply_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute ``n_links`` and a component label (``leader``) for each linked node in each tile."""

    def multiply_partition(batches: Batches) -> Batches:
        for batch in batches:
            links = [
                _tile_links(left.values, right.values, threshold)
                for left, right in zip(batch["left_rows"], batch["right_rows"])
            ]
            yield pa.record_batch(list(np.hstack(links)), ["node", "leader", "n_links"])

    return tiles.mapInArrow(
        multiply_partition, "node bigint, leader bigint, n_links bigint"
    )


def _unpack(rows: pa.StructArray) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    shingles = rows.field("shingles")
    block = Block.of(
        np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy()
    )
    return block, *(rows.field(name).to_numpy() for name in ("node", "weight", "size"))


def _tile_links(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> np.ndarray:
    unpacked = left_block, left_nodes, left_weights, left_sizes = _unpack(left)
    right_block, right_nodes, right_weights, right_sizes = (
        unpacked if right is None else _unpack(right)
    )
    # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
    bound = (left_sizes[:, None] + right_sizes) * threshold.numerator
    adjacency = (
        count_overlaps(left_block, right_block) * sum(threshold.as_integer_ratio())
        >= bound
    )
    if right is None:
        # With its unique shingles removed, even a row's overlap with itself can be below the bound.
        np.fill_diagonal(adjacency, True)

    left_labels, right_labels = _propagate_min_labels(
        adjacency, left_nodes, right_nodes
    )
    if right is None:
        links = np.stack(
            [left_nodes, left_labels, adjacency @ left_weights - left_weights]
        )
    else:
        left_links = [left_nodes, left_labels, adjacency @ right_weights]
        links = np.hstack(
            [left_links, [right_nodes, right_labels, left_weights @ adjacency]]
        )
    return links[:, links[2] > 0]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum node id along a tile's links until convergence."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
