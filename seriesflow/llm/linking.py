"""Similarity linking within groups and connected components, without enumerating every pair in a group.

Edges are ``(id, other)`` rows. Only connectivity is preserved: a task that finds 1,000 mutually similar members
returns 999 edges.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import map_rows
from seriesflow.runtime import materialize

# Takes two lists of payloads (or the same list twice) and returns a Boolean matrix of the linked pairs.
Similarity = Callable[[list[bytes], list[bytes]], np.ndarray]

MAX_BLOCK_WEIGHT = 128
NUM_ANCHORS = 16

EDGE_SCHEMA = "id long, other long"
BLOCK_RESULT_SCHEMA = (
    f"{EDGE_SCHEMA}, group long, settled boolean, weight long, payload binary"
)


class _BlockMember(NamedTuple):
    group: int
    block: int
    id: int
    is_anchor: bool
    goes_on: bool
    weight: int
    payload: bytes


class _TileMember(NamedTuple):
    group: int
    low: int
    high: int
    strip: int
    id: int
    payload: bytes


def link_within_groups(
    members: DataFrame, payloads: DataFrame, similar: Similarity, tile_weight: int
) -> DataFrame:
    """Return edges with exactly the same connectivity as an all-pairs comparison within each group.

    ``members`` has ``group``, ``id`` and ``weight`` (a proxy for payload size, at least 1).
    ``payloads`` has ``id`` and ``payload``.

    Large groups are split into blocks, with a few anchor members replicated to every block. Members connected
    to the largest anchor cluster are marked ``settled``: they already share a component, so a group of
    near-duplicates is processed in linear time. The remaining (``loose``) members are then compared with
    all others in tiles of ``tile_weight`` per side. Each task holds at most one block or tile at a time.
    """
    block_results = _link_blocks(members, payloads, similar)
    edges = block_results.filter("id != other").select("id", "other")
    split_members = block_results.filter("payload IS NOT NULL")

    def count_strips(condition: str) -> Column:
        return F.ceil(
            F.sum(F.when(F.expr(condition), F.col("weight")).otherwise(0)) / tile_weight
        )

    layout = split_members.groupBy("group").agg(
        count_strips("NOT settled").alias("loose"),
        count_strips("settled").alias("firm"),
    )
    layout = materialize(layout.filter("loose > 0"), "tiles")
    return (
        edges
        if layout.isEmpty()
        else edges.union(_link_tiles(split_members.join(layout, "group"), similar))
    )


def _link_blocks(
    members: DataFrame, payloads: DataFrame, similar: Similarity
) -> DataFrame:
    num_blocks = F.least(
        F.ceil(F.sum("weight") / MAX_BLOCK_WEIGHT), F.ceil(F.count("*") / NUM_ANCHORS)
    )
    group_sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), num_blocks.alias("blocks"))
        .filter("size > 1")
    )
    is_split = F.col("blocks") > 1
    primary_block = F.pmod(F.xxhash64("id"), "blocks")
    is_anchor = is_split & (F.pmod(F.xxhash64("group", "id"), "size") < NUM_ANCHORS)
    partitioned = (
        members.join(materialize(group_sizes, "groups"), "group")
        .join(payloads, "id")
        .withColumn("is_anchor", is_anchor)
        .withColumn(
            "block",
            F.explode(
                F.when(is_anchor, F.expr("sequence(0, blocks - 1)")).otherwise(
                    F.array(primary_block)
                )
            ),
        )
        .withColumn("goes_on", is_split & (F.col("block") == primary_block))
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", "id", F.xxhash64("payload"))
    )
    return materialize(
        map_rows(
            partitioned,
            _BlockMember,
            partial(_compute_block_results, similar),
            BLOCK_RESULT_SCHEMA,
        ),
        "blocks",
    )


def _compute_block_results(
    similar: Similarity, rows: Iterator[_BlockMember]
) -> Iterator[tuple]:
    """Yield each block's edges. Members of split groups also emit their payload, from their primary block only."""
    for _, block_rows in groupby(rows, attrgetter("group", "block")):
        block = list(block_rows)
        payloads = [member.payload for member in block]
        adjacency = similar(payloads, payloads)
        labels = label_local_components(len(block), *adjacency.nonzero())
        settled_label = None
        if anchors := [i for i, member in enumerate(block) if member.is_anchor]:
            # Use only anchor-to-anchor edges so that every block in the group picks the same anchor cluster.
            anchor_labels = label_local_components(
                len(anchors), *adjacency[np.ix_(anchors, anchors)].nonzero()
            )
            settled_label = labels[anchors[np.bincount(anchor_labels).argmax()]]
        for member, label in zip(block, labels.tolist()):
            if member.goes_on:
                yield member.id, block[label].id, member.group, bool(
                    label == settled_label
                ), member.weight, member.payload
            elif member.id != block[label].id:
                yield member.id, block[label].id, None, None, None, None


def _link_tiles(members: DataFrame, similar: Similarity) -> DataFrame:
    """Return the edges found by comparing pairs of strips, one pair per tile.

    Strips ``0 .. loose - 1`` hold loose members and the next ``firm`` strips hold settled members.
    Settled members are never compared with each other.
    """
    partitioned = (
        members.withColumn(
            "strip",
            F.expr(
                "if(settled, loose + pmod(xxhash64(id), firm), pmod(xxhash64(id), loose))"
            ),
        )
        .withColumn(
            "partner",
            F.explode(F.expr("sequence(0, if(settled, loose, loose + firm) - 1)")),
        )
        .withColumns(
            {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
        )
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "strip", "id")
    )
    return map_rows(
        partitioned, _TileMember, partial(_compute_tile_edges, similar), EDGE_SCHEMA
    )


def _compute_tile_edges(
    similar: Similarity, rows: Iterator[_TileMember]
) -> Iterator[tuple]:
    for (_, low, high), tile_rows in groupby(rows, attrgetter("group", "low", "high")):
        tile = list(tile_rows)
        left = [member.payload for member in tile if member.strip == low]
        right = (
            left
            if low == high
            else [member.payload for member in tile if member.strip == high]
        )
        if left and right:
            left_indices, right_indices = similar(left, right).nonzero()
            labels = label_local_components(
                len(tile), left_indices, right_indices + len(tile) - len(right)
            )
            yield from (
                (tile[i].id, tile[label].id)
                for i, label in enumerate(labels)
                if i != label
            )


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component.

    Nodes are ``0 .. num_nodes - 1`` and edges are ``(left[i], right[i])``.
    """
    labels = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        left, right = labels[left], labels[right]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every non-root node, where ``component`` is the root (smallest connected id).

    Each iteration makes a node's smallest neighbour its parent and reattaches its other neighbours to that
    parent. Every edge is then redirected to the grandparent, halving path lengths. Both joins are between
    materialized tables, so adaptive query execution can split the skewed join key of a giant component.
    """
    links = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    while True:
        links = materialize(links.distinct(), "links")
        parents = materialize(
            links.groupBy("id").agg(F.min("other").alias("parent")), "parents"
        )
        grandparents = parents.selectExpr("id AS parent", "parent AS grandparent")
        if (
            links.count() == parents.count()
            and parents.join(grandparents, "parent", "left_semi").isEmpty()
        ):
            return parents.withColumnRenamed("parent", "component")
        links = (
            links.join(parents, "id")
            .join(grandparents, "parent", "left")
            .selectExpr(
                "if(other = parent, id, other) AS id",
                "coalesce(grandparent, parent) AS other",
            )
        )
