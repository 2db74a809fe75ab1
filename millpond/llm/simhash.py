"""Cluster near-duplicate documents using SimHash fingerprints and BK-tree search.

If the bits are split into ``max_distance + 1`` blocks, two fingerprints within that Hamming distance match on at least
one block. Each distinct fingerprint is therefore assigned to one shard per block and searched only in those shards'
trees. Oversized buckets are split again on their remaining bits, which keeps trees small without losing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millpond.llm.components import local_roots, connected_components
from millpond.llm.staging import Staging

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 512


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles. A text shorter than ``shingle_words`` is a single shingle, and one with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        "doc_id", fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    staging: Staging,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_nodes: int = 2048,
    broadcast_nodes: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are linked if at most ``max_distance`` bits differ. Each tree has about ``tree_nodes`` nodes. Trees take
    four bytes per node and store no fingerprints; they are broadcast up to ``broadcast_nodes`` in total, else shuffled.

    Null and empty texts have fingerprint zero and are linked as usual. Rows with a null or duplicate id are each grouped
    by their own text; a group with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input produces an empty result.
    """
    fingerprinted = staging.save(fingerprints(docs, shingle_words))
    nodes = staging.save(
        fingerprinted.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )

    bucketed, n_bucketed = _assign_buckets(
        nodes.select("node"), max_distance, tree_nodes, staging
    )
    shard_id = pmod(xxhash64("mask", "value"), max(1, ceil(n_bucketed / tree_nodes)))
    shards = staging.save(
        bucketed.groupBy(shard_id.alias("shard")).agg(
            collect_set("node").alias("members")
        )
    )
    trees = staging.save(
        shards.mapInArrow(_build_trees, "shard bigint, edges array<int>")
    )
    shard_trees = shards.join(
        broadcast(trees) if n_bucketed <= broadcast_nodes else trees.hint("merge"),
        "shard",
    )
    links = shard_trees.mapInArrow(
        partial(_search_trees, max_distance), "node bigint, root bigint"
    )

    components = staging.save(
        connected_components(nodes, links, staging).selectExpr(
            "node AS fingerprint", "component_id"
        )
    )
    return fingerprinted.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _VOTE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _assign_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_size: int, staging: Staging
) -> tuple[DataFrame, int]:
    """Return bucket assignments (``node``, ``mask``, masked ``value``) and their row count.

    Nodes within ``max_distance`` share a bucket. Buckets over ``max_bucket_size`` are split while enough bits remain.
    """
    assignments, n_assignments = [], 0
    pending, n_pending, masks = (
        nodes.selectExpr("node", "0L AS mask"),
        nodes.count(),
        [0],
    )
    while masks:
        child_masks = map_from_arrays(
            lit(masks).cast("array<bigint>"),
            lit([_finer_masks(mask, max_distance + 1) for mask in masks]).cast(
                "array<array<bigint>>"
            ),
        )
        bucketed = pending.select(
            "node", explode(child_masks[col("mask")]).alias("mask")
        )
        bucketed = bucketed.selectExpr("*", "node & mask AS value")
        # A bucket with at most max_distance unmasked bits needs no split: it is small and all its nodes already match.
        is_oversized = (
            f"count > {max_bucket_size} AND bit_count(~mask) > {max_distance}"
        )
        oversized = staging.save(
            bucketed.groupBy("mask", "value").count().filter(is_oversized)
        )
        masks, n_oversized_rows = oversized.agg(
            collect_set("mask"), expr("coalesce(sum(count), 0)")
        ).first()
        assignments.append(bucketed.join(oversized, ["mask", "value"], "left_anti"))
        n_assignments += n_pending * (max_distance + 1) - n_oversized_rows
        if masks:
            pending = staging.save(
                bucketed.join(oversized, ["mask", "value"], "left_semi")
            )
            n_pending = n_oversized_rows
    return reduce(DataFrame.union, assignments), n_assignments


def _finer_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unmasked bits into ``n_blocks`` blocks and return the signed mask extended with each block."""
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(_BITS - 1)), -1 << _BITS - 1)
        if not mask & value
    ]
    return [mask | sum(free_bits[block::n_blocks]) for block in range(n_blocks)]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            build_tree(members.values.to_numpy().view(np.uint64))
            for members in batch["members"]
        ]
        yield pa.record_batch(
            {"shard": batch["shard"], "edges": pa.array(edges, pa.list_(pa.int32()))}
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, edges in zip(batch["members"], batch["edges"]):
            nodes = members.values.to_numpy()
            bits = nodes.view(np.uint64)
            roots = nodes[
                local_roots(
                    len(nodes),
                    *search_tree(bits, edges.values.to_numpy(), bits, radius),
                )
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )


def build_tree(members: np.ndarray) -> np.ndarray:
    """Build a BK-tree of distinct fingerprints rooted at the first, encoding the rest as ``parent * 65 + distance``."""
    edges = np.zeros(len(members), np.int32)
    pending = np.arange(1, len(members))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * (_BITS + 1) + np.bitwise_count(
            members[pending] ^ members[parents]
        )
        _, first_indices, inverse_indices = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_indices]] = candidate_edges[first_indices]
        parents = pending[first_indices][inverse_indices]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return edges[1:]


def search_tree(
    members: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the probe and member indices of all pairs within Hamming distance ``radius``, as a two-row array.

    By the triangle inequality, a subtree can contain a match only if its edge distance is within ``radius`` of the
    probe's distance to the parent. Probes traverse the tree in batches, one level at a time.
    """
    children = np.zeros((len(members), _BITS + 1 + 2 * radius), np.int32)
    children[edges // (_BITS + 1), edges % (_BITS + 1) + radius] = np.arange(
        1, len(members)
    )
    children_in_radius = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    matches = [np.empty((2, 0), np.int64)]
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_indices = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        nodes = np.zeros_like(probe_indices)
        while len(probe_indices):
            distances = np.bitwise_count(probes[probe_indices] ^ members[nodes])
            matches.append(
                np.stack(
                    [probe_indices[distances <= radius], nodes[distances <= radius]]
                )
            )
            next_nodes = children_in_radius[nodes, distances]
            rows, columns = np.nonzero(next_nodes)
            probe_indices = probe_indices[rows]
            nodes = next_nodes[rows, columns]
    return np.concatenate(matches, axis=1)
