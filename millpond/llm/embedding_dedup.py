"""Cluster near-duplicate embeddings, filtering candidates by binary codes and verifying by exact cosine similarity.

A code is the sign bits of a randomly rotated unit vector. Dividing it by its stored correction factor (its inner
product with that vector) gives an unbiased estimate of the vector (Gao and Long, "RaBitQ", 2024). Each vector has two
codes under independent rotations, so one vector's left code and another's right code give an unbiased estimate of their
cosine, with known variance. Only pairs whose upper confidence bound reaches the threshold are computed exactly.

Codes are bucketed into cells by random-hyperplane LSH, using enough hash tables to reach the target recall. Only codes
are replicated to every table; full vectors are joined only to the tiles (pairs of slices of a cell) in which they have
a candidate pair. Candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, posexplode

from millpond.llm.arrays import to_binary_array, to_list_array
from millpond.llm.components import local_roots, connected_components
from millpond.llm.staging import Staging

_IS_USABLE = """forall(embedding, value -> coalesce(abs(value) < double('infinity'), false))
                AND exists(embedding, value -> value <> 0)"""
_DIGEST = "struct(xxhash64(embedding) AS low, xxhash64(size(embedding), embedding) AS high) AS digest"
_CODES = """node bigint, dimension int, cells array<int>,
            left_code binary, left_factor float, right_code binary, right_factor float"""
_TILE = ["dimension", "table", "cell", "left_slice", "right_slice"]


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    - ``threshold`` is the minimum cosine similarity for two vectors to match.
    - ``miss_rate`` is the probability that a pair at the threshold shares no cell. It is far lower for closer pairs.
    - ``confidence`` is the number of standard deviations from the estimate to its upper confidence bound.
    - ``code_bits`` is the code length in bits. The vector dimension is used instead if it is larger.
    - ``cell_vectors`` is the target number of distinct vectors per cell. Cells twice that size are split into slices.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    confidence: float = 4.0
    code_bits: int = 256
    cell_vectors: int = 512
    seed: int = 0

    def tables(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table needed for ``n_vectors`` vectors."""
        n_planes = min(30, max(1, ceil(log2(max(1, n_vectors) / self.cell_vectors))))
        table_miss_rate = 1 - (1 - acos(self.threshold) / pi) ** n_planes
        return ceil(log(self.miss_rate) / log(table_miss_rate)), n_planes


def near_duplicate_vectors(
    embeddings: DataFrame,
    staging: Staging,
    config: VectorSearchConfig = VectorSearchConfig(),
) -> DataFrame:
    """Return each row's ``vec_id``, match count (``n_links``) and the minimum id in its cluster (``component_id``).

    Cosines are computed in double precision, and the threshold is inclusive. Identical vectors are deduplicated before
    the search.

    Vectors that are null, empty or zero, or have a null or non-finite component, match nothing. Vectors of different
    dimensions never match. Rows with null or duplicate ids are processed normally; a cluster with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < config.threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    df = embeddings.select("vec_id", "embedding")
    deduped = (
        df.filter(_IS_USABLE)
        .groupBy("embedding")
        .agg(expr("min(vec_id) AS first_id"), expr("count(*) AS n"))
    )
    vectors = staging.save(
        deduped.selectExpr("monotonically_increasing_id() AS node", _DIGEST, "*")
    )

    quantiser = Quantiser(config, *config.tables(vectors.count()))
    codes = staging.save(
        vectors.select("node", "embedding").mapInArrow(
            partial(_encode_batches, quantiser), _CODES
        )
    )
    tiles = _assign_tiles(codes, 2 * config.cell_vectors, staging)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = quantiser.open_pairs(tile)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_pairs(tile, *quantiser.open_pairs(tile), config.threshold)

    candidates = staging.save(
        tiles.groupBy(*_TILE).applyInArrow(filter_candidates, tiles.schema)
    )
    with_vectors = candidates.join(vectors.select("node", "embedding", "n"), "node")
    edges = staging.save(
        with_vectors.groupBy(*_TILE).applyInArrow(
            verify, "node bigint, root bigint, n_links bigint"
        )
    )

    components = connected_components(
        vectors.drop("embedding"), edges.select("node", "root"), staging
    )
    totals = components.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    results = staging.save(
        totals.selectExpr(
            "digest", "coalesce(n_links, 0) + n - 1 AS n_links", "component_id"
        )
    )
    joined = df.selectExpr("vec_id", _DIGEST, f"{_IS_USABLE} AS usable").join(
        results, "digest", "left"
    )
    return joined.selectExpr(
        "vec_id",
        "IF(usable, n_links, 0) AS n_links",
        "IF(usable, component_id, vec_id) AS component_id",
    )


def _assign_tiles(codes: DataFrame, slice_size: int, staging: Staging) -> DataFrame:
    """Replicate each code to every hash table and, in oversized cells, to every slice pair that includes it."""
    exploded = codes.select("*", posexplode("cells").alias("table", "cell"))
    sliced = staging.sliced(exploded, _TILE[:3], "node", slice_size)
    paired = sliced.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS other")
    return paired.withColumns(
        {
            "left_slice": least("slice", "other"),
            "right_slice": greatest("slice", "other"),
            "earlier_cells": F.slice("cells", 1, col("table")),
        }
    ).drop("cells", "n_slices", "other")


class Quantiser:
    """Encodes vectors using random rotations and hyperplanes, which are seeded to be identical in every task."""

    def __init__(self, config: VectorSearchConfig, n_tables: int, n_planes: int):
        self._search = config
        self._shape = n_tables, n_planes
        self._drawn: dict[int, dict[str, np.ndarray]] = {}

    def encode(self, nodes: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        """Compute the LSH cells, binary codes and correction factors for vectors of the same dimension."""
        count, dimension = vectors.shape
        projections = self._draw(dimension)
        offsets = np.arange(count + 1)
        normalised = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            np.float32
        )
        cells = (normalised @ projections["planes"] > 0).reshape(
            count, *self._shape
        ) @ (1 << np.arange(self._shape[1]))
        columns = {
            "node": nodes,
            "dimension": np.full(count, dimension, np.int32),
            "cells": to_list_array(
                cells.astype(np.int32).ravel(), offsets * self._shape[0]
            ),
        }
        for side in ("left", "right"):
            rotated = normalised @ projections[side].T
            code = np.packbits(rotated > 0, axis=1)
            columns[f"{side}_code"] = to_binary_array(
                code.ravel(), offsets * code.shape[1]
            )
            columns[f"{side}_factor"] = np.abs(rotated).sum(axis=1) / sqrt(
                rotated.shape[1]
            )
        return pa.record_batch(columns)

    def estimates(self, codes: pa.Table, side: str) -> np.ndarray:
        """Decode codes into unbiased unit vector estimates by inverting the rotation and applying the correction."""
        rotation = self._draw(codes["dimension"][0].as_py())[side]
        packed = np.frombuffer(
            b"".join(codes[f"{side}_code"].to_numpy()), np.uint8
        ).reshape(len(codes), -1)
        signs = (
            np.unpackbits(packed, axis=1, count=len(rotation)).astype(np.float32) * 2
            - 1
        )
        return (
            signs
            @ rotation
            / (codes[f"{side}_factor"].to_numpy()[:, None] * sqrt(len(rotation)))
        )

    def open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's left and right row indices, and a mask of the candidate pairs that need exact verification.

        Each pair is assigned to the first hash table in which it collides, so it is counted only once.
        """
        dimension, table, _, left_slice, right_slice = (
            tile[name][0].as_py() for name in _TILE
        )
        slices = tile["slice"].to_numpy()
        nodes = tile["node"].to_numpy()
        left = np.flatnonzero(slices == left_slice)
        right = np.flatnonzero(slices == right_slice)
        cosines = (
            self.estimates(tile, "left")[left] @ self.estimates(tile, "right")[right].T
        )
        variances = np.outer(
            tile["left_factor"].to_numpy()[left] ** -2,
            tile["right_factor"].to_numpy()[right] ** -2,
        )
        error_scale = self._search.confidence / sqrt(
            max(dimension, self._search.code_bits) - 1
        )
        is_candidate = (
            cosines + error_scale * np.sqrt(np.abs(variances - 1))
            >= self._search.threshold
        )
        if left_slice == right_slice:
            is_candidate &= nodes[left, None] < nodes[right]

        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[left_mask][:, right_mask]
        for cells in (
            pc.list_flatten(tile["earlier_cells"])
            .to_numpy()
            .reshape(len(tile), table)
            .T
        ):
            is_candidate &= cells[left, None] != cells[right]
        return left, right, is_candidate

    def _draw(self, dimension: int) -> dict[str, np.ndarray]:
        if dimension not in self._drawn:
            rng = np.random.default_rng([self._search.seed, dimension])
            projections = {
                "planes": rng.normal(size=(dimension, self._shape[0] * self._shape[1]))
            }
            for side in ("left", "right"):
                q, r = np.linalg.qr(
                    rng.normal(size=(max(dimension, self._search.code_bits), dimension))
                )
                projections[side] = q * np.sign(np.diag(r))
            self._drawn[dimension] = {
                name: matrix.astype(np.float32) for name, matrix in projections.items()
            }
        return self._drawn[dimension]


def _encode_batches(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique():
            rows = batch.filter(pc.equal(dimensions, dimension))
            yield quantiser.encode(rows["node"], _to_scaled_matrix(rows["embedding"]))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with each vector scaled by a power of two, which is exact and keeps squares in range."""
    vectors = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _verify_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    is_candidate: np.ndarray,
    threshold: float,
) -> pa.Table:
    """Verify a tile's candidates by exact cosine, returning each matched ``node``, its ``root`` and its match count."""
    vectors = _to_scaled_matrix(tile["embedding"])
    nodes = tile["node"].to_numpy()
    row_counts = tile["n"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    is_match = np.zeros_like(is_candidate)
    for row, i in enumerate(left):
        candidates = right[is_candidate[row]]
        is_match[row, is_candidate[row]] = (
            vectors[candidates] @ vectors[i] / (norms[candidates] * norms[i])
            >= threshold
        )

    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += is_match @ row_counts[right]
    n_links[right] += row_counts[left] @ is_match
    rows, columns = np.nonzero(is_match)
    roots = nodes[local_roots(len(tile), left[rows], right[columns])]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
