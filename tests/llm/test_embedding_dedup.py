from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millpond.llm.embedding_dedup import (
    Quantiser,
    VectorSearchConfig,
    near_duplicate_vectors,
)
from tests.llm.texts import (
    collect_row_counts,
    compute_component_min_ids,
    table,
    with_duplicate_and_null_ids,
)

COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    noise -= unit * (noise @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


@pytest.mark.parametrize(
    "cell_vectors", [512, 24], ids=["roomy cells", "crowded cells"]
)
def test_link_counts_and_components_match_brute_force(spark, staging, cell_vectors):
    rng = np.random.default_rng(1)
    bases = list(rng.normal(size=(200, 48)))
    neighbours = [
        make_vector_with_similarity(base, cosine, rng) * 7
        for base, cosine in zip(bases, np.linspace(0.9301, 0.99, 180))
    ]
    cluster = [make_vector_with_similarity(bases[-1], 0.977, rng) for _ in range(150)]
    path = [bases[-2]]
    for _ in range(8):
        path.append(make_vector_with_similarity(path[-1], 0.96, rng))
    rows = with_duplicate_and_null_ids(
        np.float32([*bases, *neighbours, *cluster, *path, *[bases[0]] * 30]).tolist()
    )
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95

    result = near_duplicate_vectors(
        table(spark, rows, **COLUMNS),
        staging,
        VectorSearchConfig(cell_vectors=cell_vectors),
    )

    components = compute_component_min_ids(ids, zip(*np.nonzero(adjacency)))
    assert collect_row_counts(result) == Counter(
        zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components)
    )


def test_invalid_vectors_have_no_links(spark, staging):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [[1.0], [3e38, 3e38], [1e-44, 1e-44], [1.0, 1.0, 0.0], [1.0, 1.0, -0.0]]
    result = near_duplicate_vectors(
        table(spark, enumerate([*invalid, *valid]), **COLUMNS), staging
    )
    linked = [(13, 1, 13), (14, 1, 13), (15, 1, 15), (16, 1, 15)]
    assert sorted(result.collect()) == [
        *((vec_id, 0, vec_id) for vec_id in range(13)),
        *linked,
    ]


def test_empty_input_returns_no_rows(spark, staging):
    assert near_duplicate_vectors(table(spark, [], **COLUMNS), staging).count() == 0


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.95])
def test_estimates_are_unbiased_and_within_expected_standard_error(cosine):
    rng = np.random.default_rng(2)
    base = rng.normal(size=32)
    vectors = np.stack([base, make_vector_with_similarity(base, cosine, rng)])
    z_scores = []
    for seed in range(300):
        quantiser = Quantiser(VectorSearchConfig(seed=seed), n_tables=1, n_planes=1)
        codes = pa.table(quantiser.encode(pa.array([0, 1]), vectors))
        estimate = (
            quantiser.estimates(codes, "left")[0]
            @ quantiser.estimates(codes, "right")[1]
        )
        std_error = np.sqrt(
            (
                (codes["left_factor"][0].as_py() * codes["right_factor"][1].as_py())
                ** -2
                - 1
            )
            / 255
        )
        z_scores.append((estimate - cosine) / std_error)
    assert abs(np.mean(z_scores)) < 0.2 and np.std(z_scores) < 1.1
