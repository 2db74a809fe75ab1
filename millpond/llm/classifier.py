"""A quality classifier: a linear support vector machine on n-gram indicators scaled by naive Bayes ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). The hinge loss is minimised by dual coordinate descent (Hsieh et
al., 2008). Each task optimises its own block of examples, and the updates are summed between rounds as in Ma et
al., "Adding vs. Averaging in Distributed Primal-Dual Optimization" (2015).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, tanh

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from millpond.llm.arrays import with_memory_release, run_start_mask
from millpond.llm.staging import Staging

# Matches alphanumeric runs and punctuation runs. Case is preserved because all-caps text is a quality signal.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
_FEATURE_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPETITION_STEPS = np.arange(1, 33, dtype=np.uint64) * _HASH_MULTIPLIER
_PASSES_PER_ROUND = 3
_MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality classifier.

    - ``max_examples`` limits the number of labelled rows, which are sampled by a hash of their ids.
    - ``min_documents`` is the minimum document frequency for an n-gram to be used.
    - ``cost`` weights the hinge loss relative to the L2 penalty.
    - ``block_examples`` is the number of examples that each task optimises.
    - Training stops when the duality gap is below ``tolerance`` times the objective, or after ``max_rounds``.
    """

    max_examples: int = 20_000
    min_documents: int = 3
    cost: float = 1.0
    block_examples: int = 2_500
    tolerance: float = 0.05
    max_rounds: int = 10


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained model: hashed n-grams, their log-count ratios, and their weights followed by the intercept."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return a score in [0, 1], where 0.5 or more predicts label 1. Null or empty text uses only the intercept."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectoriser = _Vectoriser(self.ngrams, self.ratios)
            for texts in batches:
                vectors = (
                    vectoriser(_hash_ngrams(text.as_py() or b"")) for text in texts
                )
                margins = (
                    self.weights[indices] @ values for indices, values in vectors
                )
                yield pa.array(
                    [(1 + tanh(margin)) / 2 for margin in margins], pa.float64()
                )

        return quality(col(text_col).cast("binary"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    staging: Staging,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids, other label values and unmatched labels are ignored. Conflicting labels resolve to 0, and each duplicate
    document row is a separate example. Null text is treated as empty. With no examples, every text scores 0.5. Only
    the model (at most 2^20 n-grams) and one dual variable per example are collected to the driver.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    unique_labels = valid_labels.groupBy("doc_id").agg(
        expr("int(2 * min(label) - 1) AS sign")
    )
    sample = staging.save(
        unique_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    if config.max_examples <= _MAX_BROADCAST_LABELS:
        sample = F.broadcast(sample)

    @arrow_udf("array<int>")
    def ngrams_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_ngrams(text.as_py() or b"") for text in texts], pa.list_(pa.int32())
        )

    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = staging.save(
        labelled.select(
            "doc_id", "sign", ngrams_udf(col("text").cast("binary")).alias("ngrams")
        )
    )
    return _run_coordinate_descent(
        examples, _log_count_ratios(examples, config.min_documents), config, staging
    )


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the ``score`` and ``predicted`` columns, without a shuffle.

    Scores depend only on the full ``text``, so null ids and duplicate rows have no effect. A score of 0.5 predicts 1.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return the distinct feature hashes of the text's unigrams and bigrams.

    Binary indicators cannot capture repetition, so extra features encode the fraction of duplicate trigrams.
    """
    unigrams = np.fromiter(map(xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64)
    bigrams = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    is_first = run_start_mask(np.sort(bigrams[:-1] * _HASH_MULTIPLIER + unigrams[2:]))
    repetition = _REPETITION_STEPS[
        : len(_REPETITION_STEPS) * np.count_nonzero(~is_first) // max(1, len(is_first))
    ]
    hashes = np.sort(
        (
            np.concatenate([unigrams, bigrams, repetition])
            >> np.uint64(64 - _FEATURE_BITS)
        ).astype(np.int32)
    )
    return hashes[run_start_mask(hashes)]


class _Vectoriser:
    """Converts n-grams to a sparse ``(indices, values)`` vector of L2-normalised ratios, plus 1 for the intercept."""

    def __init__(self, ngrams: np.ndarray, ratios: np.ndarray):
        self._ratios = ratios
        self._places = np.full(1 << _FEATURE_BITS, -1, np.int32)
        self._places[ngrams] = np.arange(len(ngrams))

    def __call__(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self._places[ngrams]
        indices = indices[indices >= 0]
        values = self._ratios[indices]
        return np.append(indices, len(self._ratios)), np.append(
            values / (np.sqrt(values @ values) or 1.0), 1.0
        )


def _log_count_ratios(examples: DataFrame, min_documents: int) -> QualityModel:
    occurrences = examples.selectExpr("explode(ngrams) AS ngram", "sign")
    counts = occurrences.groupBy("ngram").agg(
        expr("count_if(sign > 0) AS good"), expr("count_if(sign < 0) AS bad")
    )
    table = (
        counts.filter(col("good") + col("bad") >= min_documents)
        .toArrow()
        .sort_by("ngram")
    )
    positive_counts, negative_counts = (
        table[name].to_numpy() + 1.0 for name in ("good", "bad")
    )
    ratios = np.log(positive_counts / positive_counts.sum()) - np.log(
        negative_counts / negative_counts.sum()
    )
    return QualityModel(
        table["ngram"].to_numpy(),
        ratios.astype(np.float32),
        np.zeros(len(ratios) + 1, np.float32),
    )


def _run_coordinate_descent(
    examples: DataFrame, model: QualityModel, config: TrainingConfig, staging: Staging
) -> QualityModel:
    n_blocks = ceil(examples.count() / config.block_examples)
    if not n_blocks:
        return model
    grouped = examples.groupBy(pmod(F.hash("doc_id"), n_blocks).alias("block"))
    blocks = staging.save(
        grouped.agg(
            expr("sort_array(collect_list(struct(doc_id, sign, ngrams))) AS examples")
        )
    )
    # Both broadcasts have at most 2^20 entries. Only the weights are rebroadcast each round.
    broadcast = staging.spark.sparkContext.broadcast
    features_bc, weights, duals = (
        broadcast((model.ngrams, model.ratios)),
        model.weights,
        {},
    )
    for round_number in range(config.max_rounds):
        weights_bc = broadcast(weights)
        update_blocks = partial(
            _run_block_descent,
            features_bc,
            weights_bc,
            duals,
            config.cost,
            n_blocks,
            round_number,
        )
        updates = blocks.mapInArrow(
            update_blocks,
            "block int, loss double, duals array<double>, change array<float>",
        )
        updates = updates.toArrow().sort_by("block")
        weights_bc.destroy()
        penalty = weights @ weights / 2
        primal = penalty + config.cost * updates["loss"].to_numpy().sum()
        dual = sum(values.sum() for values in duals.values()) - penalty
        if primal - dual <= config.tolerance * primal:
            break
        duals = {
            block.as_py(): values.values.to_numpy()
            for block, values in zip(updates["block"], updates["duals"])
        }
        weights = sum((delta.values.to_numpy() for delta in updates["change"]), weights)
    features_bc.destroy()
    return QualityModel(model.ngrams, model.ratios, weights)


@with_memory_release
def _run_block_descent(
    features: Broadcast[tuple[np.ndarray, np.ndarray]],
    start: Broadcast[np.ndarray],
    all_duals: dict[int, np.ndarray],
    cost: float,
    n_blocks: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one round on each block, yielding its initial hinge loss, updated dual variables and weight delta.

    Each block assumes that all other blocks make the same updates, which makes it safe to sum their deltas.
    """
    vectoriser = _Vectoriser(*features.value)
    for batch in batches:
        for block, examples in zip(batch["block"].to_pylist(), batch["examples"]):
            signs = examples.values.field("sign").to_pylist()
            vectors = (
                vectoriser(ngrams.values.to_numpy())
                for ngrams in examples.values.field("ngrams")
            )
            rows = [
                (np.int32(indices), np.float32(sign * values))
                for sign, (indices, values) in zip(signs, vectors)
            ]
            weights, duals = (
                start.value.astype(np.float64),
                all_duals.get(block, np.zeros(len(rows))).copy(),
            )
            loss = sum(
                max(0.0, 1 - weights[indices] @ values) for indices, values in rows
            )
            rng = np.random.default_rng([seed, block])
            for _ in range(_PASSES_PER_ROUND):
                for i in rng.permutation(len(rows)):
                    indices, values = rows[i]
                    unclipped_dual = duals[i] + (1 - weights[indices] @ values) / (
                        n_blocks * (values @ values)
                    )
                    if step := min(max(unclipped_dual, 0.0), cost) - duals[i]:
                        duals[i] += step
                        weights[indices] += n_blocks * step * values
            delta = ((weights - start.value) / n_blocks).astype(np.float32)
            yield pa.record_batch(
                {
                    "block": np.int32([block]),
                    "loss": [loss],
                    "duals": [duals],
                    "change": [delta],
                }
            )
