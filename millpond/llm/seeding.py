"""Find candidate repeated passages by joining documents on shared hashes, avoiding an all-pairs comparison.

*Seeds* are hashes of word shingles, sampled by winnowing so that identical text yields identical seeds. Each occurrence
is matched to the first document containing the seed and to a recent one. Chaining these matches covers most edited
passages, and :mod:`millpond.llm.sweeping` finds the rest.

Those two documents may contain only fragments of a passage, so every *window* of ``min_words`` words is also matched to
an earlier document that contains it in full, if one exists. A window's *anchor* is the half that starts or ends with
its minimum seed, and consecutive windows with the same anchor form a *stretch*. A stretch that appears in an earlier
document is matched as a whole. Stretches are expanded into individual windows only when distinct stretches share an
anchor, and only in the first document containing each one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lag,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from millpond.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    with_memory_release,
    slice_by_bytes,
    run_start_mask,
    window_minima,
)
from millpond.llm.chaining import EPSILON, RESYNC_WORDS
from millpond.llm.staging import Staging
from millpond.operators import narrowing

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_HASH_BATCH_BYTES = 256 << 10
# Stretches and windows share this schema, positioned at their minimum seed. ``anchor`` is set only for stretches.
_SEED_SCHEMA = "doc_id bigint, seed bigint, positions array<int>, anchor bigint"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search parameters for repeated passage detection.

    - A passage needs at least ``min_words`` words and ``min_identity`` with its source (one minus the edits per word).
    - The fast first pass uses seeds of ``seed_words`` words and samples one from every ``seed_spacing`` consecutive
      seeds. The exhaustive pass over the remainder uses every shingle of :attr:`edge_words` words.
    - Chains can span gaps of up to ``max_gap`` words.
    - Occurrences of the same seed, and chains to the same source, are processed in groups of about ``group_rows``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 16
    max_gap: int = 64
    group_rows: int = 1024

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError(
                "a seed needs at least one word, and no more than a passage has"
            )

    @property
    def reach(self) -> int:
        """Number of words an alignment searches beyond each end of its chain."""
        return max(self.max_gap, self.min_words)

    @property
    def max_edits(self) -> int:
        """Maximum number of edits allowed in ``min_words`` words."""
        return int(self.min_words * (1 - self.min_identity) + EPSILON)

    @property
    def edge_words(self) -> int:
        """Number of exact-match words required at each end of a passage, capped at the guaranteed unedited run."""
        return max(1, min(RESYNC_WORDS, self.min_words // (self.max_edits + 1)))

    @property
    def min_intact_seeds(self) -> int:
        """Minimum number of unedited shingles of :attr:`edge_words` words in ``min_words`` words."""
        return self.min_words + 1 - self.edge_words * (self.max_edits + 1)


def find_matches(
    texts: DataFrame, search: PassageSearchConfig, staging: Staging
) -> DataFrame:
    """Return seed matches: ``doc_id``, an earlier ``source_id``, and the position in each (``ours``, ``theirs``).

    ``texts`` must have non-null ``doc_id`` and ``data`` columns. The result may contain duplicates.
    """
    hashes = staging.save(
        texts.mapInArrow(partial(_list_seeds_and_stretches, search), _SEED_SCHEMA)
    )
    stretches = hashes.filter("anchor IS NOT NULL")
    shared_spans = _with_first_source(
        stretches.union(_candidate_windows(stretches, texts, search, staging)), staging
    )
    exact_matches = staging.save(
        _pair_seed_positions(
            shared_spans.select("doc_id", "positions", "first.*")
        ).distinct()
    )

    salt = pmod(xxhash64("doc_id"), ceil(col("n_docs") / search.group_rows))
    previous = lag(expr("struct(doc_id AS source_id, positions AS found_at)"))
    sources_expr = "inline(IF(recent.source_id > first.source_id, array(first, recent), array(first)))"
    shared_seeds = _with_first_source(hashes.filter("anchor IS NULL"), staging)
    shared_seeds = shared_seeds.withColumn(
        "recent", previous.over(Window.partitionBy("seed", salt).orderBy("doc_id"))
    )
    return _pair_seed_positions(
        shared_seeds.selectExpr("doc_id", "positions", sources_expr)
    ).union(exact_matches)


def prefilter_texts(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Prefilter texts by ``doc_id`` against a saved table to reduce the join's shuffle. May keep false positives."""
    return build_key_filter(doc_ids, "doc_id")(texts)


def build_key_filter(
    keys_df: DataFrame,
    key: str,
    build_filter: Callable[
        [DataFrame, int], narrowing.Filter
    ] = narrowing.build_bloom_filter,
) -> narrowing.Filter:
    """Build a :mod:`millpond.operators.narrowing` filter from the ``key`` column of a saved table."""
    id_filter = build_filter(keys_df.selectExpr(f"{key} AS _id"), keys_df.count())
    return lambda rows: id_filter(rows.withColumnRenamed(key, "_id")).withColumnRenamed(
        "_id", key
    )


def _candidate_windows(
    stretches: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
    staging: Staging,
) -> DataFrame:
    """Return the windows of each distinct stretch whose anchor occurs in multiple stretches and multiple documents."""
    is_shared = expr("min(seed) < max(seed) AND min(doc_id) < max(doc_id) AS differ")
    anchors = staging.save(
        stretches.groupBy("anchor").agg(is_shared).filter("differ").select("anchor")
    )
    first_docs = (
        stretches.join(anchors, "anchor", "left_semi")
        .groupBy("seed")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    stretches_by_doc = staging.save(
        first_docs.groupBy("doc_id").agg(collect_list("seed").alias("stretches"))
    )
    candidate_texts = prefilter_texts(texts, stretches_by_doc).join(
        stretches_by_doc, "doc_id"
    )
    return staging.save(
        candidate_texts.mapInArrow(partial(_list_windows, search), _SEED_SCHEMA)
    )


def _with_first_source(seeds: DataFrame, staging: Staging) -> DataFrame:
    """Keep shared seeds, adding ``n_docs`` and ``first`` (the earliest document's ``source_id`` and positions)."""
    seeds = seeds.drop("anchor")
    seed_stats = seeds.groupBy("seed").agg(
        count("*").alias("n_docs"),
        F.min("doc_id").alias("first_id"),
        expr("min_by(positions[0], doc_id) AS position"),
    )
    repeated_seeds = seeds.filter("size(positions) > 1").withColumnRenamed(
        "doc_id", "first_id"
    )
    first_sources = seed_stats.filter("n_docs > 1").join(
        repeated_seeds, ["seed", "first_id"], "left"
    )
    first_expr = "struct(first_id AS source_id, coalesce(positions, array(position)) AS found_at) AS first"
    shared_seeds = seeds.join(
        staging.save(first_sources.selectExpr("seed", "n_docs", first_expr)), "seed"
    )
    truncated_positions = expr("slice(first.found_at, 1, size(positions))")
    return shared_seeds.withColumn(
        "first", col("first").withField("found_at", truncated_positions)
    )


def _pair_seed_positions(seeds_with_source: DataFrame) -> DataFrame:
    """Pair a seed's ``positions`` with its ``found_at`` positions in an earlier ``source_id``.

    Repeated occurrences of a seed are paired in order, so a copy of repetitive text forms a single chain.
    If the source has fewer occurrences, the remaining ones are paired with its first.
    """
    return (
        seeds_with_source.filter("source_id < doc_id")
        .selectExpr(
            "doc_id", "source_id", "found_at", "posexplode(positions) AS (nth, ours)"
        )
        .selectExpr(
            "doc_id",
            "source_id",
            "ours",
            "coalesce(get(found_at, nth), found_at[0]) AS theirs",
        )
    )


class _HashedTexts:
    """Rolling hashes over a batch's concatenated words. Positions are batch-relative until they are output."""

    def __init__(self, rows: pa.RecordBatch, search: PassageSearchConfig):
        doc_hashes = [
            np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)
            for data in rows["data"].to_pylist()
        ]
        word_hashes = np.concatenate(doc_hashes)
        self._search = search
        self._doc_ids = rows["doc_id"]
        self._offsets = lengths_to_offsets([*map(len, doc_hashes)])
        self._sums = np.append(
            np.uint64(0),
            (
                word_hashes * np.full(len(word_hashes), _HASH_MULTIPLIER).cumprod()
            ).cumsum(),
        )
        self._scales = np.full(len(word_hashes), _HASH_MULTIPLIER_INVERSE).cumprod()
        self._shingles = self._hashes(
            np.arange(len(word_hashes) - search.seed_words + 1), search.seed_words
        )

    def seeds(self) -> pa.RecordBatch:
        min_words = self._search.min_words
        spacing = self._search.seed_spacing
        _, positions = self._smallest_seeds(self._search.seed_words + spacing - 1)
        positions = positions[run_start_mask(positions)]
        seeds = self._shingles[positions]
        text_ends = self._offsets[self._owners(positions) + 1]
        # A short seed in periodic text matches any fragment of it, so hash a full passage from that position instead.
        repeats_next = np.roll(~(run_start_mask(seeds) | run_start_mask(text_ends)), -1)
        is_periodic = repeats_next & (positions + min_words <= text_ends)
        seeds[is_periodic] = self._hashes(positions[is_periodic], min_words)
        keep_mask = self._thinned(seeds, positions, spacing)
        return self._listed(seeds[keep_mask], positions[keep_mask])

    def stretches(self) -> pa.RecordBatch:
        hashes, positions, anchors, _, _ = self._runs_of_windows()
        return self._listed(hashes, positions, anchors)

    def windows(self, stretches: pa.ListArray) -> pa.RecordBatch:
        """Return the windows of every stretch whose hash appears in any list in ``stretches``."""
        hashes, positions, _, starts, n_windows = self._runs_of_windows()
        n_windows *= np.isin(hashes.view(np.int64), stretches.flatten().to_numpy())
        window_hashes = self._hashes(
            concat_ranges(starts, n_windows), self._search.min_words
        )
        return self._listed(window_hashes, np.repeat(positions, n_windows))

    def _runs_of_windows(self) -> list[np.ndarray]:
        """Return each stretch's hash, minimum seed position, anchor hash, start position and window count."""
        min_words = self._search.min_words
        seed_words = self._search.seed_words
        starts, positions = self._smallest_seeds(min_words)
        anchor_words = (min_words + seed_words) // 2
        anchors = np.where(
            positions + anchor_words <= starts + min_words,
            positions,
            positions + (seed_words - anchor_words),
        )
        run_starts = np.flatnonzero(run_start_mask(positions) | run_start_mask(anchors))
        starts, positions, n_windows = (
            starts[run_starts],
            positions[run_starts],
            np.diff(run_starts, append=len(starts)),
        )
        hashes = self._hashes(starts, n_windows + (min_words - 1))
        keep_mask, anchors = self._thinned(hashes, positions, min_words), self._hashes(
            anchors[run_starts], anchor_words
        )
        return [
            values[keep_mask]
            for values in (hashes, positions, anchors, starts, n_windows)
        ]

    def _smallest_seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and minimum seed position of every ``length``-word sliding window within a text."""
        starts = concat_ranges(
            self._offsets[:-1], np.maximum(0, np.diff(self._offsets) - length + 1)
        )
        return (
            starts,
            window_minima(self._shingles, length - self._search.seed_words + 1)[starts],
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._scales[
            starts
        ]

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _thinned(
        self, hashes: np.ndarray, positions: np.ndarray, spacing: int
    ) -> np.ndarray:
        """Return a mask that downsamples each text's runs of equal hashes to both ends and one per ``spacing`` words."""
        is_run_start = run_start_mask(hashes) | run_start_mask(self._owners(positions))
        offsets_in_run = positions - np.maximum.accumulate(positions * is_run_start)
        return (
            is_run_start
            | np.roll(is_run_start, -1)
            | run_start_mask(offsets_in_run // spacing)
        )

    def _listed(
        self,
        hashes: np.ndarray,
        positions: np.ndarray,
        anchors: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Build a record batch with one row per text and distinct hash."""
        doc_indices = self._owners(positions)
        seeds = hashes.view(np.int64)
        order = np.lexsort((seeds, doc_indices))
        group_starts = np.flatnonzero(
            run_start_mask(doc_indices) | run_start_mask(seeds[order])
        )
        first_indices = order[group_starts]
        doc_positions = (positions[order] - self._offsets[doc_indices]).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": self._doc_ids.take(doc_indices[group_starts]),
                "seed": seeds[first_indices],
                "positions": to_list_array(
                    doc_positions, np.append(group_starts, len(order))
                ),
                "anchor": (
                    pa.nulls(len(first_indices), pa.int64())
                    if anchors is None
                    else anchors.view(np.int64)[first_indices]
                ),
            }
        )


def _list_seeds_and_stretches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, "data", _HASH_BATCH_BYTES):
            hashed_texts = _HashedTexts(rows, search)
            yield from (hashed_texts.seeds(), hashed_texts.stretches())


@with_memory_release
def _list_windows(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, "data", _HASH_BATCH_BYTES):
            yield _HashedTexts(rows, search).windows(rows["stretches"])
