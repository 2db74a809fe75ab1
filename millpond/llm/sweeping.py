"""Exhaustive near-duplicate passage search: every word n-gram is a seed, and every earlier occurrence is considered.

A passage starts and ends with a seed that also occurs in its source, so looking up either endpoint finds the source.

1. Extract all seeds and drop those unique to one document. A unique seed implies an edit, so a position can only be an
   endpoint of a passage or its source if the edit budget explains them all. Texts without endpoints are filtered out.
2. For each possible passage that contains an uncovered word, select one endpoint as a *probe*.
3. Join each probe to every earlier occurrence of its seed that can be a source endpoint. Bitset sketches of the
   adjacent words prune candidates that need too many edits, with no false negatives. Endpoints of a text that have the
   same seed and sketch are deduplicated before the join.
4. From each remaining candidate, align the two texts by minimum edit distance, once per distinct context.

Near-duplicates all match each other, although one source usually gives full coverage. A probe with many sources
therefore tries its earliest and its most similar source first. A second pass tries all others for uncovered words.

Nothing is sampled or capped, so sketch comparison is quadratic in the number of documents that share a seed and all
have to probe it. Each stage runs in enough batches to keep its shuffles about as large as the input texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from millpond.llm.arrays import (
    lengths_to_offsets,
    to_python_lists,
    concat_ranges,
    with_memory_release,
    slice_by_bytes,
    run_start_mask,
)
from millpond.llm.bundles import (
    bundle_schema,
    pack_bundles,
    iter_bundles,
    coalesce_batches,
    unpack_bundles,
)
from millpond.llm.chaining import MAX_DROP, EPSILON, Match, extend_passages
from millpond.llm.seeding import PassageSearchConfig, build_key_filter, prefilter_texts
from millpond.llm.staging import Staging
from millpond.operators.frames import union_all

_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Seeds are several times larger than their texts, so they are shuffled one shard at a time.
_SHARES = 3
# Bytes of text per hash bucket. Seeds, and later documents, are bucketed so that each bucket fits in memory.
_BUCKET_BYTES = 1 << 20
_FEWEST_BUCKETS = 512
# Approximate shuffle size of a sketched endpoint, in equivalent bytes of text.
_END_BYTES = 80
_SMALLEST_TURN_BYTES = 64 << 20
# Up to these limits on occurrences per seed and alignments per text, all are tried, which reports the longest passages.
_FEW_HOLDERS = 16
_FEW_STARTS = 64
# Window size for counting words missing from a source, used to find regions that no passage can cross.
_BARRIER_WORDS = 32
_TEXT = ["doc_id", "digest"]
_SKETCHED_AT_ONCE = 4096
_SKETCH = [f"bits{lane}" for lane in range(4)]
# Endpoints with equal values in these columns have the same candidates, regardless of their position in the text.
_PROBE = [*_TEXT, "seed", "backward", "n_held", *_SKETCH]
_SEEDS = pa.schema({"doc_id": pa.int64(), "seed": pa.int64(), "position": pa.int32()})
_COUNTED = pa.schema([*_SEEDS, ("n_held", pa.int32())])
_SHARED = pa.schema(
    [
        *_SEEDS,
        ("n_held", pa.int64()),
        ("is_later", pa.bool_()),
        ("is_earlier", pa.bool_()),
    ]
)
_USABLE = pa.schema(
    [
        *_SEEDS,
        ("n_held", pa.int64()),
        ("is_later", pa.bool_()),
        ("can_start", pa.bool_()),
        ("can_end", pa.bool_()),
    ]
)
# For a ``backward`` endpoint, ``position`` is counted from the last word of the text.
_ENDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "seed": pa.int64(),
        "backward": pa.bool_(),
        "position": pa.int64(),
    }
    | dict.fromkeys(["n_held", *_SKETCH], pa.int64())
)
_FOUND = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    | {"source_id": pa.int64(), "identity": pa.float64()}
)


def find_remaining_passages(
    texts: DataFrame,
    known_passages: DataFrame,
    search: PassageSearchConfig,
    staging: Staging,
) -> DataFrame:
    """Find the passages not covered by ``known_passages``. The result may also include some covered ones.

    ``texts`` has the columns ``doc_id``, ``data`` and ``digest``, which distinguishes texts that share an id. The
    result has the columns ``doc_id``, ``digest``, ``start``, ``end``, ``source_id`` and ``identity``.
    """
    with Staging(staging.spark) as scratch:
        n_bytes = _sum_column(texts, F.length("data"))
        sweep = _Sweep(texts, n_bytes, n_bytes, [], search).seeded(scratch)
        probes = sweep.probes(known_passages, scratch)
        closest = sweep.meetings(probes, _closest_sources, scratch)
        pairs = closest.selectExpr(
            *_TEXT, "explode(array(first_id, closest_id)) AS source_id"
        )
        paired_sweep = sweep.within(pairs, scratch)
        first_pass = paired_sweep.passages(probes, pairs, known_passages, staging)

        multi_source = scratch.save(
            closest.groupBy(*_PROBE)
            .agg(expr("any(has_others) AS has_others"))
            .where("has_others")
        )
        if multi_source.isEmpty():
            return first_pass
        known_passages, resolved = known_passages.unionByName(first_pass), probes.join(
            multi_source, _PROBE, "left_anti"
        )
        probes = scratch.save(
            paired_sweep.probes(known_passages, scratch, multi_source).join(
                resolved, _PROBE, "left_anti"
            )
        )
        if probes.isEmpty():
            return first_pass
        pairs = sweep.meetings(
            probes, lambda met: met.select(*_TEXT, "source_id").distinct(), scratch
        )
        return first_pass.union(
            sweep.within(pairs, scratch).passages(
                probes, pairs, known_passages, staging
            )
        )


def join_batch_predicates(
    texts: DataFrame, joined: DataFrame, size: Column
) -> list[Column]:
    """Return ``doc_id`` predicates that split a join on the texts into batches, given the row ``size`` in bytes."""
    n_bytes = _sum_column(texts, F.length("data"))
    return _turns(n_bytes + _sum_column(joined, size), n_bytes, ["doc_id"])


@dataclass(frozen=True)
class _Sweep:
    """Search stages over ``texts`` totalling ``n_bytes``, with the ``usable`` seeds split across several DataFrames."""

    texts: DataFrame
    n_bytes: int
    turn_bytes: int
    usable: list[DataFrame]
    search: PassageSearchConfig

    def seeded(self, staging: Staging) -> Self:
        """Return a copy with the usable seeds computed, restricted to the texts that have any."""
        n_buckets = max(_FEWEST_BUCKETS, self.n_bytes // _BUCKET_BYTES)
        with Staging(staging.spark) as scratch:
            shards = (
                _shared_seeds(self.texts, self.search, shard, n_buckets)
                for shard in range(_SHARES)
            )
            shared_seeds = _materialise_parts(shards, scratch)
            predicates = self._turns(2 * self.n_bytes, ["bundle"])
            usable = [
                staging.save(_usable_seeds(shared_seeds.where(predicate), self.search))
                for predicate in predicates
            ]
        return replace(self, usable=usable)._only(
            union_all(usable).select("doc_id"), staging
        )

    def within(self, pairs: DataFrame, staging: Staging) -> Self:
        """Return a copy restricted to the texts in ``pairs``, so that its batches do not shuffle unrelated texts."""
        return self._only(
            pairs.selectExpr("explode(array(doc_id, source_id)) AS doc_id"), staging
        )

    def probes(
        self,
        known_passages: DataFrame,
        staging: Staging,
        doc_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Build probes for the words outside ``known_passages``, optionally only for the texts in ``doc_ids``."""
        shared_seeds = union_all(self.usable)
        if doc_ids is not None:
            shared_seeds = prefilter_texts(shared_seeds, doc_ids).join(
                doc_ids, "doc_id", "left_semi"
            )
        inputs = (self.texts, shared_seeds, known_passages)
        predicates = self._turns(2 * self.n_bytes)
        return _materialise_parts(
            (
                _build_probes(*(df.where(predicate) for df in inputs), self.search)
                for predicate in predicates
            ),
            staging,
        )

    def meetings(
        self,
        probes: DataFrame,
        summarise: Callable[[DataFrame], DataFrame],
        staging: Staging,
    ) -> DataFrame:
        """Join each probe to all earlier occurrences of its seed in batches, applying ``summarise`` to each batch."""
        keys = ["seed", "backward"]
        n_salts = ceil(col("n_held") / self.search.group_rows)
        salt = pmod(xxhash64("doc_id"), n_salts)
        all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))

        def join_batch(predicate: Column) -> DataFrame:
            endpoints = expr(
                "collect_list(struct(position, backward, n_held)) AS wanted"
            )
            batch_endpoints = (
                source_endpoints.withColumn("slice", salt)
                .where(predicate)
                .groupBy("doc_id")
                .agg(endpoints)
            )
            sketched = source_texts.join(batch_endpoints, "doc_id")
            sketched = sketched.mapInArrow(
                partial(_list_source_sketches, self.search), from_arrow_schema(_ENDS)
            )
            salted_sources = sketched.withColumn("slice", salt)
            return _meetings(
                distinct_probes.withColumn("slice", all_salts).where(predicate),
                salted_sources,
                self.search,
                staging,
            )

        with Staging(staging.spark) as scratch:
            distinct_probes = scratch.save(probes.select(*_PROBE).distinct())
            probe_keys = scratch.save(
                distinct_probes.groupBy(*keys).agg(F.max("doc_id").alias("last_id"))
            )
            prefiltered = map(
                build_key_filter(probe_keys, "seed"),
                (part.where("can_start OR can_end") for part in self.usable),
            )
            is_source_endpoint = "doc_id < last_id AND IF(backward, can_end, can_start)"
            earlier = (
                part.join(probe_keys, "seed").where(is_source_endpoint)
                for part in prefiltered
            )
            source_endpoints = _materialise_parts(
                (df.select(*keys, "doc_id", "position", "n_held") for df in earlier),
                scratch,
            )
            source_texts = prefilter_texts(
                self.texts, scratch.save(source_endpoints.select("doc_id").distinct())
            )
            predicates = self._turns(
                _END_BYTES
                * (source_endpoints.count() + _sum_column(distinct_probes, n_salts)),
                [*keys, "slice"],
            )
            return _materialise_parts(
                (summarise(join_batch(predicate)) for predicate in predicates), staging
            )

    def passages(
        self,
        probes: DataFrame,
        pairs: DataFrame,
        known_passages: DataFrame,
        staging: Staging,
    ) -> DataFrame:
        """Align ``pairs`` of a text and a ``source_id`` from the probes to find passages beyond ``known_passages``."""
        endpoints = probes.groupBy(*_TEXT).agg(
            expr("sort_array(collect_set(struct(position, backward))) AS ends")
        )
        targets = self.texts.join(endpoints, _TEXT).join(
            _collect_spans(known_passages), _TEXT, "left"
        )
        sources, pairs = (
            self.texts.selectExpr("doc_id AS source_id", "data"),
            pairs.distinct(),
        )
        source_sizes = sources.selectExpr("source_id", "length(data) AS n_bytes")

        def align_batch(predicate: Column) -> DataFrame:
            batch_sources = pairs.where(predicate).join(sources, "source_id")
            rows = staging.spread(
                targets.where(predicate).unionByName(
                    batch_sources, allowMissingColumns=True
                ),
                *_TEXT,
            )
            ordered = rows.sortWithinPartitions(
                *_TEXT, asc_nulls_first("source_id"), xxhash64("data")
            )
            return ordered.mapInArrow(
                partial(_align, self.search), from_arrow_schema(_FOUND)
            )

        predicates = self._turns(
            self.n_bytes + _sum_column(pairs.join(source_sizes, "source_id"), "n_bytes")
        )
        return _materialise_parts(map(align_batch, predicates), staging)

    def _only(self, ids: DataFrame, staging: Staging) -> Self:
        ids = staging.save(ids.distinct())
        texts = staging.save(
            prefilter_texts(self.texts, ids).join(ids, "doc_id", "left_semi")
        )
        return replace(self, texts=texts, n_bytes=_sum_column(texts, F.length("data")))

    def _turns(self, n_bytes: int, keys: Iterable[str] = ("doc_id",)) -> list[Column]:
        return _turns(n_bytes, self.turn_bytes, keys)


def _turns(n_bytes: int, batch_bytes: int, keys: Iterable[str]) -> list[Column]:
    """Return predicates that hash-partition rows by ``keys`` into enough batches to shuffle ``n_bytes``."""
    n_batches = 1 + n_bytes // max(batch_bytes, _SMALLEST_TURN_BYTES)
    return [
        pmod(xxhash64(*keys), n_batches) == batch_id for batch_id in range(n_batches)
    ]


def _closest_sources(met: DataFrame) -> DataFrame:
    """Return each probe's earliest and closest source, and a ``has_others`` flag. Rare seeds get one row per source."""
    return met.groupBy(
        *_PROBE, expr(f"IF(n_held <= {_FEW_HOLDERS}, source_id, NULL) AS apart")
    ).agg(
        F.min("source_id").alias("first_id"),
        expr(
            "min_by(source_id, shiftleft(bigint(lacking), 48) + shiftright(xxhash64(source_id), 16)) AS closest_id"
        ),
        expr("min(source_id) < max(source_id) AS has_others"),
    )


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*_TEXT).agg(
        expr("flatten(collect_list(array(start, end))) AS spans")
    )


def _build_probes(
    texts: DataFrame,
    shared_seeds: DataFrame,
    known_passages: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Select the probes of each text and compute their sketches."""
    seeds_by_doc = (
        shared_seeds.where("is_later")
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(position, n_held)) AS held"))
    )
    targets = texts.join(
        seeds_by_doc.where(f"size(held) >= {search.min_intact_seeds}"), "doc_id"
    )
    targets = targets.join(_collect_spans(known_passages), _TEXT, "left").withColumn(
        "spans", expr("coalesce(spans, array())")
    )
    return targets.mapInArrow(partial(_list_probes, search), from_arrow_schema(_ENDS))


def _materialise_parts(parts: Iterable[DataFrame], staging: Staging) -> DataFrame:
    """Materialise and union the parts. Each part's shuffle files are removed before the next is computed."""
    return union_all([staging.save(part) for part in parts])


def _sum_column(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _shared_seeds(
    texts: DataFrame, search: PassageSearchConfig, share: int, n_buckets: int
) -> DataFrame:
    """Return the occurrences of seeds found in multiple documents, with their count and earlier/later flags.

    Rows are bundled by document bucket.
    """
    extract_seeds = partial(_list_seeds, search, share, n_buckets)
    seeds = texts.select("doc_id", "data").mapInArrow(
        extract_seeds, bundle_schema(_COUNTED)
    )
    by_seed = seeds.repartition(expr("bundle DIV 2")).sortWithinPartitions("bundle")
    return by_seed.mapInArrow(partial(_list_shared, n_buckets), bundle_schema(_SHARED))


def _usable_seeds(shared_seeds: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Keep the seeds that can bound a source (``can_start``, ``can_end``) or lie within a passage (``is_later``)."""
    by_text = shared_seeds.repartition("bundle").sortWithinPartitions("bundle")
    return by_text.mapInArrow(partial(_list_usable, search), from_arrow_schema(_USABLE))


def _meetings(
    probes: DataFrame, holders: DataFrame, search: PassageSearchConfig, staging: Staging
) -> DataFrame:
    """Join probes to earlier source endpoints, salted by ``slice``, keeping pairs whose sketches fit ``max_edits``."""
    join_keys = ["seed", "backward", "slice"]
    probe_side = staging.spread(probes, *join_keys).alias("ours")
    source_side = staging.spread(holders, *join_keys).alias("theirs")
    # Each bit set only in the probe's sketch is a separate word missing from the source, which costs one edit.
    n_missing = " + ".join(
        f"bit_count(ours.{bits} & ~theirs.{bits})" for bits in _SKETCH
    )
    candidates = probe_side.join(source_side.hint("merge"), join_keys)
    return candidates.where(
        f"theirs.doc_id < ours.doc_id AND {n_missing} <= {search.max_edits}"
    ).selectExpr(
        *(f"ours.{name}" for name in (*_PROBE, "n_held")),
        "theirs.doc_id AS source_id",
        f"{n_missing} AS lacking",
    )


def _hash_words(data: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)


def _seeds_at(
    words: np.ndarray, positions: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    return _combine_hashes(
        words[positions + offset] for offset in range(search.edge_words)
    )


def _all_seeds(words: np.ndarray, search: PassageSearchConfig) -> np.ndarray:
    n_seeds = max(0, len(words) - search.edge_words + 1)
    return _combine_hashes(
        words[offset : offset + n_seeds] for offset in range(search.edge_words)
    )


def _combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, column: acc * _MIXER + column, columns).view(np.int64)


def _iter_struct_arrays(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over lists of structs, converting each list to one NumPy array per field."""
    split_points = lengths_to_offsets(lists.value_lengths().to_numpy())[1:-1]
    return zip(
        *(
            np.split(values.to_numpy(False), split_points)
            for values in lists.flatten().flatten()
        )
    )


def _hash_to_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys.view(np.uint64) * _MIXER >> 32) * count >> 32).view(np.int64)


@with_memory_release
def _list_seeds(
    search: PassageSearchConfig,
    share: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seed occurrences in shard ``share``, packed into two bundles per bucket.

    The even bundle holds each seed's first and last occurrence in a slice of texts, with the count stored on the first.
    That is enough to compute the aggregates, so the odd bundle, which holds the rest, never has to fit in memory.
    """
    for batch in batches:
        for rows in (rows.sort_by("doc_id") for rows in slice_by_bytes(batch, "data")):
            texts = [_hash_words(data) for data in rows["data"].to_pylist()]
            seeds = _all_seeds(np.concatenate(texts), search)
            offsets = lengths_to_offsets([*map(len, texts)])
            starts = np.flatnonzero(seeds % _SHARES == share)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = np.flatnonzero(
                starts + search.edge_words <= offsets[doc_indices + 1]
            )
            order = in_bounds[np.argsort(seeds[starts[in_bounds]], kind="stable")]
            starts = starts[order]
            doc_indices = doc_indices[order]
            seeds = seeds[starts]
            positions = (starts - offsets[doc_indices]).astype(np.int32)
            is_first = run_start_mask(seeds)
            seed_counts = np.zeros(len(seeds), np.int32)
            seed_counts[is_first] = np.diff(np.flatnonzero(is_first), append=len(seeds))
            records = pa.record_batch(
                [rows["doc_id"].to_numpy()[doc_indices], seeds, positions, seed_counts],
                _COUNTED,
            )
            yield pack_bundles(
                records,
                2 * _hash_to_buckets(seeds, n_buckets)
                + ~(is_first | np.roll(is_first, -1)),
            )


@with_memory_release
def _list_shared(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in coalesce_batches(_shared_occurrences(batches)):
        yield pack_bundles(
            records, _hash_to_buckets(records["doc_id"].to_numpy(), n_buckets)
        )


def _shared_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bundle, parts in iter_bundles(batches):
        is_interior = bundle % 2
        for rows in ([part] for part in parts) if is_interior else [parts]:
            doc_ids, seeds, positions, partial_counts = unpack_bundles(
                rows, _COUNTED, "seed"
            )
            if not is_interior:
                run_starts = np.flatnonzero(run_start_mask(seeds))
                distinct_seeds = seeds[run_starts]
                seed_counts = np.add.reduceat(
                    partial_counts, run_starts, dtype=np.int64
                )
                first_ids = np.minimum.reduceat(doc_ids, run_starts)
                last_ids = np.maximum.reduceat(doc_ids, run_starts)
            seed_indices = np.searchsorted(distinct_seeds, seeds)
            is_later = first_ids[seed_indices] < doc_ids
            is_earlier = doc_ids < last_ids[seed_indices]
            columns = (
                doc_ids,
                seeds,
                positions,
                seed_counts[seed_indices],
                is_later,
                is_earlier,
            )
            yield pa.record_batch([*columns], _SHARED).filter(is_later | is_earlier)


@with_memory_release
def _list_usable(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in iter_bundles(batches):
        doc_ids, seeds, positions, seed_counts, is_later, is_earlier = unpack_bundles(
            rows, _SHARED, "doc_id"
        )
        # Concatenate the documents with enough padding that edits cannot bridge two of them.
        is_first = run_start_mask(doc_ids)
        offsets = lengths_to_offsets(
            np.maximum.reduceat(positions, np.flatnonzero(is_first))
            + 2 * search.min_words
        )
        doc_indices = np.cumsum(is_first) - 1
        flat_positions = offsets[doc_indices] + positions
        starts, ends = (
            lengths_to_offsets(mask)
            for mask in _possible_ends(flat_positions[is_later], offsets[-1], search)
        )
        is_inside = (starts[offsets[doc_indices]] < starts[flat_positions + 1]) & (
            ends[flat_positions] < ends[offsets[doc_indices + 1]]
        )
        source_masks = _possible_ends(
            flat_positions[is_earlier], offsets[-1], search, of_source=True
        )
        flags = [
            is_later & is_inside,
            *(is_earlier & mask[flat_positions] for mask in source_masks),
        ]
        yield pa.record_batch(
            [doc_ids, seeds, positions, seed_counts, *flags], _USABLE
        ).filter(np.any(flags, axis=0))


def _possible_ends(
    shared_positions: np.ndarray,
    length: int,
    search: PassageSearchConfig,
    of_source: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of size ``length``: the possible positions of a passage's first seed, and of its last."""
    is_shared = np.zeros(length, bool)
    is_shared[shared_positions] = True
    return (
        _can_start(is_shared, search, of_source),
        _can_start(is_shared[::-1], search, of_source)[::-1],
    )


def _can_start(
    is_shared: np.ndarray, search: PassageSearchConfig, of_source: bool
) -> np.ndarray:
    """Flag each shared seed where the edit budget can explain all unshared seeds in the next ``min_words`` words.

    An edit reaches furthest when placed on the last word of the next unshared seed. A source may instead be missing a
    word before that one, which advances one word less but counts towards the passage length.
    """
    seed_size = search.edge_words
    span = search.min_words - search.edge_words
    n_edits = search.max_edits
    padded = np.append(is_shared, np.zeros(seed_size * n_edits + 1, bool))
    next_unshared = np.minimum.accumulate(
        (np.arange(len(padded)) + len(padded) * padded)[::-1]
    )[::-1].copy()
    starts = np.flatnonzero(is_shared)
    reach = reduce(
        lambda frontier, _: next_unshared[frontier + seed_size],
        range(n_edits),
        next_unshared[starts],
    )
    can_start = np.zeros(len(is_shared), bool)
    can_start[starts] = is_long_enough = reach > starts + span
    if of_source:
        n_intact = np.searchsorted(starts, reach) - np.arange(len(starts))
        starts = starts[
            ~is_long_enough
            & (reach + n_edits > starts + span)
            & (n_intact >= search.min_intact_seeds)
        ]
        # Row n holds the furthest position reached when n of the edits are words missing from the source.
        frontiers = next_unshared[starts][None]
        for _ in range(n_edits):
            edited = np.vstack(
                [
                    frontiers[:1],
                    np.maximum(frontiers[1:], frontiers[:-1] - 1),
                    frontiers[-1:] - 1,
                ]
            )
            frontiers = next_unshared[edited + seed_size]
        can_start[starts] = (frontiers + np.arange(n_edits + 1)[:, None]).max(
            axis=0
        ) > starts + span
    return can_start


@with_memory_release
def _list_probes(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, "data"):
            texts = [_hash_words(data) for data in rows["data"].to_pylist()]
            inputs = zip(
                texts, _iter_struct_arrays(rows["held"]), to_python_lists(rows["spans"])
            )
            probes = [
                _probes(len(words), *shared_seeds, spans, search)
                for words, shared_seeds, spans in inputs
            ]
            yield _sketch_endpoints(rows, texts, probes, search.min_words, search)


@with_memory_release
def _list_source_sketches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, "data"):
            texts = [_hash_words(data) for data in rows["data"].to_pylist()]
            endpoints = _sketch_endpoints(
                rows,
                texts,
                [*_iter_struct_arrays(rows["wanted"])],
                search.min_words + search.max_edits,
                search,
            )
            columns = [endpoints[name].to_numpy(False) for name in _PROBE]
            order = np.lexsort(columns)
            yield endpoints.take(
                order[
                    np.any(
                        [run_start_mask(column[order]) for column in columns], axis=0
                    )
                ]
            )


def _probes(
    n_words: int,
    positions: np.ndarray,
    seed_counts: np.ndarray,
    spans: list[int],
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select one endpoint per possible passage with an uncovered word. Return positions, backward flags and counts.

    If exactly one endpoint is outside ``spans``, it is selected. Otherwise the one with the rarer seed is.
    """
    is_uncovered = _uncovered_mask(spans, n_words)
    last = n_words - search.edge_words
    # Texts that share an id also receive each other's positions.
    positions, first_indices = np.unique(positions, return_index=True)
    positions, seed_counts = (
        positions[positions <= last],
        seed_counts[first_indices[positions <= last]],
    )
    if not is_uncovered.any() or not len(positions):
        return positions[:0], np.zeros(0, bool), seed_counts[:0]
    cum_uncovered = lengths_to_offsets(is_uncovered)
    costs = seed_counts + seed_counts.max() * (
        cum_uncovered[positions] == cum_uncovered[positions + search.edge_words]
    )
    endpoint_masks = np.array(_possible_ends(positions, n_words, search))[:, positions]
    starts = _cheaper_starts(positions, endpoint_masks, costs, is_uncovered, 0, search)
    ends = last - _cheaper_starts(
        last - positions[::-1],
        endpoint_masks[::-1, ::-1],
        costs[::-1],
        is_uncovered[::-1],
        1,
        search,
    )
    selected = np.concatenate([starts, ends])
    return (
        selected,
        np.repeat([False, True], [len(starts), len(ends)]),
        seed_counts[np.searchsorted(positions, selected)],
    )


def _uncovered_mask(spans: list[int], n_words: int) -> np.ndarray:
    """Return a mask of the words outside ``spans``, a flat list of alternating start and end offsets."""
    is_uncovered = np.ones(n_words, bool)
    for start, end in zip(spans[::2], spans[1::2]):
        is_uncovered[start:end] = False
    return is_uncovered


def _cheaper_starts(
    positions: np.ndarray,
    endpoint_masks: np.ndarray,
    costs: np.ndarray,
    is_uncovered: np.ndarray,
    margin: int,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return possible starts of passages with an uncovered word, where the last seed costs at least ``margin`` more.

    The two rows of ``endpoint_masks`` mark the positions where a passage can start and where it can end.
    """
    seed_size = search.edge_words
    span = search.min_words - search.edge_words
    max_edit_rate = 1 - search.min_identity
    ranks, (can_start, can_end) = np.arange(len(positions)), endpoint_masks
    # An edit breaks at most ``seed_size`` seeds, so these scores bound what any alignment gains between two seeds.
    scores = max_edit_rate * positions - (positions - ranks) / seed_size
    segments = np.cumsum(np.diff(scores, prepend=scores[0]) < -MAX_DROP - seed_size)
    uncovered_positions = np.append(np.flatnonzero(is_uncovered), len(is_uncovered))
    next_uncovered = uncovered_positions[
        np.searchsorted(uncovered_positions, positions)
    ]
    first_end = np.searchsorted(
        positions, np.maximum(positions + span, next_uncovered - seed_size + 1)
    )

    def max_over_ends(values: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(
            np.append(np.where(can_end, values, -np.inf), -np.inf)[::-1]
        )[::-1][first_end]

    # Passages cannot cross segments, so shift each segment's values below those of all earlier segments.
    costs = costs - segments * (costs.max() + 1)
    scores = scores - segments * (np.ptp(scores) + seed_size + 1)
    can_reach_end = (
        max_over_ends(scores) + max_edit_rate * seed_size + EPSILON >= scores
    )
    return positions[
        can_start & can_reach_end & (max_over_ends(costs) >= costs + margin)
    ]


def _sketch_endpoints(
    rows: pa.RecordBatch,
    texts: list[np.ndarray],
    endpoints: list[tuple],
    width: int,
    search: PassageSearchConfig,
) -> pa.RecordBatch:
    """Return each text's endpoints with a bitset sketch of the ``width`` words leading into the passage."""
    doc_indices = np.repeat(
        np.arange(len(texts)), [len(positions) for positions, *_ in endpoints]
    )
    positions, backward, seed_counts = map(np.concatenate, zip(*endpoints))
    words = np.concatenate(texts)
    offsets = lengths_to_offsets([*map(len, texts)])
    reverse_positions = np.diff(offsets)[doc_indices] - search.edge_words - positions
    columns = doc_indices, positions, backward, seed_counts, reverse_positions
    doc_indices, positions, backward, seed_counts, reverse_positions = (
        column[reverse_positions >= 0] for column in columns
    )
    starts = offsets[doc_indices] + positions
    window_starts = starts + backward * (search.edge_words - 1)
    steps = np.where(backward, -1, 1)
    n_available = np.where(backward, positions, reverse_positions) + search.edge_words
    chunks = (
        np.array_split(column[:, None], len(starts) // _SKETCHED_AT_ONCE + 1)
        for column in (window_starts, steps, n_available)
    )
    sketches = np.hstack([_sketches(words, *chunk, width) for chunk in zip(*chunks)])
    keys = (
        rows["doc_id"].take(doc_indices),
        rows["digest"].take(doc_indices),
        _seeds_at(words, starts, search),
    )
    return pa.record_batch(
        [
            *keys,
            backward,
            np.where(backward, reverse_positions, positions),
            seed_counts,
            *sketches,
        ],
        _ENDS,
    )


def _sketches(
    words: np.ndarray,
    window_starts: np.ndarray,
    steps: np.ndarray,
    n_available: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute each window's bitset, one row per lane. Each repeat of a word is hashed separately, so repeats count."""
    offsets = np.arange(width)
    windows = np.sort(
        words.take(window_starts + steps * offsets, mode="clip")
        * (offsets < n_available)
    )
    is_first = np.diff(windows, prepend=np.uint64(0)) != 0
    repeats = (offsets - np.maximum.accumulate(offsets * is_first, axis=1)).view(
        np.uint64
    )
    n_bits = 64 * len(_SKETCH)
    hashes = ((windows + repeats) * _MIXER // np.uint64((1 << 64) // n_bits)).view(
        np.int64
    )
    is_set = np.zeros(len(windows) * n_bits, bool)
    is_set[(hashes + n_bits * np.arange(len(windows))[:, None])[windows != 0]] = True
    return (
        np.packbits(is_set, bitorder="little")
        .view(np.int64)
        .reshape(-1, len(_SKETCH))
        .T
    )


@with_memory_release
def _align(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align each target text (a row with a null ``source_id``) against the source rows that follow it."""
    column_names = (*_TEXT, "source_id", "data")
    records = (
        row
        for batch in batches
        for rows in slice_by_bytes(batch, "data")
        for row in zip(
            *(rows[name].to_pylist() for name in column_names),
            rows["ends"],
            rows["spans"],
        )
    )
    for key, group in groupby(records, lambda row: row[: len(_TEXT)]):
        *_, data, endpoints, spans = next(group)
        probes = [values.to_numpy(False) for values in endpoints.values.flatten()]
        aligner = _TextAligner(data, *probes, spans.as_py() or [], search)
        passages = [
            (*key, start, end, source_id, identity)
            for *_, source_id, source, _, _ in group
            if source_id is not None
            for start, end, identity in aligner.passages(source)
        ]
        if passages:
            yield pa.record_batch([*map(list, zip(*passages))], _FOUND)


class _TextAligner:
    """Aligns a target text against successive sources, tracking which of its words are still uncovered."""

    def __init__(
        self,
        data: bytes,
        probes: np.ndarray,
        backward: np.ndarray,
        spans: list[int],
        search: PassageSearchConfig,
    ):
        self._search = search
        self._words = _hash_words(data)
        self._numbers = {
            word: word_id for word_id, word in enumerate(self._words.tolist())
        }
        self._numbered = self._number(self._words)
        self._probes = {1: probes[~backward], -1: probes[backward]}
        self._seeds = {
            step: _all_seeds(self._words[::step], search) for step in self._probes
        }
        self._sketches = {
            step: _sketches_from(self._words[::step], starts, search.min_words)
            for step, starts in self._probes.items()
        }
        self._is_open = _uncovered_mask(spans, len(self._words))
        self._tried = {1: {}, -1: {}}
        self._n_starts = 0

    def passages(self, source: bytes) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, identity)`` for passages that include every uncovered word the source can cover."""
        search = self._search
        source_words = _hash_words(source)
        n_words = len(self._words)
        thresholds = search.min_words, search.min_identity, search.edge_words
        is_missing = ~_isin_sorted(self._words, source_words)
        for step in (step for step, probes in self._probes.items() if len(probes)):
            starts = self._starts(source_words[::step], is_missing[::step], step)
            if (first := next(starts, None)) is None:
                continue
            texts = self._numbered[::step], self._number(source_words[::step])
            for *span, identity in extend_passages(
                *texts, chain([first], starts), self._tried[step], *thresholds
            ):
                start, end = (
                    span if step == 1 else (n_words - span[1], n_words - span[0])
                )
                self._is_open[start:end] = False
                yield start, end, identity

    def _number(self, words: np.ndarray) -> tuple:
        # Words absent from the target all map to None, so sources that differ only in those words are aligned once.
        return tuple(map(self._numbers.get, words.tolist()))

    def _starts(
        self, theirs: np.ndarray, is_missing: np.ndarray, step: int
    ) -> Iterator[Match]:
        """Yield seed matches with a source in order. After ``_FEW_STARTS``, skip those that cannot add coverage."""
        search = self._search
        is_uncovered = self._is_open[::step]
        probes = self._probes[step]
        target_seeds = self._seeds[step]
        source_seeds = _all_seeds(theirs, search)
        is_shared = _isin_sorted(target_seeds, source_seeds)
        ends = _furthest_ends(probes, is_shared, is_missing, search)
        is_candidate = is_shared[probes]
        if self._n_starts >= _FEW_STARTS:
            cum_uncovered = lengths_to_offsets(is_uncovered)
            is_candidate &= cum_uncovered[probes] < cum_uncovered[ends]
        occurrences_by_seed = {}
        for start, end, sketch in zip(
            probes[is_candidate].tolist(),
            ends[is_candidate].tolist(),
            self._sketches[step][is_candidate],
        ):
            if self._n_starts >= _FEW_STARTS and not is_uncovered[start:end].any():
                continue
            if (seed := target_seeds[start]) not in occurrences_by_seed:
                source_starts = np.flatnonzero(source_seeds == seed)
                occurrences_by_seed[seed] = source_starts, _sketches_from(
                    theirs, source_starts, search.min_words + search.max_edits
                )
            source_starts, sketches = occurrences_by_seed[seed]
            for source_start in source_starts[
                np.bitwise_count(sketch & ~sketches).sum(axis=1) <= search.max_edits
            ].tolist():
                if self._n_starts >= _FEW_STARTS and not is_uncovered[start:end].any():
                    break
                self._n_starts += 1
                yield start, source_start


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return np.searchsorted(lookup, values) < np.searchsorted(lookup, values, "right")


def _sketches_from(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Sketch the ``width`` words from each start, returning one row of unsigned lanes per start."""
    chunks = (
        starts[offset : offset + _SKETCHED_AT_ONCE, None]
        for offset in range(0, len(starts), _SKETCHED_AT_ONCE)
    )
    lanes = (
        _sketches(words, window_starts, 1, len(words) - window_starts, width)
        for window_starts in chunks
    )
    return np.hstack([np.zeros((len(_SKETCH), 0), np.int64), *lanes]).view(np.uint64).T


def _furthest_ends(
    starts: np.ndarray,
    is_shared: np.ndarray,
    is_missing: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return an upper bound on the passage end for each start, given a source's shared seeds and missing words.

    Each missing word costs an edit, so a passage must end on a shared seed before any window with too many of them.
    """
    cum_missing = lengths_to_offsets(is_missing)
    score_drops = (
        cum_missing[_BARRIER_WORDS:]
        - cum_missing[:-_BARRIER_WORDS]
        - _BARRIER_WORDS * (1 - search.min_identity)
    )
    barriers = np.append(
        np.flatnonzero(score_drops > MAX_DROP + 1 + EPSILON), len(is_missing)
    )
    limits = barriers[np.searchsorted(barriers, starts)] + _BARRIER_WORDS
    seed_ends = np.append(0, np.flatnonzero(is_shared) + search.edge_words)
    ends = seed_ends[np.searchsorted(seed_ends, limits) - 1]
    return np.where(ends >= starts + search.min_words, ends, starts)
