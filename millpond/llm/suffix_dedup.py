"""Remove all duplicate substrings of a given length from a corpus, using a depth-limited radix sort of suffixes.

A suffix's *window* is its first ``window`` bytes. Suffixes are sorted only to that depth, most significant digit
first, so those still tied at the end are exactly the duplicate windows.

The first digit is the Spark partition key: the window's *anchor*, a content-defined substring of it. Identical windows
have identical anchors, and adjacent windows usually share one, so they are shuffled together as a single *segment* of
text. A suffix in a singleton group needs no more sorting, so most of the corpus is never copied into segments. Tasks
sort the rest by their actual bytes; hashes are used only for partitioning. If a group is too large for one task, its
segments are deduplicated and repartitioned by longer anchors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, length, pmod
from xxhash import xxh3_64_intdigest

from millpond.llm.arrays import (
    concat_bytes,
    concat_ranges,
    slice_by_bytes,
    run_start_mask,
    window_minima,
)
from millpond.llm.staging import Staging

_DIGIT_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each repartitioning round divides the number of candidate anchor positions per window by this factor.
_NARROWING = 12
# Composite key of a text: its id and its content hash.
_TEXT_KEY = ["id", "digest"]

_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT = pa.struct({"spans": pa.list_(_SPAN), "kept": pa.binary()})


def remove_duplicate_substrings(
    docs: DataFrame, staging: Staging, *, window: int = 200, group_segments: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 length ``n_bytes``, maximal removed ``spans`` and remaining ``kept`` bytes.

    Every occurrence of a ``window``-byte substring that appears more than once, in any row, is removed. A span may
    split a multibyte character. Each sort handles up to about ``group_segments`` segments, each under two windows long.

    Null text is treated as empty. Each row is a separate document even if its id is null or duplicated, so duplicate
    rows all have their text removed. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1 or group_segments < 2:
        raise ValueError("window must be at least 1, and group_segments at least 2")
    texts = docs.selectExpr(
        "doc_id", "CAST(coalesce(text, '') AS binary) AS data"
    ).selectExpr(
        "*",
        "coalesce(bigint(doc_id), 0) AS id",
        "xxhash64(data) AS digest",
        "false AS copied",
    )
    spans = _repeated_spans(
        texts.drop("doc_id"), window, ceil(window * 2 / 3), group_segments, staging
    )
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        expr("sort_array(collect_set(struct(start, end))) AS spans")
    )

    @arrow_udf("struct<spans array<struct<start int, end int>>, kept binary>")
    def remove_spans_udf(data: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(data, span_lists)
        return pa.array(
            [
                (
                    _remove_spans(text.as_py(), text_spans.values)
                    if text_spans.is_valid
                    else None
                )
                for text, text_spans in rows
            ],
            _REMOVAL_RESULT,
        )

    joined = texts.join(staging.save(spans_by_text), _TEXT_KEY, "left")
    return joined.withColumn(
        "cut", remove_spans_udf(expr("IF(spans IS NULL, NULL, data)"), "spans")
    ).selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "coalesce(cut.spans, array()) AS spans",
        "coalesce(cut.kept, data) AS kept",
    )


def _repeated_spans(
    texts: DataFrame, window: int, places: int, max_group_size: int, staging: Staging
) -> DataFrame:
    """Return spans covering the duplicate windows of every text not flagged as ``copied`` (a full duplicate)."""
    segment_index = staging.save(
        texts.filter(length("data") >= window).mapInArrow(
            partial(_list_segments, window, places),
            "id bigint, digest bigint, copied boolean, anchor bigint, start int, length int",
        )
    )
    anchor_counts = segment_index.groupBy("anchor").agg(count("*").alias("size"))
    shared_anchors, metrics = staging.save_measured(
        anchor_counts.filter("size > 1"), ["coalesce(sum(size), 0) AS segments"]
    )
    group_size = staging.group_size(metrics["segments"], max_group_size)
    shared_anchors = shared_anchors.withColumn("crowded", col("size") > group_size)
    n_to_sort, n_oversized = shared_anchors.selectExpr(
        "sum(IF(crowded, 0, size))", "count_if(crowded)"
    ).first()

    candidates = segment_index.join(shared_anchors, "anchor").groupBy(*_TEXT_KEY)
    candidates = staging.save(
        candidates.agg(
            expr("collect_set(struct(anchor, crowded, start, length)) AS wanted")
        )
    )
    segments = staging.save(
        texts.join(candidates, _TEXT_KEY)
        .selectExpr(*_TEXT_KEY, "copied", "data", "inline(wanted)")
        .selectExpr(
            *_TEXT_KEY,
            "copied",
            "anchor",
            "crowded",
            "start",
            "substring(data, start + 1, length) AS data",
        )
    )

    def find_group_spans(group: pa.Table) -> pa.Table:
        return _spans_in_group(group, window)

    bucketed = segments.filter("NOT crowded").withColumn(
        "anchor", pmod("anchor", ceil((n_to_sort or 1) / group_size))
    )
    spans = bucketed.drop("crowded").groupBy("anchor")
    spans = staging.save(
        spans.applyInArrow(
            find_group_spans, "id bigint, digest bigint, start int, end int"
        )
    )
    if not n_oversized:
        return spans
    oversized = segments.filter("crowded")
    return spans.union(
        _oversized_group_spans(
            oversized, window, ceil(places / _NARROWING), max_group_size, staging
        )
    )


def _oversized_group_spans(
    segments: DataFrame, window: int, places: int, max_group_size: int, staging: Staging
) -> DataFrame:
    """Recurse on the distinct segments as a separate corpus, then map the spans back to the source texts."""
    key_exprs = ("xxhash64(length(data), data)", "xxhash64(data)")
    distinct = segments.groupBy("data").agg(
        expr("count(*) > 1 OR any(copied) AS copied")
    )
    distinct = staging.save(
        distinct.selectExpr(
            f"{key_exprs[0]} AS id", f"{key_exprs[1]} AS digest", "data", "copied"
        )
    )
    full_spans = distinct.filter("copied").selectExpr(
        *_TEXT_KEY, "0 AS start", "length(data) AS end"
    )
    inner_spans = full_spans.union(
        _repeated_spans(distinct, window, places, max_group_size, staging)
    )
    inner_spans = staging.save(
        inner_spans.toDF("inner_id", "inner_digest", "inner_start", "inner_end")
    )
    sources = segments.selectExpr(
        *_TEXT_KEY,
        "start",
        f"{key_exprs[0]} AS inner_id",
        f"{key_exprs[1]} AS inner_digest",
    )
    return sources.join(inner_spans, ["inner_id", "inner_digest"]).selectExpr(
        *_TEXT_KEY, "start + inner_start AS start", "start + inner_end AS end"
    )


def _list_segments(
    window: int, places: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch, "data"):
            anchors, starts, lengths = zip(
                *(
                    _split_segments(data, window, places)
                    for data in rows["data"].to_pylist()
                )
            )
            row_indices = np.repeat(np.arange(len(rows)), [*map(len, starts)])
            yield pa.record_batch(
                {name: rows[name].take(row_indices) for name in (*_TEXT_KEY, "copied")}
                | {
                    "anchor": np.concatenate(anchors).view(np.int64),
                    "start": np.concatenate(starts, dtype=np.int32),
                    "length": np.concatenate(lengths, dtype=np.int32),
                }
            )


def _split_segments(
    data: bytes, window: int, places: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition the windows into segments of at most ``places`` each and return their anchor hashes, starts and lengths.

    An anchor starts at the position with the minimum digit hash among its window's first ``places``, leftmost on ties.
    """
    n_windows = len(data) - window + 1
    anchor_length = window - places + 1
    leading_digits = _radix_digits(data)[: len(data) - anchor_length + 1] >> np.uint64(
        8 * max(0, _DIGIT_BYTES - anchor_length)
    )
    anchor_starts = window_minima(leading_digits * _HASH_MULTIPLIER, places)
    starts = np.flatnonzero(run_start_mask(anchor_starts))
    anchors = np.array(
        [
            xxh3_64_intdigest(data[pos : pos + anchor_length])
            for pos in anchor_starts[starts].tolist()
        ],
        np.uint64,
    )
    if not (keep_mask := run_start_mask(anchors)).all():
        # In periodic text the same anchor recurs at successive positions. Two segments are enough to detect the repeat.
        keep_mask[1:] |= keep_mask[:-1].copy()
        anchors, starts = anchors[keep_mask], starts[keep_mask]
        n_parts = -(-np.diff(starts, append=n_windows) // places)
        anchors, starts = np.repeat(anchors, n_parts), np.repeat(
            starts, n_parts
        ) + places * concat_ranges(0 * n_parts, n_parts)
    return anchors, starts, np.append(starts[1:], n_windows) - starts + window - 1


def _radix_digits(data: bytes) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(
        len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,)
    ).astype(np.uint64)


def _spans_in_group(segments: pa.Table, window: int) -> pa.Table:
    """Sort the suffixes of the distinct segments and return each segment's runs of duplicate windows as spans."""
    encoded = segments["data"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_copied = segments["copied"].to_numpy()
    data, offsets = concat_bytes(encoded.dictionary.to_pylist())
    segment_starts = offsets[:-1]
    n_windows = np.diff(offsets) - window + 1

    suffixes, is_group_start = sort_suffixes(
        data.tobytes(), concat_ranges(segment_starts, n_windows), window
    )
    weights = np.repeat(np.bincount(codes, 1 + is_copied), np.diff(offsets))
    group_ids = np.cumsum(is_group_start) - 1
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.bincount(group_ids, weights[suffixes])[group_ids] > 1

    rows = np.flatnonzero(~is_copied)
    positions = concat_ranges(segment_starts[codes[rows]], n_windows[codes[rows]])
    rows = np.repeat(rows, n_windows[codes[rows]])[is_repeated[positions]]
    positions = positions[is_repeated[positions]]
    run_starts = np.flatnonzero(
        run_start_mask(rows) | run_start_mask(positions - np.arange(len(positions)))
    )
    starts = (
        segments["start"].to_numpy()[rows[run_starts]]
        + positions[run_starts]
        - segment_starts[codes[rows[run_starts]]]
    )
    ends = starts + np.diff(run_starts, append=len(rows)) + window - 1
    key_columns = {name: segments[name].take(rows[run_starts]) for name in _TEXT_KEY}
    return pa.table(
        key_columns | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def sort_suffixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` bytes, and a mask marking where each equal group starts.

    Each pass reads the next digit of the suffixes that are still tied and re-sorts the groups in which it differs.
    """
    digits = _radix_digits(data)
    suffixes = suffixes.copy()
    is_group_start = np.arange(len(suffixes)) == 0
    tied = np.arange(len(suffixes))
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[suffixes[tied] + offset] >> np.uint64(
            8 * max(0, offset + _DIGIT_BYTES - depth)
        )
        is_boundary = is_group_start[tied]
        if not (digit_changed := run_start_mask(digit) & ~is_boundary).any():
            continue
        group_ids = np.cumsum(is_boundary)
        to_sort = np.flatnonzero(
            np.isin(group_ids, group_ids[digit_changed], kind="table")
        )
        order = (
            to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            if offset
            else np.argsort(digit)
        )
        suffixes[tied[to_sort]] = suffixes[tied[order]]
        is_boundary[to_sort] |= run_start_mask(digit[order])
        is_group_start[tied] = is_boundary
        tied = tied[~(is_boundary & np.append(is_boundary[1:], True))]
    return suffixes, is_group_start


def _remove_spans(data: bytes, spans: pa.StructArray) -> dict:
    """Merge overlapping or adjacent sorted spans and remove them from the text."""
    starts, max_ends = spans.field("start").to_numpy(), np.maximum.accumulate(
        spans.field("end").to_numpy()
    )
    has_gap = starts[1:] > max_ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        max_ends[np.append(has_gap, True)].tolist(),
    )
    remaining_bytes = b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )
    return {"spans": list(zip(starts, ends)), "kept": remaining_bytes}
