"""Prefilter a large table by a batch's ``_id`` values before joining the two.

Spark only broadcasts a batch whose estimated size is a few megabytes; above that it shuffles the whole table.
Filters are chosen by ``count``, the number of rows in ``wanted``. They allow false positives but no false negatives,
so the subsequent join still determines the result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millpond.functions.sql import is_in
from millpond.operators.frames import coalesce_if_small

type Filter = Callable[[DataFrame], DataFrame]

MAX_PUSHDOWN_IDS = 1_000
# The Bloom filter uses one byte per id regardless of id length, so this also limits the broadcast size.
MAX_BLOOM_FILTER_IDS = 5_000_000
# Below this size, shuffling the table's keys is cheaper than counting the batch.
MIN_ROWS_TO_PREFILTER = 1_000_000

# Each id sets four bits in one 64-bit word, giving a false positive rate of about 1 in 30.
_IDS_PER_WORD = 8
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(_id), {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)


def build_pushdown_filter(wanted: DataFrame, count: int) -> Filter:
    """Push a small id list down to the scan, skipping most of a table sorted or indexed by id; otherwise use a Bloom filter."""
    if count > MAX_PUSHDOWN_IDS:
        return build_bloom_filter(wanted, count)
    condition = is_in(
        "_id", (record_id for (record_id,) in wanted.select("_id").collect())
    )
    return lambda table: table.filter(condition)


def build_bloom_filter(wanted: DataFrame, count: int) -> Filter:
    """Build a Bloom filter on the ids in ``wanted`` that drops non-matching rows in the scan tasks."""
    return (
        no_op_filter
        if count > MAX_BLOOM_FILTER_IDS
        else _bloom_join(wanted, count, "left_semi")
    )


def build_inverse_bloom_filter(wanted: DataFrame, count: int) -> Filter:
    """Build the complement of :func:`build_bloom_filter`. Its rows cannot match, so an outer join need not shuffle them."""
    return (
        (lambda table: table.limit(0))
        if count > MAX_BLOOM_FILTER_IDS
        else _bloom_join(wanted, count, "left_anti")
    )


def no_op_filter(table: DataFrame) -> DataFrame:
    """Return the table unchanged. Used when a batch is too large, or too little is known about it, to prefilter."""
    return table


def _bloom_join(wanted: DataFrame, count: int, how: str) -> Filter:
    word_index = f"pmod(shiftright(xxhash64(_id), 24), {count // _IDS_PER_WORD + 1})"
    ids_by_word = coalesce_if_small(wanted, count).groupBy(
        expr(f"{word_index} AS _id_word")
    )
    bloom = broadcast(ids_by_word.agg(expr(f"bit_or({_BLOOM_BIT_MASK}) AS _id_bits")))
    return lambda table: table.join(
        bloom,
        expr(f"{word_index} = _id_word AND (({_BLOOM_BIT_MASK}) & ~_id_bits) = 0"),
        how,
    )
