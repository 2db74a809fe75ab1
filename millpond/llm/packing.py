"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

The bin-packing plan is computed for the whole corpus from a histogram of piece lengths, which has at most ``capacity``
rows. Spark then ranks the pieces within each length, and a piece's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from millpond.functions.sql import quote_identifier
from millpond.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    with_memory_release,
    slice_by_bytes,
)
from millpond.llm.bin_plan import BinGroup, plan_bins
from millpond.llm.staging import Staging
from millpond.llm.word_encoder import WordEncoder

_ID_TYPE = np.dtype("<u4")
_ENCODE_BATCH_BYTES = 1 << 20
_SLOTS = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "each", "first_sequence", "base"),
        pa.int64(),
    )
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    ``tokenizer_file`` is a tokenizers ``.json`` file, shipped to executors with the job. No shuffle is required.

    Null or empty text yields one piece containing only ``end_id``. Every row is treated as a document, even if its id
    is null or duplicated. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS data"
    )
    return texts.mapInArrow(
        partial(
            _encode_and_split_batches,
            Path(tokenizer_file).read_bytes(),
            capacity,
            end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame,
    staging: Staging,
    *,
    capacity: int = 4096,
    ranked_at_once: int = 100_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Each length is ranked in slices of up to ``ranked_at_once``.

    Ties in length are broken by the ids, and duplicate rows each get their own slot. Other columns are passed
    through unless their names collide with an added column. Empty input returns an empty result.
    """
    passthrough_cols = [
        quote_identifier(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    staged_pieces = staging.save(
        pieces.select(
            col("length").cast("bigint"), struct(*passthrough_cols).alias("own")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(staged_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = staging.save(
        staging.spark.createDataFrame(
            _build_slots(plan_bins(counts, capacity))
        ).coalesce(1)
    )

    ranked = _rank_within_length(
        staged_pieces, staging.group_size(sum(counts.values()), ranked_at_once), staging
    )
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "own.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "base + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _rank_within_length(
    pieces: DataFrame, slice_size: int, staging: Staging
) -> DataFrame:
    keyed = pieces.withColumn("key", xxhash64("own.doc_id", "own.piece"))
    sliced = staging.sliced(keyed, ["length"], "key", slice_size)
    preceding = (
        Window.partitionBy("length")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_counts = sliced.filter("n_slices > 1").groupBy("length", "slice").count()
    rank_offsets = staging.save(
        slice_counts.select(
            "length", "slice", F.sum("count").over(preceding).alias("skipped")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("own.doc_id", "own.piece")
    )
    numbered = sliced.withColumn("number", row_number).join(
        rank_offsets, ["length", "slice"], "left"
    )
    return numbered.selectExpr(
        "length", "own", "coalesce(skipped, 0) + number - 1 AS rank"
    )


def _build_slots(plan: list[BinGroup]) -> pa.Table:
    """Map each length and rank range to its pieces per sequence (``each``), first sequence id and base offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, per_bin in bin_group.contents:
            end_rank = next_rank[length] + bin_group.number * per_bin
            slots.append(
                dict(
                    zip(
                        _SLOTS.names,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            per_bin,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] = end_rank
            offset += per_bin * length
        sequence_id += bin_group.number
    return pa.Table.from_pylist(slots, _SLOTS)


@with_memory_release
def _encode_and_split_batches(
    definition: bytes, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or WordEncoder(definition)
        for chunk in slice_by_bytes(batch, "data", _ENCODE_BATCH_BYTES):
            encoded = encoder.encode(chunk["data"].to_pylist())
            n_ids = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(n_ids), end_id
            ).astype(_ID_TYPE, copy=False)
            n_pieces = n_ids // capacity + 1
            doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = concat_ranges(0 * n_pieces, n_pieces)
            lengths = np.minimum(capacity, n_ids[doc_idx] + 1 - piece_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(lengths) * _ID_TYPE.itemsize
                    ),
                }
            )
