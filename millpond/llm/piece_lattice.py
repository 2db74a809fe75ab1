"""SentencePiece encoding using a relational lattice, and the corresponding decoding.

A *word* is a span of normalised text whose boundaries no piece crosses. The substrings of each distinct word are joined
to the vocabulary table, the resulting edges are grouped by word, and ``aggregate`` folds them into the Viterbi path.

The fold visits edges by end position, and each may replace the last edge of the best path to that position. A unigram
model accepts the edge if the new path scores higher. BPE scores are merge priorities and cannot be summed, so a BPE
edge is accepted if both its halves are still unmerged when its merge rank is reached. In both cases, backtracking from
the end of the word recovers the path, which matches SentencePiece's output exactly.

Word occurrences are never exploded into rows. Texts are processed in large blocks; each block emits its distinct words,
receives their token ids as a single lexicon, and encodes its texts by lexicon lookup.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, pmod
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64

from millpond.functions.sql import quote_identifier
from millpond.llm.arrays import (
    split_words,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
    with_memory_release,
    slice_by_bytes,
    expand_lexicon_entries,
)
from millpond.llm.piece_model import SPACE_MARK, PieceModel, EncoderSpec
from millpond.llm.staging import Staging

# Input files per salt bucket. A frequent word is encoded once per bucket, so that no single row lists every block.
_FILES_PER_SHARE = 256
# A word's edges are several times larger than its shuffled rows, so scale up the lattice task count by this factor.
_EDGE_GROWTH = 4
# A lattice takes only 1-2 KB, so a task can hold many before falling back to sort-based aggregation.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768"
}
_DECODE_BATCH_SIZE = 64
_IDS = pa.list_(pa.int32())

# SQL for the edge struct (fields in sort order) and for the fold step that prepends an accepted edge to ``best``.
# Single characters are always accepted and skip the step. ``best`` is ordered latest first, so a merge's right half is
# the first edge with the same end, and its left half is the first that ends at the split point with no higher rank.
_BPE_FOLD = (
    "IF(stop > start + 1, struct(stop, rank, stop - start AS width, start, start + joint AS joint, token), NULL)",
    """IF(edge.joint = IF(get(best, 0).stop = edge.stop, best[0].start, edge.stop - 1)
          AND edge.start = coalesce(
              get(filter(best, half -> half.stop = edge.joint AND half.rank <= edge.rank), 0).start, edge.joint - 1),
          concat(array(edge), best), best)""",
)
# Backtrack from the end of the word to collect the best path's tokens. Single ``characters`` fill gaps between edges.
_BACKTRACK_SQL = """
    aggregate({best}, struct(size(characters) AS stop, CAST(array() AS array<bigint>) AS tokens),
        (path, edge) -> IF(edge.stop > path.stop, path, struct(
            edge.start AS stop,
            IF(edge.stop = path.stop, concat(array(edge.token), path.tokens),
               concat(array(edge.token), slice(characters, edge.stop + 1, path.stop - edge.stop), path.tokens)
            ) AS tokens)),
        path -> IF(path.stop = 0, path.tokens, concat(slice(characters, 1, path.stop), path.tokens)))"""
# Each token is packed into one integer, which is cheap to collect: end position in the word * _TOKEN_BASE + id.
_TOKEN_BASE = 2**31
_NO_ID = _TOKEN_BASE - 1


def encode(
    docs: DataFrame,
    model: PieceModel,
    staging: Staging,
    *,
    block_bytes: int = 18 << 20,
    max_word_bytes: int = 256,
) -> DataFrame:
    """Replace each row's ``text`` with its SentencePiece token ``ids``, without BOS or EOS tokens.

    The fold is quadratic in word length, so the rare words longer than ``max_word_bytes`` fall back to the
    SentencePiece library. ``docs`` is scanned twice and should be materialised: a block that differs on the second
    scan has no matching lexicon and also falls back to SentencePiece.

    Null or empty text yields no ids. Out-of-vocabulary characters become byte tokens. Ties between unigram paths are
    broken by the longest last piece. Other columns are passed through unchanged, including nulls and duplicates, except
    for an existing ``ids`` column. Empty input returns an empty result.
    """
    passthrough = docs.drop("text", "ids")
    texts = docs.select(
        *map(quote_identifier, passthrough.columns),
        expr("binary(make_valid_utf8(coalesce(text, ''))) AS text"),
    )
    blocks = partial(_iter_blocks, block_bytes)

    block_words = texts.mapInArrow(
        partial(_list_words, model.spelling, blocks, max_word_bytes),
        "block bigint, entry int, word string",
    )
    n_salt_buckets = max(1, ceil(len(docs.inputFiles()) / _FILES_PER_SHARE))
    block_words = block_words.withColumn(
        "share", pmod("block", n_salt_buckets).cast("int")
    )
    word_groups = staging.spread(
        block_words, "word", "share", finer=_EDGE_GROWTH
    ).groupBy("word", "share")
    encoded = best_paths(
        word_groups.agg(expr("collect_list(struct(block, entry)) AS uses")), model
    )
    id_type = np.dtype(">u2" if len(model.spelling.surfaces) <= 1 << 16 else ">u4")
    id_bytes_sql = f"unhex(array_join(transform(ids, id -> lpad(hex(id), {2 * id_type.itemsize}, '0')), '')) AS ids"
    entries_by_block = (
        encoded.selectExpr("uses", id_bytes_sql)
        .selectExpr("inline(uses)", "ids")
        .groupBy("block")
    )
    lexicons = entries_by_block.agg(expr("collect_list(struct(entry, ids)) AS lexicon"))

    # Compress blocks and lexicons before the shuffle, to less than half the size of shuffling their rows.
    with staging.configured(_HASH_AGGREGATE_CONF):
        lexicons = staging.save(
            lexicons.mapInArrow(
                partial(_pack_lexicons, id_type), "block bigint, lexicon binary"
            )
        )
    packed = texts.mapInArrow(
        partial(_pack_blocks, blocks), "block bigint, rows binary"
    )
    schema = StructType(list(passthrough.schema)).add("ids", ArrayType(IntegerType()))
    return packed.join(lexicons.hint("merge"), "block", "left").mapInArrow(
        partial(_encode_blocks, model.spelling), schema
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control tokens and null or out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD. A round trip
    returns the normalised text, except that SentencePiece treats its own whitespace marker as a space.
    """
    surfaces = model.spelling.surfaces
    prefix = model.spelling.prefix

    @arrow_udf("string")
    def decode_udf(batch: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch[start : start + _DECODE_BATCH_SIZE]
            flat_ids = chunk.flatten().fill_null(-1).to_numpy()
            offsets = chunk.offsets.to_numpy()
            pieces = surfaces.take(
                pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
            ).fill_null(b"")
            joined = pc.binary_join(
                to_list_array(pieces, offsets - offsets[0]), b""
            ).to_pylist()
            texts += [
                text.removeprefix(prefix).decode(errors="replace") for text in joined
            ]
        return pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(False))

    return decode_udf(ids)


def best_paths(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``uses`` and the best path's token ``ids`` for each distinct ``word`` and ``share``.

    If the input is partitioned by those two columns, the lattice is built and folded without a shuffle. The piece table
    is broadcast, as it is only as large as the vocabulary.
    """
    substrings = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(0, stop - {model.longest_piece}), stop - 1)) AS start",
        )
        .withColumn("piece", expr("substring(word, start + 1, stop - start)"))
    )
    pieces = broadcast(words.sparkSession.createDataFrame(model.pieces))
    edges = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR stop = start + 1"
    )
    edges = edges.selectExpr(
        "*", f"stop * {_TOKEN_BASE} + coalesce(id, {_NO_ID}) AS token"
    )

    edge_sql, step_sql = (
        _BPE_FOLD if model.is_bpe else _unigram_fold(model.unknown_score)
    )
    lattices = edges.groupBy("word", "share").agg(
        expr(f"sort_array(collect_list({edge_sql})) AS edges"),
        expr(
            "sort_array(collect_list(IF(stop = start + 1, token, NULL))) AS characters"
        ),
        expr("first(IF(stop = 1, uses, NULL), true) AS uses"),
    )
    path_sql = _BACKTRACK_SQL.format(
        best=f"aggregate(edges, slice(edges, 1, 0), (best, edge) -> {step_sql})"
    )
    char_sql = f"binary(substring(word, token DIV {_TOKEN_BASE}, 1))"
    byte_ids_sql = f"""transform(sequence(1, length({char_sql})),
                       at -> {model.first_byte_id} + int(conv(hex(substring({char_sql}, at, 1)), 16, 10)))"""
    token_ids_sql = f"IF(token % {_TOKEN_BASE} = {_NO_ID}, {byte_ids_sql}, array(int(token % {_TOKEN_BASE})))"
    return lattices.selectExpr(
        "uses", f"flatten(transform({path_sql}, token -> {token_ids_sql})) AS ids"
    )


def _unigram_fold(unknown_score: float) -> tuple[str, str]:
    """Build the unigram version of :data:`_BPE_FOLD`. All edges are candidates, and ``best`` stores path scores."""
    score_sql = "edge.score + coalesce(get(filter(best, before -> before.stop = edge.start), 0).score, 0)"
    scored_edge_sql = f"struct(edge.stop AS stop, edge.start AS start, edge.token AS token, {score_sql} AS score)"
    no_improvement_sql = (
        f"get(best, 0).stop = edge.stop AND get(best, 0).score >= {score_sql}"
    )
    edge_sql = f"struct(stop, start, token, coalesce(score, {unknown_score}D) AS score)"
    return (
        edge_sql,
        f"IF({no_improvement_sql}, best, concat(array({scored_edge_sql}), best))",
    )


def _iter_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Split a partition into blocks of about ``size`` bytes, keyed by a running hash of the partition id and texts."""
    hasher = xxh3_64(seed=TaskContext.get().partitionId())
    chunks = []
    buffered_bytes = 0
    for batch in batches:
        for chunk in slice_by_bytes(batch, "text", min(size, 1 << 20)):
            if buffered_bytes >= size:
                yield hasher.intdigest() >> 1, chunks
                chunks, buffered_bytes = [], 0
            for values in concat_bytes(chunk["text"].to_pylist()):
                hasher.update(values)
                buffered_bytes += values.nbytes
            chunks.append(chunk)
    if chunks:
        yield hasher.intdigest() >> 1, chunks


def _split_block_words(
    spelling: EncoderSpec, chunks: list[pa.RecordBatch]
) -> tuple[pa.BinaryArray, list[pa.ListArray]]:
    """Dictionary-encode a block's words, returning the distinct words and, per chunk, each text's word indices."""
    if spelling.keeps_text:
        normalise = partial(add, spelling.prefix)
    else:
        normalise = SentencePieceProcessor(model_proto=spelling.model).normalize
    dict_arrays, offsets, space_marker = [], [], SPACE_MARK.encode()
    for chunk in chunks:
        texts = [
            normalise(text).replace(space_marker, b" ") if text else text
            for text in chunk["text"].to_pylist()
        ]
        words = split_words(*concat_bytes(texts), spelling.cuts)
        dict_arrays.append(words.values.dictionary_encode())
        offsets.append(words.offsets.to_numpy())
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    return dict_arrays[0].dictionary, [
        to_list_array(words.indices, starts)
        for words, starts in zip(dict_arrays, offsets)
    ]


@with_memory_release
def _list_words(
    spelling: EncoderSpec,
    blocks: partial,
    max_word_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_key, chunks in blocks(batches):
        words, _ = _split_block_words(spelling, chunks)
        word_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= max_word_bytes
        ).astype(np.int32)
        short_words = words.take(word_indices).cast(pa.string())
        yield pa.record_batch(
            {
                "block": np.full(len(word_indices), block_key),
                "entry": word_indices,
                "word": short_words,
            }
        )


@with_memory_release
def _pack_blocks(
    blocks: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_key, chunks in blocks(batches):
        yield pa.record_batch(
            {"block": [block_key], "rows": [_serialise_batches(chunks)]}
        )


@with_memory_release
def _pack_lexicons(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each lexicon as token ids ordered by entry index, with null for words omitted from the lattice."""
    for batch in batches:
        for block_key, lexicon in zip(batch["block"].to_pylist(), batch["lexicon"]):
            entries, id_bytes = lexicon.values.flatten()
            id_buffer = pc.binary_join(
                to_list_array(id_bytes, np.array([0, len(id_bytes)])), b""
            )[0].as_buffer()
            offsets = (
                lengths_to_offsets(pc.binary_length(id_bytes).to_numpy())
                // id_type.itemsize
            )
            ids = to_list_array(
                np.frombuffer(id_buffer, id_type).astype(np.int32), offsets
            )
            ordered = pa.record_batch(
                {
                    "ids": ids.take(
                        pc.index_in(np.arange(pc.max(entries).as_py() + 1), entries)
                    )
                }
            )
            yield pa.record_batch(
                {"block": [block_key], "lexicon": [_serialise_batches([ordered])]}
            )


def _serialise_batches(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batches(payload: pa.BinaryScalar) -> list[pa.RecordBatch]:
    return list(
        pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
    )


@with_memory_release
def _encode_blocks(
    spelling: EncoderSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_rows, packed_lexicon in zip(batch["rows"], batch["lexicon"]):
            chunks = _deserialise_batches(packed_rows)
            words, indices_by_chunk = _split_block_words(spelling, chunks)
            lexicon = _fill_missing_ids(
                spelling,
                words,
                (
                    _deserialise_batches(packed_lexicon)[0]["ids"]
                    if packed_lexicon.is_valid
                    else pa.nulls(0, _IDS)
                ),
            )
            for chunk, word_indices in zip(chunks, indices_by_chunk):
                ids = expand_lexicon_entries(
                    lexicon, word_indices.values, word_indices.offsets
                )
                yield chunk.drop_columns("text").append_column("ids", ids)
            pa.default_memory_pool().release_unused()


def _fill_missing_ids(
    spelling: EncoderSpec, words: pa.BinaryArray, lattice_ids: pa.ListArray
) -> pa.ListArray:
    """Return token ids for each word in a block, falling back to SentencePiece where the lattice has no result."""
    lexicon = pa.concat_arrays(
        [lattice_ids.cast(_IDS), pa.nulls(len(words) - len(lattice_ids), _IDS)]
    )
    if not lexicon.null_count:
        return lexicon
    processor = SentencePieceProcessor(model_proto=spelling.verbatim_model)
    is_missing = lexicon.is_null()
    fallback_ids = pa.array(
        processor.encode(words.filter(is_missing).to_pylist(), num_threads=1), _IDS
    )
    indices = np.arange(len(words))
    indices[is_missing.to_numpy(False)] = len(words) + np.arange(len(fallback_ids))
    return pa.concat_arrays([lexicon, fallback_ids]).take(indices)
