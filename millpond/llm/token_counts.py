"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Adjacent chunks are stitched at a token that both encodings have at the same offset, away from the chunk edges:

- A BPE encoding is the only sequence in which every adjacent token pair re-encodes to itself. Each adjacent pair in
  the stitched sequence comes from one of the chunks, so any common token is a stable boundary.
- Other models encode word by word from left to right, so a common token that starts a word is a stable boundary.

If a chunk boundary has no such token, only the two adjacent chunks are re-encoded, with a wider overlap. Once the
overlap would exceed half the chunk size, the two chunks are merged instead.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from millpond.llm.arrays import slice_by_bytes
from millpond.llm.staging import Staging
from millpond.llm.word_encoder import load_tokenizer

# Tokens this close to a chunk edge may be artefacts: a prefix space, a truncated special token or a lost accent.
_GUARD_CHARS = 8
_WIDENING = 8
_ENCODE_BATCH_BYTES = 256 << 10

# A chunk's character range and its overlap on either side. The overlap is zero at the start and end of the text.
_EXTENT = dict.fromkeys(("start", "end", "before", "after"), pa.int64())
_CHUNKS = pa.schema({"digest": pa.binary(), **_EXTENT, "text": pa.string()})
_BOUNDARIES = pa.map_(pa.int64(), pa.int64())
_CHUNK_SUMMARY_FIELDS = {
    "n_tokens": pa.int64(),
    "head": _BOUNDARIES,
    "tail": _BOUNDARIES,
}
_ENCODED = pa.schema({"digest": pa.binary(), **_EXTENT, **_CHUNK_SUMMARY_FIELDS})


class _PieceEncoder:
    guard = _GUARD_CHARS

    def __init__(self, model: bytes, is_bpe: bool):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._is_bpe = is_bpe

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def tokens(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], Callable[[int], bool]]:
        encoded = self._processor.encode_as_offset_mapping(text)
        pieces = encoded["pieces"]

        def is_stable(index: int) -> bool:
            return self._is_bpe or (
                pieces[index].startswith("▁") and not pieces[index - 1].endswith("▁")
            )

        return encoded["ids"], encoded["offsets"], is_stable


class _JsonEncoder:
    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.guard = _GUARD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def counts(self, texts: list[str]) -> list[int]:
        return [
            len(encoded)
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def tokens(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], Callable[[int], bool]]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        return (
            encoded.ids,
            encoded.offsets,
            lambda index: word_ids[index] != word_ids[index - 1],
        )


_EncoderFactory = Callable[[], _PieceEncoder | _JsonEncoder]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    staging: Staging,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row, excluding BOS and EOS tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a tokenizers ``.json``, shipped to executors with the job. Texts
    longer than ``chunk_chars`` are chunked, with each chunk extending ``overlap_chars`` into its neighbours. Only these
    texts are shuffled, and duplicates among them are encoded once.

    Each row is counted independently, even if its id is null or duplicated. A null text is treated as empty and has no
    tokens. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    open_encoder = _make_encoder_factory(tokenizer_file)
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(coalesce(text, '') AS binary) AS data"
    )
    is_large = F.length("data") > chunk_chars

    small_counts = texts.where(~is_large).mapInArrow(
        partial(_count_unchunked, open_encoder),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    large_texts = texts.where(is_large).withColumn("digest", unhex(sha2("data", 256)))
    large_counts = _count_in_chunks(
        large_texts.select("digest", "data"),
        open_encoder,
        chunk_chars,
        overlap_chars,
        staging,
    )
    large_sizes = large_texts.selectExpr(
        "doc_id", "CAST(length(data) AS bigint) AS n_bytes", "digest"
    )
    return small_counts.selectExpr("*", "1L AS n_chunks").unionByName(
        large_sizes.join(large_counts, "digest").drop("digest")
    )


def _make_encoder_factory(tokenizer_file: str) -> _EncoderFactory:
    content = Path(tokenizer_file).read_bytes()
    if tokenizer_file.endswith(".json"):
        return partial(_JsonEncoder, content)
    return partial(
        _PieceEncoder,
        content,
        ModelProto.FromString(content).trainer_spec.model_type == TrainerSpec.BPE,
    )


def _count_in_chunks(
    texts: DataFrame,
    open_encoder: _EncoderFactory,
    size: int,
    overlap: int,
    staging: Staging,
) -> DataFrame:
    def encode(df: DataFrame) -> DataFrame:
        chunks = df.mapInArrow(
            partial(_split_chunks, size, overlap), from_arrow_schema(_CHUNKS)
        )
        return chunks.distinct().mapInArrow(
            partial(_encode_chunks, open_encoder), from_arrow_schema(_ENCODED)
        )

    aligned_parts, encoded = [], encode(texts)
    while True:
        stitched = staging.save(_stitch_chunks(encoded))
        aligned_parts.append(stitched.where("aligned"))
        if (unaligned := stitched.where("NOT aligned")).isEmpty():
            break
        needs_retry = col("fails_before") | col("fails_after")
        retry_texts = texts.join(
            staging.save(_widen_extents(unaligned.where(needs_retry), size // 2)),
            "digest",
        )
        encoded = encode(retry_texts).union(
            unaligned.where(~needs_retry).select(_ENCODED.names)
        )
    aggregations = F.sum("share").alias("n_tokens"), count("*").alias("n_chunks")
    return staging.save(
        reduce(DataFrame.union, aligned_parts).groupBy("digest").agg(*aggregations)
    )


def _stitch_chunks(encoded: DataFrame) -> DataFrame:
    """Add ``share``: the chunk's token count before the stitch point, minus the next chunk's count before that point.

    A text is ``aligned`` if all its chunks were stitched. Its ``head`` and ``tail`` maps are then unneeded and nulled.
    """
    chunk_window = Window.partitionBy("digest").orderBy("start")
    return (
        encoded.withColumn("next_head", lead("head").over(chunk_window))
        .withColumn(
            "seam",
            expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
        )
        .withColumn(
            "share", expr("IF(after = 0, n_tokens, tail[seam] - next_head[seam])")
        )
        .withColumn("fails_after", isnull("share"))
        .withColumn(
            "fails_before", lag("fails_after", default=False).over(chunk_window)
        )
        .withColumn(
            "aligned", ~bool_or("fails_after").over(Window.partitionBy("digest"))
        )
        .withColumns(
            {side: expr(f"IF(aligned, NULL, {side})") for side in ("head", "tail")}
        )
        .drop("next_head", "seam")
    )


def _widen_extents(chunks: DataFrame, max_overlap: int) -> DataFrame:
    """Return, per ``digest``, the widened or merged ``extents`` that replace the chunks that failed to stitch."""
    widened = chunks.withColumns(
        {
            side: expr(f"IF(fails_{side}, {side} * {_WIDENING}, {side})")
            for side in ("before", "after")
        }
    )
    merge_group = count_if(col("before") <= max_overlap).over(
        Window.partitionBy("digest").orderBy("start")
    )
    extent_expr = "struct(min(start) start, max(end) end, min_by(before, start) before, max_by(after, start) after) extent"
    extents = (
        widened.withColumn("merged", merge_group)
        .groupBy("digest", "merged")
        .agg(expr(extent_expr))
    )
    return extents.groupBy("digest").agg(collect_list("extent").alias("extents"))


def _count_unchunked(
    open_encoder: _EncoderFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = open_encoder()
    for batch in batches:
        for rows in slice_by_bytes(batch, "data", _ENCODE_BATCH_BYTES):
            texts = rows["data"].to_pylist()
            counts = encoder.counts([text.decode(errors="replace") for text in texts])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": [*map(len, texts)],
                    "n_tokens": counts,
                }
            )


def _split_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the chunks listed in each text's ``extents``, or all of its chunks if that column is absent."""
    for batch in batches:
        for rows in slice_by_bytes(batch, "data"):
            chunks = []
            for row in rows.to_pylist():
                text = row["data"].decode(errors="replace")
                extents = (
                    map(dict.values, row["extents"])
                    if "extents" in row
                    else _extents(len(text), size, overlap)
                )
                chunks += [
                    (
                        row["digest"],
                        start,
                        end,
                        before,
                        after,
                        text[start - before : end + after],
                    )
                    for start, end, before, after in extents
                ]
            yield pa.record_batch([*map(list, zip(*chunks))], _CHUNKS)


def _extents(
    length: int, size: int, overlap: int
) -> Iterator[tuple[int, int, int, int]]:
    for start in range(0, length, size):
        yield start, start + size, overlap if start else 0, (
            overlap if start + size < length else 0
        )


def _encode_chunks(
    open_encoder: _EncoderFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = open_encoder()
    for batch in batches:
        chunks = zip(batch["text"], *(batch[name].to_pylist() for name in _EXTENT))
        summaries = [
            _summarise_chunk(encoder, text.as_py(), *extent) for text, *extent in chunks
        ]
        summary_batch = pa.RecordBatch.from_pylist(
            summaries, pa.schema(_CHUNK_SUMMARY_FIELDS)
        )
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, *summary_batch.columns],
            _ENCODED.names,
        )


def _summarise_chunk(
    encoder: _PieceEncoder | _JsonEncoder,
    text: str,
    start: int,
    end: int,
    before: int,
    after: int,
) -> dict:
    """Return the token count and the indices of stable tokens in each overlap, keyed by document offset and token id."""
    ids, spans, is_stable = encoder.tokens(text)
    chunk_offset = start - before

    def index_stable_tokens(boundary: int, overlap: int) -> dict[int, int]:
        radius = overlap - encoder.guard
        low = boundary - chunk_offset - radius
        high = boundary - chunk_offset + radius
        return {
            (chunk_offset + token_start) << 32 | ids[index]: index
            for index, (token_start, token_end) in enumerate(spans)
            if low <= token_start
            and token_end <= high
            and index
            and spans[index - 1][0] < token_start
            and is_stable(index)
        }

    return {
        "n_tokens": len(ids),
        "head": index_stable_tokens(start, before),
        "tail": index_stable_tokens(end, after),
    }
