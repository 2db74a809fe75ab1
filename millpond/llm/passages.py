"""Remove passages that have an exact or near duplicate in an earlier document.

1. Match each document to earlier ones on shared seeds (see :mod:`millpond.llm.seeding`).
2. Chain the seed matches of each document pair.
3. Join each chain's source excerpt to the later document and align the two word by word.
4. Search the remaining text exhaustively (see :mod:`millpond.llm.sweeping`).
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    explode_outer,
    expr,
    inline_outer,
    length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from millpond.functions.sql import quote_identifier
from millpond.llm.arrays import to_python_lists, with_memory_release
from millpond.llm.chaining import aligned_passages, chain
from millpond.llm.seeding import (
    PassageSearchConfig,
    build_key_filter,
    find_matches,
    prefilter_texts,
)
from millpond.llm.staging import Staging
from millpond.llm.sweeping import find_remaining_passages, join_batch_predicates
from millpond.operators.frames import union_all
from millpond.operators.narrowing import build_inverse_bloom_filter

_WORD = re.compile(rb"(\S+)")
_EXCERPT_BATCH_BYTES = 1 << 20

_POSITIONS = pa.list_(pa.int32())
_CHAIN = pa.struct({"ours": _POSITIONS, "theirs": _POSITIONS})
_EXCERPTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "ours": _POSITIONS,
        "theirs": _POSITIONS,
        "words": pa.binary(),
    }
)
_PASSAGE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "identity": pa.float64(),
    }
)
_CLEANED = pa.struct(
    {"text": pa.binary(), "n_removed": pa.int64(), "passages": pa.list_(_PASSAGE)}
)


def remove_passages(
    docs: DataFrame,
    staging: Staging,
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Return every row, removing passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``n_removed`` (a word count) and ``passages``, each with ``start`` and ``end`` word offsets, ``source_id`` and
    ``identity``. Words are delimited by ASCII whitespace. Whitespace around a passage is preserved, as are duplicates
    within a single document.

    Every run of ``min_words`` words that exactly matches an earlier document is removed, as is every near-duplicate
    passage from any earlier document. A near duplicate begins and ends with ``edge_words`` unedited words, meets
    ``min_identity`` overall and in its first and last ``min_words`` words, and ends at a cluster of a dozen edits.

    Null text stays null. Rows with a null id are neither modified nor used as sources. Rows with the same id are never
    sources for each other, and each is aligned using its own text. Other columns are passed through unless their names
    collide with an added column. Empty input returns an empty result.
    """
    other_cols = [
        quote_identifier(name)
        for name in docs.columns
        if name.lower() not in ("doc_id", "text", "n_removed", "passages")
    ]
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("binary(text) AS data"),
        struct(*other_cols).alias("others"),
    )
    valid_texts = texts.where("doc_id IS NOT NULL AND data IS NOT NULL").drop("others")

    @arrow_udf(from_arrow_type(pa.list_(_PASSAGE)))
    def verify_udf(data: pa.Array, excerpt_lists: pa.Array) -> pa.Array:
        source_ids, doc_positions, source_positions, words = (
            excerpt_lists.flatten().flatten()
        )
        excerpts = zip(
            source_ids.to_numpy().tolist(),
            to_python_lists(doc_positions),
            to_python_lists(source_positions),
            words.to_numpy(False),
        )
        rows = zip(data.to_numpy(False), excerpt_lists.value_lengths().to_numpy())
        passages = [
            _verify_passages(text, islice(excerpts, count), search)
            for text, count in rows
        ]
        return pa.array(passages, pa.list_(_PASSAGE))

    @arrow_udf(from_arrow_type(_CLEANED))
    def strip_udf(data: pa.Array, passage_lists: pa.Array) -> pa.Array:
        passages = zip(
            *(
                values.to_numpy().tolist()
                for values in passage_lists.flatten().flatten()
            )
        )
        rows = zip(
            data.to_numpy(False), passage_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pa.array(
            [
                _strip_passages(text, islice(passages, count)) if count else None
                for text, count in rows
            ],
            _CLEANED,
        )

    join_keys = ["doc_id", "digest"]
    digest = xxhash64("data")
    with Staging(staging.spark) as chain_staging:
        with Staging(staging.spark) as seed_staging:
            chains = chain_staging.save(
                _build_chains(find_matches(valid_texts, search, seed_staging), search)
            )
        excerpts = chain_staging.save(
            _attach_excerpts(chains, valid_texts, search, chain_staging)
        )
        excerpts_agg = expr(
            "collect_list(struct(source_id, ours, theirs, words)) AS excerpts"
        )
        valid_texts, batch_results = valid_texts.withColumn("digest", digest), []
        for predicate in join_batch_predicates(valid_texts, excerpts, length("words")):
            candidates = valid_texts.where(predicate).join(
                excerpts.where(predicate).groupBy("doc_id").agg(excerpts_agg), "doc_id"
            )
            verified = candidates.select(
                *join_keys, inline_outer(verify_udf("data", "excerpts"))
            )
            batch_results.append(staging.save(verified.where("start IS NOT NULL")))
    chained_passages = union_all(batch_results)
    all_passages = chained_passages.unionByName(
        find_remaining_passages(valid_texts, chained_passages, search, staging)
    )
    passages_by_text = all_passages.groupBy(*join_keys).agg(
        collect_list(struct(*_PASSAGE.names)).alias("found")
    )

    joined = (
        prefilter_texts(texts, all_passages)
        .withColumn("digest", digest)
        .join(passages_by_text, join_keys, "left")
    )
    joined = joined.unionByName(
        build_key_filter(all_passages, "doc_id", build_inverse_bloom_filter)(texts),
        allowMissingColumns=True,
    )
    # Wrap the UDF in a generator so that predicate pushdown cannot duplicate it into a downstream filter on its result.
    cleaned = explode_outer(
        array(strip_udf(expr("IF(found IS NULL, NULL, data)"), "found"))
    ).alias("cleaned")
    return joined.select("doc_id", "data", "others", cleaned).selectExpr(
        "doc_id",
        "string(coalesce(cleaned.text, data)) AS text",
        "others.*",
        "coalesce(cleaned.n_removed, 0) AS n_removed",
        "coalesce(cleaned.passages, array()) AS passages",
    )


def _build_chains(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    @arrow_udf(from_arrow_type(pa.list_(_CHAIN)))
    def chain_udf(match_lists: pa.Array) -> pa.Array:
        anchors = zip(
            *(
                positions.to_numpy().tolist()
                for positions in match_lists.flatten().flatten()
            )
        )
        chains_by_pair = (
            chain([*islice(anchors, count)], search.max_gap)
            for count in match_lists.value_lengths().to_numpy()
        )
        return pa.array(
            [[tuple(zip(*links)) for links in chains] for chains in chains_by_pair],
            pa.list_(_CHAIN),
        )

    doc_pairs = matches.groupBy("doc_id", "source_id").agg(
        expr("collect_set(struct(ours, theirs)) AS matches")
    )
    return doc_pairs.select("doc_id", "source_id", inline_outer(chain_udf("matches")))


def _attach_excerpts(
    chains: DataFrame, texts: DataFrame, search: PassageSearchConfig, staging: Staging
) -> DataFrame:
    """Add the source excerpt around each chain as ``words``, and make ``theirs`` relative to the excerpt's start."""
    groups = staging.sliced(chains, ["source_id"], "doc_id", search.group_rows).groupBy(
        "source_id", "slice"
    )
    requests = staging.save(
        groups.agg(expr("collect_list(struct(doc_id, ours, theirs)) AS chains")).drop(
            "slice"
        )
    )
    sources = texts.toDF("source_id", "data").join(requests, "source_id")
    return sources.mapInArrow(
        partial(_extract_excerpts, search), from_arrow_schema(_EXCERPTS)
    )


@with_memory_release
def _extract_excerpts(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    excerpts, buffered_bytes = [], 0
    for batch in batches:
        doc_ids, doc_position_lists, source_position_lists = (
            batch["chains"].flatten().flatten()
        )
        chains = zip(
            doc_ids.to_numpy().tolist(),
            to_python_lists(doc_position_lists),
            to_python_lists(source_position_lists),
        )
        counts = batch["chains"].value_lengths().to_numpy()
        for source_id, data, count in zip(
            batch["source_id"].to_pylist(), batch["data"].to_numpy(False), counts
        ):
            words = data.split()
            for doc_id, doc_positions, source_positions in islice(chains, count):
                start = max(0, source_positions[0] - search.reach)
                excerpt = b" ".join(
                    words[
                        start : source_positions[-1] + search.seed_words + search.reach
                    ]
                )
                excerpts.append(
                    (
                        doc_id,
                        source_id,
                        doc_positions,
                        [pos - start for pos in source_positions],
                        excerpt,
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + len(excerpt)
                ) >= _EXCERPT_BATCH_BYTES:
                    yield pa.record_batch([*map(list, zip(*excerpts))], _EXCERPTS)
                    excerpts, buffered_bytes = [], 0
    if excerpts:
        yield pa.record_batch([*map(list, zip(*excerpts))], _EXCERPTS)


def _verify_passages(
    data: bytes, excerpts: Iterable[tuple], search: PassageSearchConfig
) -> list[tuple]:
    """Align a text with its source excerpts and return the passages that meet the length and identity thresholds."""
    words = data.split()
    thresholds = (search.min_words, search.min_identity)
    return _drop_nested_passages(
        (start, end, source_id, identity)
        for source_id, doc_positions, source_positions, excerpt in excerpts
        for start, end, identity in aligned_passages(
            words,
            excerpt.split(),
            list(zip(doc_positions, source_positions)),
            *thresholds,
        )
    )


def _drop_nested_passages(candidates: Iterable[tuple]) -> list[tuple]:
    """Sort passages by position and drop any that are contained in another."""
    passages = []
    for passage in sorted(
        candidates, key=lambda passage: (passage[0], -passage[1], *passage[2:])
    ):
        if not passages or passage[1] > passages[-1][1]:
            passages.append(passage)
    return passages


def _strip_passages(data: bytes, duplicates: Iterable[tuple]) -> dict:
    """Remove passages from a text and return the remaining text, the removed word count and the removed passages."""
    # Word i is at index 2i + 1; even indices hold the surrounding whitespace.
    parts = _WORD.split(data)
    passages = _drop_nested_passages(duplicates)
    n_removed = 0
    prev_end = 0
    for start, end, *_ in passages:
        parts[2 * start + 1 : 2 * end] = [b""] * (2 * (end - start) - 1)
        n_removed = n_removed + end - max(start, prev_end)
        prev_end = end
    return {"text": b"".join(parts), "n_removed": n_removed, "passages": passages}
