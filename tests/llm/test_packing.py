import random
import struct
from collections import Counter
from functools import cache
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millpond.llm import bin_plan, packing
from millpond.llm.corpus import WORD_TOKENIZER, tokenizer_file
from millpond.llm.word_encoder import WordEncoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    with_duplicate_and_null_ids,
)

CAPACITY = 20


@cache
def compute_min_bins(items: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not items:
        return len(loads)
    feasible_bins = (
        i for i, load in enumerate((*loads, 0)) if load + items[0] <= CAPACITY
    )
    candidates = (
        (*loads[:i], (*loads, 0)[i] + items[0], *loads[i + 1 :]) for i in feasible_bins
    )
    return min(
        compute_min_bins(items[1:], tuple(sorted(candidate)))
        for candidate in candidates
    )


def get_bin_loads(plan: list[bin_plan.BinGroup]) -> list[int]:
    return sorted(
        sum(length * n for length, n in group.contents)
        for group in plan
        for _ in range(group.number)
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(2, CAPACITY) | st.integers(4, 10), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = bin_plan.reduce_by_dominance(Counter(items), CAPACITY)
    remaining_items = tuple(sorted(Counter(remaining).elements(), reverse=True))
    assert len(get_bin_loads(fixed)) + compute_min_bins(
        remaining_items
    ) == compute_min_bins(tuple(sorted(items, reverse=True)))
    assert (
        sum(get_bin_loads(fixed)) + sum(remaining_items) == sum(items)
        and max(get_bin_loads(fixed), default=0) <= CAPACITY
    )


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed, remaining = bin_plan.reduce_by_dominance(
        {99: 2, 70: 3, 30: 3, 45: 1, 28: 1, 26: 1}, 100
    )
    assert (
        fixed
        == [(2, ((99, 1),)), (3, ((70, 1), (30, 1))), (1, ((45, 1), (28, 1), (26, 1)))]
        and not remaining
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_bulk_best_fit_matches_sequential_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        if best_load := max(
            (load for load in loads if load + item <= CAPACITY), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + item)
    assert get_bin_loads(
        bin_plan.best_fit_decreasing(Counter(items), CAPACITY)
    ) == sorted(loads)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_tokenization(name):
    rng = random.Random(1)
    fragments = [*EDGE_CASE_TEXTS[1:], *"aZsSJH'.<=> \ṉ̸̌KΣ하", "'re", "'LL"]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = WordEncoder(Path(tokenizer_file(name)).read_bytes())
    code_point_texts = [f"{chr(code)} Ab{chr(code)}c" for code in range(0x600)]
    random_batches = (
        ["".join(rng.choices(fragments, k=size)) for _ in range(500)]
        for size in (0, 1, 3, 8, 30)
    )
    for texts in (code_point_texts, *random_batches):
        expected = [
            encoded.ids
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_splits_and_packs_documents_without_token_loss_or_gaps(spark, staging):
    short_texts = [generate_text(seed, seed % 23) for seed in range(150)]
    rows = with_duplicate_and_null_ids(
        [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 5000), *short_texts]
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected[
                doc_id,
                start // 64,
                start,
                len(piece),
                struct.pack(f"<{len(piece)}I", *piece),
            ] += 1

    pieces = packing.split_into_pieces(
        table(spark, rows), tokenizer_file(WORD_TOKENIZER), capacity=64
    )
    packed = staging.save(packing.pack(pieces, staging, capacity=64, ranked_at_once=50))

    assert collect_row_counts(packed.drop("sequence_id", "offset")) == expected
    sequences = dict(
        packing.assemble_sequences(packed).select("sequence_id", "ids").collect()
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) <= 4 * 64
    )
    assert len(sequences) <= ceil(sum(map(len, sequences.values())) / (4 * 64)) + 1
    assert packed.select("sequence_id", "offset").distinct().count() == expected.total()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark, staging):
    columns = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "length": pa.int64(),
        "offset": pa.string(),
    }
    packed = packing.pack(
        table(spark, [(2, 0, 5, "x"), (1, 0, 5, "x")], **columns), staging, capacity=10
    )
    assert collect_row_counts(packed.select("doc_id", "offset", "own")) == Counter(
        [(1, 0, "other"), (2, 5, "other")]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            table(spark, [(1, 0, 11), (2, 0, None), (3, 0, 4)], **columns),
            staging,
            capacity=10,
        )


def test_empty_input_returns_no_rows(spark, staging):
    assert (
        packing.pack(
            packing.split_into_pieces(table(spark, []), tokenizer_file(WORD_TOKENIZER)),
            staging,
        ).count()
        == 0
    )
