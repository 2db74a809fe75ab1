import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millpond.llm.suffix_dedup import remove_duplicate_substrings, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_duplicate_and_null_ids,
)

BYTE_CHUNK_STRATEGY = st.sampled_from(
    [b"\x00", b"\xff", b"abcdefghi", b"abcdefghijklmnopq"]
)


def compute_expected_by_window_counts(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("window", "group_segments"), [(200, 4096), (200, 12), (13, 4096), (1, 4096)]
)
def test_removed_bytes_match_brute_force_window_counts(
    spark, staging, window, group_segments
):
    rng = random.Random(1)
    shared_text = generate_text(0, 150)
    ascii_text = generate_text(1, 200).encode("ascii", "ignore").decode()
    substrings = (
        shared_text[rng.randrange(200) :][: rng.randrange(150, 600)] for _ in range(60)
    )
    excerpts = [
        f"{generate_text(10 + i, 20)}{substring}{i}"
        for i, substring in enumerate(substrings)
    ]
    threshold_texts = [
        f"{delimiter}{part}{delimiter}"
        for part in (ascii_text[:199], ascii_text[300:500])
        for delimiter in "[]"
    ]
    periodic_texts = [
        "a" * 200,
        "b" * 201,
        "c" * 3000,
        "de" * 700,
        "x" + "fgh" * 67,
        generate_text(2, 30) * 3,
    ]
    cross_document_texts = [
        ascii_text[600:750],
        ascii_text[750:900],
        ascii_text[600:900],
    ]
    rows = with_duplicate_and_null_ids(
        [
            *EDGE_CASE_TEXTS,
            *threshold_texts,
            *periodic_texts,
            *cross_document_texts,
            generate_text(3, 8000),
            *excerpts,
            *[shared_text] * 20,
        ]
    )

    result = remove_duplicate_substrings(
        table(spark, rows), staging, window=window, group_segments=group_segments
    ).collect()

    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )
    assert actual == compute_expected_by_window_counts(rows, window)


def test_empty_input_returns_no_rows(spark, staging):
    assert remove_duplicate_substrings(table(spark, []), staging).count() == 0


@settings(deadline=None)
@given(st.lists(BYTE_CHUNK_STRATEGY, max_size=40), st.integers(1, 30))
def test_suffixes_are_sorted_and_grouped_by_prefix(chunks, depth):
    data = b"".join(chunks)
    starts = np.arange(max(0, len(data) - depth + 1))
    suffixes, is_group_start = sort_suffixes(data, starts, depth)
    windows = [data[start : start + depth] for start in suffixes]
    assert windows == sorted(data[start : start + depth] for start in starts)
    assert is_group_start.tolist() == [
        window != previous for previous, window in zip([None, *windows], windows)
    ]
