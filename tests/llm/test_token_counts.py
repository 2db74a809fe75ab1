import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millpond.llm.corpus import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from millpond.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    with_duplicate_and_null_ids,
)


def make_reference_token_counter(name: str):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = SentencePieceProcessor(model_file=tokenizer_file(name))
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize("name", [PIECE_MODEL, WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunked_counts_match_full_text_counts(spark, staging, name):
    rng = random.Random(1)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        " " * 37,
        "=" * 50,
        "9" * 30,
        generate_text(1, 9),
    ]
    random_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(40)]
    repetitive_texts = [
        "a" * 3001,
        " " * 1999,
        "ab" * 900,
        "漢" * 700,
        "😀" * 500,
        "<|endoftext|>" * 90,
    ]
    rows = with_duplicate_and_null_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *random_texts,
            generate_text(2, 20_000),
            "x" * 201,
            generate_text(3, 60),
        ]
    )

    result_df = count_tokens(
        table(spark, rows),
        tokenizer_file(name),
        staging,
        chunk_chars=201,
        overlap_chars=40,
    )

    count_reference_tokens = make_reference_token_counter(name)
    expected = Counter(
        (doc_id, len((text or "").encode()), count_reference_tokens(text or ""))
        for doc_id, text in rows
    )
    assert collect_row_counts(result_df.drop("n_chunks")) == expected


def test_overlaps_widen_only_for_texts_that_do_not_align(spark, staging):
    docs_df = table(spark, [(1, generate_text(4, 900)[:4000]), (2, "x" * 4000)])
    result_df = count_tokens(
        docs_df,
        tokenizer_file(WORD_TOKENIZER),
        staging,
        chunk_chars=400,
        overlap_chars=80,
    )
    assert dict(result_df.select("doc_id", "n_chunks").collect()) == {1: 10, 2: 1}


def test_widens_overlap_or_merges_chunks_only_at_misaligned_boundaries(spark, staging):
    text = generate_text(5, 3000)[:10_000]
    # The short word spans the chunk boundary at 3,000 and ends within the widened overlap. The long one spans two boundaries.
    texts = {
        1: text[:2900] + "x" * 200 + text[3100:],
        2: text[:2500] + "x" * 2000 + text[4500:],
    }
    docs_df = table(spark, list(texts.items()))

    result_df = count_tokens(
        docs_df,
        tokenizer_file(WORD_TOKENIZER),
        staging,
        chunk_chars=1000,
        overlap_chars=60,
    )

    count_reference_tokens = make_reference_token_counter(WORD_TOKENIZER)
    assert sorted(result_df.drop("n_bytes").collect()) == [
        (1, count_reference_tokens(texts[1]), 10),
        (2, count_reference_tokens(texts[2]), 8),
    ]


def test_empty_input_returns_no_counts(spark, staging):
    assert (
        count_tokens(table(spark, []), tokenizer_file(PIECE_MODEL), staging).count()
        == 0
    )
