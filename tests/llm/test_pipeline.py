import pyarrow as pa
import pytest

import corpus_pipeline
from millpond.llm.corpus import read_table
from tests.llm.texts import generate_text, table

COLUMNS = dict(
    zip(
        corpus_pipeline.COLUMNS,
        (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()),
    )
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_expected_content(spark, staging, medium_dir):
    labelled = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    low_quality_text = (
        labelled.filter("quality = 0 AND text LIKE '%###%' AND n_chars > 1000")
        .orderBy("doc_id")
        .first()
        .text
    )
    high_quality_words = (
        labelled.filter("quality = 1 AND n_chars > 8000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    parts = [
        " ".join(high_quality_words[start : start + 150])
        for start in range(0, 900, 150)
    ]
    texts = [
        *parts[:4],
        low_quality_text,
        " ".join(high_quality_words[900:940]),
        parts[0],
        f"{parts[4]}\n{parts[1]}",
    ]
    docs = table(
        spark,
        [
            (doc_id, text, "en", "source", len(text))
            for doc_id, text in enumerate(texts)
        ],
        **COLUMNS,
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staging.save(stage(spark, docs, medium_dir))
        assert docs.dtypes == read_table(spark, medium_dir, "documents").dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_by_stage == [
        [0, 1, 2, 3, 5, 6, 7],
        [0, 1, 2, 3, 6, 7],
        [0, 1, 2, 3, 7],
        [0, 1, 2, 3, 7],
    ]
    assert docs.filter("doc_id = 7").select("text", "n_chars").first() == (
        f"{parts[4]}\n",
        len(parts[4]) + 1,
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [3, 3, 4, 5]),
        ("simhash_near_dedup", [1, 3, 4, 5]),
        ("substring_dedup", [1, 2, 3, 3, 4, 5]),
        ("best_fit_packing", [1, 2, 3, 3, 4, *[5] * 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, sample_dir, name, expected):
    rows = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 60))] * 2,
        (4, generate_text(4, 60)),
        (5, generate_text(5, 4000)),
    ]
    result = STAGES[name](spark, table(spark, rows, **COLUMNS), sample_dir)
    assert sorted(row.doc_id for row in result.collect()) == expected


def test_classifier_treats_null_as_empty_and_duplicates_consistently(spark, sample_dir):
    rows = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 60))] * 2,
    ]
    result = STAGES["quality_classifier"](
        spark, table(spark, rows, **COLUMNS), sample_dir
    )
    kept_ids = [row.doc_id for row in result.collect()]
    assert (
        None not in kept_ids
        and (1 in kept_ids) == (2 in kept_ids)
        and kept_ids.count(3) in (0, 2)
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name):
    assert STAGES[name](spark, table(spark, [], **COLUMNS), sample_dir).count() == 0


def test_full_pipeline_packs_most_documents_efficiently(spark, sample_dir):
    aggregates = (
        "count(DISTINCT doc_id)",
        "count(DISTINCT sequence_id)",
        "sum(length)",
        "max(offset + length)",
    )
    n_docs, n_sequences, n_tokens, max_length = (
        corpus_pipeline.run(spark, sample_dir).selectExpr(*aggregates).first()
    )
    assert 0.5 < n_docs / read_table(spark, sample_dir, "documents").count() < 0.9
    assert max_length <= 4096 and n_sequences <= n_tokens // 4096 + 2
