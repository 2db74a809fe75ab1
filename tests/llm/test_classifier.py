import pyarrow as pa
import pytest

from millpond.llm import classifier, jobs
from millpond.llm.corpus import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    table,
    with_duplicate_and_null_ids,
    generate_words,
)

LABEL_COLUMNS = {"doc_id": pa.int64(), "label": pa.int32()}


def make_sample_text(seed: int, is_good: bool) -> str:
    """Build a positive or negative example. The classes differ only in the order of two words."""
    filler = generate_words(seed, 20)
    return " ".join(
        [*filler[:10], "well written" if is_good else "written well", *filler[10:]]
    )


@pytest.mark.parametrize("block_examples", [2500, 60], ids=["one block", "five blocks"])
def test_classifies_held_out_documents_accurately(
    spark, staging, medium_dir, block_examples
):
    docs = read_table(spark, medium_dir, "documents")
    labels = read_table(spark, medium_dir, "labels")
    train_labels = labels.filter(f"NOT {jobs.IS_HELD_OUT}").selectExpr(
        "doc_id", "quality AS label"
    )
    model = classifier.fit(
        docs,
        train_labels,
        staging,
        classifier.TrainingConfig(block_examples=block_examples),
    )
    held_out = classifier.classify(docs, model).join(
        labels.filter(jobs.IS_HELD_OUT), "doc_id"
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_learns_word_order_despite_edge_case_rows_and_labels(spark, staging):
    rows = with_duplicate_and_null_ids(
        [
            *EDGE_CASE_TEXTS,
            *(make_sample_text(seed, seed % 2) for seed in range(13, 90)),
        ]
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(1, 200)),
        (None, 1),
        (13, None),
        (15, 7),
        (17, 1),
        (19, 0),
    ]
    model = classifier.fit(
        table(spark, rows), table(spark, labels, **LABEL_COLUMNS), staging
    )

    unseen = [
        make_sample_text(500, False),
        make_sample_text(501, True),
        make_sample_text(501, True) * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    scored = (
        classifier.classify(table(spark, enumerate(unseen)), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.predicted for row in scored[:3]] == [0, 1, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[3].score == scored[4].score


def test_max_examples_limits_training_sample(spark, staging):
    docs = table(spark, [(doc_id, f"word{doc_id}") for doc_id in range(50)])
    labels = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], **LABEL_COLUMNS
    )
    model = classifier.fit(
        docs,
        labels,
        staging,
        classifier.TrainingConfig(max_examples=20, min_documents=1),
    )
    assert len(model.ngrams) == 20


def test_empty_training_set_gives_neutral_scores(spark, staging):
    model = classifier.fit(table(spark, []), table(spark, [], **LABEL_COLUMNS), staging)
    assert classifier.classify(table(spark, [(1, "any")]), model).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]
    assert classifier.classify(table(spark, []), model).count() == 0
