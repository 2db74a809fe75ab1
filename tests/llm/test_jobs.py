import pytest

from millpond.llm import jobs, jobs_sql
from millpond.llm.corpus import read_table
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.rule_verdicts, jobs_sql.RULE_VERDICTS),
        (jobs.archive_round_trip, jobs_sql.ARCHIVE_ROUND_TRIP),
    ],
    ids=["rule verdicts", "archive round trip"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_same_table(job(spark, medium_dir).toArrow(), run_sql(statement, medium_dir))


@pytest.mark.parametrize(
    ("job", "source", "always"),
    [
        (
            jobs.token_counts,
            "documents",
            "over_limit = (n_tokens > 4096) AND n_tokens <= n_bytes + 1",
        ),
        (
            jobs.simhash_groups,
            "documents",
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
        ),
        (jobs.piece_encodings, "documents", "round_trip AND n_tokens = size(ids)"),
        (
            jobs.deduplicated_passages,
            "documents",
            "(n_removed >= 50) = (size(passages) > 0)",
        ),
        (
            jobs.deduplicated_substrings,
            "documents",
            "n_removed BETWEEN 200 * n_spans AND n_bytes",
        ),
        (
            jobs.embedding_groups,
            "embeddings",
            "kept = (vec_id = component_id) AND (kept OR n_links > 0)",
        ),
        (
            jobs.quality_scores,
            "documents",
            "predicted = int(score >= 0.5) AND held_out IS NOT NULL",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_returns_one_valid_row_per_input_row(
    spark, sample_dir, job, source, always
):
    assert (
        job(spark, sample_dir).filter(always).count()
        == read_table(spark, sample_dir, source).count()
    )
