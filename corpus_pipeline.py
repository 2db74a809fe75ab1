"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages, packing.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last return
only the columns of ``documents``. Every stage drops rows with a null ``doc_id``, treats null text as empty, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millpond.llm import classifier, host_rules, jobs, passages, simhash
from millpond.llm.corpus import read_table
from millpond.llm.staging import Staging
from millpond.session import apply_defaults

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows accepted by the quality classifier, which is trained on the labelled documents in ``sf_dir``."""
    scored = classifier.classify(
        _drop_null_ids(spark, docs), jobs.quality_model(spark, sf_dir)
    )
    return scored.filter("predicted = 1").select(*COLUMNS)


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive or from low-quality sources, along with all rows sharing their id."""
    docs = _drop_null_ids(spark, docs)
    staging = Staging(spark)
    rejected_ids = staging.save(
        host_rules.apply_rules(docs, staging).filter("NOT kept").select("doc_id")
    )
    return docs.join(rejected_ids, "doc_id", "left_anti")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, and deduplicate by ``doc_id``."""
    docs = _drop_null_ids(spark, docs)
    staging = Staging(spark)
    groups = simhash.near_duplicate_groups(
        docs, staging, shingle_words=3, max_distance=2
    )
    canonical_ids = staging.save(
        groups.filter("doc_id = component_id").select("doc_id")
    )
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document. Edited documents get a new ``n_chars``, or are dropped if blank."""
    cleaned = passages.remove_passages(_drop_null_ids(spark, docs), Staging(spark))
    retained_docs = cleaned.filter(r"n_removed = 0 OR text RLIKE r'\S'")
    return retained_docs.withColumn(
        "n_chars", expr("IF(n_removed = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their positions in the packed training sequences."""
    return jobs.pack_documents(_drop_null_ids(spark, docs))


STAGES = [
    ("quality_classifier", filter_by_quality_classifier),
    ("quality_rules", filter_by_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    staging = Staging(spark)
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir))
    return docs


def _drop_null_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_defaults(spark)
    return docs.select(*COLUMNS).filter("doc_id IS NOT NULL")
