"""Job entry points that run each operator with its production settings on a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, xxhash64

from millpond.llm import classifier, host_rules, packing, piece_lattice, warc
from millpond.llm.corpus import PIECE_MODEL, WORD_TOKENIZER, read_table, tokenizer_file
from millpond.llm.embedding_dedup import near_duplicate_vectors
from millpond.llm.passages import remove_passages
from millpond.llm.piece_model import PieceModel
from millpond.llm.simhash import near_duplicate_groups
from millpond.llm.staging import Staging
from millpond.llm.suffix_dedup import remove_duplicate_substrings
from millpond.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
# Holdout split: the labels of one third of the documents are excluded from classifier training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL),
        Staging(spark),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Staging(spark)
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "xxhash64(coalesce(text, '')) AS hash"
    )
    return piece_lattice.encode(docs, model, Staging(spark)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (xxhash64(piece_lattice.decode("ids", model)) == col("hash")).alias(
            "round_trip"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_passages(docs, Staging(spark)).select(
        "doc_id", "n_removed", "text", "passages"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, make the archives seekable with duplicate payloads as revisits, and read them back."""
    staging = Staging(spark)
    captures = warc.write_archives(
        read_table(spark, data_dir, "pages"), staging.path("streams"), staging
    )
    archive_dir = staging.path("members")
    warc.normalise(
        captures, archive_dir, staging, revisits=warc.find_revisits(captures, staging)
    )
    records = staging.save(
        warc.read_indexed(
            warc.read_index(spark, archive_dir), archive_dir, staging
        ).selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(refers_to, record_id) AS response_id",
        )
    )
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved_revisits = revisits.join(payloads, "response_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it is kept, given those and its host's failure rate."""
    results = host_rules.apply_rules(
        read_table(spark, data_dir, "documents"), Staging(spark)
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.selectExpr(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        "rule_failed",
        "round(host_rate, 6) host_rate",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus, and return removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), Staging(spark)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95) and group, and flag the vector to keep per group."""
    groups = near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), Staging(spark)
    )
    return groups.selectExpr("*", "vec_id <=> component_id AS kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    predictions = classifier.classify(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> classifier.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout split."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {IS_HELD_OUT}")
        .selectExpr("doc_id", "quality AS label")
    )
    return classifier.fit(
        read_table(spark, data_dir, "documents"), labels, Staging(spark)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Split documents into tokenised pieces and assign each a position in a context-length sequence."""
    pieces = packing.split_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), capacity=CONTEXT_TOKENS
    )
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(
        piece_checksums, Staging(docs.sparkSession), capacity=CONTEXT_TOKENS
    )
