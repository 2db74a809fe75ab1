"""Read corpus tables and locate the tokenizer files used by the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from millpond.session import apply_defaults

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from ``<data_dir>/<name>.parquet``.

    Also applies the library's default settings, such as skew join handling, to the session.
    """
    return apply_defaults(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
