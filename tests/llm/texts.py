"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "stu",
    "vé",
    "zo",
    "pa",
    "tri",
    "gu",
    "ñe",
    "dor",
    "ish",
    "qua",
    "be",
    "ol",
]
# Column names used by the operators. They are added to every test DataFrame to catch name collisions.
CONFLICTING_COLUMN_NAMES = """data digest node root score predicted kept words keys host seed start length spans n_words n_tokens
              fingerprint component_id source_id n_removed block slice own others key n""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\xa0break space\x85here\x1c and\x00nul",
    "İstanbul ΟΔΟΣ ǅ J̌ é T̈ ß ﬁ",
    "😀👨‍👩‍👧 𐍈 漢字かな 한국어",
    "it's THEY'RE we'll 'd 1234567 a.b,c!? <s> </s> <unk> <0x41>",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "line\nline\n\n \n \nline\r\nline #*$%&|<>",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate seeded random words with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def with_duplicate_and_null_ids(values: Iterable) -> list[tuple]:
    """Assign IDs from 1, then append a duplicate of the last row and the two preceding values with a null and a reused ID."""
    rows = list(enumerate(values, 1))
    return [*rows, rows[-1], (None, rows[-2][1]), (1, rows[-3][1])]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns (default: ``doc_id``, ``text``), followed by ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr(
        "*",
        *(
            f"'other' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        ),
    )


def collect_row_counts(rows: DataFrame) -> Counter:
    return Counter(map(tuple, rows.collect()))


def compute_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
