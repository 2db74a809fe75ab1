import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from millpond.llm import host_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    with_duplicate_and_null_ids,
)

COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "A", " ", " ", "\n", "|"], k=size))
        for size in range(0, 400, 5)
    ]
    rows = with_duplicate_and_null_ids(
        [
            *EDGE_CASE_TEXTS,
            "a a a",
            "a a a a",
            "ab c d a bc d",
            generate_text(1, 150_000),
            "spam " * 50_000,
            *random_texts,
        ]
    )
    metrics = host_rules.compute_text_metrics(table(spark, rows, **COLUMNS))
    assert collect_row_counts(metrics.drop("host")) == Counter(
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    )


def test_host_is_rejected_only_with_sufficient_evidence(spark, staging):
    failures = {f"usual-{i}": (4 + i % 3, 40) for i in range(30)}
    failures |= {"spam": (90, 100), "unlucky": (2, 3), None: (1, 10)}
    rows = [
        (doc_id, "too short" if doc_id < n_failed else generate_text(doc_id, 60), host)
        for host, (n_failed, n_docs) in failures.items()
        for doc_id in range(n_docs)
    ]
    verdicts = host_rules.apply_rules(table(spark, rows, **COLUMNS), staging)
    kept_counts = dict(verdicts.filter("kept").groupBy("host").count().collect())
    assert kept_counts == {
        host: n_docs - n_failed
        for host, (n_failed, n_docs) in failures.items()
        if host != "spam"
    }
    rates = dict(verdicts.select("host", "host_rate").collect())
    assert rates["usual-0"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.9


def test_thresholds_are_inclusive_and_single_host_gets_global_rate(spark, staging):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    texts = [
        generate_text(3, 50),
        generate_text(3, 49),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        None,
    ]
    rows = [(doc_id, text, "host") for doc_id, text in enumerate(texts)]
    verdicts = (
        host_rules.apply_rules(table(spark, rows, **COLUMNS), staging)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True, False, True, False, False]
    assert verdicts[0].host_rate == pytest.approx(0.6)


def test_text_metrics_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    host_rules.compute_text_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_empty_input_returns_no_rows(spark, staging):
    assert host_rules.apply_rules(table(spark, [], **COLUMNS), staging).count() == 0
