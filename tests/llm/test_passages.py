import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millpond.llm import chaining, sweeping
from millpond.llm.bundles import unpack_bundles
from millpond.llm.passages import remove_passages
from millpond.llm.seeding import PassageSearchConfig
from millpond.llm.staging import Staging
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    generate_words,
)


def get_deduplicated_words(
    spark, staging, texts: dict[int, list[str]], **options
) -> dict[int, list[str]]:
    docs = table(spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()])
    result = remove_passages(docs, staging, PassageSearchConfig(**options)).collect()
    assert all(
        len(row.text.split()) + row.n_removed == len(texts[row.doc_id])
        for row in result
    )
    return {row.doc_id: row.text.split() for row in result}


def deduplicate_windows_reference(texts: dict[int, list[str]]) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in texts.items():
        windows = [tuple(text[start : start + 50]) for start in range(len(text) - 49)]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        deduplicated[doc_id] = [
            word for position, word in enumerate(text) if position not in removed
        ]
        seen.update(windows)
    return deduplicated


def test_removes_only_exact_and_fuzzy_duplicate_passages(spark, staging):
    passage = generate_words(0, 120)
    base_texts = {doc_id: generate_words(doc_id, 80) for doc_id in range(1, 9)}
    fuzzy = [
        *passage[:20],
        "swapped",
        *passage[21:50],
        "two",
        "more",
        *passage[50:85],
        *passage[87:],
    ]
    new_words = generate_words(99, 30)
    inserted = {
        1: passage,
        2: passage,
        3: fuzzy,
        4: passage[30:80],
        5: passage[30:79],
        6: [
            word if position % 3 else "garbled" for position, word in enumerate(passage)
        ],
        7: [*passage[:60], *new_words, *passage[60:]],
        8: base_texts[8][:60] * 2,
    }
    texts = {
        doc_id: [*base_texts[doc_id][:40], *middle, *base_texts[doc_id][40:]]
        for doc_id, middle in inserted.items()
    }
    expected = texts | {
        2: base_texts[2],
        3: base_texts[3],
        4: base_texts[4],
        7: [*base_texts[7][:40], *new_words, *base_texts[7][40:]],
    }
    assert get_deduplicated_words(spark, staging, texts) == expected


def test_deduplication_matches_brute_force_window_search(spark, staging):
    rng = random.Random(1)
    shared = [generate_words(1000 + seed, 300) for seed in range(4)]
    texts = {}
    for doc_id in range(90):
        texts[doc_id] = generate_words(doc_id, 25)
        for part, source in enumerate(rng.sample(shared, 2)):
            texts[doc_id] += source[: rng.choice([0, 30, 50, 51, 140, 300])]
            texts[doc_id] += generate_words(10_000 * part + 100 + doc_id, 25)
    assert get_deduplicated_words(
        spark, staging, texts, group_rows=8
    ) == deduplicate_windows_reference(texts)


def test_removes_duplicate_windows_in_single_word_runs(spark, staging):
    rng = random.Random(2)
    runs = {
        doc_id: rng.sample(["to", "the", "and", "de", "for"], 4) for doc_id in range(40)
    }
    texts = {
        doc_id: [word for word in runs[doc_id] for _ in range(rng.randint(20, 110))]
        for doc_id in runs
    }
    cleaned = get_deduplicated_words(spark, staging, texts)
    expected = deduplicate_windows_reference(texts)
    assert all(
        Counter(cleaned[doc_id]) <= Counter(expected[doc_id]) for doc_id in texts
    )


def test_finds_passage_despite_partial_matches_in_earlier_documents(spark, staging):
    passage = generate_words(1, 70)
    texts = {1: passage[:45], 2: passage[25:], 3: passage, 4: passage}
    assert get_deduplicated_words(spark, staging, texts) == texts | {4: []}


def test_handles_edge_case_rows(spark, staging):
    long_text = generate_text(1, 30_000)
    short_text = generate_text(2, 60)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (None, short_text),
    ]
    unchanged += [(3, short_text), (5, "no " * 900)]
    deduplicated = {
        (2, f"Before.\n{long_text}\tAfter."): "Before.\n\tAfter.",
        (4, short_text): "",
        (6, "no " * 900): " ",
    }
    rows = [*unchanged, (4, "same id, other text"), (4, None), *deduplicated]
    result = remove_passages(table(spark, rows), staging)
    assert collect_row_counts(result.select("doc_id", "text", "source_id")) == Counter(
        (doc_id, deduplicated.get((doc_id, text), text), "other")
        for doc_id, text in rows
    )
    assert result.filter("doc_id = 2").first().passages == [(1, 30_001, 1, 1.0)]


def test_filtering_result_does_not_recompute_alignment(spark, staging, capsys):
    remove_passages(
        table(spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]), staging
    ).filter("n_removed > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark, staging):
    assert remove_passages(table(spark, []), staging).count() == 0


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_first_chain_has_optimal_score(matches):
    best_scores = {}
    for match in sorted(matches):
        predecessors = (
            other
            for other in best_scores
            if other[0] < match[0] and other[1] < match[1]
        )
        best_scores[match] = 60 + max(
            [
                0,
                *(
                    best_scores[other] + sum(other) - sum(match)
                    for other in predecessors
                ),
            ]
        )

    chains = chaining.chain(list(matches), max_gap=30)

    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
    assert 60 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )


def test_edit_distance_counts_substitutions_insertions_and_deletions():
    assert [
        chaining.edit_distance(*pair)
        for pair in [("kitten", "sitting"), ("", "ab"), ("abc", "ac")]
    ] == [3, 2, 1]


def find_duplicate_window_positions(
    rows: list[tuple[int, str]], width: int
) -> set[tuple[int, int]]:
    """Find by brute force the (doc_id, position) of each word in a ``width``-word window seen in an earlier document."""
    seen, repeated = set(), set()
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated.update(
            (doc_id, start + offset) for start in starts for offset in range(width)
        )
        seen.update(windows)
    return repeated


def get_removed_word_positions(
    spark, staging, rows: list[tuple[int, str]], config: PassageSearchConfig
) -> set[tuple[int, int]]:
    passages = (
        remove_passages(table(spark, rows), staging, config)
        .selectExpr("doc_id", "inline(passages)")
        .collect()
    )
    return {
        (passage.doc_id, position)
        for passage in passages
        for position in range(passage.start, passage.end)
    }


def test_finds_passage_when_seeds_point_to_partial_matches(spark, staging):
    passage = [f"word{i}" for i in range(60)]

    def make_fragmented_text(prefix: str) -> str:
        fillers = (
            [f"{prefix}{start}-{i}" for i in range(70)] for start in range(0, 40, 5)
        )
        return " ".join(
            " ".join(passage[start : start + 25] + next(fillers))
            for start in range(0, 40, 5)
        )

    rows = [
        (1, make_fragmented_text("a")),
        (2, " ".join(["b", *passage[3:]])),
        (3, make_fragmented_text("c")),
        (4, " ".join([*passage[:53], "d"])),
    ]
    assert get_removed_word_positions(spark, staging, rows, PassageSearchConfig()) == {
        (4, position) for position in range(3, 53)
    }


@pytest.mark.parametrize("min_identity", [0.8, 1.0])
def test_removes_every_window_seen_in_earlier_document(spark, staging, min_identity):
    rng = random.Random(7)
    pools = [
        rng.choices("abcdefgh", k=150),
        rng.choices("aaab", k=150),
        ["z"] * 150,
        [*"xyw"] * 50,
    ]

    def sample_fragment() -> str:
        start = rng.randrange(110)
        return " ".join(rng.choice(pools)[start : start + rng.randint(3, 40)])

    rows = [
        (doc_id, " ".join(sample_fragment() for _ in range(6))) for doc_id in range(150)
    ]
    config = PassageSearchConfig(
        min_words=20,
        min_identity=min_identity,
        seed_words=3,
        seed_spacing=6,
        max_gap=12,
    )
    removed = get_removed_word_positions(spark, staging, rows, config)
    repeated = find_duplicate_window_positions(rows, 20)
    assert removed == repeated if min_identity == 1 else removed >= repeated


def apply_synthetic_edits(
    passage: list[str], interval: int, edit_type: str
) -> list[str]:
    """Return the passage with one synthetic edit every ``interval`` words, leaving the last three words intact."""
    result = []
    for position, word in enumerate(passage, 1):
        edits = {"replace": [f"{word}!"], "insert": [word, f"{word}!"], "delete": []}
        result += (
            [word]
            if position % interval or position > len(passage) - 3
            else edits[edit_type]
        )
    return result


def find_near_duplicate_positions(target: list[str], source: list[str]) -> set[int]:
    """Return target positions in passages of identity >= 0.8, using a full edit distance matrix per shared trigram."""
    positions = set()
    for start, source_start in product(range(len(target) - 49), range(len(source))):
        if target[start : start + 3] != source[source_start : source_start + 3]:
            continue
        source_suffix = source[source_start:]
        row = list(range(len(source_suffix) + 1))
        for length, word in enumerate(target[start:], 1):
            prev_row, row = row, [length]
            for column, source_word in enumerate(source_suffix):
                row.append(
                    min(
                        prev_row[column] + (word != source_word),
                        prev_row[column + 1] + 1,
                        row[column] + 1,
                    )
                )
            ends = (
                end
                for end in range(3, len(row))
                if length >= 50 and 5 * row[end] <= length
            )
            if any(
                source_suffix[end - 3 : end]
                == target[start + length - 3 : start + length]
                for end in ends
            ):
                positions.update(range(start, start + length))
    return positions


def test_removal_of_heavily_edited_passages_matches_edit_distance_reference(
    spark, staging
):
    rows, expected = [], set()
    for case, (interval, edit_type, size) in enumerate(
        product(range(4, 16), ["replace", "insert", "delete"], [50, 60])
    ):
        passage = generate_words(case, size)
        filler = generate_words(1000 + case, 40)
        source, copy = [*filler[:10], *passage, *filler[10:20]], [
            *filler[20:30],
            *apply_synthetic_edits(passage, interval, edit_type),
            *filler[30:],
        ]
        rows += [(2 * case, " ".join(source)), (2 * case + 1, " ".join(copy))]
        expected |= {
            (2 * case + 1, position)
            for position in find_near_duplicate_positions(copy, source)
        }
    removed = get_removed_word_positions(spark, staging, rows, PassageSearchConfig())
    assert len(dict(removed)) == len(dict(expected)) > 40
    assert removed == expected


def test_finds_edited_passage_when_most_candidates_are_partial_matches(spark, staging):
    passage = [f"word{i}" for i in range(60)]

    def make_fragmented_text(doc_id: int) -> str:
        return " ".join(
            " ".join(
                [*passage[start : start + 25], generate_text(100 * doc_id + start, 70)]
            )
            for start in range(0, 40, 5)
        )

    rows = [
        (doc_id, " ".join(passage) if doc_id == 6 else make_fragmented_text(doc_id))
        for doc_id in range(12)
    ]
    # Add a copy with one synthetic substitution.
    rows.append((12, " ".join([*passage[:30], "changed", *passage[31:]])))
    removed = get_removed_word_positions(spark, staging, rows, PassageSearchConfig())
    assert removed == {(12, position) for position in range(60)}
    assert (
        get_removed_word_positions(
            spark, staging, rows, PassageSearchConfig(group_rows=8)
        )
        == removed
    )


def test_batched_search_finds_same_words_and_leaves_only_passages_on_disk(
    spark, staging, monkeypatch
):
    monkeypatch.setattr(sweeping, "_SMALLEST_TURN_BYTES", 1, raising=False)
    sources = {2 * case: generate_words(case, 60) for case in range(6)}
    copies = {
        doc_id + 1: apply_synthetic_edits(source, 6, "replace")
        for doc_id, source in sources.items()
    }
    unrelated = {100 + case: generate_words(100 + case, 200) for case in range(6)}
    texts = sources | copies | unrelated
    assert get_deduplicated_words(
        spark, staging, texts, group_rows=1
    ) == texts | dict.fromkeys(copies, [])
    staged_schemas = {
        frozenset(pq.read_schema(file).names)
        for file in Path(staging.path("any")).parent.rglob("*.parquet")
    }
    assert staged_schemas == {
        frozenset(["doc_id", "digest", "start", "end", "source_id", "identity"])
    }


def run_exhaustive_search(spark, staging, texts: dict[int, list[str]]) -> list:
    """Run only the exhaustive search and return the passages it finds."""
    docs = table(spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()])
    hashed_docs = docs.selectExpr(
        "doc_id", "binary(text) AS data", "xxhash64(text) AS digest"
    )
    empty_passages = hashed_docs.limit(0).selectExpr(
        "doc_id", "digest", "0 start", "0 end", "0L source_id", "0D identity"
    )
    return sweeping.find_remaining_passages(
        hashed_docs, empty_passages, PassageSearchConfig(), staging
    ).collect()


def test_near_duplicates_are_not_aligned_with_every_earlier_copy(spark, staging):
    passage = [f"word{i}" for i in range(60)]
    # Each copy has one synthetic substitution.
    matches = run_exhaustive_search(
        spark,
        staging,
        {
            doc_id: [*passage[:30], f"own{doc_id}", *passage[31:]]
            for doc_id in range(200)
        },
    )
    covered = {
        (row.doc_id, position)
        for row in matches
        for position in range(row.start, row.end)
    }
    assert covered == set(product(range(1, 200), range(60)))
    assert len(matches) < 3 * 200


def test_finds_source_that_is_neither_first_nor_closest_candidate(spark, staging):
    passage = [f"word{i}" for i in range(50)]
    # The edits are synthetic: false candidates share both ends and all words of the passage, but reverse the middle.
    texts = dict.fromkeys(range(40), [*passage[:3], *passage[46:2:-1], *passage[47:]])
    texts |= {20: apply_synthetic_edits(passage, 6, "replace"), 40: passage}
    matches = [
        (row.start, row.end, row.source_id)
        for row in run_exhaustive_search(spark, staging, texts)
        if row.doc_id == 40
    ]
    assert matches == [(0, 50, 20)]


def align_from_every_word(
    target: list[str], sources: list[list[str]], config: PassageSearchConfig
) -> list[tuple]:
    n_seeds = len(target) - config.edge_words + 1
    probes = np.tile(np.arange(n_seeds), 2)
    backward = np.repeat([False, True], n_seeds)
    aligner = sweeping._TextAligner(
        " ".join(target).encode(), probes, backward, [], config
    )
    return [
        passage
        for source in sources
        for passage in aligner.passages(" ".join(source).encode())
    ]


def get_covered_positions(passages: list[tuple]) -> set[int]:
    return {position for start, end, _ in passages for position in range(start, end)}


def test_covered_single_word_run_is_not_realigned():
    target = ["the"] * 120 + ["rare"] * 70 + ["of"] * 120
    sources = [
        ["the"] * length + ["other"] * 70 + ["of"] * length
        for length in range(100, 104)
    ]
    matches = align_from_every_word(target, sources, PassageSearchConfig())
    assert get_covered_positions(matches) == {*range(120), *range(190, 310)}
    assert len(matches) < 150


def test_skipping_alignments_preserves_coverage(monkeypatch):
    rng = random.Random(3)
    config = PassageSearchConfig(min_words=20, seed_words=3)
    for _ in range(40):
        target = [f"word{rng.randrange(60)}" for _ in range(110)]

        def apply_random_edits(text: list[str]) -> list[str]:
            # Add synthetic noise: a gap close to the widest a passage can span, plus scattered substitutions.
            start = rng.randrange(90)
            width = rng.randint(8, 26)
            gapped = [
                *text[:start],
                *["gap"] * rng.randint(0, width),
                *text[start + width :],
            ]
            return [word if rng.random() > 0.12 else "edit" for word in gapped]

        sources = [apply_random_edits(target) for _ in range(2)]
        results = []
        for threshold in (0, 10**9):
            monkeypatch.setattr(sweeping, "_FEW_STARTS", threshold)
            results.append(
                get_covered_positions(align_from_every_word(target, sources, config))
            )
        assert results[0] == results[1]


def test_sources_sharing_only_isolated_phrases_are_not_sketched(
    spark, staging, monkeypatch
):
    passage = [f"word{i}" for i in range(50)]
    sketched_ids = set()
    find_candidates = sweeping._meetings

    def record_sketched_ids(probes, sources, *args):
        sketched_ids.update(row.doc_id for row in sources.collect())
        return find_candidates(probes, sources, *args)

    monkeypatch.setattr(sweeping, "_meetings", record_sketched_ids)
    texts = {
        doc_id: [*passage[:3], *(f"own{doc_id}-{i}" for i in range(60)), *passage[47:]]
        for doc_id in range(20)
    }
    # Ten synthetic insertions extend the source to the maximum length that can still match.
    texts |= {
        20: [*apply_synthetic_edits(passage[:43], 4, "insert"), *passage[43:]],
        21: passage,
    }
    matches = [
        (row.doc_id, row.start, row.end, row.source_id)
        for row in run_exhaustive_search(spark, staging, texts)
    ]
    assert (matches, sketched_ids) == ([(21, 0, 50, 20)], {20})


def test_candidate_count_does_not_grow_with_single_word_run_length(
    spark, staging, monkeypatch
):
    counts = Counter()
    find_candidates = sweeping._meetings

    def record_candidate_count(*args):
        counts[length] += find_candidates(*args).count()
        return find_candidates(*args)

    monkeypatch.setattr(sweeping, "_meetings", record_candidate_count)
    for length in (120, 360):
        matches = run_exhaustive_search(
            spark, staging, dict.fromkeys(range(3), ["the"] * length)
        )
        covered = {
            (row.doc_id, position)
            for row in matches
            for position in range(row.start, row.end)
        }
        assert covered == set(product((1, 2), range(length)))
    assert counts[360] == counts[120] > 0


def test_texts_sharing_only_half_a_passage_are_not_sketched(
    spark, staging, monkeypatch
):
    passage = [f"word{i}" for i in range(50)]
    sketched_ids = set()
    find_candidates = sweeping._meetings

    def record_sketched_ids(probes, sources, *args):
        sketched_ids.update(
            row.doc_id for df in (probes, sources) for row in df.collect()
        )
        return find_candidates(probes, sources, *args)

    monkeypatch.setattr(sweeping, "_meetings", record_sketched_ids)
    texts = {
        doc_id: [*passage[:25], *(f"own{doc_id}-{i}" for i in range(60))]
        for doc_id in range(20)
    }
    matches = run_exhaustive_search(spark, staging, texts | {20: passage, 21: passage})
    assert [(row.doc_id, row.start, row.end, row.source_id) for row in matches] == [
        (21, 0, 50, 20)
    ]
    assert sketched_ids == {20, 21}


def test_passage_and_source_endpoints_are_not_pruned_within_max_edits():
    rng = random.Random(5)
    config = PassageSearchConfig()
    passage = [*range(50)]
    for _ in range(2000):
        # Apply synthetic edits: delete a word, replace it, or insert another after it.
        edit_types, parts = rng.choices(range(3), k=2), [[word] for word in passage]
        for position in rng.sample(range(3, 47, rng.randint(1, 4)), config.max_edits):
            parts[position] = [[], [-1], [position, -1]][rng.choice(edit_types)]
        source = [word for part in parts for word in part]
        target_seeds, source_seeds = (
            [*zip(text, text[1:], text[2:])] for text in (passage, source)
        )
        for seeds, other_seeds in (
            (target_seeds, source_seeds),
            (source_seeds, target_seeds),
        ):
            shared_positions = np.flatnonzero([seed in other_seeds for seed in seeds])
            can_start, can_end = sweeping._possible_ends(
                shared_positions, len(seeds), config, of_source=seeds is source_seeds
            )
            assert can_start[0] and can_end[-1]


def test_search_joins_exclude_texts_without_shared_passages(unbroadcast, monkeypatch):
    passage = [f"word{i}" for i in range(60)]
    shuffle_counts = []
    original_save = Staging.save

    def count_shuffled_texts(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffled_texts(plan.plan())
        shuffles_texts = (
            plan.nodeName() == "Exchange" and "data" in plan.schema().fieldNames()
        )
        child_total = sum(
            count_shuffled_texts(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        return child_total + (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_texts
            else 0
        )

    def save_and_record_shuffles(self, df, *args):
        df.collect()
        if (
            plan := df._jdf.queryExecution().executedPlan()
        ).nodeName() == "AdaptiveSparkPlan":
            shuffle_counts.append(count_shuffled_texts(plan.executedPlan()))
        return original_save(self, df, *args)

    monkeypatch.setattr(Staging, "save", save_and_record_shuffles)
    unbroadcast.conf.set("spark.sql.shuffle.partitions", "4")
    texts = {
        doc_id: [f"own{doc_id}-{i}" for i in range(60)] for doc_id in range(300)
    } | {300: passage, 301: passage}
    with Staging(unbroadcast) as staging:
        assert {
            (row.doc_id, row.start, row.end)
            for row in run_exhaustive_search(unbroadcast, staging, texts)
        } == {(301, 0, 60)}
    assert 0 < sum(shuffle_counts) < 30


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_plan(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_in_plan(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_in_plan(plan.plan())
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
        )
        child_total = sum(
            count_in_plan(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        return child_total + (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )

    df.collect()
    return count_in_plan(df._jdf.queryExecution().executedPlan())


def test_passage_removal_does_not_shuffle_unchanged_texts(unbroadcast):
    unbroadcast.conf.set("spark.sql.shuffle.partitions", "4")
    rows = [
        (doc_id, " ".join(f"own{doc_id}-{i}" for i in range(60)))
        for doc_id in [None, *range(300)]
    ]
    with Staging(unbroadcast) as staging:
        result = remove_passages(
            table(unbroadcast, [*rows, (300, rows[1][1])]), staging
        )
        assert 0 < count_shuffled_rows(result, "data") < 30
        assert collect_row_counts(result.select("doc_id", "text")) == Counter(
            [*rows, (300, "")]
        )


def test_seed_counts_are_exact_without_shuffling_one_row_per_seed(spark):
    rng = random.Random(9)
    config = PassageSearchConfig()
    texts = {
        doc_id: rng.choices("aaaaabcdefghijklmnopqrst", k=9000)
        for doc_id in (7, -3, 5, 1, 2**62, 4)
    }
    texts |= {8: [], 9: ["a", "a"], 10: ["own"] * 90}
    docs = table(spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()])
    binary_docs = docs.selectExpr("doc_id", "binary(text) AS data").repartition(2)
    inverted_index, actual = {}, []
    for doc_id, text in texts.items():
        for position, seed in enumerate(zip(text, text[1:], text[2:])):
            inverted_index.setdefault(seed, []).append((doc_id, position))
    expected = [
        (
            doc_id,
            position,
            len(postings),
            postings[0][0] < doc_id,
            doc_id < postings[-1][0],
        )
        for postings in map(sorted, inverted_index.values())
        for doc_id, position in postings
        if postings[0][0] < postings[-1][0]
    ]
    for shard in range(sweeping._SHARES):
        shared_seeds = sweeping._shared_seeds(binary_docs, config, shard, 8)
        assert 0 < count_shuffled_rows(shared_seeds, "seed") <= 32
        doc_ids, _, *other_columns = unpack_bundles(
            shared_seeds.toArrow().to_batches(), sweeping._SHARED, "doc_id"
        )
        actual += zip(*(column.tolist() for column in (doc_ids, *other_columns)))
    assert sorted(actual) == sorted(expected)
