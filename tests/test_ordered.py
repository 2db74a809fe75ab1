"""Tests that operators which split groups into ranges match the result of sorting each group in full."""

import random
from itertools import pairwise
from statistics import median

from millpond.operators import ordered
from tests.made_up import make_dataframe, collect_sorted_rows


def make_skewed_groups(
    num_rows: int, values: list[int], seed: int
) -> list[tuple[str | None, int]]:
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", "hot", "hot", "cold", None]), rng.choice(values))
        for _ in range(num_rows)
    ]


def group_sorted_values(rows: list[tuple]) -> dict:
    return {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key in {key for key, _ in rows}
    }


def test_running_totals_accumulate_across_ranges(spark, scratch):
    rows = sorted(set(make_skewed_groups(500, list(range(1000)), seed=4)), key=repr)
    totals_df = ordered.with_running_total(
        make_dataframe(spark, rows, "key string, n int"), ["key"], ["n"], "n", scratch
    )
    assert set(collect_sorted_rows(totals_df)) == {
        (key, value, sum(values[: position + 1]), sum(values))
        for key, values in group_sorted_values(rows).items()
        for position, value in enumerate(values)
    }


def test_medians_are_exact(spark, scratch):
    rows = [
        *make_skewed_groups(200, list(range(40)), seed=5),
        ("one", 3),
        ("two", 1),
        ("two", 4),
    ]
    input_df = make_dataframe(
        spark, [*rows, ("two", None), ("none", None)], "key string, n int"
    )
    expected = {
        key: median(values) for key, values in group_sorted_values(rows).items()
    }
    assert (
        dict(collect_sorted_rows(ordered.exact_median(input_df, ["key"], "n", scratch)))
        == expected
    )


def test_detects_sequence_gaps_within_and_across_ranges(spark):
    boundary_values = [
        boundary + delta
        for boundary in (-(2**20), 0, 2**20, 2**40)
        for delta in range(-3, 4)
    ]
    rows = make_skewed_groups(80, boundary_values, seed=6)
    expected = set()
    for key, values in group_sorted_values(rows).items():
        gaps = [high - low - 1 for low, high in pairwise(values) if high - low > 1]
        expected.add(
            (
                key,
                len(values),
                len(set(values)),
                values[0],
                values[-1],
                len(gaps),
                max(gaps, default=0),
            )
        )
    assert (
        set(
            collect_sorted_rows(
                ordered.summarize_sequence_gaps(
                    make_dataframe(spark, rows, "key string, n bigint"), ["key"], "n"
                )
            )
        )
        == expected
    )


def test_find_earliest_in_range_uses_inclusive_bounds(spark):
    probes, events = (
        make_skewed_groups(num_rows, list(range(-100, 100)), seed=num_rows)
        for num_rows in (300, 60)
    )
    matches_by_probe = {
        (key, probe_position): [
            position
            for event_key, position in events
            if event_key == key and abs(position - probe_position) <= 5
        ]
        for key, probe_position in probes
    }
    input_dfs = (
        make_dataframe(spark, rows, "key string, at bigint")
        for rows in (probes, events)
    )
    result_df = ordered.find_earliest_in_range(*input_dfs, ["key"], "at", reach=5)
    assert set(collect_sorted_rows(result_df)) == {
        (*probe, min(positions))
        for probe, positions in matches_by_probe.items()
        if positions
    }
