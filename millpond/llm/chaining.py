"""Find near-duplicate passages in two texts by collinear chaining of their seed matches, followed by alignment."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise, product
from typing import NamedTuple

# A seed's word offsets in the target text and the source text.
Match = tuple[int, int]

# After a mismatch, the alignment resynchronises if this many words match after skipping a few in either text.
RESYNC_WORDS = 3
_MAX_SKIP = 4
_SKIPS = sorted(
    product(range(_MAX_SKIP + 1), repeat=2),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)[1:]
# X-drop threshold: a burst of about this many edits ends a passage, so a long match cannot absorb a new paragraph.
MAX_DROP = 12
# Floating-point tolerance, so that an identity exactly at the threshold is not rounded below it.
EPSILON = 1e-6


class AlignmentStep(NamedTuple):
    """An alignment segment: its word counts in the target (``ours``) and source (``theirs``), and its edit count."""

    ours: int
    theirs: int
    edits: int


class _PrefixMaxima:
    """A Fenwick tree for prefix maximum queries, exclusive of the queried position."""

    def __init__(self, size: int, min_entry: tuple):
        self._cells = [min_entry] * (size + 1)

    def offer(self, position: int, entry: tuple) -> None:
        position += 1
        while position < len(self._cells) and self._cells[position] < entry:
            self._cells[position] = entry
            position += position & -position

    def best_before(self, position: int) -> tuple:
        best = self._cells[0]
        while position:
            best = max(best, self._cells[position])
            position &= position - 1
        return best


def chain(matches: Sequence[Match], max_gap: int) -> list[list[Match]]:
    """Group matches into collinear chains, highest score first, in O(n log n).

    The match reward equals the penalty for a gap of ``max_gap`` words in both texts. The penalty is a difference of
    position sums, so a match's best predecessor is a prefix maximum over source positions. Chains are split at gaps
    wider than ``max_gap``.
    """
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(matches, key=lambda match: (match[0], -match[1]))
    source_positions = sorted({source_pos for _, source_pos in matches})
    tree = _PrefixMaxima(len(source_positions), (0, -1))
    scores, predecessors = [], []
    for index, (target_pos, source_pos) in enumerate(matches):
        rank = bisect_left(source_positions, source_pos)
        prefix_max, best = tree.best_before(rank)
        carried_score = prefix_max - target_pos - source_pos
        scores.append(2 * max_gap + max(carried_score, 0))
        within_gap = (
            best >= 0
            and max(target_pos - matches[best][0], source_pos - matches[best][1])
            <= max_gap
        )
        predecessors.append(best if within_gap else -1)
        tree.offer(rank, (scores[-1] + target_pos + source_pos, index))

    chains, unused = [], set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        anchors = []
        while index in unused:
            unused.remove(index)
            anchors.append(matches[index])
            index = predecessors[index]
        if anchors:
            chains.append(anchors[::-1])
    return chains


def aligned_passages(
    target: list[bytes],
    source: list[bytes],
    anchors: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, identity)`` for each passage along a chain that meets the length and identity thresholds.

    Offsets refer to ``target``, and identity is one minus the edits per word. Passages may overlap: in repetitive text
    a chain can leave a diagonal before its match ends, so each run of anchors on one diagonal is also aligned separately.
    """
    yield from _align(target, source, anchors, min_words, min_identity)
    diagonal_runs = [
        list(run) for _, run in groupby(anchors, lambda match: match[0] - match[1])
    ]
    for run in diagonal_runs if len(diagonal_runs) > 1 else ():
        offset = max(0, run[0][1] - min_words)
        source_window = source[offset : run[-1][1] + min_words]
        shifted = [(i, j - offset) for i, j in run]
        yield from _align(target, source_window, shifted, min_words, min_identity)


def extend_passages(
    target: tuple,
    source: tuple,
    starts: Iterable[Match],
    cache: dict,
    min_words: int,
    min_identity: float,
    edge_words: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, identity)`` for the longest passage from each start that ends in ``edge_words`` equal words.

    Uses wavefront alignment: for each successive edit count, every diagonal is extended as far as possible. A start is
    skipped if an earlier alignment passed through it at its peak score, or if an alignment from the same target
    position has already examined the same source words. ``cache`` stores those words by start and length, for reuse
    with the next source of the same target.
    ``starts`` must be sorted. It is consumed lazily: each start is read only after the previous passage is yielded.
    """
    max_edit_rate = 1 - min_identity
    peak_scores = {}
    n_target = len(target)
    n_source = len(source)
    for start, source_start in starts:
        contexts = cache.setdefault(start, {})
        if any(
            source[source_start : source_start + length] in seen
            for length, seen in contexts.items()
        ):
            continue
        diagonal = source_start - start
        n_matched = _count_matching_words(target, source, start, source_start)
        if (
            n_matched < edge_words
            or peak_scores.get((diagonal, start + n_matched), -1)
            >= n_matched * max_edit_rate
        ):
            continue
        wavefront = {diagonal: start + n_matched}
        edits = 0
        best_score = 0.0
        longest = (0, 0)
        max_source_pos = 0
        while wavefront:
            next_wavefront = {}
            for diagonal, i in wavefront.items():
                j = i + diagonal
                while i < n_target and j < n_source and target[i] == source[j]:
                    i, j = i + 1, j + 1
                if j > max_source_pos:
                    max_source_pos = j
                score = (i - start) * max_edit_rate - edits + EPSILON
                if score >= best_score:
                    best_score = peak_scores[diagonal, i] = score
                elif score < best_score - MAX_DROP - EPSILON:
                    continue
                if (
                    score >= 0
                    and i > longest[0]
                    and target[i - edge_words : i] == source[j - edge_words : j]
                ):
                    longest = i, edits
                if i < n_target:
                    if j < n_source and next_wavefront.get(diagonal, -1) <= i:
                        next_wavefront[diagonal] = i + 1
                    if next_wavefront.get(diagonal - 1, -1) <= i:
                        next_wavefront[diagonal - 1] = i + 1
                if j < n_source and next_wavefront.get(diagonal + 1, -1) < i:
                    next_wavefront[diagonal + 1] = i
            wavefront, edits = next_wavefront, edits + 1
        contexts.setdefault(max_source_pos + 1 - source_start, set()).add(
            source[source_start : max_source_pos + 1]
        )
        if (n_words := longest[0] - start) >= min_words:
            yield start, longest[0], 1 - longest[1] / n_words


def edit_distance(target: Sequence, source: Sequence) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(source) + 1))
    for target_word in target:
        prev_row, row = row, [row[0] + 1]
        for column, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[column] + (target_word != source_word),
                    prev_row[column + 1] + 1,
                    row[column] + 1,
                )
            )
    return row[-1]


def _align(
    target: list[bytes],
    source: list[bytes],
    anchors: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, int, float]]:
    """Align the texts between anchors, and extend past the outer anchors until resynchronisation fails."""
    (first, source_first), (last, source_last) = anchors[0], anchors[-1]
    left_steps = _extend_alignment(
        target[max(0, first - 2 * source_first) : first][::-1],
        source[:source_first][::-1],
    )
    steps = left_steps[::-1]
    for (start, source_start), (end, source_end) in pairwise(anchors):
        steps += _align_gap(target[start:end], source[source_start:source_end])
    steps += _extend_alignment(
        target[last : last + 2 * (len(source) - source_last)], source[source_last:]
    )

    lengths = [step.ours for step in steps]
    if sum(lengths) < min_words:
        return
    positions = list(
        accumulate(lengths, initial=first - sum(lengths[: len(left_steps)]))
    )
    scores = [step.ours * (1 - min_identity) - step.edits + 1e-9 for step in steps]
    for start, end in _high_scoring_segments(scores):
        if (n_words := positions[end] - positions[start]) >= min_words:
            yield positions[start], positions[end], 1 - sum(
                step.edits for step in steps[start:end]
            ) / n_words


def _count_matching_words(
    target: list[bytes], source: list[bytes], target_pos: int = 0, source_pos: int = 0
) -> int:
    n_matched = 0
    limit = min(len(target) - target_pos, len(source) - source_pos)
    while (
        n_matched < limit
        and target[target_pos + n_matched] == source[source_pos + n_matched]
    ):
        n_matched += 1
    return n_matched


def _extend_alignment(target: list[bytes], source: list[bytes]) -> list[AlignmentStep]:
    """Align the prefixes of two texts, stopping at the first mismatch where resynchronisation fails."""
    steps, i, j = [], 0, 0
    while True:
        n_matched = _count_matching_words(target, source, i, j)
        steps.append(AlignmentStep(n_matched, n_matched, 0))
        i, j = i + n_matched, j + n_matched
        if set(target[i : i + _MAX_SKIP + 1]).isdisjoint(source[j : j + _MAX_SKIP + 1]):
            return steps
        for target_skip, source_skip in _SKIPS:
            window = target[i + target_skip : i + target_skip + RESYNC_WORDS]
            if (
                len(window) == RESYNC_WORDS
                and window == source[j + source_skip : j + source_skip + len(window)]
            ):
                steps.append(
                    AlignmentStep(
                        target_skip, source_skip, max(target_skip, source_skip)
                    )
                )
                i, j = i + target_skip, j + source_skip
                break
        else:
            return steps


def _align_gap(target: list[bytes], source: list[bytes]) -> list[AlignmentStep]:
    """Align the gap between two anchors by extending inwards from both, using edit distance for the remainder."""
    if target == source:
        return [AlignmentStep(len(target), len(target), 0)]
    # Strip the common suffix first, so that extending from the first anchor cannot consume part of it.
    n_suffix = _count_matching_words(target[::-1], source[::-1])
    sides = []
    target = target[: len(target) - n_suffix]
    source = source[: len(source) - n_suffix]
    for _ in ("start", "end"):
        sides.append(_extend_alignment(target, source))
        target = target[sum(step.ours for step in sides[-1]) :][::-1]
        source = source[sum(step.theirs for step in sides[-1]) :][::-1]
    return [
        *sides[0],
        AlignmentStep(len(target), len(source), edit_distance(target, source)),
        *sides[1][::-1],
        AlignmentStep(n_suffix, n_suffix, 0),
    ]


def _high_scoring_segments(scores: list[float]) -> Iterator[tuple[int, int]]:
    """Yield step ranges whose running score stays non-negative and within ``MAX_DROP`` of its peak, ending at the peak."""
    start = 0
    while start < len(scores):
        total, best, end = 0.0, 0.0, start
        for index in range(start, len(scores)):
            total += scores[index]
            if total >= best:
                best, end = total, index + 1
            elif total < max(0.0, best - MAX_DROP):
                break
        if end > start:
            yield start, end
        start = max(end, start + 1)
