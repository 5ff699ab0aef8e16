"""Patience diff: align two sequences using elements that occur exactly once in each as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby

Pair = tuple[int, int]


def index_positions(
    values: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    """Map each value to its positions in the range `[start, end)`."""
    positions = defaultdict(list)
    for pos in range(start, end):
        positions[values[pos]].append(pos)
    return positions


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest chain of pairs that increases in both coordinates, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in sorted(pairs):
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    left_positions: dict[Hashable, list[int]],
    right_positions: dict[Hashable, list[int]],
) -> list[Pair]:
    """Select anchors from values that are unique on both sides, falling back to pairing repeated values in order."""
    common = [
        (positions, right_positions[value])
        for value, positions in left_positions.items()
        if value in right_positions
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    return _longest_increasing_subsequence(
        [
            pair
            for left, right in unique or common
            for pair in zip(left, right, strict=False)
        ]
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return position pairs of matching values, in increasing order on both sides."""
    aligned: list[Pair] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        # Extend each anchor over adjacent matching values, even if they are not unique.
        while (
            0 < left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            aligned.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end < len(left)
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            aligned.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        anchors = _find_anchors(
            index_positions(left, left_start, left_end),
            index_positions(right, right_start, right_end),
        )
        for left_pos, right_pos in anchors:
            gaps.append((left_start, left_pos, right_start, right_pos))
            left_start = left_pos + 1
            right_start = right_pos + 1
        if anchors:
            gaps.append((left_start, left_end, right_start, right_end))
        aligned += anchors
    return sorted(aligned)


def runs(aligned: Iterable[Pair]) -> Iterator[range]:
    """Yield the range of left positions for each run of pairs that is consecutive on both sides."""
    for _, run in groupby(
        enumerate(aligned),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    ):
        positions = [pos for _, (pos, _) in run]
        yield range(positions[0], positions[-1] + 1)
