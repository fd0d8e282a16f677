"""Intersect two tokenizations of the same bytes, each given as a list of token end offsets.

Each offset in the shorter list is located in the longer one by galloping (exponential) search:
starting from the previous result, the step doubles until it overshoots, then a binary search
finishes the lookup. The resulting rank shows whether the offset is in both lists, and consecutive
ranks show which tokens overlap. See Bentley and Yao, "An almost optimal algorithm for unbounded
searching" (1976).
"""

from typing import NamedTuple

import numpy as np

from batchbook.llm.words import concat_ranges

# The shorter list is split into chunks of this many offsets, and the search is vectorized across
# the chunks.
SEARCH_CHUNK_LENGTH = 64


class Intersection(NamedTuple):
    """Matching token indices. Each field is a pair of arrays indexing the first and second list.

    Attributes:
        common: Tokens that end at the same offset, and therefore mark the end of an aligned group.
        links: Tokens that overlap by at least one byte.
    """

    common: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]


def intersect_offsets(first: np.ndarray, second: np.ndarray) -> Intersection:
    """Intersect two strictly increasing lists of positive end offsets with the same last offset."""
    if len(first) > len(second):
        return Intersection(*[pair[::-1] for pair in intersect_offsets(second, first)])
    ranks = galloping_ranks(first, second)
    is_common = second[ranks] == first
    overlap_starts = np.append(0, ranks + is_common)[:-1]
    n_overlaps = ranks - overlap_starts + 1
    return Intersection(
        (np.flatnonzero(is_common), ranks[is_common]),
        (
            np.repeat(np.arange(len(first)), n_overlaps),
            concat_ranges(overlap_starts, n_overlaps),
        ),
    )


def galloping_ranks(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each offset in ``shorter``, count the offsets in ``longer`` that are less than it."""
    ranks = np.empty(len(shorter), np.int64)
    cursors = np.zeros_like(ranks[::SEARCH_CHUNK_LENGTH])
    for position in range(min(SEARCH_CHUNK_LENGTH, len(shorter))):
        targets = shorter[position::SEARCH_CHUNK_LENGTH].copy()
        cursors = ranks[position::SEARCH_CHUNK_LENGTH] = _galloping_search(
            longer, targets, cursors[: len(targets)]
        )
    return ranks


def _galloping_search(
    offsets: np.ndarray, targets: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Return the index of the first offset >= each target, starting from the target's cursor."""
    lows = cursors.copy()
    highs = cursors.copy()
    stride = 1
    active = np.flatnonzero(offsets[highs] < targets)
    while len(active):
        lows[active] = highs[active] + 1
        highs[active] = probes = np.minimum(highs[active] + stride, len(offsets) - 1)
        active = active[offsets[probes] < targets[active]]
        stride = 2 * stride

    unresolved = np.flatnonzero(lows < highs)
    while len(unresolved):
        midpoints = (lows[unresolved] + highs[unresolved]) // 2
        is_below_target = offsets[midpoints] < targets[unresolved]
        lows[unresolved[is_below_target]] = midpoints[is_below_target] + 1
        highs[unresolved[~is_below_target]] = midpoints[~is_below_target]
        unresolved = unresolved[lows[unresolved] < highs[unresolved]]
    return highs
