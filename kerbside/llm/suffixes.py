"""Suffix array and longest previous factor (LPF) computation for a single partition of the text."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes. Each suffix must be at least that long.

    Returns the sort order as indexes into ``positions``, and the length of each suffix's longest common prefix (LCP)
    with its predecessor in that order.
    """
    prefixes = sliding_window_view(text, depth)[positions]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with an earlier suffix, or 0 if below ``at_least``.

    ``order`` is a suffix array and ``lcp`` is its LCP array. A suffix's best earlier match is the nearest entry above
    or below it in suffix order that starts earlier in the text (Crochemore and Ilie, 2008).
    """
    lcp_above = _match_with_previous_smaller(order, lcp, at_least)
    lcp_below = _match_with_previous_smaller(
        order[::-1], np.roll(lcp, -1)[::-1], at_least
    )[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(lcp_above, lcp_below)
    return np.where(factors >= at_least, factors, 0)


def _match_with_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Compute each suffix's LCP with its previous smaller value in ``order``, using pointer jumping.

    A search stops early once its match length drops below ``at_least``.
    """
    nearest = np.arange(len(order)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(order))
    while True:
        active = active[
            (match_lengths[active] >= at_least)
            & (order[nearest[active]] > order[active])
        ]
        if not len(active):
            return match_lengths
        skipped = nearest[active]
        match_lengths[active], nearest[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            nearest[skipped],
        )
