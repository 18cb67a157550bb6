"""Tests for sliding window counts against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from clickloom.operators.sliding import (
    Windows,
    pane_counts,
    sliding_counts,
    sliding_distinct_counts,
    sliding_top,
)
from tests.support import assert_rows

RNG = random.Random(2)
# Timestamps are dense around zero, with outliers that leave gaps longer than a window.
TIMES = [*(RNG.randint(-90, 90) for _ in range(300)), 400, 460, 461, 1000]
EVENTS = [
    (ts, RNG.choice("aaabbcdefg"), RNG.choice([None, *range(12)])) for ts in TIMES
]

parametrize_windows = pytest.mark.parametrize(
    "windows",
    [Windows(60, 5), Windows.tumbling(20), Windows(30, 10).ending_in(-15, 425)],
    ids=str,
)


@pytest.fixture
def events(table):
    return table("ts bigint, key string, member int", EVENTS)


def members_by_window(windows):
    groups = defaultdict(list)
    for ts, key, member in EVENTS:
        for end in range(ts + 1, ts + windows.size + 1):
            if end % windows.slide == 0 and windows.after < end <= windows.until:
                groups[end, key].append(member)
    return groups


@parametrize_windows
def test_sliding_counts(events, windows):
    expected = [
        (*window, len(members))
        for window, members in members_by_window(windows).items()
    ]
    assert_rows(
        sliding_counts(pane_counts(events, ["key"], windows), ["key"], windows),
        expected,
    )


@parametrize_windows
def test_sliding_distinct_counts(events, windows):
    panes = pane_counts(events, ["key", "member"], windows)
    expected = [
        (*window, len(members), len(set(members) - {None}))
        for window, members in members_by_window(windows).items()
    ]
    assert_rows(sliding_distinct_counts(panes, ["key"], "member", windows), expected)


@parametrize_windows
def test_sliding_top_breaks_ties_by_key(events, windows):
    ranks, expected = Counter(), []
    for (end, key), members in sorted(
        members_by_window(windows).items(), key=lambda item: (-len(item[1]), item[0])
    ):
        ranks[end] += 1
        if ranks[end] <= 3:
            expected.append((end, key, len(members), ranks[end]))
    assert_rows(
        sliding_top(pane_counts(events, ["key"], windows), "key", windows, 3), expected
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (10, 0), (5, 10)])
def test_size_must_be_a_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        Windows(size, slide)
