"""Tests that compare the interval operators with brute-force pairwise or per-second implementations."""

from collections import Counter, namedtuple
from random import Random

import pytest

from kerbside.functions.times import DAY
from kerbside.operators import intervals
from kerbside.operators.intervals import overlaps
from kerbside.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, count_shuffled_rows

Span = namedtuple("Span", "id key start_at end_at")
SPAN_SCHEMA = "id int, key string, start_at bigint, end_at bigint"
HOT_KEY_ROW_COUNT = 20_000


def generate_random_spans(seed: int, count: int = 60) -> list[Span]:
    """Generate intervals clustered around midnight, before and after the Unix epoch. A few last a day or more."""
    rng = Random(seed)
    spans = []
    for span_id in range(count):
        start = (
            rng.randrange(-3, 4) * DAY
            + rng.choice([-1800, -900, 0, 900, 40_000])
            + rng.randint(-2, 2)
        )
        duration = (
            rng.choice([1, 2, 3, 898, 900, 1800])
            if rng.random() < 0.95
            else rng.choice([DAY, 3 * DAY])
        )
        spans.append(Span(span_id, rng.choice("aab"), start, start + duration))
    return spans


def get_overlap_seconds(a: Span, b: Span) -> range:
    return (
        range(max(a.start_at, b.start_at), min(a.end_at, b.end_at))
        if a.key == b.key
        else range(0)
    )


def sessionize_spans(spans: list[Span], gap: int) -> list[list[Span]]:
    sessions = []
    for span in sorted(spans, key=lambda span: (span.key, span.start_at)):
        if sessions and any(
            other.key == span.key and span.start_at <= other.end_at + gap
            for other in sessions[-1]
        ):
            sessions[-1].append(span)
        else:
            sessions.append([span])
    return sessions


@pytest.fixture(params=[1, 2])
def spans(request):
    return generate_random_spans(request.param)


def test_label_runs(spark, spans):
    labelled_df = intervals.label_runs(
        create_small_dataframe(spark, spans, SPAN_SCHEMA), "key"
    )
    expected = [
        (span.id, run[0].start_at)
        for run in sessionize_spans(spans, gap=0)
        for span in run
    ]
    assert_same_rows(labelled_df.select("id", "run_start").collect(), expected)


def test_sessions_can_be_merged_incrementally(spark, spans):
    df = create_small_dataframe(spark, spans, SPAN_SCHEMA).selectExpr("*", "1L AS n")
    initial_df = intervals.merge_sessions(df.filter("id < 30"), "key", 900, ["n"])
    merged_df = intervals.merge_sessions(
        initial_df.unionByName(df.filter("id >= 30").drop("id")), "key", 900, ["n"]
    )
    sessions = sessionize_spans(spans, gap=900)
    assert_same_rows(
        merged_df.collect(),
        [
            (s[0].key, s[0].start_at, max(span.end_at for span in s), len(s))
            for s in sessions
        ],
    )


def test_concurrency(spark, spans):
    expected = []
    for key in "ab":
        key_spans = [span for span in spans if span.key == key]
        active_counts = Counter(
            second for span in key_spans for second in range(span.start_at, span.end_at)
        ).values()
        expected.append(
            (
                key,
                len(key_spans),
                len(active_counts),
                sum(count > 1 for count in active_counts),
                max(active_counts),
            )
        )
    assert_same_rows(
        intervals.concurrency(
            create_small_dataframe(spark, spans, SPAN_SCHEMA), "key"
        ).collect(),
        expected,
    )


def test_coverage(spark, spans):
    windows = [*generate_random_spans(7), Span(-1, "unobserved", 0, 10)]
    expected = []
    for window in windows:
        intersections = [
            seconds for span in spans if (seconds := get_overlap_seconds(window, span))
        ]
        expected.append((*window, len(intersections), len(set().union(*intersections))))
    windows_df = create_small_dataframe(spark, windows, SPAN_SCHEMA)
    result_df = intervals.coverage(
        windows_df, create_small_dataframe(spark, spans, SPAN_SCHEMA), "key"
    )
    assert_same_rows(result_df.collect(), expected)


def test_range_aggregates(spark, spans):
    points = [
        (span.key, span.start_at, span.id)
        for span in generate_random_spans(8, count=200)
    ]
    expected = []
    for window in spans:
        values = [
            value
            for key, ts, value in points
            if key == window.key and window.start_at <= ts < window.end_at
        ]
        if values:
            expected.append((*window, len(values), sum(values), max(values)))
    points_df = create_small_dataframe(
        spark, points, "key string, at bigint, value int"
    )
    result_df = intervals.range_aggregates(
        create_small_dataframe(spark, spans, SPAN_SCHEMA), points_df, "key"
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("count", [60, 1500])
def test_overlap_totals(spark, count):
    spans = generate_random_spans(count, count)
    match_counts = Counter()
    overlap_seconds = Counter()
    for left in spans[::2]:
        for right in spans[1::2]:
            if intersection := get_overlap_seconds(left, right):
                match_counts[left.id % 5, right.id % 5] += 1
                overlap_seconds[left.id % 5, right.id % 5] += len(intersection)
    df = create_small_dataframe(spark, spans, SPAN_SCHEMA).selectExpr(
        "*", "id % 2 = 0 AS side", "id % 5 AS label"
    )
    result_df = intervals.overlap_totals(df, "key", "side", "label")
    assert_same_rows(
        result_df.collect(),
        [
            (*labels, match_counts[labels], overlap_seconds[labels])
            for labels in match_counts
        ],
    )


def test_very_long_overlap_materializes_few_rows(spark, monkeypatch):
    far_future = 7000 * 365 * DAY
    row_counts = []
    original_materialize = overlaps.materialize
    monkeypatch.setattr(
        overlaps,
        "materialize",
        lambda df, name: row_counts.append(df.count())
        or original_materialize(df, name),
    )
    spans = [
        Span(0, "a", 10, far_future),
        Span(1, "a", 70, far_future + 5),
        Span(3, "a", 3 * DAY, 3 * DAY + 30),
    ]
    spans_df = create_small_dataframe(spark, spans, SPAN_SCHEMA).selectExpr(
        "*", "id % 2 = 0 AS side"
    )
    result_df = intervals.overlap_totals(spans_df, "key", "side", "id")
    assert_same_rows(result_df.collect(), [(0, 1, 1, far_future - 70), (0, 3, 1, 30)])
    assert sum(row_counts) < 10


@pytest.fixture
def crowd(spark):
    """Return overlapping intervals for two keys over twelve days, with unique start and end times."""
    time_exprs = ["id * 50 AS start_at", "id * 50 + 175 AS end_at"]
    return spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "id % 2 AS key", *time_exprs, "id % 3 = 0 AS side", "id % 50 AS label"
    )


def test_concurrency_shuffles_each_interval_once(crowd):
    assert (
        HOT_KEY_ROW_COUNT
        <= count_shuffled_rows(intervals.concurrency(crowd, "key"))
        < 1.1 * HOT_KEY_ROW_COUNT
    )


def test_overlap_materialization_shuffles_each_interval_once(crowd, monkeypatch):
    shuffled_counts = []
    monkeypatch.setattr(
        overlaps,
        "materialize",
        lambda df, name: shuffled_counts.append(count_shuffled_rows(df)) or df,
    )
    intervals.overlap_totals(crowd, "key", "side", "label")
    assert HOT_KEY_ROW_COUNT <= sum(shuffled_counts) < 1.1 * HOT_KEY_ROW_COUNT


def test_windows_are_not_shuffled_per_bucket_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    windows_df = session.range(1000).selectExpr(
        "id AS key", "id AS start_at", "id + 8 * 3600 AS end_at"
    )
    points_df = session.range(1000).selectExpr(
        "id AS key", "2 * id AS at", "id AS value"
    )
    assert (
        2000
        <= count_shuffled_rows(intervals.range_aggregates(windows_df, points_df, "key"))
        <= 4000
    )


def test_concurrency_handles_null_key_across_day_boundaries(spark):
    spans = [
        Span(0, None, 10, 3 * DAY),
        Span(1, None, DAY + 5, DAY + 25),
        Span(2, None, 3 * DAY, 3 * DAY + 1),
    ]
    result_df = intervals.concurrency(
        create_small_dataframe(spark, spans, SPAN_SCHEMA), "key"
    )
    assert_same_rows(result_df.collect(), [(None, 3, 3 * DAY - 9, 20, 2)])
