"""Tests for source mixing against a slot-by-slot reference scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from kerbside.llm import jobs, mixing
from kerbside.llm.mixing import OTHER_SOURCES, mix_sources, compute_temperature_weights
from kerbside.sources.tables import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows


def make_source_documents(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_small_dataframe(
        spark, enumerate(sources), "doc_id bigint, source string"
    )


def schedule_earliest_deadline_first(weights, block_counts):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    slot_counts, schedule = Counter(), []
    while True:
        released = [
            source
            for source in shares
            if math.floor(slot_counts[source] / shares[source]) <= len(schedule)
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((slot_counts[source] + 1) / shares[source]),
                source,
            ),
        )
        if slot_counts[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, slot_counts[source]))
        slot_counts[source] += 1


def compute_max_deviation(rows):
    weights = {row.source: row.weight for row in rows}
    slot_counts, max_deviation = Counter(), 0
    for slot, source in sorted({(row.slot, row.source) for row in rows}):
        slot_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(slot_counts[name] - weight * (slot + 1))
                for name, weight in weights.items()
            ),
        )
    return max_deviation


def test_mix_matches_earliest_deadline_first_schedule(spark, many_tasks):
    # Sorting by deadline alone would put the heavy source several blocks ahead of its target share.
    weights = {"heavy": 11, "middle": 3, **dict.fromkeys("abcdefghi", 1)}
    block_counts = {source: 3 * weight + 2 for source, weight in weights.items()}
    mixed_df = mix_sources(
        make_source_documents(
            spark, {source: 2 * count for source, count in block_counts.items()}
        ),
        weights,
        block_size=2,
    )
    rows = mixed_df.collect()
    selected = [row for row in rows if row.selected]
    assert (
        len(rows)
        == 2 * sum(block_counts.values())
        == len({row.position for row in rows})
    )
    assert sorted(
        {(row.slot, row.source, row.block) for row in selected}
    ) == schedule_earliest_deadline_first(weights, block_counts)
    assert sorted(row.position for row in selected) == list(range(len(selected)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert compute_max_deviation(selected) < 1


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 612_347, "b": 301_009, "c": 80_021, "d": 5_897, "e": 726},
        dict(
            zip("abcdefghijkl", [2003, 997, 499, 251, 127, 61, 59, 53, 47, 43, 41, 41])
        ),
        {"a": 3000, "b": 1000, "c": 1},
    ],
)
def test_fine_grained_weights_match_reference_across_arbitrary_span_boundaries(
    spark, monkeypatch, weights
):
    monkeypatch.setattr(mixing, "_MIN_SPAN_SLOTS", 1)
    shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    block_counts = {source: math.ceil(9000 * share) for source, share in shares.items()}
    selected = (
        mix_sources(make_source_documents(spark, block_counts), shares, block_size=1)
        .filter("selected")
        .collect()
    )
    assert sorted(
        (row.slot, row.source, row.block) for row in selected
    ) == schedule_earliest_deadline_first(weights, block_counts)
    assert {
        row.source: row.weight for row in selected
    } == shares and compute_max_deviation(selected) < 1


def test_unlisted_sources_share_a_weight_and_zero_weight_sources_get_no_slot(spark):
    docs = make_source_documents(spark, {"web": 3, "spam": 1, "blog": 1, None: 1})
    rows = mix_sources(
        docs, {"web": 0.25, "spam": 0, "absent": 0.5, OTHER_SOURCES: 0.25}, block_size=1
    ).collect()
    assert sorted(row.slot for row in rows if row.source == "web" and row.selected) == [
        0,
        2,
        4,
    ]
    assert sorted(
        row.slot for row in rows if row.source in ("blog", None) and row.selected
    ) == [1, 3]
    assert [
        (row.weight, row.slot, row.selected) for row in rows if row.source == "spam"
    ] == [(0, None, False)]


def test_order_within_source_depends_on_seed_not_partitioning(spark):
    docs = make_source_documents(spark, {"web": 40})
    runs = [(docs, 1), (docs.repartition(3), 1), (docs, 2)]
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(mix_sources(df, {"web": 1}, seed=seed)) for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_small_sources_have_their_own_weights(spark):
    docs = make_source_documents(
        spark, {"web": 100, "books": 25, "a": 1, "b": 1, None: 2}
    )
    assert dict(compute_temperature_weights(docs).collect()) == {
        "web": 10,
        "books": 5,
        "a": 1,
        "b": 1,
        OTHER_SOURCES: math.sqrt(2),
    }


def test_dominant_source_is_downsampled_among_many_small_sources(spark, many_tasks):
    doc_counts = {"hot": 3000, **{f"small{i}": 17 + i % 4 for i in range(300)}}
    docs = make_source_documents(spark, doc_counts)
    rows = mix_sources(docs, compute_temperature_weights(docs)).collect()
    total_weight = sum(map(math.sqrt, doc_counts.values()))
    shares = {
        source: math.sqrt(count) / total_weight for source, count in doc_counts.items()
    }
    assert {row.source: row.weight for row in rows} == pytest.approx(shares, rel=1e-4)
    assert len({row.position for row in rows}) == sum(doc_counts.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    selected = [row for row in rows if row.selected]
    assert compute_max_deviation(selected) < 1
    assert sum(row.source == "hot" for row in selected) < 0.05 * len(selected)


def test_schedule_matches_reference_when_weights_are_too_large_to_broadcast(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(mixing, "fits_broadcast", lambda df: False)
    weights = {"hot": 700, **{f"small{i}": 1 + i % 5 for i in range(200)}}
    block_counts = {source: weight + 1 for source, weight in weights.items()}
    weights_df = create_small_dataframe(
        spark, weights.items(), "source string, weight bigint"
    )
    selected = (
        mix_sources(
            make_source_documents(spark, block_counts), weights_df, block_size=1
        )
        .filter("selected")
        .collect()
    )
    assert sorted(
        (row.slot, row.source, row.block) for row in selected
    ) == schedule_earliest_deadline_first(weights, block_counts)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_source_documents(spark, {}), {"web": -1})


def test_job_keeps_sources_within_one_block_of_target_share_without_python_workers(
    spark, medium_dir
):
    mixed_df = jobs.source_mix(spark, medium_dir)
    assert compute_max_deviation(mixed_df.filter("selected").collect()) < 1
    assert not [
        operator
        for operator in ("Python", "Arrow", "ExistingRDD")
        if operator in get_physical_plan(mixed_df)
    ]
