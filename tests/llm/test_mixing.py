"""Tests for cube sampling invariants, capped source targets and source mixing."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.cube import flight, fly_and_land, landing
from barloom.llm.mixing import (
    MixConfig,
    cycling_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    expand_plan_to_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
    split_words,
)


def make_docs_with_source(spark, rows):
    return make_docs_df(spark, rows, ", source string")


def reference_capped_targets(sizes: dict, cap: int = 3) -> dict:
    """Compute targets for cycling weights 1, 2, 3 by iteratively redistributing any excess over the cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while weights:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        finalized = {
            source: cap * sizes[source]
            for source in shares
            if shares[source] > cap * sizes[source]
        } or shares
        targets |= finalized
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in finalized
        }
    return targets


def group_by_source(plan) -> dict:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(1, 3), st.integers(0, 5_000)),
        min_size=1,
        max_size=30,
    ),
    st.randoms(),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, rng
):
    probs, doc_counts, tokens = zip(*units)
    balancing_vars = np.column_stack([tokens, doc_counts])
    updated_probs = flight(probs, balancing_vars, rng)
    assert (
        all(0 <= prob <= 1 for prob in updated_probs)
        and sum(0 < prob < 1 for prob in updated_probs) <= 2
    )
    for counts in (doc_counts, tokens):
        assert np.dot(updated_probs, counts) == pytest.approx(
            np.dot(probs, counts), abs=1e-5
        )
    assert set(landing(updated_probs, rng)) <= {0, 1}


@pytest.mark.parametrize("draw", [flight, fly_and_land])
def test_sampling_preserves_inclusion_probabilities(draw):
    probs = [0.3, 0.3, 0.3, 0.5, 0.7, 0.9, 0.4, 0.1]
    tokens = [3_000, 5, 40, 40, 40, 300, 0, 77]
    samples = [
        draw(probs, np.column_stack([tokens, [1] * 8]), random.Random(seed))
        for seed in range(4_000)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(probs, abs=0.03)


@pytest.mark.parametrize("one, other", [(0.6, 0.3), (0.8, 0.7)])
def test_landing_phase_minimizes_expected_error_among_unbiased_designs(one, other):
    def abs_error(outcome) -> float:
        return abs(np.dot(np.subtract(outcome, [one, other]), [70, 100]))

    design_errors = [
        np.dot(
            [p_both, one - p_both, other - p_both, 1 - one - other + p_both],
            [*map(abs_error, [(1, 1), (1, 0), (0, 1), (0, 0)])],
        )
        for p_both in np.linspace(max(one + other - 1, 0), min(one, other))
    ]
    mean_error = np.mean(
        [abs_error(landing([one, other], random.Random(seed))) for seed in range(4_000)]
    )
    assert (
        mean_error == pytest.approx(min(design_errors), rel=0.05)
        and max(design_errors) > 1.3 * mean_error
    )


@pytest.mark.parametrize("rate", [0.9, 1.1, 1.9, 2.1])
def test_small_units_compensate_for_oversized_unit_and_preserve_sampling_rates(rate):
    tokens = np.array([500, *range(5, 130, 8)])
    balancing_vars = np.column_stack([tokens, np.ones(len(tokens))])
    rates = np.full(len(tokens), rate)

    def draw_samples(tolerance: float, n_draws: int) -> np.ndarray:
        return np.array(
            [
                fly_and_land(rates, balancing_vars, random.Random(seed), 3, tolerance)
                for seed in range(n_draws)
            ]
        )

    rounded = draw_samples(np.inf, 200)
    compensated = draw_samples(15, 1_500)
    assert (
        np.abs(compensated @ tokens - rates @ tokens).max()
        < 125
        < np.abs(rounded @ tokens - rates @ tokens).max()
    )
    assert compensated.mean(axis=0) == pytest.approx(rates, abs=0.08)
    assert compensated[:, 0].mean() == pytest.approx(rate, abs=0.025)
    assert set(compensated.flat) <= {0, 1, 2, 3} and set(compensated[:, 0]) == set(
        rounded.flat
    ) == {int(rate), int(rate) + 1}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**7), st.sampled_from([1, 1, 2, 10**9])),
        min_size=1,
        max_size=20,
    ),
    st.floats(0, 3),
    st.integers(),
)
def test_zero_tolerance_sampling_terminates_with_bounded_integer_counts(
    units, rate, seed
):
    tokens, n_rows = np.array(units).T
    balancing_vars = np.column_stack([tokens, np.ones(len(units))])
    counts = fly_and_land(
        rate * n_rows, balancing_vars, random.Random(seed), 3 * n_rows, 0
    )
    assert all(counts % 1 == 0) and all(counts >= 0) and all(counts <= 3 * n_rows)
    assert abs((counts - rate * n_rows) @ tokens) <= tokens.max()


def test_duplicate_rows_are_sampled_individually(spark):
    docs = make_docs_with_source(
        spark, [(1, "w " * 10, "copies")] * 1_000 + [(2, "v " * 1_000, "single")]
    )
    config = MixConfig(fixed_weights({"copies": 9, "single": 2}), share=0.5)
    assert Counter(row.doc_id for row in mix_sources(docs, config).collect()) == {
        1: 450,
        2: 1,
    }
    assert Counter(
        row.copies for row in expand_plan_to_rows(plan_mix(docs, config)).collect()
    ) == {0: 550, 1: 451}


@pytest.mark.parametrize("folder, allowed_share", [("sf0.01", 0.03), ("sf0.1", 0.003)])
def test_source_mix_query_meets_targets_within_tolerance(spark, folder, allowed_share):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plan = collect_sorted_by_id(queries.source_mix(spark, data_dir))
    input_rows = read_table_rows(data_dir, "documents")
    assert [(row.doc_id, row.size) for row in plan] == [
        (row.doc_id, len(split_words(row.text))) for row in input_rows
    ]
    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in group_by_source(plan).items()
    }
    for source, rows in group_by_source(plan).items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(reference_capped_targets(sizes)[source])
        abs_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert abs_error < min(
            max(row.size for row in rows), allowed_share * rows[0].target
        )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 5_000, "a": 400, "b": 10, "z": 0, "é": 700, "😀": 2_000, None: 30}
    docs = make_docs_with_source(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    assert {
        row.source: row.target for row in plan_mix(docs, queries.SOURCE_MIX).collect()
    } == pytest.approx(reference_capped_targets(sizes))


def test_skewed_source_is_balanced_deterministically_across_blocks(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "hot" if doc_id % 4 else "cold")
        for doc_id in range(2_000)
    ]
    config = MixConfig(fixed_weights({"hot": 1, "cold": 1.3}), block_units=16)
    plan = collect_sorted_by_id(plan_mix(make_docs_with_source(spark, rows), config))
    for source_rows in group_by_source(plan).values():
        rate = source_rows[0].target / source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=max(row.size for row in source_rows) / 2
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
    assert (
        collect_sorted_by_id(
            plan_mix(make_docs_with_source(spark, rows[::-1]).repartition(7), config)
        )
        == plan
    )
    assert (
        collect_sorted_by_id(
            plan_mix(
                make_docs_with_source(spark, rows),
                MixConfig(config.weighting, block_units=16, seed=1),
            )
        )
        != plan
    )


def test_mix_replicates_edge_case_rows_according_to_plan(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a b", None),
        (None, "c", None),
        (20, "d e f", "twice"),
        (20, "d e f", "twice"),
        (21, None, "blank"),
    ]
    rows += [(30 + i, "w " * 100_000, "long") for i in range(3)]
    docs = with_extra_columns(
        make_docs_with_source(spark, rows), "copies", "size", "key"
    )
    config = MixConfig(cycling_weights([1]), share=0.7)
    plan = plan_mix(docs, config).collect()
    assert sum(row.n_rows for row in plan) == len(rows)
    assert [
        (row.n_rows, row.copies, row.taken) for row in plan if row.source == "twice"
    ] == [(2, 6, 18)]
    mixed_df = mix_sources(docs, config)
    long_copies = sum(row.copies for row in plan if row.source == "long")
    assert mixed_df.columns == docs.columns and long_copies in (2, 3)
    assert Counter((row.source, row.copies) for row in mixed_df.collect()) == {
        ("odd", "copies"): 3 * len(EDGE_CASE_TEXTS),
        (None, "copies"): 6,
        ("twice", "copies"): 6,
        ("long", "copies"): long_copies,
    }


def test_source_mix_query_lists_duplicate_rows_individually(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("barloom.llm.mixing.REPEATS_PER_RUN", 2)
    make_docs_with_source(
        spark, [(0, "a b", "small")] * 5 + [(1, "w " * 90, "tall")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.source_mix(spark, str(tmp_path)))
    assert [row[:5] for row in rows] == [(0, 2, 10, 30, 6)] * 5 + [(1, 90, 90, 70, 90)]


def test_unweighted_sources_are_excluded_and_exhausted_sources_are_capped(spark):
    docs = make_docs_with_source(
        spark, [(0, "a", "wanted"), (1, "b " * 50, "other"), (2, "c", None)]
    )
    assert [
        row.copies
        for row in collect_sorted_by_id(
            plan_mix(docs, MixConfig(fixed_weights({"wanted": 1, None: 5})))
        )
    ] == [3, 0, 3]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        mix_sources(make_docs_with_source(spark, []), queries.SOURCE_MIX).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})
    with pytest.raises(ValueError, match="block_units"):
        MixConfig(cycling_weights([1]), block_units=2)
    with pytest.raises(ValueError, match="tolerance"):
        MixConfig(cycling_weights([1]), tolerance=-0.1)
