"""Tests that source mixing is equivalent to sorting each source by position and truncating at its target size."""

import random
from collections import Counter

import pytest

from pricemill.llm.mixing import Mix, assign_cyclic_weights
from tests.builders import collect_tuples
from tests.llm.corpus import assert_preserves_input_columns, make_documents_df


def test_targets_are_capped_and_excess_is_redistributed(spark, either_join):
    sizes = {"B": 10, "a": 600, "b": 0, "é": 240, None: 150}
    rows = [(None, None, None, "a"), (None, " \t", None, "b")]
    rows += [
        (i, "w\vw\xa0w", None, source)
        for source, size in sizes.items()
        for i in range(size // 2)
    ]
    docs = make_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}

    mix = Mix.plan(docs, weights, [1.5], 2)
    report = mix.report(1.5).collect()
    targets = {"B": 20, "a": 700, "b": 0, "é": 480, None: 300}
    assert len(report) == len(rows) and all(row.taken <= 2 * row.size for row in report)
    assert {row.source: (row.source_size, row.target) for row in report} == {
        s: (sizes[s], targets[s]) for s in sizes
    }
    assert {
        source: sum(row.taken for row in report if row.source == source)
        for source in sizes
    } == targets

    sampled_df = mix.take(docs, 1.5)
    assert_preserves_input_columns(sampled_df, docs)
    expected_copies = Counter(
        (row.doc_id, row.source, copy_no)
        for row in report
        for copy_no in range(row.copies)
    )
    assert (
        Counter(collect_tuples(sampled_df, "doc_id", "source", "copy_no"))
        == expected_copies
    )


def test_thresholds_match_full_sort_and_samples_nest_across_budgets(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(1, 30), None, "hot" if i % 9 else "cold")
        for i in range(6000)
    ]
    docs = make_documents_df(spark, [*rows, (-1, "w " * 100_000, None, "unweighted")])
    weights = spark.createDataFrame(
        [("hot", 5), ("hot", 4), ("cold", 1), ("absent", 7)],
        "source string, weight int",
    )
    budgets = [0.1, 0.3, 0.9]
    mix = Mix.plan(docs, weights, budgets, 3)
    positions = dict(mix.sized.select("doc_id", "position").collect())
    reports = [
        sorted(mix.report(budget).collect(), key=lambda row: positions[row.doc_id])
        for budget in budgets
    ]
    for budget, report in zip(budgets, reports):
        assert sum({row.target for row in report}) == pytest.approx(
            budget * sum(row.size for row in report)
        )
        cumulative_size = Counter()
        for row in report:
            full_epochs, remainder = divmod(row.target, row.source_size)
            assert row.copies == full_epochs + (
                cumulative_size[row.source] + row.size / 2 <= remainder
            )
            cumulative_size[row.source] += row.size
    assert all(
        small.copies <= medium.copies <= large.copies
        for small, medium, large in zip(*reports)
    )
    assert collect_tuples(
        Mix.plan(docs.repartition(3), weights, [0.3], 3).report(0.3)
    ) == collect_tuples(mix.report(0.3))


@pytest.mark.parametrize(("copies", "taken"), [(0, []), (4, [(4,)] * 4)])
def test_duplicate_rows_are_sampled_together_and_empty_input_returns_no_rows(
    spark, copies, taken
):
    docs = make_documents_df(spark, [(1, "a b", "en", "s")] * copies)
    assert (
        collect_tuples(
            Mix.plan(docs, assign_cyclic_weights(docs, [1]), [1.5], 2).report(1.5),
            "taken",
        )
        == taken
    )
