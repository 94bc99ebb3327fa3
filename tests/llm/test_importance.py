"""Tests that importance weights match brute-force n-gram counts and that resampling follows the weights."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from pricemill.llm.importance import importance_resample, sample_labelled_target
from tests.builders import collect_tuples
from tests.llm.corpus import make_documents_df


def test_weights_and_ranks_match_brute_force(spark):
    rng, num_buckets = random.Random(1), 2**16
    texts = [" ".join(rng.choices("abcD", k=rng.randint(1, 40))) for _ in range(30)] + [
        "a b " * 200_000,
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a")]

    def count_ngrams(text):
        words = (text or "").lower().split()
        return Counter([*words, *pairwise(words)])

    raw_counts, target_counts = (
        sum((count_ngrams(text) for _, text in subset), Counter())
        for subset in (rows, rows[:20])
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    result = importance_resample(
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[:20]),
        10,
        num_buckets,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        counts = count_ngrams(dict(rows)[row.doc_id])
        assert row.log_weight == pytest.approx(
            sum(count * log_ratio(ngram) for ngram, count in counts.items())
        )
        assert row["rank"] == 1 + sum(
            other.gumbel_key > row.gumbel_key for other in result
        )
        assert row.kept == (row["rank"] <= 10)


def test_sample_matches_target_distribution_and_is_deterministic(spark):
    raw_df = make_documents_df(spark, enumerate(["a", "b"] * 10_000))
    target_df = make_documents_df(spark, enumerate(["a", "a", "a", "a", "b"] * 2000))
    sample_df, rerun_df = (
        importance_resample(docs, target_df, 1000, 64).filter("kept")
        for docs in (raw_df, raw_df.repartition(3))
    )
    ids = collect_tuples(sample_df, "doc_id")
    assert len(ids) == 1000 and ids == collect_tuples(rerun_df, "doc_id")
    assert sum(doc_id % 2 == 0 for (doc_id,) in ids) == pytest.approx(800, abs=45)


def test_handles_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b")])
    empty_df = make_documents_df(spark, [])
    assert collect_tuples(
        importance_resample(docs, empty_df, 1), "log_weight", "kept"
    ) == [(0, False), (0, True)]
    assert importance_resample(empty_df, docs, 1).isEmpty()


def test_labelled_target_size_is_bounded(spark):
    docs = make_documents_df(spark, enumerate("a" * 2000))
    high_quality_df = docs.filter("doc_id < 1000")
    assert sample_labelled_target(docs, high_quality_df).count() == 1000
    assert sample_labelled_target(docs, high_quality_df, 100).filter(
        "doc_id < 1000"
    ).count() == pytest.approx(100, abs=30)
