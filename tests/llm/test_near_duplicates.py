"""Tests that MinHash signatures are unbiased and that clusters match a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricemill.llm import near_duplicates
from pricemill.llm.bags import Bags
from pricemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.builders import collect_tuples
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_words,
    text,
)


def reference_duplicate_groups(texts):
    shingle_counts = [
        Counter(zip(*(content.split()[offset:] for offset in range(5))))
        for content in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, first in enumerate(shingle_counts):
        for j, second in enumerate(shingle_counts[:i]):
            overlap = sum(
                min(first[shingle], second[shingle])
                for shingle in first.keys() & second.keys()
            )
            if 5 * overlap >= 4 * (first.total() + second.total() - overlap):
                merged_ids = cluster_ids[i], cluster_ids[j]
                cluster_ids = [
                    min(merged_ids) if cluster_id in merged_ids else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@pytest.mark.parametrize(
    "weights",
    [
        ("1 1 1 0", "0 1 1 1"),
        ("9 3 1 0", "5 6 0 1"),
        ("1000 0 0 1", "800 0 0 1"),
        ("2 0 0 0", "3 0 0 0"),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(weights):
    counts = np.array([row.split() for row in weights], int)
    texts = [" ".join(np.repeat(list("abcd"), row)) for row in counts]
    first, second = Bags.of(pa.array(texts), 1).signatures(20_000)
    assert (first == second).mean() == pytest.approx(
        counts.min(axis=0).sum() / counts.max(axis=0).sum(), abs=0.012
    )
    assert (
        Bags.of(pa.array(["other", None, texts[0]]), 1).signatures(20_000)[2] == first
    ).all()


@pytest.mark.parametrize("block_shingles", [2**18, 300])
def test_clusters_match_brute_force(spark, block_shingles):
    rng = random.Random(1)

    def replace_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            text(rng, 1) if position in positions else word
            for position, word in enumerate(words)
        ]

    base = generate_words(rng, 120)
    prefix = generate_words(rng, 70)
    chain = [generate_words(rng, 80)]
    boundary = generate_words(rng, 105)
    for _ in range(30):
        chain.append(replace_words(chain[-1], 1))
    variants = [replace_words(base, rng.randint(0, 5)) for _ in range(120)]
    prefixed = [
        prefix + generate_words(rng, rng.choice([5, 9, 25, 25, 25])) for _ in range(120)
    ]
    repetitive = [["la"] * count for count in (50, 60, 200)]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *chain,
            *prefixed,
            *repetitive,
            boundary[:104],
            boundary[:84],
            boundary[22:],
        ]
    ]
    rng.shuffle(texts)

    expected_ids = reference_duplicate_groups(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert collect_tuples(clusters_df) == [
        (i, min_id, expected_ids.count(min_id), i == min_id)
        for i, min_id in enumerate(expected_ids)
    ]


def test_variants_similar_only_to_original_skip_exhaustive_search(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_exhaustive_tiles")
    rng = random.Random(1)
    original = generate_words(rng, 200)
    edits = [[], *(rng.sample(range(200), 4) for _ in range(999))]
    rng.shuffle(edits)
    texts = [
        " ".join(
            text(rng, 1) if i in positions else word for i, word in enumerate(original)
        )
        for positions in edits
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=4000),
    )
    assert collect_tuples(clusters_df.select("class_id", "class_size").distinct()) == [
        (0, 1000)
    ]


@pytest.mark.parametrize("with_excerpt", [False, True])
def test_near_misses_are_pruned_unless_shorter_text_could_match(
    spark, monkeypatch, with_excerpt
):
    rng = random.Random(1)
    original = generate_words(rng, 104)
    matches, near_misses = (
        [
            original[:prefix_len] + generate_words(rng, 104 - prefix_len)
            for _ in range(100)
        ]
        for prefix_len in (100, 90)
    )
    texts = [
        " ".join(words)
        for words in [*matches, *near_misses, *[original[:84]] * with_excerpt]
    ]
    original_verify = near_duplicates._verify
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(block_shingles=500)
    )
    assert collect_tuples(clusters_df, "doc_id", "class_id") == list(
        enumerate(reference_duplicate_groups(texts))
    )
    assert with_excerpt or candidate_counts[1:] == [0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, either_join):
    rng = random.Random(1)
    long_text = text(rng, 100_000)
    short_text = text(rng, 50)
    expected_rows = [
        (None, "a c"),
        (1, None),
        (4, "A  b"),
        (6, long_text),
        (6, short_text),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (5, "a b"),
        (7, f"{long_text} more"),
        (6, short_text),
        (None, "a c"),
    ]
    docs = make_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected_rows
    )
    assert_preserves_input_columns(deduplicated_df, docs)
