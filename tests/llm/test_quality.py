"""Tests for base text counts, robust covariance estimation with outliers, and quality filtering of synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricemill.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    evaluate_quality,
    compute_text_counts,
)
from pricemill.llm.robust import fit_mcd
from tests.builders import collect_tuples
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_words,
    text,
)


def reference_counts(content):
    words = re.findall("[^ \t-\r]+", content)
    lines = [line for line in content.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(content.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a a a a ", "b\n", "\n", "\r\n", " \v", "😀\xa0#|", "A"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "a " * 8, "a " * 9, "a " * 100_000, text(rng, 200_000)]
    counts_df = compute_text_counts(
        make_documents_df(spark, enumerate(texts)), "doc_id"
    )
    assert collect_tuples(counts_df, "doc_id", *BASE_COUNTS) == [
        (i, *reference_counts(content or "")) for i, content in enumerate(texts)
    ]


def test_mcd_is_robust_to_one_third_outliers(spark, either_join):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300, 0], [300, 400, 0], [0, 0, 100]])
    centers = {"a": np.zeros(3), "b": np.array([500.0, 0, 50])}
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0, 0], covariance, 2000),
            rng.normal([60, -60, 0], 9, (1000, 3)),
        ]
    )
    rows = [
        (group, x)
        for group, center in centers.items()
        for x in (samples + center).tolist()
    ]
    points_df = spark.createDataFrame(
        [("alone", [1.0, 2.0, 3.0]), *rows], "peers string, x array<double>"
    )
    fits = {fit.peers: fit for fit in fit_mcd(points_df, 3).collect()}
    assert fits["alone"].center == [1, 2, 3] and np.allclose(
        fits["alone"].precision, np.eye(3)
    )
    for group, center in centers.items():
        assert fits[group].center == pytest.approx(center, abs=2)
        assert np.linalg.inv(fits[group].precision) == pytest.approx(
            covariance, rel=0.25, abs=25
        )
        assert fits[group].log_det == pytest.approx(
            -np.linalg.slogdet(fits[group].precision).logabsdet
        )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(1)

    def make_pipe_delimited_text():
        return " | ".join(generate_words(rng, 150))

    clean_rows = [(text(rng, rng.randint(20, 900)), "xx", "prose") for _ in range(150)]
    clean_rows += [(make_pipe_delimited_text(), "xx", "tables") for _ in range(60)]
    clean_rows += [
        (text(rng, 99), "xx", None),
        (text(rng, 99), None, None),
        (text(rng, 30_000), "xx", "prose"),
    ]
    outliers_by_reason = {
        "symbols": make_pipe_delimited_text(),
        "capitals": text(rng, 99).upper(),
        "variety": " ".join(word for word in generate_words(rng, 9) for _ in range(6)),
        "word_length": " ".join("".join(generate_words(rng, 5)) for _ in range(99)),
    }
    base_failures = [None, "", text(rng, 19), f"{text(rng, 16)} " * 2 + text(rng, 68)]
    rejected = [
        *outliers_by_reason.items(),
        *[("symbols", outliers_by_reason["symbols"])] * 300,
        *(("base", content) for content in base_failures),
    ]
    rows = [*clean_rows, *((content, "xx", "prose") for _, content in rejected)]
    result_df = evaluate_quality(
        make_documents_df(spark, ((i, *row) for i, row in enumerate(rows)))
    )
    expected = [(True, None)] * len(clean_rows) + [
        (False, reason) for reason, _ in rejected
    ]
    assert [
        row[1:] for row in collect_tuples(result_df, "doc_id", "kept", "reason")
    ] == expected


def test_filter_distinguishes_rows_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    valid_text = text(rng, 20)
    at_limit = f"{text(rng, 15)} " * 2 + text(rng, 70)
    docs = make_documents_df(
        spark,
        [(None, valid_text), (None, "short"), (1, at_limit), (1, at_limit), (1, None)],
    )
    filtered_df = drop_low_quality(docs)
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        (None, valid_text),
        (1, at_limit),
        (1, at_limit),
    ]
    assert_preserves_input_columns(filtered_df, docs)
