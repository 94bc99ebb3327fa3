"""Tests that verbatim and paraphrased benchmark items are detected without flagging clean documents."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, udf

from pricemill.llm.batches import Words
from pricemill.llm.decontamination import (
    CORPUS_WEIGHT,
    RetrievalConfig,
    benchmark_indexes,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    group_by_size,
)
from pricemill.llm.latent import LatentSpace, PassageFrequencies
from tests.builders import collect_tuples
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_words,
    table,
    text,
)

ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (a == b), lengths[i, j + 1], lengths[i + 1, j]
            )
    assert common_subsequence_length(first, second) == lengths[-1, -1]


def test_latent_space_matches_exact_svd(spark):
    rng = np.random.default_rng(1)
    terms = np.array([f"t{i}" for i in range(80)])
    doc_term_matrix = (
        np.repeat(np.eye(5), 16, axis=1)[rng.integers(5, size=400)]
        * rng.random((400, 80))
        > 0.2
    )
    texts_df = make_documents_df(
        spark, ((0, " ".join(terms[row])) for row in doc_term_matrix)
    ).select("text", lit(1.0).alias("weight"))
    idf = rng.uniform(1, 2, 80)
    space = LatentSpace.fit(texts_df, Words.of(pa.array(terms)).hashes, idf, 5)
    basis = np.linalg.qr(space.term_vectors[:-1] / idf[:, None]).Q
    assert (
        np.linalg.svdvals(np.linalg.svd(doc_term_matrix * idf).Vh[:5] @ basis).min()
        > 0.99
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    rng = np.random.default_rng(1)
    terms = np.array([f"t{i}" for i in range(8)])
    doc_term_matrix = rng.random((50_000, 8)) < np.linspace(0.001, 0.6, 8)
    docs = make_documents_df(
        spark, enumerate(" ".join(["other", *terms[row]]) for row in doc_term_matrix)
    )
    item_term_matrix = np.eye(8) + np.eye(8, k=1) > 0
    items = [" ".join(np.resize(terms[row], 16)) for row in item_term_matrix]
    (index,) = benchmark_indexes(
        docs, table(spark, ITEMS_SCHEMA, enumerate(items)), RetrievalConfig()
    )

    words = Words.of(pa.array(terms))
    idf = PassageFrequencies.count(docs).idf(words.hashes)
    passages = (
        np.vstack(
            [
                item_term_matrix,
                doc_term_matrix
                * np.sqrt(CORPUS_WEIGHT * len(items) / len(doc_term_matrix)),
            ]
        )
        * idf
    )
    _, singular_values, vh = np.linalg.svd(passages, full_matrices=False)
    expected = (
        idf[:, None]
        * vh.T
        / np.sqrt(np.maximum(singular_values**2, np.median(singular_values**2)))
    )
    fitted = index.space.term_vectors[index.space.terms(words)]
    assert fitted @ fitted.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_batched_block_fit_takes_two_passes_and_matches_separate_fits(spark):
    rng = random.Random(1)
    items = [text(rng, 40) for _ in range(60)]
    docs = make_documents_df(
        spark, enumerate(f"{text(rng, 50)} {item}" for item in items)
    )

    def fit_and_count_passes(**overrides):
        rows_read = spark.sparkContext.accumulator(0)
        instrumented_df = docs.withColumn(
            "text", udf(lambda value: rows_read.add(1) or value)("text")
        )
        retrieval = RetrievalConfig(block_bytes=6000, **overrides)
        indexes = list(
            benchmark_indexes(
                instrumented_df, table(spark, ITEMS_SCHEMA, enumerate(items)), retrieval
            )
        )
        return indexes, rows_read.value / len(items)

    (batched, batched_passes), (separate, separate_passes) = (
        fit_and_count_passes(),
        fit_and_count_passes(pass_bytes=0),
    )
    # The first pass counts word frequencies.
    assert (batched_passes, separate_passes) == (1 + 2, 1 + 2 * 3)
    for first, second in zip(batched, separate, strict=True):
        assert first.vectors @ first.vectors.T == pytest.approx(
            second.vectors @ second.vectors.T, abs=1e-4
        )


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(block_bytes=30_000)]
)
def test_recall_against_brute_force(spark, retrieval):
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(10, 70)) for _ in range(200)]

    def perturb(words, edit_rate):
        replacements = [[], generate_words(rng, 1), generate_words(rng, 2)]
        return [
            new_word
            for word in words
            for new_word in (
                rng.choice(replacements) if rng.random() < edit_rate else [word]
            )
        ]

    positives = [perturb(item, [0, 0.15, 0.3][i % 3]) for i, item in enumerate(items)]
    negatives = [rng.sample(item, len(item)) for item in items if len(item) > 40] + [
        item[:5] for item in items
    ]
    texts = [
        generate_words(rng, rng.randint(0, 90))
        + words
        + generate_words(rng, rng.randint(0, 90))
        for words in positives + negatives
    ]
    docs = make_documents_df(
        spark, enumerate(", ".join(words).upper() for words in texts)
    )
    leaks = find_leaks(
        docs,
        table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))).drop("answer"),
        retrieval,
    )

    detected_pairs = set(collect_tuples(leaks, "doc_id", "item_id"))
    brute_force_pairs = {
        (doc_id, item_id)
        for doc_id, words in enumerate(positives + negatives)
        for item_id, item in enumerate(items)
        if common_subsequence_length(item, words) >= 0.6 * len(item)
    }
    assert (
        len(detected_pairs & brute_force_pairs) >= 0.98 * len(brute_force_pairs) > 150
    )
    assert (
        {(i, i) for i in range(0, 200, 3)}
        <= detected_pairs
        <= {(i, i) for i in range(200)}
    )


def test_blocks_are_grouped_into_passes_by_measured_size(spark):
    rng = random.Random(1)
    items = [text(rng, 40) for _ in range(60)]
    docs = make_documents_df(
        spark, enumerate(f"{text(rng, 50)} {item}" for item in items)
    )
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(items))
    retrieval = RetrievalConfig(block_bytes=6000, pass_bytes=0)
    assert collect_tuples(
        find_leaks(docs, benchmark, retrieval), "doc_id", "item_id"
    ) == [(i, i) for i in range(60)]

    indexes = list(benchmark_indexes(docs, benchmark, retrieval))
    assert all(
        index.nbytes == pytest.approx(len(pickle.dumps(index)), rel=0.05)
        for index in indexes
    )
    first_two_bytes = indexes[0].nbytes + indexes[1].nbytes
    for max_bytes, group_sizes in (
        (0, [1, 1, 1]),
        (first_two_bytes, [2, 1]),
        (RetrievalConfig().pass_bytes, [3]),
    ):
        assert list(map(len, group_by_size(indexes, max_bytes))) == group_sizes


def test_low_overlap_is_flagged_with_answer_match_or_verbatim_quote(spark):
    rng = random.Random(1)
    question = [f"q{i}" for i in range(20)]
    article = generate_words(rng, 200)
    half_question = " ".join(question[:10])
    texts = [
        f"{half_question} {text(rng, 9)} Forty-two",
        f"{half_question} {text(rng, 9)}",
        " ".join(article[50:70]),
    ]
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(1, " ".join(question), "forty two"), (2, " ".join(article))],
    )
    leaks = find_leaks(
        make_documents_df(
            spark, enumerate(texts + [text(rng, 300) for _ in range(50)])
        ),
        benchmark,
    )
    assert collect_tuples(leaks.drop("cosine")) == [
        (0, 1, 0.5, True),
        (2, 2, 0.1, False),
    ]


def test_detects_excerpts_of_very_long_item(spark):
    rng = random.Random(1)
    long_item = generate_words(rng, 8000)
    texts = [
        " ".join(words)
        for words in (
            long_item,
            long_item[370:400],
            long_item[-30:],
            *(generate_words(rng, 300) for _ in range(20)),
        )
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        table(spark, ITEMS_SCHEMA, [(1, texts[0])]),
    )
    assert collect_tuples(leaks, "doc_id", "item_id") == [(0, 1), (1, 1), (2, 1)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, either_join):
    rng = random.Random(1)
    item = text(rng, 30)
    clean_rows = [(None, "plain"), (1, None), (2, ""), (2, "?!"), (4, "yes")]
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            (None, item),
            (2, item),
            (2, item),
            (3, f"{text(rng, 200_000)} {item}"),
        ],
    )
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "yes")],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_tuples(clean_df, "doc_id", "text") == clean_rows
    assert_preserves_input_columns(clean_df, docs)
    flagged_df = flag_contaminated(docs, benchmark).filter("contaminated")
    assert collect_tuples(flagged_df, "doc_id", "item_ids") == [
        (None, [7]),
        (2, [7]),
        (2, [7]),
        (3, [7]),
    ]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "...")]])
def test_benchmark_without_words_matches_nothing(spark, items):
    flagged_df = flag_contaminated(
        make_documents_df(spark, [(1, "some text")]), table(spark, ITEMS_SCHEMA, items)
    )
    assert collect_tuples(flagged_df) == [(1, False, [], None)]
