"""Tests for the queries and the corpus pipeline on sample and empty tables."""

import contextlib
import io
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricemill.llm import decontamination, queries, statements
from pricemill.llm.batches import Words
from pricemill.llm.latent import PRIOR_PASSAGES
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_match_sql,
    assert_preserves_input_columns,
    make_documents_df,
    text,
)

SQL_BY_QUERY = {
    queries.url_verdicts: statements.URL_RULE_MATCHES_SQL,
    queries.source_mix: statements.SOURCE_TARGETS_SQL,
    queries.personal_data: statements.BASE_SPAN_COUNTS_SQL,
    queries.quality_verdicts: statements.BASE_QUALITY_SQL,
    queries.warc_round_trip: statements.RECORD_TYPES_SQL,
}
NON_CORPUS_QUERIES = [
    queries.importance_sample,
    queries.token_counts,
    queries.near_duplicates,
    queries.benchmark_leaks,
]


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_columns_match_sql(
        query(spark, sample_data).toArrow(), SQL_BY_QUERY[query], sample_data
    )


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *NON_CORPUS_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, sample_data, tmp_path, query):
    for name in "documents", "pages", "labels", "benchmark":
        pq.write_table(
            read_sample_table(sample_data, name)[: 9 * (name == "benchmark")],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_pii_query_plan_has_no_shuffle_or_python_udf(spark, sample_data):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        queries.personal_data(spark, sample_data).explain()
    assert not re.search("Exchange|Python|Arrow", plan.getvalue())


def test_resampling_agrees_with_held_out_labels(spark, data_root, tmp_path):
    labels = read_sample_table(data_root / "sf0.1", "labels")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    pq.write_table(labels[:2000], tmp_path / "labels.parquet")
    kept_by_doc = dict(
        queries.importance_sample(spark, str(tmp_path))
        .select("doc_id", "kept")
        .collect()
    )
    held_out = labels[2000:].to_pylist()
    assert sum(
        kept_by_doc[row["doc_id"]] == row["quality"] for row in held_out
    ) >= 0.97 * len(held_out)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("quality_rules", 3), ("near_dedup", 3), ("decontamination", 5), ("pii", 5)],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, sample_data, name, rows_left
):
    rng = random.Random(1)
    rows = [
        (None, None),
        (1, ""),
        (2, text(rng, 50_000)),
        *[(3, text(rng, 99), "xx", "web")] * 2,
    ]
    docs = make_documents_df(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_data)
    assert result_df.count() == rows_left and result_df.columns == docs.columns
    assert_preserves_input_columns(result_df, docs)


def test_decontamination_fit_is_independent_of_doc_ids(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    items = [" ".join(rng.sample(words, 16)) for _ in words]
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        tmp_path / "benchmark.parquet",
    )
    clean_texts = [" ".join(rng.sample(words, 3)) for _ in range(50_000)]
    indexes = []
    original_fit = decontamination.benchmark_indexes

    def fit_spy(*args):
        indexes.extend(original_fit(*args))
        return indexes[-1:]

    monkeypatch.setattr(decontamination, "benchmark_indexes", fit_spy)
    for first_id in 0, 10**6:
        docs = make_documents_df(spark, enumerate([items[0], *clean_texts], first_id))
        assert corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).count() == len(
            clean_texts
        )
    first, second = (
        index.space.term_vectors @ index.space.term_vectors.T for index in indexes
    )
    assert first == pytest.approx(second, abs=1e-5)


def test_decontamination_uses_exact_counts_and_svd_of_full_corpus(
    spark, tmp_path, monkeypatch
):
    terms = np.array([f"t{i}" for i in range(8)])
    doc_term_matrix = np.random.default_rng(1).random((50_000, 8)) < np.linspace(
        0, 0.6, 8
    )
    # Put a term in exactly one document: any sample would miscount it, with or without rescaling.
    doc_term_matrix[-1, 0] = True
    item_term_matrix = np.eye(8) + np.eye(8, k=1) > 0
    items = [" ".join(np.resize(terms[row], 16)) for row in item_term_matrix]
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        tmp_path / "benchmark.parquet",
    )
    indexes = []
    original_fit = decontamination.benchmark_indexes
    monkeypatch.setattr(
        decontamination,
        "benchmark_indexes",
        lambda *args: indexes.extend(original_fit(*args)) or indexes,
    )
    docs = make_documents_df(
        spark, enumerate(" ".join(["other", *terms[row]]) for row in doc_term_matrix)
    )
    assert corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).count() == len(
        doc_term_matrix
    )

    idf = np.log(
        (len(doc_term_matrix) + PRIOR_PASSAGES) / (doc_term_matrix.sum(axis=0) + 1)
    )
    passages = (
        np.vstack(
            [
                item_term_matrix,
                doc_term_matrix
                * np.sqrt(
                    decontamination.CORPUS_WEIGHT * len(items) / len(doc_term_matrix)
                ),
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
    (space,) = (index.space for index in indexes)
    fitted = space.term_vectors[space.terms(Words.of(pa.array(terms)))]
    assert fitted @ fitted.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_every_stage_takes_effect_and_preserves_clean_documents(
    spark, sample_data, tmp_path
):
    input_df = queries.read(spark, sample_data, "documents")
    edge_cases_df = input_df.limit(1).selectExpr(
        "NULL", "explode(array(NULL, '', text, text))", "NULL", "NULL", "NULL"
    )
    docs = input_df.union(edge_cases_df).selectExpr(
        "*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    expected_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, sample_data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, deduplicated, decontaminated, redacted, _ = stage_outputs

    labels = read_sample_table(sample_data, "labels").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in filtered) for row in labels
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    )
    assert (
        0.85 * len(filtered)
        < len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(filtered.values()))
    )
    items = [
        item.lower()
        for item in read_sample_table(sample_data, "benchmark")["text"].to_pylist()
    ]
    assert decontaminated == {
        i: content
        for i, content in deduplicated.items()
        if not any(item in content.lower() for item in items)
    }
    assert decontaminated.keys() == redacted.keys() and len(decontaminated) < len(
        deduplicated
    )
    assert "@" in "".join(decontaminated.values()) and "@" not in "".join(
        redacted.values()
    )
    assert all(
        redacted[i] == content
        for i, content in decontaminated.items()
        if not re.search("[0-9@]", content)
    )
    mixed_word_count = sum(len(row.text.split()) for row in docs.collect())
    assert mixed_word_count == pytest.approx(
        1.5 * sum(len(content.split()) for content in redacted.values()), rel=0.02
    )
