"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from pricemill.llm.boosting import BoostedTrees, threshold_for_precision
from pricemill.llm.pii import SpanModel, detect_pii, redact_pii
from pricemill.llm.pii_examples import generate_annotated_examples
from tests.builders import collect_tuples
from tests.llm.corpus import assert_preserves_input_columns, make_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.train(generate_annotated_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*"..@@+ -()_a😀\n0", "a@b.c", "255", "256", "0255", "199.", "1.2.3"]
    fragments += ["4111111111111111", "+1 555", "00000"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f@g.h",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)),
    ]
    spans_by_doc = dict(
        detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    for doc_id, content in enumerate(texts):
        assert [span[:3] for span in spans_by_doc[doc_id] if span.is_base] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, content or "")
            if is_valid(match[0])
        ]
    assert {
        span.kind for spans in spans_by_doc.values() for span in spans if span.is_base
    } == set(REFERENCE_RULES)


def test_model_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_annotated_examples(spark, 1500, seed=1).withColumn(
        "doc_id", xxhash64("text")
    )
    true_spans = {
        (row.doc_id, *span) for row in held_out_df.collect() for span in row.spans
    }
    detected = [
        (doc_id, span)
        for doc_id, spans in detect_pii(held_out_df, model).collect()
        for span in spans
    ]
    base_spans, model_spans = (
        {(doc_id, *span[:3]) for doc_id, span in detected if span.is_base == is_base}
        for is_base in (True, False)
    )
    assert (
        len(model_spans & true_spans) >= 0.95 * len(model_spans)
        and len(model_spans & true_spans) >= 0.93 * len(true_spans - base_spans) > 300
    )


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    cases = [
        (None, None),
        ("", ""),
        ("\ufeff😀 ab@example.com\ufeff, 192.0.2.1!", "\ufeff😀 [EMAIL]\ufeff, [IP]!"),
        ("Call 5550142367 today", "Call [PHONE] today"),
        ("Invoice 5550142367 today", "Invoice 5550142367 today"),
        (f'token = "{"3fa9c07e1b" * 4}" and', 'token = "[SECRET]" and'),
        (
            f"see commit {'3fa9c07e1b' * 4} of 2024-03-17",
            f"see commit {'3fa9c07e1b' * 4} of 2024-03-17",
        ),
        ("ask someone [at] example [dot] org now", "ask [EMAIL] now"),
        ("to 4111111111111111@192.0.2.1.example.org now", "to [EMAIL] now"),
    ]
    docs = make_documents_df(
        spark,
        [(None, "x"), (None, "x"), *((i, case[0]) for i, case in enumerate(cases))],
    )
    redacted_df = redact_pii(docs, model)
    assert [row[1] for row in collect_tuples(redacted_df)] == [
        "x",
        "x",
        *(case[1] for case in cases),
    ]
    assert_preserves_input_columns(redacted_df, docs)
    assert redact_pii(make_documents_df(spark, []), model).isEmpty()


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    redacted_rows = collect_tuples(
        redact_pii(make_documents_df(spark, enumerate(texts)), model), "doc_id", "text"
    )
    assert [content for _, content in redacted_rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_boosted_trees_learn_interaction_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-5, 5, (9000, 3)).astype(float)
    true_probs = np.where((x[:, 0] > 0) ^ (x[:, 1] > -3), 0.9, 0.2)
    y = rng.random(len(x)) < true_probs
    trees = BoostedTrees.fit(x[:6000], y[:6000], count=8).calibrated(x[6000:], y[6000:])
    assert np.abs(trees.probabilities(x) - true_probs).mean() < 0.03
    predictions_df = spark.createDataFrame(
        [(row,) for row in x[:99].tolist()], "x array<double>"
    ).selectExpr(trees.sql("x"))
    assert [prob for (prob,) in predictions_df.collect()] == pytest.approx(
        trees.probabilities(x[:99])
    )


def test_selects_lowest_threshold_meeting_target_precision():
    probs = np.array([0.555, 0.705, 0.8, 0.9])
    y = np.array([False, False, True, True])
    assert [
        threshold_for_precision(probs, y, precision) for precision in (0.5, 0.6, 0.9)
    ] == [0.5, 0.56, 0.71]
