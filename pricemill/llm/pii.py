"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify them.

Only training runs in Python, on a bounded sample. The trees are compiled into the same SQL expression
that finds the candidates, so documents are processed in a single pass in the JVM, without a shuffle.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pricemill.llm.boosting import BoostedTrees, threshold_for_precision
from pricemill.llm.expressions import bind, prefix_scan, text_or_empty, uniform
from pricemill.llm.pii_candidates import PII_KINDS, candidates

HOLDOUT_FRACTION = 0.3


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the minimum probability to accept a candidate for each of ``PII_KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def train(
        cls, annotated: DataFrame, precision: float = 0.98, sample_size: int = 50_000
    ) -> "SpanModel":
        """Train on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

        A candidate is labelled positive if it exactly matches an annotated span. At most ``sample_size``
        candidates are sampled by hash. A holdout set, split by text, is used to calibrate the trees and to
        tune each kind's threshold to the target ``precision``.
        """
        split_value = uniform("text").alias("draw")
        candidate_spans = annotated.select(
            "spans", split_value, inline_outer(candidates(text_or_empty()))
        )
        span = struct(kind_name(col("kind")).alias("kind"), "start", "end")
        true_spans = col("spans").cast(
            "array<struct<kind: string, start: int, end: int>>"
        )
        sample = (
            candidate_spans.filter("NOT is_base")
            .select(
                "draw",
                "kind",
                "features",
                coalesce(array_contains(true_spans, span), lit(False)).alias("label"),
            )
            .orderBy(xxhash64("draw", "features"))
            .limit(sample_size)
            .collect()
        )
        is_holdout = np.array([row.draw < HOLDOUT_FRACTION for row in sample])
        if is_holdout.all():
            raise ValueError("the annotated texts give no proposals to learn from")
        _, kinds, x, y = map(np.array, zip(*sample))
        trees = BoostedTrees.fit(x[~is_holdout], y[~is_holdout]).calibrated(
            x[is_holdout], y[is_holdout]
        )
        probabilities = trees.probabilities(x)
        kind_masks = (is_holdout & (kinds == kind) for kind in range(len(PII_KINDS)))
        return cls(
            trees,
            tuple(
                threshold_for_precision(probabilities[mask], y[mask], precision)
                for mask in kind_masks
            ),
        )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row.

    Each span has ``kind``, ``start``, ``end``, ``is_base`` and ``probability``. Offsets are in code points, with
    ``end`` exclusive. Spans are sorted in ``PII_KINDS`` order, then by start. All base (rule-based) spans are
    returned, even if they overlap; a span accepted by the model is included unless another span contains it.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so
    null ids and duplicate rows need no special handling. Empty input returns an empty DataFrame.
    """
    named_spans = transform(
        sort_array("spans"),
        lambda span: span.withField("kind", kind_name(span["kind"])),
    )
    return _with_spans(docs, model).select("row.doc_id", named_spans.alias("spans"))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a tag like ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged under the first span's tag. Null texts stay null.
    """
    redacted_text = when(
        size("spans") > 0, _redact_spans(col("row.text"), col("spans"))
    ).otherwise(col("row.text"))
    return (
        _with_spans(docs, model)
        .select(col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )


def kind_name(kind: Column) -> Column:
    """Map an index into ``PII_KINDS`` to the kind's name."""
    return lit(list(PII_KINDS))[kind]


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``spans`` sorted by start offset."""
    accepted_spans_sql = f"""
        filter(
            transform(proposals, p -> named_struct(
                'kind', p.kind, 'start', p.start, 'end', p.end, 'is_base', p.is_base,
                'probability', if(p.is_base, 1D, {model.trees.sql("p.features")}))),
            span -> span.probability >= array({", ".join(f"{threshold}D" for threshold in model.thresholds)})[span.kind])
    """
    with_candidates = docs.select(
        struct("*").alias("row"), candidates(text_or_empty()).alias("proposals")
    )
    return with_candidates.select(
        "row", _drop_covered_spans(expr(accepted_spans_sql)).alias("spans")
    )


def _drop_covered_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["is_base"],
            -span["probability"],
            span.alias("span"),
        )

    def sweep(sorted_spans: Column) -> Column:
        def filter_uncovered(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["is_base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return bind(prefix_scan(sorted_spans["end"], greatest), filter_uncovered)

    return bind(sort_array(transform(spans, with_sort_key))["span"], sweep)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Slices the text as UTF-32 because indexing a code point in UTF-8 takes linear time."""

    def build_redacted_text(inputs: Column) -> Column:
        utf32_bytes = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            code_points = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = lit([f"[{kind.upper()}]" for kind in PII_KINDS])[span["kind"]]
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        return concat(
            array_join(transform(spans, render_gap_and_tag), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    max_ends = prefix_scan(spans["end"], greatest).alias("reach")
    return bind(
        struct(encode(text, "UTF-32").alias("wide"), max_ends), build_redacted_text
    )
