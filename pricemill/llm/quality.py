"""Quality filtering that rejects documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pricemill.llm.expressions import (
    WORD_PATTERN,
    bind,
    count_matches,
    indices,
    text_or_empty,
)
from pricemill.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from pricemill.llm.selection import row_key, anti_join_keys
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.session import materialize

WINDOW_WORDS = 8
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Maps each statistic to (SQL expression, scale). The expression makes its distribution closer to normal,
# and the scale is a difference small enough that it should never count as anomalous.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "punctuation": ("sqrt(n_marks / word_chars)", 0.06),
    "variety": ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.025),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.25),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection among the documents that pass them.

    ``false_alarms`` is the false positive rate of the distance cutoff for normally distributed feature vectors.
    If a language and source have fewer than ``min_peers`` distinct vectors, their peer group falls back
    to the whole language, and then to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarms: float = 1e-6
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept``, ``distance`` and ``reason`` for every row.

    A document fails the base rules if it has too few words, or too many words in repeated 8-word windows.
    Otherwise, ``distance`` is the Mahalanobis distance of its ``STATISTICS`` under the MCD estimate of its peer
    group, and for an outlier ``reason`` names the statistic with the largest scaled deviation.

    Null and empty texts have no words and fail. Long texts are not truncated. A null language or source is
    treated as a distinct value. Duplicates count once in the estimates and get identical results.
    Ids may be null or duplicated. Empty input returns an empty DataFrame.
    """
    return _score_documents(docs, rules).select(
        "key.doc_id", *BASE_COUNTS, "base_failed", "kept", "distance", "reason"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all input columns."""
    return anti_join_keys(
        docs,
        _document_key(),
        materialize(_score_documents(docs, rules).filter("NOT kept").select("key")),
    )


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the word, character and line counts used to compute ``STATISTICS``."""
    text = text_or_empty()
    tokenized = docs.select(
        struct(*passthrough_cols).alias("carried"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
        count_matches(text, r"[\p{P}\p{S}]").alias("n_marks"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_distinct_words": size(array_distinct("words")),
        "n_repeat_words": bind(col("words"), _count_repeated_window_words),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select(
        "carried.*", "n_symbols", "n_capitals", "n_marks", *count_cols
    )


def _document_key() -> Column:
    return row_key("text", to_json(struct("lang", "source")))


def _score_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed_sql = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_sql = ", ".join(
        f"{formula} / {scale}D" for formula, scale in STATISTICS.values()
    )
    features = materialize(
        compute_text_counts(
            docs, _document_key(), struct("lang", "source").alias("origin")
        )
        .withColumn("base_failed", expr(base_failed_sql))
        .selectExpr(
            "key",
            "origin",
            *BASE_COUNTS,
            "base_failed",
            f"if(base_failed, NULL, array({features_sql})) AS x",
        )
    )
    estimates = _fit_peer_groups(
        materialize(
            features.filter("NOT base_failed").select("origin", "x").distinct()
        ),
        rules,
    )

    cutoff = chi_square_quantile(1 - rules.false_alarms, len(STATISTICS)) ** 0.5
    deviations_sql = ", ".join(
        f"struct(abs(x[{i}] - center[{i}]), '{name}')"
        for i, name in enumerate(STATISTICS)
    )
    return (
        broadcast_or_salted_join(features, estimates, ["origin"], compute_salt("key"))
        .withColumn(
            "distance",
            when(
                ~col("base_failed"), sqrt(squared_mahalanobis_distance(len(STATISTICS)))
            ),
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= cutoff))
        .withColumn(
            "reason",
            expr(
                f"if(kept, NULL, if(base_failed, 'base', greatest({deviations_sql}).col2))"
            ),
        )
    )


def _fit_peer_groups(vectors: DataFrame, rules: QualityRules) -> DataFrame:
    """Return, for each language and source, the MCD estimate of the most specific peer group that is large enough."""
    peer_groups = expr("""
        explode(array(
            named_struct('reach', 0, 'lang', origin.lang, 'source', origin.source),
            named_struct('reach', 1, 'lang', origin.lang, 'source', NULL),
            named_struct('reach', 2, 'lang', NULL, 'source', NULL))) AS peers
    """)
    origin_counts = materialize(
        vectors.groupBy("origin").count().select("origin", "count", peer_groups)
    )
    group_sizes = origin_counts.groupBy("peers").agg(F.sum("count").alias("size"))
    eligible_groups = group_sizes.filter(
        (col("size") >= rules.min_peers) | (col("peers.reach") == 2)
    )
    candidate_groups = broadcast_or_salted_join(
        origin_counts,
        materialize(eligible_groups),
        ["peers"],
        compute_salt("origin"),
        "inner",
    )
    group_by_origin = materialize(
        candidate_groups.groupBy("origin").agg(F.min("peers").alias("peers"))
    )
    groups_to_fit = materialize(group_by_origin.select("peers").distinct())
    group_vectors = materialize(
        broadcast_or_salted_join(
            vectors.select(peer_groups, "x"),
            groups_to_fit,
            ["peers"],
            compute_salt("x"),
            "inner",
        )
    )
    estimates = fit_mcd(group_vectors, len(STATISTICS))
    return materialize(
        broadcast_or_salted_join(
            group_by_origin, estimates, ["peers"], compute_salt("origin")
        ).select("origin", "center", "precision")
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows. A hash check short-circuits the common case of no repeats."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    starts = indices(size(words) - (WINDOW_WORDS - 1))
    hashes = transform(starts, lambda start: xxhash64(window_at(start)))
    windows = transform(
        starts,
        lambda start: struct(
            array_join(window_at(start), " ").alias("words"), start.alias("at")
        ),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    all_distinct = size(array_distinct(hashes)) > size(words) - WINDOW_WORDS
    return when(all_distinct, 0).otherwise(
        bind(bind(sort_array(windows), find_repeated_starts), count_covered_words)
    )
