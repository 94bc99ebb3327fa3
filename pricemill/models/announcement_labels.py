"""Text classification of announcements, to detect corporate actions that the parsing patterns miss."""

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    col,
    desc,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

from pricemill.models.evaluation import Predictions, evaluate
from pricemill.operators.announcements import clean_purpose
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.schemas import ROW_KEY
from pricemill.session import materialize
from pricemill.sources.folders import Location

# Additive smoothing for every label: the assumed vocabulary size and the pseudocount per term.
POSSIBLE_TERMS, SMOOTHING = 2**14, 0.01
HOLDOUT_INTERVAL = 5
# Added to every text and mapped only to the majority label, so that label is always a candidate.
_FALLBACK_TERM = "*"


@dataclass(frozen=True)
class WordingModel:
    """Multiclass Naive Bayes classifier over the unigrams and bigrams of ``purpose``.

    The model is a table with one row per co-occurring ``term`` and ``label``. A label is a candidate for
    a text only if they share a term, so scoring joins on the term instead of cross joining texts and labels.
    """

    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> "WordingModel | None":
        """Train a model to predict ``label`` from ``purpose``. Return None if there are no examples."""
        text_counts = materialize(examples.groupBy("label", _tokenize_text()).count())
        label_stats = materialize(
            text_counts.groupBy("label").agg(
                log(F.sum("count")).alias("prior"),
                (
                    -log(
                        F.sum(col("count") * size(_extract_terms())) / SMOOTHING
                        + POSSIBLE_TERMS
                    )
                ).alias("unseen"),
            )
        )
        majority_row = label_stats.orderBy(desc("prior"), "label").first()
        if majority_row is None:
            return None
        term_weights = (
            text_counts.select(
                "label", "count", explode(_extract_terms()).alias("term")
            )
            .groupBy("label", "term")
            .agg(log1p(F.sum("count") / SMOOTHING).alias("gain"))
        )
        fallback = label_stats.filter(col("label") == majority_row.label)
        fallback = fallback.withColumns({"term": lit(_FALLBACK_TERM), "gain": lit(0.0)})
        return cls(
            materialize(
                broadcast_or_salted_join(
                    term_weights, label_stats, ["label"], compute_salt("term")
                ).unionByName(fallback)
            )
        )

    @classmethod
    def load(cls, location: Location) -> "WordingModel":
        return cls(SparkSession.active().read.parquet(os.fspath(location)))

    def save(self, location: Location) -> None:
        """Save the model to ``location``, which must not already exist."""
        self.weights.write.parquet(os.fspath(location))

    @property
    def commonest_label(self) -> str:
        return self.weights.filter(col("term") == _FALLBACK_TERM).first().label

    def score(self, announcements: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Add ``predicted_label`` and ``label_probabilities``, a map from each of ``labels`` to its probability."""
        tokenized = announcements.select("*", _tokenize_text())
        terms = (
            tokenized.select("wording")
            .distinct()
            .select(
                "wording",
                size(_extract_terms()).alias("size"),
                explode(array_append(_extract_terms(), _FALLBACK_TERM)).alias("term"),
            )
        )
        # Round so that floating-point summation order cannot break ties between labels.
        scores = (
            broadcast_or_salted_join(
                terms, self.weights, ["term"], compute_salt("wording"), "inner"
            )
            .groupBy("wording", "label")
            .agg(expr("round(max(prior + size * unseen) + sum(gain), 9) AS score"))
            .withColumn(
                "odds",
                exp(col("score") - F.max("score").over(Window.partitionBy("wording"))),
            )
        )
        probabilities = [
            F.sum(col("odds") * (col("label") == label).cast("int")) / F.sum("odds")
            for label in labels
        ]
        predictions = scores.groupBy("wording").agg(
            F.min(struct(-col("score"), "label"))["label"].alias("predicted_label"),
            map_from_arrays(lit(list(labels)), array(*probabilities)).alias(
                "label_probabilities"
            ),
        )
        return broadcast_or_salted_join(
            tokenized,
            materialize(predictions),
            ["wording"],
            compute_salt(*announcements.columns),
        ).drop("wording")


def classify_announcements(
    announcements: DataFrame, model_location: Location
) -> Predictions:
    """Train on the labelled announcements, save the model, and classify every announcement with non-empty text.

    Every fifth row of each file is held out to measure accuracy against a majority-class baseline.
    """
    non_empty = announcements.filter(clean_purpose("purpose") != "").withColumn(
        "held_out",
        isnotnull("review_label") & (col("row_index") % HOLDOUT_INTERVAL == 0),
    )
    training = non_empty.filter("review_label IS NOT NULL AND NOT held_out")
    model = WordingModel.train(training.withColumnRenamed("review_label", "label"))
    if model is None:
        majority_label = lit(None).cast("string")
        scored = non_empty.withColumn("predicted_label", majority_label)
    else:
        model.save(model_location)
        majority_label = lit(model.commonest_label)
        scored = model.score(non_empty)
    scored = materialize(
        scored.select(*ROW_KEY, "held_out", "predicted_label", "review_label")
    )

    def is_correct(prediction: Column) -> Column:
        return prediction.eqNullSafe(col("review_label")).cast("int")

    evaluation = evaluate(
        "label accuracy",
        scored.filter("held_out"),
        is_correct(col("predicted_label")),
        is_correct(majority_label),
    )
    return Predictions(scored.drop("review_label"), evaluation)


def _tokenize_text() -> Column:
    """Tokenize ``purpose`` into space-separated words, ``:`` and ``@``, normalising every number to 0."""
    text = regexp_replace(clean_purpose("purpose"), r"[0-9]+(?:\.[0-9]+)?", "0")
    return array_join(regexp_extract_all(text, lit(r"\p{L}+|[0:@]"), 0), " ").alias(
        "wording"
    )


def _extract_terms() -> Column:
    """Return the distinct unigrams and bigrams of ``wording``."""
    bigrams = regexp_extract_all("wording", lit("(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)
    return array_union(split("wording", " "), bigrams)
