"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document is hashed to a deterministic, pseudorandom *position*. A source's target is met by a number of
full passes (epochs) plus the documents whose position is below a threshold. A larger budget can only raise the
threshold or add passes, so each mix is a subset of all larger ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricemill.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    indices,
    text_or_empty,
)
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.operators.ranking import rank_descending
from pricemill.session import materialize

POSITION_BITS = 60
BITS_PER_HISTOGRAM = 10


@dataclass(frozen=True)
class Mix:
    """A sampling plan: document word counts, plus each source's ``target``, ``passes`` and ``threshold`` per budget."""

    sized: DataFrame
    quotas: DataFrame
    budgets: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float],
        max_passes: float,
        seed: int = 0,
    ) -> "Mix":
        """Allocate each budget, a multiple of the total word count of ``docs``, across sources by ``weight``.

        Each target is capped at ``max_passes`` times the source size, and the excess is redistributed to the other
        sources. Documents are never split, so each source ends up within half a document of its target.

        Null texts have size 0, and long texts are not truncated. A null source is treated as a separate source.
        Sources with no positive weight or no words get no allocation, and duplicate weight rows are summed.
        Positions are hashed from ID and text, so results are deterministic and rows with the same ID and text get
        the same number of copies. Empty input produces an empty mix.
        """
        word_count = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
        doc_sizes = materialize(
            docs.select("doc_id", _source_join_key(), word_count, _hash_position(seed))
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "origin", "left")
            .withColumns(
                {
                    "weight": coalesce("weight", lit(0.0)),
                    "cap": col("source_size") * float(max_passes),
                }
            )
        )
        budget_levels = [
            struct(
                lit(float(budget)).alias("budget"),
                lit(_words_per_weight(sources, budget)).alias("level"),
            )
            for budget in sorted(set(budgets))
        ]
        targets = (
            sources.select("*", inline(array(*budget_levels)))
            .selectExpr(
                "origin",
                "budget",
                "source_size",
                "least(cap, level * weight) AS target",
            )
            .withColumn(
                "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
        )
        remainders = targets.selectExpr(
            "origin", "budget", "target - passes * source_size AS wanted"
        )
        quotas = targets.join(
            _find_sampling_thresholds(doc_sizes, remainders.filter("wanted > 0")),
            ["origin", "budget"],
            "left",
        )
        return cls(
            doc_sizes, materialize(quotas.fillna({"threshold": 0})), budgets, seed
        )

    def report(self, budget: float) -> DataFrame:
        """Return each document's size, its source's size and target, and the number of words and copies sampled."""
        return self._with_copies(self.sized, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "origin.source",
            "copies",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return one row per sampled copy, with all input columns and a 0-based ``copy_no`` that replaces any existing one."""
        packed_rows = docs.select(
            struct("*").alias("row"), _source_join_key(), _hash_position(self.seed)
        )
        copies = self._with_copies(packed_rows, budget).select(
            "row", explode(indices(col("copies"))).alias("copy_no")
        )
        return copies.select(
            col("row").withField("copy_no", col("copy_no")).alias("row")
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"this mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        with_quotas = broadcast_or_salted_join(
            df,
            self.quotas.filter(col("budget") == budget),
            ["origin"],
            compute_salt("position"),
            "inner",
        )
        return with_quotas.withColumn(
            "copies", expr("int(passes) + int(position < threshold)")
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = materialize(
        docs.select(
            struct(isnull("source").alias("last"), "source").alias("name")
        ).distinct()
    )
    source_idx = sources.count() - col("rank")
    weight = lit([float(weight) for weight in weights])[source_idx % len(weights)]
    return rank_descending(sources, "name", "rank").select(
        "name.source", weight.alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _hash_position(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - POSITION_BITS
    ).alias("position")


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight by water-filling, fixing sources at their cap once they reach it."""
    level = 0.0
    while True:
        is_capped = col("cap") <= level * col("weight")
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _find_sampling_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the position threshold whose sampled word count is closest to ``wanted``.

    Uses radix selection: a histogram of word counts by the leading position bits identifies the bucket where the
    cumulative count crosses ``wanted``. Only that bucket is refined by the next bits, until it holds one position.
    """
    quota_keys = ["origin", "budget"]
    preceding_words = F.sum("words").over(
        Window.partitionBy(quota_keys).orderBy("prefix")
    ) - col("words")
    unresolved = materialize(remainders.withColumn("prefix", lit(0).cast("long")))
    resolved = []
    for shift in range(POSITION_BITS, 0, -BITS_PER_HISTOGRAM):
        bucketed_docs = doc_sizes.filter("size > 0").withColumn(
            "prefix", shiftright("position", shift)
        )
        boundary_buckets = materialize(
            broadcast_or_salted_join(
                bucketed_docs,
                unresolved,
                ["origin", "prefix"],
                compute_salt("position"),
                "inner",
            )
            .groupBy(
                *quota_keys,
                "wanted",
                shiftright("position", shift - BITS_PER_HISTOGRAM).alias("prefix"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .withColumn("wanted", col("wanted") - preceding_words)
            .filter("0 <= wanted AND wanted < words")
        )
        resolved.append(
            boundary_buckets.filter("low = high").selectExpr(
                *quota_keys, "low + int(2 * wanted >= words) AS threshold"
            )
        )
        unresolved = boundary_buckets.filter("low < high").select(
            *quota_keys, "wanted", "prefix"
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
