"""Training corpus pipeline: quality filtering, near-deduplication, decontamination, PII redaction, source mixing.

Every stage processes texts of any length without truncation, passes extra columns through regardless of
their names, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pricemill.llm.decontamination import drop_contaminated
from pricemill.llm.near_duplicates import drop_near_duplicates
from pricemill.llm.pii import SpanModel, redact_pii
from pricemill.llm.pii_examples import generate_annotated_examples
from pricemill.llm.quality import drop_low_quality
from pricemill.llm.queries import MIX_BUDGET, build_production_mix, read
from pricemill.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null ids sort last, and only one row is kept on a tie. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    No rows are dropped, and null and empty texts are left unchanged.
    """
    redacted = redact_pii(docs, SpanModel.train(generate_annotated_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. ``copy_no`` distinguishes upsampled copies.

    A null source is treated as a separate source, null and empty texts have zero weight, and duplicate
    rows are sampled the same number of times.
    """
    return build_production_mix(docs).take(docs, MIX_BUDGET)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
