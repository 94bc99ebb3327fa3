"""Queries that run the LLM operators with production parameters on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    concat_ws,
    expr,
    lit,
    sha2,
    transform,
)

from pricemill.llm import warc
from pricemill.llm.decontamination import flag_contaminated
from pricemill.llm.importance import importance_resample, sample_labelled_target
from pricemill.llm.mixing import Mix, assign_cyclic_weights
from pricemill.llm.near_duplicates import cluster_near_duplicates
from pricemill.llm.pii import SpanModel, detect_pii
from pricemill.llm.pii_examples import generate_annotated_examples
from pricemill.llm.quality import evaluate_quality
from pricemill.llm.token_counts import count_tokens
from pricemill.llm.urls import UrlRule, classify_urls, looks_like_junk
from pricemill.llm.vocabulary import Vocabulary
from pricemill.session import new_scratch_path
from pricemill.sources.datasets import get_table_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
CONTEXT_TOKENS = 2048
# Placeholder, because the pages table has no capture timestamp.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def build_production_mix(docs: DataFrame) -> Mix:
    """Plan a mix with weights 3, 1, 2, ... by source name, a 150% word budget and at most two passes per source."""
    return Mix.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_PASSES
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the rules, falling back to the junk rate of its path template."""
    return classify_urls(
        read(spark, data_dir, "pages"), looks_like_junk("html"), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    return build_production_mix(read(spark, data_dir, "documents")).report(MIX_BUDGET)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents towards those labelled good, using the positive label rate as the sample rate."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    positive_rate = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    target = sample_labelled_target(docs, labels.filter("quality = 1"))
    return importance_resample(docs, target, round(positive_rate * docs.count()))


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Uses a new cache by default."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", ignores_spacing=True)
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        vocabulary,
        cache or new_scratch_path(spark, "tokens"),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    detections = detect_pii(
        read(spark, data_dir, "documents"),
        SpanModel.train(generate_annotated_examples(spark)),
    )
    kinds = ("email", "ip", "card", "phone")
    return detections.withColumn("base", expr("filter(spans, s -> s.is_base)")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the peer-group outlier check."""
    return evaluate_quality(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a scratch directory, then read them back and summarize each record."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_pages(read(spark, data_dir, "pages"), warc_dir, UNKNOWN_DATE)
    return warc.summarize_records(warc.read_chunks(spark, warc_dir))
