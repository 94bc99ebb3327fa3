"""Token counting with a cache keyed by content digest and tokenizer digest."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from pricemill.llm.batches import split_batches
from pricemill.llm.expressions import text_or_empty
from pricemill.llm.selection import row_key, semi_join_keys, anti_join_keys
from pricemill.llm.vocabulary import Vocabulary
from pricemill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    broadcast_or_salted_join,
    compute_salt,
)
from pricemill.session import materialize
from pricemill.sources.folders import Folder, Location

CACHE_SCHEMA = "content_digest binary, n_tokens long"
_BYTES_PER_CALL = 4 * 2**20


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: Location) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``from_cache`` for every row of ``docs``.

    ``cache`` is a Parquet table partitioned by ``tokenizer_digest``, created if it is missing. Each distinct
    uncached text is tokenized once and its count is appended. The cache is append-only, and duplicate
    entries from retried or concurrent runs are harmless.

    Null text is treated as an empty string. Texts are never truncated and no special tokens are added.
    Rows with null or duplicate ids and duplicate rows are all preserved. Empty input gives empty output.
    """
    spark = docs.sparkSession
    partition_dir = Folder.at(spark, cache) / f"tokenizer_digest={vocabulary.digest}"
    partition_dir.create()
    digest = content_digest(text_or_empty(), vocabulary).alias("content_digest")
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    index = materialize(docs.select(row_key("text"), n_bytes, digest))

    representatives = materialize(_select_representative_keys(index))
    # Broadcast the digests of a small batch so that a large cache is scanned without a shuffle.
    lookup_digests = broadcast_if_small(representatives.select("content_digest"))
    cached = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(partition_dir.uri)
        .join(lookup_digests, "content_digest", "left_semi")
    )
    hits = materialize(
        cached.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    misses = materialize(
        representatives.join(hits, "content_digest", "left_anti").select(
            "key", "is_repeated"
        )
    )

    counts = hits.withColumn("from_cache", lit(True))
    if not misses.isEmpty():
        texts = _fetch_uncached_texts(docs, misses, index).select(
            digest, text_or_empty().alias("text")
        )
        new_counts = materialize(_encode(texts, vocabulary).distinct())
        new_counts.write.mode("append").parquet(partition_dir.uri)
        counts = counts.unionByName(new_counts.withColumn("from_cache", lit(False)))
    doc_counts = broadcast_or_salted_join(
        index, counts, ["content_digest"], compute_salt("key")
    )
    return doc_counts.select("key.doc_id", "n_bytes", "n_tokens", "from_cache")


def content_digest(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 of ``text``, normalizing whitespace only if that cannot change its token count."""
    if vocabulary.ignores_spacing:
        text = trim(
            regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")
        )
    return unhex(sha2(text, 256))


def _select_representative_keys(index: DataFrame) -> DataFrame:
    """Select the minimum ``key`` per content digest, setting ``is_repeated`` if several rows share that key."""
    first_last_aggs = (
        F.min(struct("key", (sign * col("row_no")).alias("row_no"))) for sign in (1, -1)
    )
    per_digest = (
        index.withColumn("row_no", monotonically_increasing_id())
        .groupBy("content_digest")
        .agg(*first_last_aggs)
    )
    return per_digest.toDF("content_digest", "first", "last").selectExpr(
        "content_digest", "first.key", "first.row_no != -last.row_no AS is_repeated"
    )


def _fetch_uncached_texts(
    docs: DataFrame, misses: DataFrame, index: DataFrame
) -> DataFrame:
    """Fetch one ``text`` per cache miss. Only rows with duplicate keys are shuffled for deduplication."""
    texts = _filter_uncached_rows(
        docs, misses.filter("NOT is_repeated").select("key"), index
    ).select("text")
    duplicate_keys = misses.filter("is_repeated")
    if duplicate_keys.isEmpty():
        return texts
    return texts.union(
        semi_join_keys(docs, row_key("text"), duplicate_keys).select("text").distinct()
    )


def _filter_uncached_rows(
    docs: DataFrame, misses: DataFrame, index: DataFrame
) -> DataFrame:
    """Semi-join on the misses if they can be broadcast (warm cache), else anti-join on the other keys (cold cache)."""
    if fits_broadcast(misses):
        return semi_join_keys(docs, row_key("text"), misses)
    return anti_join_keys(
        docs, row_key("text"), materialize(index.select("key").subtract(misses))
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in split_batches(batches, _BYTES_PER_CALL):
            counter = counter or vocabulary.counter()
            yield pa.record_batch(
                {
                    "content_digest": batch["content_digest"],
                    "n_tokens": counter(batch["text"]),
                }
            )

    return texts.mapInArrow(count_batch_tokens, CACHE_SCHEMA)
