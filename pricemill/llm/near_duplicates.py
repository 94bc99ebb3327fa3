"""Near-duplicate document clustering using BagMinHash LSH and exact multiset similarity.

Texts with the same band key form an LSH *bucket*. Candidate pairs are never enumerated. Instead, related
buckets are merged into a *cell*, and each cell is partitioned into *tiles* of bounded size. One UDF call per
tile compares its texts exactly and returns just enough edges to connect the similar ones.

1. Linear pass: each text is assigned to the cell of the most central text in its buckets (the *hub*) and is
   compared with that hub and one tile of other texts. This connects a group of duplicates in linear time.
2. Exhaustive pass: each bucket that still spans multiple clusters is assigned in full to its hub's cell.
   These cells are searched exhaustively, skipping only comparisons within a cell's largest cluster and
   texts that provably have no match, so no connection between members of a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricemill.llm.bags import (
    Bags,
    compute_band_keys,
    build_shingle_multisets,
    find_similar_pairs,
)
from pricemill.llm.batches import split_batches
from pricemill.llm.expressions import indices, text_or_empty
from pricemill.llm.selection import row_key, semi_join_keys, anti_join_keys
from pricemill.operators.components import (
    find_connected_components,
    find_local_components,
)
from pricemill.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    compute_salt,
)
from pricemill.session import materialize

TEXTS_PER_BLOCK = 512
# Above this many blocks, pruning a cell by shingle counts is cheaper than replicating its texts across tiles.
HOT_BUCKET_BLOCKS = 8
# In the linear pass, one in this many texts is also assigned to a second tile to connect a cell's tiles.
BRIDGE_INTERVAL = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The metric is the weighted Jaccard similarity of lowercased word shingle multisets. A pair with
    similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by default 1 in
    20,000 at 0.8, and 1 in 2 million at 0.85. ``block_shingles`` bounds the memory used per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    A cluster is a connected component of the near-duplicate graph, and ``class_id`` is its minimum id (nulls
    last). Exactly one row with that id is kept per cluster, even if ids or entire rows are duplicated.
    Texts are not truncated. A text shorter than one shingle only matches texts with the same words, so
    null, empty and blank texts form a single cluster. Empty input returns an empty DataFrame.
    """
    return _assign_clusters(docs, similarity).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all input columns."""
    clusters = _assign_clusters(docs, similarity).filter("class_size > 1")
    keep_flags = clusters.groupBy("key").agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    duplicate_keys = materialize(keep_flags.filter("NOT all_stay"))
    retained_docs = anti_join_keys(docs, row_key("text"), duplicate_keys)
    keep_one_keys = duplicate_keys.filter("one_stays")
    if keep_one_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        semi_join_keys(docs, row_key("text"), keep_one_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signatures = materialize(
        _compute_signatures(docs, similarity).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    # Collapse exact duplicates into a single node, identified by their minimum row number.
    exact_duplicates = materialize(
        _min_per_multi_value_group(signatures, "digest", "row_no", "first_copy")
    )
    rows = materialize(
        broadcast_or_salted_join(
            signatures, exact_duplicates, ["digest"], compute_salt("row_no")
        ).select(
            "key",
            "row_no",
            "size",
            "buckets",
            coalesce("first_copy", "row_no").alias("node"),
        )
    )
    components = _find_duplicate_components(
        docs, rows.filter("node = row_no"), similarity
    )
    labelled = _with_component_labels(
        rows.select("key", "row_no", "node"), components, compute_salt("row_no")
    )
    sort_key = struct(isnull("key.doc_id").alias("no_id"), "key", "row_no")
    clusters = materialize(
        labelled.groupBy("label")
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return broadcast_or_salted_join(
        labelled, clusters, ["label"], compute_salt("row_no")
    ).selectExpr(
        "key",
        "coalesce(first.key.doc_id, key.doc_id) AS class_id",
        "coalesce(rows, 1) AS class_size",
        "coalesce(first.row_no = row_no, true) AS kept",
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``key``, text ``digest``, shingle multiset ``size`` and LSH ``buckets`` of every row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = Bags.of(batch["text"], similarity.shingle_words)
            band_keys = compute_band_keys(
                bags.signatures(similarity.bands * similarity.band_rows),
                similarity.bands,
            )
            buckets = pa.FixedSizeListArray.from_arrays(
                band_keys.ravel(), similarity.bands
            ).cast(pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column(
                "size", bags.sizes
            ).append_column("buckets", buckets)

    texts = docs.select(
        row_key("text"), unhex(sha2(text_or_empty(), 256)).alias("digest"), "text"
    )
    return texts.mapInArrow(
        hash_batches,
        f"{texts.drop('text').schema.toDDL()}, size long, buckets array<long>",
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct text that has a near duplicate."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    members = materialize(
        broadcast_or_salted_join(
            node_buckets, shared_buckets, ["bucket"], compute_salt("node"), "inner"
        )
    )
    hubs = _select_bucket_hubs(members)
    node_cells = (
        broadcast_or_salted_join(members, hubs, ["bucket"], compute_salt("node"))
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("cell"))
    )
    candidates = materialize(
        nodes.select("node", "key", "size").join(node_cells, "node")
    )
    candidate_keys = broadcast_if_small(candidates.select("key", "node"))
    texts = materialize(
        docs.select(row_key("text"), "text")
        .join(candidate_keys, "key")
        .select("node", "text")
        .distinct()
    )
    components = find_connected_components(
        _verify(_build_linear_tiles(candidates, similarity), texts, similarity)
    )

    labelled = _with_component_labels(
        members.drop("crowd"), components, compute_salt("node")
    )
    multi_cluster_buckets = hubs.join(
        _min_per_multi_value_group(labelled, "bucket", "label", "least"), "bucket"
    ).select("bucket", "hub.node")
    unresolved_buckets = materialize(
        multi_cluster_buckets.join(candidates, "node").select("bucket", "cell")
    )
    if unresolved_buckets.isEmpty():
        return components
    assignments = materialize(
        broadcast_or_salted_join(
            labelled, unresolved_buckets, ["bucket"], compute_salt("node"), "inner"
        )
        .drop("bucket")
        .distinct()
    )
    new_edges = _verify(
        _exhaustive_tiles(assignments, texts, similarity), texts, similarity
    )
    return (
        components
        if new_edges.isEmpty()
        else find_connected_components(components.toDF("a", "b").union(new_edges))
    )


def _select_bucket_hubs(members: DataFrame) -> DataFrame:
    """Return the most central member of each ``bucket`` as a ``hub`` struct of ``centrality`` and ``node``.

    An original with many edited copies appears in all of their large buckets, so it is more central than any copy.
    """
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
    hub = F.max(struct("centrality", "node")).alias("hub")
    return materialize(members.join(centrality, "node").groupBy("bucket").agg(hub))


def _min_per_multi_value_group(
    rows: DataFrame, group: str, value: str, output_col: str
) -> DataFrame:
    """Return the minimum ``value`` as ``output_col`` for each ``group`` with more than one distinct value."""
    min_max = rows.groupBy(group).agg(
        F.min(value).alias(output_col), F.max(value).alias("greatest")
    )
    return min_max.filter(col(output_col) < col("greatest")).select(group, output_col)


def _with_component_labels(
    rows: DataFrame, components: DataFrame, salt: Column
) -> DataFrame:
    joined = broadcast_or_salted_join(rows, components, ["node"], salt)
    return joined.select(*rows.columns, coalesce("component", "node").alias("label"))


def _block_fraction(similarity: SimilarityConfig) -> Column:
    """Return the fraction of a block's capacity that one text uses."""
    return least(
        lit(1.0),
        greatest(col("size") / similarity.block_shingles, lit(1 / TEXTS_PER_BLOCK)),
    )


def _hash_bucket(purpose: str, choices: Column | int) -> Column:
    return pmod(xxhash64(lit(purpose), "node"), lit(choices)).cast("int")


def _build_linear_tiles(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per block of a cell, containing the block's texts and the cell's hub."""
    num_blocks = col("blocks")
    layout = materialize(
        assignments.groupBy("cell").agg(
            ceil(F.sum(_block_fraction(similarity))).cast("int").alias("blocks")
        )
    )
    primary_block = _hash_bucket("block", num_blocks)
    bridge_block = when(
        _hash_bucket("bridge", BRIDGE_INTERVAL) == 0, _hash_bucket("second", num_blocks)
    ).otherwise(primary_block)
    non_hub_nodes = broadcast_or_salted_join(
        assignments.filter("node != cell"), layout, ["cell"], compute_salt("node")
    )
    return (
        non_hub_nodes.select(
            "cell",
            "node",
            explode(array_distinct(array(primary_block, bridge_block))).alias("tile"),
        )
        .union(layout.select("cell", "cell", explode(indices(num_blocks))))
        .withColumn("label", col("node"))
    )


def _exhaustive_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per pair of blocks in a cell, skipping pairs within the cell's largest cluster."""
    layout = _compute_cluster_layout(assignments, similarity)
    hot_cells = layout.filter(col("other_blocks") > HOT_BUCKET_BLOCKS).select("cell")
    if not hot_cells.isEmpty():
        unmatchable = _find_unmatchable_texts(
            broadcast_or_salted_join(
                assignments, hot_cells, ["cell"], compute_salt("node"), "inner"
            ),
            texts,
            similarity,
        )
        assignments = materialize(
            assignments.join(unmatchable, ["cell", "node"], "left_anti")
        )
        layout = _compute_cluster_layout(assignments, similarity)
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    is_main = col("label") == col("main_label")
    block = when(is_main, other_blocks + _hash_bucket("block", main_blocks)).otherwise(
        _hash_bucket("block", other_blocks)
    )
    paired_blocks = array_remove(
        indices(when(is_main, other_blocks).otherwise(other_blocks + main_blocks)),
        block,
    )
    tile = explode(
        transform(
            paired_blocks,
            lambda other: array(least(block, other), greatest(block, other)),
        )
    )
    return broadcast_or_salted_join(
        assignments, layout, ["cell"], compute_salt("node")
    ).select("cell", "node", "label", tile.alias("tile"))


def _compute_cluster_layout(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each cell's largest cluster and the block counts for that cluster and for all others combined."""
    cluster_loads = assignments.groupBy("cell", "label").agg(
        F.sum(_block_fraction(similarity)).alias("load")
    )
    return materialize(
        cluster_loads.groupBy("cell").agg(
            max_by("label", "load").alias("main_label"),
            ceil(F.max("load")).cast("int").alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).cast("int").alias("other_blocks"),
        )
    )


def _find_unmatchable_texts(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cell assignments of texts with too many unshared shingles to reach the similarity threshold.

    The upper bound assumes a match that has all of the text's shared shingles and is as small as the cell's
    smallest viable candidate. In linear time, this prunes documents that only share a passage and edited
    copies that fall just below the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            multisets = build_shingle_multisets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"].take(multisets.owners),
                    "shingle": multisets.hashes.view(np.int64),
                }
            )

    unshared_counts = (
        texts.join(assignments, "node", "left_semi")
        .mapInArrow(explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    shared_counts = materialize(
        assignments.join(unshared_counts, "node", "left").selectExpr(
            "cell", "node", "size", "size - nvl(unshared, 0) AS shared"
        )
    )
    viable_candidates = shared_counts.filter(
        col("shared") / col("size") >= similarity.threshold
    )
    min_sizes = materialize(
        viable_candidates.groupBy("cell").agg(F.min("size").alias("smallest"))
    )
    upper_bound = expr("shared / (size + greatest(smallest - shared, 0))")
    return broadcast_or_salted_join(
        shared_counts, min_sizes, ["cell"], compute_salt("node")
    ).filter(upper_bound < similarity.threshold)


def _verify(
    places: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the labels of similar texts; each tile emits fewer edges than texts."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels, label_indices = np.unique(tile["label"], return_inverse=True)
        roots = labels
        if len(labels) > 1:
            multisets = build_shingle_multisets(
                tile["text"].combine_chunks(), similarity.shingle_words
            )
            a, b = find_similar_pairs(multisets, label_indices, similarity.threshold)
            roots = labels[
                find_local_components(len(labels), label_indices[a], label_indices[b])
            ]
        return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})

    tiles = texts.join(places.hint("shuffle_hash"), "node").groupBy("cell", "tile")
    return materialize(tiles.applyInArrow(find_edges, "a long, b long"))
