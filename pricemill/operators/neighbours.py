"""Approximate nearest neighbour search over unit vectors using locality-sensitive hashing (LSH).

The signs of a few random projections hash the vectors into blocks of bounded size. Similar vectors are
more likely to share a block, and only vectors within a block are compared. Each hash round uses new
projections. The number of rounds needed depends on how clustered the data is, so recall is measured:
exact peers are computed for a small random sample in one linear pass, and rounds are added until enough
of the approximate peers found for that sample are within tolerance of the exact ones.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    expr,
    pmod,
    struct,
    xxhash64,
)

from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.operators.ranking import top_n_per_group
from pricemill.schemas import DOUBLE, TEXT, build_schema
from pricemill.session import materialize, create_empty_df

VECTORS_SCHEMA = "symbol string, vector array<double>"
PEERS_SCHEMA = build_schema(symbol=TEXT, peer_symbol=TEXT, similarity=DOUBLE)

# Block size grows with the square root of the vector count, capped so the similarity matrix fits in memory.
LEAST_BLOCK_ROWS, MOST_BLOCK_ROWS = 16, 2048

BatchIterator = Iterator[pa.RecordBatch]
ArrowRows = pa.RecordBatch | pa.Table


class PeerSearchResult(NamedTuple):
    """The peers found, in ``PEERS_SCHEMA``, and the number of cosine similarities computed."""

    found: DataFrame
    comparisons: int


def find_nearest_peers(
    vectors: DataFrame,
    peers: int = 5,
    tolerance: float = 0.02,
    target_recall: float = 0.9,
    sample_size: int = 64,
) -> PeerSearchResult:
    """Find the approximate top ``peers`` neighbours of each ``symbol`` by its unit ``vector``.

    The returned cosine similarities are exact. The search stops once a ``target_recall`` fraction of the peers
    found for ``sample_size`` random symbols score at most ``tolerance`` below the symbol's lowest-ranked exact
    peer. With the defaults, this estimates overall recall to within about 0.025, regardless of the symbol count.
    """
    vectors = materialize(vectors)
    num_vectors = vectors.count()
    if num_vectors < 2:
        return PeerSearchResult(create_empty_df(vectors.sparkSession, PEERS_SCHEMA), 0)
    recall_sample = (
        vectors.orderBy(xxhash64("symbol"), "symbol").limit(sample_size).toArrow()
    )
    pairs = materialize(
        vectors.mapInArrow(
            partial(_search_recall_sample, recall_sample, peers),
            f"{PEERS_SCHEMA.toDDL()}, is_exact boolean",
        )
    )
    exact_peers = _select_top_peers(pairs.filter("is_exact"), peers)
    # Safe to broadcast: one row per sampled symbol.
    thresholds = broadcast(
        materialize(
            exact_peers.groupBy("symbol").agg(
                (F.min("similarity") - tolerance).alias("least")
            )
        )
    )
    top_peers = _select_top_peers(pairs.filter("NOT is_exact").drop("is_exact"), peers)
    comparisons = num_vectors * len(recall_sample)

    block_size = min(max(math.isqrt(num_vectors), LEAST_BLOCK_ROWS), MOST_BLOCK_ROWS)
    centroid = _to_matrix(recall_sample).mean(axis=0)
    hash_rounds = range(0)
    for iteration in itertools.count():
        recall = (
            top_peers.join(thresholds, "symbol")
            .agg(expr("avg(int(similarity >= least))"))
            .first()[0]
        )
        if recall >= target_recall:
            break
        hash_rounds = _plan_extra_hash_rounds(hash_rounds.stop, recall, target_recall)
        # Use fewer projections in later iterations so that even outliers share a bucket with their peers.
        bits = max(math.ceil(math.log2(num_vectors / block_size)) - iteration // 8, 0)
        lsh_codes = vectors.mapInArrow(
            partial(_compute_lsh_codes, centroid, bits, hash_rounds),
            "symbol string, code long",
        )
        blocks = _split_oversized_buckets(materialize(lsh_codes), 2 * block_size)
        comparisons += (
            blocks.groupBy("block").count().agg(expr("sum(count * count)")).first()[0]
        )
        vectors_by_block = vectors.join(blocks, "symbol").groupBy("block")
        candidates = vectors_by_block.applyInArrow(
            lambda block: _search_block(block, peers), PEERS_SCHEMA
        )
        top_peers = materialize(
            _select_top_peers(
                top_peers.union(candidates).dropDuplicates(["symbol", "peer_symbol"]),
                peers,
            )
        )
    return PeerSearchResult(top_peers, comparisons)


def _plan_extra_hash_rounds(
    completed_rounds: int, recall: float, target_recall: float
) -> range:
    """Estimate the extra rounds needed to reach the target, assuming each finds the same fraction of missing peers."""
    growth = (
        math.log(1 - target_recall) / math.log(1 - recall)
        if 0 < recall and target_recall < 1
        else math.inf
    )
    return range(
        completed_rounds,
        max(math.ceil(completed_rounds * min(growth, 4)), completed_rounds + 1),
    )


def _split_oversized_buckets(lsh_codes: DataFrame, max_rows: int) -> DataFrame:
    """Assign each symbol a ``block`` per LSH code, randomly splitting buckets larger than ``max_rows``."""
    split_counts = materialize(
        lsh_codes.groupBy("code").agg(ceil(count("*") / max_rows).alias("parts"))
    )
    block = struct(
        "code", pmod(xxhash64("symbol", "code"), "parts").alias("part")
    ).alias("block")
    return materialize(
        broadcast_or_salted_join(
            lsh_codes, split_counts, ["code"], compute_salt("symbol")
        ).select("symbol", block)
    )


def _select_top_peers(candidates: DataFrame, peers: int) -> DataFrame:
    return top_n_per_group(
        candidates,
        Window.partitionBy("symbol").orderBy(desc("similarity"), "peer_symbol"),
        peers,
    )


def _compute_lsh_codes(
    centre: np.ndarray, bits: int, deals: range, batches: BatchIterator
) -> BatchIterator:
    """Compute an LSH code for each vector and each hash round in ``deals``, after mean-centring the vectors."""
    for batch in filter(len, batches):
        centred = _to_matrix(batch) - centre
        for hash_round in deals:
            signs = (
                centred
                @ np.random.default_rng(hash_round).standard_normal((len(centre), bits))
                > 0
            )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "code": hash_round << bits | signs @ (1 << np.arange(bits)),
                }
            )


def _search_recall_sample(
    audited: pa.Table, peers: int, batches: BatchIterator
) -> BatchIterator:
    """Find the top peers of the recall sample ``audited`` in each batch by brute force.

    The same similarities give every other vector its initial candidates, so none ends up with too few peers.
    """
    for batch in filter(len, batches):
        similarities = _to_matrix(audited) @ _to_matrix(batch).T
        for is_exact, search_args in (True, (audited, batch, similarities)), (
            False,
            (batch, audited, similarities.T),
        ):
            pairs = _select_top_pairs(*search_args, peers)
            yield from pairs.append_column(
                "is_exact", pa.repeat(is_exact, len(pairs))
            ).to_batches()


def _search_block(block: pa.Table, peers: int) -> pa.Table:
    return _select_top_pairs(
        block, block, _to_matrix(block) @ _to_matrix(block).T, peers
    )


def _select_top_pairs(
    queries: ArrowRows, candidates: ArrowRows, similarities: np.ndarray, peers: int
) -> pa.Table:
    """Return the most similar candidates for each query, selecting ``peers`` + 1 to allow for a self-match."""
    k = min(peers + 1, len(candidates))
    candidate_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k].ravel()
    query_indices = np.arange(len(queries)).repeat(k)
    pairs = {
        "symbol": queries["symbol"].take(query_indices),
        "peer_symbol": candidates["symbol"].take(candidate_indices),
        "similarity": similarities[query_indices, candidate_indices].clip(-1, 1),
    }
    return pa.table(pairs).filter(pc.not_equal(pairs["symbol"], pairs["peer_symbol"]))


def _to_matrix(rows: ArrowRows) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
