"""Test that approximate queries stay within their error bounds by comparing them with exact brute-force results."""

import bisect
import math
import random

import numpy as np
import pytest

from pricemill.analytics.monthly import TURNOVER_QUANTILES, approx_turnover_quantiles
from pricemill.operators.neighbours import find_nearest_peers
from pricemill.queries import analytics, cleaning
from pricemill.schemas import BARS_SCHEMA
from tests.builders import make_bar, make_df
from tests.comparison import run_sql


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data", "empty_data"])
def test_distinct_counts(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = f"""
    SELECT coalesce(period, 'ALL') AS period, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
           count(DISTINCT isin) AS isin_count, count(DISTINCT (symbol, trade_date)) AS bar_count
    FROM (SELECT *, strftime(trade_date, '%Y-%m') AS period FROM ({cleaning.VALIDATED_ROWS_SQL}))
    WHERE error_reason IS NULL GROUP BY ROLLUP (period)
    """
    exact = {row["period"]: row for row in run_sql(exact_sql, data_dir).to_pylist()}
    estimates = cleaning.approx_distinct_instruments(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.row_count == exact[row.period]["row_count"]
        for name in "symbol_count", "isin_count", "bar_count":
            assert row[name] == pytest.approx(exact[row.period][name], rel=0.05, abs=2)


def test_turnover_quantiles(spark):
    rng = random.Random(1)
    turnovers = {
        "2024-01-01": [
            rng.choice([5.0, rng.lognormvariate(3, 2), rng.lognormvariate(9, 1)])
            for _ in range(60_000)
        ],
        "2024-02-01": [7.0],
    }
    excluded_bars = [
        make_bar("A", "2024-03-01", tottrdval=value) for value in (None, 0.0, -1.0)
    ]
    bars = [
        make_bar(f"S{i}", month, tottrdval=value)
        for month in turnovers
        for i, value in enumerate(turnovers[month])
    ]
    monthly_quantiles = approx_turnover_quantiles(
        make_df(spark, BARS_SCHEMA, bars + excluded_bars)
    ).collect()
    assert sorted(str(row.trade_month) for row in monthly_quantiles) == list(turnovers)
    for row in monthly_quantiles:
        values = sorted(turnovers[str(row.trade_month)])
        assert row.bar_count == len(values)
        for name, quantile in TURNOVER_QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_peers_accurate(peer_rows, vectors):
    """Assert that each symbol has five peers (or all others, if fewer) with correct cosine similarities.

    At least 80% of the peers must score no more than 0.02 below the symbol's true k-th nearest neighbour,
    where k is the expected number of peers.
    """
    unit_vectors = {
        symbol: vector / np.linalg.norm(vector) for symbol, vector in vectors.items()
    }
    k = min(5, len(unit_vectors) - 1)
    assert sorted(row.symbol for row in peer_rows) == sorted(list(unit_vectors) * k)
    assert len(
        {
            (row.symbol, row.peer_symbol)
            for row in peer_rows
            if row.symbol != row.peer_symbol
        }
    ) == len(peer_rows)
    matrix = np.array(list(unit_vectors.values()))
    hit_count = 0
    for symbol, peer, similarity in peer_rows:
        assert similarity == pytest.approx(
            unit_vectors[symbol] @ unit_vectors[peer], abs=1e-9
        )
        hit_count += similarity >= np.sort(matrix @ unit_vectors[symbol])[-1 - k] - 0.02
    assert hit_count >= 0.8 * len(peer_rows)


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data", "empty_data"])
def test_similar_members(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    recent_returns_sql = f"""
    SELECT symbol, (SELECT max(trade_date) FROM universe_raw) - trade_date AS age, gross_return
    FROM ({analytics.ADJUSTED_RETURNS_SQL}) WHERE age <= 364 AND gross_return IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 20 AND bool_or(gross_return <> 1) OVER (PARTITION BY symbol)
    """
    vectors = {}
    for row in run_sql(recent_returns_sql, data_dir).to_pylist():
        vectors.setdefault(row["symbol"], np.zeros(365))[row["age"]] = math.log(
            row["gross_return"]
        )
    assert_peers_accurate(
        analytics.approx_similar_members(spark, data_dir).collect(), vectors
    )


@pytest.mark.parametrize(
    ("count", "days"), [(1, 40), (2, 40), (4, 40), (900, 40), (300, 365)]
)
def test_peers_are_accurate_when_a_third_of_vectors_are_identical(spark, count, days):
    rng = np.random.default_rng(1)
    sectors = rng.normal(size=(12, days))
    vectors = {
        f"S{i}": sectors[i % 12] + rng.normal(size=days) if i % 3 else sectors[0]
        for i in range(count)
    }
    assert_peers_accurate(search(spark, vectors).found.collect(), vectors)


@pytest.mark.parametrize("sector_weight", [0, 1])
def test_fraction_of_pairs_compared_decreases_with_symbol_count(spark, sector_weight):
    rng = np.random.default_rng(1)
    sectors = sector_weight * rng.normal(size=(12, 250))
    compared_fractions = []
    for count in 500, 3000:
        vectors = {
            f"S{i}": sectors[i % 12] + rng.normal(size=250) for i in range(count)
        }
        peers_df, comparisons = search(spark, vectors)
        assert_peers_accurate(peers_df.collect(), vectors)
        compared_fractions.append(comparisons / count**2)
    assert compared_fractions[1] < compared_fractions[0] and compared_fractions[1] < (
        0.15 if sector_weight else 0.6
    )


def search(spark, vectors):
    rows = [
        (symbol, (vector / np.linalg.norm(vector)).tolist())
        for symbol, vector in vectors.items()
    ]
    return find_nearest_peers(
        spark.createDataFrame(rows, "symbol string, vector array<double>")
    )
