"""Tests that operators scale to large and skewed data, covering query plans and multi-partition execution."""

import contextlib
import io
import random
import re

import pytest

from pricemill.operators import joins
from pricemill.operators.components import find_connected_components
from pricemill.operators.ranking import rank_descending
from pricemill.queries import actions, analytics, audits, cleaning, prices
from pricemill.schemas import DOUBLE, LONG, TEXT, build_schema
from pricemill.sources.price_files import scan_bars_csv
from tests.builders import make_df, make_price_file, write_files
from tests.comparison import assert_matches_sql


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.price_corrections,
        actions.combine_actions,
        prices.adjust_prices,
        prices.near_high_screen,
        analytics.market_betas,
        audits.adjustment_continuity,
        audits.unexplained_price_jumps,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, sample_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapIn", get_query_plan(query(spark, sample_data))
    )


@pytest.mark.parametrize(
    "query", [prices.adjust_prices, prices.select_universe, actions.plan_actions]
)
def test_unbounded_tables_have_no_broadcast_hint(
    spark, as_if_large, sample_data, query
):
    assert "Broadcast" not in get_query_plan(query(spark, sample_data))


def test_csv_scan_is_not_auto_broadcast(spark, tmp_path):
    raw_df = scan_bars_csv(
        spark, write_files(tmp_path, {"a.csv": make_price_file(("AAA", "1", 1))})
    ).rows()
    assert "Broadcast" not in get_query_plan(
        spark.range(10**12).toDF("row_index").join(raw_df, "row_index", "left_anti")
    )


@pytest.mark.parametrize(
    ("count", "width", "hinted"),
    [(10_000, 10, True), (10_000, 2000, False), (10**6, 10, False)],
)
def test_broadcast_hint_applies_only_below_size_threshold(
    spark, as_if_large, count, width, hinted
):
    keys_df = spark.range(count).selectExpr(f"lpad(id, {width}) AS symbol")
    assert (
        "Broadcast"
        in get_query_plan(keys_df.join(joins.broadcast_if_small(keys_df), "symbol"))
    ) == hinted


def test_rolling_extremes_prunes_columns_and_shuffles_once(spark, sample_data):
    plan = get_query_plan(prices.rolling_extremes(spark, sample_data))
    assert plan.count("Exchange") == 1
    assert "struct<symbol:string,high:double,low:double,trade_date:date>" in plan


def test_adjustment_forward_returns_and_extremes_share_one_bars_shuffle(
    spark, as_if_large, sample_data
):
    plan = get_query_plan(analytics.near_high_forward_returns(spark, sample_data))
    expected_bars_and_log_shuffles = 2
    assert (
        plan.count("Exchange hashpartitioning(symbol") == expected_bars_and_log_shuffles
    )


def test_monthly_top_n_applies_partial_limit_before_shuffle(spark, sample_data):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(analytics.liquidity_leaders(spark, sample_data)),
    )


def test_cleaning_parses_dates_once_and_codegen_stays_below_jit_limit(
    spark, configure, sample_data
):
    assert (
        get_query_plan(cleaning.price_corrections(spark, sample_data)).count(
            "d-MMMM-yyyy"
        )
        == 1
    )
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(cleaning.clean_bars(spark, sample_data), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("within", [(), ("group",)])
def test_ranks_are_exact_with_many_ties(spark, as_if_large, within):
    rng = random.Random(1)
    rows = [
        {
            "id": i,
            "group": rng.choice("aab"),
            "value": 1.0 if i % 3 else rng.gauss(1, 1),
        }
        for i in range(600)
    ]
    ranked_df = rank_descending(
        make_df(spark, build_schema(id=LONG, group=TEXT, value=DOUBLE), rows),
        "value",
        "rank",
        within,
    )

    def compute_expected_rank(row):
        group_rows = (
            other for other in rows if all(other[key] == row[key] for key in within)
        )
        return 1 + sum(group_row["value"] > row["value"] for group_row in group_rows)

    assert dict(ranked_df.select("id", "rank").collect()) == {
        row["id"]: compute_expected_rank(row) for row in rows
    }


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, as_if_large
):
    chain_edges = [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(300)]
    star_edges = [(f"star{i:03d}", "star999") for i in range(200)]
    edges = [*chain_edges, *star_edges, *star_edges[:5], ("loop000", "loop000")]
    labels = find_connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[:-3] == component[:-3] for node, component in labels)
    assert len({component for _, component in labels}) == 3


def test_symbol_lineage_matches_reference_sql_across_partitions(
    spark, as_if_large, sample_data
):
    assert_matches_sql(
        audits.symbol_lineage(spark, sample_data),
        audits.SYMBOL_LINEAGE_SQL,
        sample_data,
    )
