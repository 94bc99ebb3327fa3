"""Tests that the models beat their baselines on held-out rows, avoid data leakage, and handle insufficient data."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pricemill.models.announcement_labels import WordingModel, classify_announcements
from pricemill.models.bad_bars import detect_bad_bars
from pricemill.models.missed_actions import infer_missed_actions
from pricemill.models.new_highs import predict_new_highs
from pricemill.models.segments import cluster_symbols
from pricemill.models.turnover import forecast_turnover
from pricemill.queries import models
from pricemill.queries.prices import ADJUSTED_UNIVERSE_SQL, read_bars_and_log
from pricemill.schemas import (
    ACTION_LOG_SCHEMA,
    ANNOUNCEMENTS_SCHEMA,
    BAR_KEY,
    BARS_SCHEMA,
    PRICE_FIELDS,
    UNIVERSE_RAW_SCHEMA,
)
from pricemill.sources.datasets import read_table
from tests.builders import make_bar, parse_date, make_df, make_log_entry, collect_tuples
from tests.comparison import assert_matches_sql, assert_same_table

START_DATE = parse_date("2024-01-01")
EX_DATE = START_DATE + datetime.timedelta(30)


def generate_random_walk(rng, symbol, factor=1.0):
    """Generate 60 valid synthetic bars, scaling the price by ``factor`` on the ex-date."""
    bars, close = [], 100.0
    for offset in range(60):
        date = START_DATE + datetime.timedelta(offset)
        prev_close = close
        open_price = close * (factor if date == EX_DATE else 1)
        close = open_price * math.exp(rng.gauss(0, 0.015))
        high = max(open_price, close) * 1.004
        low = min(open_price, close) * 0.996
        prices = dict(
            zip(PRICE_FIELDS, (open_price, high, low, close, close, prev_close))
        )
        bars.append(
            make_bar(
                symbol,
                date,
                **prices,
                tottrdqty=100,
                tottrdval=50 * (high + low),
                totaltrades=9,
            )
        )
    return bars


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query",
    [
        models.classify_announcements,
        models.forecast_turnover,
        models.predict_new_highs,
        models.cluster_symbols,
        models.detect_bad_bars,
        models.infer_missed_actions,
    ],
)
def test_edge_case_data_produces_finite_output(spark, request, query, dataset):
    rows = query(spark, request.getfixturevalue(dataset)).collect()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert dataset != "empty_data" or not rows


def test_classifier_beats_baseline_without_label_leakage(spark, sample_data, tmp_path):
    announcements = read_table(spark, sample_data, "announcements")
    predictions_df, evaluation = classify_announcements(
        announcements, tmp_path / "model"
    )
    assert (
        evaluation.test_rows >= 40
        and 1 - evaluation.model <= (1 - evaluation.baseline) / 2
    )

    corrupted_label = expr(
        "if(row_index % 5 = 0 AND review_label IS NOT NULL, 'nonsense', review_label)"
    )
    perturbed_df, _ = classify_announcements(
        announcements.withColumn("review_label", corrupted_label), tmp_path / "other"
    )
    assert collect_tuples(perturbed_df) == collect_tuples(predictions_df)

    unseen_df = make_df(
        spark,
        ANNOUNCEMENTS_SCHEMA,
        [{"purpose": "\xa0bonus 7:9 "}, {"purpose": "Closing Dividend Rs 0.35"}],
    )
    assert collect_tuples(
        WordingModel.load(tmp_path / "model").score(unseen_df), "predicted_label"
    ) == [("bonus",), ("dividend",)]


@pytest.mark.parametrize("label", [None, "other"])
def test_classifier_handles_zero_or_one_class(spark, tmp_path, label):
    texts = ["Meeting", "???", " ", None]
    common_fields = {"source_file": "a", "review_label": label}
    rows = (
        {**common_fields, "row_index": i, "purpose": text}
        for i, text in enumerate(texts)
    )
    predictions_df, _ = classify_announcements(
        make_df(spark, ANNOUNCEMENTS_SCHEMA, rows), tmp_path / "model"
    )
    assert collect_tuples(predictions_df) == [
        ("a", 0, label is not None, label),
        ("a", 1, False, label),
    ]


def test_classifier_handles_more_than_1000_classes(spark, tmp_path):
    labels = [
        "".join(chr(ord("A") + int(digit)) for digit in f"{i:04d}") for i in range(1001)
    ]
    rows = [
        {"source_file": label, "row_index": 1, "purpose": label, "review_label": label}
        for label in labels
    ]
    unseen_row = {"source_file": "new", "row_index": 1, "purpose": "unheard of"}
    predictions_df, _ = classify_announcements(
        make_df(spark, ANNOUNCEMENTS_SCHEMA, [*rows, unseen_row]), tmp_path / "model"
    )
    assert dict(
        collect_tuples(predictions_df, "source_file", "predicted_label")
    ) == dict(zip(labels, labels)) | {"new": "AAAA"}


@pytest.mark.parametrize("training_rows", [1, 50])
def test_turnover_model_fits_small_training_sets(spark, training_rows):
    day_offsets = range(20 + training_rows + 56)
    bars = make_df(
        spark,
        BARS_SCHEMA,
        (
            make_bar(
                "A", START_DATE + datetime.timedelta(i), tottrdval=math.exp(i / 10)
            )
            for i in day_offsets
        ),
    )
    predictions_df, _ = forecast_turnover(bars)
    assert all(
        row.predicted_turnover == pytest.approx(row.actual_turnover, rel=0.01)
        for row in predictions_df.collect()
    )


def test_turnover_forecast_beats_previous_day_baseline_without_target_leakage(
    spark, sample_data
):
    bars = read_table(spark, sample_data, "bars")
    predictions_df, evaluation = forecast_turnover(bars)
    assert evaluation.test_rows >= 200 and evaluation.model < evaluation.baseline
    holdout_sql = """
    SELECT symbol, trade_date, tottrdval AS actual_turnover, lag(tottrdval) OVER history AS previous_turnover
    FROM bars WHERE tottrdval > 0 WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER history > 20 AND trade_date > (SELECT max(trade_date) - 56 FROM bars)
    """
    assert_matches_sql(
        predictions_df.drop("predicted_turnover"), holdout_sql, sample_data
    )

    is_last_day = col("trade_date") == bars.agg(F.max("trade_date")).first()[0]
    inflated_turnover = col("tottrdval") * when(is_last_day, 9).otherwise(1)
    perturbed_df, _ = forecast_turnover(bars.withColumn("tottrdval", inflated_turnover))
    assert_same_table(
        perturbed_df.drop("actual_turnover").toArrow(),
        predictions_df.drop("actual_turnover").toArrow(),
    )


def test_new_high_probabilities_beat_base_rate_without_lookahead(spark, sample_data):
    bars, action_log = read_bars_and_log(spark, sample_data)
    predictions_df, evaluation = predict_new_highs(bars, action_log)
    assert evaluation.test_rows >= 1000 and evaluation.model < evaluation.baseline
    outcomes_sql = f"""
    WITH universe AS MATERIALIZED ({ADJUSTED_UNIVERSE_SQL})
    SELECT symbol, trade_date, EXISTS (
        FROM universe later
        WHERE later.symbol = u.symbol AND later.trade_date - u.trade_date BETWEEN 1 AND 28
            AND later.high > u.week_high_52
    ) AS made_new_high
    FROM universe u
    WHERE "close" > 0 AND week_high_52 > 0 AND (SELECT max(trade_date) FROM universe) - trade_date BETWEEN 28 AND 181
    """
    assert_matches_sql(predictions_df.drop("probability"), outcomes_sql, sample_data)

    is_before_perturbation = (
        col("trade_date") <= predictions_df.agg(F.min("trade_date")).first()[0]
    )
    perturbed_df, _ = predict_new_highs(
        bars.withColumn(
            "high", col("high") * when(is_before_perturbation, 1).otherwise(3)
        ),
        action_log,
    )
    assert_same_table(
        *(
            df.where(is_before_perturbation).select(*BAR_KEY, "probability").toArrow()
            for df in (perturbed_df, predictions_df)
        )
    )


def test_clusters_are_compact_and_deterministic(spark, sample_data):
    bars = read_table(spark, sample_data, "bars")
    clusters_df, summary = cluster_symbols(bars)
    clusters_pdf = clusters_df.toPandas()
    points, cluster_ids = (
        clusters_pdf[["liquidity", "day_range"]].to_numpy(),
        clusters_pdf["cluster_id"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= (points**2).sum() / 2
    )
    assert [cluster.size for cluster in summary] == np.bincount(cluster_ids).tolist()
    rerun_df = cluster_symbols(bars.repartition(5)).symbols
    assert collect_tuples(rerun_df, "symbol", "cluster_id") == collect_tuples(
        clusters_df, "symbol", "cluster_id"
    )


def test_identical_symbols_form_one_cluster(spark):
    dates = [START_DATE + datetime.timedelta(offset) for offset in range(20)]
    bars = make_df(
        spark,
        BARS_SCHEMA,
        (
            make_bar(symbol, date, high=2.0, low=1.0, tottrdval=5.0)
            for symbol in "AB"
            for date in dates
        ),
    )
    assert [cluster.size for cluster in cluster_symbols(bars).summary] == [2]


def test_injected_errors_rank_above_real_price_moves(spark):
    rng = random.Random(1)
    real_moves = {"LOGGED": 0.1, "UNLOGGED": 0.2, "CRASH": 0.6}
    histories = {
        symbol: generate_random_walk(rng, symbol, real_moves.get(symbol, 1.0))
        for symbol in [*real_moves, *"ABCDEFGH"]
    }
    # Each function deliberately corrupts one bar of its symbol.
    corruptions = {
        "A": lambda row: {"close": row["close"] / 10},
        "B": lambda row: {name: row[name] * 10 for name in PRICE_FIELDS},
        "C": lambda row: dict.fromkeys(PRICE_FIELDS, 0.0),
        "D": lambda row: {"high": row["low"], "low": row["high"]},
        "E": lambda row: {"tottrdqty": -100},
        "F": lambda row: {"high": row["high"] * 10},
    }
    for symbol, corrupt in corruptions.items():
        histories[symbol][20].update(corrupt(histories[symbol][20]))
    bars = make_df(
        spark, BARS_SCHEMA, (row for history in histories.values() for row in history)
    )

    ranked_df = detect_bad_bars(
        bars,
        make_df(spark, ACTION_LOG_SCHEMA, [make_log_entry("LOGGED", EX_DATE, 0.1)]),
    )

    assert ranked_df.count() == bars.count()
    top_anomalies = collect_tuples(
        ranked_df.where(col("error_rank") <= len(corruptions)), *BAR_KEY
    )
    assert top_anomalies == [
        (symbol, START_DATE + datetime.timedelta(20)) for symbol in corruptions
    ]


def test_missed_actions_are_inferred_from_unparsed_text_and_price_moves(spark):
    # Synthetic announcements as (text, review label, true price factor on the ex-date).
    training_cases = [
        ("Face Value Split From Rs 10 To Rs 5", None, 0.5),
        ("Bonus 1:1", None, 0.5),
        ("Shares Subdivided From Rs 4 To Rs 2", "split", 0.5),
        ("Spin-Off Of The Cable Unit", "restructuring", 0.7),
        ("Rights Offer 1:1 @ Rs.50", "rights", 0.75),
        ("Yearly Meeting", "meeting", 1.0),
        ("Dividend Rs 2", "dividend", 1.0),
    ] * 3
    test_cases = {
        "SPLIT": ("Shares Subdivided From Rs 10 To Rs 2", None, 0.2),
        "BONUS": ("Bonus Shares 1:3", None, 0.75),
        "DEMERGER": ("Spin-Off Of The Ferry Unit", None, 0.6),
        "CALLEDOFF": ("Shares Subdivided From Rs 10 To Rs 2", None, 1.0),
        "CRASH": ("Yearly Meeting", None, 0.6),
        "PARSED": ("Bonus 1:1", None, 0.5),
    }
    cases = {f"T{i}": case for i, case in enumerate(training_cases)} | test_cases
    rng = random.Random(1)
    bars = [
        row
        for symbol, (_, _, factor) in cases.items()
        for row in generate_random_walk(rng, symbol, factor)
    ]
    common_fields = {"row_index": 0, "ex_date": f"{EX_DATE:%d-%b-%Y}"}
    announcements = [
        {
            **common_fields,
            "source_file": symbol,
            "symbol": symbol,
            "purpose": text,
            "review_label": label,
        }
        for symbol, (text, label, _) in cases.items()
    ]
    action_log = [
        make_log_entry(f"T{i}", EX_DATE, 0.5, "Face Split") for i in (0, 7, 14)
    ]
    action_log += [make_log_entry(f"T{i}", EX_DATE, 0.5, "Bonus") for i in (1, 8, 15)]

    input_dfs = (
        make_df(spark, ANNOUNCEMENTS_SCHEMA, announcements),
        make_df(spark, UNIVERSE_RAW_SCHEMA, bars),
        make_df(spark, ACTION_LOG_SCHEMA, action_log),
    )
    proposals_df = infer_missed_actions(*input_dfs).where(
        col("symbol").isin(*test_cases)
    )

    assert collect_tuples(
        proposals_df, "symbol", "action_type", "basis", "proposed_factor"
    ) == [
        ("BONUS", "Bonus", "STATED_TERMS", 0.75),
        ("DEMERGER", "Restructuring", "PRICE_MOVE", pytest.approx(0.6, rel=0.05)),
        ("SPLIT", "Face Split", "STATED_TERMS", 0.2),
    ]
