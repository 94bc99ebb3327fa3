"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from pricemill.queries import actions, analytics, audits, cleaning, jobs, prices
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    cleaning.normalize_strings: cleaning.NORMALIZED_STRINGS_SQL,
    cleaning.normalize_price_fields: cleaning.NORMALIZED_FIELDS_SQL,
    cleaning.normalize_trade_dates: cleaning.TRADE_DATES_SQL,
    cleaning.validate_with_reasons: cleaning.VALIDATION_RESULTS_SQL,
    cleaning.conform_bars: cleaning.HISTORY_ROWS_SQL,
    cleaning.dedupe_bars: cleaning.BARS_WITH_SOURCE_SQL,
    cleaning.clean_bars: cleaning.CLEAN_BARS_SQL,
    cleaning.preview_staging: cleaning.STAGING_PREVIEW_SQL,
    cleaning.price_corrections: cleaning.PRICE_CORRECTIONS_SQL,
    cleaning.duplicate_key_report: cleaning.DUPLICATE_KEYS_SQL,
    actions.clean_announcements: actions.CLEAN_ANNOUNCEMENTS_SQL,
    actions.split_factors: actions.SPLIT_FACTORS_SQL,
    actions.bonus_factors: actions.BONUS_FACTORS_SQL,
    actions.prior_close: actions.PRIOR_CLOSES_SQL,
    actions.rights_factors: actions.RIGHTS_FACTORS_SQL,
    actions.rights_legs: actions.RIGHTS_LEGS_SQL,
    actions.blended_rights_factors: actions.BLENDED_RIGHTS_FACTORS_SQL,
    actions.combine_actions: actions.ACTIONS_SQL,
    actions.skipped_announcements: actions.SKIPPED_ANNOUNCEMENTS_SQL,
    actions.action_warnings: actions.ACTION_WARNINGS_SQL,
    actions.plan_actions: actions.ACTION_PLAN_SQL,
    actions.unapplied_actions: actions.UNAPPLIED_ACTIONS_SQL,
    actions.actions_with_history: actions.ACTIONS_WITH_HISTORY_SQL,
    actions.approved_actions: actions.APPROVED_ACTIONS_SQL,
    prices.select_universe: prices.MEMBER_BARS_SQL,
    prices.missing_member_bars: prices.MISSING_MEMBER_BARS_SQL,
    prices.action_timeline: prices.ACTION_TIMELINE_SQL,
    prices.adjust_prices: prices.ADJUSTED_BARS_SQL,
    prices.prices_as_of: prices.PRICES_AS_OF_SQL,
    prices.rolling_extremes: prices.MARKET_EXTREMES_SQL,
    prices.latest_snapshot: prices.LATEST_SNAPSHOT_SQL,
    prices.near_high_screen: prices.NEAR_HIGH_SQL,
    jobs.upsert_bars: jobs.UPSERTED_BARS_SQL,
    jobs.write_rejects: jobs.REJECTED_ROWS_SQL,
    jobs.record_watermark: jobs.WATERMARKS_SQL,
    jobs.next_fetch_range: jobs.FETCH_RANGE_SQL,
    jobs.export_bars_by_month: jobs.MONTH_MANIFEST_SQL,
    jobs.load_member_list: jobs.MEMBERS_SQL,
    jobs.build_universe: jobs.EXTENDED_UNIVERSE_SQL,
    jobs.update_indicators: prices.ADJUSTED_UNIVERSE_SQL,
    jobs.rebuild_universe: jobs.REBUILT_UNIVERSE_SQL,
    jobs.refresh_changed_indicators: jobs.CHANGED_INDICATORS_SQL,
    jobs.log_actions: jobs.EXTENDED_LOG_SQL,
    jobs.replay_rejects: jobs.REJECT_OUTCOMES_SQL,
    jobs.compact_tables: jobs.TABLE_MONTHS_SQL,
    audits.bar_quality_audit: audits.BAR_ISSUES_SQL,
    audits.trading_gaps: audits.TRADING_GAPS_SQL,
    audits.session_coverage: audits.SESSION_COVERAGE_SQL,
    audits.universe_drift: audits.UNIVERSE_DRIFT_SQL,
    audits.unexplained_price_jumps: audits.PRICE_JUMPS_SQL,
    audits.adjustment_continuity: audits.ADJUSTMENT_CONTINUITY_SQL,
    audits.symbol_lineage: audits.SYMBOL_LINEAGE_SQL,
    audits.company_histories: audits.COMPANY_HISTORIES_SQL,
    audits.revised_action_terms: audits.REVISED_TERMS_SQL,
    audits.approval_issues: audits.APPROVAL_ISSUES_SQL,
    analytics.adjusted_returns: analytics.ADJUSTED_RETURNS_SQL,
    analytics.total_returns: analytics.TOTAL_RETURNS_SQL,
    analytics.monthly_adjusted_bars: analytics.MONTHLY_BARS_SQL,
    analytics.high_low_breadth: analytics.BREADTH_SQL,
    analytics.near_high_forward_returns: analytics.FORWARD_RETURNS_SQL,
    analytics.momentum_ranks: analytics.MOMENTUM_RANKS_SQL,
    analytics.rolling_volatility: analytics.ROLLING_VOLATILITY_SQL,
    analytics.max_drawdown: analytics.MAX_DRAWDOWN_SQL,
    analytics.equal_weight_index: analytics.EQUAL_WEIGHT_INDEX_SQL,
    analytics.market_betas: analytics.MARKET_BETAS_SQL,
    analytics.exponential_averages: analytics.EXPONENTIAL_AVERAGES_SQL,
    analytics.liquidity_leaders: analytics.LIQUIDITY_LEADERS_SQL,
}


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_bars,
        prices.prices_as_of,
        audits.session_coverage,
        jobs.export_bars_by_month,
    ],
)
def test_result_does_not_depend_on_session_settings(
    spark, configure, awkward_data, query
):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    configure("spark.sql.ansi.enabled", False)
    configure("spark.sql.adaptive.enabled", False)
    assert_matches_sql(query(spark, awkward_data), SQL_BY_QUERY[query], awkward_data)


def test_screen_results_are_sorted(spark, sample_data):
    symbols = [
        row.symbol for row in prices.latest_snapshot(spark, sample_data).collect()
    ]
    sort_keys = [
        (-row.pct_of_high, row.symbol)
        for row in prices.near_high_screen(spark, sample_data, 0.5).collect()
    ]
    assert len(symbols) > 1 and symbols == sorted(symbols)
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
