"""Each batch job compared with the DuckDB SQL stated beside it, on the sf0.01 tables and on the
small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from oracle import compare

from eventlens.plans import ads, balances, feeds, history, logins, marketing, orders, payments, people, recommend, records, shop, users, weblog
from conftest import data_root

CASES = {
    "hot_items": (shop.hot_items, shop.HOT_ITEMS_SQL),
    "item_view_counts": (shop.item_view_counts, shop.ITEM_VIEW_COUNTS_SQL),
    "hot_categories": (shop.hot_categories, shop.HOT_CATEGORIES_SQL),
    "page_views_hourly": (shop.page_views_hourly, shop.PAGE_VIEWS_HOURLY_SQL),
    "unique_visitors_hourly": (shop.unique_visitors_hourly, shop.UNIQUE_VISITORS_HOURLY_SQL),
    "hourly_traffic": (shop.hourly_traffic, shop.HOURLY_TRAFFIC_SQL),
    "user_sessions": (shop.user_sessions, shop.USER_SESSIONS_SQL),
    "ad_clicks_by_province": (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    "click_quota_status": (ads.click_quota_status, ads.CLICK_QUOTA_STATUS_SQL),
    "click_blacklist_alerts": (ads.click_blacklist_alerts, ads.CLICK_BLACKLIST_ALERTS_SQL),
    "quota_passed_clicks": (ads.quota_passed_clicks, ads.QUOTA_PASSED_CLICKS_SQL),
    "clean_province_clicks": (ads.clean_province_clicks, ads.CLEAN_PROVINCE_CLICKS_SQL),
    "marketing_total": (marketing.marketing_total, marketing.MARKETING_TOTAL_SQL),
    "marketing_by_channel": (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    "marketing_unique_users": (marketing.marketing_unique_users, marketing.MARKETING_UNIQUE_USERS_SQL),
    "marketing_channel_report": (marketing.marketing_channel_report, marketing.MARKETING_CHANNEL_REPORT_SQL),
    "ingest_access_log": (weblog.ingest_access_log, weblog.INGEST_ACCESS_LOG_SQL),
    "url_view_counts": (weblog.url_view_counts, weblog.URL_VIEW_COUNTS_SQL),
    "hot_urls": (weblog.hot_urls, weblog.HOT_URLS_SQL),
    "window_concat": (records.window_concat, records.WINDOW_CONCAT_SQL),
    "window_concat_reversed": (records.window_concat_reversed, records.WINDOW_CONCAT_REVERSED_SQL),
    "window_min_value": (records.window_min_value, records.WINDOW_MIN_VALUE_SQL),
    "window_word_total": (records.window_word_total, records.WINDOW_WORD_TOTAL_SQL),
    "running_sum": (records.running_sum, records.RUNNING_SUM_SQL),
    "running_fold": (records.running_fold, records.RUNNING_FOLD_SQL),
    "keyed_tumbling_sums": (records.keyed_tumbling_sums, records.KEYED_TUMBLING_SUMS_SQL),
    "keyed_sliding_sums": (records.keyed_sliding_sums, records.KEYED_SLIDING_SUMS_SQL),
    "keyed_sessions": (records.keyed_sessions, records.KEYED_SESSIONS_SQL),
    "keyed_totals": (records.keyed_totals, records.KEYED_TOTALS_SQL),
    "text_scalar_functions": (records.text_scalar_functions, records.TEXT_SCALAR_FUNCTIONS_SQL),
    "text_array_functions": (records.text_array_functions, records.TEXT_ARRAY_FUNCTIONS_SQL),
    "tokenize_text": (records.tokenize_text, records.TOKENIZE_TEXT_SQL),
    "word_count": (records.word_count, records.WORD_COUNT_SQL),
    "async_lookup_enrich": (records.async_lookup_enrich, records.ASYNC_LOOKUP_ENRICH_SQL),
    "grade_salary_window_join": (people.grade_salary_window_join, people.GRADE_SALARY_WINDOW_JOIN_SQL),
    "matched_payments": (payments.matched_payments, payments.MATCHED_PAYMENTS_SQL),
    "unmatched_payments": (payments.unmatched_payments, payments.UNMATCHED_PAYMENTS_SQL),
    "unmatched_receipts": (payments.unmatched_receipts, payments.UNMATCHED_RECEIPTS_SQL),
    "reconcile_payments": (payments.reconcile_payments, payments.RECONCILE_PAYMENTS_SQL),
    "match_once": (payments.match_once, payments.MATCH_ONCE_SQL),
    "login_fail_alerts": (logins.login_fail_alerts, logins.LOGIN_FAIL_ALERTS_SQL),
    "order_outcomes": (orders.order_outcomes, orders.ORDER_OUTCOMES_SQL),
    "order_timeout_alerts": (orders.order_timeout_alerts, orders.ORDER_TIMEOUT_ALERTS_SQL),
    "order_settlement": (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL),
    "category_conversion_hourly": (shop.category_conversion_hourly, shop.CATEGORY_CONVERSION_HOURLY_SQL),
    "login_attack_sources": (logins.login_attack_sources, logins.LOGIN_ATTACK_SOURCES_SQL),
    "payment_latency_daily": (orders.payment_latency_daily, orders.PAYMENT_LATENCY_DAILY_SQL),
    "also_viewed_items": (recommend.also_viewed_items, recommend.ALSO_VIEWED_ITEMS_SQL),
    "custom_window_summary": (balances.custom_window_summary, balances.CUSTOM_WINDOW_SUMMARY_SQL),
    "search_conversion": (weblog.search_conversion, weblog.SEARCH_CONVERSION_SQL),
    "bot_clients": (weblog.bot_clients, weblog.BOT_CLIENTS_SQL),
    "web_error_rates": (weblog.web_error_rates, weblog.WEB_ERROR_RATES_SQL),
    "user_retention": (users.user_retention, users.USER_RETENTION_SQL),
    "abandoned_carts": (users.abandoned_carts, users.ABANDONED_CARTS_SQL),
    "conversion_funnel_sessions": (users.conversion_funnel_sessions, users.CONVERSION_FUNNEL_SESSIONS_SQL),
    "channel_uninstalls": (users.channel_uninstalls, users.CHANNEL_UNINSTALLS_SQL),
    "feed_lateness": (feeds.feed_lateness, feeds.FEED_LATENESS_SQL),
    "clean_behavior_history": (history.clean_behavior_history, history.CLEAN_BEHAVIOR_HISTORY_SQL),
    "next_pages": (weblog.next_pages, weblog.NEXT_PAGES_SQL),
    "receipt_delays": (payments.receipt_delays, payments.RECEIPT_DELAYS_SQL),
    "province_click_share": (ads.province_click_share, ads.PROVINCE_CLICK_SHARE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    got, want = compare(job(spark, data_dir), sql, data_dir)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,check", [
    ("approx_unique_visitors", shop.UNIQUE_VISITORS_HOURLY_SQL),
    ("approx_item_reach", None),
])
def test_approximate_distinct_within_five_percent(spark, folder, name, check):
    from oracle import duck
    sf001 = os.path.join(data_root(), folder)
    if name == "approx_unique_visitors":
        got = {r.window_start: r.uv_approx for r in shop.approx_unique_visitors(spark, sf001).collect()}
        want = {row[0]: row[2] for row in duck(sf001).execute(check).fetchall()}
    else:
        got = {(r.day, r.item_id): r.reach_approx for r in shop.approx_item_reach(spark, sf001).collect()}
        sql = """SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE), item_id, count(DISTINCT user_id)
                 FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL GROUP BY 1, 2"""
        want = {(row[0], row[1]): row[2] for row in duck(sf001).execute(sql).fetchall()}
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= 0.05 * exact, (key, got[key], exact)
