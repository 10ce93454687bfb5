"""Run one batch job over a folder of feeds and write its result as a Parquet table.

    python -m eventlens.cli hot_items /data/feeds /data/out/hot_items --master local[8]
    python -m eventlens.cli --list
"""

from __future__ import annotations

import argparse
import sys

from eventlens.plans import ads, balances, campaigns, feeds, history, logins, marketing, orders, payments, people, recommend, records, shop, users, weblog

JOBS = {
    module.__name__.rsplit(".", 1)[1] + "." + name: getattr(module, name)
    for module, names in [
        (shop, ["hot_items", "item_view_counts", "hot_categories", "page_views_hourly", "unique_visitors_hourly",
                "hourly_traffic", "approx_unique_visitors", "approx_item_reach", "user_sessions",
                "category_conversion_hourly"]),
        (ads, ["ad_clicks_by_province", "click_quota_status", "click_blacklist_alerts", "quota_passed_clicks",
               "clean_province_clicks", "province_click_share"]),
        (marketing, ["marketing_total", "marketing_by_channel", "marketing_unique_users", "marketing_channel_report"]),
        (weblog, ["ingest_access_log", "url_view_counts", "hot_urls", "search_conversion", "bot_clients", "web_error_rates",
                  "next_pages"]),
        (users, ["user_retention", "abandoned_carts", "conversion_funnel_sessions", "channel_uninstalls"]),
        (recommend, ["also_viewed_items", "item_recommendations"]),
        (feeds, ["feed_lateness"]),
        (history, ["clean_behavior_history"]),
        (campaigns, ["purchase_likelihood"]),
        (balances, ["custom_window_summary"]),
        (logins, ["login_fail_alerts", "login_attack_sources"]),
        (orders, ["order_outcomes", "order_timeout_alerts", "order_settlement", "payment_latency_daily"]),
        (payments, ["matched_payments", "unmatched_payments", "unmatched_receipts", "reconcile_payments", "match_once",
                    "receipt_delays"]),
        (people, ["grade_salary_window_join"]),
        (records, ["window_concat", "window_concat_reversed", "window_min_value", "window_word_total", "running_sum",
                   "running_fold", "keyed_tumbling_sums", "keyed_sliding_sums", "keyed_sessions", "keyed_totals",
                   "text_scalar_functions", "text_array_functions", "tokenize_text", "word_count",
                   "async_lookup_enrich"]),
    ]
    for name in names
}


def find_job(name: str):
    matches = [key for key in JOBS if key == name or key.endswith("." + name)]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {name!r}; use --list")
    return JOBS[matches[0]]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding <feed>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result table")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    from eventlens.session import build_session
    from eventlens.sources.sinks import write_table
    spark = build_session(args.master, f"eventlens-{args.job}")
    write_table(find_job(args.job)(spark, args.data_dir), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
