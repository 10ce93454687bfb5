"""Web access-log jobs: parsed request table with quarantine, URL counts and trending URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us
from eventlens.operators.joins import followed_within
from eventlens.operators.topn import top_n_per_window
from eventlens.operators.windows import pane_sliding_sum
from eventlens.plans.shop import behavior_events
from eventlens.sources.feeds import read_feed
from eventlens.sources.lines import Parsed, parse_access_log
from eventlens.session import scratch_path
from eventlens.sources.sinks import stored, write_table


def access_requests(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_access_log(read_feed(spark, data_dir, "access_log"))


def ingest_access_log(spark: SparkSession, data_dir: str, output: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Parsed requests ``(source, ip, user_id, ts, method, url)``, written to ``output``.

    Malformed lines go to ``quarantine`` with their source. Without paths both tables go under the session's
    checkpoint folder.
    """
    parsed = access_requests(spark, data_dir)
    write_table(parsed.quarantine, quarantine or scratch_path(spark, "bad_requests"))
    return stored(parsed.rows, output, "requests")


def url_view_counts(spark: SparkSession, data_dir: str, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """Requests per verbatim URL and sliding window, all methods."""
    return pane_sliding_sum(access_requests(spark, data_dir).rows, ["url"], {"views": F.lit(1)}, size, slide)


def hot_urls(spark: SparkSession, data_dir: str, n: int = 5, size: str = "1 minute", slide: str = "5 seconds",
             output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Top ``n`` requested URLs per sliding window, written to ``output``: ``(window_end, rank, url, views)``.

    Malformed lines go to ``quarantine``. Without paths both tables go under the session's checkpoint folder.
    """
    parsed = access_requests(spark, data_dir)
    counts = pane_sliding_sum(parsed.rows, ["url"], {"views": F.lit(1)}, size, slide)
    write_table(parsed.quarantine, quarantine or scratch_path(spark, "bad_requests"))
    return stored(top_n_per_window(counts, "url", "views", n), output, "hot_urls")


SEARCH_URL = "/search?q="


def search_conversion(spark: SparkSession, data_dir: str, within: str = "30 minutes") -> DataFrame:
    """Per search term, how many searches a purchase by the same user followed: ``(term, searches, searchers,
    converted, conversion_rate)``. Anonymous searches are left out; terms are verbatim, not decoded."""
    requests = access_requests(spark, data_dir).rows.where((F.col("user_id") != "-") & F.col("url").startswith(SEARCH_URL))
    term = F.substring_index(F.substring("url", len(SEARCH_URL) + 1, 2 ** 31 - 1), "&", 1)
    bought = behavior_events(spark, data_dir).where("behavior = 'buy'")
    searches = followed_within(requests.select("user_id", "ts", term.alias("term")), bought, ["user_id"], within)
    # Searches per term and user first, so that a frequent term is combined before users are counted.
    users = searches.groupBy("term", "user_id").agg(F.count("*").alias("n"), F.count_if("followed").alias("hits"))
    out = users.groupBy("term").agg(F.sum("n").alias("searches"), F.count("*").alias("searchers"), F.sum("hits").alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted") / F.col("searches"))


def bot_clients(spark: SparkSession, data_dir: str, most: int = 100) -> DataFrame:
    """Clients that name themselves as robots or send over ``most`` requests within a minute:
    ``(ip, user_agent, declared, requests, peak_requests)``.

    Windows start every 5 seconds, and the fullest one ends with a slot that has requests. So it is enough to add
    up the twelve slots before the end of each such slot; no window is produced.
    """
    slot = F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(5000))
    slots = read_feed(spark, data_dir, "request_log").groupBy("ip", "user_agent", slot.alias("slot")).agg(F.count("*").alias("n"))
    minute = Window.partitionBy("ip", "user_agent").orderBy("slot").rangeBetween(-55_000, 0)
    clients = slots.withColumn("in_window", F.sum("n").over(minute)).groupBy("ip", "user_agent").agg(
        F.sum("n").alias("requests"), F.max("in_window").alias("peak_requests"))
    declared = F.coalesce(F.col("user_agent").rlike("(?i)bot|crawler|spider"), F.lit(False))
    return (clients.select("ip", "user_agent", declared.alias("declared"), "requests", "peak_requests")
            .where(F.col("declared") | (F.col("peak_requests") > most)))


#: The path of a request, without its parameters.
PATH = "substring_index(url, '?', 1)"


def section_of(path: str) -> Column:
    """The first part of a path: what stands between its first and its second slash."""
    return F.coalesce(F.get(F.split(F.expr(path), "/", -1), 1), F.lit(""))


def web_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and errors per hour and section, the first part of the path:
    ``(window_start, section, requests, client_errors, server_errors, server_error_rate)``."""
    rows = read_feed(spark, data_dir, "request_log").where(F.col("status").isNotNull())
    hour = F.timestamp_millis(F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(3_600_000)))
    out = rows.groupBy(hour.alias("window_start"), section_of(PATH).alias("section")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
    return out.withColumn("server_error_rate", F.col("server_errors") / F.col("requests"))


def next_pages(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Where visitors of a section go next: ``(section, next_section, moves, share)``; NULL is the end of a visit.

    Files and repeated deliveries don't count. A visitor is an address with a browser; a pause above ``gap`` ends the
    visit. The next page is looked up within stretches of time as long as ``gap``. Only the first and last page of
    each stretch meet in one place per visitor, so a client that sends a third of all requests is still spread out.
    """
    wide = duration_us(gap) // 1000
    visitor = ["ip", "user_agent"]
    stretch = F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(wide))
    requests = read_feed(spark, data_dir, "request_log").where(~F.expr(PATH).contains("."))
    # Dealt out by stretch at once, so that neither the grouping nor the first look-up moves rows again.
    dealt = requests.withColumn("stretch", stretch).repartition(*visitor, "stretch")
    pages = dealt.groupBy(*visitor, "stretch", "epoch_ms", "method", "url", "status").agg(F.min("seq").alias("seq"))
    pages = pages.select(*visitor, "stretch", "epoch_ms", "seq", section_of(PATH).alias("section"))

    following = lambda window: F.lead(F.struct("epoch_ms", "section")).over(window.orderBy("epoch_ms", "seq"))
    within = Window.partitionBy(*visitor, "stretch")
    pages = pages.withColumns({"inner": following(within), "before": F.lag("seq").over(within.orderBy("epoch_ms", "seq"))})
    edge = F.col("inner").isNull() | F.col("before").isNull()
    pages = pages.withColumn("place", F.when(~edge, F.col("stretch")))
    pages = pages.withColumn("outer", following(Window.partitionBy(*visitor, "place")))
    after = F.coalesce("inner", F.when(F.col("outer.epoch_ms") - F.col("epoch_ms") <= wide, F.col("outer")))
    moves = pages.groupBy("section", after["section"].alias("next_section")).agg(F.count("*").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("section")))


_REQUESTS_CTE = r"""
parts AS (SELECT source, line, string_split(line, ' ') AS f FROM access_log),
requests AS (
  SELECT source, f[1] AS ip, f[3] AS user_id,
         try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, f[6] AS method, f[7] AS url
  FROM parts
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)"""

INGEST_ACCESS_LOG_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT source, ip, user_id, ts, method, url FROM requests
"""

URL_VIEW_COUNTS_SQL = f"""
WITH {_REQUESTS_CTE},
fanned AS (SELECT url, (epoch(ts)::BIGINT // 5 + i) * 5 AS end_s FROM requests, range(1, 13) AS r(i))
SELECT make_timestamp((end_s - 60) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       url, count(*) AS views
FROM fanned GROUP BY end_s, url
"""

HOT_URLS_SQL = f"""
WITH {_REQUESTS_CTE},
fanned AS (SELECT url, (epoch(ts)::BIGINT // 5 + i) * 5 AS end_s FROM requests, range(1, 13) AS r(i)),
counts AS (SELECT end_s, url, count(*) AS views FROM fanned GROUP BY end_s, url),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, url ASC) AS rank FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, views
FROM ranked WHERE rank <= 5
"""

SEARCH_CONVERSION_SQL = f"""
WITH {_REQUESTS_CTE},
s AS (SELECT user_id, CAST(epoch(ts) AS BIGINT) AS t, split_part(substr(url, 11), '&', 1) AS term, row_number() OVER () AS n
      FROM requests WHERE user_id <> '-' AND starts_with(url, '/search?q=')),
hits AS (SELECT DISTINCT n FROM s JOIN behavior_log b ON b.user_id = s.user_id AND b.behavior = 'buy' AND b.epoch_s BETWEEN s.t AND s.t + 1800)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS searchers, count(hits.n) AS converted, count(hits.n) / count(*) AS conversion_rate
FROM s LEFT JOIN hits USING (n) GROUP BY term
"""

BOT_CLIENTS_SQL = """
WITH fanned AS (SELECT ip, user_agent, epoch_ms // 5000 - i AS start FROM request_log, range(12) AS r(i)),
peaks AS (SELECT ip, user_agent, max(n) AS peak_requests FROM (SELECT ip, user_agent, count(*) AS n FROM fanned GROUP BY ip, user_agent, start) GROUP BY 1, 2),
totals AS (SELECT ip, user_agent, count(*) AS requests, coalesce(regexp_matches(lower(user_agent), 'bot|crawler|spider'), false) AS declared FROM request_log GROUP BY 1, 2)
SELECT t.ip, t.user_agent, declared, requests, peak_requests
FROM totals t JOIN peaks p ON t.ip = p.ip AND t.user_agent IS NOT DISTINCT FROM p.user_agent WHERE declared OR peak_requests > 100
"""

WEB_ERROR_RATES_SQL = """
SELECT make_timestamp(epoch_ms // 3600000 * 3600000000) AS window_start, regexp_extract(split_part(url, '?', 1), '^[^/]*/([^/]*)', 1) AS section,
       count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS server_error_rate
FROM request_log WHERE status IS NOT NULL GROUP BY 1, 2
"""

NEXT_PAGES_SQL = """
WITH d AS (SELECT ip, user_agent, url, epoch_ms, min(seq) AS seq FROM request_log GROUP BY ip, user_agent, method, url, status, epoch_ms),
p AS (SELECT *, regexp_extract(split_part(url, '?', 1), '^[^/]*/([^/]*)', 1) AS section FROM d WHERE NOT contains(split_part(url, '?', 1), '.')),
m AS (SELECT section, CASE WHEN lead(epoch_ms) OVER w - epoch_ms <= 1800000 THEN lead(section) OVER w END AS next_section
      FROM p WINDOW w AS (PARTITION BY ip, user_agent ORDER BY epoch_ms, seq))
SELECT section, next_section, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY section) AS share FROM m GROUP BY 1, 2
"""
