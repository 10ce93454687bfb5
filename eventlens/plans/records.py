"""Generic keyed-record jobs: window reductions, running frames, sessions, totals and text.

Rows are ``(seq, key, text, value, epoch_ms)``; event time ``ts`` is ``epoch_ms`` as UTC
milliseconds and ``seq`` breaks ties between rows with the same time. Late and repeated rows count
like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import text as T
from eventlens.operators import running
from eventlens.operators.enrich import async_enrich
from eventlens.operators.windows import (
    global_window,
    pane_sliding_sum,
    session_window,
    tumbling_window,
    window_concat as concat_in_windows,
    window_min_by,
)
from eventlens.sources.feeds import millis_ts, read_feed


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "keyed_records").withColumn("ts", millis_ts("epoch_ms"))


def window_concat(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Each key's texts joined oldest first (by ts, seq) per sliding window, no separator."""
    rows = keyed_records(spark, data_dir).where(F.col("text").isNotNull())
    return concat_in_windows(rows, ["key"], "text", ["ts", "seq"], size, slide)


def window_concat_reversed(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                           slide: str = "1 second") -> DataFrame:
    """Each key's texts joined newest first per sliding window, then trimmed of control characters."""
    rows = keyed_records(spark, data_dir).where(F.col("text").isNotNull())
    out = concat_in_windows(rows, ["key"], "text", ["ts", "seq"], size, slide, descending=True)
    return out.withColumn("text", T.control_trim("text"))


def window_min_value(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """The row with the smallest value per key and sliding window (latest row wins a tie)."""
    rows = keyed_records(spark, data_dir).where(F.col("value").isNotNull())
    return window_min_by(rows, ["key"], "value", ["ts", "seq"], ["seq", "value", "ts"], size, slide)


def window_word_total(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Sum of token counts of each key's texts per sliding window (pane-shared)."""
    rows = keyed_records(spark, data_dir).where(F.col("text").isNotNull())
    out = pane_sliding_sum(rows, ["key"], {"words": T.token_count("text")}, size, slide)
    return out.select("key", "window_start", "window_end", "words")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of value per key after each record, in (ts, seq) order."""
    rows = keyed_records(spark, data_dir).select("seq", "key", "ts", "value")
    out = running.running_sum(rows, ["key"], "value", ["ts", "seq"])
    return out.select("seq", "key", "ts", "running_value")


def running_fold(spark: SparkSession, data_dir: str, seed: str = "s") -> DataFrame:
    """Per key, the seed followed by all of the key's texts so far, after each record."""
    rows = keyed_records(spark, data_dir).select("seq", "key", "ts", "text")
    out = running.running_fold(rows, ["key"], "text", ["ts", "seq"], seed)
    return out.select("seq", "key", "folded")


def _count_and_total():
    return [F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("total")]


def keyed_tumbling_sums(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    out = tumbling_window(keyed_records(spark, data_dir), ["key"], _count_and_total(), size)
    return out.select("key", "window_start", "window_end", "n_rows", "total")


def keyed_sliding_sums(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    out = pane_sliding_sum(keyed_records(spark, data_dir), ["key"], {"n_rows": F.lit(1), "total": F.col("value")},
                           size, slide, nullable_sums=["total"])
    return out.select("key", "window_start", "window_end", "n_rows", "total")


def keyed_sessions(spark: SparkSession, data_dir: str, gap: str = "3 seconds") -> DataFrame:
    out = session_window(keyed_records(spark, data_dir), ["key"], {"n_rows": F.lit(1), "total": F.col("value")}, gap,
                         nullable_sums=["total"])
    return out.select("key", "session_start", "session_end", "n_rows", "total")


def keyed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_window(keyed_records(spark, data_dir), ["key"], _count_and_total())


def text_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_feed(spark, data_dir, "keyed_records")
    return rows.select("seq", T.lower_text("text").alias("lower_text"), T.n_chars("text").alias("n_chars"),
                       T.is_empty("text").alias("is_empty"), T.control_trim("text").alias("trimmed"))


def text_array_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_feed(spark, data_dir, "keyed_records")
    parts = T.pieces("text")
    present = F.col("text").isNotNull()
    return rows.select("seq",
                       F.when(present, F.size(parts)).alias("n_pieces"),
                       F.when(present, F.get(parts, 0)).alias("first_piece"),
                       F.when(present, F.element_at(parts, -1)).alias("last_piece"),
                       T.token_count("text").alias("token_count"))


def tokens_of(rows: DataFrame, text: str = "text") -> DataFrame:
    """One row per kept token: lower-cased pieces with empty pieces dropped; ``pos`` from 1."""
    kept = F.filter(T.pieces(F.lower(F.col(text))), lambda piece: piece != "")
    rest = [c for c in rows.columns if c != text]
    exploded = rows.select(*rest, F.posexplode(kept).alias("_pos", "token"))
    return exploded.withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_feed(spark, data_dir, "keyed_records").select("seq", "key", "text")
    return tokens_of(rows).select("seq", "key", "pos", "token")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased token over all records (map-side partial counts)."""
    rows = read_feed(spark, data_dir, "keyed_records").select("text")
    return tokens_of(rows).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def repeat_twice(value: str) -> str:
    """The demonstration lookup service: answers ``s`` with ``s`` followed by ``s``."""
    return value + value


def async_lookup_enrich(spark: SparkSession, data_dir: str, lookup=repeat_twice, capacity: int = 100,
                        timeout_s: float = 20.0) -> DataFrame:
    """``(seq, text, result)``: each record's text enriched by a slow lookup service, with up to
    ``capacity`` lookups in flight per task; a lookup over ``timeout_s`` fails the job."""
    rows = read_feed(spark, data_dir, "keyed_records").select("seq", "text")
    return async_enrich(rows, lookup, "text", "result", capacity, timeout_s)


# Oracle SQL (DuckDB). Window ends of a row at epoch_ms: (epoch_ms // 1000 + i) * 1000, i = 1..10.
_FAN10 = "(epoch_ms // 1000 + i) * 1000 AS end_ms FROM keyed_records, range(1, 11) AS r(i)"

WINDOW_CONCAT_SQL = f"""
WITH fanned AS (SELECT key, text, epoch_ms, seq, {_FAN10} WHERE text IS NOT NULL)
SELECT key, make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       string_agg(text, '' ORDER BY epoch_ms, seq) AS text
FROM fanned GROUP BY key, end_ms
"""

WINDOW_CONCAT_REVERSED_SQL = f"""
WITH fanned AS (SELECT key, text, epoch_ms, seq, {_FAN10} WHERE text IS NOT NULL)
SELECT key, make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       regexp_replace(string_agg(text, '' ORDER BY epoch_ms DESC, seq DESC),
                      '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS text
FROM fanned GROUP BY key, end_ms
"""

WINDOW_MIN_VALUE_SQL = f"""
WITH fanned AS (SELECT key, seq, value, epoch_ms, {_FAN10} WHERE value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key, end_ms ORDER BY value ASC, epoch_ms DESC, seq DESC) AS rn
  FROM fanned
)
SELECT key, make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       seq, value, make_timestamp(epoch_ms * 1000) AS ts
FROM ranked WHERE rn = 1
"""

# Token count: 1 for '', 0 for spaces only, else pieces of the text without trailing spaces.
_TOKEN_COUNT = """CASE WHEN text = '' THEN 1
            WHEN rtrim(text, ' ') = '' THEN 0
            ELSE len(string_split(rtrim(text, ' '), ' ')) END"""

WINDOW_WORD_TOTAL_SQL = f"""
WITH fanned AS (SELECT key, {_TOKEN_COUNT} AS words, {_FAN10} WHERE text IS NOT NULL)
SELECT key, make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       CAST(sum(words) AS BIGINT) AS words
FROM fanned GROUP BY key, end_ms
"""

RUNNING_SUM_SQL = """
SELECT seq, key, make_timestamp(epoch_ms * 1000) AS ts,
       CAST(sum(coalesce(value, 0)) OVER (PARTITION BY key ORDER BY epoch_ms, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_value
FROM keyed_records
"""

RUNNING_FOLD_SQL = """
SELECT seq, key,
       's' || coalesce(string_agg(text, '') OVER (PARTITION BY key ORDER BY epoch_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS folded
FROM keyed_records
"""

KEYED_TUMBLING_SUMS_SQL = """
SELECT key, make_timestamp((epoch_ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp((epoch_ms // 10000 + 1) * 10000 * 1000) AS window_end,
       count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM keyed_records GROUP BY key, epoch_ms // 10000
"""

KEYED_SLIDING_SUMS_SQL = f"""
WITH fanned AS (SELECT key, value, {_FAN10})
SELECT key, make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM fanned GROUP BY key, end_ms
"""

KEYED_SESSIONS_SQL = """
WITH marked AS (
  SELECT key, value, epoch_ms,
         CASE WHEN epoch_ms - lag(epoch_ms) OVER (PARTITION BY key ORDER BY epoch_ms) <= 3000 THEN 0 ELSE 1 END
           AS starts
  FROM keyed_records
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY epoch_ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT key, make_timestamp(min(epoch_ms) * 1000) AS session_start,
       make_timestamp((max(epoch_ms) + 3000) * 1000) AS session_end,
       count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM numbered GROUP BY key, sid
"""

KEYED_TOTALS_SQL = """
SELECT key, count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total FROM keyed_records GROUP BY key
"""

# Full Unicode lower-casing as Spark applies it: the dotted capital I becomes i + combining dot,
# and a capital sigma ending a word becomes the final sigma.
_LOWER = "lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"

TEXT_SCALAR_FUNCTIONS_SQL = f"""
SELECT seq, {_LOWER} AS lower_text, CAST(length(text) AS INTEGER) AS n_chars, text = '' AS is_empty,
       regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed
FROM keyed_records
"""

TEXT_ARRAY_FUNCTIONS_SQL = f"""
SELECT seq, CAST(len(string_split(text, ' ')) AS INTEGER) AS n_pieces,
       string_split(text, ' ')[1] AS first_piece, string_split(text, ' ')[-1] AS last_piece,
       CAST({_TOKEN_COUNT} AS INTEGER) AS token_count
FROM keyed_records
"""

TOKENIZE_TEXT_SQL = f"""
WITH pieces AS (
  SELECT seq, key, list_filter(string_split({_LOWER}, ' '), lambda x: x <> '') AS toks
  FROM keyed_records WHERE text IS NOT NULL
)
SELECT seq, key, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM pieces
"""

ASYNC_LOOKUP_ENRICH_SQL = """
SELECT seq, text, text || text AS result FROM keyed_records
"""

WORD_COUNT_SQL = f"""
WITH pieces AS (
  SELECT unnest(list_filter(string_split({_LOWER}, ' '), lambda x: x <> '')) AS word
  FROM keyed_records WHERE text IS NOT NULL
)
SELECT word, count(*) AS occurrences FROM pieces GROUP BY word
"""
