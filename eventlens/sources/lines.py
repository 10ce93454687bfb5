"""Text-line ingest: raw lines in, typed rows plus a quarantine of bad lines out.

Parsing is done with built-in column expressions (``split``, ``rlike``, ``try_to_timestamp``), so it
runs inside whole-stage code generation on the executors. A bad line never fails the job: every
input line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_log_time

# An integer field: optional minus sign, then ASCII digits.
INTEGER_FIELD = r"^-?[0-9]+\z"
#: Seconds that a time can have: the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


@dataclass(frozen=True)
class Parsed:
    """The two outputs of an ingest step."""

    rows: DataFrame
    quarantine: DataFrame

    def write(self, rows_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
        """Write the parsed rows and the quarantined lines, each as its own Parquet table."""
        self.rows.write.mode(mode).parquet(rows_path)
        self.quarantine.write.mode(mode).parquet(quarantine_path)


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: a single ``value`` column."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def _field(parts: Column, i: int) -> Column:
    value = F.get(parts, i)
    return F.when(value != "", value)


def parse_csv_lines(lines: DataFrame, fields: list[tuple[str, str]], line_col: str = "line",
                    keep: list[str] | None = None) -> Parsed:
    """Split comma-separated lines into typed fields.

    ``fields`` lists ``(name, kind)`` in line order; ``kind`` is ``'string'`` (kept verbatim, empty
    becomes NULL), ``'long'`` (must be an integer when present) or ``'epoch_s'`` (required integer,
    becomes ``ts`` as UTC seconds). A line is valid when it has exactly ``len(fields)`` fields and
    every numeric field is an integer that its type can hold. ``keep`` names input columns carried to both outputs.
    """
    keep = keep or []
    parts = F.split(F.col(line_col), ",", -1)
    checks = [F.size(parts) == len(fields)]
    out: list[Column] = []
    for i, (name, kind) in enumerate(fields):
        value = _field(parts, i)
        if kind == "string":
            out.append(value.alias(name))
        elif kind == "long":
            checks.append(value.isNull() | value.rlike(INTEGER_FIELD) & value.try_cast("long").isNotNull())
            out.append(value.try_cast("long").alias(name))
        elif kind == "required_long":
            checks.append(value.rlike(INTEGER_FIELD) & value.try_cast("long").isNotNull())
            out.append(value.try_cast("long").alias(name))
        elif kind == "epoch_s":
            seconds = value.try_cast("long")
            possible = seconds.between(FIRST_SECOND, LAST_SECOND)
            checks.append(value.rlike(INTEGER_FIELD) & possible)
            out.append(F.timestamp_seconds(F.when(possible, seconds)).alias("ts"))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & F.coalesce(check, F.lit(False))
    tagged = lines.select(*keep, F.col(line_col), F.coalesce(valid, F.lit(False)).alias("_valid"), *out)
    names = [c for c in tagged.columns if c not in (line_col, "_valid") and c not in keep]
    rows = tagged.where("_valid").select(*keep, *names)
    quarantine = tagged.where(~F.col("_valid")).select(*keep, F.col(line_col).alias("line"))
    return Parsed(rows, quarantine)


USER_BEHAVIOR_FIELDS = [("user_id", "string"), ("item_id", "string"), ("category_id", "string"),
                        ("behavior", "string"), ("epoch_s", "epoch_s")]
AD_CLICK_FIELDS = [("user_id", "required_long"), ("ad_id", "required_long"), ("province", "string"),
                   ("city", "string"), ("epoch_s", "epoch_s")]
ORDER_EVENT_FIELDS = [("order_id", "string"), ("event_type", "string"), ("tx_id", "string"),
                      ("epoch_s", "epoch_s")]
RECEIPT_FIELDS = [("tx_id", "string"), ("pay_channel", "string"), ("epoch_s", "epoch_s")]


def ingest_user_behavior(lines: DataFrame, line_col: str = "line") -> Parsed:
    """'user_id,item_id,category_id,behavior,epoch_s' lines to behaviour events."""
    return parse_csv_lines(lines, USER_BEHAVIOR_FIELDS, line_col)


def ingest_ad_clicks(lines: DataFrame, line_col: str = "line") -> Parsed:
    """'user_id,ad_id,province,city,epoch_s' lines to clicks with BIGINT ids."""
    return parse_csv_lines(lines, AD_CLICK_FIELDS, line_col)


def ingest_order_events(lines: DataFrame, line_col: str = "line") -> Parsed:
    """'order_id,event_type,tx_id,epoch_s' lines; an empty tx_id (non-payment events) is NULL."""
    return parse_csv_lines(lines, ORDER_EVENT_FIELDS, line_col)


def ingest_receipts(lines: DataFrame, line_col: str = "line") -> Parsed:
    """'tx_id,pay_channel,epoch_s' lines to receipts."""
    return parse_csv_lines(lines, RECEIPT_FIELDS, line_col)


def tag_access_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Every line with its parsed fields and a ``_valid`` flag (one pass, for routing both ways)."""
    keep = keep if keep is not None else ["source"]
    parts = F.split(F.col(line_col), " ", -1)
    ts = parse_log_time(F.get(parts, 3))
    return lines.select(*keep, F.col(line_col),
                        F.coalesce((F.size(parts) >= 7) & ts.isNotNull(), F.lit(False)).alias("_valid"),
                        F.get(parts, 0).alias("ip"), F.get(parts, 2).alias("user_id"), ts.alias("ts"),
                        F.get(parts, 5).alias("method"), F.get(parts, 6).alias("url"))


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """Access-log lines ``IP - USER dd/MM/yyyy:HH:mm:ss ZONE METHOD URL`` to request events.

    Fields are separated by single spaces (a doubled space shifts the fields and makes the line
    invalid). Valid lines have at least 7 fields and a real day-first time in field 3, read as UTC;
    the zone field is ignored. Output columns: ``*keep, ip, user_id, ts, method, url``.
    """
    keep = keep if keep is not None else ["source"]
    tagged = tag_access_log(lines, line_col, keep)
    rows = tagged.where("_valid").select(*keep, "ip", "user_id", "ts", "method", "url")
    quarantine = tagged.where(~F.col("_valid")).select(*keep, F.col(line_col).alias("line"))
    return Parsed(rows, quarantine)


def decode_message_values(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode message-queue values (bytes) as UTF-8 text, keeping the message coordinates."""
    coords = [c for c in ("topic", "partition", "offset", "timestamp") if c in messages.columns]
    return messages.select(*coords, F.col(value_col).cast("string").alias("value"))


def read_message_topic(spark: SparkSession, topic: str, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """Consume one topic through Spark's Kafka source and decode the values as text.

    ``options`` are passed to the source (``kafka.bootstrap.servers`` and security settings); the
    Kafka connector must be on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).option("subscribe", topic).load()
    return decode_message_values(raw)


def parse_timed_payload(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Split a ``'text, epoch_ms'`` payload at its last comma into ``text`` and ``event_ts``.

    Commas inside the text survive; spaces around the number are ignored; the text before the
    comma is kept verbatim. A number that is no time of the years 1 to 9999 gives a NULL time.
    """
    value = F.col(value_col)
    match = F.regexp_extract(value, r"^([\s\S]*),\s*(-?[0-9]+)\s*$", 1)
    millis = F.regexp_extract(value, r",\s*(-?[0-9]+)\s*$", 1)
    rest = [c for c in messages.columns if c != value_col]
    number = millis.try_cast("long")
    possible = number.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999)
    return messages.select(*rest, match.alias("text"), F.timestamp_millis(F.when(possible, number)).alias("event_ts"))
