"""Declared schemas of the raw feeds. Every reader uses these; nothing is inferred."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I = StringType(), LongType(), IntegerType()

BEHAVIOR_LOG = _schema(("seq", L), ("user_id", S), ("item_id", S), ("category_id", S),
                       ("behavior", S), ("epoch_s", L))
AD_CLICK_LOG = _schema(("seq", L), ("user_id", L), ("ad_id", L), ("province", S), ("city", S),
                       ("epoch_s", L))
APP_MARKETING = _schema(("seq", L), ("user_id", S), ("behavior", S), ("channel", S), ("epoch_ms", L))
LOGIN_EVENTS = _schema(("seq", L), ("user_id", S), ("ip", S), ("event_type", S), ("epoch_ms", L))
ORDER_EVENTS = _schema(("seq", L), ("order_id", S), ("event_type", S), ("tx_id", S), ("epoch_s", L))
RECEIPT_LOG = _schema(("seq", L), ("tx_id", S), ("pay_channel", S), ("epoch_s", L))
ACCESS_LOG = _schema(("source", S), ("line", S))
KEYED_RECORDS = _schema(("seq", L), ("key", L), ("text", S), ("value", L), ("epoch_ms", L))
GRADE_FEED = _schema(("seq", L), ("name", S), ("grade", I), ("epoch_ms", L))
SALARY_FEED = _schema(("seq", L), ("name", S), ("salary", I), ("epoch_ms", L))
REQUEST_LOG = _schema(("seq", L), ("ip", S), ("user_agent", S), ("method", S), ("url", S), ("status", I), ("epoch_ms", L))

FEEDS: dict[str, StructType] = {
    "behavior_log": BEHAVIOR_LOG,
    "ad_click_log": AD_CLICK_LOG,
    "app_marketing": APP_MARKETING,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_log": RECEIPT_LOG,
    "access_log": ACCESS_LOG,
    "keyed_records": KEYED_RECORDS,
    "grade_feed": GRADE_FEED,
    "salary_feed": SALARY_FEED,
    "request_log": REQUEST_LOG,
}
