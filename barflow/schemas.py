"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The six measures of a daily bar, in the order reports list them.
MEASURES = ("Open", "High", "Low", "Close", "AdjClose", "Volume")
PRICE_MEASURES = ("Open", "High", "Low", "Close", "AdjClose")

# A bar: one symbol on one day.
BAR_COLUMNS = ("StockName", "Date") + MEASURES

# Bar order within a symbol: by date, ties broken by the measures ascending.
BAR_ORDER = ("Date",) + MEASURES

# Rolling window lengths, in bars.
WINDOWS = (20, 50, 200)

# The eight text fields of a raw CSV row or topic message.
TEXT_FIELDS = ("Date", "StockName") + MEASURES

# Order in which an unusable field is reported for a rejected row.
REJECT_ORDER = ("Date", "StockName") + MEASURES

BAR_SCHEMA = T.StructType(
    [
        T.StructField("StockName", T.StringType()),
        T.StructField("Date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in PRICE_MEASURES],
        T.StructField("Volume", T.LongType()),
    ]
)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_FIELDS])

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored price table: prices carry a *_rate suffix.
STOCK_PRICE_NAMES = {m: f"{m}_rate" for m in PRICE_MEASURES}
STOCK_COLUMNS = ("id", "Date", "StockName") + tuple(STOCK_PRICE_NAMES.values()) + ("Volume",)

# Declared limits of the stored table: VARCHAR(20), FLOAT(12,8) prices, 32-bit volume.
STOCK_NAME_MAX_CHARS = 20
STOCK_PRICE_LIMIT = 10000.0
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Lookup endpoints and the rolling window each one reads.
LOOKUP_ENDPOINTS = {
    "Pull20DaysMovingAverage": 20,
    "Pull50DaysMovingAverage": 50,
    "Pull200DaysMovingAverage": 200,
}


def ma_columns(n: int, suffix: str = "ma") -> list[str]:
    """Names of the six rolling columns of window ``n``, e.g. ``Close_ma20``."""
    return [f"{m}_{suffix}{n}" for m in MEASURES]
